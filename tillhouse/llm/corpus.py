"""Shared Spark helpers for corpus operators: processing text in batches and dropping rejected rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.words import iter_text_slices
from tillhouse.operators.sizing import fits_broadcast, spread_if_small
from tillhouse.sources.files import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 bytes as the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`, repartitioning small inputs so that all cores are used."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return spread_if_small(texts, "doc_id")


def make_text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `function` on one slice of the text column, and any other columns, at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in iter_text_slices(columns[0])
            ]
        )

    return F.arrow_udf(apply, return_type)


def map_texts(
    rows: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `function` to slices of `rows` with bounded `text` size. It must return a dict of columns by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    function(batch[row_slice]), arrow_schema
                )

    return rows.mapInArrow(apply, schema)


def text_key() -> Column:
    """Return a hash of the text. With `doc_id` it identifies a row, even if ids are null or shared by different texts."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def pack_row_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack `docs` into a struct named `row` alongside the working `columns`, to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast `rows` if small enough, to avoid shuffling the texts; otherwise hint a sort-merge join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def join_row_results(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-row `results` to `rows` on `doc_id` (null-safe) and `text_key`."""
    results = results.withColumnsRenamed(
        {"doc_id": "found_id", "text_key": "found_key"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("found_id")) & (
        F.col("text_key") == F.col("found_key")
    )
    return rows.join(broadcast_if_small(results), join_condition, how).drop(
        "found_id", "found_key"
    )


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that match `rejected` on `doc_id` and `text_key`."""
    rows = pack_row_struct(docs, "doc_id", text_key())
    return join_row_results(
        rows, rejected.select("doc_id", "text_key"), "left_anti"
    ).select("row.*")
