"""Skew-resistant exact deduplication that keeps large duplicate groups out of the shuffle.

A Misra-Gries sketch finds candidate heavy-hitter digests. Their exact group sizes and surviving ids are
then computed and broadcast, so their duplicates are resolved map-side. Every other digest has at most
1 / (counters + 1) of the rows and goes through a regular shuffle.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Null and
empty texts are equal. The row with the smallest `doc_id` is kept, null ids sort last, and ties keep exactly one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.llm.corpus import pack_row_struct, text_or_empty, select_texts
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.sizing import shuffle_partitions
from tillhouse.sources.scratch import (
    materialize,
    create_output_folder,
    temporary_folder,
)

MIN_COUNTERS, MAX_COUNTERS = 1024, 2**18

# Matches any whitespace run except a single space, which is already normalised.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SKETCH_SCHEMA = pa.schema({"text_sha256": pa.string(), "weight": pa.int64()})


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Args:
        counters: Sketch size, which bounds the size of the broadcast. It doesn't affect the result.
    """
    digests = _materialize_digests(
        docs, create_output_folder(docs.sparkSession, "digests")
    )
    joined = digests.join(
        F.broadcast(find_heavy_hitters(digests, counters)), "text_sha256", "left"
    )
    heavy_duplicates = joined.where(_is_heavy_hitter_duplicate()).select(
        "doc_id", "winner", "heavy_size", F.lit(False), "text_sha256"
    )
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled = joined.where(~_is_heavy_hitter_duplicate()).select(
        "doc_id",
        F.min("doc_id").over(group_window).alias("keep_id"),
        F.coalesce("heavy_size", F.count("*").over(group_window)).alias("group_size"),
        (F.row_number().over(_dedup_window()) == 1).alias("kept"),
        "text_sha256",
    )
    return shuffled.union(heavy_duplicates)


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, with all their columns."""
    with temporary_folder(docs.sparkSession, "digests") as folder:
        heavy_hitters = find_heavy_hitters(_materialize_digests(docs, folder), counters)
    return (
        pack_row_struct(docs, "doc_id", _text_digest())
        .join(F.broadcast(heavy_hitters), "text_sha256", "left")
        .where(~_is_heavy_hitter_duplicate())
        .select("row", F.row_number().over(_dedup_window("row.text")).alias("place"))
        .where("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return `text_sha256`, `winner` and `heavy_size` for groups with over 1 / (counters + 1) of the rows.

    With the default `counters`, no other group is larger than a quarter of an average shuffle partition.
    """
    spark = digests.sparkSession
    counters = counters or min(
        max(4 * shuffle_partitions(spark), MIN_COUNTERS), MAX_COUNTERS
    )
    candidates = (
        digests.select("text_sha256")
        .mapInArrow(
            partial(misra_gries, counters=counters), "text_sha256 string, weight long"
        )
        .groupBy("text_sha256")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(F.desc("weight"), "text_sha256")
        .limit(counters)
    )
    verified = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("winner"), F.count("*").alias("heavy_size"))
        .where(F.col("heavy_size") > max(digests.count() // (counters + 1), 1))
    )
    return create_literal_df(
        spark, verified.collect(), "text_sha256 string, winner long, heavy_size long"
    )


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Sketch a partition in at most `counters` rows, each undercounting by at most rows / (counters + 1).

    Batches are merged following Agarwal et al., "Mergeable Summaries" (2012).
    """
    sketch = _SKETCH_SCHEMA.empty_table()
    for batch in batches:
        batch_weights = pa.table(
            [batch["text_sha256"], np.ones(len(batch), np.int64)], schema=_SKETCH_SCHEMA
        )
        grouped = pa.concat_tables([sketch, batch_weights]).group_by(
            "text_sha256", use_threads=False
        )
        counts = grouped.aggregate([("weight", "sum")])
        weights = counts["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        sketch = pa.table(
            [counts["text_sha256"], weights], schema=_SKETCH_SCHEMA
        ).filter(weights > 0)
    yield from sketch.to_batches()


def _text_digest() -> Column:
    return F.sha2(
        F.regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " "), 256
    ).alias("text_sha256")


def _materialize_digests(docs: DataFrame, folder: str) -> DataFrame:
    return materialize(select_texts(docs).select("doc_id", _text_digest()), folder)


def _is_heavy_hitter_duplicate() -> Column:
    return F.col("heavy_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("winner")
    )


def _dedup_window(*tiebreakers: str) -> WindowSpec:
    return Window.partitionBy("text_sha256").orderBy(
        F.asc_nulls_last("doc_id"), *tiebreakers
    )
