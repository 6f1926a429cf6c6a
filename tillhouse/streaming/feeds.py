"""Streaming sources over landing directories, and the sink that all streaming jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.sources.deliveries import to_deliveries
from tillhouse.sources.files import join_path, list_entry_names
from tillhouse.sources.schemas import RAW_SCHEMAS

BatchWriter = Callable[[DataFrame, int], None]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the raw table `table` from the Parquet files in a landing directory."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(RAW_SCHEMAS[table])
        .parquet(landing_dir)
    )


def read_delivery_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream sales CSV files from a landing directory, as one delivery row per file."""
    files_df = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(landing_dir)
    )
    return to_deliveries(files_df)


def start_sink(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    output_path: str,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to `write_batch`. Batches may be replayed.

    Raises an error if only one of `output_path` and the checkpoint remains from a previous run, as
    starting would then silently corrupt the stored results.
    """
    spark = stream_df.sparkSession
    has_output = bool(list_entry_names(spark, output_path))
    if has_output and not list_entry_names(spark, join_path(checkpoint_dir, "offsets")):
        raise FileExistsError(
            f"{output_path} was not written under the checkpoint {checkpoint_dir}"
        )
    if not has_output and list_entry_names(spark, join_path(checkpoint_dir, "commits")):
        raise FileNotFoundError(
            f"{output_path} lacks what was written under the checkpoint {checkpoint_dir}"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
