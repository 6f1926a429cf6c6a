"""Load sales CSV files as they arrive, appending each valid line to a sales fact table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numeric import sum_or_zero
from tillhouse.model.facts import fact_transactions
from tillhouse.operators.frames import union_by_name
from tillhouse.session import cached
from tillhouse.sources.deliveries import validate_lines, split_by_validity
from tillhouse.sources.files import join_path
from tillhouse.sources.tables import COMPRESSION
from tillhouse.streaming.feeds import start_sink

# The job's Parquet output directories, each with one partition per batch.
SALES_TABLE = "fact_transactions"
QUARANTINE_TABLE = "quarantined_lines"
FILE_LOG_TABLE = "loaded_files"


def load_deliveries(
    deliveries: DataFrame, folder: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to the sales fact table in `folder`, quarantine invalid lines, and log each file.

    A replayed batch overwrites its own partitions. Files are not deduplicated: the same content
    under a different `file_id` is a separate delivery.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_lines(batch_df)) as validated_df:
            valid_df, quarantined_df = split_by_validity(validated_df)
            outputs = {
                SALES_TABLE: fact_transactions(valid_df),
                QUARANTINE_TABLE: quarantined_df,
                FILE_LOG_TABLE: batch_df.select("file_id", "delivered_at"),
            }
            for name, df in outputs.items():
                path = join_path(folder, name, f"batch_id={batch_id}")
                df.write.parquet(path, mode="overwrite", compression=COMPRESSION)

    return start_sink(deliveries, write_batch, folder, checkpoint_dir, interval)


def summarize_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored and rejected line counts and sales totals for each file processed by `load_deliveries`."""
    sales_df, quarantined_df, files_df = (
        spark.read.parquet(join_path(folder, name))
        for name in (SALES_TABLE, QUARANTINE_TABLE, FILE_LOG_TABLE)
    )
    events = union_by_name(
        [
            sales_df.select(
                "file_id",
                F.col("line_no").alias("stored"),
                "sales_value",
                "gross_sales",
            ),
            quarantined_df.select("file_id", F.col("line_no").alias("rejected")),
            files_df.select("file_id"),
        ]
    )
    return events.groupBy("file_id").agg(
        F.count("stored").alias("stored_lines"),
        F.count("rejected").alias("rejected_lines"),
        sum_or_zero("sales_value").alias("sales"),
        sum_or_zero("gross_sales").alias("gross_sales"),
    )
