"""Entry points for jobs that process delivered sales files from the raw `transaction_files` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import to_report_types
from tillhouse.sources import deliveries
from tillhouse.sources.raw import RawTableCatalog
from tillhouse.sources.scratch import create_output_folder


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines, quarantine invalid ones, and return the validation result for each line."""
    files_df = RawTableCatalog(spark, data_dir)["transaction_files"]
    return to_report_types(
        deliveries.ingest_deliveries(
            files_df, create_output_folder(spark, "ingest")
        ).verdicts()
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of each delivered file."""
    return deliveries.infer_file_schemas(
        RawTableCatalog(spark, data_dir)["transaction_files"]
    )
