"""Run each job end to end, from a directory of raw tables to its report, in a new shared output directory.

To choose the output location, call the jobs directly or use the CLI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard.publish import publish_dashboard
from tillhouse.model.layout import sales_partition
from tillhouse.model.tables import StoredModel, open_model
from tillhouse.operators.frames import to_report_types
from tillhouse.plans import build
from tillhouse.plans.findings import publish_findings, read_findings
from tillhouse.plans.merge import merge_and_refresh, merge_deliveries, summarize_merge
from tillhouse.quality.targets import targets_from_raw, validate_model
from tillhouse.sources.files import join_path
from tillhouse.sources.raw import RawTableCatalog
from tillhouse.sources.scratch import create_output_folder
from tillhouse.sources.tables import write_table


def build_analytic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core model and the nine analytical tables, and return a report on the analytical tables."""
    documents = RawTableCatalog(spark, data_dir)["model_documents"]
    return build.build_analytic_tables(spark, _build_core(spark, data_dir), documents)


def validate_loaded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core model and validate the stored tables against targets computed from the raw tables."""
    targets = targets_from_raw(spark, RawTableCatalog(spark, data_dir))
    return validate_model(spark, _build_core(spark, data_dir), targets)


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core model, write the tables for every dashboard page, and list them."""
    return publish_dashboard(
        StoredModel(spark, _build_core(spark, data_dir)),
        create_output_folder(spark, "dashboard"),
    )


def publish_findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core model, write the findings report, and return its metrics as rows."""
    path = join_path(create_output_folder(spark, "findings"), "findings.json")
    publish_findings(
        StoredModel(spark, _build_core(spark, data_dir)),
        path,
        RawTableCatalog(spark, data_dir)["causal_data"],
    )
    return read_findings(spark, path)


def merge_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact table, upsert the delivered files into it, and summarize it by day."""
    output_dir = create_output_folder(spark, "merge")
    sales_path = join_path(output_dir, "fact_transactions")
    write_table(
        open_model(spark, data_dir).fact_transactions, sales_path, sales_partition()
    )
    merged_df = merge_deliveries(
        RawTableCatalog(spark, data_dir)["transaction_files"],
        sales_path,
        join_path(output_dir, "ingest"),
    )
    return to_report_types(summarize_merge(merged_df))


def refresh_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full model, merge the delivered files into it, refresh it, and summarize the updated tables."""
    raw = RawTableCatalog(spark, data_dir)
    model_dir = _build_core(spark, data_dir)
    build.build_aggregates(spark, model_dir)
    return merge_and_refresh(
        raw["transaction_files"],
        model_dir,
        data_dir,
        create_output_folder(spark, "ingest"),
    )


def _build_core(spark: SparkSession, data_dir: str) -> str:
    model_dir = create_output_folder(spark, "model")
    build.build_core_model(spark, data_dir, model_dir)
    return model_dir
