"""Upsert corrected and newly delivered lines into the stored sales fact table instead of rebuilding it.

A merge ledger in the fact table's directory stores the latest delivered line per basket and product, with its
lineage. Later merges use it to detect stale lines, so files can be replayed or applied out of order without
adding columns to the fact table. Lines are written to the ledger before the fact table, so the next merge
completes an interrupted one. A full rebuild overwrites the directory, including the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import ALL
from tillhouse.functions.numeric import sum_or_zero
from tillhouse.model.facts import fact_transactions
from tillhouse.model.layout import sales_partition
from tillhouse.model.tables import StoredModel, load_completed_build
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import membership_flag, sparse_lookup
from tillhouse.plans.build import CONTROL_TOTAL_EXPRS, refresh_from_sales
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.deliveries import LINEAGE_COLUMNS, ingest_deliveries
from tillhouse.sources.files import join_path, read_marker, write_marker
from tillhouse.sources.schemas import SALES_LINE_SCHEMA
from tillhouse.sources.upsert import KeyedTable

LINE_KEY = ["basket_id", "product_id"]

_LEDGER = "_merges/lines"
_APPLIED = "_merges/applied.json"
_REFRESH_CONTROL_COLUMNS = {
    "fact_transactions": "sales_value",
    "dim_household": "spend_total",
    "dim_store": None,
}


def merge_and_refresh(
    deliveries: DataFrame, model_dir: str, raw_dir: str, ingest_dir: str
) -> DataFrame:
    """Merge `deliveries` into a stored model and refresh the tables derived from its sales.

    The result matches a full build from the merged lines. The model can't be opened until the refresh completes,
    and an interrupted call is safe to retry. See `merge_deliveries` and `refresh_from_sales` for the directories.

    Returns:
        `row_count` and `control_total` per `table_name` and `hh_trend` for the seven stored tables.
    """
    spark = deliveries.sparkSession
    merge_deliveries(
        deliveries,
        join_path(model_dir, "fact_transactions"),
        ingest_dir,
        load_completed_build(spark, model_dir)[1],
    )
    refresh_from_sales(spark, raw_dir, model_dir)
    model = StoredModel(spark, model_dir)

    def summarize_table(name: str, control_expr: str | None) -> DataFrame:
        df = model.table(name)
        trend = F.col("hh_trend") if "hh_trend" in df.columns else F.lit(ALL)
        total = sum_or_zero(F.expr(control_expr)) if control_expr else F.lit(None)
        return df.groupBy(F.lit(name).alias("table_name"), trend.alias("hh_trend")).agg(
            F.count("*").alias("row_count"), total.cast("double").alias("control_total")
        )

    return union_by_name(
        summarize_table(*spec)
        for spec in (_REFRESH_CONTROL_COLUMNS | CONTROL_TOTAL_EXPRS).items()
    )


def merge_deliveries(
    deliveries: DataFrame,
    sales_path: str,
    ingest_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the latest valid line for each basket and product, replacing all stored rows with that key.

    Args:
        sales_path: Path to the sales fact table, which must be partitioned with the same `settings`.
        ingest_dir: Output directory for this delivery's accepted and quarantined lines.

    Returns:
        The stored rows plus `merge_action`, which records whether a line was 'inserted' or 'replacing' when
        its key was first delivered.
    """
    spark = deliveries.sparkSession
    fact_table, ledger = (
        KeyedTable(spark, path, LINE_KEY, sales_partition(settings), rows_move=True)
        for path in (sales_path, join_path(sales_path, _LEDGER))
    )
    fact_df = fact_table.read()
    incoming_df = ingest_deliveries(deliveries, ingest_dir).accepted
    empty_ledger_df = incoming_df.withColumns(
        {"merge_action": F.lit(""), "merge_number": F.lit(0)}
    ).limit(0)
    ledger_df = ledger.read() if ledger.exists() else empty_ledger_df
    merge_number = (ledger_df.agg(F.max("merge_number")).first()[0] or 0) + 1
    ledger.upsert(
        _select_upsert_lines(incoming_df, ledger_df, fact_df).withColumn(
            "merge_number", F.lit(merge_number)
        )
    )

    last_applied = (read_marker(spark, join_path(sales_path, _APPLIED)) or {}).get(
        "merge_number", 0
    )
    fact_table.upsert(
        fact_transactions(
            ledger.read()
            .where(F.col("merge_number") > last_applied)
            .select(SALES_LINE_SCHEMA.names)
        )
    )
    write_marker(spark, join_path(sales_path, _APPLIED), {"merge_number": merge_number})
    return sparse_lookup(
        fact_table.read(),
        ledger.read().select(*LINE_KEY, "merge_action"),
        LINE_KEY,
        "left",
    )


def _select_upsert_lines(
    incoming_df: DataFrame, ledger_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return the latest incoming line per key with its `merge_action`, unless its ledger entry is at least as recent."""
    lineage = F.struct(*LINEAGE_COLUMNS)
    latest_df = (
        incoming_df.groupBy(LINE_KEY)
        .agg(F.max_by(F.struct(*incoming_df.columns), lineage).alias("line"))
        .select("line.*")
    )
    matched_df = sparse_lookup(
        fact_df, incoming_df.select(LINE_KEY), LINE_KEY, "left_semi"
    )
    action = F.coalesce(
        "merge_action", F.when(F.col("in_fact"), "replacing").otherwise("inserted")
    )
    return (
        membership_flag(latest_df, matched_df, LINE_KEY, "in_fact")
        .join(
            ledger_df.select(*LINE_KEY, lineage.alias("entered"), "merge_action"),
            LINE_KEY,
            "left",
        )
        .where(F.col("entered").isNull() | (lineage > F.col("entered")))
        .select(*incoming_df.columns, action.alias("merge_action"))
    )


def summarize_merge(merged_df: DataFrame) -> DataFrame:
    """Aggregate `merge_deliveries` output by day: total, inserted and replacing line counts, units and sales."""
    return merged_df.groupBy("day").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("merge_action") == "inserted").alias("inserted_lines"),
        F.count_if(F.col("merge_action") == "replacing").alias("replacing_lines"),
        F.sum("quantity").alias("units"),
        sum_or_zero("sales_value").alias("sales"),
        sum_or_zero("gross_sales").alias("gross_sales"),
    )
