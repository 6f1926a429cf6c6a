"""Validate a stored model against load targets.

A target is a row of `check_name`, `table_name`, `subject` and `expected`. The supported checks are:

- 'row_count' (subject '*'): the table's row count.
- 'distinct_count': the number of distinct values in the column `subject`.
- 'repeated_keys' (subject '*'): a dimension's row count minus its distinct key count.
- 'kpi': the KPI named by `subject`, computed from the sales fact table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numeric import cents, safe_divide
from tillhouse.model.facts import DISCOUNT_COLUMNS
from tillhouse.model.layout import CORE_TABLES, DIMENSION_KEYS
from tillhouse.operators.aggregation import count_distinct_ids, align_aggregates
from tillhouse.operators.frames import collect_bounded, create_literal_df, union_by_name
from tillhouse.quality.profile import profile_columns
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.files import join_path
from tillhouse.sources.raw import RawTables
from tillhouse.sources.tables import IncompleteTableError, read_table

Check = tuple[str, str, str]

CHECK_COLUMNS = ["check_name", "table_name", "subject"]
TARGET_SCHEMA = "check_name string, table_name string, subject string, expected double"

# The number of decimal places each KPI target is rounded to.
KPI_DECIMAL_PLACES = {
    "total_sales": 0,
    "gross_sales": 0,
    "avg_basket_value": 2,
    "spend_per_household": 2,
    "discount_rate": 3,
}

_COUNTED_COLUMNS = {
    "fact_transactions": (
        "household_key",
        "product_id",
        "store_id",
        "basket_id",
        "day",
        "week_no",
    ),
    "fact_coupon_redemption": ("household_key", "coupon_upc", "campaign"),
    "fact_campaign_received": ("household_key", "campaign"),
}
STANDARD_CHECKS = (
    *[("row_count", table, "*") for table in CORE_TABLES],
    *[
        ("distinct_count", table, column)
        for table, columns in _COUNTED_COLUMNS.items()
        for column in columns
    ],
    *[("repeated_keys", table, "*") for table in DIMENSION_KEYS],
    *[("kpi", "fact_transactions", name) for name in KPI_DECIMAL_PLACES],
)


def targets_from_raw(
    spark: SparkSession, raw: RawTables, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the targets for a correct build of `raw`, independently of the build code."""
    lines = raw["transaction_data"]
    promotions = raw["causal_data"]
    coupons = raw["coupon"]
    redemptions = raw["coupon_redempt"]
    expected_tables = {
        "dim_date": spark.range(settings.last_day, numPartitions=1).toDF("day_idx"),
        "dim_household": lines.select("household_key").distinct(),
        "dim_product": raw["product"],
        "dim_store": lines.select("store_id")
        .union(promotions.select("store_id"))
        .distinct(),
        "dim_campaign": raw["campaign_desc"],
        "dim_coupon": coupons.select("coupon_upc")
        .union(redemptions.select("coupon_upc"))
        .distinct(),
        "fact_transactions": lines.withColumn(
            "gross_sales", sum(map(F.abs, DISCOUNT_COLUMNS), F.col("sales_value"))
        ),
        "fact_causal_weekly": promotions.select("product_id", "week_no").distinct(),
        "fact_coupon_redemption": redemptions,
        "fact_campaign_received": raw["campaign_table"]
        .select("household_key", "campaign")
        .distinct(),
        "bridge_coupon_product": coupons.distinct(),
    }
    return targets_from_tables(expected_tables)


def targets_from_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the standard targets from the core `tables`, for validating a copy loaded elsewhere."""
    uniqueness_targets = [
        (*check, 0.0) for check in STANDARD_CHECKS if check[0] == "repeated_keys"
    ]
    actuals = _measure(
        tables, [check for check in STANDARD_CHECKS if check[0] != "repeated_keys"]
    )
    expected = F.coalesce(
        *[
            F.when(_is_kpi_check(name), F.round("actual", scale))
            for name, scale in KPI_DECIMAL_PLACES.items()
        ],
        "actual",
    )
    targets = actuals.select(*CHECK_COLUMNS, expected.alias("expected"))
    return targets.union(
        create_literal_df(targets.sparkSession, uniqueness_targets, TARGET_SCHEMA)
    )


def validate_model(
    spark: SparkSession, model_dir: str, targets: DataFrame
) -> DataFrame:
    """Validate the tables stored in `model_dir`, adding `actual` and `passed` to each target.

    Counts must match exactly, and KPIs have a tolerance of one unit in the target's last decimal place.
    A null target passes. Checks on an unreadable table fail without aborting the other checks.
    """
    target_rows = collect_bounded(
        targets.select(*CHECK_COLUMNS, F.col("expected").cast("double")), "load targets"
    )
    tables = {}
    for name in {target.table_name for target in target_rows}:
        with suppress(IncompleteTableError):
            tables[name] = read_table(spark, join_path(model_dir, name))
    checks = sorted(
        {target[:3] for target in target_rows if target.table_name in tables}
    )

    expected_df = create_literal_df(spark, target_rows, TARGET_SCHEMA)
    if checks:
        comparison_df = expected_df.join(
            _measure(tables, checks), CHECK_COLUMNS, "left"
        )
    else:
        comparison_df = expected_df.withColumn("actual", F.lit(None).cast("double"))
    tolerance = F.coalesce(
        *[
            F.when(_is_kpi_check(name), 10.0**-scale)
            for name, scale in KPI_DECIMAL_PLACES.items()
        ],
        F.lit(0.0),
    )
    is_close = F.abs(F.col("actual") - F.col("expected")) <= tolerance
    return comparison_df.withColumn(
        "passed", F.coalesce(is_close, F.col("expected").isNull())
    )


def _measure(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Compute the `actual` value of each check."""
    count_checks = [check for check in checks if check[0] != "kpi"]
    kpi_tables = {table for check_name, table, _ in checks if check_name == "kpi"}
    kpis = [
        _compute_kpis(tables[table]).withColumn("table_name", F.lit(table))
        for table in kpi_tables
    ]
    return union_by_name(
        [_compute_counts(tables, count_checks), *kpis] if count_checks else kpis
    )


def _compute_counts(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    def get_profile_column(check_name: str, table: str, subject: str) -> str:
        return (
            subject
            if check_name == "distinct_count"
            else DIMENSION_KEYS.get(table, tables[table].columns[0])
        )

    check_specs = [(*check, get_profile_column(*check)) for check in checks]
    profile = profile_columns(
        tables, sorted({(table, column) for _, table, _, column in check_specs})
    )
    checks_df = create_literal_df(
        profile.sparkSession,
        check_specs,
        "check_name string, table_name string, subject string, column_name string",
    )
    check_name = F.col("check_name")
    actual = (
        F.when(check_name == "row_count", F.col("row_count"))
        .when(check_name == "distinct_count", F.col("distinct_count"))
        .when(
            check_name == "repeated_keys", F.col("row_count") - F.col("distinct_count")
        )
    )
    return checks_df.join(profile, ["table_name", "column_name"]).select(
        *CHECK_COLUMNS, actual.cast("double").alias("actual")
    )


def _compute_kpis(sales: DataFrame) -> DataFrame:
    def compute_ratio(numerator: Column, denominator: Column) -> Column:
        # Divide integer cents so that rounding ties stay exact, which matters when the target is rounded.
        return safe_divide(cents(numerator), cents(denominator))

    sums = sales.agg(
        F.sum("sales_value").alias("net"), F.sum("gross_sales").alias("gross")
    )
    counts = [
        count_distinct_ids(sales, [], "basket_id", "baskets"),
        count_distinct_ids(sales, [], "household_key", "households"),
    ]
    net, gross = F.col("net"), F.col("gross")
    kpis = align_aggregates([sums, *counts]).select(
        F.lit("kpi").alias("check_name"),
        net.cast("double").alias("total_sales"),
        gross.cast("double").alias("gross_sales"),
        compute_ratio(net, F.col("baskets")).alias("avg_basket_value"),
        compute_ratio(net, F.col("households")).alias("spend_per_household"),
        compute_ratio(gross - net, gross).alias("discount_rate"),
    )
    return kpis.unpivot("check_name", list(KPI_DECIMAL_PLACES), "subject", "actual")


def _is_kpi_check(name: str) -> Column:
    return (F.col("check_name") == "kpi") & (F.col("subject") == name)
