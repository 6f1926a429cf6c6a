"""Data quality checks for key uniqueness, value ranges, code domains and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import (
    BRANDS,
    CAMPAIGN_TYPES,
    DEMOGRAPHIC_VALUES,
    DISPLAY_CODES,
    MAILER_CODES,
)
from tillhouse.functions.numeric import sum_or_zero
from tillhouse.model.layout import RELATIONSHIPS, Relationship
from tillhouse.operators.frames import create_literal_df, union_by_name
from tillhouse.operators.sizing import repartition_by_size
from tillhouse.quality.profile import TableColumn, resolve_column_names, value_counts

# The expected unique key of each raw table.
SOURCE_KEYS = {
    "transaction_data": ("basket_id", "product_id"),
    "causal_data": ("product_id", "store_id", "week_no"),
    "campaign_table": ("household_key", "campaign"),
    "coupon": ("coupon_upc", "product_id", "campaign"),
    "product": ("product_id",),
    "hh_demographic": ("household_key",),
    "campaign_desc": ("campaign",),
}

# The expected inclusive (min, max) range of columns in the sales fact table.
SALES_RANGES = {
    "day": (1, 711),
    "week_no": (1, 102),
    "sales_value": (0, 840),
    "quantity": (0, 89638),
    "trans_hour": (0, 23),
}

CODE_DOMAINS = {
    ("causal_data", "display"): DISPLAY_CODES,
    ("causal_data", "mailer"): MAILER_CODES,
    ("product", "brand"): BRANDS,
    ("campaign_desc", "description"): CAMPAIGN_TYPES,
    ("campaign_table", "description"): CAMPAIGN_TYPES,
    **{
        ("hh_demographic", column): values
        for column, values in DEMOGRAPHIC_VALUES.items()
    },
}


def check_unique_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = SOURCE_KEYS
) -> DataFrame:
    """Count each table's duplicate keys, and how many of those have conflicting (non-identical) rows.

    Nearly all keys are unique, so map-side aggregation wouldn't reduce the data. Both counts share one shuffle.
    """

    def count_duplicate_keys(table: str) -> DataFrame:
        df = tables[table]
        row_struct = F.struct(*df.columns)
        return (
            repartition_by_size(df, *keys[table])
            .groupBy(*keys[table])
            .agg(
                F.count("*").alias("_rows"),
                (F.min(row_struct) != F.max(row_struct)).alias("_conflicts"),
            )
            .agg(
                F.lit(table).alias("table_name"),
                sum_or_zero("_rows").alias("row_count"),
                F.count("*").alias("distinct_keys"),
                F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
                F.count_if("_conflicts").alias("conflicting_keys"),
            )
        )

    return union_by_name(map(count_duplicate_keys, keys)).withColumn(
        "passed", F.col("repeated_keys") == 0
    )


def check_value_ranges(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]] = SALES_RANGES
) -> DataFrame:
    """Report each column's min, max and row counts below and above its range. Nulls don't fail the check."""

    def build_range_check(column: str) -> Column:
        low, high = ranges[column]
        rows_below = F.count_if(F.col(column) < low)
        rows_above = F.count_if(F.col(column) > high)
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(float(low)).alias("allowed_min"),
            F.lit(float(high)).alias("allowed_max"),
            F.min(column).cast("double").alias("actual_min"),
            F.max(column).cast("double").alias("actual_max"),
            rows_below.alias("rows_below"),
            rows_above.alias("rows_above"),
            F.count_if(F.col(column).isNull()).alias("null_rows"),
            (rows_below + rows_above == 0).alias("passed"),
        )

    return df.agg(F.array(*map(build_range_check, ranges)).alias("checks")).select(
        F.inline("checks")
    )


def check_code_domains(
    tables: Mapping[str, DataFrame],
    domains: Mapping[TableColumn, Sequence[str]] = CODE_DOMAINS,
) -> DataFrame:
    """Count the nulls in each string column, and the values that don't exactly match an allowed code."""
    columns = list(domains)
    allowed_codes = F.get(
        F.lit([list(codes) for codes in domains.values()]), "column_no"
    )
    is_invalid = ~F.array_contains(allowed_codes, F.col("text"))
    metrics = (
        value_counts(tables, columns)
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero("rows", F.col("text").isNull()).alias("null_rows"),
            sum_or_zero("rows", is_invalid).alias("invalid_rows"),
            F.count_if(is_invalid).alias("invalid_values"),
        )
    )
    violations = F.col("null_rows") + F.col("invalid_rows")
    return (
        resolve_column_names(metrics, columns)
        .fillna(0)
        .withColumn("passed", violations == 0)
    )


def check_relationships(
    tables: Mapping[str, DataFrame],
    relationships: Sequence[Relationship] = RELATIONSHIPS,
) -> DataFrame:
    """Count orphaned child rows and duplicate parent keys for each relationship on integer keys.

    Both sides are pre-aggregated to a count per key, so neither a hot key nor a duplicate parent key
    causes fan-out. The week relationship always fails because the date dimension has one row per day.
    """
    key_pairs = [(relationship[:2], relationship[2:]) for relationship in relationships]
    columns = list(dict.fromkeys(column for pair in key_pairs for column in pair))
    relationships_by_column = [
        [index for index, pair in enumerate(key_pairs) if column in pair]
        for column in columns
    ]
    child_column_indices = [columns.index(child) for child, _ in key_pairs]

    is_child = F.col("column_no") == F.get(F.lit(child_column_indices), "link_no")
    is_orphan = (F.col("children") > 0) & (F.col("parents") == 0)
    metrics = (
        value_counts(tables, columns)
        .withColumn(
            "link_no", F.explode(F.get(F.lit(relationships_by_column), "column_no"))
        )
        .groupBy("link_no", "whole")
        .agg(
            sum_or_zero("rows", is_child).alias("children"),
            sum_or_zero("rows", ~is_child).alias("parents"),
        )
        .groupBy("link_no")
        .agg(
            F.sum("children").alias("child_rows"),
            sum_or_zero("children", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.count_if(F.col("parents") > 1).alias("repeated_parent_keys"),
        )
    )
    relationships_df = create_literal_df(
        metrics.sparkSession,
        [
            (index, *relationship[:3])
            for index, relationship in enumerate(relationships)
        ],
        "link_no int, child_table string, child_column string, parent_table string",
    )
    violations = F.col("orphan_rows") + F.col("repeated_parent_keys")
    return (
        relationships_df.join(metrics, "link_no", "left")
        .drop("link_no")
        .fillna(0)
        .withColumn("passed", violations == 0)
    )
