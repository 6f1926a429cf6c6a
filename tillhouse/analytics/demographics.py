"""Spend and category mix by demographic group.

Only about a third of households have answered the survey. `demographics` holds their responses; a
household is included only if it also has at least one sales line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import DEMOGRAPHIC_COLUMNS, INCOME_BRACKETS, TRENDS
from tillhouse.functions.numeric import or_zero, safe_divide, sum_where
from tillhouse.functions.text import label_sort_key
from tillhouse.model.aggregates import with_department
from tillhouse.operators.aggregation import (
    expand_grouping_sets,
    label_grouping_sets,
    share_of_total,
    align_aggregates,
)
from tillhouse.operators.frames import create_label_df
from tillhouse.operators.joins import lookup, membership_flag


def unpivot_demographics(
    df: DataFrame, *id_cols: str, attributes: Sequence[str] = DEMOGRAPHIC_COLUMNS
) -> DataFrame:
    """Unpivot the demographic columns into `attribute` and `value` rows, keeping `id_cols`."""
    return df.unpivot(list(id_cols), list(attributes), "attribute", "value")


def demographic_kpis(sales: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return a one-row summary of survey coverage and spend by surveyed households."""
    is_surveyed = F.col("is_surveyed")
    household_totals = membership_flag(
        _aggregate_by_household(sales), demographics, ["household_key"], "is_surveyed"
    ).agg(
        F.count("*").alias("households"),
        F.count_if(is_surveyed).alias("surveyed_households"),
        sum_where("sales", is_surveyed).alias("total_sales"),
    )
    basket_totals = _get_baskets_with_demographics(sales, demographics).agg(
        F.count_distinct("basket_id").alias("total_baskets")
    )
    return align_aggregates([household_totals, basket_totals]).select(
        "households",
        "surveyed_households",
        safe_divide("surveyed_households", "households").alias("coverage"),
        "total_sales",
        "total_baskets",
        safe_divide("total_sales", "surveyed_households").alias("spend_per_household"),
        safe_divide("total_sales", "total_baskets").alias("avg_basket_value"),
    )


def spend_by_demographic(
    sales: DataFrame, demographics: DataFrame, min_households: int = 10
) -> DataFrame:
    """Aggregate household count, spend and basket size per demographic group.

    Groups with fewer than `min_households` households are flagged as `small_sample`.
    """
    group_keys = ["attribute", "value"]
    spend = (
        unpivot_demographics(
            _aggregate_by_household(sales).join(demographics, "household_key"),
            "sales",
            "units",
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("households"),
            F.sum("sales").alias("total_sales"),
            F.sum("units").alias("units"),
        )
    )
    basket_counts = (
        unpivot_demographics(
            _get_baskets_with_demographics(sales, demographics), "basket_id"
        )
        .groupBy(group_keys)
        .agg(F.count_distinct("basket_id").alias("total_baskets"))
    )
    return spend.join(basket_counts, group_keys).select(
        *group_keys,
        F.when(
            F.col("attribute") == "income_desc",
            label_sort_key("value", INCOME_BRACKETS),
        ).alias("income_order"),
        "households",
        (F.col("households") < min_households).alias("small_sample"),
        "total_sales",
        "total_baskets",
        safe_divide("total_sales", "households").alias("spend_per_household"),
        safe_divide("total_sales", "total_baskets").alias("avg_basket_value"),
        safe_divide("units", "total_baskets").alias("avg_basket_units"),
    )


def trend_by_demographic(households: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count households per demographic group, with one count column per spend trend."""
    return (
        unpivot_demographics(
            households.select("household_key", "hh_trend").join(
                demographics, "household_key"
            ),
            "hh_trend",
        )
        .groupBy("attribute", "value")
        .agg(
            F.count("*").alias("households"),
            *[
                F.count_if(F.col("hh_trend") == trend).alias(f"hh_{trend.lower()}")
                for trend in TRENDS
            ],
        )
    )


def department_share_by_demographic(
    sales: DataFrame,
    products: DataFrame,
    demographics: DataFrame,
    attributes: Sequence[str] = ("income_desc", "hh_comp_desc"),
) -> DataFrame:
    """Compute each department's share of spend within each demographic group."""
    spend = _aggregate_by_household_and_department(sales, products).join(
        demographics, "household_key"
    )
    return (
        unpivot_demographics(spend, "department", "sales", attributes=attributes)
        .groupBy("attribute", "value", "department")
        .agg(F.sum("sales").alias("total_sales"))
        .withColumn("share", share_of_total("total_sales", ["attribute", "value"]))
    )


def sales_decomposition(
    sales: DataFrame,
    products: DataFrame,
    demographics: DataFrame,
    attributes: Sequence[str] = ("income_desc", "hh_comp_desc", "age_desc"),
) -> DataFrame:
    """Build a cube of sales and households over `attributes` and department, for drill-down in any order.

    `split_by` is a bitmask of the grouped columns, with department as the least significant bit.
    """
    # Each household has one value per attribute. With one row per department plus an all-departments
    # row for each household, household counts are additive and no distinct count is needed.
    base_aggregates = (
        _aggregate_by_household_and_department(sales, products)
        .groupingSets(
            [["household_key", "department"], ["household_key"]],
            "household_key",
            "department",
        )
        .agg(F.sum("sales").alias("sales"))
        .join(demographics, "household_key")
        .groupBy(*attributes, "department")
        .agg(F.sum("sales").alias("sales"), F.count("*").alias("households"))
    )
    group_keys = [*attributes, "department"]
    totals = (
        expand_grouping_sets(base_aggregates, attributes)
        .groupBy(group_keys)
        .agg(
            F.sum("sales").alias("total_sales"), F.sum("households").alias("households")
        )
    )
    return label_grouping_sets(totals, group_keys)


def demographic_spend_significance(
    households: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Run a one-way ANOVA of household spend for each demographic attribute.

    `eta_squared` is the proportion of variance explained by the attribute.
    """
    spend = households.select("household_key", "spend_total").join(
        demographics, "household_key"
    )
    # Identical values must have a variance of exactly 0, which floating-point arithmetic doesn't guarantee.
    has_variance = F.min("spend_total") < F.max("spend_total")
    group_stats = (
        unpivot_demographics(spend, "spend_total")
        .groupingSets([["attribute", "value"], ["attribute"]], "attribute", "value")
        .agg(
            F.count("*").alias("members"),
            F.when(has_variance, F.var_pop("spend_total") * F.count("*"))
            .otherwise(0.0)
            .alias("squares"),
        )
    )
    is_group = F.col("value").isNotNull()
    attribute_stats = group_stats.groupBy("attribute").agg(
        sum_where("members", is_group).alias("households"),
        F.count("value").alias("group_count"),
        sum_where("squares", is_group).alias("within"),
        sum_where("squares", ~is_group).alias("total"),
    )
    sample_size = or_zero("households")
    group_count = or_zero("group_count")
    ss_between = F.when(
        group_count > 1, F.greatest(F.col("total") - F.col("within"), F.lit(0))
    ).otherwise(0)
    f_statistic = safe_divide(
        safe_divide(ss_between, group_count - 1),
        safe_divide("within", sample_size - group_count),
    )
    all_attributes = create_label_df(
        households.sparkSession, "attribute", DEMOGRAPHIC_COLUMNS
    ).join(attribute_stats, "attribute", "left")
    return all_attributes.select(
        "attribute",
        sample_size.alias("households"),
        group_count.alias("group_count"),
        safe_divide(ss_between, "total").alias("eta_squared"),
        f_statistic.alias("f_statistic"),
    )


def _aggregate_by_household(sales: DataFrame) -> DataFrame:
    return sales.groupBy("household_key").agg(
        F.sum("sales_value").alias("sales"), F.sum("quantity").alias("units")
    )


def _aggregate_by_household_and_department(
    sales: DataFrame, products: DataFrame
) -> DataFrame:
    lines = with_department(sales, products)
    return lines.groupBy("household_key", "department").agg(
        F.sum("sales_value").alias("sales")
    )


def _get_baskets_with_demographics(
    sales: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Join baskets to household demographics. Households can share a basket, so basket counts are not additive."""
    return lookup(
        sales.select("basket_id", "household_key").distinct(),
        demographics,
        ["household_key"],
    )
