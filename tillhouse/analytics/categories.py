"""Category sales, growth and rankings.

Department and commodity cardinality does not grow with sales volume, so rows at those grains can
safely be ranked in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.households import household_category_trend
from tillhouse.codes import ALL, BRANDS, NATIONAL_BRAND, NON_MERCHANDISE, TRENDS
from tillhouse.functions.calendar import in_observed_year
from tillhouse.functions.numeric import (
    fraction_sort_key,
    growth_rate,
    safe_divide,
    sum_or_zero,
    sum_where,
)
from tillhouse.model.aggregates import with_product
from tillhouse.model.layout import CATEGORY_LEVELS
from tillhouse.operators.aggregation import attach_totals, align_aggregates
from tillhouse.operators.hierarchy import hierarchy_rollup
from tillhouse.operators.joins import membership_flag
from tillhouse.operators.ranking import position, top_k
from tillhouse.operators.temporal import running_total
from tillhouse.settings import DEFAULT_SETTINGS, Settings


def category_rollup(
    sales: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    levels: Sequence[str] = CATEGORY_LEVELS,
) -> DataFrame:
    """Aggregate sales, units, baskets and households at every level of the product hierarchy.

    Placeholder categories are excluded. Labels below a row's `level` are '(all)'. `levels` can be
    any string columns of `products`.
    """
    sales_value = F.col("sales_value")
    return hierarchy_rollup(
        sales,
        products.where("has_real_category"),
        "product_id",
        levels,
        sums={
            "total_sales": sales_value,
            "sales_y1": F.when(in_observed_year("day", 1, settings), sales_value),
            "sales_y2": F.when(in_observed_year("day", 2, settings), sales_value),
            "total_units": F.col("quantity"),
        },
        distinct={"total_baskets": "basket_id", "active_households": "household_key"},
    ).fillna(ALL)


def product_drilldown(
    sales: DataFrame, products: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extend `category_rollup` with brand and product levels."""
    labelled_products = products.withColumn(
        "product", F.col("product_id").cast("string")
    )
    return category_rollup(
        sales, labelled_products, settings, (*CATEGORY_LEVELS, "brand", "product")
    )


def commodity_trend_matrix(
    cohort_yoy: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return each commodity's growth rate, pivoted to one column per household trend.

    Sales are summed across departments before dividing; growth rates are never averaged.
    """

    def compute_cohort_growth(trend: str) -> Column:
        in_cohort = F.col("hh_trend") == trend
        return growth_rate(
            sum_where("sales_y1", in_cohort), sum_where("sales_y2", in_cohort)
        )

    return cohort_yoy.groupBy(*within, "commodity_desc").agg(
        *[
            compute_cohort_growth(trend).alias(f"growth_{trend.lower()}")
            for trend in TRENDS
        ]
    )


def fastest_moving_commodities(
    cohort_yoy: DataFrame, k: int = 20, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` commodities by growth rate for growing households and by decline rate for declining ones."""
    commodities = (
        cohort_yoy.where(F.col("hh_trend").isin("Growing", "Declining"))
        .groupBy(*within, "hh_trend", "commodity_desc")
        .agg(
            sum_or_zero("sales_y1").alias("sales_y1"),
            sum_or_zero("sales_y2").alias("sales_y2"),
        )
        .where(F.col("sales_y1") != 0)
        .withColumn("growth", growth_rate("sales_y1", "sales_y2"))
    )
    sales_delta = F.col("sales_y2") - F.col("sales_y1")
    sort_delta = F.when(F.col("hh_trend") == "Growing", -sales_delta).otherwise(
        sales_delta
    )
    order_by = [fraction_sort_key(sort_delta, F.col("sales_y1")), "commodity_desc"]
    return top_k(commodities, order_by, k, [*within, "hh_trend"])


def category_winners_and_losers(
    cohort_yoy: DataFrame, min_y1: int = 5000, k: int = 5
) -> DataFrame:
    """Rank commodities by sales gained among growing households and lost among declining ones.

    A commodity is ranked only if the cohort spent at least `min_y1` on it in year 1. `diverges` is
    true when it is in the top `k` of both rankings.
    """

    def build_cohort_aggregates(trend: str) -> list[Column]:
        sales_y1, sales_y2 = (
            sum_or_zero(name, F.col("hh_trend") == trend)
            for name in ("sales_y1", "sales_y2")
        )
        metrics = {"y1": sales_y1, "y2": sales_y2, "delta": sales_y2 - sales_y1}
        return [
            metric.alias(f"{trend.lower()}_{name}") for name, metric in metrics.items()
        ]

    def rank_eligible(y1_col: str, sort_key: Column) -> Column:
        is_eligible = F.col(y1_col) >= min_y1
        return F.when(
            is_eligible, position([sort_key, "commodity_desc"], [is_eligible])
        )

    commodities = cohort_yoy.groupBy("commodity_desc").agg(
        *build_cohort_aggregates("Growing"), *build_cohort_aggregates("Declining")
    )
    ranked = commodities.select(
        "commodity_desc",
        "growing_y1",
        "growing_y2",
        "growing_delta",
        rank_eligible("growing_y1", F.desc("growing_delta")).alias("winner_rank"),
        "declining_y1",
        "declining_y2",
        "declining_delta",
        rank_eligible("declining_y1", F.asc("declining_delta")).alias("loser_rank"),
    )
    in_both_top_k = (F.col("winner_rank") <= k) & (F.col("loser_rank") <= k)
    return ranked.withColumn("diverges", F.coalesce(in_both_top_k, F.lit(False)))


def dynamic_cohort_category_growth(
    sales: DataFrame, products: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute growth per commodity and cohort, grouping households by their trend within that commodity."""
    return (
        household_category_trend(
            sales, products.where("has_real_category"), "commodity_desc", settings
        )
        .groupBy("commodity_desc", "trend")
        .agg(
            F.count("*").alias("households"),
            F.sum("spend_y1").alias("sales_y1"),
            F.sum("spend_y2").alias("sales_y2"),
        )
        .withColumn("growth", growth_rate("sales_y1", "sales_y2"))
    )


def dynamic_cohort_rankings(cohort_growth: DataFrame, k: int = 20) -> DataFrame:
    """Build three top-`k` commodity rankings from `dynamic_cohort_category_growth`, labelled by `ranking`.

    'fastest_growth' covers households whose spend on the commodity is growing; 'fastest_decline' and
    'largest_loss' cover those whose spend is declining. `commodity_sales` is the total across all
    households and both years, which helps distinguish niche commodities from high-volume ones.
    """
    sales_y1 = F.col("sales_y1")
    sales_delta = F.col("sales_delta")
    trend = F.col("trend")
    ranking_filters = {
        "fastest_growth": (trend == "Growing") & (sales_y1 != 0),
        "fastest_decline": (trend == "Declining") & (sales_y1 != 0),
        "largest_loss": trend == "Declining",
    }
    eligible_rankings = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in ranking_filters.items()]
        )
    )
    candidates = cohort_growth.withColumns(
        {
            "sales_delta": F.col("sales_y2") - sales_y1,
            "commodity_sales": F.sum(sales_y1 + F.col("sales_y2")).over(
                Window.partitionBy("commodity_desc")
            ),
        }
    ).withColumn("ranking", F.explode(eligible_rankings))
    ranking = F.col("ranking")
    rate_sort_key = fraction_sort_key(
        F.when(ranking == "fastest_growth", -sales_delta).otherwise(sales_delta),
        sales_y1,
    )
    order_by = [
        F.when(ranking == "largest_loss", sales_delta),
        F.when(ranking != "largest_loss", rate_sort_key),
        "commodity_desc",
    ]
    metric_cols = [
        "households",
        "sales_y1",
        "sales_y2",
        "sales_delta",
        "growth",
        "commodity_sales",
    ]
    return top_k(
        candidates.select("ranking", "commodity_desc", *metric_cols),
        order_by,
        k,
        ["ranking"],
    )


def department_concentration(
    sales: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` departments by sales, with their share of total sales.

    The total includes sales of products missing from `products`.
    """
    departments = (
        _aggregate_sales_by_product(sales)
        .join(products, "product_id")
        .groupBy("department")
        .agg(sum_or_zero("sales").alias("total_sales"))
    )
    top_departments = top_k(departments, [F.desc("total_sales"), "department"], k)
    return attach_totals(
        top_departments, sales.agg(F.sum("sales_value").alias("all_sales"))
    ).select(
        *top_departments.columns,
        safe_divide("total_sales", "all_sales").alias("share"),
        safe_divide(running_total("total_sales", [], "rank"), "all_sales").alias(
            "cumulative_share"
        ),
    )


def top_commodities(
    sales: DataFrame,
    products: DataFrame,
    k: int = 10,
    exclude: Sequence[str] = NON_MERCHANDISE,
) -> DataFrame:
    """Return the top `k` commodities by sales for each of two scopes.

    Scope 'all' covers every row of `products`; 'merchandise' omits placeholders and commodities in `exclude`.
    """
    is_merchandise = F.col("has_real_category") & ~F.col("commodity_desc").isin(
        list(exclude)
    )
    scopes = F.when(is_merchandise, F.lit(["all", "merchandise"])).otherwise(
        F.lit(["all"])
    )
    commodities = (
        _aggregate_sales_by_product(sales)
        .join(products, "product_id")
        .withColumn("scope", F.explode(scopes))
        .groupBy("scope", "commodity_desc")
        .agg(sum_or_zero("sales").alias("total_sales"))
    )
    return top_k(commodities, [F.desc("total_sales"), "commodity_desc"], k, ["scope"])


def private_label_share(
    sales: DataFrame, products: DataFrame, group_col: str = "department"
) -> DataFrame:
    """Compute the private-label share of sales and of buying households, grouped by product column `group_col`."""
    is_private = F.col("is_private_brand")
    household_spend = (
        with_product(sales, products, group_col, "is_private_brand")
        .groupBy("household_key", group_col)
        .agg(
            F.sum("sales_value").alias("spend"),
            sum_where("sales_value", is_private).alias("private_spend"),
            F.bool_or(is_private).alias("buys_private"),
        )
    )
    total_sales = sum_or_zero("spend")
    private_sales = sum_or_zero("private_spend")
    buyer_count = F.count("*")
    private_buyer_count = F.count_if("buys_private")
    return household_spend.groupBy(group_col).agg(
        total_sales.alias("total_sales"),
        private_sales.alias("private_sales"),
        safe_divide(private_sales, total_sales).alias("sales_share"),
        buyer_count.alias("households"),
        private_buyer_count.alias("private_households"),
        safe_divide(private_buyer_count, buyer_count).alias("household_share"),
    )


def product_catalog_profile(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return a one-row summary of hierarchy and manufacturer cardinality, brand mix and products sold."""
    distinct_counts = products.agg(
        F.count_distinct("department").alias("departments"),
        F.count_distinct("commodity_desc").alias("commodities"),
        F.count_distinct("sub_commodity_desc").alias("sub_commodities"),
        F.count_distinct("manufacturer").alias("manufacturers"),
    )
    product_mix = membership_flag(products, sales, ["product_id"], "is_sold").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("brand") == NATIONAL_BRAND).alias("national_products"),
        F.count_if("is_private_brand").alias("private_products"),
        F.count_if(~F.col("brand").isin(*BRANDS)).alias("other_brand_products"),
        safe_divide(F.count_if("is_private_brand"), F.count("*")).alias(
            "private_share"
        ),
        F.count_if("is_sold").alias("sold_products"),
    )
    return align_aggregates([distinct_counts, product_mix]).select(
        "products", *distinct_counts.columns, *product_mix.columns[1:]
    )


def _aggregate_sales_by_product(sales: DataFrame) -> DataFrame:
    """Sum sales per product. Pre-aggregating avoids skew from hot keys in the product join."""
    return sales.groupBy("product_id").agg(F.sum("sales_value").alias("sales"))
