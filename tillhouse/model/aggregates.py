"""The four aggregate tables stored alongside the dimensional model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.codes import UNKNOWN
from tillhouse.functions.calendar import in_full_year
from tillhouse.functions.numeric import (
    or_zero,
    ratio_if_positive,
    sum_or_zero,
    sum_where,
)
from tillhouse.functions.trend import classify_trend
from tillhouse.model.campaign_windows import campaign_windows, household_pre_post_spend
from tillhouse.model.facts import PRODUCT_WEEK_KEY
from tillhouse.operators.aggregation import complete_panel
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import position
from tillhouse.operators.sizing import (
    broadcast_if_enabled,
    repartition_by_size,
    estimate_narrow_row_partitions,
)
from tillhouse.settings import DEFAULT_SETTINGS, Settings

YEARS = (1, 2)


def with_product(
    sales: DataFrame,
    products: DataFrame,
    *columns: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join product columns on `product_id`. The default inner join drops rows with no matching product."""
    return lookup(
        sales, products.select("product_id", *columns), ["product_id"], how, tasks=tasks
    )


def with_department(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add `department` to every row, defaulting to '(unknown)' for unmatched products."""
    return with_product(sales, products, "department", how="left").fillna(
        {"department": UNKNOWN}
    )


def assign_category_ids(
    products: DataFrame, category_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign a surrogate key, `category_no`, to shuffle in place of `category_cols`.

    Returns two lookup tables: `product_id` to `category_no`, and `category_no` to `category_cols`.
    Intended for departments and commodities, whose cardinality doesn't grow with sales volume.
    """
    product_labels = products.select(
        "product_id", F.struct(*category_cols).alias("_labels")
    )
    category_ids = (
        product_labels.select("_labels")
        .distinct()
        .withColumn("category_no", position(["_labels"]))
    )
    product_categories = product_labels.join(
        broadcast_if_enabled(category_ids), "_labels"
    ).drop("_labels")
    return product_categories, category_ids.select("category_no", "_labels.*")


def agg_commodity_cohort_yoy(
    sales: DataFrame, products: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate yearly buyers, sales and units by commodity, department and household trend.

    Placeholder categories and unmatched products are excluded.
    """
    categorized_products = products.where("has_real_category")
    return _cohort_yoy(
        sales, categorized_products, ["commodity_desc", "department"], settings
    )


def agg_dept_yoy_by_cohort(
    sales: DataFrame, products: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate yearly sales by department and household trend, including placeholder categories."""
    return _aggregate_by_department(
        _cohort_yoy(sales, products, ["department"], settings)
    )


def category_cohort_years(
    sales: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    households: DataFrame | None = None,
) -> DataFrame:
    """Pre-aggregate sales in one pass into a small table from which `split_cohort_years` derives both cohort aggregates.

    Args:
        households: The stored `dim_household` for these sales, if available. Reusing its trends avoids a shuffle.
    """
    return _cohort_yoy(
        sales,
        products,
        ["commodity_desc", "department", "has_real_category"],
        settings,
        households,
    )


def split_cohort_years(cohort_totals: DataFrame) -> dict[str, DataFrame]:
    """Derive both cohort aggregates from the output of `category_cohort_years`, keyed by table name."""
    return {
        "agg_commodity_cohort_yoy": cohort_totals.where("has_real_category").drop(
            "has_real_category"
        ),
        "agg_dept_yoy_by_cohort": _aggregate_by_department(cohort_totals),
    }


def _aggregate_by_department(cohort_totals: DataFrame) -> DataFrame:
    yearly_sums = [F.sum(name).alias(name) for name in ("sales_y1", "sales_y2")]
    return _with_yoy_delta(
        cohort_totals.groupBy("department", "hh_trend").agg(*yearly_sums)
    )


def _with_yoy_delta(yearly_totals: DataFrame) -> DataFrame:
    delta = F.col("sales_y2") - F.col("sales_y1")
    return yearly_totals.withColumns(
        {"sales_delta": delta, "sales_delta_pct": ratio_if_positive(delta, "sales_y1")}
    )


def _cohort_yoy(
    sales: DataFrame,
    products: DataFrame,
    category_cols: Sequence[str],
    settings: Settings,
    households: DataFrame | None = None,
) -> DataFrame:
    """Aggregate yearly buyers, sales and units by category and household trend.

    Pre-aggregating by household and category avoids a distinct count of buyers and skew from large households.
    Without `households`, trends are derived from the same sums, so lines with no match in `products` are
    kept until the trends have been computed.
    """
    in_year = {year: in_full_year("day", year, settings) for year in YEARS}
    product_categories, category_labels = assign_category_ids(products, category_cols)
    group_cols = ("household_key", "category_no")
    year_no = F.col("year_no")
    sales_lines = sales.where(in_year[1] | in_year[2]).select(
        "household_key",
        "sales_value",
        "quantity",
        "product_id",
        F.when(in_year[1], 1).otherwise(2).alias("year_no"),
    )
    num_partitions = estimate_narrow_row_partitions(sales_lines)
    categorized_sales = with_product(
        sales_lines, product_categories, "category_no", how="left", tasks=num_partitions
    ).drop("product_id")
    household_totals = (
        repartition_by_size(categorized_sales, *group_cols, tasks=num_partitions)
        .groupBy(*group_cols)
        .agg(
            *[F.bool_or(year_no == year).alias(f"bought_y{year}") for year in YEARS],
            *[
                sum_where("sales_value", year_no == year).alias(f"sales_y{year}")
                for year in YEARS
            ],
            *[
                sum_where("quantity", year_no == year).alias(f"units_y{year}")
                for year in YEARS
            ],
        )
    )
    if households is None:
        cohorts = _with_derived_trend(household_totals, settings, num_partitions)
    else:
        trends = households.select("household_key", "hh_trend")
        cohorts = lookup(
            household_totals,
            trends,
            ["household_key"],
            source=sales,
            tasks=num_partitions,
        )
    return _with_yoy_delta(
        cohorts.join(broadcast_if_enabled(category_labels), "category_no")
        .groupBy(*category_cols, "hh_trend")
        .agg(
            *[
                F.count_if(f"bought_y{year}").alias(f"households_y{year}")
                for year in YEARS
            ],
            *[
                sum_or_zero(name).alias(name)
                for name in ("sales_y1", "sales_y2", "units_y1", "units_y2")
            ],
        )
    )


def _with_derived_trend(
    yearly_totals: DataFrame, settings: Settings, tasks: int
) -> DataFrame:
    """Add `hh_trend` based on each household's total yearly spend.

    Summing the sums widens the decimal to maximum precision, where Spark would round the trend
    threshold to cents, so the result is cast back to the input type.
    """
    household_window = Window.partitionBy("household_key")
    sales_type = yearly_totals.schema["sales_y1"].dataType
    return (
        repartition_by_size(yearly_totals, "household_key", tasks=tasks)
        .withColumns(
            {
                f"spend_y{year}": F.sum(f"sales_y{year}")
                .over(household_window)
                .cast(sales_type)
                for year in YEARS
            }
        )
        .withColumn("hh_trend", classify_trend("spend_y1", "spend_y2", settings))
    )


def agg_household_campaign_lift(
    sales: DataFrame,
    households: DataFrame,
    campaigns: DataFrame,
    mailings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each household's pre/post spend around every campaign start, for both recipients and controls."""
    windows = campaign_windows(campaigns, settings)
    flag_cols = ("has_complete_post_window", "extends_past_observation")
    panel = complete_panel(
        entities=households.select("household_key"),
        events=windows.select("campaign", "campaign_type", *flag_cols),
        cells=household_pre_post_spend(sales, windows, mailings),
    )
    pre_spend = or_zero("pre_spend")
    post_spend = or_zero("post_spend")
    return panel.select(
        "household_key",
        "campaign",
        "campaign_type",
        F.coalesce("exposed", F.lit(False)).alias("exposed"),
        pre_spend.alias("pre_spend"),
        post_spend.alias("post_spend"),
        (post_spend - pre_spend).alias("spend_delta"),
        *flag_cols,
    )


def agg_promo_sales_weekly(sales: DataFrame, weekly_promotions: DataFrame) -> DataFrame:
    """Aggregate sales by product and booked week, and join the display and mailer columns.

    Weeks with sales but no promotion default to false and 0; promoted weeks with no sales are omitted.
    The sums, the distinct basket count and the join all reuse a single shuffle of the sales lines.
    """
    sales_lines = repartition_by_size(
        sales.select(*PRODUCT_WEEK_KEY, "basket_id", "sales_value", "quantity"),
        *PRODUCT_WEEK_KEY,
    )
    weekly_sales = sales_lines.groupBy(*PRODUCT_WEEK_KEY).agg(
        sum_or_zero("sales_value").alias("sales"),
        F.sum("quantity").alias("units"),
        F.count_distinct("basket_id").alias("baskets"),
    )
    promo_cols = [
        name for name in weekly_promotions.columns if name not in PRODUCT_WEEK_KEY
    ]
    return (
        weekly_sales.join(
            weekly_promotions.hint("merge"), list(PRODUCT_WEEK_KEY), "left"
        )
        .fillna(False, promo_cols)
        .fillna(0, promo_cols)
    )
