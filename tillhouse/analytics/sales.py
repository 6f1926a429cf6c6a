"""Chain-wide sales KPIs and time-based aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bitsets import bitset_mask, bitset_block_index
from tillhouse.functions.calendar import day_of_period, in_observed_year, period_index
from tillhouse.functions.numeric import (
    or_zero,
    ratio_if_positive,
    safe_divide,
    sum_or_zero,
    sum_where,
)
from tillhouse.functions.trend import classify_trend
from tillhouse.model.dimensions import spend_and_tenure
from tillhouse.model.layout import CALENDAR_LEVELS
from tillhouse.operators.aggregation import sums_with_distinct_count
from tillhouse.operators.hierarchy import hierarchy_rollup
from tillhouse.settings import DEFAULT_SETTINGS, DAYS_PER_WEEK, Settings

# Maps each additive measure to its source column in the sales fact table.
SALES_SUMS = {
    "total_sales": "sales_value",
    "gross_sales": "gross_sales",
    "total_discount": "total_disc",
    "retail_discount": "retail_disc",
    "coupon_discount": "coupon_disc",
    "match_discount": "coupon_match_disc",
    "total_units": "quantity",
}


def headline_kpis(
    sales_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of net and gross sales, discounts, and basket, household and trend counts.

    All KPIs are computed in a single pass. `gross_sales` excludes lines with a null amount, while
    `gross_from_totals` sums each amount column independently, so their difference shows the impact of nulls.
    """
    # Explode each line into two rows: one keyed by household, which keeps the amounts, and one keyed
    # by basket bitset block, with null amounts, for the distinct basket count.
    is_household = F.col("is_household")
    trend = classify_trend("spend_y1", "spend_y2", settings)
    partial_agg_df = (
        sales_df.withColumn("is_household", F.explode(F.lit([True, False])))
        .withColumns(
            {
                column: F.when(is_household, F.col(column))
                for column in SALES_SUMS.values()
            }
        )
        .groupBy(
            is_household,
            F.when(is_household, F.col("household_key")).otherwise(
                bitset_block_index("basket_id")
            ),
        )
        .agg(
            F.bit_or(bitset_mask("basket_id")).alias("basket_mask"),
            *[F.sum(column).alias(name) for name, column in SALES_SUMS.items()],
            *spend_and_tenure(settings),
        )
    )
    totals_df = partial_agg_df.agg(
        *[sum_where(name, is_household).alias(name) for name in SALES_SUMS],
        sum_or_zero(F.bit_count("basket_mask"), ~is_household).alias("total_baskets"),
        F.count_if(is_household).alias("active_households"),
        F.count_if(is_household & (trend == "Growing")).alias("hh_growing"),
        F.count_if(is_household & (trend == "Declining")).alias("hh_declining"),
    )
    discount_columns = ("retail_discount", "coupon_discount", "match_discount")
    return totals_df.select(
        "total_sales",
        "gross_sales",
        sum(map(or_zero, discount_columns), or_zero("total_sales")).alias(
            "gross_from_totals"
        ),
        "total_discount",
        *discount_columns,
        safe_divide(F.col("gross_sales") - F.col("total_sales"), "gross_sales").alias(
            "discount_rate"
        ),
        "total_units",
        "total_baskets",
        "active_households",
        safe_divide("total_sales", "total_baskets").alias("avg_basket_value"),
        safe_divide("total_sales", "active_households").alias("spend_per_household"),
        "hh_growing",
        "hh_declining",
    )


def daily_sales(sales_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Join daily sales and basket counts to the date dimension, filling days without sales with 0."""
    daily_totals_df = sales_df.groupBy(F.col("day").alias("day_idx")).agg(
        F.sum("sales_value").alias("total_sales"),
        F.count_distinct("basket_id").alias("total_baskets"),
    )
    return dates_df.join(daily_totals_df, "day_idx", "left").fillna(
        0, ["total_sales", "total_baskets"]
    )


def yoy_trajectory(
    sales_df: DataFrame, dates_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare weekly sales year over year, numbering weeks from the first day of each year.

    `growth` is null unless the week has the same number of days in both years.
    """
    week_of_year = period_index(
        day_of_period("day_idx", settings.year_days), DAYS_PER_WEEK
    )
    in_year1, in_year2 = (
        in_observed_year("day_idx", year, settings) for year in (1, 2)
    )
    weekly_df = (
        daily_sales(sales_df, dates_df)
        .groupBy(week_of_year.alias("week_of_year"))
        .agg(
            F.count_if(in_year1).alias("days_y1"),
            F.count_if(in_year2).alias("days_y2"),
            sum_or_zero("total_sales", in_year1).alias("sales_y1"),
            sum_or_zero("total_sales", in_year2).alias("sales_y2"),
        )
    )
    growth = ratio_if_positive(F.col("sales_y2") - F.col("sales_y1"), "sales_y1")
    return weekly_df.withColumn(
        "growth", F.when(F.col("days_y1") == F.col("days_y2"), growth)
    )


def calendar_rollup(sales_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Roll up sales, units, baskets and households at every calendar level, from grand total to day.

    Periods are not strictly nested, so a week or month can be split across two parents, with each
    row covering only that parent's days. Calendar columns below a row's `level` are set to 0.
    """
    return hierarchy_rollup(
        sales_df.withColumnRenamed("day", "day_idx").drop("week_no"),
        dates_df,
        "day_idx",
        CALENDAR_LEVELS,
        sums={"total_sales": F.col("sales_value"), "total_units": F.col("quantity")},
        distinct={"total_baskets": "basket_id", "active_households": "household_key"},
    ).fillna(0, CALENDAR_LEVELS)


def basket_rollup(sales_df: DataFrame) -> DataFrame:
    """Aggregate to one row per shopping trip. A basket recorded on two days or in two stores yields two rows."""
    trip_keys = ("basket_id", "household_key", "day", "store_id")
    sums = {
        "units": "quantity",
        "sales": "sales_value",
        "total_disc": "total_disc",
        "gross_sales": "gross_sales",
    }
    trips_df = sums_with_distinct_count(
        sales_df,
        trip_keys,
        {"line_count": F.lit(1), **sums},
        "product_id",
        "product_count",
    )
    return trips_df.select(*trip_keys, "line_count", "product_count", *sums)


def sales_by_hour(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales and baskets by hour of day. Out-of-range hours are kept as separate rows."""
    return (
        sales_df.groupBy("trans_hour")
        .agg(
            F.sum("sales_value").alias("total_sales"),
            F.count_distinct("basket_id").alias("total_baskets"),
        )
        .withColumn("avg_basket_value", safe_divide("total_sales", "total_baskets"))
    )
