"""Tables for the spend trends page: how household spend changes over time. There is no page-level filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.households import top_households_by_delta
from tillhouse.dashboard.data import SLICER_COLUMNS, DashboardData
from tillhouse.functions.numeric import growth_rate, safe_divide, sum_where
from tillhouse.operators.joins import lookup

_TREND_COUNT_COLUMNS = {
    "hh_growing": "Growing",
    "hh_declining": "Declining",
    "hh_flat": "Flat",
}


def sales_measures(data: DashboardData) -> DataFrame:
    """Return all measures for this page. Yearly sales ignore the year slicer, and trend counts ignore both slicers."""
    baskets_df = lookup(
        data.trips,
        data.model.household_spend.select("household_key", "hh_trend"),
        ["household_key"],
    )
    sales_df = data.per_state(
        baskets_df,
        total_sales=F.sum("sales"),
        total_baskets=F.count_distinct("basket_id"),
        active_households=F.count_distinct("household_key"),
    )
    return _with_yearly_sales(data.cards(sales_df, _get_trend_counts(data))).select(
        *sales_df.columns,
        safe_divide("total_sales", "total_baskets").alias("avg_basket_value"),
        safe_divide("total_sales", "active_households").alias("spend_per_household"),
        "sales_y1",
        "sales_y2",
        "yoy_growth",
        *_TREND_COUNT_COLUMNS,
    )


def spend_trend_kpis(data: DashboardData) -> DataFrame:
    """Return the KPI cards: sales, year-over-year growth, and active, growing and declining household counts."""
    sales_df = data.per_state(
        data.household_years,
        total_sales=F.sum("sales"),
        active_households=F.count_distinct("household_key"),
    )
    kpis_df = _with_yearly_sales(data.cards(sales_df, _get_trend_counts(data)))
    return kpis_df.select(*sales_df.columns, "yoy_growth", "hh_growing", "hh_declining")


def households_by_trend(data: DashboardData) -> DataFrame:
    """Count households by trend."""
    return data.per_state(
        _get_cohort_sizes(data), "hh_trend", households=F.sum("households")
    )


def household_y1_vs_y2(data: DashboardData) -> DataFrame:
    """Return one row per household with its spend in both years. Only the trend slicer applies, as a filter on `hh_trend`."""
    return data.model.household_spend.select(
        "household_key", "spend_y1", "spend_y2", "hh_trend"
    )


def weekly_sales(data: DashboardData) -> DataFrame:
    """Return sales and active households per calendar week."""
    return data.weekly_sales.select(
        *SLICER_COLUMNS, "week_no", "total_sales", "active_households"
    )


def top_households(data: DashboardData) -> DataFrame:
    """Return the top 25 households by spend increase. Each is also in its trend's top 25, so prefiltering is safe."""
    spend_df = data.model.household_spend.withColumn("cohort", F.col("hh_trend"))
    candidates_df = top_households_by_delta(spend_df, within=["cohort"])
    return top_households_by_delta(
        data.under_slicers(candidates_df), within=SLICER_COLUMNS
    )


def _get_cohort_sizes(data: DashboardData) -> DataFrame:
    return data.model.household_spend.groupBy("hh_trend").agg(
        F.count("*").alias("households")
    )


def _get_trend_counts(data: DashboardData) -> DataFrame:
    counts = {
        name: sum_where("households", F.col("hh_trend") == trend)
        for name, trend in _TREND_COUNT_COLUMNS.items()
    }
    return data.per_state(_get_cohort_sizes(data), ignoring="hh_trend", **counts)


def _with_yearly_sales(kpis_df: DataFrame) -> DataFrame:
    """Add each year's `total_sales` and `yoy_growth` to all slicer states with the same trend selection."""
    trend_window = Window.partitionBy("trend_slicer")
    year_conditions = {
        f"sales_y{year}": F.col("year_slicer") == f"Y{year}" for year in (1, 2)
    }
    yearly_sums = {
        name: sum_where("total_sales", condition).over(trend_window)
        for name, condition in year_conditions.items()
    }
    return kpis_df.withColumns(yearly_sums).withColumn(
        "yoy_growth", growth_rate("sales_y1", "sales_y2")
    )


TABLES = (
    spend_trend_kpis,
    households_by_trend,
    household_y1_vs_y2,
    weekly_sales,
    top_households,
)
