"""Tables for the category winners and losers page, filtered to rows where `has_real_category` is true."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.categories import (
    commodity_trend_matrix,
    fastest_moving_commodities,
)
from tillhouse.dashboard.data import SLICER_COLUMNS, DashboardData


def category_kpis(data: DashboardData) -> DataFrame:
    """Return the KPI cards: total sales for each slicer selection, and sales per year."""
    return data.cards(
        data.per_state(_sales(data), total_sales=F.sum("sales")),
        data.both_years(_sales(data)),
    )


def commodity_growth_by_trend(data: DashboardData) -> DataFrame:
    """Return commodity growth pivoted by trend. Selecting a trend leaves the other trend columns null."""
    dated_sales_df = _sales(data).dropna(subset="year_label")
    return commodity_trend_matrix(
        data.both_years(dated_sales_df, "commodity_desc", "hh_trend"),
        within=SLICER_COLUMNS,
    )


def fastest_growing_commodities(data: DashboardData) -> DataFrame:
    """Return the 20 fastest-growing commodities among growing households; empty if another trend is selected."""
    return _get_fastest_moving_commodities(data, "Growing")


def fastest_declining_commodities(data: DashboardData) -> DataFrame:
    """Return the 20 fastest-declining commodities among declining households; empty if another trend is selected."""
    return _get_fastest_moving_commodities(data, "Declining")


def department_y2_sales(data: DashboardData) -> DataFrame:
    """Return year 2 sales by department."""
    return (
        data.both_years(_sales(data), "department")
        .drop("sales_y1")
        .dropna(subset="sales_y2")
    )


def _sales(data: DashboardData) -> DataFrame:
    return data.category_sales.where("has_real_category")


def _get_fastest_moving_commodities(data: DashboardData, trend: str) -> DataFrame:
    cohort_yoy_df = data.both_years(
        _sales(data).where(F.col("hh_trend") == trend), "commodity_desc", "hh_trend"
    )
    return fastest_moving_commodities(cohort_yoy_df, within=SLICER_COLUMNS).drop(
        "hh_trend"
    )


TABLES = (
    category_kpis,
    commodity_growth_by_trend,
    fastest_growing_commodities,
    fastest_declining_commodities,
    department_y2_sales,
)
