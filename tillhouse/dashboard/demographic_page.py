"""Tables for the demographic profile page, filtered to surveyed households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import INCOME_BRACKETS
from tillhouse.dashboard.data import PROFILE_COLUMNS, SLICER_COLUMNS, DashboardData
from tillhouse.functions.numeric import safe_divide
from tillhouse.functions.text import label_sort_key
from tillhouse.operators.aggregation import (
    expand_grouping_sets,
    label_grouping_sets,
    share_of_total,
)


def surveyed_household_kpis(data: DashboardData) -> DataFrame:
    """Return the KPI cards: active surveyed households, their mean spend and their mean basket value."""
    return data.cards(
        _aggregate_household_spend(data),
        _aggregate_basket_value(data).drop("total_sales"),
    )


def spend_by_income(data: DashboardData) -> DataFrame:
    """Return spend per household by income bracket, with `income_order` as the sort key."""
    return _aggregate_household_spend(data, "income_desc").withColumn(
        "income_order", label_sort_key("income_desc", INCOME_BRACKETS)
    )


def basket_value_by_composition(data: DashboardData) -> DataFrame:
    """Return the mean basket value by household composition."""
    return _aggregate_basket_value(data, "hh_comp_desc")


def spend_by_age(data: DashboardData) -> DataFrame:
    """Return spend per household by age band."""
    return _aggregate_household_spend(data, "age_desc")


def department_share_by_income(data: DashboardData) -> DataFrame:
    """Return each department's share of sales within each income bracket."""
    sales_df = data.per_state(
        _get_surveyed_category_sales(data),
        "income_desc",
        "department",
        total_sales=F.sum("sales"),
    )
    return sales_df.withColumn(
        "share", share_of_total("total_sales", [*SLICER_COLUMNS, "income_desc"])
    )


def sales_drilldown(data: DashboardData) -> DataFrame:
    """Return a sales cube over income, composition, age and department; `split_by` names the grouping set."""
    dimensions = (*PROFILE_COLUMNS, "department")
    base_df = data.per_state(
        _get_surveyed_category_sales(data), *dimensions, sales=F.sum("sales")
    )
    cube_df = (
        expand_grouping_sets(base_df, dimensions)
        .groupBy(*SLICER_COLUMNS, *dimensions)
        .agg(F.sum("sales").alias("total_sales"))
    )
    return label_grouping_sets(cube_df, dimensions).select(
        *SLICER_COLUMNS, "split_by", *dimensions, "total_sales"
    )


def _get_surveyed_category_sales(data: DashboardData) -> DataFrame:
    return data.category_sales.where("has_demographics")


def _aggregate_household_spend(data: DashboardData, *by: str) -> DataFrame:
    return data.spend_per_household(data.household_years.where("has_demographics"), *by)


def _aggregate_basket_value(data: DashboardData, *by: str) -> DataFrame:
    baskets_df = data.surveyed_baskets
    totals_df = data.per_state(
        baskets_df,
        *by,
        total_baskets=F.count_distinct("basket_id"),
        total_sales=F.sum("sales"),
    )
    return totals_df.withColumn(
        "avg_basket_value", safe_divide("total_sales", "total_baskets")
    )


TABLES = (
    surveyed_household_kpis,
    spend_by_income,
    basket_value_by_composition,
    spend_by_age,
    department_share_by_income,
    sales_drilldown,
)
