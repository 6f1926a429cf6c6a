"""Predefined measure queries over a data directory, with monetary columns cast to double."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.measures import slicing
from tillhouse.model.tables import open_model
from tillhouse.operators.frames import to_report_types

# Measures used by the dashboard's cards and charts.
CORE_MEASURES = (
    "total_sales",
    "gross_sales",
    "total_units",
    "total_baskets",
    "active_households",
    "avg_basket_value",
    "spend_per_household",
    "total_discount",
    "discount_rate",
    "sales_y1",
    "sales_y2",
    "yoy_growth",
    "hh_growing",
    "hh_declining",
    "hh_flat",
    "exposed_sales",
    "unexposed_sales",
    "marketing_lift",
    "coupons_redeemed",
    "households_redeeming",
    "redemption_rate",
    "weeks_on_display",
    "weeks_in_mailer",
)

_CLEAN_DATA_FILTERS = {
    "has_real_category": True,
    "extends_past_observation": False,
    "year_idx": (1, 2),
}


def slice_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = CORE_MEASURES,
    by: Sequence[str] = ("department", "year_idx"),
    filters: Mapping[str, Any] = _CLEAN_DATA_FILTERS,
) -> DataFrame:
    """Evaluate measures, grouped and filtered by the given dimension columns.

    Defaults to the core measures by department and year, excluding placeholder categories,
    campaigns that extend past the observation period, and days outside the calendar.
    """
    return to_report_types(
        slicing.slice_measures(open_model(spark, data_dir), measures, by, filters)
    )


def campaign_measures_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach, exposed/unexposed sales and pre/post sales by campaign and trend cohort.

    Recipients with no purchases have no trend and are grouped under a null `hh_trend`.
    Mailings with no match in the campaign dimension are grouped under a null `campaign`.
    """
    reach_measures = (
        "households_receiving_campaign",
        "exposed_sales",
        "unexposed_sales",
    )
    pre_post_measures = ("sales_pre", "sales_post", "pre_post_lift")
    return slice_measures(
        spark,
        data_dir,
        (*reach_measures, *pre_post_measures),
        ("campaign", "hh_trend"),
        {},
    )


def department_discounts_and_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounts, sales trend and cohort growth by department.

    Households are classified as growing or declining by their spend within each department.
    """
    discount_measures = (
        "retail_discount",
        "coupon_discount",
        "match_discount",
        "gross_from_totals",
    )
    growth_measures = (
        "dynamic_trend",
        "growth_among_growing",
        "growth_among_declining",
    )
    return slice_measures(
        spark, data_dir, (*discount_measures, *growth_measures), ("department",), {}
    )
