"""Dimensional model definition: tables, keys, relationships, hierarchies and partitioning."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.calendar import period_index
from tillhouse.settings import DEFAULT_SETTINGS, DAYS_PER_WEEK, Settings

DIMENSION_KEYS = {
    "dim_date": "day_idx",
    "dim_household": "household_key",
    "dim_product": "product_id",
    "dim_store": "store_id",
    "dim_campaign": "campaign",
    "dim_coupon": "coupon_upc",
}
FACT_TABLES = (
    "fact_transactions",
    "fact_causal_weekly",
    "fact_coupon_redemption",
    "fact_campaign_received",
)
CORE_TABLES = (*DIMENSION_KEYS, *FACT_TABLES, "bridge_coupon_product")
AGGREGATE_TABLES = (
    "agg_commodity_cohort_yoy",
    "agg_dept_yoy_by_cohort",
    "agg_household_campaign_lift",
    "agg_promo_sales_weekly",
)

# Drill-down hierarchy levels, from coarsest to finest.
CALENDAR_LEVELS = ("year_idx", "quarter_idx", "month_idx", "week_no", "day_idx")
CATEGORY_LEVELS = ("department", "commodity_desc", "sub_commodity_desc")
HIERARCHIES = {
    "dim_date": {"calendar": CALENDAR_LEVELS},
    "dim_product": {"category": CATEGORY_LEVELS},
}


class Relationship(NamedTuple):
    """A many-to-one relationship. Filters propagate only from parent to child."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


RELATIONSHIPS = (
    Relationship(
        "fact_transactions", "household_key", "dim_household", "household_key"
    ),
    Relationship("fact_transactions", "product_id", "dim_product", "product_id"),
    Relationship("fact_transactions", "store_id", "dim_store", "store_id"),
    Relationship("fact_transactions", "day", "dim_date", "day_idx"),
    Relationship("fact_causal_weekly", "product_id", "dim_product", "product_id"),
    Relationship("fact_causal_weekly", "week_no", "dim_date", "week_no"),
    Relationship(
        "fact_coupon_redemption", "household_key", "dim_household", "household_key"
    ),
    Relationship("fact_coupon_redemption", "coupon_upc", "dim_coupon", "coupon_upc"),
    Relationship("fact_coupon_redemption", "campaign", "dim_campaign", "campaign"),
    Relationship("fact_coupon_redemption", "day", "dim_date", "day_idx"),
    Relationship(
        "fact_campaign_received", "household_key", "dim_household", "household_key"
    ),
    Relationship("fact_campaign_received", "campaign", "dim_campaign", "campaign"),
    Relationship("bridge_coupon_product", "coupon_upc", "dim_coupon", "coupon_upc"),
    Relationship("bridge_coupon_product", "product_id", "dim_product", "product_id"),
)


def sales_partition(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Compute a sales line's partition from its day's period and a hash bucket of `basket_id`.

    Out-of-range days are clamped to one overflow period at each end.
    """
    bucket = F.pmod(F.hash("basket_id"), F.lit(settings.basket_buckets))
    return _day_partition(F.col("day"), settings) * settings.basket_buckets + bucket


def sales_partition_range(
    first_day: int, last_day: int, settings: Settings = DEFAULT_SETTINGS
) -> tuple[Column, Column]:
    """Return the first and last partitions that can contain sales in the given day range."""
    first_offset, last_offset = (
        _day_partition(F.lit(day), settings) * settings.basket_buckets
        for day in (first_day, last_day)
    )
    return first_offset, last_offset + (settings.basket_buckets - 1)


def week_partition(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Compute a row's partition from the first day of its `week_no`."""
    week = F.least(F.greatest("week_no", F.lit(0)), F.lit(settings.last_day))
    return _day_partition((week - 1) * DAYS_PER_WEEK + 1, settings)


def _day_partition(day: Column, settings: Settings) -> Column:
    period = period_index(F.greatest(day, F.lit(0)), settings.partition_days)
    return F.least(period, F.lit(settings.periods(settings.partition_days) + 1))
