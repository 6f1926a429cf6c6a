"""Household spend trends and cohort analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import TRENDS
from tillhouse.functions.calendar import in_observed_year, is_observed, period_index
from tillhouse.functions.numeric import (
    exact_mean,
    growth_rate,
    or_zero,
    safe_divide,
    sum_or_zero,
)
from tillhouse.functions.trend import dynamic_trend
from tillhouse.model.aggregates import with_product
from tillhouse.model.campaign_windows import daily_spend
from tillhouse.operators.aggregation import share_of_total
from tillhouse.operators.frames import create_label_df
from tillhouse.operators.ranking import top_k
from tillhouse.operators.temporal import running_total
from tillhouse.settings import DEFAULT_SETTINGS, DAYS_PER_WEEK, Settings


def trend_cohort_profile(households: DataFrame) -> DataFrame:
    """Return the size, share and mean yearly spend of all six trend cohorts, including empty ones."""
    cohorts = households.groupBy("hh_trend").agg(
        F.count("*").alias("households"),
        exact_mean("spend_y1").alias("avg_spend_y1"),
        exact_mean("spend_y2").alias("avg_spend_y2"),
    )
    all_cohorts = create_label_df(households.sparkSession, "hh_trend", TRENDS).join(
        cohorts, "hh_trend", "left"
    )
    return all_cohorts.select(
        "hh_trend",
        or_zero("households").alias("households"),
        or_zero(share_of_total("households")).alias("share"),
        "avg_spend_y1",
        "avg_spend_y2",
    )


def top_households_by_delta(
    households: DataFrame, k: int = 25, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` households by spend increase from year 1 to year 2."""
    output_cols = (
        "household_key",
        "spend_y1",
        "spend_y2",
        "spend_delta",
        "spend_delta_pct",
        "hh_trend",
    )
    return top_k(
        households.select(*within, *output_cols),
        [F.desc("spend_delta"), "household_key"],
        k,
        within,
    )


def cohort_size_over_time(
    sales: DataFrame,
    households: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    period_col: str = "week_no",
    period_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Count active households per trend cohort and period, along with their share of the cohort."""
    household_periods = (
        sales.where(is_observed("day", settings))
        .select("household_key", period_index("day", period_days).alias(period_col))
        .distinct()
    )
    active_counts = (
        household_periods.join(
            households.select("household_key", "hh_trend"), "household_key"
        )
        .groupBy(period_col, "hh_trend")
        .agg(F.count("*").alias("active_households"))
    )
    all_periods = F.sequence(
        F.lit(1).cast("long"), F.lit(settings.periods(period_days))
    )
    active_share = safe_divide("active_households", "households")
    return (
        trend_cohort_profile(households)
        .withColumn(period_col, F.explode(all_periods))
        .join(active_counts, [period_col, "hh_trend"], "left")
        .fillna(0, "active_households")
        .select(
            period_col,
            "hh_trend",
            "active_households",
            active_share.alias("active_share"),
        )
    )


def household_running_spend(sales: DataFrame) -> DataFrame:
    """Return each household's spend per shopping day and its running total, inclusive of that day."""
    return (
        daily_spend(sales)
        .select("household_key", "day", or_zero("spend").alias("day_spend"))
        .withColumn(
            "running_spend", running_total("day_spend", ["household_key"], "day")
        )
    )


def household_category_trend(
    sales: DataFrame,
    products: DataFrame,
    category_col: str = "department",
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify each household's spend trend per value of `category_col`, independently of its overall trend."""
    return (
        with_product(sales.where(is_observed("day", settings)), products, category_col)
        .groupBy("household_key", category_col)
        .agg(
            sum_or_zero("sales_value", in_observed_year("day", 1, settings)).alias(
                "spend_y1"
            ),
            sum_or_zero("sales_value", in_observed_year("day", 2, settings)).alias(
                "spend_y2"
            ),
        )
        .withColumn("growth", growth_rate("spend_y1", "spend_y2"))
        .withColumn("trend", dynamic_trend("spend_y1", "spend_y2", settings))
    )
