"""Tables for the marketing impact page, excluding campaigns that end after the observation period.

The filter applies to mailings and redemptions but not to household-level flags, so the funnel
and the rate denominators include all campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.marketing import marketing_lift, observed_campaigns
from tillhouse.codes import UNKNOWN
from tillhouse.dashboard.data import SLICER_COLUMNS, DashboardData
from tillhouse.functions.calendar import year_label
from tillhouse.functions.numeric import safe_divide, sum_where
from tillhouse.functions.text import label_sort_key
from tillhouse.operators.aggregation import align_aggregates
from tillhouse.operators.joins import lookup

# Maps each engagement funnel stage to its count column.
_FUNNEL_STAGES = {
    "all": "households",
    "received a campaign": "reached_households",
    "redeemed a coupon": "redeemer_households",
}


def marketing_impact_kpis(data: DashboardData) -> DataFrame:
    """Return the KPI cards: exposed and unexposed sales, raw lift, redeeming households and redemption rate."""
    is_exposed = F.col("exposed")
    reached_count = F.col("reached_households")
    sales_df = data.per_state(
        data.household_years,
        exposed_sales=sum_where("sales", is_exposed),
        unexposed_sales=sum_where("sales", ~is_exposed),
    )
    redeemer_counts_df = data.per_state(
        _get_redemptions(data), households_redeeming=F.count_distinct("household_key")
    )
    lift = marketing_lift(
        "exposed_sales",
        reached_count,
        "unexposed_sales",
        F.col("households") - reached_count,
    )
    return data.cards(
        sales_df, redeemer_counts_df, _aggregate_funnel_counts(data)
    ).select(
        *sales_df.columns,
        lift.alias("marketing_lift"),
        "households_redeeming",
        safe_divide("households_redeeming", reached_count).alias("redemption_rate"),
    )


def spend_by_exposure(data: DashboardData) -> DataFrame:
    """Return spend per household, split by whether the household ever received a campaign."""
    return data.spend_per_household(data.household_years, "received_any_campaign")


def exposed_sales_by_campaign_type(data: DashboardData) -> DataFrame:
    """Return recipient sales by campaign type, counting each household once per type."""
    recipients_df = data.observed_mailings.fillna({"campaign_type": UNKNOWN}).select(
        "household_key", "campaign_type"
    )
    return data.spend_per_household(
        data.household_years.join(recipients_df.distinct(), "household_key"),
        "campaign_type",
    )


def weekly_exposed_sales(data: DashboardData) -> DataFrame:
    """Return sales of exposed and unexposed households per calendar week."""
    return data.weekly_sales.select(
        *SLICER_COLUMNS, "week_no", "exposed_sales", "unexposed_sales"
    )


def engagement_funnel(data: DashboardData) -> DataFrame:
    """Count all households, campaign recipients and coupon redeemers; each stage is counted independently."""
    count_cols = [
        F.col(count_col).alias(stage) for stage, count_col in _FUNNEL_STAGES.items()
    ]
    stages_df = data.cards(_aggregate_funnel_counts(data)).unpivot(
        list(SLICER_COLUMNS), count_cols, "stage", "households"
    )
    return stages_df.select(
        *SLICER_COLUMNS,
        label_sort_key("stage", list(_FUNNEL_STAGES)).alias("stage_no"),
        "stage",
        "households",
    )


def campaign_scorecard(data: DashboardData) -> DataFrame:
    """Return each campaign's type, start day, duration, redemption count and recipient sales."""
    campaigns_df = observed_campaigns(data.model.dim_campaign)
    recipients_df = data.household_years.join(data.observed_mailings, "household_key")
    metric_dfs = [
        data.under_slicers(
            campaigns_df.select(
                "campaign", "campaign_type", "start_day", "duration_days"
            )
        ),
        data.per_state(
            _get_redemptions(data), "campaign", coupons_redeemed=F.count("*")
        ),
        data.per_state(recipients_df, "campaign", exposed_sales=F.sum("sales")),
    ]
    return align_aggregates(metric_dfs, [*SLICER_COLUMNS, "campaign"]).fillna(
        0, "coupons_redeemed"
    )


def _aggregate_funnel_counts(data: DashboardData) -> DataFrame:
    cohorts_df = data.model.dim_household.groupBy("hh_trend").agg(
        F.count("*").alias("households"),
        F.count_if("received_any_campaign").alias("reached_households"),
        F.count_if("redeemed_any_coupon").alias("redeemer_households"),
    )
    return data.per_state(
        cohorts_df,
        **{count_col: F.sum(count_col) for count_col in _FUNNEL_STAGES.values()},
    )


def _get_redemptions(data: DashboardData) -> DataFrame:
    """Return redemptions of observed campaigns. Households without sales appear only when no trend is selected."""
    model = data.model
    return (
        lookup(
            model.fact_coupon_redemption,
            observed_campaigns(model.dim_campaign),
            ["campaign"],
            "left_semi",
        )
        .transform(
            lookup,
            model.household_spend.select("household_key", "hh_trend"),
            ["household_key"],
            "left",
        )
        .withColumn("year_label", year_label("day", model.settings))
    )


TABLES = (
    marketing_impact_kpis,
    spend_by_exposure,
    exposed_sales_by_campaign_type,
    weekly_exposed_sales,
    engagement_funnel,
    campaign_scorecard,
)
