"""Direct marketing reach and recipient spend metrics.

Campaigns mostly target households that are already high spenders, so these comparisons are
descriptive, not causal. See `lift` for estimates that adjust for this selection bias.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.households import household_running_spend
from tillhouse.codes import UNKNOWN
from tillhouse.functions.calendar import is_observed, period_index
from tillhouse.functions.numeric import (
    exact_mean,
    growth_rate,
    or_zero,
    safe_divide,
    sum_or_zero,
    sum_where,
)
from tillhouse.model.campaign_windows import (
    campaign_windows,
    daily_spend,
    join_pre_post_windows,
)
from tillhouse.model.dimensions import with_start_order
from tillhouse.operators.aggregation import align_aggregates, with_total_row
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import anti_join, lookup, membership_flag
from tillhouse.operators.temporal import asof_lookup
from tillhouse.settings import DEFAULT_SETTINGS, DAYS_PER_WEEK, Settings


def observed_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return the campaigns that end within the observation period."""
    return campaigns.where(~F.col("extends_past_observation"))


def unexposed_households(
    households: DataFrame, campaigns: DataFrame, received: DataFrame
) -> DataFrame:
    """Return the households that received none of `campaigns`, as candidates for an uncontaminated control group."""
    return anti_join(
        households,
        lookup(received, campaigns, ["campaign"], "left_semi"),
        ["household_key"],
    )


def marketing_lift(
    exposed_sales: Column | str,
    reached_count: Column | str,
    unexposed_sales: Column | str,
    unreached_count: Column | str,
) -> Column:
    """Return the relative lift in mean sales of reached households over unreached households."""
    return growth_rate(
        safe_divide(unexposed_sales, unreached_count),
        safe_divide(exposed_sales, reached_count),
    )


def marketing_kpis(
    sales: DataFrame, campaigns: DataFrame, received: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Compute the engagement funnel, exposed and unexposed sales, unadjusted lift and redemption rate.

    Returns one row for all campaigns and one for fully observed campaigns. The scope affects sales
    and redemptions, but not the household counts used as denominators.
    """
    observed_flags = observed_campaigns(campaigns).select(
        "campaign", F.lit(1).alias("observed")
    )

    def to_event_indicators(events: DataFrame, prefix: str) -> DataFrame:
        return lookup(events, observed_flags, ["campaign"], "left").select(
            "household_key",
            F.lit(1).alias(f"{prefix}_all"),
            F.col("observed").alias(f"{prefix}_observed"),
        )

    household_sales = _aggregate_sales_by_household(sales).withColumn("shops", F.lit(1))
    events = union_by_name(
        [
            household_sales,
            to_event_indicators(received, "sent"),
            to_event_indicators(redemptions, "redeemed"),
        ]
    )
    household_totals = events.groupBy("household_key").agg(
        *[F.sum(name).alias(name) for name in events.columns[1:]]
    )
    is_shopper = F.col("shops").isNotNull()
    shopper_count = F.count_if(is_shopper)
    reached_count = F.count_if(is_shopper & F.col("sent_all").isNotNull())

    def build_scope_metrics(scope: str) -> Column:
        is_exposed = F.col(f"sent_{scope}").isNotNull()
        exposed_sales = sum_where("sales", is_exposed)
        unexposed_sales = sum_where("sales", ~is_exposed)
        redeemer_count = F.count(f"redeemed_{scope}")
        return F.struct(
            F.lit(scope).alias("campaign_scope"),
            shopper_count.alias("households"),
            reached_count.alias("reached_households"),
            F.count_if(is_shopper & F.col("redeemed_all").isNotNull()).alias(
                "redeemer_households"
            ),
            exposed_sales.alias("exposed_sales"),
            unexposed_sales.alias("unexposed_sales"),
            marketing_lift(
                exposed_sales,
                reached_count,
                unexposed_sales,
                shopper_count - reached_count,
            ).alias("marketing_lift"),
            sum_or_zero(f"redeemed_{scope}").alias("coupons_redeemed"),
            redeemer_count.alias("households_redeeming"),
            safe_divide(redeemer_count, reached_count).alias("redemption_rate"),
        )

    return household_totals.agg(
        F.array(build_scope_metrics("all"), build_scope_metrics("observed")).alias(
            "scopes"
        )
    ).select(F.inline("scopes"))


def exposure_comparison(households: DataFrame) -> DataFrame:
    """Compare mean spend of recipients with non-recipients, and of redeeming with non-redeeming recipients."""
    is_exposed = F.col("received_any_campaign")
    has_redeemed = F.col("redeemed_any_coupon")
    cohorts = {
        "exposed": is_exposed,
        "unexposed": ~is_exposed,
        "redeemed": is_exposed & has_redeemed,
        "not_redeemed": is_exposed & ~has_redeemed,
    }
    baseline_cohorts = {"exposed": "unexposed", "redeemed": "not_redeemed"}

    def cohort_mean(column: str, cohort: str) -> Column:
        return exact_mean(F.when(cohorts[cohort], F.col(column)))

    def build_cohort_metrics(cohort: str) -> Column:
        spend_ratio = F.lit(None).cast("double")
        if cohort in baseline_cohorts:
            spend_ratio = safe_divide(
                cohort_mean("spend_total", cohort),
                cohort_mean("spend_total", baseline_cohorts[cohort]),
            )
        return F.struct(
            F.lit(cohort).alias("cohort"),
            F.count_if(cohorts[cohort]).alias("households"),
            *[
                cohort_mean(name, cohort).alias(f"avg_{name}")
                for name in ("spend_y1", "spend_y2", "spend_total")
            ],
            cohort_mean("basket_count", cohort).alias("avg_baskets"),
            spend_ratio.alias("spend_ratio"),
        )

    return households.agg(
        F.array(*map(build_cohort_metrics, cohorts)).alias("cohorts")
    ).select(F.inline("cohorts"))


def campaign_type_summary(
    sales: DataFrame, campaigns: DataFrame, received: DataFrame
) -> DataFrame:
    """Summarize campaigns by type, including the total sales of the households each type reached.

    Reach excludes campaigns that extend past the observation period. Households are deduplicated
    within each row, so the per-type rows do not sum to the total row.
    """
    labeled_campaigns = campaigns.fillna({"campaign_type": UNKNOWN})
    type_stats = with_total_row(
        labeled_campaigns,
        "campaign_type",
        [
            F.count("*").alias("campaigns"),
            F.min("duration_days").alias("min_duration"),
            F.max("duration_days").alias("max_duration"),
            F.min("start_day").alias("first_start"),
            F.max("end_day").alias("last_end"),
            F.count_if("extends_past_observation").alias("overrunning"),
        ],
    )
    group_keys = ["is_total", "campaign_type"]
    mailings = lookup(received, observed_campaigns(labeled_campaigns), ["campaign"])
    reach = (
        with_total_row(mailings, "campaign_type", [], within=["household_key"])
        .join(_aggregate_sales_by_household(sales), "household_key", "left")
        .groupBy(group_keys)
        .agg(F.count("*").alias("recipients"), F.sum("sales").alias("exposed_sales"))
    )
    return (
        type_stats.join(reach, group_keys, "left")
        .fillna(0, "recipients")
        .withColumn("sales_per_recipient", safe_divide("exposed_sales", "recipients"))
    )


def weekly_sales_by_exposure(
    sales: DataFrame,
    campaigns: DataFrame,
    received: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate weekly sales, split by whether the household ever received a fully observed campaign."""
    recipients = lookup(
        received, observed_campaigns(campaigns), ["campaign"], "left_semi"
    )
    return (
        sales.where(is_observed("day", settings))
        .groupBy("household_key", period_index("day", DAYS_PER_WEEK).alias("week_no"))
        .agg(F.sum("sales_value").alias("sales"))
        .transform(membership_flag, recipients, ["household_key"], "exposed")
        .groupBy("week_no")
        .agg(
            F.sum("sales").alias("total_sales"),
            F.count("*").alias("active_households"),
            sum_where("sales", F.col("exposed")).alias("exposed_sales"),
            sum_where("sales", ~F.col("exposed")).alias("unexposed_sales"),
        )
    )


def campaign_metrics(
    sales: DataFrame,
    campaigns: DataFrame,
    received: DataFrame,
    redemptions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute reach, redemptions and chain-wide pre- and post-period sales for each fully observed campaign."""
    observed = observed_campaigns(campaigns)
    reach = (
        received.join(_aggregate_sales_by_household(sales), "household_key", "left")
        .groupBy("campaign")
        .agg(F.count("*").alias("recipients"), F.sum("sales").alias("exposed_sales"))
    )
    redemption_counts = redemptions.groupBy("campaign").agg(
        F.count("*").alias("coupons_redeemed")
    )
    chain_daily_spend = daily_spend(sales.where(is_observed("day", settings)), keys=())
    pre_post_sales = (
        join_pre_post_windows(chain_daily_spend, campaign_windows(observed, settings))
        .groupBy("campaign")
        .agg(
            F.sum("pre_spend").alias("sales_pre"),
            F.sum("post_spend").alias("sales_post"),
        )
    )
    metrics = align_aggregates([reach, redemption_counts, pre_post_sales], ["campaign"])
    return (
        with_start_order(observed)
        .join(metrics, "campaign", "left")
        .select(
            "campaign",
            "start_order",
            "campaign_type",
            "start_day",
            "duration_days",
            or_zero("recipients").alias("recipients"),
            or_zero("coupons_redeemed").alias("coupons_redeemed"),
            "exposed_sales",
            "sales_pre",
            "sales_post",
            growth_rate("sales_pre", "sales_post").alias("pre_post_lift"),
        )
    )


def spend_to_date_at_campaign_start(
    sales: DataFrame, campaigns: DataFrame, received: DataFrame
) -> DataFrame:
    """Return each recipient's cumulative spend and last purchase day as of the day before the campaign starts."""
    as_of_days = campaigns.select(
        "campaign", (F.col("start_day") - 1).alias("as_of_day")
    )
    recipients = lookup(received, as_of_days, ["campaign"])
    spend_history = household_running_spend(sales).drop("day_spend")
    return asof_lookup(
        recipients, spend_history, ["household_key"], "as_of_day", "day"
    ).select(
        "household_key",
        "campaign",
        "as_of_day",
        F.col("day").alias("last_purchase_day"),
        or_zero("running_spend").alias("spend_to_date"),
    )


def _aggregate_sales_by_household(sales: DataFrame) -> DataFrame:
    return sales.groupBy("household_key").agg(F.sum("sales_value").alias("sales"))
