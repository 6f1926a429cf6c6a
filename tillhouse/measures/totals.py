"""Base aggregations for measures. Each function reads a table or its shared extract.

An aggregation with its own condition on a column, such as the year for year 1 sales, ignores the
selection's filters and grouping on that column and applies all others.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.sales import SALES_SUMS
from tillhouse.functions.calendar import in_observed_year, is_observed
from tillhouse.functions.numeric import growth_rate, or_zero, sum_where
from tillhouse.functions.trend import dynamic_trend
from tillhouse.measures.selection import SALES_TABLE, Selection
from tillhouse.model.campaign_windows import (
    campaign_windows,
    daily_spend,
    join_pre_post_windows,
)
from tillhouse.operators.aggregation import (
    complete_panel,
    count_distinct_ids,
    align_aggregates,
)

ACTIVE_TRENDS = ("Growing", "Declining", "Flat")


def sales(selection: Selection) -> DataFrame:
    """Compute sums and distinct counts over the sales lines.

    They are computed separately because a single aggregation would make Spark expand each line into
    three rows and keep all the sums for every distinct ID.
    """
    sales_lines = selection.trips()
    group_cols = selection.groups(SALES_TABLE)
    sums = sales_lines.groupBy(group_cols).agg(
        *[F.sum(column).alias(name) for name, column in SALES_SUMS.items()]
    )
    basket_counts = count_distinct_ids(
        sales_lines, group_cols, "basket_id", "total_baskets"
    )
    return align_aggregates(
        [
            sums,
            basket_counts,
            count_distinct_ids(
                sales_lines, group_cols, "household_key", "active_households"
            ),
        ],
        group_cols,
    )


def yearly_sales(selection: Selection) -> DataFrame:
    """Compute yearly sales and the year-over-year trend, ignoring any selection on `year_idx`."""
    yearly_totals = selection.without(["year_idx"]).aggregate_trips(
        **_yearly_sums(selection)
    )
    return yearly_totals.withColumn(
        "dynamic_trend", dynamic_trend("sales_y1", "sales_y2", selection.model.settings)
    )


def trend_counts(selection: Selection) -> DataFrame:
    """Count households per stored trend, ignoring any selection on `hh_trend`."""
    counts = {
        f"hh_{trend.lower()}": F.count_if(F.col("hh_trend") == trend)
        for trend in ACTIVE_TRENDS
    }
    return selection.without(["hh_trend"]).aggregate("dim_household", **counts)


def contact_counts(selection: Selection) -> DataFrame:
    """Count households that did and did not receive any campaign. Campaign filters do not apply."""
    is_recipient = F.col("received_any_campaign")
    return selection.without(["received_any_campaign"]).aggregate(
        "dim_household",
        reached_households=F.count_if(is_recipient),
        unreached_households=F.count_if(~is_recipient),
    )


def mailings(selection: Selection) -> DataFrame:
    """Count distinct recipients of the selected campaigns."""
    recipient_count = F.count_distinct("household_key")
    return selection.aggregate(
        "fact_campaign_received", households_receiving_campaign=recipient_count
    )


def redemptions(selection: Selection) -> DataFrame:
    """Count coupon redemptions and distinct redeeming households."""
    return selection.aggregate(
        "fact_coupon_redemption",
        coupons_redeemed=F.count("*"),
        households_redeeming=F.count_distinct("household_key"),
    )


def promotions(selection: Selection) -> DataFrame:
    """Count promoted product-weeks, including those with no sales."""
    return selection.aggregate(
        "fact_causal_weekly",
        weeks_on_display=F.count_if("on_display_any_store"),
        weeks_in_mailer=F.count_if("in_mailer_any_store"),
    )


def exposure(selection: Selection) -> DataFrame:
    """Sum sales for recipients and non-recipients of the selected campaigns, regardless of campaign dates.

    A household counts once per campaign group. Unexposed sales are total sales minus exposed sales,
    which avoids a cross join of households and campaign groups.
    """
    sales_group_cols = selection.groups(SALES_TABLE)
    campaign_group_cols = selection.groups("dim_campaign")
    spend = (
        selection.trips()
        .groupBy(*sales_group_cols, "household_key")
        .agg(F.sum("sales_value").alias("spend"))
    )
    recipients = (
        selection.without(dimensions=["dim_household"])
        .rows("fact_campaign_received")
        .select(*campaign_group_cols, "household_key", F.lit(True).alias("sent"))
        .distinct()
    )
    if not campaign_group_cols:
        conditions = {
            "exposed_sales": F.col("sent").isNotNull(),
            "unexposed_sales": F.col("sent").isNull(),
        }
        flagged_spend = spend.join(recipients, "household_key", "left")
        return flagged_spend.groupBy(sales_group_cols).agg(
            *[sum_where("spend", cond).alias(name) for name, cond in conditions.items()]
        )

    exposed_totals = (
        spend.join(recipients, "household_key")
        .groupBy(*sales_group_cols, *campaign_group_cols)
        .agg(
            F.sum("spend").alias("exposed_sales"),
            F.count("spend").alias("exposed_spenders"),
        )
    )
    overall_totals = spend.groupBy(sales_group_cols).agg(
        F.sum("spend").alias("all_sales"), F.count("spend").alias("spenders")
    )
    campaign_groups = (
        selection.members("dim_campaign")
        .select(campaign_group_cols)
        .union(recipients.select(campaign_group_cols))
    )
    has_unexposed_spenders = F.col("spenders") > or_zero("exposed_spenders")
    return complete_panel(
        overall_totals, campaign_groups.distinct(), exposed_totals
    ).select(
        *sales_group_cols,
        *campaign_group_cols,
        "exposed_sales",
        F.when(
            has_unexposed_spenders, F.col("all_sales") - or_zero("exposed_sales")
        ).alias("unexposed_sales"),
    )


def sales_around_start(selection: Selection) -> DataFrame:
    """Sum pre/post sales for campaign groups with a single start day, ignoring any selection on dates."""
    settings = selection.model.settings
    campaign_group_cols = selection.groups("dim_campaign")
    start_days = selection.aggregate(
        "dim_campaign", start_day=F.min("start_day"), last_start=F.max("start_day")
    )
    windows = campaign_windows(
        start_days.where(F.col("start_day") == F.col("last_start")), settings
    )
    all_dates_selection = selection.without(dimensions=["dim_date"])
    daily_totals = daily_spend(
        all_dates_selection.trips().where(is_observed("day", settings)),
        all_dates_selection.groups(SALES_TABLE),
    )
    return (
        join_pre_post_windows(daily_totals, windows)
        .groupBy(*all_dates_selection.groups(SALES_TABLE), *campaign_group_cols)
        .agg(
            F.sum("pre_spend").alias("sales_pre"),
            F.sum("post_spend").alias("sales_post"),
        )
    )


def cohort_growth(selection: Selection) -> DataFrame:
    """Compute sales growth per trend cohort, classifying households by their sales within the selection."""
    all_years_selection = selection.without(["year_idx"])
    group_cols = all_years_selection.groups(SALES_TABLE)
    household_trends = (
        all_years_selection.trips()
        .groupBy(*group_cols, "household_key")
        .agg(*[expr.alias(name) for name, expr in _yearly_sums(selection).items()])
        .withColumn(
            "trend", dynamic_trend("sales_y1", "sales_y2", selection.model.settings)
        )
    )

    def build_growth_expr(trend: str) -> Column:
        sales_y1, sales_y2 = (
            sum_where(name, F.col("trend") == trend)
            for name in ("sales_y1", "sales_y2")
        )
        return growth_rate(sales_y1, sales_y2).alias(f"growth_among_{trend.lower()}")

    return household_trends.groupBy(group_cols).agg(
        *map(build_growth_expr, ACTIVE_TRENDS)
    )


def get_covering_selection(
    selection: Selection, total_fns: Collection[Callable]
) -> Selection | None:
    """Return a selection covering the sales that all `total_fns` need, or None if they scan sales at most once."""
    sales_readers = {
        sales,
        yearly_sales,
        exposure,
        sales_around_start,
        cohort_growth,
    }.intersection(total_fns)
    if len(sales_readers) < 2 and exposure not in sales_readers:
        return None
    if sales_around_start in sales_readers:
        return selection.without(dimensions=["dim_date"])
    return selection.without(
        ["year_idx"] if sales_readers & {yearly_sales, cohort_growth} else []
    )


def _yearly_sums(selection: Selection) -> dict[str, Column]:
    settings = selection.model.settings
    return {
        f"sales_y{year}": sum_where(
            "sales_value", in_observed_year("day", year, settings)
        )
        for year in (1, 2)
    }
