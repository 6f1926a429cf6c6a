"""Difference-in-differences estimates of direct marketing's effect on spend.

The unit of analysis is a (purchasing household, campaign) pair whose post-period is fully observed.
A pair is exposed if the household received that campaign; every other pair is a control, even if the
household received an overlapping campaign. Only the matched estimate needs a row for every pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.codes import UNKNOWN
from tillhouse.functions.numeric import (
    cents,
    or_zero,
    safe_divide,
    sum_or_zero,
    sum_where,
)
from tillhouse.functions.text import fill_null_label
from tillhouse.model.campaign_windows import (
    campaign_windows,
    daily_spend,
    household_pre_post_spend,
)
from tillhouse.operators.aggregation import (
    attach_totals,
    complete_panel,
    align_aggregates,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizing import spread
from tillhouse.operators.temporal import join_day_windows
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.scratch import materialize, create_output_folder

_ARMS = ("exposed", "control")
_METRICS = ("pairs", "before", "after")
_TOTAL_COLUMNS = tuple(f"{arm}_{metric}" for arm in _ARMS for metric in _METRICS)
_Z_95 = 1.96

# A Poisson(1) sample exceeds this value with probability below 1e-13.
_MAX_POISSON_COUNT = 15


def diff_in_diff(
    sales: DataFrame,
    campaigns: DataFrame,
    received: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row with each arm's mean pre- and post-period spend and the difference in differences."""

    def mean_spend_columns(arm: str) -> list[Column]:
        return [
            safe_divide(f"{arm}_before", f"{arm}_pairs").alias(f"{arm}_pre"),
            safe_divide(f"{arm}_after", f"{arm}_pairs").alias(f"{arm}_post"),
            _mean_spend_change(arm).alias(f"{arm}_delta"),
        ]

    windows = _get_complete_windows(campaigns, settings)
    totals = _aggregate_by_window(sales, windows, received, ["campaign"])
    return totals.agg(
        *[sum_or_zero(name).alias(name) for name in _TOTAL_COLUMNS]
    ).select(
        "exposed_pairs",
        "control_pairs",
        *mean_spend_columns("exposed"),
        *mean_spend_columns("control"),
        _diff_in_diff_estimate().alias("diff_in_diff"),
    )


def diff_in_diff_by_group(
    sales: DataFrame,
    campaigns: DataFrame,
    received: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    window_days: Sequence[int] = (14, 28, 56),
) -> DataFrame:
    """Compute the difference in differences per campaign and per campaign type for all window lengths in one pass."""

    def build_windows(days: int) -> DataFrame:
        complete_windows = _get_complete_windows(
            campaigns, replace(settings, pre_days=days, post_days=days)
        )
        return complete_windows.withColumn("window_days", F.lit(days).cast("long"))

    windows = union_by_name(map(build_windows, window_days))
    label_columns = [
        F.col("campaign").cast("string").alias("campaign"),
        fill_null_label("campaign_type", UNKNOWN).alias("type"),
    ]
    group_keys = ["window_days", "group_kind", "group_name"]
    return (
        _aggregate_by_window(sales, windows, received, ["campaign", "window_days"])
        .unpivot(
            ["window_days", *_TOTAL_COLUMNS], label_columns, "group_kind", "group_name"
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("campaigns"),
            *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
        )
        .where(F.col("exposed_pairs") + F.col("control_pairs") > 0)
        .select(
            *group_keys,
            "campaigns",
            "exposed_pairs",
            "control_pairs",
            *[_mean_spend_change(arm).alias(f"{arm}_delta") for arm in _ARMS],
            _diff_in_diff_estimate().alias("diff_in_diff"),
            *[
                safe_divide(_spend_change(arm), f"{arm}_before").alias(f"{arm}_lift")
                for arm in _ARMS
            ],
        )
    )


def campaign_run_lift(
    sales: DataFrame,
    campaigns: DataFrame,
    received: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each arm's daily spend per household before, during and after each fully observed campaign.

    `daily_lift` is the exposed arm's change in daily spend from the 'before' phase minus the control arm's.
    Phases are clipped to the observation period, and a daily metric is null if it has no days or no households.
    """
    start, end = F.col("start_day"), F.col("end_day")
    phase_bounds = {
        "before": (start - settings.pre_days, start - 1),
        "during": (start, end),
        "after": (end + 1, end + settings.post_days),
    }
    phases = [
        F.struct(
            F.lit(phase).alias("phase"),
            F.greatest(first_day, F.lit(1)).alias("from_day"),
            F.least(last_day, F.lit(settings.last_day)).alias("to_day"),
        )
        for phase, (first_day, last_day) in phase_bounds.items()
    ]
    windows = (
        campaigns.where(end <= settings.last_day)
        .select("campaign", "campaign_type", "start_day", F.inline(F.array(*phases)))
        .withColumn(
            "days", F.greatest(F.col("to_day") - F.col("from_day") + 1, F.lit(0))
        )
    )

    def total_spend(arm: str) -> Column:
        return F.col(f"{arm}_before") + F.col(f"{arm}_after")

    def mean_daily_spend(arm: str) -> Column:
        return safe_divide(total_spend(arm), F.col(f"{arm}_pairs") * F.col("days"))

    def change_from_baseline(arm: str) -> Column:
        return mean_daily_spend(arm) - F.max(
            F.when(F.col("phase") == "before", mean_daily_spend(arm))
        ).over(Window.partitionBy("campaign"))

    return _aggregate_by_window(sales, windows, received, ["campaign", "phase"]).select(
        "campaign",
        "phase",
        "campaign_type",
        "days",
        *[F.col(f"{arm}_pairs").alias(f"{arm}_households") for arm in _ARMS],
        *[total_spend(arm).alias(f"{arm}_sales") for arm in _ARMS],
        *[mean_daily_spend(arm).alias(f"{arm}_daily") for arm in _ARMS],
        F.when(
            F.col("phase") != "before",
            change_from_baseline("exposed") - change_from_baseline("control"),
        ).alias("daily_lift"),
    )


def diff_in_diff_bootstrap(
    sales: DataFrame,
    households: DataFrame,
    campaigns: DataFrame,
    received: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    resamples: int = 1500,
    seed: int = 0,
) -> DataFrame:
    """Return one row with the estimate, its bootstrap standard error and a 95% confidence interval.

    Uses a Poisson bootstrap clustered by household, with each weight derived from a hash of the
    household key, resample index and seed. All resamples are therefore aggregated in one pass, only
    their totals are shuffled, and results are deterministic across runs and task retries. Resamples
    with an empty arm are dropped; with the default count, about 600 remain even if each arm has a
    single household.
    """

    def weighted_mean_change(arm: str) -> Column:
        weighted_cents, weighted_pairs = (
            F.sum(F.col("draws") * F.col(f"{arm}_{metric}"))
            for metric in ("cents", "pairs")
        )
        return safe_divide(weighted_cents, weighted_pairs) / 100

    # Resample 0 gives every household a weight of 1, which yields the point estimate.
    is_resample = F.col("resample") > 0
    estimates = (
        _aggregate_changes_by_household(
            sales, households, _get_complete_windows(campaigns, settings), received
        )
        .transform(spread, "household_key")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("random_bits", F.xxhash64("household_key", "resample", F.lit(seed)))
        .withColumn(
            "draws",
            F.when(is_resample, _sample_poisson(F.col("random_bits"))).otherwise(1),
        )
        .groupBy("resample")
        .agg(
            F.count("*").alias("households"),
            (weighted_mean_change("exposed") - weighted_mean_change("control")).alias(
                "estimate"
            ),
        )
    )
    summary = estimates.agg(
        or_zero(F.max("households")).alias("households"),
        F.max(F.when(~is_resample, F.col("estimate"))).alias("estimate"),
        F.sort_array(F.collect_list(F.when(is_resample, F.col("estimate")))).alias(
            "resampled"
        ),
    ).select(
        "households",
        "estimate",
        F.size("resampled").cast("long").alias("resamples"),
        _array_stddev(F.col("resampled"), F.col("estimate")).alias("std_error"),
    )
    margin = _Z_95 * F.col("std_error")
    return summary.withColumns(
        {"ci_low": F.col("estimate") - margin, "ci_high": F.col("estimate") + margin}
    )


def spend_matched_lift(
    sales: DataFrame,
    households: DataFrame,
    campaigns: DataFrame,
    received: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate each campaign's lift against controls matched on total spend prior to its pre-period.

    Households are stratified by prior spend: below 1, then in power-of-two ranges. The mean spend
    changes are compared within each stratum that has both arms, and strata are weighted by recipient count.
    """
    windows = _get_complete_windows(campaigns, settings)
    spend_stratum = F.when(
        F.col("earlier") >= 1, F.length(F.bin(F.col("earlier").cast("long")))
    ).otherwise(0)
    is_exposed = F.coalesce("exposed", F.lit(False))
    stratum_totals = (
        _get_pairs_with_prior_spend(sales, households, windows, received)
        .groupBy("campaign", spend_stratum)
        .agg(
            F.count_if(is_exposed).alias("recipients"),
            F.count_if(~is_exposed).alias("controls"),
            sum_or_zero("change", is_exposed).alias("recipient_change"),
            sum_or_zero("change", ~is_exposed).alias("control_change"),
        )
    )
    stratum_lift = safe_divide("recipient_change", "recipients") - safe_divide(
        "control_change", "controls"
    )
    matched_exposed = sum_or_zero("recipients", stratum_lift.isNotNull())
    estimates = stratum_totals.groupBy("campaign").agg(
        F.sum("recipients").alias("exposed_households"),
        matched_exposed.alias("matched_exposed"),
        sum_or_zero("controls", stratum_lift.isNotNull()).alias("matched_controls"),
        safe_divide(F.sum(stratum_lift * F.col("recipients")), matched_exposed).alias(
            "matched_lift"
        ),
    )
    campaign_estimates = windows.select("campaign").join(estimates, "campaign", "left")
    return campaign_estimates.fillna(
        0, ["exposed_households", "matched_exposed", "matched_controls"]
    )


def _get_complete_windows(campaigns: DataFrame, settings: Settings) -> DataFrame:
    return campaign_windows(campaigns, settings).where("has_complete_post_window")


def _cells(sales: DataFrame, windows: DataFrame, received: DataFrame) -> DataFrame:
    """Return the household-campaign pairs that have a sales line or a mailing, with their `change` in spend."""
    pair_spend = household_pre_post_spend(
        sales, windows, lookup(received, windows, ["campaign"], "left_semi")
    )
    return pair_spend.withColumn("change", or_zero("post_spend") - or_zero("pre_spend"))


def _aggregate_by_window(
    sales: DataFrame, windows: DataFrame, received: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each arm's pair count and total pre- and post-period spend to `windows`.

    Sales are scanned once and materialized as daily spend per household. Only recipients are joined
    at household level; control metrics are the chain-wide totals minus the exposed totals.
    """
    household_daily_spend = materialize(
        daily_spend(sales).drop("lines"),
        create_output_folder(sales.sparkSession, "daily-spend"),
    )
    households = household_daily_spend.select("household_key").distinct()
    is_before = F.col("day") < F.col("start_day")

    def sum_pre_post_spend(df: DataFrame, prefix: str) -> DataFrame:
        pre_spend = sum_where("spend", is_before)
        post_spend = sum_where("spend", ~is_before)
        return df.groupBy(*keys).agg(
            pre_spend.alias(f"{prefix}_before"), post_spend.alias(f"{prefix}_after")
        )

    mailings = lookup(received, windows, ["campaign"])
    aggregates = [
        mailings.join(households, "household_key")
        .groupBy(*keys)
        .agg(F.count("*").alias("exposed_pairs")),
        sum_pre_post_spend(
            join_day_windows(household_daily_spend, mailings, ["household_key"]),
            "exposed",
        ),
        sum_pre_post_spend(
            join_day_windows(
                household_daily_spend.groupBy("day").agg(F.sum("spend").alias("spend")),
                windows,
            ),
            "all",
        ),
    ]
    return (
        windows.join(align_aggregates(aggregates, keys), list(keys), "left")
        .fillna(0)
        .transform(attach_totals, households.agg(F.count("*").alias("all_pairs")))
        .withColumns(
            {
                f"control_{metric}": F.col(f"all_{metric}") - F.col(f"exposed_{metric}")
                for metric in _METRICS
            }
        )
    )


def _aggregate_changes_by_household(
    sales: DataFrame, households: DataFrame, windows: DataFrame, received: DataFrame
) -> DataFrame:
    """Return each household's pair count and total spend change, in cents, for each arm."""
    is_exposed = F.col("exposed")
    # Whole cents stored as doubles sum exactly in any order, and much faster than decimals.
    change_cents = cents("change").cast("double")
    household_changes = (
        _cells(sales, windows, received)
        .groupBy("household_key")
        .agg(
            F.count_if(is_exposed).alias("exposed_pairs"),
            sum_or_zero(change_cents, is_exposed).alias("exposed_cents"),
            sum_or_zero(change_cents, ~is_exposed).alias("control_cents"),
        )
    )
    return (
        households.select("household_key")
        .join(household_changes, "household_key", "left")
        .fillna(0)
        .transform(attach_totals, windows.agg(F.count("*").alias("campaigns")))
        .withColumn("control_pairs", F.col("campaigns") - F.col("exposed_pairs"))
    )


def _get_pairs_with_prior_spend(
    sales: DataFrame, households: DataFrame, windows: DataFrame, received: DataFrame
) -> DataFrame:
    """Return every household-campaign pair with `earlier`, the spend from day 1 until the pre-period starts.

    Each day is assigned only to the next campaign whose pre-period starts after it. A cumulative sum
    over a household's campaigns then gives the total, which avoids joining each day to every later campaign.
    """
    previous_window_start = F.lag("from_day", default=1).over(
        Window.orderBy("from_day", "campaign")
    )
    intervals = windows.select(
        "campaign",
        F.greatest(previous_window_start, F.lit(1)).alias("from_day"),
        (F.col("from_day") - 1).alias("to_day"),
    )
    pair_keys = ["household_key", "campaign"]
    interval_spend = (
        join_day_windows(daily_spend(sales), intervals)
        .groupBy(pair_keys)
        .agg(F.sum("spend").alias("credited"))
    )
    pair_changes = _cells(sales, windows, received).select(
        *pair_keys, "exposed", "change"
    )
    panel = complete_panel(
        entities=households.select("household_key"),
        events=windows.select("campaign", "from_day"),
        cells=align_aggregates([pair_changes, interval_spend], pair_keys),
    )
    cumulative_window = Window.partitionBy("household_key").orderBy("from_day")
    return panel.withColumn(
        "earlier", or_zero(F.sum("credited").over(cumulative_window))
    )


def _spend_change(arm: str) -> Column:
    return F.col(f"{arm}_after") - F.col(f"{arm}_before")


def _mean_spend_change(arm: str) -> Column:
    return safe_divide(_spend_change(arm), f"{arm}_pairs")


def _diff_in_diff_estimate() -> Column:
    return _mean_spend_change("exposed") - _mean_spend_change("control")


def _sample_poisson(random_bits: Column) -> Column:
    """Convert a uniform 64-bit value to a Poisson(1) sample using inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    thresholds = [int(probability * 2**64) - 2**63 for probability in cdf]
    return F.coalesce(
        *[
            F.when(random_bits < threshold, count)
            for count, threshold in enumerate(thresholds)
        ],
        F.lit(_MAX_POISSON_COUNT),
    )


def _array_stddev(values: Column, approx_mean: Column) -> Column:
    """Return the sample standard deviation of an array. Unlike `stddev`, the summation order is deterministic."""
    size = F.size(values)
    deviation_sum = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - approx_mean)
    )
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - approx_mean) ** 2
    )
    return F.when(
        size > 1, F.sqrt(F.abs(sum_of_squares - deviation_sum**2 / size) / (size - 1))
    )
