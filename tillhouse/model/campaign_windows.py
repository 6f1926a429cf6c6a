"""Spend in the pre- and post-period windows around each campaign's start day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizing import repartition_by_size
from tillhouse.operators.temporal import join_day_windows
from tillhouse.settings import DEFAULT_SETTINGS, Settings


def campaign_windows(
    campaigns: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `from_day` and `to_day`, the outer bounds of each campaign's pre and post windows.

    The pre window is clipped to day 1 and the post window to the last observed day. The campaign's end
    day is ignored, so a campaign that ends after the observation period can still have a complete window.
    """
    start = F.col("start_day")
    post_end = start + (settings.post_days - 1)
    return campaigns.withColumns(
        {
            "from_day": F.least(start, F.greatest(start - settings.pre_days, F.lit(1))),
            "to_day": F.greatest(
                start - 1, F.least(post_end, F.lit(settings.last_day))
            ),
            "has_complete_post_window": post_end <= settings.last_day,
        }
    )


def daily_spend(
    sales: DataFrame, keys: Sequence[str] = ("household_key",)
) -> DataFrame:
    """Aggregate `spend` and `lines` per key and day. This removes skew, as each key has at most one row per day."""
    return sales.groupBy(*keys, "day").agg(
        F.sum("sales_value").alias("spend"), F.count("*").alias("lines")
    )


def join_pre_post_windows(daily_sales: DataFrame, windows: DataFrame) -> DataFrame:
    """Range-join `daily_spend` rows to campaign windows and split `spend` and `lines` into pre and post columns."""
    is_post = F.col("day") >= F.col("start_day")
    phases = {"pre": ~is_post, "post": is_post}
    return join_day_windows(daily_sales, windows).withColumns(
        {
            f"{phase}_{metric}": F.when(condition, F.col(metric))
            for phase, condition in phases.items()
            for metric in ("spend", "lines")
        }
    )


def household_pre_post_spend(
    sales: DataFrame, windows: DataFrame, mailings: DataFrame
) -> DataFrame:
    """Compute `pre_spend`, `post_spend` and `exposed` per household-campaign pair with a sales line or mailing.

    All other pairs are unexposed and have no spend, so they don't affect sums over the full panel.
    Each mailing is assigned the first day of its campaign's window so that it can be shuffled with the
    household's daily spend, before the range join replicates those rows for every matching window.
    """
    group_keys = ("household_key", "campaign")
    spend_cols = ("pre_spend", "post_spend")
    exposures = lookup(
        mailings.select(*group_keys),
        windows.select("campaign", F.col("from_day").alias("day")),
        ["campaign"],
    )
    household_days = repartition_by_size(
        union_by_name(
            [daily_spend(sales), exposures.withColumnRenamed("campaign", "sent")]
        ),
        "household_key",
    )
    return (
        join_pre_post_windows(household_days, windows)
        .where(F.col("sent").isNull() | (F.col("sent") == F.col("campaign")))
        .groupBy(*group_keys)
        .agg(
            (F.count("sent") > 0).alias("exposed"),
            *[F.sum(name).alias(name) for name in spend_cols],
        )
    )
