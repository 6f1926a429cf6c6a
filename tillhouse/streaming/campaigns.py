"""Track spend around each campaign's start while sales lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numeric import sum_or_zero
from tillhouse.model.campaign_windows import (
    campaign_windows,
    daily_spend,
    join_pre_post_windows,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import semi_join, membership_flag
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.upsert import KeyedTable
from tillhouse.streaming.feeds import start_sink

_GROUP_COLUMNS = ["campaign", "exposed"]
_SUM_COLUMNS = ("pre_lines", "post_lines", "pre_spend", "post_spend")


def maintain_campaign_window_spend(
    lines: DataFrame,
    campaigns: DataFrame,
    recipients: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain line counts and spend for recipients and controls in each campaign's pre- and post-start windows.

    The metrics are additive, so the target table is the only state: each batch adds to it. Its
    `last_batch` column prevents a replayed batch from being counted twice.
    """
    windows = campaign_windows(campaigns, settings)
    groups = campaigns.select(
        "campaign", F.explode(F.lit([True, False])).alias("exposed")
    )

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch_df.sparkSession, table_path, _GROUP_COLUMNS, F.lit(0))
        window_spend = join_pre_post_windows(daily_spend(batch_df), windows)
        # Filter to the batch's households first, so a small batch doesn't shuffle all recipients.
        batch_recipients = semi_join(recipients, batch_df, ["household_key"])
        input_dfs = [
            membership_flag(
                window_spend, batch_recipients, ["household_key", "campaign"], "exposed"
            ),
            groups,
        ]
        if table.exists():
            existing_df = table.read()
            if not existing_df.where(F.col("last_batch") >= batch_id).isEmpty():
                return
            input_dfs.append(existing_df)
        totals = (
            union_by_name(input_dfs)
            .groupBy(_GROUP_COLUMNS)
            .agg(*[sum_or_zero(name).alias(name) for name in _SUM_COLUMNS])
        )
        table.upsert(totals.withColumn("last_batch", F.lit(batch_id).cast("long")))

    sales_df = lines.select("household_key", "day", "sales_value")
    return start_sink(sales_df, accumulate_batch, table_path, checkpoint_dir, interval)
