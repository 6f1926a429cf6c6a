"""Running totals, as-of lookups and range joins over integer days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import period_index
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup

RANGE_BIN_DAYS = 32


def running_total(value_col: str, keys: Sequence[str], time_col: str) -> Column:
    """Return the cumulative sum per key. Aggregate to one row per key and day first to bound the window size."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(cumulative_window)


def asof_lookup(
    probes: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    series_time_col: str,
) -> DataFrame:
    """Join each probe to the latest `series` row for its key at or before the probe's time, or nulls if none.

    Both sides are unioned and sorted once per key, which avoids joining each probe to every
    earlier row. `series` must have one row per key and day.
    """
    value_columns = [name for name in series.columns if name not in keys]
    timeline = union_by_name(
        [
            series.select(
                *keys,
                F.col(series_time_col).alias("_time"),
                F.struct(*value_columns).alias("_state"),
            ),
            probes.select(
                *keys,
                F.col(probe_time_col).alias("_time"),
                F.struct(*probes.columns).alias("_probe"),
            ),
        ]
    )
    is_probe = F.col("_probe").isNotNull()
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("_time", is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_state", F.last("_state", ignorenulls=True).over(cumulative_window)
        )
        .where(is_probe)
        .select("_probe.*", "_state.*")
    )


def join_day_windows(
    df: DataFrame, windows: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to every window whose inclusive range from `from_day` to `to_day` contains its `day`.

    A range condition alone would run as a nested loop join. Exploding each window into the few day
    bins that it overlaps makes this an equi-join. Windows that end before they start match nothing.

    Args:
        keys: Additional join keys. If given, `df` must have few rows per key and day.
    """
    bins = F.sequence(
        period_index("from_day", RANGE_BIN_DAYS), period_index("to_day", RANGE_BIN_DAYS)
    )
    binned_windows = windows.where(F.col("from_day") <= F.col("to_day")).withColumn(
        "_bin", F.explode(bins)
    )
    df = df.withColumn("_bin", period_index("day", RANGE_BIN_DAYS))
    joined = (
        df.join(binned_windows, [*keys, "_bin"])
        if keys
        else lookup(df, binned_windows, ["_bin"])
    )
    return joined.where(F.col("day").between(F.col("from_day"), F.col("to_day"))).drop(
        "_bin", "from_day", "to_day"
    )
