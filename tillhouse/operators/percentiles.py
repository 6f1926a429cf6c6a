"""Exact percentiles of a column of any size.

Spark's `percentile` collects every distinct value in one task. Here each pass builds a histogram with a
few thousand ordered buckets, and the next pass refines only the buckets that contain a target rank.
The first pass gives each small integer its own bucket, so a single pass is often enough.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_LOG_UNIT = 64
_BUCKETS_PER_SPAN = 4096


class _Bucket(NamedTuple):
    low: Any
    high: Any
    rows: int


def exact_percentiles(
    df: DataFrame, column: str, fractions: Sequence[float]
) -> list[float | None]:
    """Compute linearly interpolated percentiles of a finite numeric column. Each is None if it has no values."""
    values = df.select(F.col(column).alias("value")).dropna()
    value = F.col("value").cast("double")
    buckets = _count_buckets(
        values, F.signum(value), F.floor(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    )
    if not buckets:
        return [None] * len(fractions)

    last_rank = sum(bucket.rows for bucket in buckets) - 1
    positions = [Fraction(str(fraction)) * last_rank for fraction in fractions]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    value_by_rank = _values_at_ranks(values, buckets, ranks)

    def interpolate(position: Fraction) -> float:
        lower = Fraction(value_by_rank[math.floor(position)])
        upper = Fraction(value_by_rank[math.ceil(position)])
        return float(lower + (upper - lower) * (position % 1))

    return [interpolate(position) for position in positions]


def _values_at_ranks(
    values: DataFrame, buckets: list[_Bucket], ranks: set[int]
) -> dict[int, Any]:
    """Find each rank's value by splitting its bucket until one distinct value remains. All ranks share each pass."""
    value = F.col("value")
    rank_locations = {rank: _locate_rank(buckets, rank) for rank in ranks}
    while buckets_to_split := {
        bucket for bucket, _ in rank_locations.values() if bucket.low < bucket.high
    }:
        bucket_id_exprs = [
            F.when(
                value.between(parent.low, parent.high),
                F.floor(
                    (value - parent.low)
                    / (parent.high - parent.low)
                    * _BUCKETS_PER_SPAN
                )
                * len(buckets_to_split)
                + index,
            )
            for index, parent in enumerate(buckets_to_split)
        ]
        bucket_id = F.coalesce(*bucket_id_exprs)
        child_buckets = _count_buckets(values.where(bucket_id.isNotNull()), bucket_id)
        for rank, (parent, offset) in rank_locations.items():
            if parent in buckets_to_split:
                rank_locations[rank] = _locate_rank(
                    [
                        child
                        for child in child_buckets
                        if parent.low <= child.low <= parent.high
                    ],
                    offset,
                )
    return {rank: bucket.low for rank, (bucket, _) in rank_locations.items()}


def _count_buckets(values: DataFrame, *bucket_keys: Column) -> list[_Bucket]:
    """Collect the non-empty buckets in ascending order. The bucketing bounds the result size for any row count."""
    counts = values.groupBy(*bucket_keys).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    return sorted(_Bucket(*row[len(bucket_keys) :]) for row in counts.collect())


def _locate_rank(buckets: list[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket that contains the zero-based `rank`, and the offset within that bucket."""
    for bucket in buckets:
        if rank < bucket.rows:
            return bucket, rank
        rank -= bucket.rows
    raise ValueError(
        "a percentile must lie from 0 to 1, and the rows must not change between passes"
    )
