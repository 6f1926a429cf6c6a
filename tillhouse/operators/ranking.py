"""Top-k lists with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position(
    order_by: Sequence[Column | str], partition_by: Sequence[Column | str] = ()
) -> Column:
    """Return the 1-based row number. One task sorts each window partition, so its size must be bounded."""
    return (
        F.row_number()
        .over(Window.partitionBy(*partition_by).orderBy(*order_by))
        .cast("long")
    )


def top_k(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` rows of each group according to `order_by`, with a `rank` column.

    Each task keeps only its local top `k` rows per group before the shuffle, so groups
    can be of any size. End `order_by` with a unique key to break ties.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(k)
    other_columns = [name for name in df.columns if name not in partition_by]
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return (
        df.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(*partition_by, F.col("rank").cast("long"), *other_columns)
    )
