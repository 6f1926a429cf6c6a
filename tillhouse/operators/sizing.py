"""Broadcast and partitioning decisions based on DataFrame size."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

# Spark applies its broadcast threshold to compressed file sizes. The measured, uncompressed size may
# exceed it by this factor, up to a fixed cap.
_COMPRESSION_RATIO = 16
MAX_BROADCAST_BYTES = 256 * 2**20

# Inputs whose files are at most this size aren't worth a Spark job to measure.
UNMEASURED_BYTES = 4 * 2**20

# Input file bytes aggregated per task. The in-memory hash table is roughly 30 to 100 times larger.
BYTES_PER_TASK = 4 * 2**20
MAX_TASKS = 20_000

# Allow this multiple of `BYTES_PER_TASK` (a quarter of a default file split) if it avoids buffering whole splits.
MAX_NARROW_TASK_SIZE_FACTOR = 8

_UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job: source file size scaled to the selected columns."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough to broadcast under the session's threshold.

    The optimizer's estimate is far too low for well-compressed files and far too high for aggregates, so
    all but the smallest DataFrames are measured.
    """
    threshold = _get_bytes_conf(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if threshold <= 0:
        return False
    if estimated_bytes(rows) <= min(threshold, UNMEASURED_BYTES):
        return True
    text_columns = [
        F.col(field.name)
        for field in rows.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    row_bytes = 8 * (len(rows.columns) + 1) + F.octet_length(
        F.concat_ws("", *[column.cast("string") for column in text_columns])
    )
    [measured_bytes] = rows.agg(F.sum(row_bytes)).first()
    return (measured_bytes or 0) <= get_broadcast_threshold(rows.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast limit in uncompressed bytes; 0 or negative if broadcast joins are disabled."""
    return min(
        _get_bytes_conf(spark, "spark.sql.autoBroadcastJoinThreshold")
        * _COMPRESSION_RATIO,
        MAX_BROADCAST_BYTES,
    )


def broadcast_if_enabled(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of bounded size, unless broadcast joins are disabled."""
    return (
        F.broadcast(rows)
        if _get_bytes_conf(rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
        > 0
        else rows
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition `rows` by `key` to parallelize a step that is expensive relative to its input size."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), key)


def repartition_by_size(
    rows: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition `rows` by `keys` into `tasks` partitions, defaulting to `estimate_partitions`.

    Use this before an aggregation with nearly as many groups as rows. Otherwise Spark partially aggregates
    each whole file split, which fills the task's memory and spills without reducing the shuffle.
    """
    return rows.repartition(tasks or estimate_partitions(rows), *keys)


def estimate_partitions(rows: DataFrame) -> int:
    """Estimate a partition count from the size of the largest source table of `rows`."""
    spark = rows.sparkSession
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    max_source_bytes = max(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    if max_source_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions(spark)
    num_partitions = min(
        math.ceil(max_source_bytes / BYTES_PER_TASK),
        max(MAX_TASKS, shuffle_partitions(spark)),
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def estimate_narrow_row_partitions(rows: DataFrame) -> int:
    """Like `estimate_partitions`, for rows of a few numeric columns, which allow larger partitions.

    Spark streams shuffle output to disk only up to `bypassMergeThreshold` partitions; above that, each map
    task first buffers all its rows. The count is capped at that threshold while larger partitions are cheaper.
    """
    sc = rows.sparkSession.sparkContext
    num_partitions = estimate_partitions(rows)
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return (
        bypass_threshold
        if sc.defaultParallelism
        <= bypass_threshold
        < num_partitions
        <= bypass_threshold * MAX_NARROW_TASK_SIZE_FACTOR
        else num_partitions
    )


def spread_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that is too small for Spark to split across all cores; return a larger one unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = _get_bytes_conf(
        rows.sparkSession, "spark.sql.files.openCostInBytes"
    )
    return (
        rows.repartition(num_cores, key)
        if estimated_bytes(rows) < min_split_bytes * num_cores
        else rows
    )


def _get_bytes_conf(spark: SparkSession, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
