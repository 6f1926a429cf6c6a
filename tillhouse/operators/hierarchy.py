"""Sums and exact distinct counts at every level of a hierarchy.

`rollup` with `count_distinct` expands each fact row once per level and per count before the shuffle. This
module instead deduplicates the facts to (id, member) pairs and sorts each id's paths. A path is the id's
first occurrence at exactly those levels that it doesn't share with the previous path, which makes distinct
counts additive. Each id then has at most one row per member, regardless of its number of fact rows.

Labels are much wider than the facts, so paths are encoded as two integers for the shuffle: `_branch`, an
order-preserving id for all levels except the last, and `_leaf`, the position within that branch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numeric import sum_or_zero
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizing import repartition_by_size
from tillhouse.sources.scratch import materialize, create_output_folder

_PATH_COLUMNS = ["_branch", "_leaf"]


def hierarchy_rollup(
    facts: DataFrame,
    members: DataFrame,
    key: str,
    levels: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Aggregate to one row per path prefix that has facts. Facts with no matching member are dropped.

    Args:
        members: Dimension table with one row per `key` and non-null `levels` columns.
        sums: Maps each output column name to the expression over `facts` to sum.
        distinct: Maps each output column name to the id column of `facts` to count. All must have the same type.

    Returns:
        `level` (0 for the grand total), `levels` (null below that level), `sums` and `distinct`.
    """
    sum_exprs = [F.sum(expr).alias(name) for name, expr in sums.items()]
    members, branches = _assign_path_ids(
        members.select(*dict.fromkeys([key, *levels])), levels
    )
    facts_with_paths = lookup(
        facts.select(*dict.fromkeys([key, *distinct.values()])),
        members.select(key, *_PATH_COLUMNS),
        [key],
    )
    ids = F.posexplode(F.array(*distinct.values())).alias("_kind", "_id")
    id_paths = repartition_by_size(
        facts_with_paths.select(*_PATH_COLUMNS, ids), "_id", *_PATH_COLUMNS
    ).distinct()
    counts = _count_first_occurrences(id_paths, branches, len(levels)).join(
        members.select(*_PATH_COLUMNS, *levels).distinct(), _PATH_COLUMNS
    )
    path_totals = union_by_name(
        [facts.groupBy(key).agg(*sum_exprs).join(members, key), counts]
    )

    level = F.col("level")
    return (
        path_totals.withColumn(
            "level", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(len(levels))))
        )
        .groupBy(
            level,
            *[
                F.when(level >= depth, F.col(name)).alias(name)
                for depth, name in enumerate(levels, 1)
            ],
        )
        .agg(
            *[F.sum(name).alias(name) for name in sums],
            *[
                sum_or_zero(
                    "_ids", (F.col("_kind") == kind) & (level >= F.col("_new_from"))
                ).alias(name)
                for kind, name in enumerate(distinct)
            ],
        )
    )


def _assign_path_ids(
    members: DataFrame, levels: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return `members` with `_branch` and `_leaf` ids, and a lookup table of branches.

    Each branch's `_first_<depth>` is the lowest branch id under the same ancestor at that depth.
    The ids are materialized so that they stay stable across uses.
    """
    folder = create_output_folder(members.sparkSession, "hierarchy")
    parent_levels = levels[:-1]
    members = members.withColumn(
        "_labels", F.struct(F.lit(0).alias("_root"), *parent_levels)
    )
    sorted_labels = members.select("_labels").distinct().orderBy("_labels")
    first_branch_exprs = {
        f"_first_{depth}": F.min("_branch").over(
            Window.partitionBy(
                [F.col("_labels")[name] for name in parent_levels[:depth]]
            )
        )
        for depth in range(1, len(levels))
    }
    branches = materialize(
        sorted_labels.withColumn("_branch", F.monotonically_increasing_id()), folder
    )
    leaf_id = F.dense_rank().over(Window.partitionBy("_branch").orderBy(levels[-1]))
    members = (
        lookup(members, branches, ["_labels"])
        .drop("_labels")
        .withColumn("_leaf", leaf_id)
    )
    return materialize(members, folder), branches.withColumns(first_branch_exprs).drop(
        "_labels"
    )


def _count_first_occurrences(
    id_paths: DataFrame, branches: DataFrame, num_levels: int
) -> DataFrame:
    """Count the ids (`_ids`) per path and `_kind` that first occur there at level `_new_from` and deeper."""
    previous_branch = F.lag("_branch").over(
        Window.partitionBy("_id", "_kind").orderBy(*_PATH_COLUMNS)
    )
    partitioned = repartition_by_size(
        id_paths.where(F.col("_id").isNotNull()), "_id", "_kind"
    )
    with_previous = partitioned.select(
        *_PATH_COLUMNS, "_kind", previous_branch.alias("_previous")
    )
    first_new_level = F.when(F.col("_previous").isNull(), 0)
    for depth in range(1, num_levels):
        first_new_level = first_new_level.when(
            F.col("_previous") < F.col(f"_first_{depth}"), depth
        )
    return (
        lookup(with_previous, branches, ["_branch"])
        .groupBy(
            *_PATH_COLUMNS,
            "_kind",
            first_new_level.otherwise(num_levels).alias("_new_from"),
        )
        .agg(F.count("*").alias("_ids"))
    )
