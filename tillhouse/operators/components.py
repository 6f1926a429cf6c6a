"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows with the logarithm of a component's size, so long chains converge quickly, and no
node's full adjacency list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import (
    materialize,
    create_output_folder,
    temporary_folder,
)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node ID.

    The minimum node of each component is omitted from the result.
    """
    spark = edges.sparkSession
    oriented_edges = (
        edges.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .where(F.col("high") != F.col("low"))
        .distinct()
    )
    with temporary_folder(spark, "component-passes") as folder:
        oriented_edges = materialize(oriented_edges, folder)
        while not _is_forest_of_stars(oriented_edges):
            oriented_edges = materialize(
                _small_star(materialize(_large_star(oriented_edges), folder)), folder
            )
        return materialize(
            oriented_edges.toDF("node", "component"),
            create_output_folder(spark, "components"),
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, _min_neighbours(edges), ["high"])
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    return (
        edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
        .groupBy("node")
        .agg((F.bool_or(F.col("end") == 0) & (F.count("*") > 1)).alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
