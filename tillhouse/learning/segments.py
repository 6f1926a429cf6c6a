"""Segment households by their share of spend per department."""

from __future__ import annotations

import warnings
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numeric import cents, or_zero
from tillhouse.model.aggregates import with_product
from tillhouse.operators.frames import collect_bounded, create_literal_df
from tillhouse.session import run_concurrently
from tillhouse.sources.files import join_path
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import write_table

# k-means converges once no centroid moves by more than a tenth of a percentage point.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100

# Squared distances below this are floating-point noise between identical share vectors.
_ZERO_DISTANCE_TOLERANCE = 1e-24


class Segmentation(NamedTuple):
    """Household segment assignments and the persisted profile (size and mean shares) of each segment."""

    households: DataFrame
    profiles: DataFrame


class _SegmentStats(NamedTuple):
    size: int
    mean: np.ndarray


def segment_households(
    sales: DataFrame,
    products: DataFrame,
    output_dir: str,
    num_segments: int = 5,
    num_starts: int = 4,
) -> Segmentation:
    """Cluster households on their department shares of real-category purchases.

    k-means can converge to a poor local optimum, so the best of `num_starts` runs is kept. The share
    vectors and the `segment_profiles` table are written to `output_dir`.
    """
    valid_products = products.where("has_real_category")
    departments = sorted(
        row[0]
        for row in collect_bounded(
            valid_products.select("department").distinct(), "departments"
        )
    )
    shares = materialize(
        _compute_department_shares(sales, valid_products, departments), output_dir
    )

    centroids = (
        []
        if shares.isEmpty()
        else _fit_best_centroids(shares, num_segments, num_starts)
    )
    assignments, segment_stats = _assign_clusters(shares, centroids)
    # k-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
    while 0 < len(segment_stats) < num_segments:
        farthest = assignments.orderBy(
            F.desc("squared_distance"), "household_key"
        ).first()
        if farthest.squared_distance < _ZERO_DISTANCE_TOLERANCE:
            break
        assignments, segment_stats = _assign_clusters(
            shares, [*(stats.mean for stats in segment_stats), np.array(farthest.mix)]
        )

    profiles = create_literal_df(
        sales.sparkSession,
        [
            (segment_id, stats.size, department, float(share))
            for segment_id, stats in enumerate(segment_stats, 1)
            for department, share in zip(departments, stats.mean)
        ],
        "segment long, households long, department string, mean_share double",
    )
    return Segmentation(
        assignments.select(
            "household_key", "segment", "squared_distance", "top_department"
        ),
        write_table(profiles.coalesce(1), join_path(output_dir, "segment_profiles")),
    )


def _compute_department_shares(
    sales: DataFrame, products: DataFrame, departments: list[str]
) -> DataFrame:
    """Compute each household's `mix` (its share of spend in each of `departments`) and `top_department`."""
    department_names = F.lit(departments).cast("array<string>")
    amounts = F.transform(
        department_names, lambda name: or_zero(F.try_element_at("spend", name))
    )
    return (
        with_product(sales.where(F.col("sales_value") > 0), products, "department")
        .groupBy("household_key", "department")
        .agg(cents(F.sum("sales_value")).cast("double").alias("cents"))
        .groupBy("household_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("department", "cents"))).alias(
                "spend"
            ),
            F.sum("cents").alias("total"),
            F.max("cents").alias("most"),
        )
        .withColumn("amounts", amounts)
        .select(
            "household_key",
            F.transform("amounts", lambda amount: amount / F.col("total")).alias("mix"),
            F.element_at(
                department_names, F.array_position("amounts", F.col("most")).cast("int")
            ).alias("top_department"),
        )
    )


def _fit_best_centroids(
    shares: DataFrame, num_segments: int, num_starts: int
) -> list[np.ndarray]:
    points = shares.select(array_to_vector("mix").alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        ).fit(points)

    models = run_concurrently(shares.sparkSession, fit, range(num_starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        warnings.warn(
            f"the segments had not settled after {_MAX_ITERATIONS} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
    return best_model.clusterCenters()


def _assign_clusters(
    shares: DataFrame, centroids: list[np.ndarray]
) -> tuple[DataFrame, list[_SegmentStats]]:
    """Assign each household to its nearest centroid and compute its squared distance to the resulting cluster mean."""
    distances = F.array(
        *[_squared_distance(F.lit(centroid)) for centroid in centroids]
    ).cast("array<double>")
    assignments = shares.withColumn("distances", distances).withColumn(
        "centre", F.array_position("distances", F.array_min("distances"))
    )
    mean_shares = (
        assignments.select("centre", F.posexplode("mix").alias("place", "share"))
        .groupBy("centre", "place")
        .agg(F.count("*").alias("members"), F.avg("share").alias("mean"))
    )
    cluster_stats: dict[int, _SegmentStats] = {}
    for row in sorted(collect_bounded(mean_shares, "pairs of segment and department")):
        cluster_stats.setdefault(
            row.centre, _SegmentStats(row.members, np.zeros_like(centroids[0]))
        ).mean[row.place] = row.mean

    means = F.array(*[F.lit(stats.mean) for stats in cluster_stats.values()]).cast(
        "array<array<double>>"
    )
    segmented = assignments.withColumn(
        "segment",
        F.array_position(
            F.lit(list(cluster_stats)).cast("array<long>"), F.col("centre")
        ),
    )
    segment_mean = F.element_at(means, F.col("segment").cast("int"))
    return segmented.withColumn(
        "squared_distance", _squared_distance(segment_mean)
    ), list(cluster_stats.values())


def _squared_distance(point: Column) -> Column:
    squared_diffs = F.zip_with("mix", point, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
