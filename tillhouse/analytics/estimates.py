"""Approximate aggregations using bounded-size sketches; only the sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import ALL
from tillhouse.functions.calendar import is_observed, period_index
from tillhouse.functions.numeric import exact_mean
from tillhouse.model.aggregates import with_department
from tillhouse.operators.aggregation import with_total_row
from tillhouse.settings import DEFAULT_SETTINGS, DAYS_PER_QUARTER, Settings

# 2**14 registers per sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000


def reach_sketches(
    sales: DataFrame, products: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build line counts and HyperLogLog sketches of households and baskets per department and quarter."""
    return (
        with_department(sales.where(is_observed("day", settings)), products)
        .groupBy(
            "department", period_index("day", DAYS_PER_QUARTER).alias("quarter_idx")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("household_key", SKETCH_PRECISION).alias("households"),
            F.hll_sketch_agg("basket_id", SKETCH_PRECISION).alias("baskets"),
        )
    )


def category_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct households and baskets by department, by quarter, by both and in total.

    Requires only the output of `reach_sketches`. A household in several groups is counted once when
    their sketches are merged.
    """
    grains = F.lit(["department_quarter", "department", "quarter", "total"])
    totals = sketches.cube("department", "quarter_idx").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("households")).alias("approx_households"),
        F.hll_sketch_estimate(F.hll_union_agg("baskets")).alias("approx_baskets"),
    )
    return totals.fillna({"department": ALL, "quarter_idx": 0}).select(
        "grain",
        "department",
        "quarter_idx",
        "line_count",
        "approx_households",
        "approx_baskets",
    )


def quantity_percentiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 quantity per department and overall, for setting quantity caps."""
    percentiles = F.percentile_approx(
        "quantity", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
    )
    return with_total_row(
        with_department(sales, products),
        "department",
        [
            F.count("*").alias("line_count"),
            exact_mean("quantity").alias("mean_quantity"),
            F.max("quantity").alias("max_quantity"),
            percentiles[0].alias("quantity_p50"),
            percentiles[1].alias("quantity_p95"),
            percentiles[2].alias("quantity_p99"),
        ],
    )
