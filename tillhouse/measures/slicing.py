"""Evaluate measures by aggregating each table separately and combining the results on their grouping columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.measures.library import MEASURES, Measure
from tillhouse.measures.selection import Selection, group_name
from tillhouse.measures.totals import get_covering_selection
from tillhouse.model.layout import DIMENSION_KEYS, FACT_TABLES
from tillhouse.model.tables import Model
from tillhouse.operators.aggregation import attach_totals, align_aggregates
from tillhouse.sources.scratch import create_output_folder


def slice_measures(
    model: Model,
    measures: Sequence[str | Measure],
    by: Sequence[str] = (),
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return the grouping columns in `by` and one column per measure.

    Filters and grouping apply only to tables related to their dimension. For example, a campaign
    filter does not affect sales, and a household count is repeated for every week. Fact tables are
    never joined to each other, which prevents double counting.

    The result has one row per group for which any measure has data. If no measure is grouped by
    every column in `by`, it has one row per group that exists in the model.

    Args:
        measures: Names from `MEASURES`, or `Measure` objects.
        by: Grouping columns from any of the six dimensions.
        filters: Mapping from dimension column to a value, a list of values, or a predicate on that column.
    """
    if unknown := [
        name for name in measures if isinstance(name, str) and name not in MEASURES
    ]:
        raise ValueError(f"unknown measures {unknown}; choose from {sorted(MEASURES)}")
    resolved_measures = [
        MEASURES[measure] if isinstance(measure, str) else measure
        for measure in measures
    ]
    selection = Selection.of(model, by, filters or {})
    group_cols = tuple(map(group_name, by))
    total_fns = dict.fromkeys(
        total_fn for measure in resolved_measures for total_fn in measure.totals
    )
    selection = selection.sharing(
        create_output_folder(model.spark, "measures"),
        get_covering_selection(selection, total_fns),
    )

    totals_by_grain = defaultdict(list)
    for total_fn in total_fns:
        aggregates = total_fn(selection)
        totals_by_grain[
            tuple(name for name in group_cols if name in aggregates.columns)
        ].append(aggregates)

    result = align_aggregates(
        totals_by_grain.pop(group_cols, None) or [_find_existing_groups(selection)],
        group_cols,
    )
    for grain, aggregates in totals_by_grain.items():
        result = _join_coarser_grain(result, align_aggregates(aggregates, grain), grain)
    return result.select(
        *[F.col(group_name(name)).alias(name) for name in by],
        *[measure.formula().alias(measure.name) for measure in resolved_measures],
    )


def _find_existing_groups(selection: Selection) -> DataFrame:
    for table in (*DIMENSION_KEYS, *FACT_TABLES, "bridge_coupon_product"):
        if len(selection.groups(table)) == len(selection.by):
            return selection.aggregate(table, _rows=F.count("*"))
    raise ValueError(f"no table relates the columns {list(selection.by)} to each other")


def _join_coarser_grain(
    df: DataFrame, coarser_df: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Left-join aggregates computed at a coarser grain. The struct key makes the join null-safe."""
    if not grain:
        return attach_totals(df, coarser_df)
    df, coarser_df = (
        frame.withColumn("_key", F.struct(*grain)) for frame in (df, coarser_df)
    )
    return df.join(coarser_df.drop(*grain), "_key", "left").drop("_key")
