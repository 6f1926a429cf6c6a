"""Operators for computing totals, building panels and aligning aggregates without cross joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.codes import ALL
from tillhouse.functions.bitsets import bitset_mask, bitset_block_index
from tillhouse.functions.numeric import safe_divide, sum_or_zero
from tillhouse.operators.frames import union_by_name

EVENTS_PER_PASS = 256
ID_RANGE_BITS = 20


def sums_with_distinct_count(
    rows: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column | str],
    id_col: str,
    count_name: str,
) -> DataFrame:
    """Compute `sums` (0 if all null) and the exact distinct count of the integer column `id_col` per group.

    When IDs are nearly unique, `count_distinct` shuffles every row. Instead, each task pre-aggregates a
    group to one row per ID range, holding the set of IDs seen. This is effective when a group's rows are
    co-located. The ranges bound the size of each set and spread a skewed group across tasks.
    """
    per_range = rows.groupBy(*keys, F.shiftright(id_col, ID_RANGE_BITS)).agg(
        F.size(F.collect_set(id_col)).alias(count_name),
        *[F.sum(value).alias(name) for name, value in sums.items()],
    )
    return per_range.groupBy(*keys).agg(
        *[sum_or_zero(name).alias(name) for name in (*sums, count_name)]
    )


def count_distinct_ids(
    rows: DataFrame, keys: Sequence[str], id_col: str, name: str
) -> DataFrame:
    """Compute the exact distinct count of the integer column `id_col` per group, using one bitmask per ID block."""
    masks = rows.groupBy(*keys, bitset_block_index(id_col)).agg(
        F.bit_or(bitset_mask(id_col)).alias("_mask")
    )
    return masks.groupBy(*keys).agg(sum_or_zero(F.bit_count("_mask")).alias(name))


def align_aggregates(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Combine aggregates that have one row per key, like a null-safe full outer join."""
    if len(dfs) == 1:
        return dfs[0]
    unioned = union_by_name(dfs)
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in keys]
    )


def attach_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame `totals` to every row using a scalar subquery."""
    totals_struct = totals.select(F.struct(*totals.columns)).scalar()
    return rows.withColumn("_totals", totals_struct).select(*rows.columns, "_totals.*")


def share_of_total(value: str, within: Sequence[str] = ()) -> Column:
    """Return `value` as a share of its group's total. Use only on aggregated data with a bounded row count."""
    return safe_divide(value, F.sum(value).over(Window.partitionBy(*within)))


def with_total_row(
    rows: DataFrame,
    label: str,
    aggregates: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by `label` and add a total row per `within` group, flagged `is_total` and labeled '(all)'."""
    grouped = rows.groupingSets([[*within, label], [*within]], *within, label).agg(
        (F.grouping(label) == 1).alias("is_total"), *aggregates
    )
    return grouped.select(
        *within,
        "is_total",
        F.when(F.col("is_total"), ALL).otherwise(F.col(label)).alias(label),
        *grouped.columns[len(within) + 2 :],
    )


def expand_grouping_sets(rows: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Replicate aggregated rows for every subset of `label_cols`, nulling the other labels, for re-aggregation."""
    for name in label_cols:
        rows = rows.withColumn(name, F.explode(F.array(name, F.lit(None))))
    return rows


def label_grouping_sets(rows: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Fill null labels with '(all)' and add `split_by`, a bitmask of non-null labels (last label in the lowest bit)."""
    bits = [
        F.col(name).isNotNull().cast("long") * 2**index
        for index, name in enumerate(reversed(label_cols))
    ]
    return rows.select(sum(bits).alias("split_by"), "*").fillna(ALL, list(label_cols))


def complete_panel(
    entities: DataFrame, events: DataFrame, cells: DataFrame
) -> DataFrame:
    """Densify `cells` to one row per entity and event, with null values for missing pairs.

    `cells` is keyed by the columns it shares with `entities` and `events`. The data is shuffled only
    in sparse form; the dense panel is generated in the final stage from each entity's map of cells
    and the event list. Events should have low cardinality, as campaigns do. They are counted eagerly
    and processed in multiple passes if a single list or map would be too large.
    """
    entity_keys = [name for name in entities.columns if name in cells.columns]
    event_keys = [name for name in events.columns if name in cells.columns]
    value_cols = [
        name for name in cells.columns if name not in entity_keys + event_keys
    ]
    event_key_struct = F.struct(*event_keys)
    entity_structs = entities.select(
        *entity_keys, F.struct(*entities.columns).alias("_entity")
    )
    num_passes = max(1, math.ceil(events.count() / EVENTS_PER_PASS))

    def build_panel(event_filter: Column) -> DataFrame:
        cell_entries = cells.where(event_filter).select(
            *entity_keys,
            F.struct(event_key_struct, F.struct(*value_cols)).alias("_cell"),
        )
        event_list = (
            events.where(event_filter)
            .agg(F.collect_list(F.struct(*events.columns)))
            .scalar()
        )
        return (
            union_by_name([entity_structs, cell_entries])
            .groupBy(*entity_keys)
            .agg(
                F.first("_entity", ignorenulls=True).alias("_entity"),
                F.map_from_entries(F.collect_list("_cell")).alias("_cells"),
            )
            .where(F.col("_entity").isNotNull())
            .select("_entity.*", "_cells", F.inline(event_list))
            .withColumn("_values", F.try_element_at("_cells", event_key_struct))
            .select(*entities.columns, *events.columns, "_values.*")
        )

    return union_by_name(
        build_panel(F.pmod(F.xxhash64(event_key_struct), F.lit(num_passes)) == bucket)
        for bucket in range(num_passes)
    )
