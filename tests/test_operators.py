import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    track_scan_count,
    get_physical_plan,
    collect_sorted_rows,
    session_config,
)
from tillhouse.operators import aggregation, hierarchy, itemsets, sizing
from tillhouse.operators.aggregation import (
    attach_totals,
    complete_panel,
    align_aggregates,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import collect_bounded, create_literal_df
from tillhouse.operators.joins import (
    attach_counts,
    anti_join,
    semi_join,
    lookup,
    membership_flag,
)
from tillhouse.operators.percentiles import exact_percentiles
from tillhouse.operators.ranking import top_k
from tillhouse.operators.statistics import sum_over_batches
from tillhouse.operators.temporal import asof_lookup, join_day_windows
from tillhouse.sources.scratch import materialize


def make_skewed_facts(spark):
    """Return facts where a third of the rows are duplicates with key 0 and some join keys are null or unmatched."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 101 != 1, row_id % 1100)
    return spark.range(0, 9000, numPartitions=8).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, how):
    facts_df = make_skewed_facts(spark)
    dimension_df = spark.range(1002).select(
        (F.col("id") % 1000).cast("int").alias("key"), F.col("id").alias("label")
    )
    salted_df = lookup(facts_df, dimension_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(dimension_df, "key", how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, no_broadcast):
    with session_config(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = lookup(
            make_skewed_facts(spark), spark.range(1000).toDF("key"), ["key"], "left"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 9000 / 6


def test_hot_key_is_split_when_facts_are_partitioned_by_join_key(spark, no_broadcast):
    facts_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    with session_config(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = lookup(
            facts_df.repartition("key"), spark.range(1000).toDF("key"), ["key"], "left"
        )
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 9000 / 6
        )


def test_hot_keys_are_detected_once_per_table_and_join_key(spark, no_broadcast):
    facts_df, get_scan_count = track_scan_count(make_skewed_facts(spark))
    joined_df = lookup(facts_df, spark.range(10).toDF("key"), ["key"])
    lookup(facts_df, spark.range(20).toDF("key"), ["key"], "left")
    lookup(joined_df, spark.range(30).toDF("key"), ["key"], source=facts_df)
    assert get_scan_count() == 1


def test_lookup_broadcasts_by_measured_size(spark, tmp_path, monkeypatch):
    def is_broadcast(dimension_df):
        return "Broadcast" in get_physical_plan(
            lookup(make_skewed_facts(spark), dimension_df, ["key"], "left")
        )

    monkeypatch.setattr(sizing, "UNMEASURED_BYTES", 1000)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10**6)
    large_df = spark.range(5 * 10**6).toDF("key")
    compressible_df = spark.range(2000).select(
        F.col("id").alias("key"), F.lit("x" * 1000).alias("label")
    )
    assert is_broadcast(spark.range(10).toDF("key"))
    assert is_broadcast(large_df.groupBy((F.col("key") % 10).alias("key")).count())
    assert not is_broadcast(large_df)
    assert not is_broadcast(materialize(compressible_df, str(tmp_path)))


def test_membership_joins_do_not_duplicate_rows(spark):
    df = create_literal_df(spark, [(1,), (2,)], "key long")
    members_df = create_literal_df(spark, [(1,), (1,), (3,)], "key long")
    assert collect_sorted_rows(membership_flag(df, members_df, ["key"], "flag")) == [
        (1, True),
        (2, False),
    ]
    assert collect_sorted_rows(attach_counts(df, members_df, ["key"], "copies")) == [
        (1, 2),
        (2, 0),
    ]
    assert collect_sorted_rows(semi_join(df, members_df, ["key"])) == [(1,)]
    assert collect_sorted_rows(anti_join(df, members_df, ["key"])) == [(2,)]


def test_asof_lookup_is_backward_and_inclusive(spark):
    series_df = create_literal_df(
        spark, [(1, 5, 10), (1, 9, None), (1, 12, 30)], "key long, day long, value long"
    )
    probes_df = create_literal_df(
        spark,
        [(1, 4), (1, 5), (1, 8), (1, 8), (1, 10), (1, 99), (2, 50)],
        "key long, at long",
    )
    assert collect_sorted_rows(
        asof_lookup(probes_df, series_df, ["key"], "at", "day")
    ) == [
        (1, 4, None, None),
        (1, 5, 5, 10),
        (1, 8, 5, 10),
        (1, 8, 5, 10),
        (1, 10, 9, None),
        (1, 99, 12, 30),
        (2, 50, None, None),
    ]


def test_join_day_windows_matches_range_join(spark):
    windows = [
        (1, -40, 3),
        (2, 32, 33),
        (3, 33, 33),
        (4, 50, 49),
        (5, 90, 10),
        (6, 1, 200),
    ]
    windows_df = create_literal_df(
        spark, windows, "window long, from_day long, to_day long"
    )
    expected = [
        (day, window)
        for day in range(-50, 120)
        for window, start, end in windows
        if start <= day <= end
    ]
    assert_same_rows(
        join_day_windows(spark.range(-50, 120).toDF("day"), windows_df).collect(),
        expected,
    )


@pytest.mark.parametrize("events_per_pass", [256, 2])
def test_complete_panel_has_one_row_per_entity_event_pair(
    spark, monkeypatch, events_per_pass
):
    monkeypatch.setattr(aggregation, "EVENTS_PER_PASS", events_per_pass)
    entities = [(1, "a"), (2, "b"), (None, "c")]
    events = [10, 20, 30, 40, None]
    values = {(1, 10): 5, (1, None): 6, (None, 30): 7, (9, 10): 8, (2, 99): 9}
    panel_df = complete_panel(
        create_literal_df(spark, entities, "entity long, name string"),
        create_literal_df(spark, [(event,) for event in events], "event long"),
        create_literal_df(
            spark,
            [(*pair, value) for pair, value in values.items()],
            "entity long, event long, value long",
        ),
    )
    expected = [
        (key, name, event, values.get((key, event)))
        for key, name in entities
        for event in events
    ]
    assert_same_rows(panel_df.collect(), expected)


def test_hierarchy_rollup_matches_rollup_with_count_distinct(spark):
    rng = random.Random(1)
    levels = ["top", "middle", "leaf"]
    paths = [
        (key, rng.choice("ab"), rng.choice("abc"), rng.randrange(4))
        for key in range(40)
    ]
    records = [
        tuple(map(rng.choice, (range(5, 45), range(30), [1, 2, None], [1, None])))
        for _ in range(300)
    ]
    dimension_df = create_literal_df(
        spark, paths, "key long, top string, middle string, leaf long"
    )
    facts_df = create_literal_df(spark, records, "key long, x long, y long, value long")

    actual_df = hierarchy.hierarchy_rollup(
        facts_df,
        dimension_df,
        "key",
        levels,
        {"total": F.col("value")},
        {"xs": "x", "ys": "y"},
    )

    joined_df = facts_df.join(dimension_df, "key")
    expected_df = joined_df.rollup(*levels).agg(
        F.sum("value"), F.count_distinct("x"), F.count_distinct("y")
    )
    assert_same_rows(
        actual_df.collect(),
        [(3 - row[:3].count(None), *row) for row in expected_df.collect()],
    )


def test_aggregates_align_on_null_keys_and_without_keys(spark):
    left_df = create_literal_df(spark, [(None, 1), ("a", 2)], "key string, x long")
    right_df = create_literal_df(spark, [(None, 3), ("b", 4)], "key string, y long")
    assert collect_sorted_rows(align_aggregates([left_df, right_df], ["key"])) == [
        ("a", 2, None),
        ("b", None, 4),
        (None, 1, 3),
    ]
    assert collect_sorted_rows(
        attach_totals(left_df, right_df.agg(F.sum("y").alias("total")))
    ) == [("a", 2, 7), (None, 1, 7)]


def test_top_k_limits_each_partition_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("group", F.col("id") % 2)
    top_df = top_k(df, [F.desc("id")], 2, ["group"])
    assert collect_sorted_rows(top_df) == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "Partial" in get_physical_plan(top_df)
    assert "TakeOrderedAndProject" in get_physical_plan(top_k(df, [F.desc("id")], 2))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "rows", 5)) == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_bounded(spark.range(6), "rows", 5)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("long", [7]),
        ("long", [1] * 400 + [0, -3, 2, 2, 89638, 89639, 50000]),
        ("long", [2**62 + step * step for step in range(300)] + [-(2**63), 2**63 - 1]),
        ("long", random.Random(2).sample(range(-(10**12), 10**12), 2000)),
        (
            "decimal(18,2)",
            [
                Decimal(cents) / 100
                for cents in random.Random(3).choices(range(-500, 90000), k=999)
            ],
        ),
        ("double", [1e-300, 2e-300, 1.5, 1.5000000001, -2.5, 1e300]),
    ],
)
def test_percentiles_are_exact(spark, kind, values):
    def compute_reference_percentile(fraction):
        ordered = [Fraction(value) for value in sorted(values)]
        lower_idx, weight = divmod(Fraction(str(fraction)) * (len(ordered) - 1), 1)
        return float(
            ordered[lower_idx]
            + (ordered[lower_idx + (weight > 0)] - ordered[lower_idx]) * weight
        )

    fractions = [0, 0.25, 0.5, 0.95, 0.99, 1]
    df = create_literal_df(
        spark, [(value,) for value in [*values, None]], f"amount {kind}"
    )
    assert exact_percentiles(df, "amount", fractions) == [
        compute_reference_percentile(fraction) for fraction in fractions
    ]


def test_percentiles_of_empty_input_are_null(spark):
    assert exact_percentiles(spark.range(0), "id", [0.5, 0.9]) == [None, None]


def make_shuffled_chain_edges(length):
    nodes = random.Random(4).sample(range(-length, length), length)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, 1), (2, 3), (3, 2), (2, 3)],
        [(node, node + 1) for node in range(70)],
        make_shuffled_chain_edges(300),
        [(999, node) for node in range(50)]
        + [(node, node + 100) for node in range(40, 80)],
    ],
    ids=["empty", "loops and repeats", "ordered chain", "shuffled chain", "hub"],
)
def test_connected_components_match_min_label_propagation(spark, edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    actual_df = connected_components(
        create_literal_df(spark, edges, "a long, b long"), "a", "b"
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


@pytest.mark.parametrize("candidates_per_task", [200_000, 20])
def test_frequent_itemsets_match_brute_force_counts(
    spark, monkeypatch, candidates_per_task
):
    monkeypatch.setattr(itemsets, "CANDIDATES_PER_TASK", candidates_per_task)
    rng = random.Random(5)
    items = [0, 1, 7, 63, 64, 65, 127, 128, 129]
    baskets = [rng.choices(items, k=rng.randint(1, 12)) for _ in range(200)]
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 10)
        for subset in combinations(sorted(set(basket)), size)
    )
    purchases = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = itemsets.frequent_itemsets(
        create_literal_df(spark, purchases, "basket long, item long"), 0.07
    )
    actual = {
        tuple(items): (count, support)
        for items, count, support in itemsets_df.collect()
    }
    assert actual == {
        subset: (count, count / 200)
        for subset, count in subset_counts.items()
        if count >= 14
    }
    assert max(map(len, actual)) >= 5


def test_sum_over_batches_is_exact_beyond_double_precision(spark):
    def sum_signed_values(batch):
        ids = batch["id"].to_numpy()
        return np.array([np.where(ids < 50, 2**55, -(2**55)).sum() + len(ids), 0])

    assert list(
        sum_over_batches(
            spark.range(0, 100, numPartitions=7), sum_signed_values, (2,), exact=True
        )
    ) == [100, 0]
