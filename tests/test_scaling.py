"""Tests that shuffles, spills and per-task memory stay proportionate to the input size."""

import re
from fractions import Fraction
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_frames_equal,
    get_physical_plan,
    collect_sorted_rows,
    session_config,
)
from tillhouse import open_model
from tillhouse.dashboard.data import DashboardData
from tillhouse.definitions import sql_definition
from tillhouse.measures import selection, slice_measures
from tillhouse.model.aggregates import category_cohort_years
from tillhouse.operators import sizing
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.hierarchy import hierarchy_rollup
from tillhouse.operators.joins import lookup, sparse_lookup
from tillhouse.plans.build import build_core_model
from tillhouse.plans.incremental import PromoSalesRefresh
from tillhouse.quality.targets import targets_from_raw
from tillhouse.reports import get_available_reports
from tillhouse.sources.tables import write_table
from tillhouse.sources.upsert import KeyedTable

COMMODITY_REPORTS = [
    "category_winners_and_losers",
    "commodity_trend_matrix",
    "fastest_moving_commodities",
]


def get_scan_stage_operators(df, table="transaction_data"):
    """Return the physical plan operators that run in the same stage as the scan of `table`."""
    with session_config(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        nodes = get_physical_plan(df).splitlines()
    scan_index = next(
        index
        for index, node in enumerate(nodes)
        if "FileScan" in node and table in node
    )
    return "\n".join(nodes[:scan_index]).rpartition("Exchange hashpartitioning")[2]


def patch_sales_size_ratio(spark, data_dir, monkeypatch, size_ratio):
    """Patch `BYTES_PER_TASK` so the sales table in `data_dir` is `size_ratio` times the per-task target size."""
    size_bytes = sizing.estimated_bytes(
        open_model(spark, data_dir).raw["transaction_data"]
    )
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", Fraction(size_bytes, size_ratio))


def get_shuffle_partition_counts(df, first_key):
    """Return the distinct partition counts of the shuffles whose first partitioning key is `first_key`."""
    counts = re.findall(
        rf"Exchange hashpartitioning\({first_key}#[^)]*, (\d+)\)", get_physical_plan(df)
    )
    return set(map(int, counts))


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 8)
    for count in (1000, 3000):
        assert f", {count}), REPARTITION_BY_NUM" in get_physical_plan(
            sizing.repartition_by_size(spark.range(count), "id")
        )


def test_partitioned_tables_are_written_without_a_sort(spark, tmp_path):
    session = spark.newSession()
    df = session.range(500, numPartitions=1)
    path = str(tmp_path / "table")
    assert collect_sorted_rows(
        write_table(df, path, df.id % 60)
    ) == collect_sorted_rows(df)
    session.sql(f"CREATE TEMPORARY VIEW stored USING parquet OPTIONS (path '{path}')")
    [plan] = session.sql(
        "EXPLAIN INSERT INTO stored SELECT id, int(id % 60) FROM range(500)"
    ).first()
    assert "WriteFiles" in plan and "Sort " not in plan


def test_weekly_product_sales_are_shuffled_once(spark, odd_dir):
    weekly_df = open_model(spark, odd_dir).table("agg_promo_sales_weekly")
    assert "Aggregate" not in get_scan_stage_operators(weekly_df)
    assert not re.search(
        r"hashpartitioning\([^)]*basket_id", get_physical_plan(weekly_df)
    )


def test_daily_rows_are_not_shuffled_per_campaign(spark, odd_dir):
    plan = get_physical_plan(
        open_model(spark, odd_dir).table("agg_household_campaign_lift")
    )
    assert not re.search(
        r"hashpartitioning\(household_key#\w+, campaign",
        plan.partition("REPARTITION_BY_NUM")[0],
    )


def test_drilldown_window_orders_by_path_id_instead_of_label(spark, odd_dir):
    plan = get_physical_plan(
        get_available_reports()["product_drilldown"](spark, odd_dir)
    )
    [window] = [node for node in plan.splitlines() if "Window [lag(" in node]
    assert "commodity_desc" not in window


def test_single_level_rollup_excludes_null_ids_from_distinct_count(spark):
    members_df = create_literal_df(
        spark, [(1, "a"), (2, "a"), (3, "b")], "key long, label string"
    )
    facts_df = create_literal_df(
        spark, [(1, 7), (2, 7), (2, 8), (3, None)], "key long, id long"
    )
    rollup_df = hierarchy_rollup(
        facts_df, members_df, "key", ["label"], {"total": facts_df.key}, {"ids": "id"}
    )
    assert collect_sorted_rows(rollup_df) == [
        (0, None, 8, 2),
        (1, "a", 5, 2),
        (1, "b", 3, 0),
    ]


def test_rebuild_stages_sources_with_zstd_compression(spark, odd_dir, model_copy):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_files = []

    def record_staged_files(_):
        staged_files.extend(checkpoint_dir.glob("checked-sources-*/*/*.parquet"))

    build_core_model(spark, odd_dir, str(model_copy), on_table=record_staged_files)
    assert {file.suffixes[-2] for file in staged_files} == {".zstd"}


@pytest.mark.parametrize(
    "name",
    [
        "agg_commodity_cohort_yoy",
        "agg_dept_yoy_by_cohort",
        "category_winners_and_losers",
        "commodity_trend_matrix",
        "fastest_moving_commodities",
    ],
)
def test_cohort_reports_do_not_aggregate_in_scan_stage(spark, odd_dir, name):
    assert "Aggregate" not in get_scan_stage_operators(
        get_available_reports()[name](spark, odd_dir)
    )


@pytest.mark.parametrize("name", COMMODITY_REPORTS)
def test_cohort_product_join_partition_count_scales_with_sales_size(
    spark, odd_dir, no_broadcast, monkeypatch, name
):
    for size_ratio in (3000, spark.sparkContext.defaultParallelism + 9):
        patch_sales_size_ratio(spark, odd_dir, monkeypatch, size_ratio)
        report_df = get_available_reports()[name](spark, odd_dir)
        assert get_shuffle_partition_counts(report_df, "product_id") == {size_ratio}
    assert_matches_sql(report_df, odd_dir, sql_definition(name))


@pytest.mark.parametrize("name", COMMODITY_REPORTS)
def test_cohort_shuffles_stay_within_bypass_merge_threshold_until_partitions_are_too_large(
    spark, odd_dir, monkeypatch, name
):
    for size_ratio, expected_partitions in (
        (150, 150),
        (201, 200),
        (1600, 200),
        (1601, 1601),
    ):
        patch_sales_size_ratio(spark, odd_dir, monkeypatch, size_ratio)
        assert get_shuffle_partition_counts(
            get_available_reports()[name](spark, odd_dir), "household_key"
        ) == {expected_partitions}


@pytest.mark.parametrize("name", COMMODITY_REPORTS)
def test_cohort_product_join_stays_within_bypass_merge_threshold_with_high_shuffle_partitions(
    spark, odd_dir, no_broadcast, monkeypatch, name
):
    patch_sales_size_ratio(spark, odd_dir, monkeypatch, 800)
    with session_config(spark, {"spark.sql.shuffle.partitions": "600"}):
        assert get_shuffle_partition_counts(
            get_available_reports()[name](spark, odd_dir), "product_id"
        ) == {200}
        patch_sales_size_ratio(spark, odd_dir, monkeypatch, 1)
        assert_matches_sql(
            get_available_reports()[name](spark, odd_dir), odd_dir, sql_definition(name)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("columns", [["key"], ["key", "value"]])
def test_salted_lookup_uses_requested_partition_count(
    spark, no_broadcast, how, columns
):
    facts_df = (
        spark.range(900)
        .selectExpr("if(id % 2 = 0, 1, nullif(id % 40, 7)) AS key", "id AS value")
        .select(*columns)
    )
    dimension_df = spark.range(35).selectExpr(
        "nullif(id % 30, 3) AS key", "id AS label"
    )
    with session_config(spark, {"spark.sql.shuffle.partitions": "600"}):
        joined_df = lookup(facts_df, dimension_df, ["key"], how, tasks=5)
        assert_frames_equal(joined_df, facts_df.join(dimension_df, "key", how))
        if how in ("inner", "left"):
            assert get_shuffle_partition_counts(joined_df, "key") == {5}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_filters_before_shuffle_when_changes_exceed_broadcast_threshold(
    spark, how
):
    base_df = spark.range(5000).selectExpr(
        "id % 4000 AS a", "nullif(id % 5, 4) AS b", "id AS value"
    )
    changes_df = spark.range(400).selectExpr(
        "int(id % 300 * 17) AS a", "nullif(id * 17 % 5, 4) AS b", "id AS change"
    )
    with session_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "256"}):
        joined_df = sparse_lookup(base_df, changes_df, ["a", "b"], how)
        assert "_mask" in get_physical_plan(joined_df).partition("SortMergeJoin")[2]
        assert_frames_equal(joined_df, base_df.join(changes_df, ["a", "b"], how))


def test_precomputed_trends_produce_same_cohorts_without_household_window(
    spark, built_dir
):
    model = open_model(spark, built_dir)
    inputs = (model.fact_transactions, model.dim_product)
    cohorts_df = category_cohort_years(*inputs, households=model.dim_household)
    assert "windowspecdefinition(household_key" not in get_physical_plan(cohorts_df)
    assert_frames_equal(cohorts_df, category_cohort_years(*inputs))


@pytest.mark.parametrize("name", ["agg_commodity_cohort_yoy", "agg_dept_yoy_by_cohort"])
def test_stored_model_derives_cohorts_from_precomputed_trends(
    spark, odd_dir, built_dir, name
):
    cohorts_df = open_model(spark, built_dir).derive_aggregate(name)
    assert "windowspecdefinition(household_key" not in get_physical_plan(cohorts_df)
    assert_frames_equal(cohorts_df, open_model(spark, odd_dir).table(name))


def test_large_load_recomputes_weekly_sales_without_extra_basket_shuffle(
    spark, odd_dir, tmp_path, no_broadcast, monkeypatch
):
    plans, original_upsert = [], KeyedTable.upsert

    def record_plan_and_upsert(table, changes, dropped_keys):
        plans.append(get_physical_plan(changes))
        original_upsert(table, changes, dropped_keys)

    monkeypatch.setattr(KeyedTable, "upsert", record_plan_and_upsert)
    model = open_model(spark, odd_dir)
    table = PromoSalesRefresh(spark, str(tmp_path))
    table.apply_load("sales", lines=model.raw["transaction_data"])
    table.apply_load("promotions", promotions=model.raw["causal_data"])
    assert not re.search(r"hashpartitioning\([^)]*(basket_id|_salt)", "".join(plans))
    assert_frames_equal(table.read(), model.table("agg_promo_sales_weekly"))


def test_shared_measure_input_is_materialized_without_aggregation(
    spark, odd_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        selection,
        "materialize",
        lambda df, _: plans.append(get_physical_plan(df)) or df,
    )
    get_available_reports()["department_discounts_and_growth"](spark, odd_dir)
    [plan] = plans
    assert "Aggregate" not in plan


def test_distinct_basket_and_household_counts_avoid_expand(spark, odd_dir):
    model = open_model(spark, odd_dir)
    counts_df = slice_measures(model, ["total_baskets", "active_households"])
    assert "Expand" not in get_physical_plan(counts_df)
    expected_df = model.fact_transactions.selectExpr(
        "count(DISTINCT basket_id)", "count(DISTINCT household_key)"
    )
    assert collect_sorted_rows(counts_df) == [tuple(expected_df.first())]


def test_load_targets_avoid_per_basket_hash_aggregate(spark, odd_dir):
    plan = get_physical_plan(targets_from_raw(spark, open_model(spark, odd_dir).raw))
    assert "HashAggregate(keys=[basket_id" not in plan


@pytest.mark.parametrize("name", ["category_sales", "promotion_sales"])
def test_dashboard_summaries_do_not_aggregate_in_scan_stage(spark, built_dir, name):
    summary_df = getattr(DashboardData(open_model(spark, built_dir)), name)
    assert "Aggregate" not in get_scan_stage_operators(summary_df, "fact_transactions")


def test_unique_key_check_shuffles_each_table_once_without_partial_aggregation(
    spark, odd_dir
):
    report_df = get_available_reports()["check_unique_keys"](spark, odd_dir)
    assert "Aggregate" not in get_scan_stage_operators(report_df)
    assert get_physical_plan(report_df).count("Exchange hashpartitioning") == 7
