"""Tests for physical plan properties that determine query cost at scale."""

import re

import pytest

from tests.support import track_scan_count, get_physical_plan, session_config
from tillhouse import DerivedModel, open_model
from tillhouse.analytics.lift import campaign_run_lift, diff_in_diff
from tillhouse.analytics.promotions import promotion_footprint
from tillhouse.measures import MEASURES, slice_measures
from tillhouse.operators.joins import lookup
from tillhouse.reports import get_available_reports
from tillhouse.sources.raw import RawTableCatalog


@pytest.fixture
def plan_of(spark, odd_dir):
    def explain(name):
        with session_config(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_physical_plan(get_available_reports()[name](spark, odd_dir))

    return explain


def find_sales_scans(plan):
    return [
        node
        for node in plan.splitlines()
        if "FileScan" in node and "transaction_data" in node
    ]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("fact_transactions", 0),
        ("dim_product", 0),
        ("catalog_columns", 0),
        ("fact_causal_weekly", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == shuffles


def test_household_trends_read_three_columns_in_one_scan(plan_of):
    plan = plan_of("trend_cohort_profile")
    assert plan.count("FileScan") == 1
    assert (
        "ReadSchema: struct<household_key:bigint,day:bigint,sales_value:decimal(18,2)>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "dim_household",
        "agg_commodity_cohort_yoy",
        "agg_dept_yoy_by_cohort",
        "agg_promo_sales_weekly",
        "marketing_kpis",
        "check_value_ranges",
        "headline_kpis",
    ],
)
def test_sales_are_scanned_once(plan_of, name):
    assert len(find_sales_scans(plan_of(name))) == 1


@pytest.mark.parametrize(
    "name", ["household_department_trend", "weekly_sales_by_exposure"]
)
def test_day_filter_is_pushed_down_to_scan(plan_of, name):
    [scan] = find_sales_scans(plan_of(name))
    assert "LessThanOrEqual(day,711)" in scan


def test_household_campaign_panel_is_not_shuffled(plan_of):
    plan = plan_of("agg_household_campaign_lift")
    assert plan.index("Generate inline") < plan.index("Exchange")


def test_panel_household_scan_reads_only_key_column(plan_of):
    household_scan, _ = find_sales_scans(plan_of("agg_household_campaign_lift"))
    assert "ReadSchema: struct<household_key:bigint>" in household_scan


def test_salted_join_allows_predicate_pushdown_and_column_pruning(
    spark, odd_dir, no_broadcast
):
    model = open_model(spark, odd_dir)
    joined_df = lookup(model.fact_transactions, model.dim_product, ["product_id"])
    with session_config(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        [scan] = find_sales_scans(
            get_physical_plan(joined_df.where("day = 5").select("department"))
        )
    assert "EqualTo(day,5)" in scan and "sales_value" not in scan


def test_year_filter_prunes_sales_partitions(spark, built_dir):
    measures_df = slice_measures(
        open_model(spark, built_dir), ["total_sales"], ["department"], {"year_idx": 2}
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*part#\d+L >= 20[^]]*part#\d+L <= 35",
        get_physical_plan(measures_df),
    )


@pytest.mark.parametrize("by", [("department", "year_idx"), ("campaign", "hh_trend")])
def test_computing_all_measures_scans_sales_at_most_three_times(
    spark, odd_dir, no_broadcast, by
):
    raw = RawTableCatalog(spark, odd_dir)
    sales_df, get_scan_count = track_scan_count(raw["transaction_data"])
    slice_measures(
        DerivedModel(spark, {**raw, "transaction_data": sales_df}),
        MEASURES,
        by,
        {"year_idx": 2},
    ).collect()
    assert get_scan_count() <= 3


@pytest.mark.parametrize("estimate", [diff_in_diff, campaign_run_lift])
def test_lift_estimates_scan_sales_once(spark, odd_dir, no_broadcast, estimate):
    model = open_model(spark, odd_dir)
    sales_df, get_scan_count = track_scan_count(model.fact_transactions)
    estimate(sales_df, model.dim_campaign, model.fact_campaign_received).collect()
    assert get_scan_count() == 1


def test_promotion_footprint_scans_causal_data_once(spark, odd_dir):
    causal_df, get_scan_count = track_scan_count(
        RawTableCatalog(spark, odd_dir)["causal_data"]
    )
    promotion_footprint(causal_df).collect()
    assert get_scan_count() == 1


def test_json_documents_are_parsed_once(plan_of):
    assert plan_of("catalog_hierarchies").count("from_json") == 1
