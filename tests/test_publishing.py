import json
import shutil

import pytest

from tests.support import (
    assert_frames_equal,
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
)
from tillhouse import open_model
from tillhouse.dashboard.publish import publish_dashboard
from tillhouse.measures import slice_measures
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans import queries as jobs
from tillhouse.plans.findings import publish_findings, read_findings, read_load_targets
from tillhouse.quality.targets import TARGET_SCHEMA, validate_model
from tillhouse.sources.raw import RawTableCatalog
from tillhouse.sources.tables import read_table, write_table


@pytest.fixture(scope="module")
def dashboard(spark, built_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("dashboard")
    return (
        output_dir,
        publish_dashboard(open_model(spark, built_dir), str(output_dir)).collect(),
    )


@pytest.fixture(scope="module")
def findings(spark, odd_dir, built_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("findings") / "findings.json"
    publish_findings(
        open_model(spark, built_dir),
        str(path),
        RawTableCatalog(spark, odd_dir)["causal_data"],
    )
    return path


@pytest.mark.parametrize(
    ("table", "page_filter"),
    [
        ("spend_trends/spend_trend_kpis", {}),
        ("categories/category_kpis", {"has_real_category": True}),
        ("demographics/surveyed_household_kpis", {"has_demographics": True}),
        ("marketing/marketing_impact_kpis", {"extends_past_observation": False}),
        ("promotions/promotion_kpis", {"has_real_category": True}),
    ],
)
def test_kpi_cards_match_measures_with_same_filters(
    spark, built_dir, dashboard, table, page_filter
):
    cards_df = read_table(spark, str(dashboard[0] / table))
    actual_df = cards_df.where(
        "year_slicer = 'Y2' AND trend_slicer = 'Declining'"
    ).drop("year_slicer", "trend_slicer")
    filters = {"year_idx": 2, "hh_trend": "Declining", **page_filter}
    assert_frames_equal(
        actual_df,
        slice_measures(
            open_model(spark, built_dir), actual_df.columns, filters=filters
        ),
    )


@pytest.mark.parametrize(
    ("section", "topic", "definition"),
    [
        ("headline", "totals", "headline_kpis"),
        ("cohorts", "trends", "trend_cohort_profile"),
        ("marketing", "diff_in_diff", "diff_in_diff"),
        ("demographics", "answers", "spend_by_demographic"),
        ("categories", "top_commodities", "top_commodities"),
        ("promotions", "codes", "promotion_footprint"),
    ],
)
def test_findings_match_sql_definitions(odd_dir, findings, section, topic, definition):
    entries = json.loads(findings.read_text(encoding="utf-8"))[section][topic]
    expected = run_reference_sql(
        odd_dir, f"-- uses: {definition}\nSELECT * FROM {definition}"
    )
    assert_same_rows([tuple(entry.values()) for entry in entries], expected)


def test_read_findings_returns_one_row_per_field(spark, findings):
    document = json.loads(findings.read_text(encoding="utf-8"))
    findings_df = read_findings(spark, str(findings))
    entries = [
        entry
        for topics in document.values()
        for topic_entries in topics.values()
        for entry in topic_entries
    ]
    assert findings_df.count() == sum(map(len, entries))
    household_count = document["headline"]["totals"][0]["active_households"]
    assert collect_sorted_rows(
        findings_df.where("topic = 'totals' AND field = 'active_households'"), "value"
    ) == [(str(household_count),)]


@pytest.mark.parametrize(
    ("job", "column", "distinct_values"),
    [
        (jobs.build_analytic_tables, "table_name", 9),
        (jobs.publish_dashboard_tables, "table_name", 27),
        (jobs.publish_findings_report, "section", 8),
    ],
)
def test_jobs_complete_on_empty_tables(spark, empty_dir, job, column, distinct_values):
    assert job(spark, empty_dir).select(column).distinct().count() == distinct_values


def get_failed_checks(spark, model_dir, targets_df):
    checks = validate_model(spark, str(model_dir), targets_df).collect()
    assert len(checks) == targets_df.count()
    return {check[:3] for check in checks if not check.passed}


def test_model_passes_validation_against_its_own_findings(spark, built_dir, findings):
    targets_df = read_load_targets(spark, str(findings))
    assert targets_df.count() == 33
    assert get_failed_checks(spark, built_dir, targets_df) == set()


def test_validation_detects_missing_partitions_duplicates_and_missing_tables(
    spark, built_dir, findings, tmp_path
):
    corrupted_dir = shutil.copytree(
        built_dir,
        tmp_path / "model",
        ignore=shutil.ignore_patterns("part=2", "dim_coupon"),
    )
    stores_df = read_table(spark, f"{built_dir}/dim_store")
    write_table(stores_df.union(stores_df), str(corrupted_dir / "dim_store"))

    failed_checks = get_failed_checks(
        spark, corrupted_dir, read_load_targets(spark, str(findings))
    )

    assert {table for _, table, _ in failed_checks} == {
        "fact_transactions",
        "dim_store",
        "dim_coupon",
    }
    assert failed_checks >= {
        ("row_count", "fact_transactions", "*"),
        ("kpi", "fact_transactions", "total_sales"),
        ("repeated_keys", "dim_store", "*"),
        ("row_count", "dim_coupon", "*"),
    }


def test_kpi_tolerance_is_one_unit_in_last_place(spark, odd_dir, built_dir):
    net, gross = run_reference_sql(
        odd_dir,
        "-- uses: headline_kpis\nSELECT total_sales, gross_sales FROM headline_kpis",
    )[0]
    target_values = {
        "total_sales": net + 0.9,
        "gross_sales": gross + 1.1,
        "discount_rate": None,
    }
    targets_df = create_literal_df(
        spark,
        [("kpi", "fact_transactions", *target) for target in target_values.items()],
        TARGET_SCHEMA,
    )
    assert get_failed_checks(spark, built_dir, targets_df) == {
        ("kpi", "fact_transactions", "gross_sales")
    }
