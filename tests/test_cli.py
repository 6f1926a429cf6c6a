import json
import re
import shutil
from pathlib import Path

import pytest

from tests.support import collect_sorted_rows, run_reference_sql
from tillhouse.cli import main
from tillhouse.reports import get_available_reports
from tillhouse.sources.tables import read_table


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_builds_validates_and_merges_into_model(spark, run, odd_dir, tmp_path):
    model_dir = tmp_path / "model"
    document_path = tmp_path / "shop.json"
    document_path.write_text(
        json.dumps({"name": "shop", "measures": [{"name": "Discount Rate"}]})
    )

    assert "dim_household" in run(
        "build-core", odd_dir, model_dir, "--set", "last_day=730"
    )
    assert "catalog_measures" in run("build-analytics", model_dir, document_path)
    assert "|730 " in run("sql", model_dir, "SELECT count(*) FROM dim_date")
    measures_df = read_table(spark, str(model_dir / "catalog_measures"))
    assert collect_sorted_rows(measures_df, "model_name", "category") == [
        ("shop", "Discount")
    ]

    run("validate", model_dir, "--raw", odd_dir, "--set", "last_day=730")
    assert "inserted_lines" in run(
        "merge", f"{odd_dir}/transaction_files.parquet", model_dir, tmp_path / "ingest"
    )
    run("validate", model_dir, "--raw", odd_dir, "--set", "last_day=730", status=1)


def test_catalog_describes_built_model_when_no_documents_are_given(
    spark, run, odd_dir, tmp_path
):
    run("rebuild", odd_dir, tmp_path)
    expected_counts = {
        "catalog_tables": 15,
        "catalog_relationships": 14,
        "catalog_hierarchies": 8,
        "catalog_measures": 35,
    }
    assert {
        name: read_table(spark, str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts
    catalog_columns_df = read_table(spark, str(tmp_path / "catalog_columns")).where(
        "table_name = 'dim_household'"
    )
    household_df = read_table(spark, str(tmp_path / "dim_household"))
    assert collect_sorted_rows(
        catalog_columns_df, "column_name", "data_type"
    ) == sorted(household_df.dtypes)


def test_measure_filters_groups_and_saves_result(spark, run, odd_dir, tmp_path):
    output_dir = tmp_path / "result"
    filters = [
        "--where",
        "year_idx=1",
        "--where",
        "product_id=1",
        "--where",
        "product_id=2",
    ]
    run(
        "--save",
        output_dir,
        "measure",
        odd_dir,
        "total_units",
        "--by",
        "product_id",
        *filters,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir))
    ) == run_reference_sql(
        odd_dir,
        "SELECT product_id, sum(quantity) FROM transaction_data "
        "WHERE day BETWEEN 1 AND 365 AND product_id IN (1, 2) GROUP BY 1 ORDER BY 1",
    )


def test_profiles_csv_with_unknown_schema(spark, run, tmp_path):
    (tmp_path / "new.csv").write_text(
        "id,unit.price,since\n1,1.125,2020-01-01\n1,,2020-01-02\n"
    )
    run("--save", tmp_path / "profile", "profile", tmp_path / "new.csv")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "profile"))) == [
        ("id", 2, 0, 1, 1, 1),
        ("since", 2, 0, 2, None, None),
        ("unit.price", 2, 1, 1, 1.125, 1.125),
    ]


def test_report_with_failed_check_exits_nonzero(run, odd_dir):
    assert "Growing" in run("report", odd_dir, "trend_cohort_profile")
    run("report", odd_dir, "check_value_ranges", status=1)


def test_invalid_input_exits_with_error_message(run, odd_dir, tmp_path):
    assert "no finished build" in run(
        "merge", odd_dir, tmp_path, tmp_path / "ingest", status=2
    )
    assert "unknown settings" in run(
        "build-core", odd_dir, tmp_path, "--set", "colour=red", status=2
    )
    assert "no dimension has" in run(
        "measure", odd_dir, "total_sales", "--by", "colour", status=2
    )


def test_batch_and_streaming_commands_ingest_raw_files(spark, run, odd_dir, tmp_path):
    sales_path = f"{odd_dir}/transaction_data.parquet"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(sales_path, landing_dir)

    assert "field count" in run(
        "ingest", f"{odd_dir}/transaction_files.parquet", tmp_path / "ingest"
    )
    run("load-promo-sales", tmp_path / "promo", "week-1", "--sales", sales_path)
    run(
        "stream",
        landing_dir,
        tmp_path / "weekly",
        tmp_path / "one",
        "--job",
        "weekly-sales",
    )
    run(
        "stream",
        landing_dir,
        tmp_path / "windows",
        tmp_path / "two",
        "--job",
        "campaign-windows",
        "--data",
        odd_dir,
    )

    for table in ("promo/agg_promo_sales_weekly", "weekly", "windows"):
        assert not read_table(spark, str(tmp_path / table)).isEmpty()


def test_every_report_is_documented():
    reports_doc = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", reports_doc, re.MULTILINE)) == set(
        get_available_reports()
    )
