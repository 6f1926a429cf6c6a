import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import HEADER, generate_edge_case_tables
from tests.support import (
    Stop,
    make_arrow_table,
    assert_matches_sql,
    assert_frames_equal,
    line,
    collect_sorted_rows,
    run_reference_sql,
    write_raw_tables,
)
from tillhouse import Settings, StoredModel, open_model
from tillhouse.analytics import queries as analytics
from tillhouse.definitions import sql_definition
from tillhouse.model.catalog import CATALOG_BUILDERS
from tillhouse.model.dimensions import with_start_order
from tillhouse.model.layout import AGGREGATE_TABLES, CORE_TABLES
from tillhouse.operators.frames import to_report_types
from tillhouse.plans.build import (
    REJECTED_DOCUMENTS_PATH,
    build_analytic_tables,
    build_core_model,
    rebuild_model,
)
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.raw import RawTableCatalog
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.tables import IncompleteTableError, read_table

ANALYTIC_TABLES = (*AGGREGATE_TABLES, *CATALOG_BUILDERS)


@pytest.fixture(scope="module")
def csv_dir(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("csv")
    raw_tables = RawTableCatalog(spark, odd_dir)
    for name in SOURCE_SCHEMAS:
        reordered_df = raw_tables[name].select(raw_tables[name].columns[::-1])
        write_csv(
            reordered_df.toDF(*map(str.upper, reordered_df.columns)),
            str(output_dir / f"{name}.csv"),
        )
    return output_dir


@pytest.fixture
def documents(spark, odd_dir):
    return RawTableCatalog(spark, odd_dir)["model_documents"]


def assert_tables_match_sql(spark, model_dir, data_dir, table_names):
    for name in table_names:
        stored_df = to_report_types(read_table(spark, f"{model_dir}/{name}"))
        actual_df = with_start_order(stored_df) if name == "dim_campaign" else stored_df
        assert_matches_sql(actual_df, data_dir, sql_definition(name))


def list_parquet_files(model_dir, table_names):
    return sorted(
        file
        for name in table_names
        for file in Path(model_dir, name).rglob("*.parquet")
    )


def fail_after_table(table_name):
    def on_table(table):
        if table.table_name == table_name:
            raise Stop

    return on_table


def test_core_model_is_built_from_csv_files(spark, odd_dir, csv_dir, tmp_path):
    report = build_core_model(spark, str(csv_dir), str(tmp_path)).collect()
    assert_tables_match_sql(spark, tmp_path, odd_dir, CORE_TABLES)
    assert sorted(row.table_name for row in report) == sorted(CORE_TABLES)
    for name, row_count, size_bytes in report:
        assert row_count == spark.read.parquet(str(tmp_path / name)).count()
        assert (
            size_bytes
            >= sum(file.stat().st_size for file in list_parquet_files(tmp_path, [name]))
            > 0
        )
    assert dict(read_table(spark, str(tmp_path / "dim_household")).dtypes)[
        "spend_y1"
    ].startswith("decimal")


# Synthetic CSV files that are intentionally malformed.
@pytest.mark.parametrize(
    ("source", "text", "message"),
    [
        ("coupon", "coupon_upc,campaign\n1,2\n", "product_id"),
        (
            "causal_data",
            "product_id,store_id,week_no,display,mailer\n1,2,three,0,0\n",
            "MALFORMED",
        ),
        (
            "transaction_data",
            f"{HEADER}\n1,1,1,1,1,free,1,0,1200,1,0,0\n",
            "doesn't fit",
        ),
        (
            "campaign_table",
            "description,household_key,campaign\nTypeA,7\n",
            "MALFORMED",
        ),
        (
            "campaign_table",
            "description,household_key,campaign\nTypeA,7,1,9\n",
            "MALFORMED",
        ),
        (
            "causal_data",
            "product_id,store_id,week_no,display,mailer\n1,,3,0,0\n",
            "store_id must not be null",
        ),
    ],
    ids=[
        "missing column",
        "bad week",
        "bad amount",
        "short line",
        "long line",
        "null key",
    ],
)
def test_invalid_csv_fails_without_modifying_existing_model(
    spark, csv_dir, model_copy, source, text, message
):
    raw_dir = shutil.copytree(csv_dir, model_copy.parent / "raw")
    (raw_dir / f"{source}.csv" / "extra.csv").write_text(text)
    files_before = list_parquet_files(model_copy, CORE_TABLES)
    with pytest.raises(Exception, match=message):
        build_core_model(spark, str(raw_dir), str(model_copy))
    assert list_parquet_files(model_copy, CORE_TABLES) == files_before
    assert StoredModel(spark, str(model_copy)).dim_date.count() == 711


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (
            make_arrow_table("transaction_data", [line()]).drop("sales_value"),
            "lacks these columns: sales_value",
        ),
        (
            make_arrow_table("transaction_data", [line(basket_id=None)]),
            "basket_id must not be null",
        ),
    ],
    ids=["missing column", "null key"],
)
def test_invalid_parquet_fails_without_modifying_existing_model(
    spark, odd_dir, model_copy, lines, message
):
    raw_dir = shutil.copytree(odd_dir, model_copy.parent / "raw")
    pq.write_table(lines, raw_dir / "transaction_data.parquet")
    files_before = list_parquet_files(model_copy, CORE_TABLES)
    with pytest.raises(Exception, match=message):
        build_core_model(spark, str(raw_dir), str(model_copy))
    assert list_parquet_files(model_copy, CORE_TABLES) == files_before


def test_analytic_build_overwrites_its_tables_and_preserves_core_tables(
    spark, odd_dir, model_copy, documents
):
    core_files = list_parquet_files(model_copy, CORE_TABLES)
    report_df = build_analytic_tables(spark, str(model_copy), documents)
    assert list_parquet_files(model_copy, CORE_TABLES) == core_files
    assert_tables_match_sql(spark, model_copy, odd_dir, ANALYTIC_TABLES)
    assert read_table(spark, str(model_copy / REJECTED_DOCUMENTS_PATH)).count() == 9

    control_totals = dict(collect_sorted_rows(report_df, "table_name", "control_total"))
    amount_exprs = dict(
        zip(
            AGGREGATE_TABLES,
            ("sales_y1 + sales_y2", "sales_y1 + sales_y2", "post_spend", "sales"),
        )
    )
    for name, amount_expr in amount_exprs.items():
        [(expected,)] = run_reference_sql(
            odd_dir, f"-- uses: {name}\nSELECT sum({amount_expr}) FROM {name}"
        )
        assert control_totals[name] == pytest.approx(expected)
    assert [control_totals[name] for name in CATALOG_BUILDERS] == [None] * 5


def test_analytic_build_requires_all_core_tables(spark, built_dir, tmp_path, documents):
    incomplete_dir = shutil.copytree(
        built_dir, tmp_path / "model", ignore=shutil.ignore_patterns("dim_store")
    )
    with pytest.raises(IncompleteTableError, match="dim_store"):
        build_analytic_tables(spark, str(incomplete_dir), documents)


@pytest.mark.parametrize("last_table", ["fact_transactions", "agg_dept_yoy_by_cohort"])
def test_interrupted_rebuild_resumes_without_stale_data(
    spark, model_copy, tmp_path, last_table
):
    tables = {
        name: rows[: len(rows) // 2]
        for name, rows in generate_edge_case_tables().items()
    }
    tables["transaction_data"] = [
        sale for sale in tables["transaction_data"] if sale["day"] <= 365
    ]
    refreshed_dir = write_raw_tables(tmp_path / "raw", **tables)
    documents_df = RawTableCatalog(spark, refreshed_dir)["model_documents"]

    with pytest.raises(Stop):
        rebuild_model(
            spark,
            refreshed_dir,
            str(model_copy),
            documents_df,
            on_table=fail_after_table(last_table),
        )
    completed_files = list_parquet_files(model_copy, [last_table])
    report_df = rebuild_model(spark, refreshed_dir, str(model_copy), documents_df)

    assert report_df.count() == 20
    assert list_parquet_files(model_copy, [last_table]) == completed_files
    assert_tables_match_sql(
        spark, model_copy, refreshed_dir, CORE_TABLES + ANALYTIC_TABLES
    )


def test_interrupted_rebuild_restarts_when_input_changes(
    spark, odd_dir, model_copy, tmp_path, documents
):
    raw_dir = write_raw_tables(tmp_path / "raw")
    with pytest.raises(Stop):
        rebuild_model(
            spark,
            raw_dir,
            str(model_copy),
            documents,
            on_table=fail_after_table("fact_transactions"),
        )
    with pytest.raises(IncompleteTableError):
        open_model(spark, str(model_copy))

    write_raw_tables(tmp_path / "raw", **generate_edge_case_tables())
    rebuild_model(spark, raw_dir, str(model_copy), documents)
    assert_tables_match_sql(
        spark, model_copy, odd_dir, ["fact_transactions", "dim_household"]
    )


def test_model_persists_settings_and_ignores_stale_aggregates(
    spark, odd_dir, model_copy
):
    settings = Settings(last_day=400, pre_days=7)
    build_core_model(spark, odd_dir, str(model_copy), settings)
    model = open_model(spark, str(model_copy))
    assert model.settings == settings
    assert model.dim_date.count() == 400
    assert (
        not model.table("agg_household_campaign_lift")
        .where("campaign = 10")
        .first()
        .has_complete_post_window
    )


@pytest.mark.parametrize(
    "report",
    [
        analytics.headline_kpis,
        analytics.demographic_kpis,
        analytics.spend_by_demographic,
        analytics.fastest_moving_commodities,
        analytics.diff_in_diff,
        analytics.promo_effect_by_department,
    ],
)
def test_reports_match_between_raw_tables_and_stored_model(
    spark, odd_dir, built_dir, report
):
    assert_frames_equal(report(spark, built_dir), report(spark, odd_dir))
