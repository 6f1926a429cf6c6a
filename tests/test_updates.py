from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stop,
    assert_matches_sql,
    assert_frames_equal,
    line,
    make_raw_df,
    collect_sorted_rows,
    run_reference_sql,
    fail_on_call,
)
from tillhouse import DerivedModel, open_model
from tillhouse.definitions import sql_definition
from tillhouse.model.tables import StaleModelError
from tillhouse.operators.frames import to_report_types
from tillhouse.plans.incremental import PromoSalesRefresh
from tillhouse.plans.merge import merge_and_refresh, merge_deliveries, summarize_merge
from tillhouse.sources import tables, upsert
from tillhouse.sources.raw import RawTableCatalog
from tillhouse.sources.schemas import SALES_LINE_SCHEMA
from tillhouse.sources.tables import read_table


@pytest.fixture
def raw(spark, odd_dir):
    return RawTableCatalog(spark, odd_dir)


@pytest.fixture
def merge(model_copy, tmp_path):
    return lambda files: merge_deliveries(
        files, str(model_copy / "fact_transactions"), str(tmp_path / "ingest")
    )


def assert_fully_merged(merged, odd_dir):
    assert_matches_sql(
        to_report_types(summarize_merge(merged)),
        odd_dir,
        sql_definition("merge_delivered_lines"),
    )


def test_merge_is_idempotent_and_handles_out_of_order_files(
    spark, odd_dir, raw, merge, tmp_path
):
    files = raw["transaction_files"]
    is_newer = F.col("file_id") < 30
    merge(files.where(is_newer))
    incremental_rows = collect_sorted_rows(merge(files.where(~is_newer)))
    remerged = merge(files)
    assert collect_sorted_rows(remerged) == incremental_rows
    assert_fully_merged(remerged, odd_dir)
    assert (
        read_table(spark, str(tmp_path / "ingest" / "quarantined_lines")).count() > 20
    )


@pytest.mark.parametrize(
    "step", ["write_marker", "move_files"], ids=["while staging", "while publishing"]
)
def test_interrupted_merge_can_be_retried(odd_dir, raw, merge, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(upsert, step, fail_on_call(1, getattr(upsert, step)))
        merge(raw["transaction_files"])
    assert_fully_merged(merge(raw["transaction_files"]), odd_dir)


def test_next_merge_recovers_from_failure_between_ledger_and_fact_upserts(
    odd_dir, raw, merge, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            upsert.KeyedTable, "upsert", fail_on_call(2, upsert.KeyedTable.upsert)
        )
        merge(raw["transaction_files"])
    assert_fully_merged(merge(raw["transaction_files"].limit(0)), odd_dir)


def test_merged_model_is_stale_until_refreshed_to_match_full_build(
    spark, odd_dir, raw, merge, model_copy, tmp_path
):
    files = raw["transaction_files"]
    merge(files.where("file_id < 30"))
    with pytest.raises(StaleModelError):
        open_model(spark, str(model_copy))

    report = merge_and_refresh(
        files, str(model_copy), odd_dir, str(tmp_path / "ingest")
    )
    model = open_model(spark, str(model_copy))
    expected = DerivedModel(
        spark,
        {
            **raw,
            "transaction_data": model.fact_transactions.select(SALES_LINE_SCHEMA.names),
        },
    )
    totals = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            report.groupBy("table_name").sum("row_count", "control_total")
        )
    }
    assert len(totals) == 7
    for name, (row_count, _) in totals.items():
        assert_frames_equal(
            read_table(spark, str(model_copy / name)), expected.table(name)
        )
        assert row_count == model.table(name).count()
    totals_sql = "-- uses: merge_delivered_lines\nSELECT sum(line_count), sum(sales) FROM merge_delivered_lines"
    assert totals["fact_transactions"] == pytest.approx(
        run_reference_sql(odd_dir, totals_sql)[0]
    )


def test_basket_correction_rewrites_only_one_partition(spark, raw, merge, model_copy):
    def list_data_files():
        return set(model_copy.glob("fact_transactions/part=*/*.parquet"))

    line_counts = (
        raw["transaction_data"]
        .groupBy("basket_id", "product_id")
        .agg(F.min("day"), F.count("*").alias("lines"))
    )
    basket_id, product_id, day, _ = (
        line_counts.where("lines = 1").orderBy("basket_id", "product_id").first()
    )
    corrected = line(
        basket_id=basket_id, product_id=product_id, day=day, sales_value=987
    )
    csv_content = f"{','.join(corrected)}\n{','.join(map(str, corrected.values()))}"
    files_before = list_data_files()
    merged = merge(
        make_raw_df(
            spark, "transaction_files", [(1, datetime(2022, 1, 1), csv_content)]
        )
    )
    assert merged.where("sales_value = 987").count() == 1
    assert len({file.parent for file in files_before - list_data_files()}) == 1
    assert len({file.parent for file in files_before}) > 20


def test_corrected_load_removes_stale_rows(spark, tmp_path):
    table = PromoSalesRefresh(spark, str(tmp_path))
    for product_id, week_no in ((1, 1), (2, 60)):
        table.apply_load(
            "a",
            make_raw_df(
                spark,
                "transaction_data",
                [line(product_id=product_id, week_no=week_no)],
            ),
        )
    assert collect_sorted_rows(table.read(), "product_id", "week_no", "sales") == [
        (2, 60, 1)
    ]


def test_out_of_order_loads_match_full_build(spark, odd_dir, raw, tmp_path):
    lines = raw["transaction_data"]
    promotions = raw["causal_data"]
    line_filter = F.col("quantity") == 1
    promotion_filter = F.col("display").eqNullSafe("0")
    table = PromoSalesRefresh(spark, str(tmp_path))

    table.apply_load("a", promotions=promotions.where(promotion_filter))
    assert table.read().isEmpty()
    table.apply_load("b", lines=lines.where(line_filter))
    table.apply_load(
        "c", lines.where(~line_filter), promotions.where(~promotion_filter)
    )
    table.apply_load("b", lines=lines.where(line_filter))

    assert_matches_sql(
        to_report_types(table.read()), odd_dir, sql_definition("agg_promo_sales_weekly")
    )


@pytest.mark.parametrize(
    "stop",
    [(tables, "write_manifest"), (upsert, "move_files")],
    ids=["summary", "upsert"],
)
def test_retried_load_is_idempotent_and_preserves_other_partitions(
    spark, odd_dir, raw, tmp_path, monkeypatch, stop
):
    lines = raw["transaction_data"]
    is_late = F.col("day") == 366
    table = PromoSalesRefresh(spark, str(tmp_path))
    table.apply_load("first", lines.where(~is_late), raw["causal_data"])
    first_quarter_dir = tmp_path / "agg_promo_sales_weekly" / "part=1"
    files_before = sorted(first_quarter_dir.iterdir())

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(*stop, fail_on_call(1, getattr(*stop)))
        table.apply_load("late", lines.where(is_late))
    table.apply_load("late", lines.where(is_late))

    assert sorted(first_quarter_dir.iterdir()) == files_before
    assert_matches_sql(
        to_report_types(table.read()), odd_dir, sql_definition("agg_promo_sales_weekly")
    )


def test_rejects_path_traversal_in_load_id(spark, raw, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        PromoSalesRefresh(spark, str(tmp_path)).apply_load(
            "../x", raw["transaction_data"]
        )
