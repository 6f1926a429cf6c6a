"""Tests for streaming queries and checkpoint recovery.

`run_stream` feeds each query randomly ordered rows in three micro-batches, injects one failure
before a batch is committed, and restarts the query from its checkpoint.
"""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.odd_tables import HEADER, generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_frames_equal,
    assert_same_rows,
    line,
    collect_sorted_rows,
    run_reference_sql,
    fail_on_call,
)
from tillhouse import open_model
from tillhouse.model.facts import fact_transactions
from tillhouse.sources.deliveries import validate_lines, split_by_validity
from tillhouse.sources.raw import RawTableCatalog
from tillhouse.sources.tables import read_table
from tillhouse.streaming import campaigns, deliveries, feeds, summaries


@pytest.fixture
def run_stream(spark, tmp_path, monkeypatch):
    def run(table, module, start_query):
        landing, output, checkpoint = (
            str(tmp_path / name) for name in ("landing", "output", "checkpoint")
        )
        rows = generate_edge_case_tables()[table]
        random.Random(0).shuffle(rows)
        (tmp_path / "landing").mkdir()
        for file_index in range(3):
            pq.write_table(
                make_arrow_table(table, rows[file_index::3]),
                f"{landing}/{file_index}.parquet",
            )

        def start_failing_sink(changes_df, write_batch, *args):
            return feeds.start_sink(
                changes_df, fail_on_call(2, write_batch, after=True), *args
            )

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(module, "start_sink", start_failing_sink)
            start_query(
                feeds.read_table_stream(spark, landing, table, 1), output, checkpoint
            ).awaitTermination()
        resumed_query = start_query(
            feeds.read_table_stream(spark, landing, table, 1), output, checkpoint
        )
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
        return output

    return run


def test_weekly_sales_match_batch_aggregation(spark, odd_dir, run_stream):
    output = run_stream("transaction_data", summaries, summaries.maintain_weekly_sales)
    expected = run_reference_sql(
        odd_dir,
        """SELECT (day + 6) // 7, count(*), sum(sales_value), count(DISTINCT basket_id), count(DISTINCT household_key)
           FROM transaction_data WHERE day BETWEEN 1 AND 711 GROUP BY 1""",
    )
    assert_same_rows(read_table(spark, output).collect(), expected)


def test_household_trend_matches_household_dimension(spark, odd_dir, run_stream):
    actual_df = read_table(
        spark,
        run_stream("transaction_data", summaries, summaries.maintain_household_trend),
    )
    assert_frames_equal(
        actual_df, open_model(spark, odd_dir).dim_household.select(actual_df.columns)
    )


def test_weekly_promotions_match_batch_fact_table(spark, odd_dir, run_stream):
    actual_df = read_table(
        spark, run_stream("causal_data", summaries, summaries.maintain_causal_weekly)
    )
    assert_frames_equal(actual_df, open_model(spark, odd_dir).fact_causal_weekly)


def test_campaign_window_spend_matches_lift_table(spark, odd_dir, run_stream):
    model = open_model(spark, odd_dir)

    def start_query(sales_stream, *sink_args):
        return campaigns.maintain_campaign_window_spend(
            sales_stream, model.dim_campaign, model.fact_campaign_received, *sink_args
        )

    actual_df = read_table(
        spark, run_stream("transaction_data", campaigns, start_query)
    )
    batch_spend_df = (
        model.table("agg_household_campaign_lift")
        .groupBy("campaign", "exposed")
        .sum("pre_spend", "post_spend")
    )
    expected = {row[:2]: row[2:] for row in collect_sorted_rows(batch_spend_df)}
    assert actual_df.count() == 2 * model.dim_campaign.count()
    for row in collect_sorted_rows(
        actual_df, "campaign", "exposed", "pre_spend", "post_spend"
    ):
        assert row[2:] == expected.get(row[:2], (0, 0))


def test_delivery_lines_are_written_exactly_once(spark, odd_dir, run_stream):
    output = run_stream("transaction_files", deliveries, deliveries.load_deliveries)
    files_df = RawTableCatalog(spark, odd_dir)["transaction_files"]
    accepted_df, quarantined_df = split_by_validity(validate_lines(files_df))
    assert_frames_equal(
        spark.read.parquet(f"{output}/{deliveries.SALES_TABLE}").drop("batch_id"),
        fact_transactions(accepted_df),
    )
    assert_frames_equal(
        spark.read.parquet(f"{output}/{deliveries.QUARANTINE_TABLE}").drop("batch_id"),
        quarantined_df,
    )
    summary_df = deliveries.summarize_loaded_files(spark, output)
    totals = summary_df.agg(
        F.count("*"), F.sum("stored_lines"), F.sum("rejected_lines")
    ).first()
    assert totals == (files_df.count(), accepted_df.count(), quarantined_df.count())


def test_new_csv_files_are_ingested_incrementally(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    landing.mkdir()
    for name in ("monday", "tuesday"):
        (landing / f"{name}.csv").write_text(
            f"{HEADER}\n1,2,3,4,5,6.50,7,-1,900,1,0,0\nnot a line\n"
        )
        delivery_stream = feeds.read_delivery_stream(spark, str(landing))
        deliveries.load_deliveries(
            delivery_stream, output, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert (
        collect_sorted_rows(
            deliveries.summarize_loaded_files(spark, output).drop("file_id")
        )
        == [(1, 1, 6.5, 7.5)] * 2
    )


def test_stream_accepts_late_data_and_rejects_mismatched_checkpoint(spark, tmp_path):
    landing, table, checkpoint = (
        str(tmp_path / name) for name in ("landing", "table", "checkpoint")
    )
    (tmp_path / "landing").mkdir()
    sales_stream = feeds.read_table_stream(spark, landing, "transaction_data")
    query = summaries.maintain_weekly_sales(
        sales_stream, table, checkpoint, interval="100 milliseconds"
    )
    for file_index, day in enumerate([1, 700, 2]):
        pq.write_table(
            make_arrow_table("transaction_data", [line(day=day)]), tmp_path / "upload"
        )
        (tmp_path / "upload").rename(f"{landing}/{file_index}.parquet")
        query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(read_table(spark, table)) == [
        (1, 2, 2, 1, 1),
        (100, 1, 1, 1, 1),
    ]

    with pytest.raises(FileExistsError):
        summaries.maintain_weekly_sales(
            sales_stream, table, str(tmp_path / "other checkpoint")
        )
    with pytest.raises(FileNotFoundError):
        summaries.maintain_weekly_sales(
            sales_stream, str(tmp_path / "other table"), checkpoint
        )
