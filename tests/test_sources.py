import csv
import gzip
import io
import json
import logging
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.odd_tables import HEADER
from tests.support import (
    Stop,
    make_arrow_table,
    assert_frames_equal,
    make_raw_df,
    collect_sorted_rows,
    session_config,
    fail_on_call,
)
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources import csv_files, parquet_files, upsert
from tillhouse.sources.csv_files import (
    HeaderError,
    read_csv,
    read_csv_inferred,
    write_csv,
)
from tillhouse.sources.deliveries import (
    infer_file_schemas,
    ingest_deliveries,
    read_delivery_folder,
)
from tillhouse.sources.documents import (
    parse_documents,
    read_document_folder,
    report_malformed_documents,
)
from tillhouse.sources.files import read_marker, write_marker
from tillhouse.sources.raw import RawTableCatalog
from tillhouse.sources.schemas import SALES_LINE_SCHEMA, SOURCE_SCHEMAS
from tillhouse.sources.scratch import (
    create_output_folder,
    get_checkpoint_folder,
    temporary_folder,
)
from tillhouse.sources.tables import IncompleteTableError, read_table, write_table
from tillhouse.sources.upsert import KeyedTable

PROMOTIONS_SCHEMA = SOURCE_SCHEMAS["causal_data"]


@pytest.mark.parametrize("name", ["transaction_data", "product", "hh_demographic"])
def test_csv_round_trip_preserves_data(spark, odd_dir, tmp_path, name):
    df = RawTableCatalog(spark, odd_dir)[name]
    write_csv(df, str(tmp_path / f"{name}.csv"))
    assert_frames_equal(RawTableCatalog(spark, str(tmp_path))[name], df)


@pytest.mark.parametrize("opened_directly", [64, 1])
def test_csv_columns_are_mapped_by_header_per_file(
    spark, tmp_path, monkeypatch, opened_directly
):
    monkeypatch.setattr(csv_files, "MAX_FILES_OPENED_DIRECTLY", opened_directly)
    (tmp_path / "a [1].csv").write_text(
        "PRODUCT_ID,STORE_ID,WEEK_NO,display,mailer\n1,2,3,0,\n"
    )
    (tmp_path / "b 100%.csv").write_text(
        '\N{BYTE ORDER MARK}"mailer",till,week_no,display,store_id,product_id\r\n0 ,9,6,07,5,4',
        encoding="utf-8",
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"store_id,product_id,week_no,display,mailer\n8,7,9,A,D\n")
    )
    (tmp_path / "d.csv").write_text("")
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), PROMOTIONS_SCHEMA)) == [
        (1, 2, 3, "0", None),
        (4, 5, 6, "07", "0 "),
        (7, 8, 9, "A", "D"),
    ]


@pytest.mark.parametrize("codes", ["display", "display,mailer,Mailer"])
def test_missing_or_duplicate_column_fails_fast(spark, tmp_path, codes):
    (tmp_path / "a.csv").write_text(f"product_id,store_id,week_no,{codes}\n")
    with pytest.raises(HeaderError, match="mailer"):
        read_csv(spark, str(tmp_path), PROMOTIONS_SCHEMA)


# Synthetic, deliberately malformed rows.
@pytest.mark.parametrize(
    "middle", ["two,1.00", "1.5,1.00", "1,abc", "1,1.239", "1,1e17", "1"]
)
def test_read_csv_fails_on_values_that_violate_schema(spark, tmp_path, middle):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,1,1,1,{middle},1,0,1200,1,0,0\n")
    with pytest.raises(Exception, match="MALFORMED|doesn't fit"):
        read_csv(spark, str(tmp_path), SALES_LINE_SCHEMA).collect()


def test_read_csv_tolerates_floating_point_error_in_amounts(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n1,1,1,1,1,0.30000000000000004,1,5.551115E-17,1200,1,,0\n"
    )
    sales_df = read_csv(spark, str(tmp_path), SALES_LINE_SCHEMA)
    assert collect_sorted_rows(
        sales_df, "sales_value", "retail_disc", "coupon_disc"
    ) == [(0.3, 0, None)]


def test_schema_is_inferred_for_unknown_csv_source(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,price,name\n70000000017,1.5,x\n")
    assert read_csv_inferred(spark, str(tmp_path)).dtypes == [
        ("id", "bigint"),
        ("price", "double"),
        ("name", "string"),
    ]


def test_missing_raw_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="coupon.csv"):
        RawTableCatalog(spark, str(tmp_path))["coupon"]


def test_invalid_lines_are_quarantined_with_line_number_and_raw_text(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Synthetic, deliberately malformed files.
    valid_line = "1,2,3,4,5,6.5,7,-0.1,900,1,,0"
    invalid_line = "1,2,3,4,five,6.5,7,0,900,1,0,0"
    (landing / "a.csv").write_text(f"{HEADER}\n{valid_line}\n\n{invalid_line}\n1,2\n")
    (landing / "b.csv").write_bytes(b"day\n\xff\n")

    ingest_deliveries(read_delivery_folder(spark, str(landing)), str(tmp_path))

    accepted_df = read_table(spark, str(tmp_path / "accepted_lines"))
    assert collect_sorted_rows(accepted_df, "line_no", *SALES_LINE_SCHEMA.names) == [
        (2, 1, 2, 3, 4, 5, 6.5, 7, -0.1, 900, 1, None, 0)
    ]
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "quarantined_lines")),
        "line_no",
        "problem",
        "raw_line",
    ) == [
        (2, "header", "\N{REPLACEMENT CHARACTER}"),
        (4, "value of quantity", invalid_line),
        (5, "field count", "1,2"),
    ]


FIELDS = st.text(alphabet="a1\", \\'é\N{LINE SEPARATOR}", max_size=6)
CSV_TABLES = st.integers(2, 5).flatmap(
    lambda width: st.lists(st.tuples(*[FIELDS] * width), min_size=1, max_size=4)
)
DIALECTS = st.fixed_dictionaries(
    {
        "quoting": st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        "lineterminator": st.sampled_from(["\n", "\r\n"]),
    }
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(files=st.lists(st.tuples(CSV_TABLES, DIALECTS), min_size=30, max_size=40))
def test_delivery_fields_are_parsed_correctly_across_csv_dialects(spark, files):
    deliveries, expected = [], []
    for file_id, (rows, dialect) in enumerate(files):
        body = io.StringIO()
        csv.writer(body, **dialect).writerows(rows)
        deliveries.append({"file_id": file_id, "body": body.getvalue()})
        for position, (name, *values) in enumerate(zip(*rows), 1):
            expected.append((file_id, position, name, sum(map(bool, values))))
    columns_df = infer_file_schemas(make_raw_df(spark, "transaction_files", deliveries))
    assert collect_sorted_rows(columns_df.drop("inferred_type")) == expected


def test_very_long_quoted_field_is_parsed_intact(spark):
    long_field = 'x"",' * 200_000
    files_df = make_raw_df(
        spark,
        "transaction_files",
        [{"file_id": 1, "body": f'"{long_field}",n\n"{long_field}",7'}],
    )
    assert collect_sorted_rows(infer_file_schemas(files_df)) == [
        (1, 1, long_field.replace('""', '"'), "text", 1),
        (1, 2, "n", "integer", 1),
    ]


def test_malformed_documents_are_reported(spark, odd_dir, tmp_path, caplog):
    parsed_df = parse_documents(RawTableCatalog(spark, odd_dir)["model_documents"])
    with caplog.at_level(logging.WARNING):
        report_malformed_documents(parsed_df, str(tmp_path))
    assert [
        doc_id for doc_id, in collect_sorted_rows(read_table(spark, str(tmp_path)))
    ] == [3, 4, 5, 6, 7, 9, 10, 11, 12]
    assert "9 model documents" in caplog.text


def test_documents_are_read_from_json_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a model")
    with pytest.raises(FileNotFoundError):
        read_document_folder(spark, str(tmp_path))

    for name, encoding in {"north": "utf-8", "south": "utf-8-sig"}.items():
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"name": name}, indent=2), encoding
        )
    parsed_df = parse_documents(read_document_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(parsed_df, "model.name") == [("north",), ("south",)]


def test_write_table_uses_zstd_and_overwrites_all_partitions(spark, tmp_path):
    write_table(spark.range(10), str(tmp_path), F.col("id") % 5)
    write_table(spark.range(2), str(tmp_path), F.col("id") % 5)
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [(0,), (1,)]
    codecs = {
        pq.ParquetFile(file).metadata.row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}


def test_write_table_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    write_table(spark.range(0), str(tmp_path), F.col("id"))
    assert read_table(spark, str(tmp_path)).dtypes == [("id", "bigint")]


def test_read_table_raises_after_failed_write(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        write_table(
            spark.range(3).where(F.assert_true(F.col("id") < 2, "lost").isNull()),
            str(tmp_path),
        )
    with pytest.raises(IncompleteTableError):
        read_table(spark, str(tmp_path))


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    marker = tmp_path / "marker.json"
    write_marker(spark, str(marker), {"step": 1})
    assert read_marker(spark, str(marker)) == {"step": 1}
    marker.write_text(marker.read_text()[:5])
    assert read_marker(spark, str(marker)) is None


def make_keyed_df(spark, *rows):
    return create_literal_df(spark, rows, "key long, day long")


def create_keyed_table(spark, table_dir):
    table = KeyedTable(spark, str(table_dir), ["key"], F.col("day"), rows_move=True)
    write_table(
        make_keyed_df(spark, (1, 1), (2, 2), (2, 2), (3, 2), (4, 3)),
        table.path,
        table.partition,
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path)
    unaffected_files = sorted((tmp_path / "part=3").iterdir())
    table.upsert(make_keyed_df(spark, (1, 2), (2, 7), (5, 7)))
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 7), (3, 2), (4, 3), (5, 7)]
    assert sorted((tmp_path / "part=3").iterdir()) == unaffected_files
    assert not list((tmp_path / "_staging").iterdir())
    assert spark.read.parquet(str(tmp_path)).count() == 5


@pytest.mark.parametrize(
    ("step", "call", "after"),
    [
        pytest.param("write_marker", 1, False, id="while staging"),
        pytest.param("write_manifest", 1, True, id="before the overwrite"),
        pytest.param("_write_partitions", 3, True, id="during the overwrite"),
        pytest.param("move_files", 1, False, id="before the move"),
        pytest.param("move_files", 1, True, id="during the move"),
        pytest.param("write_marker", 3, False, id="after the move"),
    ],
)
def test_interrupted_upsert_is_atomic(spark, tmp_path, monkeypatch, step, call, after):
    table = create_keyed_table(spark, tmp_path)
    original_rows = collect_sorted_rows(table.read())
    changes_df = make_keyed_df(spark, (1, 2), (2, 7))
    merged_rows = [(1, 2), (2, 7), (3, 2), (4, 3)]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(upsert, step, fail_on_call(call, getattr(upsert, step), after))
        table.upsert(changes_df)

    assert collect_sorted_rows(table.read()) in (original_rows, merged_rows)
    table.upsert(changes_df)
    assert collect_sorted_rows(table.read()) == merged_rows
    table.upsert(make_keyed_df(spark, (1, 3)))
    assert collect_sorted_rows(table.read()) == [(1, 3), *merged_rows[1:]]


def test_read_table_raises_during_incomplete_upsert(spark, tmp_path, monkeypatch):
    table = create_keyed_table(spark, tmp_path)
    monkeypatch.setattr(
        upsert, "write_manifest", fail_on_call(2, upsert.write_manifest)
    )
    with pytest.raises(Stop):
        table.upsert(make_keyed_df(spark, (1, 2)))
    with pytest.raises(IncompleteTableError):
        read_table(spark, table.path)


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with temporary_folder(spark, "brief") as temp_dir:
        output_dir = Path(create_output_folder(spark, "kept"))
        assert Path(temp_dir).parent == output_dir.parent == checkpoint_dir
    assert output_dir.exists() and not Path(temp_dir).exists()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_multiline_fields_are_preserved_and_other_files_stay_splittable(
    spark, tmp_path
):
    # Synthetic data: the second line of the quoted field looks like a separate record.
    header = "description,household_key,campaign\n"
    (tmp_path / "quoted 100%.csv").write_text(f'{header}"Type\nA,8,9\nB",1,2\n')
    (tmp_path / "plain.csv").write_text(header + '"TypeA",3,4\n' * 1000)
    with session_config(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        mailings_df = read_csv(spark, str(tmp_path), SOURCE_SCHEMAS["campaign_table"])
        assert collect_sorted_rows(mailings_df) == [
            ("Type\nA,8,9\nB", 1, 2),
            *[("TypeA", 3, 4)] * 1000,
        ]
        assert mailings_df.select(F.spark_partition_id()).distinct().count() > 5


@pytest.mark.parametrize("opened_directly", [64, 1])
def test_schema_validation_detects_single_parquet_file_with_missing_column(
    spark, tmp_path, monkeypatch, opened_directly
):
    monkeypatch.setattr(parquet_files, "MAX_FILES_OPENED_DIRECTLY", opened_directly)
    arrow_table = make_arrow_table("causal_data", [(1, 1, 1, None, "0")])
    for name in "abd":
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    parquet_files.validate_all_file_schemas(
        parquet_files.read_parquet(spark, str(tmp_path), PROMOTIONS_SCHEMA)
    )
    pq.write_table(arrow_table.drop("display"), tmp_path / "c.parquet")
    with pytest.raises(
        parquet_files.MissingColumnError, match="c.parquet lacks these columns: display"
    ):
        parquet_files.validate_all_file_schemas(
            parquet_files.read_parquet(spark, str(tmp_path), PROMOTIONS_SCHEMA)
        )


def test_append_does_not_rewrite_base_files_until_compaction(
    spark, tmp_path, monkeypatch
):
    def make_changes_df(*rows):
        return create_literal_df(spark, rows, "id long, value long")

    monkeypatch.setattr(upsert, "MAX_LOG_ENTRIES", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"], F.col("id") % 4)
    table.append(spark.range(20_000).withColumn("value", F.xxhash64("id")))
    base_files = sorted(tmp_path.glob("part=*/*.parquet"))
    table.append(make_changes_df((1, 10), (-4, 40)))
    table.append(make_changes_df((1, 11), (2, 20)))
    assert sorted(tmp_path.glob("part=*/*.parquet")) == base_files
    assert collect_sorted_rows(table.read().where("value BETWEEN 0 AND 99")) == [
        (-4, 40),
        (1, 11),
        (2, 20),
    ]

    table.append(make_changes_df((2, 21)))
    compacted_df = spark.read.parquet(str(tmp_path)).drop("part")
    assert collect_sorted_rows(compacted_df.where("value BETWEEN 0 AND 99")) == [
        (-4, 40),
        (1, 11),
        (2, 21),
    ]
    table.append(make_changes_df((1, 12)))
    assert collect_sorted_rows(table.read().where("value BETWEEN 0 AND 99")) == [
        (-4, 40),
        (1, 12),
        (2, 21),
    ]
    assert table.read().count() == 20_001
