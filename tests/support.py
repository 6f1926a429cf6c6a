"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.definitions import with_definitions
from tillhouse.sources.schemas import MONEY, RAW_SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}

_LINE_DEFAULTS = {
    "household_key": 1,
    "basket_id": 1,
    "day": 1,
    "product_id": 1,
    "quantity": 1,
    "sales_value": 1,
    "store_id": 1,
    "retail_disc": 0,
    "trans_time": 1200,
    "week_no": 1,
    "coupon_disc": 0,
    "coupon_match_disc": 0,
}


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def line(**values) -> dict:
    """Build a sales line, using default values for unspecified columns."""
    return {**_LINE_DEFAULTS, **values}


def make_arrow_table(table_name: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build a raw table in Arrow from dicts or tuples in schema order; amounts may be numbers or strings."""
    schema = RAW_SCHEMAS[table_name]
    money_columns = {field.name for field in schema if field.dataType == MONEY}
    dict_records = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    typed_records = [
        {
            key: (
                Decimal(str(value))
                if key in money_columns and value is not None
                else value
            )
            for key, value in record.items()
        }
        for record in dict_records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def make_raw_df(
    spark: SparkSession, table_name: str, records: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from `records` with the schema of the named raw table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), RAW_SCHEMAS[table_name]
    )


def write_raw_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every raw table to `folder` as Parquet and return its path; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_reference_sql(data_dir: str, query: str) -> list[tuple]:
    """Run `query` on the raw tables in DuckDB and return its rows; it may use the library's SQL definitions."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(with_definitions(query)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, converting decimals to floats."""
    return _sort_rows(df.select(*(columns or df.columns)).collect())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order; floats may differ by a relative `tolerance`."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` has the same column names, types and rows as a self-contained DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected_schema = connection.execute(
            f"DESCRIBE SELECT * FROM (\n{query}\n)"
        ).fetchall()
        expected_rows = connection.execute(query).fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(sql_type, sql_type))
        for name, sql_type, *_ in expected_schema
    ]
    assert_same_rows(df.collect(), expected_rows)


def assert_frames_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same column names and rows, ignoring row order."""
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def track_scan_count(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented copy of `df` and a function that reports how many times the copy has been scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


@contextmanager
def session_config(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a killed job."""


def fail_on_call(call_number: int, function: Callable, after: bool = False) -> Callable:
    """Wrap `function` to raise `Stop` on call `call_number` (1-based), before it runs unless `after` is set."""
    call_counter = iter(range(1, 10**9))

    def wrapper(*args, **kwargs):
        should_fail = next(call_counter) == call_number
        if should_fail and not after:
            raise Stop
        result = function(*args, **kwargs)
        if should_fail:
            raise Stop
        return result

    return wrapper


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    normalised_rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
    return sorted(
        normalised_rows,
        key=lambda row: [(value is None, _round_for_sorting(value)) for value in row],
    )


def _round_for_sorting(value):
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right
