"""Helpers for moving small, bounded datasets between Python and Spark and formatting results for reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

MAX_COLLECTED_ROWS = 100_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows and a DDL schema, using Arrow so that no Python workers are needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_label_df(
    spark: SparkSession, column: str, labels: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per label, so that reports can include empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(column)
    )


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a bounded result to the driver, raising `ValueError` instead of truncating if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def to_report_types(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double and date columns to string for charting tools."""
    target_types = {DecimalType: "double", DateType: "string"}
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(target_types[type(field.dataType)])
            for field in df.schema
            if type(field.dataType) in target_types
        }
    )
