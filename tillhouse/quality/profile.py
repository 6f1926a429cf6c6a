"""Compute exact column statistics across multiple tables in a single job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from tillhouse.functions.numeric import sum_or_zero
from tillhouse.operators.frames import create_literal_df, union_by_name

TableColumn = tuple[str, str]

_VALUE_COLUMN_TYPES = {"whole": "long", "fraction": "decimal(18,2)", "text": "string"}


def value_counts(
    tables: Mapping[str, DataFrame], columns: Sequence[TableColumn]
) -> DataFrame:
    """Count the `rows` per distinct value of each column; `column_no` is the column's index in `columns`.

    The value is in `whole`, `fraction` or `text`, depending on its type; for a null, all three are null. All
    columns share one aggregation, and frequent values are combined map-side before the shuffle.
    """
    indices_by_scan: dict[tuple[str, str], list[int]] = {}
    for index, (table, column) in enumerate(columns):
        indices_by_scan.setdefault(
            (table, _value_column_for(tables[table].schema[column].dataType)), []
        ).append(index)

    def unpivot_columns(table: str, value_column: str, indices: list[int]) -> DataFrame:
        values = [F.col(f"`{columns[index][1]}`") for index in indices]
        value_array = F.array(
            *[
                value.cast("string") if value_column == "text" else value
                for value in values
            ]
        )
        return (
            tables[table]
            .select(F.posexplode(value_array).alias("place", value_column))
            .select(
                F.get(F.lit(indices), "place").alias("column_no"),
                *[
                    (
                        name
                        if name == value_column
                        else F.lit(None).cast(dtype).alias(name)
                    )
                    for name, dtype in _VALUE_COLUMN_TYPES.items()
                ],
            )
        )

    unpivoted_df = union_by_name(
        unpivot_columns(table, value_column, indices)
        for (table, value_column), indices in indices_by_scan.items()
    )
    return unpivoted_df.groupBy("column_no", *_VALUE_COLUMN_TYPES).agg(
        F.count("*").alias("rows")
    )


def resolve_column_names(
    metrics: DataFrame, columns: Sequence[TableColumn]
) -> DataFrame:
    """Replace `column_no` with `table_name` and `column_name`. Columns of empty tables still get a row."""
    names = [(index, *column) for index, column in enumerate(columns)]
    names_df = create_literal_df(
        metrics.sparkSession,
        names,
        "column_no int, table_name string, column_name string",
    )
    return names_df.join(metrics, "column_no", "left").drop("column_no")


def profile_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[TableColumn] | None = None
) -> DataFrame:
    """Compute row, null and distinct counts and the numeric range of `columns` (default: all columns of all tables)."""
    columns = columns or [
        (table, column) for table, df in tables.items() for column in df.columns
    ]
    numeric_value = F.coalesce(
        F.col("whole").cast("double"), F.col("fraction").cast("double")
    )
    is_null = numeric_value.isNull() & F.col("text").isNull()
    metrics = (
        value_counts(tables, columns)
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero("rows", is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    return resolve_column_names(metrics, columns).fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )


def _value_column_for(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "fraction" if isinstance(data_type, NumericType) else "text"
