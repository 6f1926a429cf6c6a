"""Sum a fixed-size NumPy statistic over all rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Statistic = Callable[[pa.RecordBatch], np.ndarray]

MAX_BATCH_ROWS = 8192


def sum_over_batches(
    df: DataFrame, statistic: Statistic, shape: tuple[int, ...], exact: bool = False
) -> np.ndarray:
    """Collect the result of `sums_by_cell` into an array of the given `shape`."""
    result = np.zeros(shape)
    for cell, total in sums_by_cell(df, statistic, shape, exact).collect():
        result.flat[cell] = total
    return result


def sums_by_cell(
    df: DataFrame, statistic: Statistic, shape: tuple[int, ...], exact: bool = False
) -> DataFrame:
    """Sum `statistic` over batches of at most `MAX_BATCH_ROWS` rows, returning a `total` per flat index `cell`.

    Each task computes a partial sum that Spark then merges, so a task shuffles at most one row per
    array element, regardless of input size; zero partial sums are omitted. Pass a nested function as
    `statistic`: it is pickled by value, so executors don't need this package installed.

    Args:
        exact: Treat the statistic as integers and sum them without rounding error. The total
            is then independent of row order and partitioning.
    """
    sql_type, arrow_type = (
        ("decimal(38,0)", pa.decimal128(38)) if exact else ("double", pa.float64())
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=object if exact else float).ravel()
        for batch in batches:
            for start in range(0, batch.num_rows, MAX_BATCH_ROWS):
                batch_result = statistic(batch.slice(start, MAX_BATCH_ROWS)).ravel()
                total += (
                    batch_result.astype(np.int64).astype(object)
                    if exact
                    else batch_result
                )
        nonzero_cells = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "cell": nonzero_cells,
                "value": pa.array(total[nonzero_cells].tolist(), arrow_type),
            }
        )

    partial_sums = df.mapInArrow(sum_partition, f"cell long, value {sql_type}")
    return partial_sums.groupBy("cell").agg(
        F.sum("value").cast("double").alias("total")
    )
