"""Cap outliers, such as fuel quantities, so that they don't distort chart scales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.percentiles import exact_percentiles


def cap_outliers(
    df: DataFrame, column: str, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the exact `percentiles` of `column`, then flag and cap values above the last one.

    Adds `capped_<column>`, `is_outlier` and each percentile as `<column>_p<n>`. Low values and nulls
    are unchanged.
    """
    percentile_values = exact_percentiles(
        df, column, [percentile / 100 for percentile in percentiles]
    )
    thresholds = [F.lit(value).cast("double") for value in percentile_values]
    is_outlier = F.coalesce(F.col(column) > thresholds[-1], F.lit(False))
    return df.withColumns(
        {
            f"capped_{column}": F.when(is_outlier, thresholds[-1]).otherwise(
                F.col(column).cast("double")
            ),
            "is_outlier": is_outlier,
            **{
                f"{column}_p{percentile}": threshold
                for percentile, threshold in zip(percentiles, thresholds)
            },
        }
    )
