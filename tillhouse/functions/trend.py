"""Classify the year-over-year change in spend.

Both rules compare amounts instead of a rate, so a change exactly equal to the threshold is always flat.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numeric import or_zero
from tillhouse.settings import DEFAULT_SETTINGS, Settings


def classify_trend(
    year1: Column | str, year2: Column | str, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Compute a household's stored trend label. Negative year 1 spend has no growth rate and counts as flat."""
    spend_y1 = or_zero(year1)
    spend_y2 = or_zero(year2)
    exceeds_threshold = (spend_y1 > 0) & (
        F.abs(spend_y2 - spend_y1) > spend_y1 * settings.trend_threshold
    )
    return (
        F.when(spend_y1 == 0, F.when(spend_y2 == 0, "Inactive").otherwise("New"))
        .when(spend_y2 == 0, "Lost")
        .when(
            exceeds_threshold,
            F.when(spend_y2 > spend_y1, "Growing").otherwise("Declining"),
        )
        .otherwise("Flat")
    )


def dynamic_trend(
    year1: Column | str, year2: Column | str, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Recompute the trend label for filtered data. Negative year 1 spend is treated as a valid denominator."""
    spend_y1 = or_zero(year1)
    spend_y2 = or_zero(year2)
    exceeds_threshold = (
        F.abs(spend_y2 - spend_y1) > F.abs(spend_y1) * settings.trend_threshold
    )
    rate_is_positive = (spend_y2 > spend_y1) == (spend_y1 > 0)
    return (
        F.when(spend_y1 == 0, "New (no Y1)")
        .when(spend_y2 == 0, "Lost (no Y2)")
        .when(
            exceeds_threshold,
            F.when(rate_is_positive, "Growing").otherwise("Declining"),
        )
        .otherwise("Flat")
    )
