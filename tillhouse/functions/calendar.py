"""Synthetic calendar attributes computed from integer days, so fact tables need no date dimension join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numeric import as_column, floor_divide
from tillhouse.settings import (
    DEFAULT_SETTINGS,
    DAYS_PER_HALF_YEAR,
    DAYS_PER_MONTH,
    DAYS_PER_QUARTER,
    DAYS_PER_WEEK,
    Settings,
)


def period_index(day: Column | str, length: int) -> Column:
    """Return the index of the `length`-day period containing `day`; period 1 starts on day 1."""
    return floor_divide(as_column(day) - 1, length) + 1


def calendar_periods(
    day: Column | str, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, Column]:
    """Return all period indexes of `day`, keyed by column name. Periods don't nest: week 53 spans both years."""
    period_lengths = {
        "week_no": DAYS_PER_WEEK,
        "year_idx": settings.year_days,
        "half_idx": DAYS_PER_HALF_YEAR,
        "quarter_idx": DAYS_PER_QUARTER,
        "month_idx": DAYS_PER_MONTH,
    }
    return {name: period_index(day, length) for name, length in period_lengths.items()}


def day_of_period(day: Column | str, length: int = DAYS_PER_WEEK) -> Column:
    """Return the 1-based position of `day` within its period. For weeks, this isn't the actual weekday."""
    return F.pmod(as_column(day) - 1, F.lit(length)) + 1


def anchor_date(day: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Convert `day` to a synthetic date, with day 1 as `settings.anchor_date`."""
    return F.date_add(F.lit(settings.anchor_date), (as_column(day) - 1).cast("int"))


def year_label(day: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return the year label of `day`, such as 'Y1' or 'Y2'; null outside the observation period."""
    year_number = period_index(day, settings.year_days).cast("string")
    return F.when(is_observed(day, settings), F.concat(F.lit("Y"), year_number))


def period_labels(
    day: Column | str, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, Column]:
    """Return the axis labels of `day`, such as '2020-01', 'Y1' and 'W001'."""
    return {
        "year_month": F.date_format(anchor_date(day, settings), "yyyy-MM"),
        "year_label": year_label(day, settings),
        "week_label": F.format_string("W%03d", period_index(day, DAYS_PER_WEEK)),
    }


def is_observed(day: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Check whether `day` is within the observation period."""
    return as_column(day).between(1, settings.last_day)


def in_full_year(
    day: Column | str, year: int, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Check whether `day` is in `year`, even after the observation period ends. Stored tables use this rule."""
    return as_column(day).between(
        (year - 1) * settings.year_days + 1, year * settings.year_days
    )


def in_observed_year(
    day: Column | str, year: int, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Check whether `day` is in both `year` and the observation period. Measures and slicers use this rule."""
    return in_full_year(day, year, settings) & (as_column(day) <= settings.last_day)


def hour_from_hhmm(time: Column | str) -> Column:
    """Extract the hour from a time encoded as HHMM, without range validation."""
    return floor_divide(as_column(time), 100)
