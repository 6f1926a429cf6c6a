"""Business parameters shared by the model and every analysis."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from datetime import date
from decimal import Decimal

# Period lengths of the synthetic calendar, in days.
DAYS_PER_WEEK = 7
DAYS_PER_MONTH = 30
DAYS_PER_QUARTER = 91
DAYS_PER_HALF_YEAR = 182


@dataclass(frozen=True)
class Settings:
    """Configuration for the calendar, trend and campaign analysis, and table partitioning.

    Attributes:
        last_day: Last day of the observation period, which starts on day 1.
        year_days: Number of days in a year. With the defaults, year 2 covers only 346 days, so
            a household with constant spend shows a 5.2% decline.
        anchor_date: Calendar date used for day 1 on chart axes.
        trend_threshold: Maximum relative change in yearly spend for a household to count as flat.
        pre_days: Length of the window that ends the day before a campaign starts.
        post_days: Length of the window that begins on the day a campaign starts.
        partition_days: Days per partition in time-partitioned tables. An upsert rewrites
            whole partitions, so choose 7 or 1 for a large retail chain.
        basket_buckets: Number of buckets, by basket, in each time partition of the sales data.
            Correcting a basket rewrites only its bucket.
    """

    last_day: int = 711
    year_days: int = 365
    anchor_date: date = date(2020, 1, 1)
    trend_threshold: Decimal = Decimal("0.05")
    pre_days: int = 28
    post_days: int = 28
    partition_days: int = DAYS_PER_QUARTER
    basket_buckets: int = 4

    def __post_init__(self) -> None:
        if (
            min(
                self.last_day,
                self.year_days,
                self.pre_days,
                self.post_days,
                self.partition_days,
            )
            < 1
        ):
            raise ValueError("day counts must be at least 1")
        if self.basket_buckets < 1:
            raise ValueError("basket_buckets must be at least 1")
        if self.trend_threshold < 0:
            raise ValueError("trend_threshold must not be negative")

    def as_text(self) -> dict[str, str]:
        """Serialize the settings to strings so they can be saved alongside a model."""
        return {name: str(value) for name, value in asdict(self).items()}

    @classmethod
    def from_text(cls, values: Mapping[str, str]) -> Settings:
        """Deserialize the output of `as_text`, using defaults for missing settings."""
        if unknown := set(values) - {field.name for field in fields(cls)}:
            raise ValueError(f"unknown settings {sorted(unknown)}")
        parsers = {"anchor_date": date.fromisoformat, "trend_threshold": Decimal}
        return cls(
            **{name: parsers.get(name, int)(text) for name, text in values.items()}
        )

    def periods(self, length: int) -> int:
        """Return the number of observed periods of `length` days, including a final partial one."""
        return (self.last_day - 1) // length + 1

    def year_labels(self) -> list[str]:
        """Return the labels of the observed years."""
        return [f"Y{year}" for year in range(1, self.periods(self.year_days) + 1)]


DEFAULT_SETTINGS = Settings()
