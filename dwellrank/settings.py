"""Job configuration: date window, activity thresholds and model parameters."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# Top-level category codes for toddler products. Brands in these categories are restricted.
TODDLER_CATEGORIES = (
    "1378777",
    "1378778",
    "1378783",
    "1378789",
    "1378790",
    "1378802",
    "1403692",
)

LIST_LENGTH = 10
DAILY_DECAY = 0.96
PURCHASE_DAYS = 14


def format_day(day: date) -> str:
    """Format a date as ``yyyyMMdd``, the format used by the source tables."""
    return day.isoformat().replace("-", "")


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range covering a target date and the ``days`` before it. Empty if ``days`` is negative."""

    target: date
    days: int

    def __post_init__(self) -> None:
        if type(self.target) is not date or not isinstance(self.days, int):
            raise ValueError(
                "a window needs a date without a time, and a whole number of days"
            )

    @property
    def target_label(self) -> str:
        return format_day(self.target)

    @property
    def labels(self) -> list[str]:
        """The dates in the window as ``yyyyMMdd`` strings, oldest first."""
        return [
            format_day(self.target - timedelta(offset))
            for offset in range(self.days, -1, -1)
        ]

    def covers(self, column: str = "dt") -> Column:
        """Return a predicate that matches the column exactly against ``labels``. Supports partition pruning."""
        return col(column).isin(self.labels) if self.days >= 0 else lit(False)

    def shifted(self, days: int) -> DateWindow:
        """Return a window of the same length, shifted forward by ``days``."""
        return DateWindow(self.target + timedelta(days), self.days)

    def following(self, n_days: int) -> DateWindow:
        """Return a window covering the ``n_days`` dates immediately after the target."""
        return DateWindow(self.target + timedelta(n_days), n_days - 1)


@dataclass(frozen=True)
class ActivityThresholds:
    """Minimum interaction counts for users and brands to be included in the training data.

    A brand threshold tuned for a large shop would filter out every brand in a small one. With ``adaptive``,
    it is capped at 0.1% of the window's interactions.
    """

    user: int = 5
    brand: int = 5000
    adaptive: bool = False

    def __post_init__(self) -> None:
        if self.user < 0 or self.brand < 0:
            raise ValueError("activity minimums cannot be negative")

    def brand_minimum(self, n_interactions: int) -> int:
        """Return the effective brand threshold for a window with ``n_interactions`` interactions."""
        return (
            min(self.brand, math.ceil(n_interactions / 1000))
            if self.adaptive
            else self.brand
        )


@dataclass(frozen=True)
class ModelParams:
    """Factor model hyperparameters: factor count, epoch count, L2 penalty per rating and initialization seed."""

    n_factors: int = 20
    n_epochs: int = 30
    penalty: float = 0.06
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_factors < 1:
            raise ValueError("a model needs at least one factor")
        if self.n_epochs < 0 or not 0 <= self.penalty < math.inf:
            raise ValueError("epochs and penalty must be finite and not negative")


@dataclass(frozen=True)
class JobSettings:
    """All settings that determine the output of a recommendation run.

    Four options are disabled by default. ``count_once`` prevents duplicate membership rows from fanning out a
    device's views. ``decay_rate`` is the daily decay factor for dwell time. ``purchase_days`` publishes the
    products ordered in that many days before the target. ``refill`` applies the brand restriction before the
    recommendation lists are truncated, so that they keep their full length.
    """

    window: DateWindow
    minimums: ActivityThresholds = ActivityThresholds()
    model: ModelParams = ModelParams()
    restricted_categories: tuple[str, ...] = TODDLER_CATEGORIES
    list_length: int = LIST_LENGTH
    count_once: bool = False
    decay_rate: float | None = None
    purchase_days: int | None = None
    refill: bool = False

    def __post_init__(self) -> None:
        if self.list_length < 1:
            raise ValueError("a list needs room for at least one brand")
        if self.decay_rate is not None and not 0 < self.decay_rate <= 1:
            raise ValueError("the decay rate must be above 0 and at most 1")
