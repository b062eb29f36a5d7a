"""UTC date ranges used to select articles for fetching, training and publishing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ONE_DAY = timedelta(days=1)


def parse_day(text: str) -> date:
    """Parse a year-month-day date with optional zero padding, such as ``2018-10-3``."""
    return datetime.strptime(text, "%Y-%m-%d").date()


def _utc_midnight(day: date) -> Column:
    return lit(datetime.combine(day, time.min, tzinfo=timezone.utc))


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC days from ``first`` to ``last``. ``None`` means unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    @classmethod
    def parse(cls, first: str | None, last: str | None) -> Period:
        return cls(
            parse_day(first) if first else None, parse_day(last) if last else None
        )

    def contains(self, timestamp_col: str) -> Column:
        """Test whether a timestamp column is in the period. Supports Parquet predicate pushdown."""
        return self._holds(col(timestamp_col), _utc_midnight)

    def contains_day(self, day: str) -> Column:
        """Test whether a date column is in the period."""
        return self._holds(col(day), lit)

    def _holds(self, column: Column, to_bound: Callable[[date], Column]) -> Column:
        predicate = column.isNotNull()
        if self.first:
            predicate &= column >= to_bound(self.first)
        if self.last:
            predicate &= column < to_bound(self.last + ONE_DAY)
        return predicate

    def afterwards(self) -> Period:
        """Return the open-ended period that starts the day after this one ends."""
        if self.last is None:
            raise ValueError(f"nothing comes after the open period {self}")
        return Period(self.last + ONE_DAY)

    def onwards(self) -> Period:
        """Return a period with the same start and no end date."""
        return Period(self.first)

    def overlaps(self, other: Period) -> bool:
        start = max(self.first or date.min, other.first or date.min)
        return start <= min(self.last or date.max, other.last or date.max)


def require_disjoint(training: Period, testing: Period) -> None:
    """Raise ``ValueError`` if the training and test periods overlap, to prevent data leakage."""
    if training.overlaps(testing):
        raise ValueError(
            f"the period {testing} overlaps the training period {training}"
        )
