"""The weeks that a run covers. A week runs Monday to Sunday and is identified by its Monday."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlift.functions.timeline import DAY


@dataclass(frozen=True)
class Weeks:
    """A selection of weeks, or every week in the data if `mondays` is None."""

    mondays: tuple[date, ...] | None = None

    @classmethod
    def of(cls, mondays: Iterable[date]) -> Weeks:
        """Create a selection from the given Mondays, which need not be consecutive."""
        sorted_mondays = tuple(sorted(set(mondays)))
        if not sorted_mondays:
            raise ValueError("at least one week is needed")
        for day in sorted_mondays:
            if day.weekday() != 0:
                raise ValueError(f"{day} is not a Monday")
        return cls(sorted_mondays)

    @classmethod
    def between(cls, first: date, last: date) -> Weeks:
        """Return all weeks from the Monday `first` to the Monday `last`, inclusive."""
        return cls.of(
            first + timedelta(days) for days in range(0, (last - first).days + 1, 7)
        )

    @classmethod
    def parse(cls, start: str, end: str) -> Weeks:
        """Parse a single week from its Monday and Sunday in YYYY-MM-DD format."""
        monday = _parse_date(start)
        sunday = _parse_date(end)
        week = cls.of([monday])
        if sunday - monday != timedelta(days=6):
            raise ValueError(f"{sunday} is not the Sunday of the week of {monday}")
        return week

    def __contains__(self, monday: date) -> bool:
        return self.mondays is None or monday in self.mondays

    def widened(self, before: int = 0, after: int = 0) -> Weeks:
        """Return the contiguous range from `before` weeks before the first to `after` weeks after the last."""
        if self.mondays is None:
            return self
        return self.between(
            self.mondays[0] - timedelta(7 * before),
            self.mondays[-1] + timedelta(7 * after),
        )

    def selects(self, column: str = "ref_dt") -> Column:
        """Return a predicate that matches these weeks on a week-start column."""
        return (
            F.lit(True) if self.mondays is None else F.col(column).isin(*self.mondays)
        )

    def spans_date(self, column: str, lookback_days: int = 0) -> Column:
        """Return a predicate for dates from `lookback_days` before the first week to the end of the last."""
        return self._spans(
            column,
            lookback_days,
            lambda epoch_day: F.date_from_unix_date(F.lit(epoch_day)),
        )

    def spans_time(self, column: str, lookback_days: int = 0) -> Column:
        """Like `spans_date`, for a timestamp column. The column is not cast, so the scan can skip files."""
        return self._spans(
            column,
            lookback_days,
            lambda epoch_day: F.timestamp_micros(F.lit(epoch_day * DAY)),
        )

    def _spans(
        self, column: str, lookback_days: int, to_bound: Callable[[int], Column]
    ) -> Column:
        if self.mondays is None:
            return F.col(column).isNotNull()
        first, last = (
            (self.mondays[index] - date(1970, 1, 1)).days for index in (0, -1)
        )
        return (F.col(column) >= to_bound(first - lookback_days)) & (
            F.col(column) < to_bound(last + 7)
        )


ALL_WEEKS = Weeks()


def _parse_date(text: str) -> date:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"{text!r} is not a date of the form YYYY-MM-DD")
    return date.fromisoformat(text)
