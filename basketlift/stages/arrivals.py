"""Count the click and sales rows that each week's stages read, by load date."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.timeline import mondays_between, utc_date
from basketlift.weeks import Weeks

# Date columns that assign a row to a week: UTC click date, UTC purchase date and a sale's trading day.
CLICKED = "clicked_on"
BOUGHT = "bought_on"
TRADED = "traded_on"


class InputWindow(NamedTuple):
    """A window of rows whose `day` column is `first` to `last` days after a week's Monday, inclusive."""

    day: str
    first: int = 0
    last: int = 6

    def holds(self) -> Column:
        """Return whether a row falls within the window for its `ref_dt`."""
        return F.datediff(self.day, "ref_dt").between(self.first, self.last)

    def weeks(self) -> Column:
        """Return the Mondays of the weeks whose window contains a row, plus at most one extra."""
        mondays = mondays_between(
            F.date_sub(self.day, self.last), F.date_sub(self.day, self.first)
        )
        return F.coalesce(mondays, F.array())


def sales_arrivals(sales: DataFrame) -> DataFrame:
    """Count sales `rows` by purchase date, trading day and `load_date`."""
    date_columns = utc_date("start_txn_time").alias(BOUGHT), F.col(
        "start_txn_date"
    ).alias(TRADED)
    return sales.groupBy(*date_columns, "load_date").agg(F.count("*").alias("rows"))


def count_click_arrivals(clicks: DataFrame) -> DataFrame:
    """Count click `rows` by click date and `load_date`."""
    return clicks.groupBy(utc_date("event_time").alias(CLICKED), "load_date").agg(
        F.count("*").alias("rows")
    )


class WeeklyInputs:
    """Input row counts by week and load date. Size depends on the date range, not on data volume.

    Each of `layers` is a list of input windows. A stage reads the windows of its own layer and all earlier
    ones, and a row in several windows is counted once. `sold_weeks` holds the weeks that have sales.
    """

    def __init__(
        self, arrivals: DataFrame, layers: Sequence[Sequence[InputWindow]], weeks: Weeks
    ) -> None:
        sales_windows = InputWindow(BOUGHT), InputWindow(TRADED)
        windows = [
            (index, window) for index, layer in enumerate(layers) for window in layer
        ]
        mondays = F.concat(
            *[
                window.weeks()
                for window in sorted({*sales_windows, *[w for _, w in windows]})
            ]
        )
        counts = (
            arrivals.withColumn("ref_dt", F.explode(F.array_distinct(mondays)))
            .filter(
                weeks.selects() & F.year("ref_dt").between(date.min.year, date.max.year)
            )
            .groupBy(
                "ref_dt",
                F.coalesce(*[F.when(window.holds(), i) for i, window in windows]),
                "load_date",
            )
            .agg(
                F.sum("rows"),
                F.bool_or(sales_windows[0].holds() | sales_windows[1].holds()),
            )
        )
        self._counts = defaultdict(Counter)
        self.sold_weeks = set()
        for week, layer, load_date, row_count, has_sales in counts.collect():
            self._counts[week, layer][load_date or date.min] += row_count
            if has_sales:
                self.sold_weeks.add(week)

    def by_load_date(self, week: date, layer: int) -> Counter[date]:
        """Return the number of rows per load date that a stage in `layer` reads for `week`."""
        return sum((self._counts[week, index] for index in range(layer + 1)), Counter())
