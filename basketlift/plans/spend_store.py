"""An incrementally loaded table of daily customer spend, so weekly runs need not scan six months of raw sales."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.config import Settings, load_settings
from basketlift.plans.builds import StaleStageError
from basketlift.session import map_concurrently
from basketlift.sources.dataset import LOAD_NUMBER_COLUMN, Dataset, MissingTableError
from basketlift.sources.scratch import materialize
from basketlift.sources.tables import Sources
from basketlift.sources.tally import ObservedMetrics
from basketlift.stages.arrivals import sales_arrivals
from basketlift.stages.cohorts import (
    MAX_LOOKBACK_DAYS,
    compute_target_and_control_features,
)
from basketlift.stages.spend import merge_cards, aggregate_daily_spend
from basketlift.weeks import Weeks

log = logging.getLogger(__name__)


class SpendSnapshot(NamedTuple):
    """A point-in-time snapshot of the store, unaffected by later updates.

    `days` has the schema of `aggregate_daily_spend`, with a row from each load that contained lines for a day.
    `arrivals` has the schema of `sales_arrivals`. Both cover all sales loaded up to and including the
    `loaded_through` watermark.
    """

    days: DataFrame
    arrivals: DataFrame
    loaded_through: date | None

    def days_before(self, weeks: Weeks, lead_days: int) -> DataFrame:
        """Filter `days` to the given weeks and the `lead_days` before them, pruning other weeks' files."""
        return self.days.filter(
            weeks.spans_date("ref_dt", lead_days + 6)
            & weeks.spans_date("day", lead_days)
        )

    def totals(self) -> DataFrame:
        """Aggregate to one row per customer, day and line type, including all corrections."""
        return merge_cards(self.days)


@dataclass(frozen=True)
class SpendStore:
    """An append-only store of one banner's daily spend in a dataset.

    Each update aggregates newly loaded sales lines by transaction date, however old, and writes them to a new
    partition; readers sum across partitions. Committed data is never rewritten, and an update becomes visible
    only once its checkpoint is saved, so a failed update can safely be retried. A line stays attributed to
    the customers who held its card when it was added.
    """

    dataset: Dataset
    settings: Settings

    @property
    def table(self) -> str:
        return f"{self.settings.table_prefix}_{self.settings.tables['daily_spend']}"

    def update(self, sources: Sources, through: date = date.max) -> date | None:
        """Append the sales loaded since the last update, up to `through`, and return the new watermark.

        Only include load dates that are complete, because later updates never reprocess them.
        """
        sources.check(["article_sales", "card_detail"])
        load_count, watermark = self._progress()
        sales = filter_loaded_after(sources["article_sales"], watermark).filter(
            f"load_date <= DATE '{through}'"
        )
        metrics = ObservedMetrics(
            sales_arrivals(sales),
            lines=F.sum("rows"),
            latest=F.max("load_date").cast("string"),
        )
        arrivals = materialize(metrics.rows)
        if load_count and not metrics["lines"]:
            return watermark

        daily_spend = merge_cards(
            aggregate_daily_spend(
                sales, sources["card_detail"], self.settings.divisions
            )
        )
        write_args = [
            (self.table, daily_spend, load_count, "crn"),
            (self._arrivals, arrivals, load_count),
        ]
        map_concurrently(
            self.dataset.spark,
            lambda args: self.dataset.replace_load(*args),
            write_args,
        )
        checkpoint = {
            "loads": load_count + 1,
            "through": metrics["latest"],
            "divisions": self._divisions,
        }
        self.dataset.set_note(self.table, "progress", json.dumps(checkpoint))
        log.info(
            "added %d sales lines, loaded through %s",
            metrics["lines"] or 0,
            metrics["latest"],
        )
        return self._progress()[1]

    def read(self) -> SpendSnapshot:
        """Return a snapshot of the committed updates; raises `MissingTableError` if there are none."""
        load_count, watermark = self._progress()
        if not load_count:
            raise MissingTableError(
                f"table {self.table} has not been loaded in {self.dataset.root}"
            )
        tables = (self.dataset.read(name) for name in (self.table, self._arrivals))
        return SpendSnapshot(
            *[
                table.filter(F.col(LOAD_NUMBER_COLUMN) < load_count).drop(
                    LOAD_NUMBER_COLUMN
                )
                for table in tables
            ],
            watermark,
        )

    def features(self, weeks: Weeks) -> DataFrame:
        """Compute target and control prior-spend features for customers with sales in the weeks' lookback window."""
        return compute_target_and_control_features(
            self.read().days_before(weeks, MAX_LOOKBACK_DAYS), weeks.mondays
        )

    @property
    def _arrivals(self) -> str:
        return f"{self.table}_arrivals"

    @property
    def _divisions(self) -> list[int]:
        return sorted(self.settings.divisions)

    def _progress(self) -> tuple[int, date | None]:
        if not (checkpoint_json := self.dataset.note(self.table, "progress")):
            return 0, None
        checkpoint = json.loads(checkpoint_json)
        if checkpoint["divisions"] != self._divisions:
            raise StaleStageError(
                f"table {self.table} holds the divisions {checkpoint['divisions']}"
            )
        return checkpoint["loads"], checkpoint["through"] and date.fromisoformat(
            checkpoint["through"]
        )


def filter_loaded_after(df: DataFrame, watermark: date | None) -> DataFrame:
    """Return the rows with a `load_date` after `watermark`, or all rows if it is None."""
    return df.filter(f"load_date > DATE '{watermark}'") if watermark else df


def incremental_spend_features(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2025, 1, 13),
    dataset: str | None = None,
) -> DataFrame:
    """Load daily spend incrementally in three weekly runs, and return the features computed after each.

    The first two runs add the sales loaded by their Monday and compute that week's features; the second
    update is repeated as a no-op. The third adds the remaining sales and computes features for all three
    weeks, which shows the effect of late-arriving data.
    """
    settings = load_settings()
    output = Dataset.at(spark, dataset)
    mondays = [first_week + timedelta(weeks=n) for n in range(3)]
    runs = [
        ([mondays[0]], mondays[:1]),
        ([mondays[1]] * 2, mondays[1:2]),
        ([date.max], mondays),
    ]
    results = []
    for run_number, (cutoff_dates, weeks) in enumerate(runs, start=1):
        store = SpendStore(output, settings)
        sources = Sources.open(spark, data_dir, settings)
        for cutoff_date in cutoff_dates:
            store.update(sources, cutoff_date)
        results.append(
            store.features(Weeks.of(weeks)).select(
                F.lit(run_number).alias("run_nbr"), "*"
            )
        )
    return reduce(DataFrame.union, results)
