"""Merge-on-read Parquet tables with exactly-once micro-batch writes.

Late rows must never be dropped, so no watermark could evict streaming state. The jobs store their
state in these tables instead. Each batch overwrites its own partitions, which makes retries
idempotent. A batch reads only the time ranges it affects, and readers merge rows with the same key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlift.functions.timeline import mondays_between, utc_date, utc_week_start
from basketlift.sources.dataset import Dataset
from basketlift.sources.files import get_folder_size_bytes, glob_names
from basketlift.sources.scratch import materialize

# Compact a week once its partition count exceeds what its data size requires by more than this.
_SPARE_PARTITIONS = 32
_PARTITION_BYTES = 32 * 2**20


@dataclass(frozen=True)
class ChangelogTable:
    """A table with the columns of `schema`, partitioned by week and by batch ID range (`batches`, e.g. 7-7).

    A row's week partition is derived from the timestamp column `time` or, if that is unset, from `ref_dt`.
    `merges` maps each non-key column to its aggregate function, and merged rows are filtered by the
    `keep` predicate. Without `merges`, rows are not aggregated.
    """

    dataset: Dataset
    name: str
    schema: str
    time: str | None = None
    merges: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    keep: str = "true"

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, overwriting any earlier attempt at the same batch."""
        self._write(rows, f"{batch_id}-{batch_id}")

    def add_new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the distinct rows that no earlier batch stored. Rows must not contain nulls."""
        existing_rows = self.around(
            rows.select(self.time, self.time), through=batch_id - 1
        )
        new_rows = materialize(
            rows.select(self._columns)
            .distinct()
            .join(existing_rows, self._columns, "left_anti")
        )
        self.add(new_rows, batch_id)
        return new_rows

    def compact(self, through: int) -> None:
        """Compact each fragmented week's batches up to `through` into one partition that supersedes them."""
        weeks = [
            week
            for week in self.dataset.week_folders(self.name)
            if self._is_fragmented(week, through)
        ]
        if weeks:
            self._write(self._merged(self._stored(weeks, through)), f"0-{through}")

    def last_batch(self) -> int:
        """Return the highest batch ID that has written a row, or -1 if there is none."""
        weeks = self.dataset.week_folders(self.name)
        return max(
            (last for week in weeks for _, last in self._ranges(week)), default=-1
        )

    def read(self) -> DataFrame:
        """Return the current merged snapshot of the whole table."""
        return self._merged(
            self._stored(self.dataset.week_folders(self.name), self.last_batch())
        )

    def around(self, time_ranges: DataFrame, through: int) -> DataFrame:
        """Return a superset of the rows within the (start, end) `time_ranges`, from batches up to `through`.

        Other week partitions are pruned without being listed. Ranges that overlap or start on the same day
        are merged, so the number of days bounds the size of the filter.
        """
        weeks = F.explode(mondays_between(utc_date("since"), utc_date("until")))
        daily_ranges = (
            time_ranges.toDF("since", "until")
            .groupBy(utc_date("since"), utc_date("until"))
            .agg(F.min("since").alias("since"), F.max("until").alias("until"))
            .withColumn("week", weeks)
            .groupBy(
                F.col("week").cast("string").alias("week"),
                F.unix_date(utc_date("since")),
            )
            .agg(
                F.unix_micros(F.min("since")).alias("since"),
                F.unix_micros(F.max("until")).alias("until"),
            )
            .collect()
        )
        rows = self._stored({row.week for row in daily_ranges}, through)
        if self.time and daily_ranges:
            predicate_template = (
                "{0} >= timestamp_micros({1}L) AND {0} <= timestamp_micros({2}L)"
            )
            intervals = _merge_intervals((row.since, row.until) for row in daily_ranges)
            rows = rows.filter(
                " OR ".join(
                    predicate_template.format(self.time, *interval)
                    for interval in intervals
                )
            )
        return self._merged(rows)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _write(self, rows: DataFrame, batch_range: str) -> None:
        batch_rows = rows.select(*self._columns, F.lit(batch_range).alias("batches"))
        output_rows = (
            batch_rows.withColumn("ref_dt", utc_week_start(self.time))
            if self.time
            else batch_rows
        )
        self.dataset.replace_within_weeks(
            self.name, output_rows, "batches", [self.time] if self.time else []
        )

    def _ranges(self, week: str) -> list[tuple[int, ...]]:
        partition_names = glob_names(
            self.dataset.spark,
            f"{self.dataset.path(self.name)}/ref_dt={week}/batches=*",
        )
        return [
            tuple(map(int, name.removeprefix("batches=").split("-")))
            for name in partition_names
        ]

    def _folders(self, week: str, through: int) -> list[str]:
        """Return the paths of a week's latest compacted partition and later batches, up to `through`."""
        batch_ranges = [
            (first, last) for first, last in self._ranges(week) if last <= through
        ]
        compacted_through = max(
            (last for first, last in batch_ranges if first == 0), default=-1
        )
        active_ranges = [
            bounds
            for bounds in batch_ranges
            if bounds == (0, compacted_through) or bounds[0] > compacted_through
        ]
        return [
            f"{self.dataset.path(self.name)}/ref_dt={week}/batches={first}-{last}"
            for first, last in active_ranges
        ]

    def _stored(self, weeks: Iterable[str], through: int) -> DataFrame:
        folders = [folder for week in weeks for folder in self._folders(week, through)]
        return self.dataset.read_folders(
            self.name, StructType.fromDDL(self.schema), folders
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        if self.merges:
            keys = [column for column in self._columns if column not in self.merges]
            rows = rows.groupBy(*keys).agg(
                *[agg_func(name).alias(name) for name, agg_func in self.merges.items()]
            )
        return rows.filter(self.keep).select(*self._columns)

    def _is_fragmented(self, week: str, through: int) -> bool:
        folders = self._folders(week, through)
        sizes = (
            get_folder_size_bytes(self.dataset.spark, folder) for folder in folders
        )
        excess_partitions = len(folders) - _SPARE_PARTITIONS
        return (
            excess_partitions > 0 and excess_partitions > sum(sizes) // _PARTITION_BYTES
        )


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
