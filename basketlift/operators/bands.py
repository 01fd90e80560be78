"""Skew-tolerant time-band (range) joins, such as "a purchase within eight days of a click".

A regular join produces the Cartesian product of a hot key's events and probes. Instead, existence
checks use two aggregates per key and time slot, and counts use running totals over a single timeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.timeline import HOUR, SECOND, WEEK, slot_start
from basketlift.sources.scratch import materialize_table


@dataclass(frozen=True)
class Band:
    """The half-open interval [`t + opens`, `t + closes`) covered by an event at time `t`."""

    opens: int
    closes: int

    def __post_init__(self) -> None:
        if self.closes <= self.opens:
            raise ValueError("a band must close after it opens")

    @classmethod
    def hours(cls, hours: int) -> Band:
        """Create a band from one second (inclusive) to `hours` hours (exclusive) after the event."""
        return cls(SECOND, hours * HOUR)

    @property
    def reverse(self) -> Band:
        """The inverse band, which maps a timestamp to the range of event times that cover it."""
        return Band(1 - self.closes, 1 - self.opens)

    @property
    def slot_width(self) -> int:
        """The slot width: one week, halved until it fits in the band. Slots never cross a week boundary."""
        width = WEEK
        while width > self.closes - self.opens:
            if width % 2:
                raise ValueError("the band is too short to be summarised in slots")
            width //= 2
        return width

    def slot(self, timestamp: Column) -> Column:
        """Return the start of the slot that contains `timestamp`."""
        return slot_start(timestamp, self.slot_width)

    def after(self, event_col: str) -> Column:
        """Return whether the timestamp `at` falls within the band of the event time in `event_col`."""
        return (F.col("at") >= F.col(event_col) + self.opens) & (
            F.col("at") < F.col(event_col) + self.closes
        )


def explode_to_slots(events: DataFrame, band: Band) -> DataFrame:
    """Explode each event into one row per `slot` that overlaps the band of its timestamp `at`."""
    first_slot, last_slot = (
        band.slot(F.col("at") + offset) for offset in (band.opens, band.closes - 1)
    )
    return events.withColumn(
        "slot", F.explode(F.sequence(first_slot, last_slot, F.lit(band.slot_width)))
    )


def find_hot_slots(
    events: DataFrame, keys: Sequence[str], band: Band, max_events: int
) -> DataFrame:
    """Return each key and `slot` overlapped by more than `max_events` bands. Join fan-out is bounded elsewhere."""
    slot_counts = explode_to_slots(events, band).groupBy(*keys, "slot").count()
    return materialize_table(
        slot_counts.filter(F.col("count") > max_events).drop("count")
    )


def summarise_coverage(
    events: DataFrame, keys: Sequence[str], band: Band, **filters: Column
) -> DataFrame:
    """Summarise the time ranges covered by each key's events, as one row per key and `slot`.

    A band is at least one slot long, so it covers a prefix or a suffix of every slot it overlaps,
    and the longest prefix and suffix represent all events. `events` must have a timestamp in `at`.
    Each of `filters` defines a named subset of the events; check its coverage with `is_covered`.
    """
    band_start = F.col("at") + band.opens
    band_end = F.col("at") + band.closes
    covers_prefix = band_start < F.col("slot")
    bounds = []
    for name, condition in filters.items():
        bounds.append(
            F.max(F.when(condition & covers_prefix, band_end)).alias(f"{name}_until")
        )
        bounds.append(
            F.min(F.when(condition & ~covers_prefix, band_start)).alias(f"{name}_from")
        )
    return explode_to_slots(events, band).groupBy(*keys, "slot").agg(*bounds)


def is_covered(
    filter_name: str, first_col: str = "at", last_col: str | None = None
) -> Column:
    """Return whether an event in the subset `filter_name` covers the timestamp.

    Use after joining with `summarise_coverage` on key and slot. If `first_col` and `last_col` hold the
    earliest and latest of several timestamps in one slot, return whether any of them is covered.
    """
    return F.expr(
        f"({first_col} < {filter_name}_until OR {last_col or first_col} >= {filter_name}_from) IS TRUE"
    )


def with_coverage_flags(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    band: Band,
    **filters: Column,
) -> DataFrame:
    """Add a flag per filter: whether a matching event with the same key covers the probe's timestamp `at`."""
    slotted = probes.withColumn("slot", band.slot(F.col("at")))
    joined = slotted.join(
        summarise_coverage(events, keys, band, **filters), [*keys, "slot"], "left"
    )
    return joined.select(
        *probes.columns, *[is_covered(name).alias(name) for name in filters]
    )


def build_band_deltas(
    events: DataFrame, keys: Sequence[str], band: Band, **amounts: Column
) -> DataFrame:
    """Build deltas for `state_at` that add an event's amounts at its band's start and subtract them at its end."""
    boundaries = F.expr(
        f"stack(2, {band.opens}L, 1, {band.closes}L, -1) AS (_offset, _sign)"
    )
    return events.select("*", boundaries).select(
        *keys,
        F.expr("at + _offset AS at"),
        *[
            F.when(F.col("_sign") > 0, v).otherwise(-v).alias(name)
            for name, v in amounts.items()
        ],
    )
