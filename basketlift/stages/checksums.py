"""Weekly checksums for sources without a load date, used to detect which weeks a correction affects.

A week's checksum is the sum of the hashes of the rows that apply to it, so it is independent of row order
and partitioning. Each hash is added in the row's first week and subtracted after its last, so a span that
stays open for decades costs no more than a short one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.timeline import utc_date, week_of

# The (start, end) columns of each source. Every week reads all rows of a source not listed here.
SOURCE_PERIOD_COLUMNS = {
    "advertiser_match_rate": ("ref_dt", "ref_dt"),
    "campaign_sales": ("fw_start_date", "fw_start_date"),
    "control_group": ("control_start_date", "control_end_date"),
    "customer_value": ("pw_end_date", "pw_end_date"),
    "digital_session": ("start_time", "start_time"),
    "identity_map": ("effective_time", "expiry_time"),
    "offer_use": ("use_date", "use_date"),
}

_EPOCH = date(1970, 1, 1)


class WeeklyChecksums:
    """Per-week source checksums, computed in one aggregation with at most one row per source and week.

    Timestamped events, such as sessions or clicks, also affect the weeks within the next `lead_days`.
    """

    def __init__(self, sources: Mapping[str, DataFrame], lead_days: int) -> None:
        self._changes: dict[str, dict[int, int]] = {name: {} for name in sources}
        if sources:
            deltas = reduce(
                DataFrame.union,
                [_changes(*source, lead_days) for source in sources.items()],
            )
            for name, monday, delta in (
                deltas.groupBy("source", "monday").sum("change").collect()
            ):
                self._changes[name][monday] = int(delta)

    def of(self, week: date, sources: Iterable[str]) -> dict[str, str]:
        """Return the week's checksum for each given source, skipping untracked sources."""
        epoch_day = (week - _EPOCH).days
        totals = {
            name: sum(
                delta
                for monday, delta in self._changes[name].items()
                if monday <= epoch_day
            )
            for name in sorted(self._changes.keys() & sources)
        }
        return {name: f"{total % 2**64:016x}" for name, total in totals.items()}


def _changes(name: str, df: DataFrame, lead_days: int) -> DataFrame:
    """Return a source's checksum deltas (`change`), each effective from `monday` (in days since 1970).

    A span's start and end are hashed only into their own weeks, so closing an open span leaves earlier
    checksums unchanged. Spans that are reversed or have a null bound are empty and are ignored.
    """
    source = F.lit(name).alias("source")
    if name not in SOURCE_PERIOD_COLUMNS:
        return df.select(
            source,
            F.inline(
                F.array(
                    _build_checksum_delta(F.lit((date.min - _EPOCH).days), df.columns)
                )
            ),
        )

    start, end = SOURCE_PERIOD_COLUMNS[name]
    is_timestamp = dict(df.dtypes)[start] == "timestamp"
    to_date, lead_days = (utc_date, lead_days) if is_timestamp else (F.col, 0)
    value_columns = [column for column in df.columns if column not in (start, end)]

    def build_deltas(columns: list[str], from_col: str, to_col: str) -> list[Column]:
        first_week, last_week = map(
            F.unix_date,
            map(week_of, (to_date(from_col), F.date_add(to_date(to_col), lead_days))),
        )
        return [
            _build_checksum_delta(first_week, columns),
            _build_checksum_delta(last_week + 7, columns, sign=-1),
        ]

    deltas = build_deltas([*value_columns, start], start, start)
    if start != end:
        deltas += build_deltas(value_columns, start, end) + build_deltas(
            [*value_columns, end], end, end
        )
    return df.filter(F.col(start) <= F.col(end)).select(
        source, F.inline(F.array(*deltas))
    )


def _build_checksum_delta(monday: Column, columns: list[str], sign: int = 1) -> Column:
    # xxhash64 skips nulls, so hash the null flags too to detect a value moving to an adjacent column.
    row_hash = F.xxhash64(F.lit(",".join(columns)), *columns, *map(F.isnull, columns))
    return F.struct(
        monday.alias("monday"), (row_hash.cast("decimal(20,0)") * sign).alias("change")
    )
