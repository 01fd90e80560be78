"""Build metadata and staleness checks for stored weekly partitions."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from basketlift.sources.dataset import Dataset, MissingTableError

MISSING = "missing"
STALE_SETTINGS = "stale_settings"
STALE_DATA = "stale_data"
FRESH = "fresh"


class StaleStageError(RuntimeError):
    """Raised when a job depends on a stored week whose settings or inputs have changed since it was built."""


@dataclass(frozen=True)
class BuildRecord:
    """Build metadata for one stored week: its `settings`, click and sales row count, and load watermark.

    `input_rows` is None if the week was not built from the feeds. `options` holds extra arguments for a
    rebuild. `finished` is False while the week is being written. `checksums` fingerprint the rows read
    from each tracked source.
    """

    settings: Mapping[str, object]
    input_rows: int | None = None
    built_through: date | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    finished: bool = True
    checksums: Mapping[str, str] = field(default_factory=dict)

    @property
    def digest(self) -> str:
        """A short hash of all fields in this record."""
        return hashlib.sha256(
            json.dumps(asdict(self), default=str, sort_keys=True).encode()
        ).hexdigest()[:16]

    def late_rows(self, load_counts: Counter[date]) -> int:
        """Count late-arriving rows: those loaded after the watermark, or the total row growth if larger."""
        if self.input_rows is None:
            return 0
        late_count = sum(
            n
            for load_date, n in load_counts.items()
            if load_date > (self.built_through or date.min)
        )
        return max(late_count, load_counts.total() - self.input_rows)

    def changed_sources(self, checksums: Mapping[str, str]) -> list[str]:
        """Return the sources whose checksum for this week changed, among those tracked both then and now."""
        return [
            name
            for name, current in checksums.items()
            if self.checksums.get(name, current) != current
        ]


@dataclass
class BuildManifest:
    """The build records of one table's weeks, including empty weeks, stored as sidecar metadata.

    `has_all_weeks` marks a table built for every week with sales, so new weeks belong in it too.
    """

    dataset: Dataset
    table: str
    weeks: dict[date, BuildRecord] = field(default_factory=dict)
    has_all_weeks: bool = False

    @classmethod
    def of(cls, dataset: Dataset, table: str) -> BuildManifest:
        """Load a table's manifest, or return an empty one if the table was never built."""
        metadata = json.loads(dataset.note(table, "builds") or "{}")
        manifest = cls(
            dataset, table, has_all_weeks=metadata.get("has_all_weeks", False)
        )
        for week, record in metadata.get("weeks", {}).items():
            watermark = record["built_through"] and date.fromisoformat(
                record["built_through"]
            )
            manifest.weeks[date.fromisoformat(week)] = BuildRecord(
                **{**record, "built_through": watermark}
            )
        return manifest

    @property
    def finished(self) -> dict[date, BuildRecord]:
        """The records of weeks whose latest write is known to have completed."""
        return {week: record for week, record in self.weeks.items() if record.finished}

    def save(
        self, updates: Mapping[date, BuildRecord], has_all_weeks: bool = False
    ) -> None:
        """Upsert the given build records by week and persist the manifest."""
        self.weeks.update(updates)
        self.has_all_weeks |= has_all_weeks
        weeks = {
            str(week): asdict(record) for week, record in sorted(self.weeks.items())
        }
        manifest_json = json.dumps(
            {"has_all_weeks": self.has_all_weeks, "weeks": weeks}, default=str
        )
        self.dataset.set_note(self.table, "builds", manifest_json)


class StageStatus(NamedTuple):
    """The freshness status of one stage for one week."""

    ref_dt: date
    stage: str
    status: str
    built_through: date | None
    late_rows: int
    changed_sources: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        week: date,
        stage: str,
        record: BuildRecord | None,
        settings: Mapping,
        load_counts: Counter | None = None,
        checksums: Mapping[str, str] | None = None,
    ) -> StageStatus:
        """Compare a build record, if any, with the current settings, input row counts and checksums."""
        load_counts = load_counts or Counter()
        if record is None:
            return cls(week, stage, MISSING, None, load_counts.total())
        late_rows = record.late_rows(load_counts)
        changed_sources = record.changed_sources(checksums or {})
        data_status = STALE_DATA if late_rows or changed_sources else FRESH
        status = STALE_SETTINGS if record.settings != settings else data_status
        return cls(
            week, stage, status, record.built_through, late_rows, changed_sources
        )

    @property
    def is_outdated(self) -> bool:
        """Whether the week is missing or has stale data, regardless of its settings."""
        return self.status == MISSING or bool(self.late_rows or self.changed_sources)


def require_fresh(statuses: Iterable[StageStatus]) -> None:
    """Raise an error listing every missing or stale stage and week, if there are any."""
    failures: dict[tuple[str, str], list[str]] = {}
    for entry in statuses:
        if entry.status != FRESH:
            failures.setdefault((entry.stage, entry.status), []).append(
                str(entry.ref_dt)
            )
    if failures:
        error_cls = (
            MissingTableError
            if any(status == MISSING for _, status in failures)
            else StaleStageError
        )
        messages = (
            "stage '{}' is {} for {}".format(*key, ", ".join(failures[key]))
            for key in failures
        )
        raise error_cls("; ".join(messages))
