"""Tests for detecting stored weeks invalidated by corrections to sources that have no load date."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from basketlift.config import load_settings
from basketlift.plans.job import STAGES, LiftJob
from basketlift.plans.weekly import create_search_ad_job
from basketlift.stages.checksums import SOURCE_PERIOD_COLUMNS, WeeklyChecksums
from basketlift.weeks import Weeks
from tests.support import (
    day,
    make_dataframe,
    make_timestamp,
    make_small_retailer_tables,
    write_sources,
)

BUSY, QUIET = day(-14), day(-7)
MONDAYS = [day(7 * week) for week in range(-3, 4)]
TRACKING_SETTINGS = replace(
    load_settings(), tracked_sources=[*SOURCE_PERIOD_COLUMNS, "card_detail"]
)


def get_changed_weeks(
    source: str, before: list[tuple], after: list[tuple], lead_days: int = 8
) -> list[date]:
    old_checksums, new_checksums = (
        WeeklyChecksums(
            {source: make_dataframe(rows, source).repartition(num_partitions)},
            lead_days,
        )
        for rows, num_partitions in ((before, 1), (after, 3))
    )
    return [
        week
        for week in MONDAYS
        if old_checksums.of(week, [source]) != new_checksums.of(week, [source])
    ]


@pytest.mark.parametrize(
    ("source", "before", "after", "offsets"),
    [
        (
            "customer_value",
            [("a", day(1), "LOW")],
            [("a", day(1), "LVLF"), ("b", None, "LOW")],
            [0],
        ),
        ("customer_value", [], [("a", day(6), "LOW")] * 2, [0]),
        ("offer_use", [(1, "7", day(7), None)], [(1, None, day(7), "7")], [7]),
        (
            "digital_session",
            [],
            [(1, "a", make_timestamp(days=-2), "web", None)],
            [-7, 0],
        ),
        (
            "digital_session",
            [],
            [(1, "a", make_timestamp(microseconds=-1), "web", None)],
            [-7, 0, 7],
        ),
        (
            "control_group",
            [("a", day(-99), date.max, 1)],
            [("a", day(-99), day(8), 1)],
            [7, 14, 21],
        ),
        ("control_group", [], [("a", day(3), day(2), 1), ("a", None, day(2), 1)], []),
        (
            "card_detail",
            [("1", "a", 1), ("2", None, 1)],
            [("2", None, 1), ("1", "a", 1)],
            [],
        ),
        ("card_detail", [("1", "a", 1)], [("1", "b", 1)], range(-21, 22, 7)),
    ],
)
def test_correction_changes_checksums_of_affected_weeks(source, before, after, offsets):
    assert get_changed_weeks(source, before, after) == [
        day(offset) for offset in offsets
    ]


@pytest.mark.parametrize("seed", range(5))
def test_checksum_changes_for_every_week_with_changed_holdout_days(seed):
    rng = random.Random(seed)
    spans = [
        (rng.choice("ab"), *map(day, sorted(rng.sample(range(-30, 30), 2))), 1)
        for _ in range(20)
    ]

    def count_holdout_days(rows: list[tuple], week: date) -> Counter:
        days = [date.fromordinal(week.toordinal() + offset) for offset in range(7)]
        return Counter(
            (crn, dt)
            for crn, start, end, _ in rows
            for dt in days
            if start <= dt <= end
        )

    affected_weeks = {
        week
        for week in MONDAYS
        if count_holdout_days(spans[1:], week) != count_holdout_days(spans[:-1], week)
    }
    assert affected_weeks and affected_weeks <= set(
        get_changed_weeks("control_group", spans[1:], spans[:-1])
    )


def test_prod_tracks_all_dated_sources_and_unknown_source_is_rejected():
    assert load_settings("prod").tracked_sources == list(SOURCE_PERIOD_COLUMNS)
    with pytest.raises(ValueError, match="unknown tracked source 'segments'"):
        replace(TRACKING_SETTINGS, tracked_sources=["segments"])


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory):
    """Return a factory for jobs over two stored weeks, with the given source tables replaced."""
    dataset_path = str(tmp_path_factory.mktemp("stored") / "dataset")

    def create_job(
        settings=TRACKING_SETTINGS, **table_overrides: list[tuple]
    ) -> LiftJob:
        source_dir = write_sources(
            tmp_path_factory.mktemp("sources"),
            make_small_retailer_tables() | table_overrides,
        )
        return create_search_ad_job(
            spark, source_dir, Weeks.of([BUSY, QUIET]), dataset_path, settings
        )

    create_job().run()
    return create_job


@pytest.mark.parametrize(
    ("source", "rows", "weeks", "first_stage"),
    [
        (
            "identity_map",
            [("phone", "ann", make_timestamp(days=-999), make_timestamp(days=-3))],
            [QUIET],
            "attribution",
        ),
        (
            "identity_map",
            [("phone", "ann", make_timestamp(days=-999), make_timestamp(days=3))],
            [],
            "attribution",
        ),
        ("card_detail", [("ann", "ann", 1)], [BUSY, QUIET], "attribution"),
        (
            "customer_value",
            make_small_retailer_tables()["customer_value"][1:],
            [BUSY],
            "target",
        ),
        ("control_group", [("bob", day(-99), day(-6), 1)], [QUIET], "control"),
        (
            "advertiser_match_rate",
            make_small_retailer_tables()["advertiser_match_rate"][1:],
            [BUSY],
            "report",
        ),
        ("digital_session", [], [], "attribution"),
    ],
)
def test_correction_invalidates_dependent_stages(
    corrected, source, rows, weeks, first_stage
):
    findings = corrected(**{source: rows}).audit(*STAGES)

    stale = {
        (finding.ref_dt, finding.stage, *finding.changed_sources)
        for finding in findings
        if finding.status != "fresh"
    }
    affected_stages = list(STAGES)[list(STAGES).index(first_stage) :]
    assert stale == {
        (week, stage, source) for week in weeks for stage in affected_stages
    }


def test_source_no_longer_tracked_does_not_invalidate_stages(corrected):
    assert {
        finding.status
        for finding in corrected(load_settings(), control_group=[]).audit(*STAGES)
    } == {"fresh"}
