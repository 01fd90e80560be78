"""Tests for auditing the freshness of stored weeks and rejecting skips of missing or stale stages."""

from __future__ import annotations

from dataclasses import replace

import pytest

from basketlift.cli import main
from basketlift.config import load_settings
from basketlift.plans.builds import StaleStageError
from basketlift.plans.job import STAGES, LiftJob
from basketlift.plans.weekly import create_search_ad_job
from basketlift.sources.dataset import MissingTableError
from basketlift.weeks import ALL_WEEKS, Weeks
from tests.support import (
    MONDAY,
    day,
    get_file_mtimes,
    make_timestamp,
    make_sale,
    make_small_retailer_tables,
    write_sources,
)

BUSY, QUIET = day(-14), day(-7)
STAGES_BEFORE_REPORT = list(STAGES)[:-1]


def with_load_date(offset: int, sale: tuple) -> tuple:
    return *sale[:-1], day(offset)


@pytest.fixture(scope="module")
def backfill(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("backfill")
    job = create_search_ad_job(
        spark,
        write_sources(base_dir, make_small_retailer_tables()),
        dataset=str(base_dir / "dataset"),
    )
    job.run()
    return job.dataset.root


@pytest.fixture
def later(spark, tmp_path, backfill):
    """Return a factory for jobs over the backfilled dataset, with extra sales added to the sources."""

    def create_job(
        *extra_sales: tuple, weeks=(BUSY, QUIET, MONDAY), **settings
    ) -> LiftJob:
        source_dir = write_sources(tmp_path, make_small_retailer_tables(*extra_sales))
        settings = replace(load_settings(), **settings)
        return create_search_ad_job(
            spark,
            source_dir,
            Weeks.of(weeks) if weeks else ALL_WEEKS,
            backfill,
            settings,
        )

    return create_job


def get_freshness_codes(job: LiftJob) -> list[str]:
    """Return a string per week with one code per stage: fresh (.), missing (m), stale data (d) or stale settings (s)."""
    status_codes = {"fresh": ".", "missing": "m", "stale_data": "d"}
    findings = job.audit(*STAGES)
    weekly_statuses = (
        [finding.status for finding in findings if finding.ref_dt == week]
        for week in job.study.weeks.mondays
    )
    return [
        "".join(status_codes.get(status, "s") for status in statuses)
        for statuses in weekly_statuses
    ]


@pytest.mark.parametrize(
    ("late", "expected"),
    [
        (make_sale("ann", make_timestamp(days=2)), [".......", ".......", "mmmmmmm"]),
        (
            with_load_date(3, make_sale("ann", make_timestamp(days=-1))),
            [".......", "ddddddd", "mmmmmmm"],
        ),
        (
            with_load_date(3, make_sale(None, make_timestamp(days=-14 - 183))),
            [".dddddd", ".......", "mmmmmmm"],
        ),
        (
            with_load_date(3, make_sale(None, make_timestamp(days=-14 - 184))),
            [".......", ".......", "mmmmmmm"],
        ),
        (
            make_sale("same load as a known line", make_timestamp(days=-12)),
            ["ddddddd", ".dddddd", "mmmmmmm"],
        ),
    ],
)
def test_late_arriving_sale_invalidates_only_dependent_stages_and_weeks(
    later, late, expected
):
    assert get_freshness_codes(later(late)) == expected


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({"attribution_hours": 24}, "sssssss"),
        ({"uniform_features": True}, ".ssssss"),
        ({"matching": load_settings(matching="weighted").matching}, "...ssss"),
        ({"advertiser": "Supermarket_Display"}, ".....ss"),
        (
            {
                "matching": replace(load_settings().matching, export_header=False),
                "buckets": 9,
            },
            ".......",
        ),
    ],
)
def test_changed_setting_invalidates_its_stage_and_downstream_stages(
    later, change, expected
):
    assert get_freshness_codes(later(weeks=[BUSY], **change)) == [expected]


@pytest.mark.parametrize(
    ("weeks", "change", "error", "message"),
    [
        (
            [MONDAY],
            {},
            MissingTableError,
            "stage 'attribution' is missing for 2025-01-13",
        ),
        (None, {}, MissingTableError, "stage 'report' is missing for 2025-01-13"),
        ([QUIET], {}, StaleStageError, "stage 'control' is stale_data for 2025-01-06"),
        (
            [BUSY],
            {"advertiser": "x"},
            StaleStageError,
            "^stage 'report' is stale_settings for 2024-12-30$",
        ),
    ],
)
def test_skipping_missing_or_stale_stage_raises_without_writing(
    later, backfill, weeks, change, error, message
):
    job = later(
        make_sale("ann", make_timestamp(days=-1)),
        make_sale("ann", make_timestamp(days=2)),
        weeks=weeks,
        **change,
    )
    mtimes_before = get_file_mtimes(backfill)

    with pytest.raises(error, match=message):
        job.run(skip=STAGES_BEFORE_REPORT)

    assert get_file_mtimes(backfill) == mtimes_before


def test_audit_command_lists_all_stages_without_writing(later, backfill, capsys):
    source_dir = later(
        *[with_load_date(3, make_sale("bob", make_timestamp(days=-20)))] * 2
    ).study.sources.root
    mtimes_before = get_file_mtimes(backfill)
    week_args = ["--week", "2024-12-30", "2025-01-05"]

    main(
        [
            "audit",
            "--sources",
            source_dir,
            "--dataset",
            backfill,
            "--environment",
            "dev",
            *week_args,
        ]
    )

    lines = capsys.readouterr().out.splitlines()
    assert lines[1].split() == [
        "2024-12-30",
        "attribution",
        "fresh",
        "1",
        "2025-01-02",
        "0",
    ]
    assert lines[7].split() == [
        "2024-12-30",
        "publish",
        "stale_data",
        "1",
        "2025-01-02",
        "2",
    ]
    assert get_file_mtimes(backfill) == mtimes_before
