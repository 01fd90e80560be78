"""Tests for streaming jobs with late-arriving data, failures and restarts."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from basketlift.cli import main
from basketlift.plans.study import SearchAdStudy
from basketlift.sources.tables import SchemaError
from basketlift.streaming import tables
from basketlift.streaming.clicks import (
    ClickBurstsJob,
    ClickIngestJob,
    CustomerClicksJob,
)
from basketlift.streaming.job import StreamJob
from basketlift.streaming.responders import ResponderClassesJob
from basketlift.streaming.sales import RunningLiftJob, WeekChannelSpendJob
from basketlift.streaming.sessions import ClickSessionsJob
from tests.support import (
    MICROSECOND,
    MONDAY,
    assert_rows_equal,
    day,
    make_dataframe,
    make_timestamp,
    make_sale,
    write_sources,
)

STATIC_TABLES = {
    "identity_map": [
        ("phone", "7", make_timestamp(days=-999), make_timestamp(days=999))
    ],
    "card_detail": [("card", "7", 1)],
    "article_master": [("1-EA", 1005, "1", "Tea")],
    "ad_product_group": [("pgrid:tea", 'PRODUCT_ID = "1"')],
}


@pytest.fixture
def new_job(spark, tmp_path, dataset):
    study = SearchAdStudy.open(spark, write_sources(tmp_path / "static", STATIC_TABLES))
    return lambda job_cls, **options: job_cls(
        study, str(tmp_path / "landing"), dataset, **options
    )


def click(when, segment="keyword", device="phone", loaded=MONDAY) -> tuple:
    return device, when, segment, loaded


def process_deliveries(job: StreamJob, **deliveries: list[tuple]) -> None:
    for feed in job.feeds:
        job.deliver(feed, make_dataframe(deliveries.get(feed, []), feed))
    job.catch_up()


def process_deliveries_with_crash(job: StreamJob, **deliveries: list[tuple]) -> None:
    """Fail the micro-batch after it writes to the tables but before it commits, then restart the job."""

    def apply_and_fail(batch_df, batch_id):
        type(job).apply(job, batch_df, batch_id)
        raise RuntimeError("crash made up for the test")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        process_deliveries(job, **deliveries)
    del job.apply
    job.catch_up()


def test_ingest_deduplicates_clicks_and_quarantines_invalid_rows(new_job, dataset):
    job = new_job(ClickIngestJob)
    old_ts = make_timestamp(days=-400)
    process_deliveries(
        job,
        ad_click=[
            click(old_ts),
            click(old_ts),
            click(make_timestamp(), ""),
            click(old_ts, device="0"),
        ],
    )

    late_clicks = [
        click(old_ts, loaded=day(9)),
        click(old_ts + MICROSECOND),
        click(None),
        click(old_ts, None),
    ]
    process_deliveries_with_crash(job, ad_click=late_clicks)

    assert_rows_equal(
        job.result().select("event_time"),
        [(old_ts,), (old_ts + MICROSECOND,), (make_timestamp(),)],
    )
    reasons_df = dataset.read(job.quarantine).select("reason")
    assert_rows_equal(reasons_df, [("no_device",), ("no_time",), ("no_segment",)])


def test_weekly_spend_is_idempotent_on_batch_retry(new_job):
    job = new_job(WeekChannelSpendJob)
    process_deliveries(
        job,
        article_sales=[
            make_sale("card", make_timestamp()),
            make_sale("card", make_timestamp(days=-700), None),
        ],
    )

    process_deliveries_with_crash(
        job,
        article_sales=[make_sale("card", make_timestamp(), "0.10", checkout=100)] * 2,
    )

    assert_rows_equal(
        job.result(),
        [
            (MONDAY, "7", Decimal("0.20"), 10, Decimal("10.20"), 3),
            (day(-700), "7", 0, None, None, 1),
        ],
    )


def test_late_click_merges_sessions_across_week_boundary(new_job):
    job = new_job(ClickSessionsJob)
    first_ts = make_timestamp(minutes=-40)
    last_ts = make_timestamp(minutes=20)
    next_session_ts = make_timestamp(minutes=50, microseconds=1)
    process_deliveries(
        job, ad_click=[click(first_ts), click(last_ts), click(next_session_ts)]
    )
    assert job.result().count() == 3

    process_deliveries_with_crash(
        job, ad_click=[click(make_timestamp(minutes=-10), "tea"), click(last_ts)]
    )

    assert_rows_equal(
        job.result(),
        [
            ("phone", first_ts, last_ts, 3, 2),
            ("phone", next_session_ts, next_session_ts, 1, 1),
        ],
    )


def test_late_clicks_create_and_update_burst_alerts(new_job):
    job = new_job(ClickBurstsJob, threshold=3)
    process_deliveries(
        job,
        ad_click=[click(make_timestamp())] * 2
        + [click(make_timestamp(minutes=4)), click(make_timestamp(days=300))],
    )

    late_clicks = [
        click(make_timestamp(minutes=3)),
        click(make_timestamp(minutes=5), device="0"),
        click(None),
    ]
    process_deliveries_with_crash(job, ad_click=late_clicks)

    assert_rows_equal(
        job.result().select("window_start", "click_count"),
        [(make_timestamp(minutes=-1), 3), (make_timestamp(), 4)],
    )


def test_late_click_upgrades_responder_class(new_job):
    job = new_job(ResponderClassesJob)
    purchases = [
        make_sale("card", make_timestamp()),
        make_sale("card", make_timestamp(days=3)),
    ]
    process_deliveries(
        job, article_sales=purchases, ad_click=[click(make_timestamp(days=1))]
    )
    assert_rows_equal(job.result(), [(MONDAY, "7", "generic", make_timestamp(days=3))])

    process_deliveries_with_crash(
        job, ad_click=[click(make_timestamp(days=-8, microseconds=1), "tea")]
    )

    assert_rows_equal(job.result(), [(MONDAY, "7", "direct", make_timestamp())])


def test_customer_click_counts_are_idempotent_on_batch_retry(new_job):
    job = new_job(CustomerClicksJob)
    process_deliveries(job, ad_click=[click(make_timestamp(hours=2))])

    process_deliveries_with_crash(
        job,
        ad_click=[
            click(make_timestamp(), "tea"),
            click(make_timestamp(hours=2), loaded=day(9)),
        ],
    )

    assert_rows_equal(
        job.result(), [("7", MONDAY, 2, 1, make_timestamp(), make_timestamp(hours=2))]
    )


def test_running_lift_is_idempotent_on_batch_retry(new_job):
    job = new_job(RunningLiftJob)
    job.study.pairs = make_dataframe(
        [(MONDAY, "7", "8"), (day(7), "7", "8")],
        "ref_dt date, crn string, crn_0 string",
    )
    process_deliveries(job, article_sales=[make_sale("card", make_timestamp(days=5))])

    process_deliveries_with_crash(
        job, article_sales=[make_sale("card", make_timestamp(days=4), "1")]
    )

    expected_gaps = [0, 0, 0, 0, 1, 11, 11] + [0] * 7
    assert_rows_equal(
        job.result().select("txn_date", "running_gap"),
        [(day(n), gap) for n, gap in enumerate(expected_gaps)],
    )


@pytest.mark.parametrize(
    "kind",
    [
        ClickIngestJob,
        CustomerClicksJob,
        ClickSessionsJob,
        ClickBurstsJob,
        WeekChannelSpendJob,
        ResponderClassesJob,
    ],
)
def test_small_batch_appends_few_rows_without_rewriting_existing_files(
    new_job, dataset, kind
):
    job = new_job(kind)
    timestamps = [make_timestamp(minutes=40 * n) for n in range(600)]
    process_deliveries(
        job,
        ad_click=list(map(click, timestamps)),
        article_sales=[make_sale("card", when) for when in timestamps],
    )
    files_before = set(Path(dataset.root).rglob("*.parquet"))

    process_deliveries(
        job,
        ad_click=[click(make_timestamp(minutes=1))],
        article_sales=[make_sale("card", make_timestamp(minutes=2))],
    )

    files_after = set(Path(dataset.root).rglob("*.parquet"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 4
    )
    assert not Path(dataset.path(f"{job.table}_checkpoint"), "state").exists()


def test_compaction_preserves_totals_even_when_interrupted(dataset, monkeypatch):
    monkeypatch.setattr(tables, "_SPARE_PARTITIONS", 1)
    changelog = tables.ChangelogTable(
        dataset, "totals", "ref_dt date, n bigint", merges={"n": F.sum}
    )
    for batch_id in (0, 1, 2, 2):
        changelog.add(make_dataframe([(MONDAY, 1)], changelog.schema), batch_id)

    failing_changelog = replace(
        changelog, keep="raise_error(concat('crash made up for the test ', n)) IS NULL"
    )
    with pytest.raises(Exception, match="made up for the test"):
        failing_changelog.compact(through=2)
    assert_rows_equal(changelog.read(), [(MONDAY, 3)])
    for _ in range(2):
        changelog.compact(through=2)
    changelog.add(make_dataframe([(MONDAY, 10)], changelog.schema), 3)

    assert_rows_equal(changelog.read(), [(MONDAY, 13)])
    assert len(changelog.read().inputFiles()) == 2


def test_job_fails_when_table_is_ahead_of_checkpoint(new_job):
    job = new_job(WeekChannelSpendJob)
    job.ledgers[0].add(
        make_dataframe([(MONDAY, "7", None, None, None, 1)], job.schema), batch_id=5
    )

    with pytest.raises(StreamingQueryException, match="checkpoint does not know"):
        process_deliveries(job, article_sales=[make_sale("card", make_timestamp())])


def test_missing_feed_column_fails_before_writing(new_job, dataset):
    job = new_job(WeekChannelSpendJob)
    job.deliver(
        "article_sales",
        make_dataframe([make_sale("card", make_timestamp())], "article_sales").drop(
            "void_flag"
        ),
    )

    with pytest.raises(SchemaError, match="lacks column void_flag"):
        job.catch_up()

    assert not Path(dataset.root).exists()


def test_stream_command_processes_landing_files(new_job):
    job = new_job(CustomerClicksJob)
    job.deliver(
        "ad_click",
        make_dataframe(
            [click(make_timestamp(), "tea"), click(make_timestamp(hours=1))], "ad_click"
        ),
    )
    path_args = [
        "--sources",
        job.study.sources.root,
        "--dataset",
        job.dataset.root,
        "--landing",
        job.landing,
    ]

    main(["stream", job.table, "--environment", "prod", *path_args])

    assert_rows_equal(
        job.result(), [("7", MONDAY, 2, 1, make_timestamp(), make_timestamp(hours=1))]
    )


def test_replay_rejects_existing_table(spark, awkward_dir, dataset):
    dataset.replace(
        WeekChannelSpendJob.table, make_dataframe([], WeekChannelSpendJob.schema)
    )

    with pytest.raises(ValueError, match="exists already"):
        WeekChannelSpendJob.replay(spark, awkward_dir, dataset.root)
