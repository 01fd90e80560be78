"""Tests for the weekly job: single-week versus full runs, reruns, resuming, restatements and the CLI."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from basketlift.cli import main
from basketlift.config import MatchSettings
from basketlift.plans import weekly
from basketlift.plans.job import STAGES, LiftJob
from basketlift.plans.study import SearchAdStudy
from basketlift.plans.weekly import (
    paired_spend_history,
    publish_weekly_results,
    create_search_ad_job,
    weekly_incrementality_run,
)
from basketlift.sources.dataset import MissingTableError
from basketlift.sources.tables import SchemaError
from basketlift.weeks import Weeks
from tests.support import (
    MONDAY,
    assert_rows_equal,
    assert_results_equal,
    day,
    make_dataframe,
    collect_rows,
    run_reference_sql,
)

WEEK = Weeks.of([MONDAY])
STAGE_STATEMENTS = {
    "attribution": "attribute_responders",
    "target": "target_cohort",
    "control": "control_cohort",
    "match": "match_controls",
    "history": "paired_spend",
    "report": "weekly_lift_report",
    "publish": "weekly_lift_report",
}


def run_reference_sql_for_week(data_dir: str, stage: str):
    return run_reference_sql(data_dir, STAGE_STATEMENTS[stage]).filter(
        pc.field("ref_dt") == MONDAY
    )


def list_data_files(job: LiftJob, stage: str) -> set[Path]:
    return set(Path(job.dataset.path(job.table(stage))).rglob("*.parquet"))


def build_cli_args(job: LiftJob, *extra_args: str) -> list[str]:
    path_args = ["--sources", job.study.sources.root, "--dataset", job.dataset.root]
    return [
        "measure",
        *path_args,
        "--environment",
        "dev",
        "--week",
        "2025-01-13",
        "2025-01-19",
        *extra_args,
    ]


@pytest.fixture(scope="module")
def finished_run(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("finished"))
    assert (
        weekly_incrementality_run(spark, awkward_dir, dataset=output_dir)
        .first()
        .last_updated
    )
    return output_dir


@pytest.fixture
def finished(spark, awkward_dir, finished_run) -> LiftJob:
    return create_search_ad_job(spark, awkward_dir, WEEK, finished_run)


@pytest.fixture
def fresh(spark, awkward_dir, dataset) -> LiftJob:
    return create_search_ad_job(spark, awkward_dir, WEEK, dataset.root)


@pytest.mark.parametrize("stage", STAGES)
def test_single_week_run_matches_same_week_of_full_reference(
    finished, awkward_dir, stage
):
    assert_results_equal(
        finished.stored(stage).drop("last_updated"),
        run_reference_sql_for_week(awkward_dir, stage),
    )


def test_run_writes_intermediate_tables_and_sorted_exports(finished, awkward_dir):
    expected_spend = run_reference_sql(awkward_dir, "product_spend").filter(
        pc.field("ref_dt") == MONDAY
    )
    assert_results_equal(
        finished.dataset.read(finished.table("product_spend")), expected_spend
    )

    files = sorted(
        Path(finished.dataset.path(finished.table("target") + "_csv")).glob("*.csv")
    )
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    customer_ids = [line.split(",")[1].strip('"') for line in lines]
    assert customer_ids == sorted(
        run_reference_sql_for_week(awkward_dir, "target")["crn"].to_pylist()
    )


def test_rerun_preserves_skipped_stages_and_changes_only_last_updated(finished):
    skipped_stages = ["attribution", "target", "control", "match"]
    files_before = [list_data_files(finished, stage) for stage in skipped_stages]
    tables_before = {
        stage: finished.stored(stage).toArrow() for stage in ("history", "publish")
    }

    main(build_cli_args(finished, "--skip", *skipped_stages))

    assert [
        list_data_files(finished, stage) for stage in skipped_stages
    ] == files_before
    for stage, before in tables_before.items():
        after = finished.stored(stage).toArrow()
        assert_results_equal(
            after.drop_columns("last_updated"), before.drop_columns("last_updated")
        )
        assert after["last_updated"][0].as_py() > before["last_updated"][0].as_py()


def test_matching_runs_standalone_from_csv_exports(
    finished, fresh, awkward_dir, caplog
):
    export_paths = [
        finished.dataset.path(finished.table(stage) + "_csv")
        for stage in ("target", "control")
    ]
    expected = run_reference_sql_for_week(awkward_dir, "match")

    with caplog.at_level(logging.INFO):
        main(build_cli_args(fresh, "--match-csv", *export_paths))

    assert_results_equal(fresh.stored("match"), expected)
    assert (
        f"stored {expected.num_rows} pairs" in caplog.text
        and "not be encoded" in caplog.text
    )


def test_matching_reports_missing_feature_columns(finished, fresh):
    controls_df = finished.stored("control").drop("spend_8wk", "cvm")

    with pytest.raises(
        SchemaError, match="control cohort lacks columns: cvm, spend_8wk"
    ):
        fresh.match(finished.stored("target"), controls_df)


def test_skipped_stage_requires_stored_output_for_requested_week(
    spark, awkward_dir, finished_run, fresh
):
    next_week_job = create_search_ad_job(
        spark, awkward_dir, Weeks.of([day(7)]), finished_run
    )

    with pytest.raises(MissingTableError, match="'attribution'"):
        next_week_job.run(skip=["attribution"])
    with pytest.raises(MissingTableError, match="'report'"):
        main(build_cli_args(fresh, "--only", "publish"))
    assert not Path(fresh.dataset.root).exists()


@pytest.mark.parametrize(
    "fault",
    [
        ["--week", "2025-01-14", "2025-01-20"],
        ["--environment", "test"],
        ["--skip", "nap"],
    ],
)
def test_invalid_argument_fails_before_writing(fresh, fault):
    with pytest.raises(SystemExit) as exc_info:
        main(build_cli_args(fresh, *fault))

    assert exc_info.value.code == 2 and not Path(fresh.dataset.root).exists()


def test_invalid_source_schema_for_downstream_stage_fails_before_writing(fresh):
    fresh.study.sources = fresh.study.sources.using(
        advertiser_match_rate=make_dataframe([], "ref_dt date")
    )

    with pytest.raises(SchemaError, match="lacks column match_rate"):
        fresh.run()

    assert not Path(fresh.dataset.root).exists()


def test_attribution_and_intermediate_tables_share_one_sales_scan(fresh):
    fresh.study.share("clicker_lines")

    consumer_dfs = fresh.study.clicker_lines, fresh.study.product_spend

    assert not [
        file
        for df in consumer_dfs
        for file in df.inputFiles()
        if "article_sales" in file
    ]


def test_single_week_sales_scan_pushes_down_filters_and_prunes_columns(fresh, capsys):
    fresh.study.daily_spend(183).explain("formatted")

    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(start_txn_date,2024-07-14), LessThan(start_txn_date,2025-01-20)"
        in plan
    )
    assert "prod_nbr" not in plan and "tot_amt_incld_gst" not in plan


@pytest.mark.usefixtures("shared_stages")
def test_history_backfills_all_weeks_and_clears_week_without_pairs(
    spark, data_dir, dataset
):
    history = paired_spend_history(spark, data_dir, dataset=dataset.root).toArrow()
    assert_results_equal(
        history.drop_columns("last_updated"),
        run_reference_sql(data_dir, "paired_spend"),
    )

    job = create_search_ad_job(spark, data_dir, WEEK, dataset.root)
    job.study.history = SearchAdStudy.open(spark, data_dir).history.limit(0)

    assert_results_equal(
        job.store_history(), history.filter(pc.field("ref_dt") != MONDAY)
    )


@pytest.mark.usefixtures("shared_stages")
def test_backfill_republish_and_withdraw(spark, data_dir):
    results_df = publish_weekly_results(spark, data_dir)

    report = run_reference_sql(data_dir, "weekly_lift_report")
    assert_results_equal(
        results_df.drop("last_updated"),
        report.filter(pc.field("ref_dt") != date(2025, 1, 27)),
    )
    assert max(collect_rows(results_df.select("last_updated", "ref_dt")))[1] == date(
        2025, 1, 6
    )


def test_report_command_writes_entry_point_output(awkward_dir, dataset):
    path_args = ["--sources", awkward_dir, "--dataset", dataset.root]

    main(
        [
            "report",
            "quality.sales.validate_sales_lines",
            *path_args,
            "--environment",
            "prod",
        ]
    )

    expected = run_reference_sql(awkward_dir, "validate_sales_lines")
    assert_results_equal(dataset.read("validate_sales_lines"), expected)
    accepted_df = dataset.read("sales_lines").filter("status = 'accepted'")
    assert (
        accepted_df.count()
        == pc.sum(expected.filter(pc.field("verdict") == "ok")["lines"]).as_py()
    )


def test_custom_cohorts_match_without_segment_and_preserve_extra_columns(
    fresh, tmp_path
):
    (tmp_path / "t.csv").write_text(
        "ref_dt,offer_nbr,crn,visits,store\n2025-01-13,9,007,3,north\n"
    )
    (tmp_path / "c.csv").write_text(
        "ref_dt,crn,visits\n2025-01-13,08,3\n2025-01-13,01,4\n"
    )
    match_settings = MatchSettings({"habits": ["visits"]}, export_header=False)
    fresh.study.settings = replace(fresh.study.settings, matching=match_settings)

    pairs_df = fresh.match(str(tmp_path / "t.csv"), str(tmp_path / "c.csv"))

    assert_rows_equal(pairs_df, [(MONDAY, "007", "9", "north", "08", 0)])
    exported_files = Path(fresh.dataset.path(fresh.table("match") + "_csv")).glob(
        "*.csv"
    )
    assert "".join(file.read_text() for file in exported_files) == "007,9,08,0.0\n"
