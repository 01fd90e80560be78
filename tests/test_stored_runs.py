"""Tests for jobs downstream of a completed run: reports, diagnostics, scoring and the digital results."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest

from basketlift.cli import main
from basketlift.models import expected_spend, propensity
from basketlift.models.scoring import SCORES_TABLE, score_later_weeks
from basketlift.plans.weekly import create_search_ad_job
from basketlift.sources.dataset import Dataset, MissingTableError
from tests.support import MONDAY, assert_results_equal, run_reference_sql

THIS_WEEK_ARGS = ["--week", "2025-01-13", "2025-01-19"]
THIS_WEEK_FILTER = pc.field("ref_dt") == MONDAY
MISSING_SOURCE_DIR = "/nowhere"


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory) -> Dataset:
    job = create_search_ad_job(
        spark, awkward_dir, dataset=str(tmp_path_factory.mktemp("backfill"))
    )
    job.run()
    return job.dataset


def run(
    command: str, dataset: Dataset, *args: str, sources: str | None = MISSING_SOURCE_DIR
) -> None:
    path_args = [
        "--dataset",
        dataset.root,
        *(["--sources", sources] if sources else []),
    ]
    main([command, *path_args, "--environment", "dev", *args])


def list_data_files(dataset: Dataset, table_name: str) -> set[Path]:
    return set(Path(dataset.path(table_name)).rglob("*.parquet"))


@pytest.mark.parametrize(
    "report", ["breakdowns.lift_trend", "match_quality.match_balance"]
)
def test_reports_on_completed_run_do_not_read_sources(
    finished, dataset, awkward_dir, report
):
    run("report", dataset, f"reports.{report}", "--stored-in", finished.root)

    name = report.split(".")[1]
    assert_results_equal(dataset.read(name), run_reference_sql(awkward_dir, name))


def test_single_week_diagnostics_include_drift_from_previous_week(
    finished, awkward_dir
):
    pair_files = list_data_files(finished, "supermarket_search_pairs")

    run("diagnose", finished, *THIS_WEEK_ARGS, sources=None)

    for name in ("feature_profile", "feature_histograms", "match_balance"):
        stored = finished.read(f"supermarket_search_{name}")
        assert_results_equal(
            stored, run_reference_sql(awkward_dir, name).filter(THIS_WEEK_FILTER)
        )
    assert list_data_files(finished, "supermarket_search_pairs") == pair_files
    with pytest.raises(MissingTableError, match="variety_search_target"):
        run("diagnose", finished, "--all-weeks", "--banner", "variety", sources=None)


@pytest.mark.usefixtures("shared_stages")
def test_single_week_and_batch_scores_match_for_models_trained_on_earlier_weeks(
    spark, finished, dataset, awkward_dir
):
    stored_args = ["--stored-in", finished.root]
    with pytest.raises(MissingTableError, match=propensity.PROPENSITY_MODEL):
        run("score", dataset, *THIS_WEEK_ARGS, *stored_args)
    assert not Path(dataset.root).exists()

    run("train", dataset, "--before", str(MONDAY), *stored_args, sources=awkward_dir)
    model_files = list_data_files(dataset, expected_spend.BASELINE_MODEL)
    run("score", dataset, *THIS_WEEK_ARGS, *stored_args)

    batch_scores = (
        score_later_weeks(spark, awkward_dir)
        .toPandas()
        .set_index(["ref_dt", "crn"])
        .sort_index()
    )
    week_scores = dataset.read(SCORES_TABLE).toPandas().set_index("crn").sort_index()
    score_columns = ["propensity", "expected_spend"]
    np.testing.assert_allclose(
        week_scores[score_columns], batch_scores.loc[MONDAY][score_columns], atol=1e-5
    )
    assert list_data_files(dataset, expected_spend.BASELINE_MODEL) == model_files
    assert len(batch_scores) == len(
        run_reference_sql(awkward_dir, "match_features").filter(
            pc.field("ref_dt") >= MONDAY
        )
    )

    controls, spend = (
        run_reference_sql(awkward_dir, name).to_pandas()
        for name in ("control_cohort", "week_channel_spend")
    )
    controls = controls.merge(spend, how="left").fillna(0)
    features = ["spend_8wk", "spend_26wk"]
    train_df = controls[controls.ref_dt < MONDAY]
    covariance = np.cov(train_df[[*features, "total_spend"]].T, bias=True)
    coefficients = np.linalg.solve(
        covariance[:2, :2] + expected_spend.L2_PENALTY * np.eye(2), covariance[:2, 2]
    )
    scored_df = controls.join(batch_scores, on=["ref_dt", "crn"], how="inner")
    predicted = (
        train_df.total_spend.mean()
        + (scored_df[features] - train_df[features].mean()) @ coefficients
    )
    np.testing.assert_allclose(scored_df.expected_spend, predicted)


def test_digital_job_writes_nothing_when_skipped_output_is_missing(
    dataset, awkward_dir
):
    with pytest.raises(MissingTableError, match="digital_weekly_report"):
        run(
            "digital", dataset, "--all-weeks", "--skip", "shoppers", sources=awkward_dir
        )

    assert not Path(dataset.root).exists()
