"""Freshness audit of a dataset's stored stages: which weeks are up to date and which need a rebuild."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.plans.builds import MISSING
from basketlift.plans.job import STAGES, LiftJob
from basketlift.plans.restatement import as_known_on
from basketlift.plans.weekly import create_search_ad_job
from basketlift.weeks import Weeks

_STAGE_STATUS_SCHEMA = "ref_dt date, stage string, status string, built_through date, late_rows bigint, changed array<string>"


def audit_stages(job: LiftJob) -> DataFrame:
    """Return the `status`, stored `row_count`, `built_through` and `late_rows` per stage and week of a job.

    A week is `missing` if it was never built, `stale_settings` if settings it depends on have changed,
    `stale_data` if clicks or sales in its input window arrived late or there are `changed_sources`, and
    `fresh` otherwise. Changes are detected only in the sources that the settings track. Nothing is
    recomputed or written.
    """
    # Safe to build on the driver: there is only one row per stage and week.
    statuses = job.dataset.spark.createDataFrame(
        job.audit(*STAGES), _STAGE_STATUS_SCHEMA
    )
    stage_dfs = [
        job.dataset.read(job.table(stage))
        .select("ref_dt", F.lit(stage))
        .filter(job.study.weeks.selects())
        for stage in STAGES
        if job.dataset.exists(job.table(stage))
    ]
    stored_rows = reduce(
        DataFrame.union, stage_dfs, statuses.select("ref_dt", "stage").limit(0)
    )
    row_count = F.when(F.col("status") != MISSING, F.coalesce("count", F.lit(0))).alias(
        "row_count"
    )
    audit_df = statuses.join(
        stored_rows.groupBy("ref_dt", "stage").count(), ["ref_dt", "stage"], "left"
    )
    changed_sources = F.array_join("changed", ",").alias("changed_sources")
    return audit_df.select(
        "ref_dt",
        "stage",
        "status",
        row_count,
        "built_through",
        "late_rows",
        changed_sources,
    )


def stage_freshness_audit(
    spark: SparkSession,
    data_dir: str,
    backfill_weeks: Weeks = Weeks.between(date(2024, 12, 2), date(2025, 1, 20)),
    audit_weeks: Weeks = Weeks.between(date(2024, 12, 2), date(2025, 2, 3)),
    as_of_date: date = date(2025, 1, 21),
    weighted_week: date = date(2024, 12, 9),
    dataset: str | None = None,
) -> DataFrame:
    """Backfill weeks as of a date, rerun one with weighted matching, then audit against the latest data."""
    job = create_search_ad_job(spark, data_dir, audit_weeks, dataset)
    as_of_study = as_known_on(job.study, as_of_date)
    settings = job.study.settings
    LiftJob(replace(as_of_study, weeks=backfill_weeks), job.dataset).run()
    weighted_settings = replace(
        settings, matching=settings.matching_profiles["weighted"]
    )
    weighted_study = replace(
        as_of_study, weeks=Weeks.of([weighted_week]), settings=weighted_settings
    )
    LiftJob(weighted_study, job.dataset).run(skip=["attribution", "target", "control"])
    return audit_stages(job).drop("changed_sources")
