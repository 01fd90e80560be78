"""Entry points for the weekly search-ad measurement: full, single-stage, resumed and backfill runs.

`dataset` is the output directory for the tables. It defaults to a new directory under the cluster's
shared checkpoint directory, which is suitable for trial runs.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.config import Settings, load_settings
from basketlift.plans.job import STAGES, LiftJob
from basketlift.plans.loads import publish_through_csv
from basketlift.plans.study import SearchAdStudy
from basketlift.sources.dataset import Dataset
from basketlift.sources.schemas import SUMMARY_SCHEMA
from basketlift.sources.scratch import materialize
from basketlift.stages.lift import summarise_report
from basketlift.weeks import ALL_WEEKS, Weeks


def create_search_ad_job(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    dataset: str | None = None,
    settings: Settings | None = None,
) -> LiftJob:
    """Create the search-ad lift job for the tables in `data_dir` without running it."""
    return LiftJob(
        SearchAdStudy.open(spark, data_dir, weeks, settings), Dataset.at(spark, dataset)
    )


def weekly_incrementality_run(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-13",
    end: str = "2025-01-19",
    dataset: str | None = None,
    environment: str = "dev",
) -> DataFrame:
    """Run all seven stages for one week, from raw clicks and sales, and return the results table."""
    week = Weeks.parse(start, end)
    settings = load_settings(environment)
    return create_search_ad_job(spark, data_dir, week, dataset, settings).run()[
        "publish"
    ]


def attribute_responders(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    dataset: str | None = None,
) -> DataFrame:
    """Stage 1: write each week's direct, indirect and generic responders, and the click detail."""
    return create_search_ad_job(spark, data_dir, weeks, dataset).store_treated()


def target_cohort(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    dataset: str | None = None,
) -> DataFrame:
    """Stage 2: write the responders with their segment and pre-period weekly spend."""
    return create_search_ad_job(spark, data_dir, weeks, dataset).store_targets()


def control_cohort(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    dataset: str | None = None,
) -> DataFrame:
    """Stage 3: write the held-out buyers unaffected by ads or campaigns, with the same features as targets."""
    return create_search_ad_job(spark, data_dir, weeks, dataset).store_controls()


def match_controls(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    dataset: str | None = None,
) -> DataFrame:
    """Stage 4: match each treated customer to the nearest control in the same week and write the pairs."""
    return create_search_ad_job(spark, data_dir, weeks, dataset).store_pairs()


def wide_feature_match(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    dataset: str | None = None,
) -> DataFrame:
    """Run stage 4 with the 22-feature `wide` profile: activity and spend by channel over five windows.

    Matching is approximate: nearly all targets get their nearest control, and no match distance
    exceeds the nearest-neighbour distance by more than 0.1.
    """
    return create_search_ad_job(
        spark, data_dir, weeks, dataset, load_settings(matching="wide")
    ).store_pairs()


def paired_spend_history(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    dataset: str | None = None,
) -> DataFrame:
    """Stage 5: write the target and control spend for each pair, and return the history table."""
    return create_search_ad_job(spark, data_dir, weeks, dataset).store_history()


def weekly_lift_report(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    dataset: str | None = None,
) -> DataFrame:
    """Stage 6: write weekly sales and lift by class and channel, net of other campaigns."""
    return create_search_ad_job(spark, data_dir, weeks, dataset).store_report()


def publish_weekly_results(
    spark: SparkSession,
    data_dir: str,
    republish: date = date(2025, 1, 6),
    withdraw: date = date(2025, 1, 27),
) -> DataFrame:
    """Stage 7: backfill a new results table, then republish one week and delete another."""
    job = create_search_ad_job(spark, data_dir)
    republish_weeks = Weeks.of([republish])
    withdraw_weeks = Weeks.of([withdraw])
    report = materialize(job.study.report)
    job.publish(report)
    job.publish(report, republish_weeks)
    return job.publish(report.limit(0), withdraw_weeks)


def resume_weekly_run(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-20",
    end: str = "2025-01-26",
    pause_after: str = "control",
    dataset: str | None = None,
) -> DataFrame:
    """Run a week through `pause_after`, resume from stored tables, and summarise the resumed run by stage."""
    week = Weeks.parse(start, end)
    stages = list(STAGES)
    resume_at = stages.index(pause_after) + 1
    initial_job = create_search_ad_job(spark, data_dir, week, dataset)
    initial_job.run(skip=stages[resume_at:])

    resumed_job = create_search_ad_job(spark, data_dir, week, initial_job.dataset.root)
    executed_stages = resumed_job.run(skip=stages[:resume_at])
    stage_summaries = [
        resumed_job.stored(stage).agg(
            F.lit(position).alias("position"),
            F.lit(stage).alias("stage"),
            F.lit("ran" if stage in executed_stages else "skipped").alias("action"),
            F.count("*").alias("row_count"),
        )
        for position, stage in enumerate(stages, start=1)
    ]
    return reduce(DataFrame.union, stage_summaries)


def lift_summary_load(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    dataset: str | None = None,
) -> DataFrame:
    """Export the weekly report summary as CSV, load it, and return the summary table."""
    job = create_search_ad_job(spark, data_dir, weeks, dataset)
    summary = summarise_report(job.study.report)
    return publish_through_csv(
        job.dataset, job.table("summary"), summary, SUMMARY_SCHEMA, weeks.mondays
    )


def second_banner_lift(
    spark: SparkSession,
    data_dir: str,
    weeks: Weeks = ALL_WEEKS,
    dataset: str | None = None,
    banner: str = "variety",
) -> DataFrame:
    """Measure and publish lift for another banner, which differs only in settings, and return the summary."""
    job = create_search_ad_job(
        spark, data_dir, weeks, dataset, load_settings(banner=banner)
    )
    return summarise_report(
        job.store(["target", "control", "match", "report", "publish"])["publish"]
    )
