"""Diagnostics for a completed run, computed only from its stored cohorts and pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.config import load_settings
from basketlift.operators.running import running_by_value
from basketlift.plans.banners import build_shared_cohorts
from basketlift.plans.job import LiftJob
from basketlift.plans.weekly import create_search_ad_job
from basketlift.reports.match_quality import (
    POPULATION_KEY,
    compute_covariate_balance,
    build_population_histograms,
    get_population_values,
)
from basketlift.session import map_concurrently
from basketlift.sources.dataset import Dataset
from basketlift.stages.matching import combine_cohorts

PROFILED_STAGES = ("target", "control", "match")


def profile(feature_values: DataFrame) -> DataFrame:
    """Compute exact summary statistics and week-over-week `drift` for the output of `get_population_values`.

    Drift is the Kolmogorov-Smirnov statistic: the maximum difference between the two weeks' empirical CDFs.
    """
    current_and_previous = feature_values.dropna(subset="value").selectExpr(
        "stack(2, ref_dt, 1, date_add(ref_dt, 7), 0) AS (ref_dt, own)",
        "population",
        "feature",
        "value",
    )
    running_counts = running_by_value(
        current_and_previous,
        POPULATION_KEY,
        "value",
        n=F.col("own"),
        past=1 - F.col("own"),
    )
    is_median_sql = (
        "n > 0 AND 2 * n_before <= n_total AND n_total <= 2 * (n_before + n)"
    )
    cdf_diff_sql = (
        "(n_before + n) / n_total - try_divide(past_before + past, past_total)"
    )
    return (
        running_counts.filter("n_total > 0")
        .groupBy(*POPULATION_KEY)
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("min(value) FILTER (WHERE n > 0) AS min_value"),
            F.expr("sum(n * value) / sum(n) AS mean_value"),
            F.expr(f"avg(value) FILTER (WHERE {is_median_sql}) AS median_value"),
            F.expr("max(value) FILTER (WHERE n > 0) AS max_value"),
            F.expr(f"max(abs({cdf_diff_sql})) AS drift"),
        )
    )


def diagnose(job: LiftJob) -> dict[str, DataFrame]:
    """Write and return the feature profile, histograms and covariate balance for the job's weeks.

    Does not read source tables or modify stage outputs. Fails before writing if a stage output is missing.
    """
    targets, controls, pairs = map(job.stored, PROFILED_STAGES)
    weeks = job.study.weeks
    matching = job.study.settings.matching
    cohorts = combine_cohorts(targets, controls, matching)
    # Filter out other weeks at the scan, so both consumers of the profile's counts share the same subplan.
    date_filter = weeks.spans_date("ref_dt", 7)
    *recent_cohorts, recent_pairs = (
        job.dataset.read(job.table(stage)).filter(date_filter)
        for stage in PROFILED_STAGES
    )
    feature_values = get_population_values(
        combine_cohorts(*recent_cohorts, matching), recent_pairs
    )
    diagnostics = {
        "feature_profile": profile(feature_values).filter(weeks.selects()),
        "feature_histograms": build_population_histograms(cohorts, pairs),
        "match_balance": compute_covariate_balance(cohorts, pairs),
    }

    def write_diagnostic(table_key: str) -> DataFrame:
        table_name = job.table(table_key)
        job.dataset.replace_weeks(
            table_name,
            diagnostics[table_key],
            weeks.mondays or job.dataset.weeks(table_name),
        )
        return job.dataset.read(table_name).filter(weeks.selects())

    return dict(
        zip(
            diagnostics,
            map_concurrently(job.dataset.spark, write_diagnostic, diagnostics),
        )
    )


def stored_run_diagnostics(
    spark: SparkSession,
    data_dir: str,
    banners: Sequence[str] = ("supermarket", "variety"),
    dataset: str | None = None,
) -> DataFrame:
    """Write each banner's cohorts and pairs, then compute weekly feature profiles from those tables."""
    root = Dataset.at(spark, dataset).root
    jobs = {
        banner: create_search_ad_job(
            spark, data_dir, dataset=root, settings=load_settings(banner=banner)
        )
        for banner in banners
    }
    build_shared_cohorts([job.study for job in jobs.values()])

    def profile_banner(banner: str) -> DataFrame:
        job = jobs[banner]
        job.study.take_clicks_from(jobs[banners[0]].study)
        job.store(PROFILED_STAGES)
        return diagnose(job)["feature_profile"].select(
            F.lit(banner).alias("banner"), "*"
        )

    return reduce(DataFrame.union, map_concurrently(spark, profile_banner, banners))
