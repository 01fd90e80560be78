"""Alternative matching strategies to the weekly job's single nearest-neighbour control."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week
from basketlift.plans.study import Study
from basketlift.sources.scratch import materialize
from basketlift.stages.matching import (
    match_nearest,
    match_one_to_one,
    build_ranked_pool,
)


@scoped_by_week()
def weighted_match(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Match nearest controls using the configured weights for recent spend and long-term features."""
    return _match_with_profile(scope.study(spark, data_dir), "weighted")


@scoped_by_week()
def segment_blocked_match(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Match nearest controls by spend within the target's segment, or across segments if it has no controls."""
    return _match_with_profile(scope.study(spark, data_dir), "by_segment")


@scoped_by_week()
def nearest_three_controls(
    spark: SparkSession, data_dir: str, neighbours: int = 3, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Match each target to its k nearest controls, for a more stable comparison than a single pair."""
    return _match_with_profile(
        scope.study(spark, data_dir), "standard", neighbours=neighbours
    )


@scoped_by_week()
def approx_match_controls(
    spark: SparkSession, data_dir: str, slack: float = 0.1, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Match approximate nearest controls in one pass over a fixed grid; `dist_0` is the exact distance.

    Compared with the true nearest control, the relative distance error is at most `slack` for 95% of each
    week's targets, and the absolute error is at most `slack` for every target.
    """
    return _match_with_profile(scope.study(spark, data_dir), "standard", slack=slack)


@scoped_by_week()
def match_without_replacement(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Match one-to-one within each segment, closest pairs first, so that no control is reused."""
    matching_config = scope.settings.matching_profiles["by_segment"]
    pool = build_ranked_pool(scope.study(spark, data_dir).cohorts, matching_config)
    return match_one_to_one(materialize(pool), matching_config)


def _match_with_profile(study: Study, profile: str, **overrides: float) -> DataFrame:
    matching_config = replace(study.settings.matching_profiles[profile], **overrides)
    return match_nearest(
        materialize(build_ranked_pool(study.cohorts, matching_config)), matching_config
    )
