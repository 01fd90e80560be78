"""Measure several banners with shared scans of sales, clicks and segments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.plans.study import SearchAdStudy
from basketlift.stages.cohorts import window_features

_GET_COHORT_CONFIG = attrgetter(
    "sources",
    "weeks",
    "settings.attribution_hours",
    "settings.group_matching",
    "settings.uniform_features",
)


def build_shared_cohorts(studies: Sequence[SearchAdStudy]) -> None:
    """Set `cohorts` on each banner's study from one combined study over all their divisions.

    Each sales line is labelled with its banner, which is a grouping key in every aggregation. Does nothing
    if banners share a division, differ in cohort config, or use stored spend or window features; each
    study then builds its own cohorts.
    """
    divisions = [division for study in studies for division in study.settings.divisions]
    if (
        len(studies) < 2
        or len(set(divisions)) < len(divisions)
        or not _can_share_cohorts(studies)
    ):
        return
    division = F.col("division_nbr")
    banner = F.coalesce(
        *[
            F.when(division.isin(*s.settings.divisions), i)
            for i, s in enumerate(studies)
        ]
    )
    settings = replace(studies[0].settings, divisions=divisions)
    combined_study = replace(studies[0], settings=settings, labels={"banner": banner})

    def split_by_banner(*steps: str) -> None:
        for name, df in zip(steps, combined_study.together(*steps)):
            for index, study in enumerate(studies):
                setattr(study, name, df.filter(F.col("banner") == index).drop("banner"))

    split_by_banner("treated", "scored_held_out")
    members = [
        study.members.withColumn("banner", F.lit(index))
        for index, study in enumerate(studies)
    ]
    combined_study.members = reduce(DataFrame.union, members)
    split_by_banner("cohorts")


def _can_share_cohorts(studies: Sequence[SearchAdStudy]) -> bool:
    return all(
        _GET_COHORT_CONFIG(study) == _GET_COHORT_CONFIG(studies[0])
        and not study.stored_spend
        and not window_features(study.settings.matching.features)
        for study in studies
    )
