"""Tests that multi-part runs scan shared inputs once and match the results of standalone runs."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from basketlift.config import load_settings
from basketlift.plans import study as steps
from basketlift.plans.banners import build_shared_cohorts
from basketlift.plans.named_tables import named_tables_run
from basketlift.plans.study import SearchAdStudy
from basketlift.plans.weekly import create_search_ad_job
from basketlift.reports.diagnostics import profile, stored_run_diagnostics
from basketlift.reports.match_quality import get_population_values
from basketlift.sources.scratch import materialize_table
from basketlift.sources.tables import Sources
from basketlift.stages import spend
from basketlift.weeks import Weeks
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    day,
    make_dataframe,
    make_small_retailer_tables,
    run_reference_sql,
    write_sources,
)


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on functions in the study module and returns a getter for their call counts."""

    def spy_on(*names: str):
        spies = {name: Mock(wraps=getattr(steps, name)) for name in names}
        for name, spy in spies.items():
            monkeypatch.setattr(steps, name, spy)
        return lambda: [spy.call_count for spy in spies.values()]

    return spy_on


def test_named_tables_run_counts_and_aggregates_sales_once(
    spark, awkward_dir, dataset, calls
):
    get_call_counts = calls("sales_arrivals", "with_earlier_spend", "spend_by_week")

    result = named_tables_run(spark, awkward_dir, dataset=dataset.root)

    assert_results_equal(result, run_reference_sql(awkward_dir, "named_tables_run"))
    assert get_call_counts() == [1, 1, 1]
    for role, week in (("history", day(-7)), ("publish", day(14))):
        standalone_job = create_search_ad_job(
            spark, awkward_dir, Weeks.of([week]), dataset.root
        )
        load_counts = standalone_job.study.inputs.by_load_date(week, layer=2)
        build = standalone_job.builds(role).finished[week]
        assert (build.input_rows, build.built_through) == (
            load_counts.total(),
            max(load_counts),
        )


def test_continued_job_reuses_cached_results_only_for_covered_weeks(
    spark, tmp_path, dataset
):
    sources = write_sources(tmp_path / "sources", make_small_retailer_tables())
    job = create_search_ad_job(spark, sources, Weeks.of([day(-14)]), dataset.root)
    job.study.together("inputs", "pair_spend")

    covered_study, extended_study = (
        job.continued_for(Weeks.between(day(-14), day(end_offset))).study
        for end_offset in (-14, -7)
    )

    assert covered_study.inputs is job.study.inputs
    assert_rows_equal(
        covered_study.pair_spend.select("crn", "total_spend"),
        [("ann", 30), ("bob", 20)],
    )
    assert not extended_study.holds("inputs") and not extended_study.holds("pair_spend")


def test_merging_cards_preserves_extra_grouping_columns(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(spend, "FEW_CARDS", 1)
    sources = Sources.open(spark, awkward_dir)
    tables = sources["article_sales"], sources["card_detail"]

    combined = spend.aggregate_daily_spend_bounded(
        *tables, [1005, 1060], shop=F.col("division_nbr")
    )

    for division in (1005, 1060):
        expected = spend.aggregate_daily_spend_bounded(*tables, [division])
        assert_results_equal(
            combined.filter(combined.shop == division).drop("shop"), expected
        )


@pytest.mark.parametrize(
    "change",
    [
        {"divisions": [1030, 1060]},
        {"attribution_hours": 24},
        {"uniform_features": True},
        {"matching": load_settings(matching="wide").matching},
    ],
)
def test_banners_with_overlapping_divisions_or_different_rules_do_not_share_cohorts(
    spark, change
):
    banner_settings = load_settings(), replace(
        load_settings(banner="variety"), **change
    )
    studies = [
        SearchAdStudy.open(spark, "/nowhere", settings=settings)
        for settings in banner_settings
    ]

    build_shared_cohorts(studies)

    assert not any(study.holds("cohorts") for study in studies)


def test_profile_scans_cohorts_and_pairs_once():
    members = [
        (day(0), True, 1.0, None),
        (day(0), True, 1.0, None),
        (day(7), False, 2.0, 3.0),
    ]
    cohorts = make_dataframe(
        members, "ref_dt date, is_target boolean, spend_8wk double, spend_26wk double"
    )
    pairs = make_dataframe([(day(0), 0.5)], "ref_dt date, dist_0 double")

    result = profile(get_population_values(*map(materialize_table, (cohorts, pairs))))

    assert sorted(row.row_count for row in result.collect()) == [1, 1, 1, 2]
    assert (
        result._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .toString()
        .count("FileScan")
        == 2
    )
