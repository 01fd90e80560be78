"""A report for one week has that week's rows of the whole report, or refuses the week."""

from __future__ import annotations

import copy
import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pytest

import basketlift
from basketlift.cli import main
from basketlift.config import load_settings
from basketlift.plans.scope import Scope
from basketlift.plans.study import SearchAdStudy
from basketlift.statements import list_statement_names
from basketlift.weeks import Weeks
from tests.support import assert_results_equal, day, run_reference_sql

WEEK = Weeks.of([day(-7)])
REPORTS = [
    function
    for found in pkgutil.walk_packages(basketlift.__path__, "basketlift.")
    for _, function in inspect.getmembers(
        importlib.import_module(found.name), inspect.isfunction
    )
    if function.__module__ == found.name
    and {"spark", "scope"} <= set(inspect.signature(function).parameters)
]
WEEKLY_REPORTS = [report for report in REPORTS if report.with_week]


@pytest.fixture(scope="module")
def results(spark, awkward_dir, open_shared):
    """Per weekly report, the pending pair of its rows for the week alone and among all weeks."""
    of_week = SearchAdStudy.open(spark, awkward_dir, WEEK)
    of_week.together("history")

    def open_or_copy(spark, data_dir, weeks, settings):
        is_shared = (weeks, settings) == (WEEK, load_settings())
        return (
            copy.copy(of_week)
            if is_shared
            else open_shared(spark, data_dir, weeks, settings)
        )

    def run(report):
        if report.__name__ in list_statement_names():
            whole = spark.createDataFrame(
                run_reference_sql(awkward_dir, report.__name__)
            )
        else:
            whole = report(spark, awkward_dir)
        among_all = report.with_week(whole).filter(WEEK.selects()).select(whole.columns)
        return (
            report(spark, awkward_dir, scope=Scope(WEEK)).toArrow(),
            among_all.toArrow(),
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as threads:
        patch.setattr(SearchAdStudy, "open", open_or_copy)
        open_shared(spark, awkward_dir)
        return {report: threads.submit(run, report) for report in WEEKLY_REPORTS}


@pytest.mark.parametrize("report", WEEKLY_REPORTS)
def test_a_week_alone_equals_that_week_of_the_whole_report(results, report):
    alone, among_all = results[report].result()

    assert among_all.num_rows > 0
    assert_results_equal(alone, among_all)


@pytest.mark.parametrize(
    "report", [report for report in REPORTS if report not in WEEKLY_REPORTS]
)
def test_a_report_on_the_whole_period_refuses_a_week(spark, report):
    with pytest.raises(ValueError, match="takes no week"):
        report(spark, "/nowhere", scope=Scope(WEEK))


def test_storing_one_week_of_a_report_keeps_the_others(awkward_dir, dataset):
    options = [
        "--sources",
        awkward_dir,
        "--dataset",
        dataset.root,
        "--environment",
        "dev",
    ]

    for offset in (0, -7, 0):
        week = ["--week", str(day(offset)), str(day(offset + 6))]
        main(["report", "plans.blocks.week_channel_spend", *options, *week])

    expected = run_reference_sql(awkward_dir, "week_channel_spend").filter(
        pc.field("ref_dt").isin([day(-7), day(0)])
    )
    assert_results_equal(dataset.read("week_channel_spend"), expected)
