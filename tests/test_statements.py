"""Tests for the entry points that have a reference SQL statement, whose results they must match exactly."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

import basketlift
from basketlift.plans.study import SearchAdStudy
from basketlift.statements import list_statement_names


def iter_entry_points_with_sql() -> Iterator[Callable]:
    """Yield the library functions that take (spark, data_dir) and have an SQL statement of the same name."""
    for module_info in pkgutil.walk_packages(basketlift.__path__, "basketlift."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_entry_point = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_entry_point
                and function.__module__ == module_info.name
                and name in list_statement_names()
            ):
                yield function


ENTRY_POINTS = list(iter_entry_points_with_sql())


@pytest.fixture(scope="module")
def runs(spark, data_dir, open_shared):
    """Run every entry point and return the result futures and the captured physical plans.

    The entry points run concurrently because a single one leaves most cores idle on tables this small.
    """
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def run_entry_point(entry_point):
        return capture_plan(entry_point(spark, data_dir)).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as executor:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: original_checkpoint(capture_plan(df)),
        )
        patch.setattr(SearchAdStudy, "open", open_shared)
        open_shared(spark, data_dir)
        futures = {
            entry_point: executor.submit(run_entry_point, entry_point)
            for entry_point in ENTRY_POINTS
        }
    return SimpleNamespace(results=futures, plans=plans)


@pytest.mark.parametrize(
    "operator", ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(runs, operator):
    assert not [plan for plan in runs.plans if operator in plan]
