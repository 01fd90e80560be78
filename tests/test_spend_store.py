"""Tests for the daily spend store: late-arriving sales, failed and repeated updates, and derived cohorts."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from basketlift.cli import main
from basketlift.config import load_settings
from basketlift.plans.builds import StaleStageError
from basketlift.plans.spend_store import SpendStore
from basketlift.plans.weekly import create_search_ad_job
from basketlift.sources.dataset import Dataset, MissingTableError
from basketlift.sources.tables import Sources
from basketlift.weeks import Weeks
from tests.support import (
    MONDAY,
    assert_rows_equal,
    assert_results_equal,
    day,
    get_file_mtimes,
    make_timestamp,
    make_sale,
    run_reference_sql,
    write_sources,
)

WEEK = Weeks.of([MONDAY])
STORED_SPEND_SETTINGS = replace(load_settings(), stored_spend=True)


@pytest.fixture
def sources(spark, tmp_path) -> Sources:
    on_time_sales = [
        make_sale("a", make_timestamp(days=-183), "26"),
        make_sale("b", make_timestamp(days=-30), "8"),
        make_sale("a", make_timestamp(days=-2)),
    ]
    late_sales = [
        make_sale("a", make_timestamp(days=-30), "8"),
        make_sale("b", make_timestamp(days=-58), "52", void="Y"),
    ]
    sales = on_time_sales + [
        (*sale[:-1], day(offset)) for sale, offset in zip(late_sales, (1, 5))
    ]
    tables = {
        "article_sales": sales,
        "card_detail": [("a", "7", 1), ("b", "7", 0), ("b", "7", 1)],
    }
    return Sources.open(spark, write_sources(tmp_path / "sources", tables))


@pytest.mark.parametrize("database", [None, "spend_test"])
def test_updates_are_atomic_and_idempotent(sources, dataset, monkeypatch, database):
    store = SpendStore(
        dataset.named(database, 2) if database else dataset, load_settings()
    )
    assert store.update(sources, MONDAY) == day(-1)
    initial_mtimes = get_file_mtimes(dataset.path(store.table) + "/load_nbr=0")
    original_set_note = Dataset.set_note

    def fail_before_commit(self, name, kind, text):
        if kind == "progress":
            raise RuntimeError("crash made up for the test")
        original_set_note(self, name, kind, text)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Dataset, "set_note", fail_before_commit)
        store.update(sources)
    assert_rows_equal(
        store.read().totals().select("day", "net"),
        [(day(-183), 26), (day(-30), 8), (day(-2), 10)],
    )

    assert [store.update(sources, day(n)) for n in (1, 1, -9)] == [day(1)] * 3
    assert_rows_equal(
        store.read().totals().select("day", "net"),
        [(day(-183), 26), (day(-30), 16), (day(-2), 10)],
    )
    assert store.update(sources) == day(5)
    assert_rows_equal(
        store.features(WEEK), [(MONDAY, "7", 26 / 8, 104 / 26, 26 / 8, 26 / 26)]
    )
    assert (
        initial_mtimes
        and get_file_mtimes(dataset.path(store.table) + "/load_nbr=0") == initial_mtimes
    )


def test_raises_on_missing_store_or_mismatched_divisions(spark, sources, dataset):
    with pytest.raises(MissingTableError, match="supermarket_daily_spend"):
        create_search_ad_job(
            spark, sources.root, WEEK, dataset.root, STORED_SPEND_SETTINGS
        )

    assert SpendStore(dataset, STORED_SPEND_SETTINGS).update(sources, day(-999)) is None

    assert SpendStore(dataset, STORED_SPEND_SETTINGS).features(WEEK).isEmpty()
    with pytest.raises(StaleStageError, match="divisions"):
        SpendStore(dataset, replace(STORED_SPEND_SETTINGS, divisions=[1005])).update(
            sources
        )


def test_incremental_run_matches_full_run_without_historical_raw_sales(
    spark, awkward_dir, dataset, capsys
):
    common_args = [
        "--sources",
        awkward_dir,
        "--dataset",
        dataset.root,
        "--environment",
        "dev",
    ]
    for offset in (-20, -1):
        main(["spend", *common_args, "--through", str(day(offset))])
    job = create_search_ad_job(
        spark, awkward_dir, WEEK, dataset.root, STORED_SPEND_SETTINGS
    )
    job.study.daily_spend(183).explain("formatted")
    assert "GreaterThan(load_date,2025-01-12)" in capsys.readouterr().out
    new_sales = job.study.sources["article_sales"].filter(F.col("load_date") > day(-1))
    job.study.sources = job.study.sources.using(article_sales=new_sales)

    stored = job.store(["target", "control", "history"])

    for stage, name in zip(
        stored, ("target_cohort", "control_cohort", "paired_spend"), strict=True
    ):
        expected = run_reference_sql(awkward_dir, name).filter(
            pc.field("ref_dt") == MONDAY
        )
        assert_results_equal(stored[stage].drop("last_updated"), expected)
    raw_sales_job = create_search_ad_job(spark, awkward_dir, WEEK, dataset.root)
    assert {finding.status for finding in raw_sales_job.audit(*stored)} == {"fresh"}
