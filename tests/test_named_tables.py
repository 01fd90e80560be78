"""Test catalog-backed datasets: table registration, weekly partitions, bucketing and write metrics."""

from __future__ import annotations

import logging
import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from basketlift.cli import main
from basketlift.config import load_settings
from basketlift.plans.job import STAGES, LiftJob
from basketlift.plans.named_tables import query_responder_audit
from basketlift.plans.weekly import create_search_ad_job
from basketlift.sources.dataset import Dataset
from basketlift.weeks import Weeks
from tests.support import (
    assert_rows_equal,
    day,
    make_dataframe,
    make_small_retailer_tables,
    write_sources,
)

WEEKLY_SCHEMA = "ref_dt date, crn string, amount double"
ROWS = [(day(7 * week), f"c{n}", 1.0) for week in range(3) for n in range(4)]


@pytest.fixture
def database(spark, dataset):
    yield dataset.named("figures", buckets=3)
    spark.sql("DROP DATABASE IF EXISTS figures CASCADE")


@pytest.fixture(scope="module")
def finished_run(tmp_path_factory) -> tuple[str, str]:
    base_dir = tmp_path_factory.mktemp("named")
    sources = write_sources(base_dir, make_small_retailer_tables())
    dataset = str(base_dir / "dataset")
    options = ["--sources", sources, "--dataset", dataset, "--environment", "dev"]
    main(["spend", *options, "--database", "lift", "--through", "2099-01-01"])
    main(["measure", *options, "--week", "2024-12-30", "2025-01-05"])
    return sources, dataset


@pytest.fixture
def finished(spark, finished_run) -> LiftJob:
    (sources, dataset), settings = finished_run, replace(
        load_settings(), stored_spend=True
    )
    return create_search_ad_job(spark, sources, Weeks.of([day(-14)]), dataset, settings)


def get_bucket_joined_tables(df: DataFrame) -> set[str]:
    """Return the catalog tables whose bucketed scan feeds a join with no exchange in between."""
    tables = set()

    def visit(operator, feeds_join_directly: bool) -> None:
        if match := re.search(
            r"FileScan parquet spark_catalog\.\w+\.(\w+)", operator.simpleString(1)
        ):
            tables.update(
                [match[1]] if feeds_join_directly and operator.bucketedScan() else []
            )
        feeds_join_directly = "Join" in operator.nodeName() or (
            feeds_join_directly and "Exchange" not in operator.nodeName()
        )
        for n in range(operator.children().size()):
            visit(operator.children().apply(n), feeds_join_directly)

    visit(df._jdf.queryExecution().executedPlan().executedPlan(), False)
    return tables


def test_replace_weeks_overwrites_and_clears_catalog_partitions(spark, database):
    assert (
        database.replace_weeks(
            "results", make_dataframe(ROWS, WEEKLY_SCHEMA), bucket_by="crn"
        ).rows
        == 12
    )

    for _ in range(2):
        database.replace_weeks(
            "results",
            make_dataframe([(day(0), "new", 2.0)], WEEKLY_SCHEMA),
            [day(0)],
            bucket_by="crn",
        )
    database.replace_weeks(
        "results", make_dataframe([], WEEKLY_SCHEMA), [day(7)], bucket_by="crn"
    )

    assert_rows_equal(
        spark.sql("SELECT ref_dt, crn, amount FROM figures.results"),
        [(day(0), "new", 2), *ROWS[8:]],
    )


def test_failed_writes_preserve_data_and_new_columns_update_schema(spark, database):
    df = make_dataframe(ROWS, WEEKLY_SCHEMA)
    for name, write in (
        ("whole", database.replace),
        ("weekly", database.replace_weeks),
    ):
        write(name, df)
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(name, df.repartition(2).withColumn("amount", df.amount / 0))
        assert_rows_equal(database.read(name), ROWS)

        write(name, df.withColumn("twice", 2 * df.amount))

        assert_rows_equal(
            spark.sql(f"SELECT DISTINCT twice FROM figures.{name}"), [(2,)]
        )


def test_reopened_dataset_registers_tables_missing_from_catalog(spark, database):
    database.replace_weeks(
        "results", make_dataframe(ROWS, WEEKLY_SCHEMA), bucket_by="crn"
    )
    database.replace("whole", make_dataframe(ROWS, WEEKLY_SCHEMA))
    for name in ("results", "whole"):
        spark.sql(f"DROP TABLE figures.{name}")

    reopened = Dataset.at(spark, database.root)

    assert reopened == database
    for name in ("results", "whole"):
        assert_rows_equal(reopened.read(name), ROWS)
        assert spark.table(f"figures.{name}").count() == len(ROWS)


def test_rejects_conflicting_or_invalid_catalog_names(spark, database, tmp_path):
    database.replace("own", make_dataframe(ROWS, WEEKLY_SCHEMA))
    spark.sql("CREATE VIEW figures.theirs AS SELECT 1 AS one")

    with pytest.raises(FileExistsError):
        database.replace("theirs", make_dataframe([], WEEKLY_SCHEMA))
    with pytest.raises(FileExistsError):
        Dataset.at(spark, str(tmp_path / "elsewhere")).named("figures", 3)
    with pytest.raises(FileExistsError):
        database.named("renamed", 3)
    with pytest.raises(ValueError, match="not a valid database name"):
        Dataset.at(spark, None).named("a; b", 3)

    assert_rows_equal(spark.table("figures.theirs"), [(1,)])


def test_all_stage_and_working_tables_are_registered(spark, finished):
    table_names = {table.name for table in spark.catalog.listTables("lift")}

    assert table_names >= set(
        map(finished.table, [*STAGES, *finished.study.working_tables])
    )
    audit_row = (
        day(-14),
        "ann",
        "generic",
        "LOW",
        0,
        "bob",
        0,
        "LOW",
        0,
        30,
        20,
        True,
        10,
    )
    assert_rows_equal(query_responder_audit(finished), [audit_row])


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize(
    ("step", "stages"),
    [
        ("targets", ["attribution"]),
        ("history", ["attribution", "match"]),
        ("lift", ["history"]),
    ],
)
def test_stored_stages_are_joined_without_shuffle(finished, step, stages):
    finished.reuse(*stages)

    tables = get_bucket_joined_tables(getattr(finished.study, step))

    spend_tables = ["supermarket_daily_spend"] if step == "targets" else []
    assert tables == {*map(finished.table, stages), *spend_tables}


def test_row_counts_are_logged_without_count_action(
    spark, dataset, monkeypatch, caplog
):
    cohort_schema = (
        "ref_dt date, crn string, cvm string, spend_8wk double, spend_26wk double"
    )
    targets, controls = (
        make_dataframe([(day(0), crn, "XL", 1.0, 1.0) for crn in ids], cohort_schema)
        for ids in ("ab", "c")
    )
    monkeypatch.setattr(type(targets), "count", None)

    with caplog.at_level(logging.INFO, "basketlift"):
        create_search_ad_job(spark, "/nowhere", dataset=dataset.root).match(
            targets, controls
        )
        dataset.load_csv("copy", dataset.export_csv("copy", targets), cohort_schema)

    expected_messages = [
        "3 segment codes could not be encoded",
        "stored 2 pairs",
        "loaded 2 rows into copy",
    ]
    assert caplog.messages == expected_messages
