"""Test that semi-join reduction filters unmatched rows at the scan, even with broadcast joins disabled."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators import reduction
from basketlift.operators.reduction import (
    get_bloom_filter_settings,
    prefiltered_join,
    filter_by_keys,
)
from basketlift.plans.study import SearchAdStudy
from basketlift.sources.scratch import materialize, materialize_table
from basketlift.sources.tally import ObservedMetrics, sum_row_bytes
from tests.support import (
    MONDAY,
    assert_rows_equal,
    assert_results_equal,
    make_dataframe,
    make_timestamp,
    make_sale,
    write_sources,
)

# Skewed data: one hot card has a third of the sales lines, and one in fifty of the other cards has an ad click.
CARDS = ["hot" if n % 3 == 0 else f"c{n % 2000}" for n in range(12_000)]
CLICKERS = {f"c{n}" for n in range(0, 2000, 50)}


def iter_plan_operators(plan) -> Iterator:
    """Yield every operator in an executed plan, excluding subqueries."""
    yield plan
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        children = [plan.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [plan.plan()]
    else:
        children = [plan.children().apply(n) for n in range(plan.children().size())]
    for child in children:
        yield from iter_plan_operators(child)


@pytest.fixture
def shuffled_lines(monkeypatch) -> list[int]:
    """Record the row count of each sales-line shuffle that runs while materializing a reduced table."""
    counts = []

    def record_shuffles_and_materialize(df: DataFrame) -> DataFrame:
        df.collect()
        for operator in iter_plan_operators(df._jdf.queryExecution().executedPlan()):
            if (
                operator.nodeName() == "Exchange"
                and "start_txn_time" in operator.schema().toDDL()
            ):
                counts.append(operator.metrics().apply("shuffleRecordsWritten").value())
        return materialize_table(df)

    monkeypatch.setattr(reduction, "materialize_table", record_shuffles_and_materialize)
    return counts


def make_study(spark, base_dir, clickers: set[str]) -> SearchAdStudy:
    tables = {
        "article_sales": [
            make_sale(card, make_timestamp(seconds=n)) for n, card in enumerate(CARDS)
        ],
        "article_master": [("1-EA", 1005, "1", "Tea")],
        "card_detail": [(card, card, 1) for card in set(CARDS)],
        "identity_map": [
            (card, card, make_timestamp(days=-9), make_timestamp(days=9))
            for card in set(CARDS)
        ],
        "ad_click": [
            (card, make_timestamp(days=-1), "keyword", MONDAY) for card in clickers
        ],
    }
    return SearchAdStudy.open(spark, write_sources(base_dir, tables))


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize("clickers", [CLICKERS, {"hot", *CLICKERS}])
def test_non_clicker_lines_are_filtered_before_shuffle(
    spark, tmp_path, shuffled_lines, clickers
):
    study = make_study(spark, tmp_path, clickers)

    lines = study.clicker_lines

    expected_count = sum(card in clickers for card in CARDS)
    assert expected_count <= max(shuffled_lines) <= expected_count + 0.03 * len(CARDS)
    assert not [file for file in lines.inputFiles() if "article_sales" in file]
    assert_results_equal(
        lines, study.lines.filter(F.col("lylty_card_nbr").isin(clickers))
    )


@pytest.mark.parametrize("plan", ["broadcast", "filtered", "saturated"])
@pytest.mark.parametrize(
    "wanted", [[], [None], ["hot", "hot", "c1", "unknown", None, ""]]
)
def test_filter_by_keys_is_an_exact_semi_join(request, monkeypatch, plan, wanted):
    if plan != "broadcast":
        request.getfixturevalue("nothing_broadcast")
    if plan == "saturated":
        monkeypatch.setattr(reduction, "MOST_FILTER_BYTES", 1)
        wanted = [*wanted, *[f"absent{n}" for n in range(500)]]
    rows = [(card, n % 7) for n, card in enumerate([*CARDS[:300], None, ""])]
    df = materialize_table(make_dataframe(rows, "card string, _listed int"))

    result = filter_by_keys(
        df, make_dataframe([(card,) for card in wanted], "card string")
    )

    assert_rows_equal(
        result, [row for row in rows if row[0] is not None and row[0] in wanted]
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_prefiltered_join_shuffles_few_unmatched_rows(spark, shuffled_lines):
    lines = materialize_table(
        spark.range(10_000).selectExpr("id", "timestamp_seconds(id) AS start_txn_time")
    )
    notes = [(n, f"note {n}") for n in range(0, 10_000, 50)]
    notes_df = make_dataframe(
        [*notes, notes[0], (None, "no key"), (-1, "no line")], "id long, _listed string"
    )

    joined = prefiltered_join(
        lines, notes_df, ["id"], lambda df: df.filter("hour(start_txn_time) >= 0")
    )

    assert_rows_equal(joined.select("id", "_listed"), [*notes, notes[0]])
    assert len(notes) <= max(shuffled_lines) <= len(notes) + 300


@pytest.mark.usefixtures("nothing_broadcast")
def test_bloom_filter_size_is_capped_and_session_conf_is_restored(spark):
    original_conf = {
        name: spark.conf.get(name) for name in get_bloom_filter_settings(1)
    }

    filter_by_keys(spark.range(100), spark.range(10))

    assert {name: spark.conf.get(name) for name in original_conf} == original_conf
    bits = [
        value
        for name, value in get_bloom_filter_settings(10**12).items()
        if name.endswith("Bits")
    ]
    assert bits == [8 * reduction.MOST_FILTER_BYTES] * 2


def test_sum_row_bytes_includes_nested_and_null_values():
    schema = "`a b` string, list array<long>, nested array<struct<text: string>>"
    df = make_dataframe(
        [("é" * 50, [1] * 10, [("x" * 1000,)]), (None, None, None)], schema
    )
    metrics = ObservedMetrics(df, size=sum_row_bytes(df))

    materialize(metrics.rows)

    assert metrics["size"] == 2 * 4 * 8 + 100 + 80 + (16 + 1000)
