"""Tests for band, span, substring and salted joins and connected components against brute-force results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketlift.functions.timeline import DAY, HOUR, SECOND
from basketlift.operators import salting
from basketlift.operators.bands import Band, with_coverage_flags
from basketlift.operators.components import connected_components
from basketlift.operators.containment import join_on_containment
from basketlift.operators.salting import (
    broadcast_if_small,
    salt_join_sides,
    fan_out_join,
)
from basketlift.operators.spans import (
    MAX_DIRECT_JOIN_SPANS,
    join_points_to_spans,
    assign_merged_periods,
)
from basketlift.sources.scratch import materialize
from tests.support import assert_rows_equal, make_dataframe, collect_rows


@pytest.mark.parametrize(
    "band", [Band.hours(1), Band.hours(192), Band.hours(336).reverse]
)
def test_coverage_flags_match_brute_force(band):
    rng = random.Random(1)
    events = [
        (rng.randrange(25), rng.randint(-30, 30) * DAY + rng.randint(-1, 1))
        for _ in range(40)
    ]
    offsets = [
        boundary + delta
        for boundary in (0, band.opens, band.closes)
        for delta in (-HOUR, -1, 0, 1)
    ]
    probes = [(key, ts + offset) for key, ts in events for offset in offsets] + [
        (99, 0)
    ]
    schema = "key int, at bigint"

    result = with_coverage_flags(
        make_dataframe(probes, schema),
        make_dataframe(events, schema),
        ["key"],
        band,
        hit=F.lit(True),
    )

    def is_covered(key, ts):
        return any(
            event_key == key and band.opens <= ts - event_ts < band.closes
            for event_key, event_ts in events
        )

    assert_rows_equal(result, [(*probe, is_covered(*probe)) for probe in probes])


def test_coverage_flags_scale_linearly_on_hot_key(spark):
    """A naive pairwise join of these rows would take 9 * 10^10 comparisons."""
    events_df = spark.range(300_000).selectExpr("'hot' AS key", f"id * {SECOND} AS at")

    result = with_coverage_flags(
        events_df, events_df, ["key"], Band.hours(192), hit=F.lit(True)
    )

    assert result.where("hit").count() == 299_999


@pytest.mark.parametrize(
    "hot_spans", [MAX_DIRECT_JOIN_SPANS // 2, MAX_DIRECT_JOIN_SPANS * 3]
)
def test_span_join_matches_brute_force(hot_spans):
    rng = random.Random(2)
    spans = [
        (
            key,
            rng.randrange(40),
            start,
            start + rng.choice([-1, 0, 1, 3, 4, 15, 16, 200, 2**58]),
        )
        for key in ["hot"] * hot_spans + ["cold"] * 4
        for start in [rng.randint(-150, 150)]
    ]
    points = [
        (key, ts) for key in ("hot", "cold", "absent") for ts in range(-160, 400, 3)
    ]

    result = join_points_to_spans(
        make_dataframe([*points, ("hot", None), (None, 0)], "key string, at bigint"),
        make_dataframe(
            [*spans, ("hot", 0, None, 5)],
            "key string, owner int, opens bigint, closes bigint",
        ),
        ["key"],
    )

    expected = {
        (k, ts, owner)
        for k, ts in points
        for key, owner, start, end in spans
        if k == key and start <= ts <= end
    }
    assert set(collect_rows(result)) == expected


def test_span_join_scales_linearly_on_hot_key(spark):
    """A naive pairwise join of these rows would take 4 * 10^10 comparisons."""
    ids_df = spark.range(200_000).withColumn("key", F.lit("hot"))
    spans_df = ids_df.selectExpr(
        "key", "id AS owner", "id * 100 AS opens", "id * 100 + 100 AS closes"
    )

    assert (
        join_points_to_spans(
            ids_df.selectExpr("key", "id * 100 AS at"), spans_df, ["key"]
        ).count()
        == 399_999
    )


def test_merges_only_overlapping_and_adjacent_spans():
    period_by_span = {
        (1, 9): (1, 12),
        (2, 3): (1, 12),
        (10, 12): (1, 12),
        (14, 14): (14, 20),
        (14, 20): (14, 20),
    }
    spans_df = make_dataframe(
        [("a", *span) for span in period_by_span], "key string, opens int, closes int"
    )

    assert_rows_equal(
        assign_merged_periods(spans_df, ["key"], 1),
        [("a", *s, *p) for s, p in period_by_span.items()],
    )


def test_containment_join_matches_literal_substrings_at_any_length_and_position():
    rng = random.Random(3)

    def make_random_strings(count, max_length):
        return [
            "".join(rng.choices("aa.(😀", k=rng.randint(0, max_length)))
            for _ in range(count)
        ]

    texts = [(rng.choice("xy"), text) for text in make_random_strings(60, 14)] + [
        ("x", "b" * 3000 + "end")
    ]
    patterns = [(rng.choice("xy"), p) for p in make_random_strings(150, 6)] + [
        ("x", "b" * 2000 + "end"),
        ("x", "nd"),
    ]

    result = join_on_containment(
        make_dataframe([*texts, ("x", None)], "tree string, text string"),
        make_dataframe([*patterns, ("x", None)], "tree string, pattern string"),
        "tree",
    )

    assert_rows_equal(
        result,
        {
            (k, t, p)
            for k, t in texts
            for key, p in patterns
            if k == key and p and p in t
        },
    )


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(how):
    left_df = make_dataframe(
        [("hot", n % 2) for n in range(40)] + [("lone", 1), (None, 2)],
        "key string, a int",
    )
    right_df = make_dataframe(
        [("hot", n) for n in range(9)] + [("spare", 1), (None, 2)], "key string, b int"
    )

    result = fan_out_join(left_df, right_df, ["key"], how, piece_rows=1)

    assert_rows_equal(result, collect_rows(left_df.join(right_df, "key", how)))


def test_salting_spreads_identical_rows_across_buckets(spark):
    duplicates_df = spark.range(5000).selectExpr("'hot' AS key")

    salted_df, replicated_df = salt_join_sides(
        duplicates_df, duplicates_df.limit(1), ["key"], "piece", 500
    )

    assert (
        max(count for _, count in collect_rows(salted_df.groupBy("piece").count()))
        < 750
    )
    assert replicated_df.count() == 10


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcast_depends_on_byte_size_not_row_count(spark, length, is_broadcast):
    df = broadcast_if_small(
        spark.range(3).selectExpr(f"repeat('x', {length})"), most_bytes=1000
    )

    assert (
        "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast


def test_connected_components_of_chain_star_and_cycle_across_partitions():
    rng = random.Random(4)
    chain = [f"c{n}" for n in rng.sample(range(300), 300)]
    spokes = [f"s{n}" for n in range(150)]
    edges = [*zip(chain, chain[1:]), *[("hub", spoke) for spoke in spokes]]
    edges += [("", "é"), ("é", "😀"), ("😀", ""), ("é", ""), ("self", "self")]
    rng.shuffle(edges)

    roots_df = connected_components(
        make_dataframe(edges, "a string, b string").repartition(16)
    )

    components = {
        frozenset(nodes)
        for _, nodes in collect_rows(
            roots_df.groupBy("root").agg(F.collect_list("node"))
        )
    }
    assert components == set(
        map(frozenset, [chain, ["hub", *spokes], ["", "é", "😀"], ["self"]])
    )


@pytest.mark.parametrize(("copies", "is_broadcast"), [(2, True), (500, False)])
def test_fan_out_join_checks_exploded_size_before_broadcasting(
    spark, monkeypatch, copies, is_broadcast
):
    monkeypatch.setattr(salting, "BROADCAST_BYTES", 1000)
    exploded_df = spark.range(3).selectExpr(
        "id", f"explode(sequence(0, {copies - 1})) AS copy"
    )

    joined_df = fan_out_join(spark.range(3), exploded_df, ["id"], "inner")

    assert_rows_equal(
        joined_df, [(key, copy) for key in range(3) for copy in range(copies)]
    )
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


@pytest.mark.parametrize(("task_rows", "tasks"), [(1000, 21), (15_000, 2)])
def test_fan_out_join_partition_count_scales_with_output_size(spark, task_rows, tasks):
    left_df, right_df = (
        spark.range(2000).selectExpr("id % 200 AS key", f"id AS {name}")
        for name in "ab"
    )

    joined_df = fan_out_join(left_df, right_df, ["key"], "left", task_rows=task_rows)

    partition_sizes = (
        joined_df.select(F.spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    assert (
        len(partition_sizes) == tasks
        and sum(partition_sizes) == 20_000
        and max(partition_sizes) <= 2 * task_rows
    )


def test_salting_materializes_only_hot_key_rows(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(salting, "materialize", materialize_spy)
    skewed_df = spark.range(1000).selectExpr(
        "if(id < 100, 0, nullif(id, 999)) AS key", "id"
    )

    salted_df, _ = salt_join_sides(skewed_df, skewed_df.limit(1), ["key"], "piece", 20)

    assert_rows_equal(salted_df.drop("piece"), collect_rows(skewed_df))
    assert max(df.count() for df in materialized_dfs) == 100
