"""Test bucketed running totals, as-of joins and order statistics against brute-force results."""

from __future__ import annotations

import random
import re
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlift.functions.timeline import HOUR
from basketlift.operators.histogram import compute_histograms
from basketlift.operators.ranks import (
    compute_roc_auc,
    compute_medians,
    compute_percentile_ranks,
)
from basketlift.operators.running import running, state_at
from tests.support import assert_rows_equal, make_dataframe, collect_rows

VALUES = [
    None,
    -1e300,
    -2.5,
    -0.0,
    0.0,
    0.0,
    0.0,
    1e-300,
    1.0,
    1.001,
    1.002,
    7.0,
    1e300,
]


def test_running_totals_span_buckets_and_keep_null_keys():
    rng = random.Random(1)
    rows = [
        (key, n, rng.randint(-5, 9))
        for key in ("hot", None)
        for n in rng.sample(range(90), 40)
    ]

    result = running(
        make_dataframe(rows, "key string, n int, x int").withColumn("y", F.col("x")),
        ["key"],
        ["n"],
        F.floor(F.col("n") / 7),
        sums=["x"],
        maxima=["y"],
    )

    def expected_row(key, n):
        preceding = [x for k, m, x in rows if k == key and m < n]
        return (
            key,
            n,
            sum(preceding),
            sum(x for k, _, x in rows if k == key),
            max(preceding, default=None),
        )

    assert_rows_equal(
        result.select("key", "n", "x_before", "x_total", "y_before"),
        [expected_row(key, n) for key, n, _ in rows],
    )


def test_state_at_includes_changes_at_or_before_probe_time():
    rng = random.Random(2)

    def random_timestamp():
        return rng.randint(-4, 4) * HOUR + rng.randint(-1, 1)

    changes = [
        (rng.choice("aab"), random_timestamp(), rng.randint(1, 9), rng.randint(1, 99))
        for _ in range(60)
    ]
    probes = [(rng.choice("abc"), random_timestamp()) for _ in range(80)]

    result = state_at(
        make_dataframe(probes, "key string, at bigint"),
        make_dataframe(changes, "key string, at bigint, x int, y int"),
        ["key"],
        sums=["x"],
        maxima=["y"],
    )

    def expected_row(key, timestamp):
        applied = [
            change for change in changes if change[0] == key and change[1] <= timestamp
        ]
        return (
            key,
            timestamp,
            sum(c[2] for c in applied),
            max((c[3] for c in applied), default=None),
        )

    assert_rows_equal(result, [expected_row(*probe) for probe in probes])


def test_percentile_ranks_average_ties_and_rank_nulls_as_zero():
    rng = random.Random(3)
    rows = [("example", n, x, None) for n, x in enumerate([1.0, 1.0, 2.0, None, 5.0])]
    rows += [("odd", n, rng.choice(VALUES), rng.choice(VALUES)) for n in range(200)]
    df = make_dataframe(rows, "key string, n int, a double, b double")

    ranked = compute_percentile_ranks(df, ["key"], ["a", "b"]).orderBy("key", "n")
    result = ranked.selectExpr(
        "point[0] / scale[0] AS a", "point[1] / scale[1] AS b"
    ).toPandas()

    assert list(result.a[:5]) == [0.375, 0.375, 0.75, 0, 1]
    expected = df.toPandas().groupby("key")[["a", "b"]].rank(pct=True).fillna(0)
    pd.testing.assert_frame_equal(result, expected)


def test_medians_of_odd_and_even_sized_groups():
    rng = random.Random(4)
    groups = {
        size: [float(rng.randint(-3, 300) // 7) for _ in range(size)]
        for size in range(1, 12)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]

    result = compute_medians(
        make_dataframe([*rows, (0, None)], "key int, x double"), ["key"], "x"
    )

    assert_rows_equal(
        result, [(size, statistics.median(values)) for size, values in groups.items()]
    )


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class():
    rng = random.Random(5)
    rows = [("mixed", rng.randint(0, 9) / 10, rng.random() < 0.4) for _ in range(100)]
    concordances = [
        (a > b) + (a == b) / 2
        for _, a, label_a in rows
        if label_a
        for _, b, label_b in rows
        if not label_b
    ]

    df = make_dataframe(
        [*rows, ("one-sided", 0.5, True)], "key string, score double, hit boolean"
    )
    result = dict(collect_rows(compute_roc_auc(df, ["key"], "score", "hit")))

    assert result == {
        "mixed": pytest.approx(statistics.mean(concordances)),
        "one-sided": None,
    }


def test_histograms_handle_bin_edges_and_near_constant_values():
    rows = [("spread", x) for x in (0.0, 0.1, 0.3, 0.4)] + [
        ("flat", 2.0),
        ("flat", 2.0 + 1e-13),
    ]

    result = compute_histograms(
        make_dataframe(rows, "key string, x double"), ["key"], "x", 4
    )

    counts = {"spread": [1, 1, 0, 2], "flat": [0, 0, 2, 0]}
    assert_rows_equal(
        result.select("key", "bin", "count"),
        [(key, n + 1, count) for key in counts for n, count in enumerate(counts[key])],
    )


def test_rank_sort_merge_join_uses_raw_value_and_distinguishes_null_from_zero(
    nothing_broadcast,
):
    values = [None, 0.0, -0.0, 1.0, float("nan")]
    df = make_dataframe(
        [(None, n, value) for n, value in enumerate(values)],
        "key string, n int, a double",
    )

    ranked = compute_percentile_ranks(df, ["key"], ["a"]).selectExpr(
        "n", "point[0] / scale[0]"
    )

    assert_rows_equal(ranked, enumerate([0, 0.375, 0.375, 0.75, 1]))
    assert re.search(
        r"SortMergeJoin \[[a-z(]*_value#",
        ranked._jdf.queryExecution().sparkPlan().toString(),
    )
