"""Tests for the shared column expressions and DataFrame helpers."""

from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import functions as F

from basketlift.llm.columns import running
from basketlift.llm.tables import bounded_sample
from tests.support import assert_results_equal, make_dataframe, collect_rows


def test_running_sum_and_max_carry_across_blocks():
    arrays = [
        [n * 7 % 311 for n in range(size)] for size in (0, 1, 127, 128, 129, 256, 700)
    ]
    df = make_dataframe([(numbers,) for numbers in arrays], "numbers array<int>")

    result_df = df.select(
        "numbers", running(df.numbers, operator.add), running(df.numbers, F.greatest)
    )

    for numbers, totals, maxima in collect_rows(result_df):
        assert totals == list(accumulate(numbers, initial=0))
        assert maxima == list(accumulate(numbers, max, initial=0))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(1000)

    assert bounded_sample(df, 1000, "id").count() == 1000
    assert 70 <= bounded_sample(df, 100, "id").count() <= 100
    assert_results_equal(
        bounded_sample(df, 100, "id"), bounded_sample(df.repartition(5), 100, "id")
    )
