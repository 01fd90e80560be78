"""Tests for exact top-k search, checked against brute force with arbitrary-precision integers."""

from __future__ import annotations

import math
import random
from itertools import zip_longest

import numpy as np
import pytest

from basketlift.llm.queries import nearest_embeddings
from basketlift.llm.search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    compute_segment_statistics,
    top_k,
)
from tests.llm.support import make_df_with_extra_columns, add_ids, read_stored_rows
from tests.support import assert_rows_equal, make_dataframe

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
FLOAT_VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int, metric: str = INNER_PRODUCT
) -> list:
    def compute_score(query, vector):
        pairs = zip_longest(query, vector, fillvalue=0)
        total = sum(
            a * b if metric == INNER_PRODUCT else -((a - b) ** 2) for a, b in pairs
        )
        return min(max(total, -(2**63)), 2**63 - 1)

    expected = []
    for query_id, query in queries:
        ranked = sorted(
            (-compute_score(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return expected


@pytest.mark.parametrize("dimensions", [1, 7, 64, 100])
def test_segment_statistics_give_increasingly_tight_lower_bounds(dimensions):
    matrix = np.random.default_rng(0).normal(size=(200, dimensions))

    levels = [*compute_segment_statistics(matrix), matrix]

    distances = np.array([((level - level[0]) ** 2).sum(axis=1) for level in levels])
    assert (np.diff(distances, axis=0) > -1e-9).all()


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_matches_brute_force_with_multiple_blocks_ties_and_edge_case_vectors(metric):
    rng = random.Random(0)
    vectors = [
        [rng.randint(-2, 2) for _ in range(rng.choice([0, 5, 20, 20, 20]))]
        for _ in range(400)
    ]
    rows = add_ids(
        [*vectors, *[[1] * 20] * 200, [2**40 + 1, 1], [2**62] * 3, [-(2**62)] * 3]
    )
    rows += [rows[450]] * 9
    queries = rows[:600:17] + rows[600:603]
    invalid_rows = [(None, [9] * 20), (700, None), (701, [9, None])]

    result = top_k(
        make_df_with_extra_columns(
            queries + queries[:2] + invalid_rows, INTEGER_VECTOR_SCHEMA
        ),
        make_df_with_extra_columns(
            rows + invalid_rows, INTEGER_VECTOR_SCHEMA, "score", "rank"
        ),
        4,
        metric=metric,
        block_bytes=3500,
    )

    assert_rows_equal(result, brute_force_top_k(queries, rows, 4, metric))


def test_handles_floats_non_finite_vectors_and_fewer_than_k_candidates():
    valid_rows = add_ids([[0.5, 1.0], [0.25, -2.0], [0.0, 0.0]])
    embeddings_df = make_dataframe(
        [*valid_rows, (3, [math.nan, 1.0]), (4, [-math.inf, 1.0])], FLOAT_VECTOR_SCHEMA
    )

    assert_rows_equal(
        top_k(embeddings_df, embeddings_df, 5),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )


def test_empty_queries_or_candidates_return_empty_result():
    single_row_df = make_dataframe([(1, [1])], INTEGER_VECTOR_SCHEMA)
    empty_df = make_dataframe([], INTEGER_VECTOR_SCHEMA)

    assert (
        top_k(single_row_df, empty_df, 3).isEmpty()
        and top_k(empty_df, single_row_df, 3).isEmpty()
    )


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    stored_rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in stored_rows
    ]

    result = nearest_embeddings(spark, sample_dir)

    assert_rows_equal(
        result, brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    )
