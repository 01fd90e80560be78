"""Tests for anchor trees and hard negative mining, checked against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketlift.llm.anchor_trees import HIGHEST, LOWEST, AnchorTree, TopKCandidates
from basketlift.llm.negatives import mine_hard_negatives
from basketlift.llm.queries import hard_negatives
from basketlift.llm.vectors import map_query_blocks
from tests.llm.support import make_df_with_extra_columns, read_stored_rows
from tests.support import assert_rows_equal, make_dataframe

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def enumerate_triplets(anchors: list[tuple], rows: list[tuple]) -> list[tuple]:
    def quantize_valid_rows(input_rows: list[tuple]) -> list[tuple]:
        non_null_rows = [
            row for row in input_rows if None not in row and None not in row[1]
        ]
        finite_rows = [row for row in non_null_rows if all(map(math.isfinite, row[1]))]
        return [
            (vec_id, tuple(math.floor(256 * x) for x in vector), label)
            for vec_id, vector, label in finite_rows
        ]

    triplets = []
    candidates = quantize_valid_rows(rows)
    for anchor_id, anchor_vector, anchor_label in set(quantize_valid_rows(anchors)):
        dot_products = (
            sum(map(int.__mul__, anchor_vector, vector)) for _, vector, _ in candidates
        )
        scores = [min(max(product, LOWEST), HIGHEST) for product in dot_products]
        ranked = sorted(
            (-score, vec_id, label)
            for score, (vec_id, _, label) in zip(scores, candidates)
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, positive_score in positives[:5]:
            top_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ][:10]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(top_negatives, 1)
            ]
    return triplets


def make_clustered_vectors(
    rng: np.random.Generator, num_rows: int, noise_scale: float
) -> np.ndarray:
    centroids = np.random.default_rng(0).normal(size=(5, 16)) / 4
    return centroids[rng.integers(5, size=num_rows)] + noise_scale * rng.normal(
        size=(num_rows, 16)
    )


def test_anchor_tree_is_minimum_spanning_tree():
    tree = AnchorTree(np.array([[0, 0], [10, 0], [0, 3], [14, 3], [0, 3]]))

    assert tree.parents.tolist() == [0, 0, 0, 1, 2] and tree.edges.tolist() == [
        0,
        10,
        3,
        5,
        0,
    ]


def test_search_prunes_most_pairs_for_clustered_anchors_without_losing_candidates():
    rng = np.random.default_rng(1)
    anchors = (256 * make_clustered_vectors(rng, 200, 0.002)).astype(int)
    candidates = (256 * make_clustered_vectors(rng, 3000, 0.3)).astype(int)
    ids = np.arange(3000)
    top_k_lists = [
        [TopKCandidates(3000, 20_000, 24_000), TopKCandidates(3000, -90, 90)]
        for _ in anchors
    ]

    num_scored = AnchorTree(anchors).search(
        candidates, ids, top_k_lists, np.ones((200, 3000), bool)
    )

    assert num_scored < 0.25 * 200 * 3000
    for scores, (high_band, low_band) in zip(anchors @ candidates.T, top_k_lists):
        assert set(high_band.ids) == set(ids[abs(scores - 22_000) <= 2000])
        assert set(low_band.ids) == set(ids[abs(scores) <= 90])


@pytest.mark.parametrize("block_bytes", [3000, 2**24])
def test_skewed_clusters_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(rng, 900, 0.05)
    vectors[::3] = vectors[0]
    rows = list(
        zip(
            rng.permutation(900).tolist(),
            vectors.tolist(),
            rng.integers(3, size=900).tolist(),
        )
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)

    try:
        result = mine_hard_negatives(
            make_dataframe(rows[:40], EMBEDDINGS_SCHEMA),
            make_df_with_extra_columns(rows, EMBEDDINGS_SCHEMA),
            block_bytes=block_bytes,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    expected = enumerate_triplets(rows[:40], rows)
    assert len(expected) > 500
    assert_rows_equal(result, expected)


def test_query_blocks_preserve_order_and_respect_size_limit(spark):
    queries_df = spark.range(0, 23, 1, 5).selectExpr("id", "array(id, id) AS vector")
    blocks = []

    def record_block(block):
        blocks.append(block["id"].to_pylist())
        return spark.range(1)

    assert (
        map_query_blocks(queries_df, record_block, "id long", block_bytes=320).count()
        == 3
    )
    assert blocks == [list(range(10)), list(range(10, 20)), [20, 21, 22]]


def test_score_band_bounds_are_inclusive():
    scores = {
        1: (1, 0),
        2: (100, 0),
        3: (91, 1),
        4: (90, 1),
        5: (30, 2),
        6: (29, 2),
        7: (-1, 0),
        8: (30, 1),
    }
    embeddings_df = make_dataframe(
        [(vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()],
        EMBEDDINGS_SCHEMA,
    )

    result = mine_hard_negatives(embeddings_df.filter("vec_id = 1"), embeddings_df)

    assert_rows_equal(
        result, [(1, 2, 1, 4, 100, 90), (1, 2, 2, 5, 100, 30), (1, 2, 3, 8, 100, 30)]
    )


def test_edge_case_rows_match_brute_force():
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1.0],
        [0.6, 0.2, 3.0],
    ]
    vectors += [
        [-1.0, -1.0],
        [1.0, 1.0],
        [0.5, 0.5],
        [4e6, 1.0],
        [2e6, -1.0],
        [1e12, 1e12],
        [-1e12, 0.5],
    ]
    rows = [
        (2 * i + label, vector, label)
        for i, vector in enumerate(vectors)
        for label in (0, 1)
    ]
    rows += [
        (None, [1.0, 1.0], 0),
        (99, [1.0, 1.0], None),
        (98, [1.0], 7),
        rows[18],
        rows[21],
    ]
    embeddings_df = make_df_with_extra_columns(
        rows, EMBEDDINGS_SCHEMA, "id", "vector", "rank", "_place"
    )

    assert_rows_equal(
        mine_hard_negatives(embeddings_df, embeddings_df),
        enumerate_triplets(rows, rows),
    )


def test_empty_anchors_or_candidates_return_no_triplets():
    empty_df = make_dataframe([], EMBEDDINGS_SCHEMA)
    single_row_df = make_dataframe([(1, [1.0], 1)], EMBEDDINGS_SCHEMA)

    assert (
        mine_hard_negatives(empty_df, single_row_df).isEmpty()
        and mine_hard_negatives(single_row_df, empty_df).isEmpty()
    )


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")

    expected = enumerate_triplets([row for row in rows if row[0] % 100 == 0], rows)

    assert expected
    assert_rows_equal(hard_negatives(spark, sample_dir), expected)
