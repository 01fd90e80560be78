"""Exact top-k vector search with coarse-to-fine pruning on segment means and standard deviations.

When two vectors are split into segments of n components, their squared distance is at least the sum of
`n * ((mean difference)² + (std difference)²)` over the segments, and finer segments tighten that bound. Since
`distance² = |q|² + |x|² - 2 q·x`, the same statistics give an upper bound on the inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from basketlift.llm.vectors import BLOCK_BYTES, as_matrix, map_query_blocks, is_finite
from basketlift.sources.scratch import materialize_table

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

_INT64_INFO = np.iinfo(np.int64)
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_SEEDS_PER_RESULT = 32
_QUERY_GROUP_SIZE = 32


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    metric: str = INNER_PRODUCT,
    skip_own_id: bool = True,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query, as `query_id`, `rank`, `vec_id` and `score`.

    The score is the inner product or the negative squared Euclidean distance. Higher is better and ties
    go to the smaller id. Integer vectors give exact integer scores, clamped to the int64 range.
    The vectors are never shuffled. Queries are broadcast in blocks of at most `block_bytes`,
    and only each task's top `k` results per query are shuffled.

    Rows with a null id or vector, or a null or non-finite component, are ignored. Shorter vectors are
    zero-padded. Identical query rows are deduplicated, different queries that share an id are searched
    separately, and duplicate vectors each count as a result. If either input is empty, so is the output.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(f"need k >= 1 and metric {INNER_PRODUCT} or {EUCLIDEAN}")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast(f"array<{numeric_type}>")
        projected_df = df.select(
            F.col(id_column).cast("long").alias("id"), vector.alias("vector")
        )
        return projected_df.filter(F.col("id").isNotNull() & is_finite("vector"))

    candidates = materialize_table(select_valid_vectors(vectors))

    def search_block(block: pa.Table) -> DataFrame:
        broadcast_queries = candidates.sparkSession.sparkContext.broadcast(block)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_tile(
                    broadcast_queries.value, pa.table(batch), k, metric, skip_own_id
                ).to_batches()

        matches_df = candidates.mapInArrow(
            search_partition,
            f"query_id long, query long, vec_id long, score {numeric_type}",
        )
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked_df = matches_df.withColumn(
            "rank", F.row_number().over(rank_window)
        ).filter(F.col("rank") <= k)
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    schema = f"query_id long, rank int, vec_id long, score {numeric_type}"
    return map_query_blocks(
        select_valid_vectors(queries).distinct(), search_block, schema, block_bytes
    )


def compute_segment_statistics(matrix: np.ndarray) -> list[np.ndarray]:
    """Compute each row's segment means and standard deviations at each resolution, coarsest first.

    Values are scaled by √(segment length), so the distance between two rows of a level is a lower bound
    on their true distance.
    """
    levels, segment_length = [], 2
    while not levels or segment_length < matrix.shape[1]:
        padded = np.pad(
            matrix.astype(float), ((0, 0), (0, -matrix.shape[1] % segment_length))
        )
        segments = padded.reshape(
            len(matrix), padded.shape[1] // segment_length, segment_length
        )
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            * math.sqrt(segment_length)
        )
        segment_length *= 4
    return levels[::-1]


def _search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, metric: str, skip_own_id: bool
) -> pa.Table:
    matrix = as_matrix(
        pa.chunked_array(queries["vector"].chunks + vectors["vector"].chunks)
    )
    ids = np.concatenate([queries["id"], vectors["id"]])
    levels = compute_segment_statistics(matrix)
    squared_norms = (levels[0] ** 2).sum(axis=1)
    score_type = matrix.dtype
    if score_type.kind == "i":
        # Use the fastest dtype that represents every partial sum as an exact integer.
        max_partial_sum = 8 * squared_norms.max()
        matrix = matrix.astype(
            np.float32
            if max_partial_sum < 2**24
            else np.float64 if max_partial_sum < 2**53 else object
        )

    def compute_exact_scores(query: int, rows: np.ndarray) -> np.ndarray:
        if metric == INNER_PRODUCT:
            scores = matrix.take(rows, axis=0) @ matrix[query]
        else:
            scores = -((matrix[rows] - matrix[query]) ** 2).sum(axis=1)
        return (
            scores.clip(_INT64_INFO.min, _INT64_INFO.max)
            if matrix.dtype == object
            else scores
        ).astype(score_type)

    @lru_cache(len(levels))
    def compute_group_products(level: int, first_query: int) -> np.ndarray:
        return (
            levels[level][first_query : first_query + _QUERY_GROUP_SIZE]
            @ levels[level].T
        )

    def compute_upper_bounds(query: int, rows: np.ndarray, level: int) -> np.ndarray:
        # Until most rows are pruned, one matrix product for a group of queries is cheaper than gathering rows.
        if 16 * len(rows) > len(matrix):
            products = compute_group_products(level, query - query % _QUERY_GROUP_SIZE)[
                query % _QUERY_GROUP_SIZE
            ][rows]
        else:
            products = levels[level][rows] @ levels[level][query]
        squared_norm_sums = squared_norms[query] + squared_norms[rows]
        min_squared_distance = (
            squared_norm_sums * (1 - _ROUNDING_TOLERANCE) - 2 * products
        )
        upper_bounds = (
            (squared_norm_sums - min_squared_distance) / 2
            if metric == INNER_PRODUCT
            else -min_squared_distance
        )
        return (
            upper_bounds.clip(min=_INT64_INFO.min)
            if matrix.dtype == object
            else upper_bounds
        )

    query_rows, match_rows, scores = [], [], []
    vector_rows = np.arange(len(queries), len(matrix))
    for query in range(len(queries)):
        candidate_rows = (
            vector_rows[ids[vector_rows] != ids[query]] if skip_own_id else vector_rows
        )
        threshold = -np.inf
        num_seeds = _SEEDS_PER_RESULT * k
        for level in range(len(levels)):
            if len(candidate_rows) <= num_seeds:
                break
            bounds = compute_upper_bounds(query, candidate_rows, level)
            # The k-th best exact score among the rows with the highest bounds is a lower bound for the top k.
            seed_rows = candidate_rows[np.argpartition(bounds, -num_seeds)[-num_seeds:]]
            threshold = max(
                threshold, np.sort(compute_exact_scores(query, seed_rows))[-k]
            )
            candidate_rows = candidate_rows[bounds >= threshold]
        candidate_scores = compute_exact_scores(query, candidate_rows)
        candidate_rows = candidate_rows[candidate_scores >= threshold]
        candidate_scores = candidate_scores[candidate_scores >= threshold]
        top_indices = np.lexsort((~ids[candidate_rows], candidate_scores))[-k:]
        query_rows += [query] * len(top_indices)
        match_rows += candidate_rows[top_indices].tolist()
        scores += candidate_scores[top_indices].tolist()
    query_rows = np.array(query_rows, int)
    match_rows = np.array(match_rows, int)
    columns = [
        ids[query_rows],
        query_rows,
        ids[match_rows],
        np.array(scores, score_type),
    ]
    return pa.table(columns, ["query_id", "query", "vec_id", "score"])
