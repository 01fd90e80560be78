"""Shared helpers for vector operators, which process queries in bounded blocks to avoid shuffling vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.sources.scratch import materialize_table, create_temp_dir

BLOCK_BYTES = 16 * 2**20

# `monotonically_increasing_id` stores the partition id shifted left by this many bits.
_PARTITION_SHIFT = 33


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all of its components are finite."""
    return F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)


def as_matrix(
    vectors: pa.ListArray | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding shorter ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def map_query_blocks(
    queries: DataFrame,
    process_block: Callable[[pa.Table], DataFrame],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply `process_block` to consecutive blocks of `queries` and return the combined results.

    `queries` must have a `vector` column and is split in its existing order. A block is either at most
    `block_bytes` or a single query, so `process_block` can broadcast it. Each result is written to shared
    storage before the next block is fetched.
    """
    spark = queries.sparkSession
    output_dir = create_temp_dir(spark, "answers")
    for block in _iter_query_blocks(queries, block_bytes):
        process_block(block).write.mode("append").parquet(output_dir)
    return spark.read.schema(schema).parquet(output_dir)


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    indexed = materialize_table(
        queries.withColumn("_place", F.monotonically_increasing_id())
    )
    by_partition = indexed.groupBy(F.shiftright("_place", _PARTITION_SHIFT))
    partition_stats = by_partition.agg(
        F.min("_place"), F.count("*"), F.max(F.size("vector"))
    ).collect()
    row_bytes = 8 * (
        len(queries.columns) + max((width for *_, width in partition_stats), default=0)
    )
    block_rows = max(1, block_bytes // row_bytes)
    block_starts = []
    rows_seen = 0
    for _, first_id, row_count, _ in sorted(partition_stats):
        block_starts += range(
            first_id + -rows_seen % block_rows, first_id + row_count, block_rows
        )
        rows_seen += row_count
    for start, end in zip(block_starts, [*block_starts[1:], 2**63 - 1]):
        block = indexed.filter(f"_place >= {start}L AND _place < {end}L").toArrow()
        yield block.sort_by("_place").drop_columns("_place")
