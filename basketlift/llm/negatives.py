"""Hard-negative mining: find rows with a different label that score just below a positive.

Candidate rows are not shuffled. Anchors are broadcast in blocks of bounded size, and each block needs two
scans of the candidates, pruned by `AnchorTree`s: one for the positives, and one for the negatives within the
score windows derived from them. Only each task's top-k rows per window are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlift.llm.anchor_trees import (
    HIGHEST,
    LOWEST,
    MAX_ANCHORS_PER_TREE,
    AnchorTree,
    TopKCandidates,
)
from basketlift.llm.vectors import BLOCK_BYTES, as_matrix, map_query_blocks, is_finite
from basketlift.sources.scratch import materialize_table

TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

_SCORE_WINDOW_SCHEMA = pa.schema(
    dict.fromkeys(
        ["anchor", "low", "high", "positive_id", "positive_score"], pa.int64()
    )
)
_SORT_SIGN_BITS = 24


def mine_hard_negatives(
    anchors: DataFrame,
    corpus: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[float, float] = (0.3, 0.9),
    steps: int = 256,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return training triplets (`TRIPLET_SCHEMA`) for each anchor, using exact search over `corpus`.

    Each component x is quantised to floor(`steps` * x), and a row's score is its integer inner product with
    the anchor, saturated to 64 bits. Rows are ranked by descending score, with ties broken by smaller id. An
    anchor's positives are its top `positives` rows with the same label and a different id. Each positive is
    paired with the top `negatives` rows with a different label whose score is within `band` times the
    positive's, inclusive, with `rank` starting at 1. Rows above the band are likely mislabelled positives. A
    positive with a negative score has an empty band.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Anchors are deduplicated, but duplicate corpus rows each count. Labels may be of any type,
    other columns are ignored, and the result is empty if either input is empty.
    """
    min_ratio, max_ratio = (Fraction(str(bound)) for bound in band)
    if min(positives, negatives, steps) < 1 or not 0 <= min_ratio < max_ratio <= 1:
        raise ValueError("need positive counts and steps, and a band between 0 and 1")

    def prepare_vectors(df: DataFrame) -> DataFrame:
        selected_df = df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(label_column).cast("string").alias("label"),
            F.col(vector_column).alias("vector"),
        )
        quantised = F.transform(
            "vector", lambda value: F.floor(steps * value.cast("double"))
        )
        return (
            selected_df.dropna()
            .filter(is_finite("vector"))
            .withColumn("vector", quantised)
        )

    candidates = materialize_table(prepare_vectors(corpus))

    def mine_block(block: pa.Table) -> DataFrame:
        unbounded_windows = [
            {"anchor": anchor, "low": LOWEST, "high": HIGHEST}
            for anchor in range(len(block))
        ]
        # Safe to collect: at most `positives` rows per anchor in one block.
        positive_rows = _top_k_in_score_windows(
            candidates, block, unbounded_windows, positives, same_label=True
        ).collect()
        band_windows = [
            {
                "low": math.ceil(min_ratio * row.score),
                "high": math.floor(max_ratio * row.score),
            }
            | {"anchor": row.anchor, "positive_id": row.id, "positive_score": row.score}
            for row in positive_rows
            if row.score >= 0
        ]
        negatives_df = _top_k_in_score_windows(
            candidates, block, band_windows, negatives, same_label=False
        )
        column_mapping = {"id": "negative_id", "score": "negative_score"}
        return negatives_df.withColumnsRenamed(column_mapping).select(
            StructType.fromDDL(TRIPLET_SCHEMA).names
        )

    # Anchors whose leading components share signs tend to be close, so sorting by sign keeps tree edges short.
    signs = F.transform(F.slice("vector", 1, _SORT_SIGN_BITS), lambda value: value >= 0)
    return map_query_blocks(
        prepare_vectors(anchors).distinct().orderBy(signs, "id"),
        mine_block,
        TRIPLET_SCHEMA,
        block_bytes,
    )


def _top_k_in_score_windows(
    candidates: DataFrame,
    anchors: pa.Table,
    windows: list[dict],
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return each score window with its `anchor_id` and the `rank`, `id` and `score` of its top `k` candidates."""
    queries = pa.Table.from_pylist(windows, _SCORE_WINDOW_SCHEMA)
    queries = queries.append_column("anchor_id", anchors["id"].take(queries["anchor"]))
    queries = queries.append_column("window", pa.array(range(len(queries)), pa.int64()))
    broadcast_block = candidates.sparkSession.sparkContext.broadcast((anchors, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_partition(batches, *broadcast_block.value, k, same_label)

    schema = ", ".join(
        f"{name} long" for name in [*queries.column_names, "id", "score"]
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.desc("score"), "id")
    )
    return (
        candidates.mapInArrow(search, schema)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    anchors: pa.Table,
    windows: pa.Table,
    k: int,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    vectors = as_matrix(anchors["vector"])
    anchor_ids = anchors["id"].to_numpy()
    anchor_labels = anchors["label"].combine_chunks().dictionary_encode()
    anchor_codes = anchor_labels.indices.to_numpy()
    trees = {
        start: AnchorTree(vectors[start : start + MAX_ANCHORS_PER_TREE])
        for start in range(0, len(vectors), MAX_ANCHORS_PER_TREE)
    }
    top_k_by_window = []
    top_k_by_anchor = [[] for _ in anchor_ids]
    for anchor, low, high in zip(
        *windows.select(["anchor", "low", "high"]).to_pydict().values()
    ):
        top_k_by_window.append(TopKCandidates(k, low, high))
        top_k_by_anchor[anchor].append(top_k_by_window[-1])

    for batch in filter(len, batches):
        # Truncate to the longest anchor, since any further components would be multiplied by zero.
        matrix = as_matrix(batch["vector"], vectors.shape[1])[:, : vectors.shape[1]]
        codes = (
            pc.index_in(batch["label"], anchor_labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        ids = batch["id"].to_numpy()
        for start, tree in trees.items():
            anchor_slice = slice(start, start + MAX_ANCHORS_PER_TREE)
            is_same_label = anchor_codes[anchor_slice, None] == codes
            is_eligible = (
                is_same_label & (anchor_ids[anchor_slice, None] != ids)
                if same_label
                else ~is_same_label
            )
            tree.search(matrix, ids, top_k_by_anchor[anchor_slice], is_eligible)

    if top_k_by_window:
        results = windows.take(
            np.repeat(
                np.arange(len(windows)), [len(top_k.ids) for top_k in top_k_by_window]
            )
        )
        results = results.append_column(
            "id", [np.concatenate([top_k.ids for top_k in top_k_by_window])]
        )
        results = results.append_column(
            "score", [np.concatenate([top_k.scores for top_k in top_k_by_window])]
        )
        yield from results.to_batches()
