"""Near-duplicate detection with SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance `d` agree on at least `8 - d` of their eight bytes. The index is
keyed by (position, byte). Its posting lists are scanned to count the matching bytes of each pair, and
only pairs that reach the minimum have their exact Hamming distance computed.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.llm.arrays import concat_ranges
from basketlift.llm.columns import text_or_empty
from basketlift.llm.tables import join_lookup, document_key, limit_arrow_batches
from basketlift.operators.components import connected_components
from basketlift.operators.salting import (
    repartition_without_coalescing,
    lookup_join,
    get_unused_column_name,
)
from basketlift.sources.scratch import materialize

MAX_POSTING_LIST_ROWS = 4096

_SEED = 42
_FINGERPRINT_BYTES = 8
_PAIRS_PER_STEP = 2**19


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer.

    Each bit is a majority vote over the XXH64 hashes of the shingles. Words are split on ASCII
    whitespace and only A-Z is lowercased. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Null and blank texts share fingerprint
    zero. Rows with a null or duplicate id are grouped by their own text; a component with only null ids
    has a null `component_id`. Empty input gives an empty result.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return members.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the smallest id, nulls last."""
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicate_keys = materialize(
        members.groupBy("key", F.expr("key = first.key AS is_first"))
        .count()
        .filter("count > 1 OR NOT is_first")
        .drop("count")
    )
    is_first_col = get_unused_column_name("is_first", docs)
    flagged = join_lookup(
        docs,
        document_key(id_column, text_column),
        duplicate_keys,
        is_first_col,
        F.col(id_column),
    )
    deduped = flagged.filter(F.col(is_first_col).isNull())
    if not duplicate_keys.filter("is_first").isEmpty():
        deduped = deduped.union(
            flagged.filter(F.col(is_first_col)).dropDuplicates([id_column, text_column])
        )
    return deduped.drop(is_first_col)


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `key`, `doc_id`, `fingerprint` and `first` (its component's smallest key and id)."""
    limit_arrow_batches(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprinted = materialize(
        docs.select(
            document_key(id_column, text_column).alias("key"),
            F.col(id_column).alias("doc_id"),
            simhash(text_or_empty(text_column).cast("binary")).alias("fingerprint"),
        )
    )
    # Deduplicate by fingerprint so that exact copies enter the pair search only once.
    doc_ref = F.struct("key", "doc_id")
    groups = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(doc_ref).alias("first"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(find_similar_fingerprints(groups, max_distance)).toDF(
        "fingerprint", "root"
    )
    first_docs = (
        groups.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("linked_first"))
    )
    linked = lookup_join(
        roots, first_docs, ["root"], "inner", spread_by=["fingerprint"]
    )
    # Most components are singletons, which need no entry in the lookup table.
    component_lookup = (
        groups.filter("rows > 1")
        .join(linked, "fingerprint", "full")
        .select("fingerprint", F.coalesce("linked_first", "first").alias("first"))
    )
    members = lookup_join(
        fingerprinted, component_lookup, ["fingerprint"], "left", spread_by=["key"]
    )
    return members.withColumn("first", F.coalesce("first", doc_ref))


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_list_rows: int = MAX_POSTING_LIST_ROWS,
) -> DataFrame:
    """Return each pair `a` < `b` of distinct `fingerprint` values within `max_distance` bits exactly once.

    A matching pair shares one of the first `max_distance + 1` bytes, so the work is partitioned by the
    posting lists of those positions. A list longer than `max_list_rows` is split on the next byte a pair
    could share. Splitting stops once all guaranteed matching bytes are fixed, at which point a list
    holds at most `256 ** max_distance` values.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "max_distance must be from 0 to 7 bits, or no shared byte is guaranteed"
        )
    pending = fingerprints.select(
        "fingerprint", F.array().cast("array<int>").alias("positions")
    )
    final_postings = []
    for num_fixed in range(_FINGERPRINT_BYTES - max_distance - 1):
        postings = _split_posting_lists(pending, num_fixed + max_distance)
        list_sizes = postings.groupBy("list").count()
        oversized = materialize(
            list_sizes.filter(F.col("count") > max_list_rows).select("list")
        )
        if oversized.isEmpty():
            final_postings.append(postings)
            break
        final_postings.append(
            lookup_join(
                postings, oversized, ["list"], "left_anti", spread_by=["fingerprint"]
            )
        )
        pending = materialize(
            lookup_join(
                postings, oversized, ["list"], "left_semi", spread_by=["fingerprint"]
            )
        )
    else:
        final_postings.append(_split_posting_lists(pending, _FINGERPRINT_BYTES - 1))

    def find_pairs(posting_list: pa.Table) -> pa.Table:
        values = np.sort(posting_list["fingerprint"].to_numpy())
        left, right = _find_verified_pairs(
            values, posting_list["positions"][0].as_py(), max_distance
        )
        return pa.table({"a": values[left], "b": values[right]})

    partitioned = repartition_without_coalescing(
        reduce(DataFrame.unionByName, final_postings), "list"
    )
    return partitioned.groupBy("list").applyInArrow(find_pairs, "a long, b long")


def _split_posting_lists(postings: DataFrame, last_position: int) -> DataFrame:
    """Extend each posting's list key by one byte, with a row per later position up to `last_position`."""
    start = F.coalesce(F.array_max("positions") + 1, F.lit(0))
    extended = F.transform(
        F.sequence(start, F.lit(last_position)),
        lambda pos: F.array_append("positions", pos),
    )
    list_key = F.expr(
        "transform(positions, at -> int(256 * at + (shiftright(fingerprint, 8 * at) & 255)))"
    )
    return postings.select(
        "fingerprint", F.explode(extended).alias("positions")
    ).withColumn("list", list_key)


def _find_verified_pairs(
    fingerprints: np.ndarray, fixed_positions: list[int], max_distance: int
) -> np.ndarray:
    """Return index pairs within `max_distance` bits whose first matching bytes are at `fixed_positions`."""
    count = len(fingerprints)
    byte_matrix = (
        fingerprints.astype("<i8").view(np.uint8).reshape(count, _FINGERPRINT_BYTES)
    )
    min_matches = _FINGERPRINT_BYTES - max_distance
    # Every pair in the list matches on the fixed bytes. Leave at least one match for the index to find,
    # or it would not generate the pair.
    known_matches = fixed_positions[: min_matches - 1]
    index = [
        _build_postings(byte_matrix[:, pos])
        for pos in range(max(known_matches, default=-1) + 1, _FINGERPRINT_BYTES)
    ]
    fixed_mask = np.isin(np.arange(fixed_positions[-1] + 1), fixed_positions)

    verified = []
    for probes in np.array_split(
        np.arange(count), min(count, 1 + count**2 // _PAIRS_PER_STEP)
    ):
        encoded_pairs = [
            np.repeat(probes, num_later[probes]) * count
            + order[concat_ranges(ranks[probes] + 1, num_later[probes])]
            for order, ranks, num_later in index
        ]
        pairs, match_counts = np.unique(
            np.concatenate(encoded_pairs), return_counts=True
        )
        pairs = np.array(
            np.divmod(pairs[len(known_matches) + match_counts >= min_matches], count)
        )
        diff_bits = byte_matrix[pairs[0]] ^ byte_matrix[pairs[1]]
        within_distance = np.bitwise_count(diff_bits).sum(axis=1) <= max_distance
        belongs_to_list = ((diff_bits[:, : len(fixed_mask)] == 0) == fixed_mask).all(
            axis=1
        )
        verified.append(pairs[:, within_distance & belongs_to_list])
    return np.concatenate(verified, axis=1)


def _build_postings(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, each row's rank in it, and the number of later rows with the same value."""
    order = np.argsort(values, kind="stable")
    ranks = np.argsort(order)
    return (
        order,
        ranks,
        np.searchsorted(values[order], values, side="right") - ranks - 1,
    )
