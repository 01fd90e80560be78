"""Tests for SimHash fingerprints, similar pairs and near-duplicate groups, checked against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from basketlift.llm.queries import simhash_components
from basketlift.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_fingerprints,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    add_ids,
    make_random_sentence,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * votes.count("1") > len(hash_bits)] for votes in zip(*hash_bits)
        ),
        2,
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and groups[
            a
        ] is not groups[b]:
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    group_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], fingerprint, group_id)
        for row, fingerprint, group_id in zip(rows, fingerprints, group_ids)
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("max_distance", "list_rows"), [(2, 4096), (2, 12), (4, 100), (0, 4096)]
)
def test_similar_pairs_match_brute_force_for_any_list_size(max_distance, list_rows):
    rng = random.Random(0)
    cluster_centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {rng.getrandbits(64) for _ in range(100)} | set(range(64))
    fingerprints |= {
        rng.choice(cluster_centres)
        ^ sum({1 << rng.randrange(64) for _ in range(n % 5)})
        for n in range(900)
    }
    fingerprints_df = make_dataframe(
        [(signed(fingerprint),) for fingerprint in fingerprints], "fingerprint long"
    )

    pairs_df = find_similar_fingerprints(fingerprints_df, max_distance, list_rows)

    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    assert_rows_equal(
        pairs_df, [tuple(sorted(map(signed, pair))) for pair in expected_pairs]
    )


def make_edge_case_rows() -> list[tuple]:
    long_text = make_random_sentence(1, 30_000)
    texts = [
        None,
        "",
        " \t",
        "One",
        "oNE",
        "ÉA b",
        "éa b",
        "a\u00a0b c",
        "a b\nc d",
        "A  b c\x0bd",
    ]
    texts += [long_text, f"{long_text} x"]
    return [
        *add_ids(texts),
        (3, "One"),
        (20, "same id"),
        (20, "other text"),
        (None, "one"),
        (None, "no id"),
    ]


def test_groups_match_reference_on_edge_case_rows():
    result = find_near_duplicate_groups(
        make_df_with_extra_columns(make_edge_case_rows(), DOCS_SCHEMA, "fingerprint")
    )

    assert_rows_equal(
        result,
        [
            (doc_id, signed(fingerprint), group_id)
            for doc_id, fingerprint, group_id in reference_groups(make_edge_case_rows())
        ],
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_deduplication_keeps_exactly_one_row_per_group():
    duplicate_rows = [(100 + n, "a hot text") for n in range(60)]

    result = drop_near_duplicates(
        make_df_with_extra_columns(make_edge_case_rows() + duplicate_rows)
    )

    assert_rows_equal(
        result.select("doc_id"),
        [(doc_id,) for doc_id in (0, 3, 5, 6, 7, 8, 10, 20, 20, None, 100)],
    )
    assert_extra_columns_preserved(result)


def test_empty_input_returns_empty_result():
    assert drop_near_duplicates(make_dataframe([], DOCS_SCHEMA)).isEmpty()


def test_sample_documents_match_reference(spark, sample_dir):
    expected = reference_groups(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )

    result = simhash_components(spark, sample_dir)

    assert_rows_equal(
        result,
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )
