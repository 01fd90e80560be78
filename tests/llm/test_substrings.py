"""Tests for substring deduplication by sparse suffix sorting, checked against brute-force window counts."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from basketlift.llm.queries import repeated_substrings
from basketlift.llm.substrings import ROWS_PER_BUCKET, remove_repeated_substrings
from basketlift.llm.suffixes import find_segments, multikey_quicksort
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    add_ids,
    make_random_sentence,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_rows


def brute_force_deduplicate(texts: list[str | None], window: int) -> list[tuple]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(text[pos : pos + window]) for pos in range(len(text) - window + 1)]
        for text in encoded_texts
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    results = []
    for text, hashes in zip(encoded_texts, hashes_per_text):
        removed_mask = bytearray(len(text))
        for pos, window_hash in enumerate(hashes):
            if hash_counts[window_hash] > 1:
                removed_mask[pos : pos + window] = b"x" * window
        kept_bytes = b"".join(
            text[slice(*match.span())] for match in re.finditer(b"\0+", removed_mask)
        )
        results.append(
            (
                tuple(match.span() for match in re.finditer(b"x+", removed_mask)),
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(
    rows: list[tuple], window: int, bucket_rows: int
) -> None:
    docs_df = make_df_with_extra_columns(rows, DOCS_SCHEMA, "kept_bytes")
    result = remove_repeated_substrings(docs_df, window=window, bucket_rows=bucket_rows)

    actual = [
        (doc_id, tuple((span["start"], span["end"]) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in collect_rows(
            result.select("doc_id", "removed_spans", "kept_bytes")
        )
    ]
    expected = brute_force_deduplicate([text for _, text in rows], window)
    assert Counter(actual) == Counter(
        (doc_id, *values) for (doc_id, _), values in zip(rows, expected)
    )
    assert_extra_columns_preserved(result)


def test_multikey_quicksort_orders_strings_with_long_common_prefixes():
    strings = (np.random.default_rng(0).random((3000, 45)) < 0.03).astype(
        np.uint8
    ) * 200

    sorted_strings = [
        string.tobytes() for string in strings[multikey_quicksort(strings)]
    ]

    assert sorted_strings == sorted(string.tobytes() for string in strings)


def test_segments_are_sparse_and_cover_each_window_once():
    text = make_random_sentence(1, 30_000).encode()

    anchors, first, last = map(np.concatenate, zip(*find_segments(text, 200)))

    assert (
        first[0] == 0
        and (first[1:] == last[:-1] + 1).all()
        and last[-1] == len(text) - 200
    )
    assert (
        (last <= anchors).all()
        and (anchors <= first + 150).all()
        and len(anchors) < len(text) / 60
    )


@pytest.mark.parametrize("bucket_rows", [ROWS_PER_BUCKET, 40])
def test_removes_only_repeats_of_at_least_window_length(bucket_rows):
    texts = [
        None,
        "",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "😀é" * 300,
        make_random_sentence("long", 30_000) + make_random_sentence("long", 50),
    ]
    for length in (198, 199, 200, 201, 230, 350, 351, 900):
        for seed in range(5):
            passage = make_random_sentence((length, seed), 300)[:length]
            texts += [
                f"{make_random_sentence((length, seed, delimiter), 9 * seed)}{delimiter}{passage}{delimiter}"
                for delimiter in "12"
            ]
    text_to_split = make_random_sentence("split", 100)[:300]
    texts += [text_to_split, text_to_split[:150], text_to_split[150:]]
    texts += [
        f"{make_random_sentence(n, 30)}{make_random_sentence('hot', 60)[n % 7 : 260 - n % 50]}{make_random_sentence(-n, 30)}"
        for n in range(1, 90)
    ]
    rows = [
        *add_ids(texts),
        *[(None, make_random_sentence("twice", 50))] * 2,
        (2, make_random_sentence("same id", 50)),
    ]

    assert_matches_brute_force(rows, 200, bucket_rows)


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize("window", [1, 13])
def test_binary_alphabet_repeats_across_boundaries_match_brute_force(window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(120))) for _ in range(60)] + [
        "xyz"
    ]

    assert_matches_brute_force(add_ids(texts), window, bucket_rows=60)


def test_empty_input_returns_empty_result():
    assert remove_repeated_substrings(make_dataframe([], DOCS_SCHEMA)).isEmpty()


def test_sample_documents_match_brute_force(spark, sample_dir):
    doc_ids, texts = zip(*read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    byte_counts = [len(text.encode()) for text in texts]

    assert_rows_equal(
        repeated_substrings(spark, sample_dir),
        [
            (
                doc_id,
                num_bytes,
                num_bytes - len(kept_bytes),
                len(removed_spans),
                sha256(kept_bytes).hexdigest(),
            )
            for doc_id, num_bytes, (removed_spans, kept_bytes) in zip(
                doc_ids, byte_counts, brute_force_deduplicate(texts, 200)
            )
        ],
    )
