"""Tests for suffix automata, anchors and passage deduplication. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlift.llm import passages
from basketlift.llm.automata import SuffixAutomaton
from basketlift.llm.minimizers import find_segments, salt_hot_anchors
from basketlift.llm.passages import remove_repeated_passages
from basketlift.llm.queries import repeated_passages
from basketlift.operators import salting
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    add_ids,
    make_random_sentence,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_rows

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=40)


def expected_kept_words(docs: list[tuple], window: int) -> dict[int, list[bytes]]:
    """Return each document's words after removing every previously seen window by brute force."""
    seen_ngrams, kept_words = set(), {}
    for doc_id, text in sorted(docs):
        words, removed_positions = (text or "").encode().split(), set()
        for pos in range(len(words) - window + 1):
            if (ngram := tuple(words[pos : pos + window])) in seen_ngrams:
                removed_positions.update(range(pos, pos + window))
            seen_ngrams.add(ngram)
        kept_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return kept_words


def assert_matches_reference(docs: list[tuple], window: int, **options) -> None:
    result = remove_repeated_passages(
        make_dataframe(docs, DOCS_SCHEMA).repartition(3), window=window, **options
    )

    cleaned_rows = collect_rows(result.select("doc_id", "clean_text"))
    assert {
        doc_id: text.encode().split() for doc_id, text in cleaned_rows
    } == expected_kept_words(docs, window)


def make_overlapping_texts(seed: int) -> list[str]:
    """Generate three-word-vocabulary texts, near-duplicates, texts sharing a passage, and periodic texts."""
    rng = random.Random(seed)
    original_words = make_random_sentence(seed, 120).split()
    shared_passage = make_random_sentence("notice", 30)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(200))) for _ in range(30)]
    texts += [
        " ".join(word if rng.random() > 0.05 else f"x{n}" for word in original_words)
        for n in range(40)
    ]
    texts += [
        f"{make_random_sentence(n, 25)} {shared_passage} {make_random_sentence(-n, n)}"
        for n in range(40)
    ]
    texts += ["la " * 90, "one two three " * 40]
    return rng.sample(texts, len(texts))


@settings(database=None, deadline=None)
@given(SYMBOL_LISTS, SYMBOL_LISTS)
def test_matching_statistics_return_longest_match_and_first_occurrence_of_its_suffixes(
    reference, stream
):
    automaton = SuffixAutomaton.of(reference)
    reference_bytes = bytes(reference)

    lengths, states = automaton.matching_statistics(stream)

    assert len(automaton.link) <= max(2 * len(reference), 1)
    for end, (length, state) in enumerate(zip(lengths, states), start=1):
        assert length == max(
            size
            for size in range(end + 1)
            if bytes(stream[end - size : end]) in reference_bytes
        )
        for size in range(1, length + 1):
            first_end = automaton.first_end[automaton.shortened(size)[state]]
            assert (
                first_end
                == reference_bytes.index(bytes(stream[end - size : end])) + size - 1
            )


@settings(database=None, deadline=None)
@given(st.lists(SYMBOL_LISTS, max_size=4), st.integers(1, 8))
def test_segments_cover_each_window_once_and_duplicates_span_segments_with_same_anchor(
    texts, window
):
    segments = find_segments(
        [" ".join(map(str, words)).encode() for words in texts], window, min(window, 3)
    )

    anchor_by_ngram, positions = {}, []
    for text_index, start, size, anchor, *_ in zip(*segments):
        ngrams = {
            tuple(texts[text_index][pos : pos + window])
            for pos in range(start, start + size)
        }
        assert len(ngrams) == size and {
            anchor_by_ngram.setdefault(ngram, anchor) for ngram in ngrams
        } == {anchor}
        positions += [(text_index, pos) for pos in range(start, start + size)]
    assert positions == [
        (i, pos)
        for i, words in enumerate(texts)
        for pos in range(len(words) - window + 1)
    ]


def test_salting_limits_rows_per_unsalted_anchor_in_a_batch():
    texts = [
        f"{make_random_sentence(n, 20)} {make_random_sentence('hot', 30)} {make_random_sentence(-n, 20)}".encode()
        for n in range(300)
    ]
    segments = find_segments(texts, 20, 8)

    counts_after_salting = Counter(
        salt_hot_anchors(segments, few_variants=8, salt=1).anchor
    )

    assert (
        max(Counter(segments.anchor).values()) == 300
        and max(map(counts_after_salting.get, segments.anchor)) <= 2 * 8
    )


def test_removes_later_occurrences_and_preserves_remaining_whitespace():
    cases = [
        (5, "a b c d", "a b c d", []),
        (6, " x\ta  b\nc  y\n", " x\ty\n", [(1, 4)]),
        (7, "z\n\nb c d \n", "z", [(1, 4)]),
        (7, "z\n\nb c d \n", "z", [(1, 4)]),
        (8, "é é é é é", "é", [(1, 5)]),
        (9, "A b c d", "A b c d", []),
        (-1, "p q r", "p q r", []),
        (-1, "p q r", "p q r", []),
        (10, "p q r a b c k p q r", "k", [(0, 6), (7, 10)]),
        (11, "c d x", "c d x", []),
        (None, "c d x", "", [(0, 3)]),
        (12, None, "", []),
        (13, " ", " ", []),
    ]
    docs_df = make_df_with_extra_columns(
        [case[:2] for case in cases], DOCS_SCHEMA, "clean_text", "start", "_spans"
    )

    result = remove_repeated_passages(docs_df, window=3)

    actual_df = result.selectExpr(
        "doc_id", "clean_text", "string(removed_spans)", "n_removed", "_spans"
    )
    span_strings = [
        str(spans).replace("(", "{").replace(")", "}") for *_, spans in cases
    ]
    removed_counts = [sum(end - start for start, end in spans) for *_, spans in cases]
    assert_rows_equal(
        actual_df,
        [
            (case[0], case[2], *rest, "mine")
            for case, *rest in zip(cases, span_strings, removed_counts)
        ],
    )
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(1, 2**25), (7, 60_000), (20, 0)]
)
def test_matches_brute_force_for_any_broadcast_threshold(
    monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(salting, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(passages, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(passages, "BLOCK_WORDS", 32)
    monkeypatch.setattr(passages, "TASK_WORDS", 1000)

    assert_matches_reference(
        add_ids(make_overlapping_texts(window)), window, shard_words=500
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_matches_brute_force_when_texts_are_filtered_and_shuffle_joined():
    assert_matches_reference(
        add_ids(
            [
                *make_overlapping_texts(3),
                *[make_random_sentence(f"own {n}", 40) for n in range(100)],
                None,
            ]
        ),
        20,
    )


def test_very_long_texts_are_not_truncated():
    long_text = make_random_sentence("long", 150_000)

    assert_matches_reference(
        add_ids([long_text, f"new {long_text[300_000:]} end", "again " * 30_000]), 20
    )


def test_nothing_is_removed_unless_an_automaton_matches(monkeypatch):
    build_automaton = SuffixAutomaton.of
    monkeypatch.setattr(SuffixAutomaton, "of", lambda sequence: build_automaton([]))

    result = remove_repeated_passages(
        make_dataframe(add_ids([make_random_sentence(1, 50)] * 2), DOCS_SCHEMA)
    )

    assert_rows_equal(result.select("n_removed"), [(0,), (0,)])


def test_empty_input_returns_empty_result():
    assert remove_repeated_passages(make_dataframe([], DOCS_SCHEMA)).isEmpty()


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    kept_words = expected_kept_words(docs, 20)
    word_counts = {doc_id: len((text or "").encode().split()) for doc_id, text in docs}

    expected = [
        (
            doc_id,
            num_words,
            num_words - len(kept_words[doc_id]),
            hashlib.sha256(b" ".join(kept_words[doc_id])).hexdigest(),
        )
        for doc_id, num_words in word_counts.items()
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir), expected)
