"""Tests for patience diff and line-level deduplication."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlift.llm import lines as line_dedup
from basketlift.llm import patience
from basketlift.llm.lines import remove_duplicate_lines
from basketlift.llm.patience import find_common_blocks, patience_diff
from basketlift.llm.queries import deduplicated_lines
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    add_ids,
    make_random_sentence,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_rows


def page(outline: str | None) -> str | None:
    """Build a document with one line per word of `outline`.

    A capitalised word seeds a long sentence, `_` becomes a blank line, and any other word is used as is.
    """
    lines = (
        make_random_sentence(word, 12) if word[0].isupper() else word.strip("_")
        for word in (outline or "").split()
    )
    return outline and "\n".join(lines)


def get_non_empty_lines(text: str | None) -> list[str]:
    return [
        line
        for line in (line.strip(" \t\v\f\r") for line in (text or "").split("\n"))
        if line
    ]


def reference_deduplicate_lines(docs: list[tuple]) -> dict[int, list[str]]:
    """Return the lines retained after diffing each full document against the first one containing each of its lines."""
    lines_by_doc = {doc_id: get_non_empty_lines(text) for doc_id, text in sorted(docs)}
    inverted_index = defaultdict(list)
    retained_lines = {}
    for doc_id, lines in lines_by_doc.items():
        for line in {*lines, tuple(lines)}:
            inverted_index[line].append(doc_id)
    for doc_id, lines in lines_by_doc.items():
        removed_indices = set()
        for source_id in {
            inverted_index[line][0] for line in (*lines, tuple(lines))
        } - {doc_id}:
            for block in find_common_blocks(lines_by_doc[source_id], lines):
                is_duplicate = (
                    lines_by_doc[source_id] == lines
                    or sum(len(lines[i]) for i in block) >= 40
                )
                removed_indices.update(
                    i
                    for i in block
                    if is_duplicate or len(inverted_index[lines[i]]) >= 5
                )
        retained_lines[doc_id] = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
    return retained_lines


def collect_lines_by_doc(result_df) -> dict[int, list[str]]:
    return {
        doc_id: get_non_empty_lines(text)
        for doc_id, text in collect_rows(result_df.select("doc_id", "clean_text"))
    }


@pytest.mark.parametrize(
    ("left", "right", "aligned"),
    [
        ("abc", "abc", "abc"),
        ("abcde", "deabc", "abc"),
        ("a}b}c", "xb}cy", "b}c"),
        ("p}}aq", "r}}as", "}}a"),
        ("xaay", "zaaw", ""),
        ("", "a", ""),
    ],
)
def test_patience_diff_anchors_on_unique_items(left, right, aligned):
    assert "".join(right[j] for _, j in patience_diff(left, right)) == aligned


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 12)), st.lists(st.integers(0, 12)))
def test_patience_diff_matches_equal_items_in_order(left, right):
    matches = patience_diff(left, right)

    assert all(left[i] == right[j] for i, j in matches)
    assert all(
        i < next_i and j < next_j
        for (i, j), (next_i, next_j) in zip(matches, matches[1:])
    )


@settings(database=None, deadline=None)
@given(st.permutations(range(9)))
def test_patience_diff_finds_longest_common_subsequence_of_distinct_items(shuffled):
    subsequence_lengths = []
    for i, item in enumerate(shuffled):
        subsequence_lengths.append(
            1
            + max(
                (subsequence_lengths[j] for j in range(i) if shuffled[j] < item),
                default=0,
            )
        )

    assert len(patience_diff(list(range(9)), shuffled)) == max(subsequence_lengths)


@pytest.mark.parametrize(
    ("left", "right", "blocks"),
    [
        ("abcde", "deabc", "de abc"),
        ("axb", "ab", "a b"),
        ("ab", "abxab", "ab ab"),
        ("xaay", "zaaw", "aa"),
    ],
)
def test_common_blocks_are_contiguous_in_both_sequences_even_if_moved(
    left, right, blocks
):
    assert [
        right[block.start : block.stop] for block in find_common_blocks(left, right)
    ] == blocks.split()


@settings(database=None, deadline=None)
@given(st.text("abcdef"), st.text("abcdeg"))
def test_common_blocks_occur_in_both_sequences_and_cover_all_shared_items(left, right):
    blocks = find_common_blocks(left, right)

    assert all(right[block.start : block.stop] in left for block in blocks)
    assert [i for block in blocks for i in block] == [
        i for i, item in enumerate(right) if item in left
    ]


@pytest.mark.parametrize("rare_limit", [2, 1000])
def test_overlapping_blocks_of_short_lines_match_reference(rare_limit):
    rng = random.Random(1)
    line_pool = [f"line number {n}" for n in range(400)]
    starts = [[rng.randrange(400) for _ in range(rng.randrange(6))] for _ in range(120)]
    texts = [
        "\n".join(
            line
            for start in doc_starts
            for line in line_pool[start : start + rng.randint(1, 6)]
        )
        for doc_starts in starts
    ]
    docs = add_ids(texts + rng.choices(texts, k=10))

    result_df = remove_duplicate_lines(
        make_dataframe(docs, DOCS_SCHEMA), rare_limit=rare_limit
    )

    assert collect_lines_by_doc(result_df) == reference_deduplicate_lines(docs)


def test_removes_nothing_when_diff_finds_no_matches(monkeypatch):
    monkeypatch.setattr(patience, "patience_diff", lambda left, right: [])

    result_df = remove_duplicate_lines(
        make_dataframe(add_ids([page("A B")] * 6), DOCS_SCHEMA), rare_limit=2
    )

    assert_rows_equal(result_df.select("n_removed_lines"), [(0,)] * 6)


def test_document_quoting_many_sources_does_not_cause_join_explosion(monkeypatch):
    quotes = [page(f"Quote{n}") for n in range(300)]
    join_row_counts = []
    original_join = line_dedup._join

    def spy_join(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "_join", spy_join)

    result_df = remove_duplicate_lines(
        make_dataframe(add_ids([*quotes, "\n".join(quotes * 2)]), DOCS_SCHEMA)
    )

    assert collect_lines_by_doc(result_df)[300] == [] and max(join_row_counts) < 4 * 300


def test_removes_duplicate_blocks_from_later_document():
    cases = [
        (1, "A B _ } C A D", "A B _ } C A D"),
        (2, "A B _ } C A D", ""),
        (3, "E _ B _ } C _ F", "E _ _ F"),
        (4, "G } H H", "G } H H"),
        (5, "F I A J G", "I J"),
        (6, "K L M", "K L M"),
        (7, "M K L", ""),
        (8, "N D", "N"),
        (8, "N D", "N"),
        (None, "N O", "O"),
        (9, None, ""),
        (10, "", ""),
    ]
    docs_df = make_df_with_extra_columns(
        [(doc_id, page(text)) for doc_id, text, _ in cases], DOCS_SCHEMA, "clean_text"
    )

    result_df = remove_duplicate_lines(docs_df)

    removed_counts = [
        len((text or "").split()) - len(retained.split()) for _, text, retained in cases
    ]
    expected = [
        (doc_id, page(retained), count)
        for (doc_id, _, retained), count in zip(cases, removed_counts)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "clean_text", "n_removed_lines"), expected
    )
    assert_extra_columns_preserved(result_df)


@pytest.mark.usefixtures("nothing_broadcast")
def test_deduplicates_frequent_lines_and_long_documents():
    long_text = "\n".join(f"line number {n}" for n in range(30_000))
    texts = [page(f"Header Own{n} Footer") for n in range(40)] + [
        long_text,
        f"new\n{long_text.replace(' 7\n', '\n')}",
    ]

    result_df = remove_duplicate_lines(
        make_dataframe(add_ids(texts), DOCS_SCHEMA), rare_limit=5
    )

    expected_texts = [
        texts[0],
        *[page(f"Own{n}") for n in range(1, 40)],
        long_text,
        "new\nline number",
    ]
    assert_rows_equal(result_df.select("doc_id", "clean_text"), add_ids(expected_texts))


def test_exact_duplicate_documents_become_empty():
    originals = ["H A X Y", "H B C H", "Y D X", "short"]

    result_df = remove_duplicate_lines(
        make_dataframe(add_ids(map(page, originals * 2)), DOCS_SCHEMA)
    )

    cleaned = dict(collect_rows(result_df.select("doc_id", "clean_text")))
    assert [cleaned[doc_id] for doc_id in range(4, 8)] == [""] * 4
    assert (cleaned[0], cleaned[3]) == (page("H A X Y"), "short")


def test_removes_short_lines_with_high_document_frequency():
    footer_outlines = [f"Own{n} subscribe" for n in range(5)]
    below_threshold_outlines = [f"yes Other{n} yes" for n in range(4)]

    result_df = remove_duplicate_lines(
        make_dataframe(
            add_ids(map(page, footer_outlines + below_threshold_outlines)), DOCS_SCHEMA
        )
    )

    expected_outlines = [
        footer_outlines[0],
        *[f"Own{n}" for n in range(1, 5)],
        *below_threshold_outlines,
    ]
    assert_rows_equal(
        result_df.select("doc_id", "clean_text"), add_ids(map(page, expected_outlines))
    )


@pytest.mark.parametrize("rare_limit", [1, 10**9])
def test_removes_moved_and_repeated_blocks_for_any_rare_limit(rare_limit):
    cases = [
        ("H A B C", "H A B C"),
        ("H D H", "D"),
        ("C E A B", "E"),
        ("F R R G", "F R R G"),
        ("G I R J R K R F", "I J K"),
    ]
    docs_df = make_dataframe(add_ids(page(text) for text, _ in cases), DOCS_SCHEMA)

    result_df = remove_duplicate_lines(docs_df, rare_limit=rare_limit)

    assert_rows_equal(
        result_df.select("doc_id", "clean_text"),
        add_ids(page(retained) for _, retained in cases),
    )


def test_empty_input_returns_empty_output():
    assert remove_duplicate_lines(make_dataframe([], DOCS_SCHEMA)).isEmpty()


def test_sample_documents_keep_first_occurrences_and_drop_nearly_all_duplicates(
    spark, sample_dir
):
    cleaned = dict(
        collect_rows(
            deduplicated_lines(spark, sample_dir).select("doc_id", "clean_text")
        )
    )

    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert {
        doc_id: get_non_empty_lines(text) for doc_id, text in cleaned.items()
    } == reference_deduplicate_lines(docs)
    seen, duplicate_chars, missed_chars = set(), 0, 0
    for doc_id, text in sorted(docs):
        before, after = (
            list(filter(None, version.split("\n")))
            for version in (text, cleaned[doc_id])
        )
        assert [line for line in after if line not in seen] == [
            line for line in before if line not in seen
        ]
        duplicate_chars += sum(len(line) for line in before if line in seen)
        # Short lines and additional repeats within the same document are retained by design.
        missed_lines = [
            line
            for line in after
            if line in seen and len(line) >= 40 and before.count(line) == 1
        ]
        missed_chars += sum(map(len, missed_lines))
        seen.update(before)
    assert missed_chars < 0.005 * duplicate_chars
