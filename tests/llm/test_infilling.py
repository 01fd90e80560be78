"""Tests for the block Fenwick tree and fill-in-the-middle (FIM) examples. All texts are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlift.llm.fenwick import CODE_POINT, LINE, UNITS, WORD, BlockFenwickTree
from basketlift.llm.infilling import Sentinels, apply_fill_in_middle, restore_text
from basketlift.llm.queries import infilling_examples
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    add_ids,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_rows

UNIT_PATTERNS = {CODE_POINT: r".", WORD: r"\S+\s*|\s+", LINE: r"[^\n]*\n|[^\n]+"}


def split_into_units(text: str, unit: str) -> list[str]:
    return re.findall(UNIT_PATTERNS[unit], text, re.ASCII | re.DOTALL)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id: int | None, text: str, unit: str = CODE_POINT) -> tuple:
    """Compute the expected (n_units, form, prefix_chars, middle_chars, fim_text) using Python slicing."""
    doc_hash = digest(f"1:{'' if doc_id is None else doc_id}")
    units = split_into_units(text, unit)
    first_draw, second_draw, rate_draw, order_draw = (
        int(doc_hash[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or rate_draw % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if order_draw % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("a é€😀\n", max_size=30), max_size=5),
    st.sampled_from(UNITS),
    st.integers(1, 9),
)
def test_fenwick_tree_counts_and_locates_units_for_any_block_size(
    texts, unit, block_bytes
):
    tree = BlockFenwickTree([text.encode() for text in texts], unit, block_bytes)

    units = [split_into_units(text, unit) for text in texts]
    counts = [[0, *accumulate(map(len, sequences))] for sequences in (units, texts)]
    starts = [
        0,
        *accumulate(len(segment) for doc_units in units for segment in doc_units),
    ]
    assert tree.counts_before(tree.bounds).tolist() == counts
    assert tree.points_before(np.arange(len(starts))).tolist() == starts


@pytest.mark.parametrize("unit", UNITS)
def test_edge_case_rows_match_reference_and_round_trip(unit):
    texts = [
        None,
        "",
        " ",
        "x",
        "has <M> in it",
        "<P",
        "<<S<M",
        "P>S>M>",
        "é😀\r\n\0 𝒳\n\n end ",
    ] * 12
    long_text = "zwölf 😀 Boxkämpfer\n" * 100_000
    rows = [
        *add_ids(texts),
        (500, long_text),
        (500, long_text),
        (None, "no id at all"),
        (-7, "below zero"),
    ]

    result_df = apply_fill_in_middle(
        make_df_with_extra_columns(rows, DOCS_SCHEMA, "form", "_cuts"), unit=unit
    )

    output_cols = [
        "doc_id",
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "fim_text",
    ]
    expected = [
        (doc_id, *reference_infill(doc_id, text or "", unit), text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.select(*output_cols, restore_text(F.col("fim_text"), F.col("form"))),
        expected,
    )
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    assert_extra_columns_preserved(result_df)


def test_sentinels_percentages_and_seed_are_configurable():
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    docs_df = make_dataframe(add_ids(["a <P> b c d e"] * 20), DOCS_SCHEMA)

    result_dfs = [
        apply_fill_in_middle(
            docs_df, percent=100, spm_percent=100, seed=n, sentinels=sentinels
        )
        for n in (1, 2)
    ]

    restored_col = restore_text(F.col("fim_text"), F.col("form"), sentinels)
    first, second = (
        collect_rows(result_df.select("fim_text", restored_col))
        for result_df in result_dfs
    )
    assert all(
        output.startswith("<|suf|>") and text == "a <P> b c d e"
        for output, text in first + second
    )
    assert first != second


@pytest.mark.parametrize(
    "marks", [("", "b", "c"), ("a", "a", "c"), ("ab", "bc", "d"), ("aa", "b", "c")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        Sentinels(*marks)


def test_empty_input_returns_empty_output():
    assert apply_fill_in_middle(make_dataframe([], DOCS_SCHEMA)).isEmpty()


def test_sample_documents_match_reference_without_shuffle(spark, sample_dir):
    result_df = infilling_examples(spark, sample_dir)

    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        *split_metadata, output = reference_infill(doc_id, text or "")
        expected.append((doc_id, *split_metadata, digest(output), digest(text or "")))
    assert_rows_equal(result_df, expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
