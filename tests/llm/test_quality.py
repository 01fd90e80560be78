"""Tests for line and document quality filters, using handwritten cases and a Python reference."""

from __future__ import annotations

import random
import re
from collections import Counter

from basketlift.llm.quality import QualityRules, apply_quality_rules
from basketlift.llm.queries import quality_verdicts
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    add_ids,
    make_random_sentence,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    basic_counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
    )
    return (
        *basic_counts,
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 2 * num_repeated_words > len(words),
    )


def test_metrics_match_reference_on_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é",
        "😀",
        "#",
        "<",
        "\u00a0",
        "\x1c",
        " ",
        " ",
        " ",
        "\t",
        "\n",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = [
        None,
        "",
        " \n\n ",
        "a a a",
        "a a a a",
        "x\nx\nx \n",
        "go on " * 40_000,
        make_random_sentence(1, 60_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(60)]
    rows = [*add_ids(texts), (3, texts[3]), (None, texts[4])]

    result = apply_quality_rules(
        make_df_with_extra_columns(rows, DOCS_SCHEMA, "kept", "n_words")
    )

    assert_rows_equal(
        result.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert_extra_columns_preserved(result)


def test_removed_lines_report_the_failed_rule():
    failed_rule_by_line = {
        make_random_sentence(1, 200): None,
        "Home | Shop | About | Contact.": "navigation",
        "  Skip to content": "navigation",
        "": None,
        "Copyright 2020 Made Up Ltd. All rights reserved.": "boilerplate",
        "Made Up Ltd. All rights reserved.": "boilerplate",
        "Licensed under the Apache License, Version 2.0.": "boilerplate",
        "We use cookies to improve this site.": "boilerplate",
        "Most bakers use cookies to test a new oven.": None,
        "The court found the privacy policy misleading.": None,
        "A heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today***.": "punctuation",
        'She asked: "Is it over?"\r': None,
        "これは文です。": None,
        f"{make_random_sentence(2, 30)} trailing": None,
        f"Our privacy policy is discussed at length: {make_random_sentence(3, 60)}": None,
    }

    (row,) = apply_quality_rules(
        make_dataframe([(1, "\n".join(failed_rule_by_line))], DOCS_SCHEMA)
    ).collect()

    assert row.clean_text == "\n".join(
        line for line, rule in failed_rule_by_line.items() if rule is None
    )
    assert row.removed_lines == [
        (line_index, rule)
        for line_index, rule in enumerate(failed_rule_by_line.values())
        if rule
    ]
    assert row.kept


def test_custom_patterns_override_defaults():
    rules = QualityRules(
        notice="(?i)diritti riservati",
        notice_voice="(?i)nostri",
        menu_item=r"^Avanti\.$",
    )
    text = "Tutti i nostri diritti riservati.\nAvanti.\nAll rights reserved.\nParla di diritti riservati."

    (row,) = apply_quality_rules(
        make_dataframe([(1, text)], DOCS_SCHEMA), rules
    ).collect()

    assert row.removed_lines == [(0, "boilerplate"), (1, "navigation")]


def test_rejects_document_when_over_a_third_is_removed():
    valid_text = make_random_sentence(1, 100)
    texts = [
        valid_text,
        *(f"{valid_text}\n{'x' * (len(valid_text) // 2 + delta)}" for delta in (-2, 2)),
        make_random_sentence(1, 49),
    ]

    result = apply_quality_rules(make_dataframe(add_ids(texts), DOCS_SCHEMA)).select(
        "doc_id", "base_failed", "kept"
    )

    assert_rows_equal(
        result,
        [(0, False, True), (1, False, True), (2, False, False), (3, True, False)],
    )


def test_empty_input_returns_empty_result():
    assert apply_quality_rules(make_dataframe([], DOCS_SCHEMA)).isEmpty()


def test_sample_documents_match_reference_metrics_and_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)

    result = {
        row[0]: row[1:]
        for row in collect_rows(verdicts_df.select("doc_id", *METRIC_COLUMNS, "kept"))
    }
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert {doc_id: row[:-1] for doc_id, row in result.items()} == {
        doc_id: reference_quality_metrics(text) for doc_id, text in texts
    }
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    assert all(
        result[doc_id][-1] == quality
        for doc_id, quality in labels
        if not result[doc_id][-2]
    )
    assert not re.search(
        "Python|Exchange", verdicts_df._jdf.queryExecution().executedPlan().toString()
    )
