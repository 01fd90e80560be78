"""Tests for PII redaction: base spans against Python regexes, and the model on held-out texts.

All addresses, numbers and credentials in this module are synthetic.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from basketlift.llm import queries
from basketlift.llm.pii.examples import generate_synthetic_examples
from basketlift.llm.pii.model import SpanModel, fit_span_model
from basketlift.llm.pii.redaction import redact_pii
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    add_ids,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in reversed(re.findall("[0-9]", match[0]))]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def places(spans: list[dict]) -> set[tuple]:
    return {(span["kind"], span["start"], span["end"]) for span in spans}


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(model):
    rng = random.Random(0)
    fragments = [*"a_.@-+ ()é😀\n019", "b.c", "a@b.c", "255.", "256.", "1.2.3.4"]
    fragments += ["4111 1111 1111 1111", "+49 30 12345"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "0001.2.3.0000000000000000000255",
        "1.2.3.4.5.6.7.8",
        "é@x.y " * 3,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(200)] + [
        "😀 a@b.co " * 700
    ]
    rows = [*add_ids(texts), (2, texts[2]), (None, texts[2])]

    result = redact_pii(
        make_df_with_extra_columns(
            rows, DOCS_SCHEMA, "pii_spans", "_candidates", "f", "c"
        ),
        model,
    )

    actual = collect_rows(result.select("text", "pii_spans"))
    assert len(actual) == len(rows)
    for text, spans in actual:
        assert places(span for span in spans if span["base"]) == set(
            reference_pii_spans(text)
        )
    assert_extra_columns_preserved(result)


def test_model_redacts_pii_missed_by_regexes_without_false_positives(model):
    expected_redactions = {
        "😀\ufeff mail kim@example.org\ufeff!": "😀\ufeff mail [EMAIL]\ufeff!",
        "Write to kim [at] example [dot] org today.": "Write to [EMAIL] today.",
        "Please call (415) 555-0132 soon.": "Please call [PHONE] soon.",
        "On +1 (415) 555-0132 4111111111111111 now.": "On [PHONE] [CARD] now.",
        "Amex 3782 822463 10005 works.": "Amex [CARD] works.",
        "Pay DE89 3704 0044 0532 0130 00 today.": "Pay [IBAN] today.",
        "Her SSN is 219-09-9999.": "Her SSN is [NATIONAL_ID].",
        "The host 2001:db8::8a2e:7334 is up.": "The host [IP] is up.",
        "Set password=9f8e7d6c5b4a39281a there.": "Set password=[SECRET] there.",
    }
    non_pii_texts = [
        "Order 483920174 shipped on 2024-05-17 at 10:25:31.",
        "See commit 9f8e7d6c5b4a39281a9f8e7d6c5b4a39281a0b1c for more.",
        "ISBN 978-3-16-148410-0 covers 1990-2015.",
        "Note: nothing here is private, at least for now.",
        "primary key = customer_id",
        "token = tokens[0]",
        "password = settings.password",
    ]

    result = redact_pii(
        make_dataframe(
            add_ids([*expected_redactions, *non_pii_texts, None]), DOCS_SCHEMA
        ),
        model,
    )

    expected = {
        *expected_redactions.items(),
        *zip(non_pii_texts, non_pii_texts),
        (None, ""),
    }
    assert set(collect_rows(result.select("text", "redacted_text"))) == expected


def test_precision_recall_and_calibration_on_holdout_examples(spark, model):
    holdout_df = generate_synthetic_examples(spark, 1500, seed=1)

    result = collect_rows(redact_pii(holdout_df, model).select("spans", "pii_spans"))

    true_positives = sum(
        len(places(labeled) & places(predicted)) for labeled, predicted in result
    )
    assert true_positives > 0.95 * sum(len(labeled) for labeled, _ in result)
    assert true_positives > 0.95 * sum(len(predicted) for _, predicted in result)
    residuals = [
        span["probability"] - (places([span]) <= places(labeled))
        for labeled, predicted in result
        for span in predicted
    ]
    assert abs(sum(residuals)) < 0.03 * len(residuals)


def test_very_long_repetitive_texts_do_not_overflow_or_hang(model):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 50_000,
        "x@y" + ".z" * 100_000,
        "+1" + "(" * 300_000,
    ]

    result = redact_pii(make_dataframe(add_ids(texts), DOCS_SCHEMA), model)

    base_spans_df = (
        result.selectExpr("doc_id", "inline(pii_spans)")
        .filter("base")
        .select("doc_id", "start", "end")
    )
    assert_rows_equal(base_spans_df, [(3, 0, 200_003)])


def test_empty_input_is_accepted_for_redaction_but_rejected_for_training(spark, model):
    assert redact_pii(make_dataframe([], DOCS_SCHEMA), model).isEmpty()
    with pytest.raises(ValueError, match="true and false"):
        fit_span_model(generate_synthetic_examples(spark, 0))


def test_model_save_load_round_trip(spark, tmp_path, model):
    path = str(tmp_path / "spans.json")
    with pytest.raises(FileNotFoundError, match="no span model"):
        SpanModel.load(spark, path)

    model.save(spark, path)

    assert SpanModel.load(spark, path) == model


def test_sample_documents_match_reference(spark, sample_dir, tmp_path, model):
    model.save(spark, str(tmp_path / "spans.json"))
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))

    result = queries.personal_data_spans(
        spark, sample_dir, str(tmp_path / "spans.json")
    )

    assert not re.search(
        "Python|Exchange|UDF", result._jdf.queryExecution().executedPlan().toString()
    )
    for doc_id, *counts, digest, spans in collect_rows(result):
        text = texts.pop(doc_id)
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_pii_spans(text)
        ]
        secret_matches = re.finditer(
            r'AKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+', text
        )
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in PATTERNS
        ]
        assert digest == sha256(",".join(base_spans).encode()).hexdigest()
        assert {
            *base_spans,
            *(f"secret:{match.start()}:{match.end()}" for match in secret_matches),
        } <= set(spans.split(","))
        assert re.search("[0-9]|AKIA", text) or not spans
    assert not texts
