"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from basketlift.sources.scratch import materialize
from tests.llm.support import make_df_with_extra_columns, make_random_sentence
from tests.support import make_arrow_table, assert_rows_equal, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(data_dir, documents: list[tuple]) -> str:
    labels = [(1, 1, 0), (None, None, None)]
    pq.write_table(
        make_arrow_table(documents, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int, toxic int"),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, tmp_path):
    first_text = make_random_sentence(1, 300)
    second_text = make_random_sentence(2, 300)
    texts = {
        1: f"Home | Shop | Help\n{first_text}",
        2: first_text,
        3: f"{first_text}\n{second_text}",
        4: first_text.replace(" ", "  "),
        5: "too short.",
        6: None,
        7: f"{first_text}\n{make_random_sentence(7, 60)}",
        8: "\n".join(make_random_sentence(-n, 400) for n in range(1, 300)),
        None: make_random_sentence(3, 300),
    }
    rows = [
        (doc_id, text, doc_id and "en", None, None) for doc_id, text in texts.items()
    ]
    docs_df = make_df_with_extra_columns(
        [*rows, rows[2]], DOCUMENTS_SCHEMA, "kept", "rate", "clean_text"
    )
    data_dir = write_corpus(tmp_path, rows)
    input_dtypes = docs_df.dtypes
    ids_by_stage = {}

    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs_df, data_dir)
        # A UDF that is evaluated twice would also double the Python workers on each executor.
        udf_names = re.findall(
            r"EvalPython \[(\w+)",
            result._jdf.queryExecution().optimizedPlan().toString(),
        )
        assert len(udf_names) == len(set(udf_names))
        docs_df = materialize(result)
        ids_by_stage[stage_name] = sorted(row.doc_id or 0 for row in docs_df.collect())
        assert docs_df.dtypes == input_dtypes

    assert list(ids_by_stage.values()) == [
        [0, 1, 2, 3, 3, 4, 7, 8],
        [0, 1, 3, 3, 4, 8],
        [0, 1, 3, 8],
        [0, 1, 3, 8],
    ]
    rows_by_id = {
        doc_id: values
        for doc_id, *values in collect_rows(
            docs_df.select("doc_id", "text", "n_chars", "kept")
        )
    }
    assert (rows_by_id[1], rows_by_id[3]) == (
        [first_text, len(first_text), "mine"],
        [second_text, len(second_text), "mine"],
    )
    assert rows_by_id[8][0] == texts[8]


def test_tokenise_handles_null_duplicate_and_very_long_texts(spark):
    rows = [
        (None,) * 5,
        *[(1, "é", "fr", "web", 1)] * 2,
        (2, make_random_sentence(2, 10**5), "en", "", 0),
    ]

    tokens_df = corpus_pipeline.tokenise(
        spark,
        make_df_with_extra_columns(rows, DOCUMENTS_SCHEMA, "token_ids", "decoded"),
        "/nowhere",
    )

    actual_df = tokens_df.selectExpr(
        "doc_id", "n_tokens > 0", "n_tokens >= 100000", "round_trip"
    )
    assert_rows_equal(
        actual_df,
        [
            (None, False, False, True),
            *[(1, True, False, True)] * 2,
            (2, True, True, True),
        ],
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_sample_documents_are_tokenised_with_target_language_mix(spark, sample):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sample)

    tokens_pdf = corpus_pipeline.run(spark, data_dir).drop("token_ids").toPandas()

    assert tokens_pdf.round_trip.all() and len(tokens_pdf) > 400
    language_shares = (
        tokens_pdf.groupby("lang").n_tokens.sum() / tokens_pdf.n_tokens.sum()
    )
    assert language_shares.to_dict() == pytest.approx(
        {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}, abs=0.02
    )
