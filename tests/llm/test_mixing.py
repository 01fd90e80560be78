"""Tests for the domain classifier on held-out documents and for fitting sampling rates to target weights."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlift.llm.domains import fit_domain_classifier
from basketlift.llm.mixing import fit_domain_mix
from basketlift.llm.queries import DOMAIN_WEIGHTS, LOW_QUALITY, domain_mix
from basketlift.llm.tables import stratified_sample
from tests.llm.support import (
    DOCS_SCHEMA,
    make_df_with_extra_columns,
    add_ids,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe

LABELLED_SCHEMA = "text string, domain string"


def make_domain_text(seed: int, *domains: str) -> str:
    """Generate random text from a small synthetic vocabulary for each given domain."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(domains)}{rng.randrange(40)}" for _ in range(rng.randint(20, 80))
    )


DOC_DOMAINS = [["web"]] * 280 + [["code"], ["law"], ["web", "law"]] * 60
CORPUS = [make_domain_text(n, *domains) for n, domains in enumerate(DOC_DOMAINS)]


@pytest.fixture(scope="module")
def classifier():
    rows = [
        (make_domain_text(-n, domain), domain)
        for n in range(30)
        for domain in ("web", "code", "law", "other")
    ]
    labelled_df = make_dataframe([*rows, (None, "web"), ("x", None)], LABELLED_SCHEMA)
    return fit_domain_classifier(labelled_df, ["web", "code", "law", "art"])


def compute_expected_tokens(rows: list, domain: str) -> float:
    return sum(row.rate * row.n_tokens * row.posterior[domain] for row in rows)


def test_expected_tokens_meet_targets_with_soft_domain_membership(classifier):
    rows = [*add_ids(CORPUS), (0, CORPUS[0]), (None, None), (-1, "")]
    docs_df = make_df_with_extra_columns(
        rows, DOCS_SCHEMA, "rate", "words", "features", "carried"
    )

    mix = fit_domain_mix(
        docs_df,
        classifier,
        {"web": 2, "code": 1, "law": 1, "art": 5},
        total_tokens=20_000,
    )

    mix_rows = mix.table().collect()
    assert classifier.domains == ("code", "law", "web") and len(mix_rows) == len(rows)
    totals = [
        compute_expected_tokens(mix_rows, domain) for domain in classifier.domains
    ]
    assert totals == pytest.approx([5000, 5000, 10_000], abs=20)
    assert sum(0.2 < row.posterior["law"] < 0.8 for row in mix_rows) > 20
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in mix_rows)
    assert sum(row.copies * row.n_tokens for row in mix_rows) == pytest.approx(
        20_000, rel=0.06
    )
    resampled_df = mix.resample(docs_df)
    assert_rows_equal(
        resampled_df.select("doc_id"),
        [(row.doc_id,) for row in mix_rows for _ in range(row.copies)],
    )
    assert resampled_df.dtypes == docs_df.dtypes


def test_upsamples_rare_domain_to_target_weight(classifier):
    docs_df = make_dataframe(
        add_ids(make_domain_text(n, "web" if n % 100 else "law") for n in range(500)),
        DOCS_SCHEMA,
    )

    mix_rows = (
        fit_domain_mix(docs_df, classifier, {"web": 0.8, "law": 0.2}).table().collect()
    )

    total_tokens = sum(row.n_tokens for row in mix_rows)
    assert (
        sum(row.n_tokens * row.posterior["law"] for row in mix_rows)
        < 0.015 * total_tokens
    )
    shares = [
        compute_expected_tokens(mix_rows, domain) / total_tokens
        for domain in ("web", "law")
    ]
    assert shares == pytest.approx([0.8, 0.2], abs=1e-3)


def test_custom_token_counts_override_word_counts(classifier):
    docs_df = make_dataframe(
        add_ids(make_domain_text(n, "web" if n % 2 else "law") for n in range(200)),
        DOCS_SCHEMA,
    )
    n_tokens = F.expr("CASE WHEN doc_id % 2 = 1 THEN 100 WHEN doc_id > 0 THEN 300 END")

    mix_rows = (
        fit_domain_mix(docs_df, classifier, {"web": 1, "law": 1}, n_tokens=n_tokens)
        .table()
        .collect()
    )

    totals = [compute_expected_tokens(mix_rows, domain) for domain in ("web", "law")]
    assert totals == pytest.approx([(100 * 100 + 99 * 300) / 2] * 2, rel=0.01)


def test_spreads_heavily_upsampled_document_across_partitions(classifier):
    docs_df = make_dataframe(
        [
            (None, make_domain_text(0, "law")),
            *add_ids(make_domain_text(n, "web") for n in range(20)),
        ],
        DOCS_SCHEMA,
    )
    mix = fit_domain_mix(
        docs_df, classifier, {"web": 1, "law": 99}, total_tokens=500_000
    )

    resampled_df = mix.resample(
        docs_df.union(make_dataframe([(-1, "not fitted")], DOCS_SCHEMA))
    )

    expected = [
        (row.doc_id,) for row in mix.table().collect() for _ in range(row.copies)
    ]
    assert_rows_equal(resampled_df.select("doc_id"), [*expected, (-1,)])
    max_partition_rows = (
        resampled_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < expected.count((None,)) / 3


def test_training_sample_includes_rare_domain():
    rows = [(make_domain_text(n, "web"), "web") for n in range(3000)] + [
        (make_domain_text(-1, "law"), "law")
    ]
    labelled_df = make_dataframe(rows, LABELLED_SCHEMA)

    sample_df = stratified_sample(labelled_df, 100, "domain", "text")

    assert_rows_equal(sample_df.groupBy("domain").count(), [("web", 94), ("law", 1)])
    assert fit_domain_classifier(
        labelled_df, ["web", "law"], most_rows=100
    ).domains == ("law", "web")


def test_raises_on_non_convergence_and_logs_unknown_domain(classifier, caplog):
    with pytest.raises(ArithmeticError, match="not converged in 1 steps"):
        fit_domain_mix(
            make_dataframe(add_ids(CORPUS), DOCS_SCHEMA),
            classifier,
            {"code": 1, "art": 1},
            max_steps=1,
        )

    assert "knows no ['art']" in caplog.text


def test_infeasible_targets_converge_to_bounded_least_squares_optimum(classifier):
    docs_df = make_dataframe(add_ids([*CORPUS, f"{CORPUS[0]} " * 400]), DOCS_SCHEMA)

    mix_rows = (
        fit_domain_mix(docs_df, classifier, {"code": 1}, max_rate=3).table().collect()
    )

    tokens = np.array(
        [
            [row.n_tokens * row.posterior[domain] for row in mix_rows]
            for domain in classifier.domains
        ]
    )
    domain_totals = tokens.sum(axis=1)
    targets = [tokens.sum(), 0, 0]
    reference_rates = np.zeros(len(mix_rows))
    # Compute the optimum independently using exact coordinate descent.
    for i in list(range(len(mix_rows))) * 100:
        slope = tokens[:, i] / domain_totals
        reference_rates[i] = np.clip(
            reference_rates[i]
            - slope @ (tokens @ reference_rates - targets) / (slope @ tokens[:, i]),
            0,
            3,
        )
    losses = [
        ((tokens @ rates - targets) ** 2 / domain_totals).sum()
        for rates in ([r.rate for r in mix_rows], reference_rates)
    ]
    assert losses[0] == pytest.approx(losses[1], rel=1e-3)
    assert {row.rate for row in mix_rows if row.posterior["code"] > 0.5} == {3}


@pytest.mark.parametrize("labels", [[], [("a", "web")]])
def test_mix_is_noop_with_fewer_than_two_labelled_domains(labels):
    trivial_classifier = fit_domain_classifier(
        make_dataframe(labels, LABELLED_SCHEMA), ["web", "law"]
    )

    rates_df = fit_domain_mix(
        make_dataframe(add_ids(["a b", None]), DOCS_SCHEMA),
        trivial_classifier,
        {"web": 1, "law": 1},
    ).table()

    assert_rows_equal(
        rates_df.select("doc_id", "n_tokens", "rate", "copies"),
        [(0, 2, 1, 1), (1, 0, 1, 1)],
    )


def test_empty_input_returns_empty_output(classifier):
    assert (
        fit_domain_mix(make_dataframe([], DOCS_SCHEMA), classifier, {"web": 1})
        .table()
        .isEmpty()
    )


def test_sample_mix_classifies_held_out_documents_and_meets_target_weights(
    spark, sample_dir
):
    mix_pdf = (
        domain_mix(spark, sample_dir)
        .withColumn("tokens", F.expr("rate * n_tokens"))
        .toPandas()
    )

    languages = [domain for domain in DOMAIN_WEIGHTS if domain != LOW_QUALITY]
    mix_pdf["lang"] = mix_pdf.doc_id.map(
        dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    )
    labelled_ids = [
        doc_id for (doc_id,) in read_stored_rows(sample_dir, "labels", "doc_id")
    ]
    held_out_pdf = mix_pdf[
        ~mix_pdf.doc_id.isin(labelled_ids) & (mix_pdf.p_low_quality < 0.5)
    ]
    predictions = held_out_pdf[[f"p_{language}" for language in languages]].idxmax(
        axis=1
    )
    assert (
        len(held_out_pdf) > 400
        and (predictions == "p_" + held_out_pdf.lang).mean() > 0.97
    )
    shares = (mix_pdf.groupby("lang").tokens.sum() / mix_pdf.tokens.sum()).to_dict()
    assert shares == pytest.approx(
        {language: DOMAIN_WEIGHTS[language] for language in languages}, abs=0.02
    )
    assert (mix_pdf.rate[mix_pdf.p_low_quality < 0.1] > 0).all()
    actual_weights = {
        domain: mix_pdf.tokens @ mix_pdf[f"p_{domain}"] / mix_pdf.n_tokens.sum()
        for domain in DOMAIN_WEIGHTS
    }
    assert actual_weights == pytest.approx(DOMAIN_WEIGHTS, abs=1e-3)
