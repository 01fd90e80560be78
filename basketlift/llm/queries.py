"""Queries that apply the operators, with production settings, to the corpus tables in a directory."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.llm.bpe import encode_texts, read_ranks
from basketlift.llm.chat import format_conversations
from basketlift.llm.columns import text_or_empty, split_words
from basketlift.llm.domains import (
    MAX_TRAINING_ROWS,
    DomainClassifier,
    fit_domain_classifier,
)
from basketlift.llm.infilling import apply_fill_in_middle, restore_text
from basketlift.llm.lines import remove_duplicate_lines
from basketlift.llm.mixing import fit_domain_mix
from basketlift.llm.negatives import mine_hard_negatives
from basketlift.llm.passages import remove_repeated_passages
from basketlift.llm.pii.candidates import BASE_KINDS, KINDS
from basketlift.llm.pii.examples import generate_synthetic_examples
from basketlift.llm.pii.model import SpanModel, fit_span_model
from basketlift.llm.pii.redaction import redact_pii
from basketlift.llm.quality import apply_quality_rules
from basketlift.llm.search import top_k
from basketlift.llm.simhash import find_near_duplicate_groups
from basketlift.llm.substrings import remove_repeated_substrings
from basketlift.llm.tables import read_table, stratified_sample
from basketlift.llm.tool_arguments import Schema
from basketlift.llm.urls import ALLOW, BLOCK, apply_url_rules, build_rule_table
from basketlift.llm.vectors import is_finite
from basketlift.sources.scratch import materialize_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
LOW_QUALITY = "low_quality"
# Target share of tokens from high-quality text in each language.
DOMAIN_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2, LOW_QUALITY: 0.0}
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def personal_data_spans(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's base span counts and digest, and all of its spans as `kind:start:end`.

    The span model is loaded from `model_path` if given, and otherwise fitted on synthetic examples.
    """
    model = (
        SpanModel.load(spark, model_path)
        if model_path
        else fit_span_model(generate_synthetic_examples(spark))
    )
    redacted_df = redact_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model
    )

    def format_spans(spans: Column) -> Column:
        def with_sort_key(span: Column) -> Column:
            entry = F.format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ).alias("entry")
            return F.struct(
                F.array_position(F.lit(list(KINDS)), span["kind"]), span["start"], entry
            )

        return F.concat_ws(
            ",", F.sort_array(F.transform(spans, with_sort_key))["entry"]
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    base_spans = F.filter("pii_spans", lambda span: span["base"])
    return redacted_df.select(
        "doc_id",
        *[count_spans(base_spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posterior, and its sampling rate and copy count for the target mix."""
    docs = read_table(spark, data_dir, "documents")
    mix = fit_domain_mix(
        docs,
        fit_corpus_classifier(docs, read_table(spark, data_dir, "labels")),
        DOMAIN_WEIGHTS,
    )
    posterior_columns = [
        F.coalesce(F.try_element_at("posterior", F.lit(domain)), F.lit(0.0)).alias(
            f"p_{domain}"
        )
        for domain in DOMAIN_WEIGHTS
    ]
    return mix.table().select(
        "doc_id", "n_tokens", *posterior_columns, "rate", "copies"
    )


def conversation_records(
    spark: SparkSession, data_dir: str, tools: Mapping[str, Schema] | None = None
) -> DataFrame:
    """Return each stored conversation as canonical JSON, validating any tool calls against `tools`."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), tools or {}
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by inner product, with components quantised to 1/256."""
    quantised = F.transform(
        "embedding", lambda value: F.floor(256 * value.cast("double"))
    )
    finite_df = read_table(spark, data_dir, "embeddings").filter(is_finite("embedding"))
    vectors = finite_df.withColumn("embedding", quantised)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much the line rules remove, and whether it is kept."""
    quality_df = apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_removed_lines = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", n_removed_lines, "lost_share"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the best-matching rule, and whether the page is allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, build_rule_table(spark, URL_RULES)).drop("url")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(
        docs, load_corpus_vocabulary(tokenizer_dir), packed=True, decode=True
    ).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4 AS n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the blocks of lines duplicated from an earlier document."""
    deduplicated_df = remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed_chars = (F.length(text_or_empty("text")) - F.length("clean_text")).cast(
        "long"
    )
    return deduplicated_df.select(
        "doc_id",
        "n_removed_lines",
        n_removed_chars.alias("n_removed_chars"),
        "clean_text",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated substrings of 200+ bytes, and a digest of the remainder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_substrings(docs, window=200)
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in previously seen 20-word windows, and a digest of the remainder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_passages(docs, window=20).withColumn(
        "kept", split_words(F.col("clean_text"))
    )
    return deduplicated_df.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle form and split points, with digests of the output and restored text."""
    examples = apply_fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("fim_text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training triplets for every 100th vector, using the stored labels as they are."""
    return build_embedding_triplets(read_table(spark, data_dir, "embeddings"))


def build_embedding_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five positives for every 100th vector, each with ten negatives at 30% to 90% of the positive's score."""
    anchors = embeddings.filter("vec_id % 100 = 0")
    return mine_hard_negatives(
        anchors, embeddings, positives=5, negatives=10, band=(0.3, 0.9), steps=256
    )


def fit_corpus_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DomainClassifier:
    """Fit a classifier for the `DOMAIN_WEIGHTS` domains on at most `max_rows` quality-labelled documents.

    The domain is the document's language if it is labelled as good, and `LOW_QUALITY` if labelled as bad.
    """
    quality_df = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    domain = (
        F.when(F.col("quality") == 0, LOW_QUALITY)
        .otherwise(F.col("lang"))
        .alias("domain")
    )
    domains_df = (
        docs.select("doc_id", "lang")
        .join(quality_df, "doc_id")
        .select("doc_id", domain)
    )
    known_domains_df = materialize_table(
        domains_df.filter(F.col("domain").isin(*DOMAIN_WEIGHTS)).distinct()
    )
    sample_df = F.broadcast(
        stratified_sample(known_domains_df, max_rows, "domain", "doc_id")
    )
    labelled_df = materialize_table(
        docs.select("doc_id", "text").join(sample_df, "doc_id")
    )
    return fit_domain_classifier(labelled_df, DOMAIN_WEIGHTS, max_rows)


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
