"""Build a cleaned, deduplicated, domain-mixed and tokenised training corpus from raw documents.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and processes
the full output of the previous stage. All but the last preserve the input columns. Each stage handles
nulls, duplicate rows and empty input as documented by its operator, and does not truncate long texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.llm.bpe import encode_texts
from basketlift.llm.columns import WORD_PATTERN, text_or_empty
from basketlift.llm.lines import remove_duplicate_lines
from basketlift.llm.mixing import fit_domain_mix
from basketlift.llm.quality import apply_quality_rules
from basketlift.llm.queries import (
    DOMAIN_WEIGHTS,
    fit_corpus_classifier,
    load_corpus_vocabulary,
)
from basketlift.llm.simhash import drop_near_duplicates
from basketlift.llm.tables import read_table
from basketlift.sources.scratch import materialize_table

MIN_ORIGINAL_SHARE = 0.4


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines and documents that fail the quality rules."""
    return _apply_text_cleaner(
        docs, lambda texts: apply_quality_rules(texts).filter("kept")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks duplicated from an earlier document, and drop documents left with too little text.

    Otherwise a near duplicate would shrink to its few changed lines and go undetected in the next stage.
    """
    has_enough_text = F.length("clean_text") >= MIN_ORIGINAL_SHARE * F.length("text")
    should_keep = (F.col("n_removed_lines") == 0) | (
        F.col("clean_text").rlike(WORD_PATTERN) & has_enough_text
    )
    return _apply_text_cleaner(
        docs, lambda texts: remove_duplicate_lines(texts).filter(should_keep)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each domain's token share matches its weight.

    Tokens are counted with the last stage's tokeniser, since tokens per word vary by language.
    """
    classifier = fit_corpus_classifier(docs, read_table(spark, sf_dir, "labels"))
    encoded_docs = encode_texts(
        docs.select("doc_id", "text"), load_corpus_vocabulary(), packed=True
    )
    n_tokens = F.expr("octet_length(token_ids) div 4")
    return fit_domain_mix(
        encoded_docs, classifier, DOMAIN_WEIGHTS, n_tokens=n_tokens
    ).resample(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and whether the IDs decode back to its text."""
    encoded_docs = encode_texts(
        docs.select("doc_id", "lang", "source", "text"),
        load_corpus_vocabulary(),
        decode=True,
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    round_trip = (F.col("decoded") == text_or_empty("text").cast("binary")).alias(
        "round_trip"
    )
    return encoded_docs.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, round_trip
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("domain_mixing", mix_domains),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def _apply_text_cleaner(
    docs: DataFrame, cleaner: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that `cleaner` keeps, with `text` replaced by `clean_text` and `n_chars` updated.

    Each input row is packed into a struct so that the cleaner's output columns cannot overwrite its columns.
    """
    cleaned_docs = cleaner(docs.select("doc_id", "text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col("clean_text"))
    row = row.withField("n_chars", F.length("clean_text").cast("long"))
    return cleaned_docs.select(row.alias("row")).select("row.*")
