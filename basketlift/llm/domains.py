"""Text classifier that predicts posterior probabilities over the domains in a labelled dataset."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.llm.columns import text_or_empty, split_words
from basketlift.llm.tables import stratified_sample
from basketlift.sources.scratch import materialize

MAX_TRAINING_ROWS = 5000

_NUM_FEATURES = 2**14
_REG_PARAM = 1e-6
_MAX_ITERATIONS = 25


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression on hashed word features. `model` is None with fewer than two domains."""

    domains: tuple[str, ...]
    model: LogisticRegressionModel | None

    def classify(
        self, docs_df: DataFrame, passthrough: Column, text_column: str
    ) -> DataFrame:
        """Return `carried` (the `passthrough` value), `n_words` and the `posterior` over `domains` per row."""
        words_df = docs_df.select(
            passthrough.alias("carried"),
            split_words(text_or_empty(text_column)).alias("words"),
        )
        if self.model is None:
            scored_df = words_df.withColumn(
                "posterior", F.array_repeat(F.lit(1.0), len(self.domains))
            )
        else:
            scored_df = self.model.transform(_with_features(words_df))
            scored_df = scored_df.withColumn(
                "posterior", vector_to_array(F.col("probability"))
            )
        return scored_df.select(
            "carried", F.size("words").cast("long").alias("n_words"), "posterior"
        )


def fit_domain_classifier(
    labelled_df: DataFrame, domains: Collection[str], most_rows: int = MAX_TRAINING_ROWS
) -> DomainClassifier:
    """Train a classifier to predict `domain` from `text` on a stratified sample of at most `most_rows` rows.

    Rows with null text or a label outside `domains` are ignored. Every domain with a labelled row is
    represented in the sample, and the classifier predicts only those domains.
    """
    valid_df = labelled_df.filter(
        F.col("text").isNotNull() & F.col("domain").isin(*domains)
    )
    sample_df = materialize(
        stratified_sample(
            valid_df.select("text", "domain"), most_rows, "domain", "text"
        )
    )
    classes = sorted(
        row.domain for row in sample_df.select("domain").distinct().collect()
    )
    if len(classes) < 2:
        return DomainClassifier(tuple(classes), None)
    label = (F.array_position(F.lit(classes), F.col("domain")) - 1).cast("double")
    training_df = _with_features(
        sample_df.select(
            split_words(F.col("text")).alias("words"), label.alias("label")
        )
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=_REG_PARAM,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return DomainClassifier(
        tuple(classes),
        estimator.fit(materialize(training_df.select("features", "label"))),
    )


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=_NUM_FEATURES, binary=True
    )
    return Normalizer(inputCol="present", outputCol="features").transform(
        hashing_tf.transform(df)
    )
