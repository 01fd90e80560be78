"""Gradient-boosted PII candidate classifier, calibrated on held-out texts and compiled to a SQL expression."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.llm.pii.candidates import KINDS, candidates
from basketlift.llm.pii.features import features
from basketlift.llm.tables import bounded_sample
from basketlift.models.linear import fit_logistic
from basketlift.sources.files import read_text, write_text
from basketlift.sources.scratch import materialize

MAX_TRAINING_TEXTS = 6000

_HOLDOUT_MODULUS = 4
_THRESHOLD_GRID = [step / 20 for step in range(1, 20)]
# A false negative costs more than a false positive, so thresholds maximise the F-score with this beta.
_RECALL_WEIGHT = 2


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression that scores the feature array `f`, with a decision threshold for each PII kind."""

    probability_sql: str
    thresholds: Mapping[str, float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single small JSON file on any file system that Spark supports."""
        write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpanModel:
        """Load a saved model. Its SQL is executed without validation, so only load trusted files."""
        if (model_json := read_text(spark, path)) is None:
            raise FileNotFoundError(f"there is no span model at {path}")
        return cls(**json.loads(model_json))


def fit_span_model(
    labelled_df: DataFrame,
    *,
    max_texts: int = MAX_TRAINING_TEXTS,
    num_trees: int = 12,
    max_depth: int = 6,
) -> SpanModel:
    """Fit a model on at most `max_texts` rows of `text` and ground-truth `spans` (`kind`, `start`, `end`).

    A candidate is a positive example if it exactly matches a ground-truth span. The trees are trained on
    three quarters of the texts. The rest are used to calibrate the margin with Platt scaling and to select
    the threshold with the best F-score for each kind. Null texts are ignored; null spans count as empty.
    """
    texts = materialize(
        bounded_sample(labelled_df.filter("text IS NOT NULL"), max_texts, "text")
    )
    is_positive = F.expr(
        "exists(spans, s -> (s.kind, s.start, s.end) = (found.kind, found.start, found.end))"
    )
    examples = materialize(
        texts.select(
            "text", "spans", F.explode(candidates(F.col("text"))).alias("found")
        )
        .filter("NOT found.base")
        .select(
            "found.kind",
            features(F.col("found")).alias("f"),
            F.coalesce(is_positive, F.lit(False)).cast("double").alias("label"),
            (F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_MODULUS)) == 0).alias(
                "held_out"
            ),
        )
    )
    if examples.select("held_out", "label").distinct().count() < 4:
        raise ValueError(
            "training and calibration each need both true and false candidates"
        )

    train_df = examples.filter("NOT held_out").select(
        array_to_vector(F.col("f")).alias("features"), "label"
    )
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=5,
        seed=0,
    )
    gbt_model = classifier.fit(train_df)
    margin_sql = " + ".join(
        f"{weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )

    margin = F.expr(f"transform(array(f), f -> {margin_sql})[0]").alias("margin")
    holdout_df = materialize(
        examples.filter("held_out").select("kind", "label", margin)
    )
    platt = fit_logistic(holdout_df, ["margin"], "label", penalty=1e-4).to_places(6)
    probability_sql = f"1 / (1 + exp(-({platt.intercept!r}D + {platt.slopes['margin']!r}D * ({margin_sql}))))"
    return SpanModel(
        probability_sql,
        _select_thresholds(holdout_df.withColumn("probability", platt.probability())),
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the subtree starting at the next line of MLlib's debug string to nested SQL `if` calls."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))!r}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(f[{feature}] <= {float(threshold)!r}D, {left_sql}, {right_sql})"


def _select_thresholds(holdout_df: DataFrame) -> dict[str, float]:
    """Select the threshold with the best F-score for each kind.

    Ties go to the threshold closest to 0.5, and kinds with no positive examples get 0.5.
    """
    prediction = (F.col("probability") >= F.col("threshold")).cast("double")
    beta_squared = _RECALL_WEIGHT**2
    true_positives = F.sum(prediction * F.col("label"))
    f_score = F.try_divide(
        (1 + beta_squared) * true_positives,
        beta_squared * F.sum("label") + F.sum(prediction),
    )
    ranking_key = F.struct("f_score", -F.abs(F.col("threshold") - 0.5), "threshold")
    best_thresholds = (
        holdout_df.withColumn("threshold", F.explode(F.lit(_THRESHOLD_GRID)))
        .groupBy("kind", "threshold")
        .agg(F.coalesce(f_score, F.lit(0.0)).alias("f_score"))
        .groupBy("kind")
        .agg(F.max_by("threshold", ranking_key))
    )
    return dict.fromkeys(KINDS, 0.5) | dict(best_thresholds.collect())
