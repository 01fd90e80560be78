"""Linear models that are fitted on the cluster, saved as small tables and scored as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.sources.dataset import Dataset


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column. The intercept is None if there was no training data."""

    intercept: float | None
    slopes: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the linear prediction, or null if the model could not be trained."""
        terms = [F.col(name) * slope for name, slope in self.slopes.items()]
        return sum(terms, F.lit(self.intercept).cast("double"))

    def probability(self) -> Column:
        """Apply the logistic function to the linear prediction."""
        return 1 / (1 + F.exp(-self.prediction()))

    def to_places(self, decimals: int) -> LinearModel:
        """Return a copy with rounded coefficients, as their last digits vary with task completion order."""
        slopes = {name: round(slope, decimals) for name, slope in self.slopes.items()}
        return LinearModel(self.intercept and round(self.intercept, decimals), slopes)

    def save(self, dataset: Dataset, name: str) -> None:
        """Overwrite the table `name` with this model as a single row, for scoring later weeks."""
        model_df = dataset.spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).cast("double").alias("intercept"),
            F.lit(list(self.slopes)).cast("array<string>").alias("inputs"),
            F.lit(list(self.slopes.values())).cast("array<double>").alias("slopes"),
        )
        dataset.replace(name, model_df)

    @classmethod
    def load(cls, dataset: Dataset, name: str) -> LinearModel:
        """Load a model written by `save`."""
        row = dataset.read(name).first()
        return cls(row.intercept, dict(zip(row.inputs, row.slopes)))


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float = 0.0
) -> LinearModel:
    """Fit a ridge regression in one pass, minimising MSE plus `penalty` times the squared coefficients.

    MLlib scales its ridge penalty by the label's standard deviation and rejects a constant label, so the
    normal equations are solved on the driver from covariances aggregated in Spark.
    """
    columns = [*feature_cols, label_col]
    means, covariances = df.agg(
        F.array(*[F.expr(f"avg(double({name}))") for name in columns]),
        F.array(*[F.covar_pop(x, y) for x in feature_cols for y in columns]),
    ).first()
    if means[-1] is None:
        return LinearModel(None, {})
    cov = np.reshape(covariances, (len(feature_cols), len(columns)))
    slopes = np.linalg.lstsq(
        cov[:, :-1] + penalty * np.eye(len(feature_cols)), cov[:, -1]
    )[0]
    return LinearModel(
        float(means[-1] - slopes @ means[:-1]), dict(zip(feature_cols, slopes.tolist()))
    )


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> LinearModel:
    """Minimise mean log loss plus `penalty` times the squared coefficients, without standardising features."""
    if df.isEmpty():
        return LinearModel(None, {})
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(
        df.select(*feature_cols, F.col(label_col).cast("double").alias("label"))
    )
    estimator = LogisticRegression(
        family="binomial", regParam=2 * penalty, standardization=False, tol=1e-10
    )
    model = estimator.fit(assembled)
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
