"""Impute value tiers from purchase history for buyers that the value model has not scored."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.segments import SEGMENT_TIERS
from basketlift.models.linear import fit_least_squares
from basketlift.plans.scope import FULL_SCOPE, Scope, whole_period
from basketlift.sources.dataset import Dataset
from basketlift.sources.scratch import materialize
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY
from basketlift.stages.spend import build_spend_panel

log = logging.getLogger(__name__)

MODEL = "value_tier_model"
QUALITY = "value_tier_quality"
L2_PENALTY = 0.001

# Tiers rise steeply at low spend and then plateau, hence the log and square-root transforms.
_DERIVED_FEATURES = {
    "log_spend_26wk": "log1p(greatest(spend_26wk, 0))",
    "root_spend_26wk": "sqrt(greatest(spend_26wk, 0))",
    "log_spend_8wk": "log1p(greatest(spend_8wk, 0))",
    "log_active_weeks": "log1p(active_weeks)",
    "log_days_away": "log1p(least(days_since_purchase, 182))",
}
_FEATURE_COLUMNS = ["spend_26wk", "active_weeks", *_DERIVED_FEATURES]
_MAX_TIER = float(max(value for value, _ in SEGMENT_TIERS.values()))


def predict_value_tiers(
    panel: DataFrame, segments: DataFrame, test_from: date, dataset: Dataset
) -> DataFrame:
    """Train on the labelled weeks before `test_from`, and predict a tier for every row of the spend panel.

    Saves the model and its test RMSE, along with the RMSE of a linear baseline on 26-week spend.
    """
    features = materialize(
        panel.join(
            segments.select(*CUSTOMER_WEEK_KEY, "cvm_value"), CUSTOMER_WEEK_KEY, "left"
        )
        .withColumns({name: F.expr(sql) for name, sql in _DERIVED_FEATURES.items()})
        .withColumn("is_test", F.col("ref_dt") >= test_from)
    )
    training_data = features.filter("cvm_value IS NOT NULL AND NOT is_test")
    model = fit_least_squares(
        training_data, _FEATURE_COLUMNS, "cvm_value", L2_PENALTY
    ).to_places(6)
    model.save(dataset, MODEL)
    baseline = fit_least_squares(training_data, ["spend_26wk"], "cvm_value")

    prediction = model.prediction()
    clipped = (
        F.when(prediction < 0, 0.0)
        .when(prediction > _MAX_TIER, _MAX_TIER)
        .otherwise(prediction)
    )
    scored = features.withColumns(
        {"predicted_value": clipped, "baseline": baseline.prediction()}
    )
    metrics = scored.filter("cvm_value IS NOT NULL AND is_test").agg(
        F.expr("count(*) AS test_rows"),
        F.expr("sqrt(avg(pow(predicted_value - cvm_value, 2))) AS rmse"),
        F.expr("sqrt(avg(pow(baseline - cvm_value, 2))) AS baseline_rmse"),
    )
    log.info("value tier model: %s", dataset.replace(QUALITY, metrics).first())
    return scored.select(*CUSTOMER_WEEK_KEY, "is_test", "cvm_value", "predicted_value")


@whole_period
def impute_value_segments(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2025, 1, 13),
    dataset: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Predict a value tier for every buyer and week, so that unscored buyers need not be dropped."""
    study = scope.unstored().study(spark, data_dir)
    panel = build_spend_panel(study.daily_spend())
    return predict_value_tiers(
        panel, study.segments, test_from, Dataset.at(spark, dataset)
    )
