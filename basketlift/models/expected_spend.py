"""Weekly spend models: expected spend without ads, and the incremental spend from ads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.segments import TIER_COLUMNS, segment_tiers
from basketlift.models.linear import LinearModel, fit_least_squares
from basketlift.operators.ranks import compute_percentile_ranks
from basketlift.plans.scope import FULL_SCOPE, Scope, whole_period
from basketlift.plans.study import Study
from basketlift.sources.dataset import Dataset
from basketlift.sources.schemas import PLACEHOLDER_IDS
from basketlift.sources.scratch import materialize
from basketlift.stages.cohorts import with_earlier_spend
from basketlift.stages.spend import SPEND_FEATURES, add_outcome

BASELINE_MODEL = "expected_spend_model"
UPLIFT_MODELS = {"spend_with_ads": "is_target", "spend_without_ads": "NOT is_target"}
UPLIFT_QUALITY_TABLE = "uplift_model_quality"
L2_PENALTY = 0.001

_HOLDOUT_MODULUS = 5
_UPLIFT_FEATURE_COLUMNS = [*SPEND_FEATURES, *TIER_COLUMNS, "has_tiers"]


def train_expected_spend(outcomes: DataFrame, dataset: Dataset) -> LinearModel:
    """Fit and save a model that predicts the controls' `outcome` from their prior spend."""
    model = fit_least_squares(
        outcomes.filter("NOT is_target"), list(SPEND_FEATURES), "outcome", L2_PENALTY
    )
    model.save(dataset, BASELINE_MODEL)
    return model


def estimate_lift_over_baseline(
    cohorts: DataFrame, week_spend: DataFrame, dataset: Dataset
) -> DataFrame:
    """Fit and save a baseline model on the controls, and return each target's actual minus expected spend."""
    outcomes = materialize(add_outcome(cohorts, week_spend))
    model = train_expected_spend(outcomes, dataset)
    return (
        outcomes.filter("is_target")
        .withColumn("expected_spend", model.prediction())
        .selectExpr(
            "ref_dt",
            "crn",
            "double(outcome) AS actual_spend",
            "expected_spend",
            "actual_spend - expected_spend AS lift",
        )
    )


@whole_period
def regression_adjusted_lift(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Compare each treated customer's spend with the expected spend of controls with the same history."""
    study = scope.study(spark, data_dir)
    return estimate_lift_over_baseline(
        study.cohorts, study.week_spend, Dataset.at(spark, dataset)
    )


def score_uplift(
    training_data: DataFrame, customers: DataFrame, dataset: Dataset
) -> DataFrame:
    """Fit and save one spend model per cohort, and score `uplift` as the difference in their predictions.

    `training_data` must have `is_target` and `outcome` columns. `decile` 1 has the highest uplift. A fifth
    of the customers are held out, and each model's holdout RMSE is saved along with the standard deviation
    of holdout spend as a baseline.
    """
    training_data = materialize(_with_tier_features(training_data))
    predictions = {}
    metrics = []
    is_holdout = F.pmod(F.xxhash64("crn"), F.lit(_HOLDOUT_MODULUS)) == 0
    for name, cohort_filter in UPLIFT_MODELS.items():
        cohort = training_data.filter(cohort_filter)
        model = fit_least_squares(
            cohort.filter(~is_holdout), _UPLIFT_FEATURE_COLUMNS, "outcome", L2_PENALTY
        )
        model.save(dataset, f"{name}_model")
        predictions[name] = model.prediction()
        model_metrics = cohort.filter(is_holdout).agg(
            F.lit(name).alias("model"),
            F.count("*").alias("test_rows"),
            F.sqrt(F.avg((model.prediction() - F.col("outcome")) ** 2)).alias("rmse"),
            F.stddev_pop("outcome").alias("baseline_rmse"),
        )
        metrics.append(model_metrics)
    dataset.replace(UPLIFT_QUALITY_TABLE, reduce(DataFrame.union, metrics))
    scored = materialize(
        _with_tier_features(customers)
        .withColumns(predictions)
        .selectExpr(
            "ref_dt",
            "crn",
            *predictions,
            "spend_with_ads - spend_without_ads AS uplift",
        )
    )
    decile_expr = (
        "if(uplift IS NULL, NULL, int(10 - (10 * point[0] - 1) div scale[0])) AS decile"
    )
    return compute_percentile_ranks(scored, ["ref_dt"], ["uplift"]).selectExpr(
        *scored.columns, decile_expr
    )


def get_next_week_customers(study: Study) -> DataFrame:
    """Return features for all customers with a purchase or a score, as of the week after the last sales."""
    next_week = study.week_spend.select(F.date_add(F.max("ref_dt"), 7)).scalar()
    customers = (
        study.segments.select("crn", F.struct("ref_dt", "cvm").alias("score"))
        .unionByName(study.week_spend.select("crn"), allowMissingColumns=True)
        .filter(~F.col("crn").isin(*PLACEHOLDER_IDS))
        .groupBy("crn")
        .agg(F.max("score").cvm.alias("cvm"))
        .withColumn("ref_dt", next_week)
    )
    return with_earlier_spend(customers, study.spend_history)


@whole_period
def customer_uplift_scores(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Score each customer's expected uplift from responding to search ads next week, for targeting."""
    # Use the same feature definitions for both cohorts, or the models would learn the difference in definitions.
    study = scope.with_settings(uniform_features=True).study(spark, data_dir)
    training_data = add_outcome(study.cohorts, study.week_spend)
    return score_uplift(
        training_data, get_next_week_customers(study), Dataset.at(spark, dataset)
    )


def _with_tier_features(customers: DataFrame) -> DataFrame:
    tiered = customers.withColumns(segment_tiers())
    flagged = tiered.withColumn(
        "has_tiers", F.col("cvm_value").isNotNull().cast("double")
    )
    return flagged.fillna(0.0, list(TIER_COLUMNS))
