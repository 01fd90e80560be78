"""Ad response propensity model, with propensity score matching and weighting."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.models.linear import LinearModel, fit_logistic
from basketlift.operators.nearest import NearestNeighbourJoin
from basketlift.plans.scope import FULL_SCOPE, Scope, whole_period
from basketlift.sources.dataset import Dataset
from basketlift.stages.matching import RANK_COLUMNS
from basketlift.stages.spend import add_outcome

PROPENSITY_MODEL = "response_propensity_model"
L2_PENALTY = 0.0005

# Scores are scaled to integers for comparison, at about the precision of a double near 1.
_SCORE_SCALE = 2**52


def train_propensity(ranks: DataFrame, dataset: Dataset) -> LinearModel:
    """Fit and save a single propensity model on the ranked features of all weeks."""
    model = fit_logistic(ranks, list(RANK_COLUMNS.values()), "is_target", L2_PENALTY)
    model.save(dataset, PROPENSITY_MODEL)
    return model


def score_propensity(ranks: DataFrame, dataset: Dataset) -> DataFrame:
    """Train the propensity model on all rows and return their in-sample scores."""
    model = train_propensity(ranks, dataset)
    return ranks.select(
        "ref_dt", "crn", "is_target", model.probability().alias("propensity")
    )


@whole_period
def response_propensity(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Estimate each customer's probability of being a responder rather than a control from spend and segment."""
    return score_propensity(
        scope.study(spark, data_dir).ranks, Dataset.at(spark, dataset)
    )


def match_on_score(scores: DataFrame) -> DataFrame:
    """Match each target to the control in the same week with the closest `propensity`."""
    points = scores.selectExpr(
        "*",
        "crn AS id",
        f"array(bigint(propensity * {_SCORE_SCALE})) AS point",
        f"array({_SCORE_SCALE}L) AS scale",
    )
    nearest_join = NearestNeighbourJoin(["ref_dt"], [Fraction(1)])
    controls = scores.selectExpr("ref_dt", "crn AS crn_0", "propensity AS propensity_0")
    return (
        nearest_join(points.filter("is_target"), points.filter("NOT is_target"))
        .selectExpr("ref_dt", "id AS crn", "neighbour AS crn_0")
        .join(controls, ["ref_dt", "crn_0"])
        .join(scores, ["ref_dt", "crn"])
        .select("ref_dt", "crn", "crn_0", "propensity", "propensity_0")
    )


@whole_period
def propensity_match(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Match each treated customer to the control with the closest estimated propensity score."""
    return match_on_score(response_propensity(spark, data_dir, dataset, scope))


def weight_by_odds(scores: DataFrame, week_spend: DataFrame) -> DataFrame:
    """Compare the targets' weekly mean spend with the odds-weighted mean spend of all controls."""
    odds = F.expr("if(is_target, NULL, propensity / (1 - propensity))")
    return (
        add_outcome(scores.withColumn("weight", odds), week_spend)
        .groupBy("ref_dt")
        .agg(
            F.expr("count_if(is_target) AS targets"),
            F.expr("count_if(NOT is_target) AS controls"),
            F.expr("avg(if(is_target, double(outcome), NULL)) AS target_mean"),
            F.expr("try_divide(sum(weight * outcome), sum(weight)) AS control_mean"),
            F.expr(
                "try_divide(pow(sum(weight), 2), sum(weight * weight)) AS effective_controls"
            ),
        )
        .filter("targets > 0 AND controls > 0")
        .withColumn("mean_lift", F.col("target_mean") - F.col("control_mean"))
    )


@whole_period
def propensity_weighted_lift(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Estimate weekly lift over all controls, weighting each by its estimated odds of being a responder."""
    study = scope.study(spark, data_dir)
    return weight_by_odds(
        score_propensity(study.ranks, Dataset.at(spark, dataset)), study.week_spend
    )
