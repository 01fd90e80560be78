"""Train models on historical weeks and batch-score later weeks with the saved models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.models import expected_spend, propensity
from basketlift.models.linear import LinearModel
from basketlift.plans.study import SearchAdStudy, Study
from basketlift.sources.dataset import Dataset
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY
from basketlift.stages.matching import get_rank_columns
from basketlift.stages.spend import add_outcome
from basketlift.weeks import Weeks

SCORES_TABLE = "customer_scores"


def train_models(study: Study, cutoff_date: date, dataset: Dataset) -> None:
    """Fit and save the propensity and expected-spend models on the weeks before `cutoff_date`."""
    is_training = F.col("ref_dt") < cutoff_date
    ranks = study.ranks
    controls = study.cohorts.filter(is_training).filter("NOT is_target")
    outcomes = add_outcome(controls, study.spend_of(controls))
    propensity.train_propensity(ranks.filter(is_training), dataset)
    expected_spend.train_expected_spend(outcomes, dataset)


def score_weeks(
    study: Study, dataset: Dataset, start_date: date = date.min
) -> DataFrame:
    """Overwrite the scores for the study's weeks from `start_date` on, and return the full scores table.

    The saved models are loaded without retraining. If either is missing, nothing is computed or written.
    """
    propensity_model, spend_model = (
        LinearModel.load(dataset, name)
        for name in (propensity.PROPENSITY_MODEL, expected_spend.BASELINE_MODEL)
    )
    pool = study.pool.filter(f"ref_dt >= DATE '{start_date}'")
    scores = pool.select(
        "*", *get_rank_columns(study.settings.matching.features)
    ).select(
        *CUSTOMER_WEEK_KEY,
        "is_target",
        propensity_model.probability().alias("propensity"),
        spend_model.prediction().alias("expected_spend"),
    )
    existing_weeks = [
        week
        for week in dataset.weeks(SCORES_TABLE)
        if week >= start_date and week in study.weeks
    ]
    dataset.replace_weeks(SCORES_TABLE, scores, existing_weeks)
    return dataset.read(SCORES_TABLE)


def score_later_weeks(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 1, 13),
    rescore_week: date = date(2025, 1, 20),
    dataset: str | None = None,
) -> DataFrame:
    """Train on the weeks before `start_date`, score the rest, rerun `rescore_week`, and return the scores."""
    study = SearchAdStudy.open(spark, data_dir)
    output = Dataset.at(spark, dataset)
    train_models(study, start_date, output)
    score_weeks(study, output, start_date)
    return score_weeks(
        SearchAdStudy(study.sources, study.settings, Weeks.of([rescore_week])), output
    )
