"""Predict the probability that an ad click converts to a purchase, using features known at click time."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.timeline import DAY, utc_date
from basketlift.models.linear import fit_logistic
from basketlift.operators.bands import Band, with_coverage_flags
from basketlift.operators.ranks import compute_roc_auc
from basketlift.operators.running import state_at
from basketlift.plans.scope import FULL_SCOPE, Scope, whole_period
from basketlift.sources.dataset import Dataset
from basketlift.sources.scratch import materialize
from basketlift.stages.attribution import add_click_instant, add_purchase_instant
from basketlift.stages.purchases import aggregate_by_customer

log = logging.getLogger(__name__)

MODEL = "click_conversion_model"
QUALITY = "click_conversion_quality"
L2_PENALTY = 0.001
LOOKBACK_DAYS = (8, 56, 182)

_BASELINE_FEATURE = "log_baskets_56d"
_FEATURE_COLUMNS = [
    *[f"log_baskets_{days}d" for days in LOOKBACK_DAYS],
    "log_days_away",
]


def with_shopping_history(clicks: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add point-in-time basket count and recency features, using only baskets before the click's `at`.

    Each lookback count is the difference between the cumulative basket counts at two timestamps.
    """
    click_times = clicks.selectExpr("crn", "at AS clicked_at").distinct()
    as_of_times = click_times.withColumn(
        "days", F.explode(F.lit([0, *LOOKBACK_DAYS]))
    ).withColumn("at", F.expr(f"clicked_at - days * {DAY} - 1"))
    basket_events = baskets.selectExpr("crn", "at", "1 AS so_far", "at AS latest")
    count_features = [
        F.expr(
            f"log1p(max(so_far) - max(if(days = {days}, so_far, 0))) AS log_baskets_{days}d"
        )
        for days in LOOKBACK_DAYS
    ]
    recency_days = f"least((clicked_at - max(latest)) / {DAY}, {max(LOOKBACK_DAYS)})"
    history = (
        state_at(
            as_of_times, basket_events, ["crn"], sums=["so_far"], maxima=["latest"]
        )
        .groupBy("crn", "clicked_at")
        .agg(*count_features, F.expr(f"log1p({recency_days}) AS log_days_away"))
    )
    return clicks.join(history.withColumnRenamed("clicked_at", "at"), ["crn", "at"])


def score_clicks(
    clicks: DataFrame, baskets: DataFrame, band: Band, test_from: date, dataset: Dataset
) -> DataFrame:
    """Train on clicks whose attribution window (`band`) closes before `test_from`, and score every click.

    Saves the model and its test AUC, along with the AUC of a baseline that uses only the eight-week
    basket count. If there is no training data, every score is 0.5.
    """
    click_events = add_click_instant(clicks)
    purchases = materialize(add_purchase_instant(baskets).select("crn", "at"))
    labelled = with_coverage_flags(
        click_events, purchases, ["crn"], band.reverse, converted=F.lit(True)
    )
    features_df = materialize(with_shopping_history(labelled, purchases))

    outcome_known = utc_date(F.timestamp_micros(F.col("at") + band.closes)) < test_from
    model = fit_logistic(
        features_df.filter(outcome_known), _FEATURE_COLUMNS, "converted", L2_PENALTY
    ).to_places(3)
    model.save(dataset, MODEL)
    scored = features_df.withColumns(
        {
            "is_test": utc_date("time_utc") >= test_from,
            "score": F.coalesce(model.probability(), F.lit(0.5)),
            "log_odds": model.prediction(),
        }
    )
    test_scores = scored.filter("is_test").selectExpr(
        "converted",
        f"stack(2, 'model', log_odds, 'baseline', {_BASELINE_FEATURE}) AS (ranking, score)",
    )
    auc_df = compute_roc_auc(test_scores, ["ranking"], "score", "converted")
    log.info(
        "click conversion AUC: %s", dict(dataset.replace(QUALITY, auc_df).collect())
    )
    return scored.select(*clicks.columns, "is_test", "converted", "score")


@whole_period
def click_conversion_scores(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2025, 1, 13),
    dataset: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Return each resolved click with its predicted conversion probability and observed outcome."""
    study = scope.unstored().study(spark, data_dir)
    output = Dataset.at(spark, dataset)
    clickers = study.holders.join(study.resolved_clicks.select("crn").distinct(), "crn")
    baskets = aggregate_by_customer(study.lines, clickers, "start_txn_time")
    return score_clicks(study.resolved_clicks, baskets, study.band, test_from, output)
