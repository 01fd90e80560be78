"""Test fitted models against exact solutions, known synthetic effects and holdout accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlift.models import conversion, propensity, value_tiers
from basketlift.models.expected_spend import (
    UPLIFT_QUALITY_TABLE,
    customer_uplift_scores,
    score_uplift,
)
from basketlift.models.linear import LinearModel, fit_least_squares, fit_logistic
from basketlift.stages.matching import RANK_COLUMNS
from basketlift.stages.spend import build_spend_panel
from tests.support import (
    MONDAY,
    assert_rows_equal,
    assert_results_equal,
    make_dataframe,
    collect_rows,
    run_reference_sql,
)

pytestmark = pytest.mark.usefixtures("shared_stages")

KEY_COLUMNS = ["ref_dt", "crn"]


def reference_propensity_scores(data_dir: str) -> pd.DataFrame:
    """Return the matching pool with scores from an L2-regularised logistic regression fitted by Newton's method."""
    pool = run_reference_sql(data_dir, "match_features").to_pandas()
    features = np.column_stack([np.ones(len(pool)), pool[list(RANK_COLUMNS.values())]])
    ridge = np.diag([0, 0.001, 0.001, 0.001, 0.001])
    weights = np.zeros(5)
    for _ in range(25):
        scores = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (scores - pool.is_target) / len(pool) + ridge @ weights
        hessian = (features.T * scores * (1 - scores)) @ features / len(pool) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return pool.assign(exact=scores).set_index(KEY_COLUMNS).sort_index()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_propensity_model_matches_reference_and_is_saved(
    spark, data_dir, dataset, open_shared
):
    scores = propensity.response_propensity(spark, data_dir, dataset.root)

    fitted = scores.toPandas().set_index(KEY_COLUMNS).sort_index()
    np.testing.assert_allclose(
        fitted.propensity, reference_propensity_scores(data_dir).exact, atol=1e-5
    )
    reloaded_score = (
        LinearModel.load(dataset, propensity.PROPENSITY_MODEL)
        .probability()
        .alias("propensity")
    )
    assert_results_equal(
        open_shared(spark, data_dir).ranks.select(
            *KEY_COLUMNS, "is_target", reloaded_score
        ),
        scores,
    )


def test_propensity_match_selects_nearest_control(spark, awkward_dir):
    pool = reference_propensity_scores(awkward_dir)
    controls = pool.exact[~pool.is_target]

    pairs = collect_rows(propensity.propensity_match(spark, awkward_dir))

    matchable_targets = [
        key for key in pool.index[pool.is_target] if key[0] in controls
    ]
    assert sorted(pair[:2] for pair in pairs) == matchable_targets
    for week, target, control, *scores in pairs:
        distances = (controls[week] - pool.exact[week, target]).abs()
        assert distances[control] <= distances.min() + 1e-5
        assert scores == pytest.approx(
            [pool.exact[week, target], controls[week, control]], abs=1e-5
        )


def test_propensity_weighting_weights_controls_by_odds(spark, awkward_dir):
    spend = (
        run_reference_sql(awkward_dir, "week_channel_spend")
        .to_pandas()
        .set_index(KEY_COLUMNS)
        .total_spend
    )
    pool = (
        reference_propensity_scores(awkward_dir).join(spend).fillna({"total_spend": 0})
    )
    expected = {}
    for week, rows in pool.groupby("ref_dt"):
        targets = rows[rows.is_target]
        controls = rows[~rows.is_target]
        if len(controls):
            odds = controls.exact / (1 - controls.exact)
            means = targets.total_spend.mean(), np.average(
                controls.total_spend, weights=odds
            )
            metrics = (
                len(targets),
                len(controls),
                *means,
                odds.sum() ** 2 / (odds**2).sum(),
            )
            expected[week] = pytest.approx(
                (*metrics, means[0] - means[1]), rel=1e-4, abs=1e-2
            )

    result = collect_rows(propensity.propensity_weighted_lift(spark, awkward_dir))

    assert {row[0]: row[1:] for row in result} == expected


def test_fitting_handles_single_class_constant_features_and_empty_input():
    df = make_dataframe(
        [(1.0, True, 3.0), (1.0, True, 5.0)], "x double, hit boolean, y double"
    )

    predictions = df.limit(1).select(
        fit_logistic(df, ["x"], "hit", 0.001).probability(),
        fit_least_squares(df, ["x"], "y").prediction(),
        fit_logistic(df.limit(0), ["x"], "hit", 0.001).probability(),
        fit_least_squares(df.limit(0), ["x"], "y").prediction(),
    )

    assert_rows_equal(predictions, [(1, 4, None, None)])


def test_uplift_recovers_synthetic_effect_on_holdout_customers(spark, dataset):
    customers = spark.range(6000).selectExpr(
        "DATE '2025-01-13' AS ref_dt",
        "string(id) AS crn",
        "element_at(array('LOW', 'HVHIGH', 'STAFF', NULL), int(id % 4) + 1) AS cvm",
        "double(pmod(hash(id, 1), 100)) AS spend_8wk",
        "double(pmod(hash(id, 2), 100)) AS spend_26wk",
        "pmod(hash(id, 3), 100) < spend_26wk AS is_target",
        "20 - spend_8wk / 4 AS effect",
        "spend_26wk + if(is_target, effect, 0) + hash(id, 4) % 10 AS outcome",
    )
    holdout = customers.where("length(crn) < 4")

    scored = score_uplift(customers.where("length(crn) = 4"), holdout, dataset)

    result = scored.join(holdout, KEY_COLUMNS).toPandas()
    assert (result.uplift - result.effect).abs().max() < 2
    assert result.groupby("decile").effect.mean().is_monotonic_decreasing
    assert result.decile.value_counts().to_dict() == pytest.approx(
        dict.fromkeys(range(1, 11), 100), abs=2
    )
    quality = dataset.read(UPLIFT_QUALITY_TABLE).collect()
    assert len(quality) == 2 and all(
        row.rmse < 6 < row.baseline_rmse for row in quality
    )


def test_uplift_scores_every_customer_once(spark, data_dir):
    tables = [
        run_reference_sql(data_dir, name)
        for name in ("week_channel_spend", "customer_week_segments")
    ]
    known_crns = {crn for table in tables for crn in table["crn"].to_pylist()} - {
        "0",
        "-1",
    }

    result = customer_uplift_scores(spark, data_dir).toPandas()

    assert sorted(result.crn) == sorted(known_crns) and result.notna().all(axis=None)


def test_value_tiers_beat_linear_baseline_on_holdout_weeks(spark, sample_dir, dataset):
    panel = run_reference_sql(sample_dir, "trailing_spend_panel").to_pandas()

    result = value_tiers.impute_value_segments(
        spark, sample_dir, dataset=dataset.root
    ).toPandas()

    assert len(result) == len(panel) and result.predicted_value.between(0, 4).all()
    labelled = result.merge(panel, on=KEY_COLUMNS).dropna(subset="cvm_value")
    training = labelled[~labelled.is_test]
    test = labelled[labelled.is_test]
    baseline = np.polyval(
        np.polyfit(training.spend_26wk, training.cvm_value, 1), test.spend_26wk
    )
    rmses = [
        ((predicted - test.cvm_value) ** 2).mean() ** 0.5
        for predicted in (test.predicted_value, baseline)
    ]
    assert rmses[0] <= rmses[1]
    assert dataset.read(value_tiers.QUALITY).first() == pytest.approx(
        (len(test), *rmses)
    )


def test_value_tiers_do_not_leak_test_labels(spark, awkward_dir, dataset, open_shared):
    study = open_shared(spark, awkward_dir)
    training_labels = study.segments.where(F.col("ref_dt") < MONDAY)

    predictions = [
        value_tiers.predict_value_tiers(
            build_spend_panel(study.daily_spend()), labels, MONDAY, dataset
        )
        for labels in (study.segments, training_labels)
    ]

    assert_results_equal(*[df.drop("cvm_value") for df in predictions])


def test_click_scores_reach_basket_count_baseline_auc_on_holdout(
    spark, sample_dir, dataset
):
    click_keys = ["crn", "user_id", "time_utc", "segment"]
    clicks, baskets = (
        run_reference_sql(sample_dir, name).to_pandas()
        for name in ("resolved_clicks", "basket_spend")
    )
    pairs = clicks.merge(baskets, how="left", on="crn")
    seconds = (pairs.start_txn_time - pairs.time_utc).dt.total_seconds()
    pairs["leads"] = seconds.between(1, 192 * 3600, inclusive="left")
    pairs["precedes"] = seconds.between(-1344 * 3600, 0, inclusive="left")
    ground_truth = pairs.groupby(click_keys).agg(
        leads=("leads", "any"), baseline=("precedes", "sum")
    )

    scores = conversion.click_conversion_scores(spark, sample_dir, dataset=dataset.root)

    result = scores.toArrow().to_pandas().join(ground_truth, on=click_keys)
    assert len(result) == len(ground_truth) and result.score.between(0, 1).all()
    assert (result.converted == result.leads).all()
    test = result[result.is_test]
    aucs = [
        compute_roc_auc(test[name], test.converted) for name in ("score", "baseline")
    ]
    assert len(test) >= 1000 and aucs[0] >= aucs[1] - 0.01
    reported = dict(collect_rows(dataset.read(conversion.QUALITY)))
    assert [reported["model"], reported["baseline"]] == pytest.approx(aucs)


def test_click_features_ignore_baskets_at_or_after_click_time():
    schema = "crn string, at bigint"
    clicks = make_dataframe([("seen", 100), ("leaky", 100), ("new", 100)], schema)
    baskets = make_dataframe(
        [("seen", 99), ("leaky", 99), ("leaky", 100), ("leaky", 101)], schema
    )

    features = {
        row[0]: row[2:]
        for row in collect_rows(conversion.with_shopping_history(clicks, baskets))
    }

    assert features["seen"] == features["leaky"]
    assert features["new"] == pytest.approx((0, 0, 0, np.log1p(182)))
