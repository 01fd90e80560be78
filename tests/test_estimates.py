"""Tests for sketches, resampling, raking and Markov attribution against exact or brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from basketlift.quality.feeds import (
    KEY_COLUMNS_BY_KIND,
    approx_heavy_keys,
    find_heavy_hitters,
)
from basketlift.reports.cross_checks import raked_control_weights
from basketlift.reports.markov import markov_channel_credit, compute_removal_effects
from basketlift.reports.robustness import placebo, placebo_lift
from basketlift.reports.sketches import (
    PERCENTILES,
    approx_ad_reach,
    approx_spend_quantiles,
    estimate_reach,
    reach_sketches,
)
from basketlift.reports.uncertainty import (
    bootstrap_lift,
    bootstrap_lift_interval,
    compute_standard_errors,
)
from basketlift.statements import build_statement
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    collect_rows,
    run_sql,
    run_reference_sql,
)

pytestmark = pytest.mark.usefixtures("shared_stages")


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT date_trunc('week', event_time)::DATE AS ref_dt, segment_value_1,
                  count(*), count(DISTINCT user_id)
           FROM ad_click
           WHERE user_id != '0' AND event_time IS NOT NULL AND segment_value_1 IS NOT NULL
           GROUP BY CUBE (ref_dt, segment_value_1)""",
    )
    device_counts = {row[:3]: row[3] for row in collect_rows(exact_counts)}

    result = collect_rows(approx_ad_reach(spark, data_dir))

    assert len(result) == len(device_counts)
    assert {row[:3]: row[3] for row in result} == pytest.approx(
        device_counts, rel=0.05, abs=2
    )


def test_reach_deduplicates_returning_devices_at_high_cardinality(spark):
    clicks_df = spark.range(400_000).selectExpr(
        "concat('d', id % 100000) AS user_id",
        "timestamp_seconds(id * 5) AS event_time",
        "'hot' AS segment_value_1",
    )

    overall = estimate_reach(reach_sketches(clicks_df)).where("ref_dt IS NULL").first()

    assert (overall.click_count, overall.devices) == (
        400_000,
        pytest.approx(100_000, rel=0.05),
    )


def test_spend_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""SELECT ref_dt, coalesce(cvm, 'UNSCORED'), list(total_spend ORDER BY total_spend)
            FROM ({build_statement("week_channel_spend")})
            LEFT JOIN ({build_statement("customer_week_segments")}) USING (ref_dt, crn)
            WHERE total_spend IS NOT NULL GROUP BY ALL""",
    )
    sorted_spend = {row[:2]: row[2] for row in collect_rows(groups)}

    result = sorted(collect_rows(approx_spend_quantiles(spark, data_dir)))

    assert [row[:3] for row in result] == [
        (*key, p) for key in sorted(sorted_spend) for p in PERCENTILES
    ]
    for week, cvm, percentile, customer_count, spend in result:
        values = sorted_spend[week, cvm]
        rank_errors = [
            abs(rank - customer_count * percentile / 100)
            for rank, v in enumerate(values, 1)
            if v == spend
        ]
        assert (
            customer_count == len(values)
            and min(rank_errors) <= 0.005 * customer_count + 1
        )


def test_heavy_keys_are_exactly_those_meeting_frequency_threshold(spark, data_dir):
    expected = []
    for kind, (table, column) in KEY_COLUMNS_BY_KIND.items():
        values = (
            run_sql(data_dir, f"SELECT {column} FROM {table}")[column]
            .drop_null()
            .to_pylist()
        )
        heavy_hitters = [
            item for item in Counter(values).items() if 500 * item[1] >= len(values)
        ]
        expected += [(kind, *item, len(values)) for item in heavy_hitters]

    assert_rows_equal(approx_heavy_keys(spark, data_dir), expected)


def test_finds_heavy_hitter_at_threshold_among_unique_values(spark):
    cards_df = spark.range(100_000).selectExpr(
        "if(id % 500 = 0, 'heavy', string(id)) AS card"
    )

    assert_rows_equal(
        find_heavy_hitters(cards_df, "card", 0.002), [("heavy", 200, 100_000)]
    )


def test_bootstrap_matches_clustered_standard_error_and_is_deterministic(spark):
    lift_df = spark.range(1203).selectExpr(
        "if(id < 1200, DATE '2025-01-13', DATE '2025-01-20') AS ref_dt",
        "string(id div 4) AS crn_0",
        "CAST(hash(crn_0) % 100 + hash(id) % 20 / 4 AS decimal(28,2)) AS inc_sale",
    )

    multi_control_week, single_control_week = results = (
        bootstrap_lift(lift_df).orderBy("ref_dt").collect()
    )

    standard_errors = compute_standard_errors(lift_df).orderBy("ref_dt").first()
    assert multi_control_week.boot_se == pytest.approx(
        standard_errors.se_clustered, rel=0.1
    )
    assert multi_control_week.boot_se > 1.5 * standard_errors.se_paired
    assert multi_control_week[-2:] == pytest.approx(
        standard_errors[-2:], abs=standard_errors.se_clustered / 2
    )
    assert single_control_week[-3:] == (None, None, None)
    assert_rows_equal(bootstrap_lift(lift_df.repartition(5)), results)


def test_bootstrap_covers_same_weeks_as_standard_errors(spark, data_dir):
    shared_cols = ["ref_dt", "pairs", "controls", "mean_lift"]

    result = bootstrap_lift_interval(spark, data_dir).toArrow()

    assert_results_equal(
        result.select(shared_cols),
        run_reference_sql(data_dir, "lift_standard_errors").select(shared_cols),
    )
    assert all(
        row[2] == 1 or row[-2] <= row[3] <= row[-1] for row in collect_rows(result)
    )


def test_cell_level_raking_matches_customer_level_raking(spark, data_dir):
    features = run_reference_sql(data_dir, "match_features").to_pandas()
    weight = (~features.is_target).astype(float)
    for grouping in [
        features.cvm,
        np.ceil(4 * features.rank_8wk),
        np.ceil(4 * features.rank_26wk),
    ] * 20:
        control_total = weight.groupby([features.ref_dt, grouping]).transform("sum")
        target_total = features.is_target.groupby(
            [features.ref_dt, grouping]
        ).transform("sum")
        weight *= (target_total / control_total).where(control_total > 0, 1)
    controls = features.assign(weight=weight)[~features.is_target].set_index(
        ["ref_dt", "crn"]
    )

    result = collect_rows(raked_control_weights(spark, data_dir))

    assert len(result) == len(controls)
    assert {row[:2]: row[2] for row in result} == pytest.approx(
        controls.weight.to_dict()
    )


def brute_force_transition_counts(data_dir: str) -> Counter:
    """Count state transitions by enumerating every customer path."""
    touchpoints = run_sql(
        data_dir,
        f"""SELECT crn, time_utc, if(is_product, 'product_ad', 'generic_ad')
            FROM ({build_statement("flagged_clicks")})
            UNION ALL
            SELECT crn, start_time, platform FROM digital_session
            WHERE crn != '0' AND start_time IS NOT NULL AND platform IN ('web', 'app')""",
    )
    basket_times = defaultdict(list)
    paths = defaultdict(list)
    transitions = Counter()
    for crn, time, *_ in collect_rows(run_reference_sql(data_dir, "basket_spend")):
        basket_times[crn].append(time)
    for crn, time, channel in sorted(collect_rows(touchpoints)):
        times_in_window = [
            t
            for t in basket_times[crn]
            if timedelta(seconds=1) <= t - time < timedelta(hours=192)
        ]
        paths[crn, min(times_in_window, default=None)].append(channel)
    for (_, basket_time), channels in paths.items():
        collapsed = [channel for channel, _ in groupby(channels)]
        transitions.update(
            pairwise(["start", *collapsed, "bought" if basket_time else "lost"])
        )
    return transitions


def test_markov_credit_matches_brute_force_iteration(spark, data_dir):
    transitions = brute_force_transition_counts(data_dir)
    outgoing_counts = Counter()
    for (from_state, _), count in transitions.items():
        outgoing_counts[from_state] += count

    def compute_conversion_rate(removed_channel):
        probabilities = {}
        for _ in range(500):
            probabilities = {"bought": 1} | {
                state: sum(
                    transitions[state, to_state] * p
                    for to_state, p in probabilities.items()
                )
                / outgoing_counts[state]
                for state in outgoing_counts.keys() - {removed_channel}
            }
        return probabilities["start"]

    effects = {
        channel: 1 - compute_conversion_rate(channel) / compute_conversion_rate(None)
        for channel in outgoing_counts.keys() - {"start"}
    }

    result = collect_rows(markov_channel_credit(spark, data_dir))

    assert {channel: effect for channel, effect, _ in result} == pytest.approx(effects)
    assert {
        channel: share * sum(effects.values()) for channel, _, share in result
    } == pytest.approx(effects)


def test_removal_effect_is_none_without_conversions():
    assert compute_removal_effects(
        Counter({("start", "web"): 2, ("web", "lost"): 2})
    ) == {"web": None}


@pytest.mark.usefixtures("shared_stages")
def test_placebo_draws_vary_by_seed_and_determine_false_alarm_rate(
    spark, awkward_dir, open_shared
):
    draws = [
        placebo(open_shared(spark, awkward_dir), seed).toArrow() for seed in range(2)
    ]

    result = placebo_lift(spark, awkward_dir, draws=2).toPandas().set_index("ref_dt")

    assert_results_equal(draws[0], run_reference_sql(awkward_dir, "placebo_draw"))
    draws_by_week = (
        pa.concat_tables(draws)
        .to_pandas()
        .astype({"false_alarm": float})
        .groupby("ref_dt")
    )
    assert (draws_by_week.mean_lift.nunique() == 2).any()
    assert result.false_alarm_rate.to_dict() == pytest.approx(
        draws_by_week.false_alarm.mean().to_dict()
    )
