"""Tests for high-dimensional matching with random projections, checked against brute-force distances."""

from __future__ import annotations

from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from basketlift.operators import nearest, projections, salting
from basketlift.operators.nearest import NearestNeighbourJoin
from basketlift.operators.projections import ProjectionJoin
from basketlift.operators.ranks import compute_percentile_ranks
from basketlift.plans.weekly import wide_feature_match
from basketlift.stages.cohorts import window_features
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    make_dataframe,
    run_reference_sql,
)

POINTS_SCHEMA = "week int, id string, point array<long>, scale array<long>"
FEATURES, SCALE = 24, 1000


def make_correlated_ranks(seed: int, num_rows: int) -> np.ndarray:
    """Generate ranks from a few latent factors to mimic windowed spend. A third of the rows are identical."""
    loadings = np.random.default_rng(0).dirichlet([0.3] * 5, FEATURES).T
    rng = np.random.default_rng(seed)
    points = (
        0.9 * rng.random((num_rows, 5)) @ loadings
        + 0.1 * rng.random((num_rows, FEATURES))
    ) * SCALE
    points[::3] = 100
    return points.astype(int)


def table(points: np.ndarray, week: int = 1):
    return make_dataframe(
        [
            (week, str(n), row, [SCALE] * FEATURES)
            for n, row in enumerate(points.tolist())
        ],
        POINTS_SCHEMA,
    )


def compute_pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(right - point, axis=1) for point in left])


def test_lsh_reaches_90_percent_recall_without_exact_fallback():
    queries = make_correlated_ranks(1, 900)
    candidates = make_correlated_ranks(2, 6000)
    join = ProjectionJoin(
        ["week"], [Fraction(1)] * FEATURES, recall=0.97, tolerance=0.5, bucket_rows=128
    )

    matches = (
        join.accepted(table(queries), table(candidates))
        .toPandas()
        .astype({"id": int, "neighbour": int})
    )

    distances = compute_pairwise_distances(queries, candidates) / SCALE
    np.testing.assert_allclose(
        matches.distance, distances[matches.id, matches.neighbour]
    )
    is_nearest = matches.distance <= distances.min(axis=1)[matches.id] + 1e-9
    assert matches.id.is_unique and is_nearest[matches.id % 3 > 0].sum() >= 0.9 * 600


def test_low_recall_falls_back_to_exact_search_for_all_queries(monkeypatch):
    monkeypatch.setattr(projections, "MOST_ROUNDS", 1)
    queries = make_correlated_ranks(3, 90)
    candidates = make_correlated_ranks(4, 600)
    join = ProjectionJoin(
        ["week"], [Fraction(1)] * FEATURES, recall=0.999, tolerance=9, bucket_rows=1
    )

    matches_df = join(table(queries).union(table(queries, week=2)), table(candidates))

    min_distances = list(
        enumerate(
            (
                compute_pairwise_distances(queries, candidates).min(axis=1) / SCALE
            ).tolist()
        )
    )
    assert_results_equal(
        matches_df.selectExpr("int(id)", "distance"),
        make_dataframe(min_distances, "id int, distance double"),
    )
    assert join(table(queries), table(candidates[:0])).isEmpty()


def test_matches_are_deterministic_regardless_of_partitioning():
    queries_df = table(make_correlated_ranks(5, 90))
    candidates_df = table(make_correlated_ranks(6, 600))
    join = ProjectionJoin(
        ["week"], [Fraction(1)] * FEATURES, recall=0.1, tolerance=9, bucket_rows=4
    )

    repartitioned_matches_df = join.accepted(
        queries_df.repartition(3), candidates_df.repartition(5)
    )

    assert_results_equal(
        join.accepted(queries_df, candidates_df), repartitioned_matches_df
    )


def test_rejects_feature_window_longer_than_lookback():
    with pytest.raises(ValueError, match="total_spend_27wk"):
        window_features(["spend_8wk", "total_spend_26wk", "total_spend_27wk"])


def test_sample_targets_match_approximate_nearest_controls_on_22_features(
    spark, sample_dir
):
    pairs = (
        wide_feature_match(spark, sample_dir).toPandas().set_index(["ref_dt", "crn"])
    )

    spend = (
        run_reference_sql(sample_dir, "week_channel_spend").to_pandas().assign(weeks=1)
    )
    excess_distances = []
    for week, customers in (
        run_reference_sql(sample_dir, "match_features")
        .to_pandas()
        .set_index("crn")
        .groupby("ref_dt")
    ):
        age_days = (pd.Timestamp(week) - pd.to_datetime(spend.ref_dt)).dt.days
        windows = [
            spend[age_days.between(1, 7 * n)].drop(columns="ref_dt")
            for n in (2, 4, 8, 13, 26)
        ]
        window_totals = [
            window.groupby("crn").sum().round(2).reindex(customers.index, fill_value=0)
            for window in windows
        ]
        ranks = pd.concat(
            [
                customers[["rank_value", "rank_sow"]],
                *[totals.rank(pct=True) for totals in window_totals],
            ],
            axis=1,
        )
        targets, controls = (
            ranks[mask] / np.sqrt(22)
            for mask in (customers.is_target, ~customers.is_target)
        )
        if len(controls):
            matches = pairs.loc[week].loc[targets.index]
            distances = compute_pairwise_distances(targets.values, controls.values)
            matched_distances = distances[
                np.arange(len(targets)),
                list(map(controls.index.get_loc, matches.crn_0)),
            ]
            np.testing.assert_allclose(matches.dist_0, matched_distances, atol=1e-12)
            excess_distances += list(matched_distances - distances.min(axis=1))
    assert list(pairs.columns) == ["crn_0", "dist_0"] and len(excess_distances) == len(
        pairs
    )
    assert (
        np.mean(np.array(excess_distances) < 1e-9) >= 0.9
        and max(excess_distances) <= 0.1
    )


def test_ranks_small_on_disk_but_large_in_memory_use_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(salting, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(
        "basketlift.operators.ranks.salted_join",
        salted_join_spy := Mock(wraps=salting.salted_join),
    )
    df = spark.range(20).selectExpr("1 AS week", *[f"id AS {name}" for name in "abcde"])

    ranked_df = compute_percentile_ranks(df, ["week"], list("abcde")).selectExpr(
        "a", "point[4] / scale[4]"
    )

    assert_rows_equal(ranked_df, [(n, (n + 1) / 20) for n in range(20)])
    salted_join_spy.assert_called_once()
    plan = ranked_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line and "_piece#" in line
    ]


def test_exact_search_skips_grid_partitioning_in_high_dimensions(monkeypatch):
    """Splitting each of the 24 dimensions just once would produce 2^24 grid cells."""
    monkeypatch.setattr(nearest, "cut_into_tiles", None)
    points_by_week = {
        1: (make_correlated_ranks(7, 300), make_correlated_ranks(8, 400)),
        2: (make_correlated_ranks(9, 5), make_correlated_ranks(10, 20)),
    }
    queries_df, candidates_df = (
        table(points_by_week[1][side]).union(table(points_by_week[2][side], week=2))
        for side in (0, 1)
    )

    matches_df = NearestNeighbourJoin(
        ["week"], [Fraction(1)] * FEATURES, k=2, tile_rows=64
    )(queries_df, candidates_df)

    expected = [
        (week, str(query_id), rank, neighbour_id, distance / SCALE)
        for week, point_sets in points_by_week.items()
        for query_id, distances in enumerate(
            compute_pairwise_distances(*point_sets).tolist()
        )
        for rank, (distance, neighbour_id) in enumerate(
            sorted((d, str(n)) for n, d in enumerate(distances))[:2]
        )
    ]
    assert_results_equal(
        matches_df,
        make_dataframe(
            expected,
            "week int, id string, place int, neighbour string, distance double",
        ),
    )
