"""Tests for nearest-neighbour and one-to-one matching against brute force in exact arithmetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from basketlift.operators import kernels
from basketlift.operators.grid import ROWS_PER_CELL, GridJoin
from basketlift.operators.nearest import ROWS_PER_TILE, NearestNeighbourJoin
from basketlift.operators.one_to_one import OneToOneJoin
from basketlift.operators.tiles import cut_into_tiles
from basketlift.plans.pairings import approx_match_controls, match_without_replacement
from basketlift.statements import build_statement
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_dataframe,
    collect_rows,
    run_sql,
    run_reference_sql,
)

POINTS_SCHEMA = "block string, id string, point array<bigint>, scale array<bigint>"
SIDED_POINTS_SCHEMA = "block string, is_left boolean, id string, point array<bigint>"
WEIGHTS = [Fraction(2, 5), Fraction(1, 5), Fraction(1, 5)]
SCALE = [60, 30, 7]


def make_grid_points(
    seed: int, levels: list[int], block_sizes: dict[str, int]
) -> list[tuple]:
    """Generate points on a coarse grid with many distance ties; about a third share the same coordinates."""
    rng = random.Random(seed)

    def make_point():
        random_point = [rng.randint(0, 60), rng.randint(0, 30), rng.choice(levels)]
        return [9, 9, 1] if rng.random() < 1 / 3 else random_point

    return [
        (block, f"{rng.choice('0９😀')}{n}", make_point(), SCALE)
        for block, size in block_sizes.items()
        for n in range(size)
    ]


QUERIES = make_grid_points(1, [0, 1, 4, 7], {"large": 200, "tiny": 5, "unserved": 3})
CANDIDATES = make_grid_points(2, [0, 1, 7], {"large": 400, "tiny": 2, "unasked": 3})


def rank_candidates(query: tuple) -> list[tuple[Fraction, str]]:
    query_block, _, query_point, _ = query

    def squared_distance(point):
        return sum(
            (w * Fraction(a - b, s)) ** 2
            for w, a, b, s in zip(WEIGHTS, query_point, point, SCALE)
        )

    return sorted(
        (squared_distance(point), candidate_id)
        for block, candidate_id, point, _ in CANDIDATES
        if block == query_block
    )


@pytest.mark.parametrize(
    ("k", "tile_rows"), [(1, ROWS_PER_TILE), (3, ROWS_PER_TILE), (1, 6), (3, 6)]
)
def test_nearest_neighbour_join_matches_brute_force(k, tile_rows):
    knn_join = NearestNeighbourJoin(["block"], WEIGHTS, k, tile_rows=tile_rows)

    result = knn_join(
        make_dataframe(QUERIES, POINTS_SCHEMA),
        make_dataframe(CANDIDATES, POINTS_SCHEMA),
    )

    assert_rows_equal(
        result,
        [
            (*query[:2], rank, candidate_id, math.sqrt(sq_dist))
            for query in QUERIES
            for rank, (sq_dist, candidate_id) in enumerate(rank_candidates(query)[:k])
        ],
    )


@pytest.mark.parametrize("cell_rows", [4, 40, ROWS_PER_CELL])
def test_grid_join_stays_within_error_bounds_and_reports_exact_distance(cell_rows):
    grid_join = GridJoin(["block"], WEIGHTS, slack=0.1, cell_rows=cell_rows)

    result = collect_rows(
        grid_join(
            make_dataframe(QUERIES, POINTS_SCHEMA),
            make_dataframe(CANDIDATES, POINTS_SCHEMA),
        )
    )

    ranked_candidates = {
        query[:2]: rank_candidates(query) for query in QUERIES if query[0] != "unserved"
    }
    assert sorted(row[:2] for row in result) == sorted(ranked_candidates)
    near_optimal_count = 0
    for block, query_id, _, neighbour, distance in result:
        distances = {
            candidate_id: math.sqrt(sq_dist)
            for sq_dist, candidate_id in ranked_candidates[block, query_id]
        }
        assert (
            distance
            == distances[neighbour]
            <= min(distances.values()) + 0.1 * math.hypot(*WEIGHTS)
        )
        near_optimal_count += distance <= 1.1 * min(distances.values()) + 1e-9
    assert near_optimal_count >= 0.95 * len(result)


def test_nearest_neighbour_resolves_differences_below_double_precision():
    offset, scale = 10**9, [2 * 10**9] * 2
    query = [("x", "query", [0, 0], scale)]
    candidates = [
        ("x", "a", [offset, 1], scale),
        ("x", "b", [offset, 0], scale),
        ("x", "c", [0, offset], scale),
    ]

    result = NearestNeighbourJoin(["block"], [Fraction(1)] * 2)(
        make_dataframe(query, POINTS_SCHEMA), make_dataframe(candidates, POINTS_SCHEMA)
    )

    assert_rows_equal(result.select("neighbour"), [("b",)])


def test_tile_size_is_bounded_for_skewed_density():
    points = [("x", 0.9**n, 0.5) for n in range(120)]

    tiled = cut_into_tiles(
        make_dataframe(points, "block string, x0 double, x1 double"), ["block"], 2, 20
    )

    sizes = [size for _, size in collect_rows(tiled.points.groupBy("tile").count())]
    assert sum(sizes) == 120 and max(sizes) <= 20


def reference_greedy_match(candidate_pairs: list[tuple]) -> list[tuple]:
    """Greedily match (block, squared distance, left, right) pairs, returning (block, left, right, squared distance)."""
    matched_ids, matches = defaultdict(set), []
    for block, sq_dist, left, right in sorted(candidate_pairs):
        if not {left, right} & matched_ids[block]:
            matched_ids[block] |= {left, right}
            matches.append((block, left, right, sq_dist))
    return matches


def enumerate_pairs(rows: list[tuple]) -> list[tuple]:
    return [
        (block, (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2, left, right)
        for block, is_left, left, p in rows
        for other_block, other_is_left, right, q in rows
        if block == other_block and is_left and not other_is_left
    ]


def make_separated_clusters(size: int, width: int, gap: int) -> list[tuple]:
    """Generate left and right points, half each, in two square clusters `gap` apart."""
    rng = random.Random(size)
    return [
        (
            "x",
            n % 2 == 0,
            str(n),
            [n % 2 * (width + gap) + rng.randrange(width), rng.randrange(width)],
        )
        for n in range(size)
    ]


@pytest.mark.parametrize("tile_rows", [1000, 48])
def test_one_to_one_join_matches_brute_force(tile_rows):
    rng = random.Random(3)

    def make_random_points(count, min_x, max_x):
        return [[rng.randint(min_x, max_x), rng.randint(0, 25)] for _ in range(count)]

    points_by_block = {
        "mixed": (
            make_random_points(150, 0, 25) + [[900, 900]],
            make_random_points(130, 0, 25),
        ),
        "apart": (make_random_points(35, 0, 20), make_random_points(40, 60, 80)),
        "stacked": (
            [[3, 3]] * 70 + make_random_points(5, 0, 9),
            [[3, 3]] * 30 + make_random_points(25, 0, 9),
        ),
        "one-sided": (make_random_points(60, 0, 9), []),
    }
    rows = [
        (block, side == 0, f"{rng.randrange(10)}-{side}-{n}", point)
        for block, points_by_side in points_by_block.items()
        for side in (0, 1)
        for n, point in enumerate(points_by_side[side])
    ]

    result = OneToOneJoin(["block"], 2, tile_rows)(
        make_dataframe(rows, SIDED_POINTS_SCHEMA)
    )

    assert_rows_equal(result, reference_greedy_match(enumerate_pairs(rows)))


@pytest.mark.parametrize("gap", [-30, 0, 50])
def test_pair_in_tile_matches_brute_force_with_many_leaves(monkeypatch, gap):
    monkeypatch.setattr(kernels, "_LEAF_POINTS", 8)
    rows = make_separated_clusters(500, width=30, gap=gap)
    tile = make_arrow_table(
        [(*row, 2**63 - 1) for row in rows], f"{SIDED_POINTS_SCHEMA}, horizon long"
    )

    pairs = kernels.pair_in_tile(tile, 2)

    assert_rows_equal(
        pairs.select(["block", "id", "partner", "square"]),
        reference_greedy_match(enumerate_pairs(rows)),
    )


def test_pass_count_for_separated_clusters_scales_with_sqrt_of_block_size(monkeypatch):
    calls = []
    original_frontier_pairs = OneToOneJoin._frontier_pairs

    def frontier_pairs_spy(*args):
        calls.append(args)
        return original_frontier_pairs(*args)

    monkeypatch.setattr(OneToOneJoin, "_frontier_pairs", frontier_pairs_spy)
    rows = make_separated_clusters(800, width=1000, gap=1000)
    tile_rows = 64

    result = OneToOneJoin(["block"], 2, tile_rows)(
        make_dataframe(rows, SIDED_POINTS_SCHEMA)
    )

    assert_rows_equal(result, reference_greedy_match(enumerate_pairs(rows)))
    assert 0 < len(calls) <= 2 * math.sqrt(len(rows) / tile_rows)


def test_match_without_replacement_equals_greedy_reference(spark, data_dir):
    candidate_pairs = run_sql(
        data_dir,
        "SELECT ref_dt, cvm, unit, (a * a + b * b)::BIGINT, crn, crn_0 "
        f"FROM ({build_statement('possible_pairs')}) WHERE same_segment",
    )
    expected_matches = reference_greedy_match(
        [(row[:3], *row[3:]) for row in collect_rows(candidate_pairs)]
    )

    result = collect_rows(match_without_replacement(spark, data_dir))

    assert len(result) == len(expected_matches) > 0
    assert {row[:4]: row[4] for row in result} == pytest.approx(
        {
            (week, target, cvm, control): math.sqrt(sq_dist / 2) / unit
            for (week, cvm, unit), target, control, sq_dist in expected_matches
        }
    )


@pytest.mark.usefixtures("shared_stages")
def test_approx_control_distances_are_within_tolerance_of_exact(spark, data_dir):
    min_distances = {
        row[:2]: row[3]
        for row in collect_rows(run_reference_sql(data_dir, "match_controls"))
    }

    result = collect_rows(approx_match_controls(spark, data_dir))

    assert sorted(row[:2] for row in result) == sorted(min_distances)
    assert all(
        min_distances[row[:2]] - 1e-9 <= row[3] <= min_distances[row[:2]] + 0.1
        for row in result
    )
    assert sum(
        row[3] <= 1.1 * min_distances[row[:2]] + 1e-9 for row in result
    ) >= 0.95 * len(result)


@pytest.mark.parametrize(("k", "batch_rows"), [(1, 3), (3, 7), (3, 10_000)])
def test_nearest_in_tiles_is_independent_of_batch_boundaries(k, batch_rows):
    rows = [(*row, True) for row in QUERIES] + [(*row, False) for row in CANDIDATES]
    rows += [
        (None, "query", [0, 0, 0], [2, 1, 1], True),
        (None, "other scale", [1, 0, 0], [2, 1, 1], False),
    ]
    sort_keys = [(name, "ascending") for name in ("block", "is_query", "id")]
    batches = (
        make_arrow_table(rows, f"{POINTS_SCHEMA}, is_query boolean")
        .sort_by(sort_keys)
        .to_batches(batch_rows)
    )

    result = pa.Table.from_batches(
        kernels.nearest_in_tiles(batches, ["block"], WEIGHTS, k)
    )

    expected = [
        (*query[:2], rank, candidate_id, math.sqrt(sq_dist))
        for query in QUERIES
        for rank, (sq_dist, candidate_id) in enumerate(rank_candidates(query)[:k])
    ]
    columns = ["block", "id", "place", "neighbour", "distance"]
    assert_rows_equal(
        result.select(columns), [*expected, (None, "query", 0, "other scale", 0.2)]
    )
