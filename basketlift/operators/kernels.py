"""NumPy kernels that run on executors, each on a batch of rows whose size is bounded by Spark."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for each step's distance matrix to fit in the CPU cache.
_QUERIES_PER_STEP = 16
_SMALL_TILE_PAIRS = 1024
_LEAF_POINTS = 1024
_MAX_DISTANCE = 2**63 - 1


def nearest_in_tiles(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    weights: Sequence[Fraction],
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest candidates in its tile. Rows must be sorted by `keys`, `is_query` and `id`.

    All tiles that end in the same batch are processed together, which keeps per-tile overhead low.
    """
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        key_codes = [
            pc.dictionary_encode(rows[key].combine_chunks(), "encode").indices
            for key in keys
        ]
        starts = np.flatnonzero(
            np.diff([codes.to_numpy() for codes in key_codes], prepend=-1).any(axis=0)
        )
        if len(starts) > 1:
            yield from _find_nearest_in_tiles(
                rows.slice(0, starts[-1]), starts[:-1], weights, k
            ).to_batches()
        pending = rows.slice(starts[-1]).to_batches()
    if pending:
        yield from _find_nearest_in_tiles(
            pa.Table.from_batches(pending), np.zeros(1, int), weights, k
        ).to_batches()


def _find_nearest_in_tiles(
    tiles: pa.Table, starts: np.ndarray, weights: Sequence[Fraction], k: int
) -> pa.Table:
    """Find the `k` nearest neighbours within complete tiles that begin at the row offsets `starts`.

    Floating point is used only to shortlist candidates. The final ranking uses exact integers, and
    `exact` encodes the sort key as bytes so that Spark can merge the results of several tiles.
    """
    scales, tile_scale_idx = np.unique(
        tiles["scale"].take(starts).to_pylist(), axis=0, return_inverse=True
    )
    units = np.array(
        [
            [weight / scale for weight, scale in zip(weights, row)]
            for row in scales.tolist()
        ]
    )
    denominators = np.array(
        [math.lcm(*(unit.denominator for unit in row)) for row in units], dtype=object
    )
    factors = np.frompyfunc(int, 1, 1)(units * denominators[:, None])

    points = _to_point_matrix(tiles, len(weights))
    ends = np.append(starts[1:], len(tiles))
    splits = ends - np.add.reduceat(tiles["is_query"].to_numpy(), starts, dtype=int)
    shortlists = []
    for start, split, end, tile_units in zip(
        starts, splits, ends, units.astype(float)[tile_scale_idx.ravel()]
    ):
        query_idx, point_idx = _find_candidate_pairs(
            points[split:end], points[start:split], tile_units, k
        )
        shortlists.append((query_idx + split, point_idx + start))
    query_idx, point_idx = map(np.concatenate, zip(*shortlists))

    scale_idx = np.repeat(tile_scale_idx, ends - starts)[query_idx]
    sq_dists = (
        ((points[query_idx] - points[point_idx]).astype(object) * factors[scale_idx])
        ** 2
    ).sum(axis=1)
    order = np.lexsort(
        (point_idx, np.unique(sq_dists, return_inverse=True)[1], query_idx)
    )
    rank = _positions_in_runs(query_idx[order])
    top_k, rank = order[rank < k], rank[rank < k]
    distance = np.sqrt(
        (sq_dists[top_k] / (denominators**2)[scale_idx[top_k]]).astype(float)
    )
    kth_distance = np.full(len(tiles), np.inf)
    kth_distance[query_idx[top_k][rank == k - 1]] = distance[rank == k - 1]
    return pa.table(
        {
            **dict(zip(tiles.column_names, tiles.take(query_idx[top_k]).columns)),
            "neighbour": tiles["id"].take(point_idx[top_k]),
            "place": pa.array(rank, pa.int32()),
            "distance": distance,
            "kth_distance": kth_distance[query_idx[top_k]],
            "exact": pa.array(
                [_to_sortable_bytes(sq_dist) for sq_dist in sq_dists[top_k]],
                pa.binary(),
            ),
        }
    )


def _find_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, units: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, point) index pairs that may be among the `k` nearest, allowing for float error."""
    if not len(queries) or not len(points):
        return np.empty(0, int), np.empty(0, int)
    if len(queries) * len(points) <= _SMALL_TILE_PAIRS:
        sq_dists = (((queries[:, None] - points) * units) ** 2).sum(axis=2)
        return np.nonzero(
            sq_dists
            <= np.sort(sq_dists)[:, min(k, len(points)) - 1, None] * (1 + 1e-12)
        )
    # Keep only the first k of each group of duplicate points; the rest cannot be in the top k.
    order = np.lexsort(points.T)
    group_ids = np.append(0, np.diff(points[order], axis=0).any(axis=1).cumsum())
    eligible_idx = order[_positions_in_runs(group_ids) < k]

    query_vecs = (queries - points[0]) * units
    point_vecs = (points[eligible_idx] - points[0]) * units
    sq_norms = (point_vecs**2).sum(axis=1)
    tolerance = 1e-13 * ((query_vecs**2).sum(axis=1) + sq_norms.max())
    # One matrix product gives |p|^2 - 2 q.p, the squared distance from query q to point p minus the constant |q|^2.
    left = np.c_[query_vecs, np.ones(len(query_vecs))]
    right = np.ascontiguousarray(np.c_[-2 * point_vecs, sq_norms].T)
    kth = min(k, len(eligible_idx)) - 1
    query_idx, point_idx = [], []
    for start in range(0, len(query_vecs), _QUERIES_PER_STEP):
        chunk = slice(start, start + _QUERIES_PER_STEP)
        scores = left[chunk] @ right
        cutoff = np.partition(scores, kth)[:, kth] if kth else scores.min(axis=1)
        within_cutoff = np.flatnonzero(scores <= (cutoff + tolerance[chunk])[:, None])
        rows, columns = np.divmod(within_cutoff, len(eligible_idx))
        query_idx.append(rows + start)
        point_idx.append(eligible_idx[columns])
    return np.concatenate(query_idx), np.concatenate(point_idx)


def pair_in_tile(tile: pa.Table, dimensions: int) -> pa.Table:
    """Return the pairs of a greedy closest-first one-to-one matching that can be determined from one tile.

    Uses the nearest-neighbour chain algorithm: unmatched mutual nearest neighbours are always paired, and
    following nearest neighbours from any point leads to such a pair. The tile is only guaranteed to contain
    a point's candidates at squared distances below its `horizon`. A point with no neighbour in that range
    is left unresolved, as are the points whose chains lead to it.
    """
    tile = tile.sort_by([("is_left", "descending"), ("id", "ascending")])
    points = _to_point_matrix(tile, dimensions)
    horizon = tile["horizon"].to_numpy()
    num_left = pc.sum(tile["is_left"]).as_py()
    unmatched = [
        _UnmatchedPointIndex(points, side)
        for side in np.split(np.arange(len(tile)), [num_left])
    ]
    processed = np.zeros(len(tile), bool)
    pairs = []
    for start in range(num_left):
        chain = [] if processed[start] else [start]
        while chain:
            current = chain[-1]
            sq_dist, neighbour = unmatched[current < num_left].nearest(points[current])
            if sq_dist >= horizon[current] or processed[neighbour]:
                processed[chain] = True
                chain = []
            elif len(chain) > 1 and neighbour == chain[-2]:
                pair = sorted((chain.pop(), chain.pop()))
                for side, row in zip(unmatched, pair):
                    side.remove(row)
                    processed[row] = True
                pairs.append((*pair, sq_dist))
            else:
                chain.append(neighbour)
    left, right, sq_dist = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
    paired = tile.take(left).append_column("partner", tile["id"].take(right))
    return paired.append_column("square", pa.array(sq_dist))


class _UnmatchedPointIndex:
    """A spatial index of one side's unmatched rows, split into leaves whose bounding boxes prune searches."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        def split_leaf(leaf: np.ndarray) -> list[np.ndarray]:
            widest_axis = np.ptp(points[leaf], axis=0).argmax()
            return np.array_split(
                leaf[np.argsort(points[leaf, widest_axis], kind="stable")], 2
            )

        leaves = [rows]
        while len(leaves[0]) > _LEAF_POINTS:
            leaves = [child for leaf in leaves for child in split_leaf(leaf)]
        self._rows = [np.sort(leaf) for leaf in leaves]
        self._axes = [points[leaf].T.copy() for leaf in self._rows]
        self._low, self._high = np.zeros((2, points.shape[1], len(leaves)), np.int64)
        self._is_empty = np.zeros(len(leaves), bool)
        self._leaf_of = np.zeros(len(points), int)
        for leaf, leaf_rows in enumerate(leaves):
            self._leaf_of[leaf_rows] = leaf
            self._fit_box(leaf)

    def nearest(self, point: np.ndarray) -> tuple[int, int]:
        """Return the squared distance and index of the nearest row, breaking ties by lowest index."""
        point = point[:, None]
        box_offsets = np.minimum(np.maximum(point, self._low), self._high) - point
        lower_bounds = np.where(
            self._is_empty, _MAX_DISTANCE, (box_offsets * box_offsets).sum(axis=0)
        )
        best = (_MAX_DISTANCE, -1)
        while lower_bounds[leaf := lower_bounds.argmin()] <= min(
            best[0], _MAX_DISTANCE - 1
        ):
            sq_dists = ((self._axes[leaf] - point) ** 2).sum(axis=0)
            nearest_idx = sq_dists.argmin()
            best = min(
                best, (sq_dists.item(nearest_idx), self._rows[leaf].item(nearest_idx))
            )
            lower_bounds[leaf] = _MAX_DISTANCE
        return best

    def remove(self, row: int) -> None:
        """Remove a row from the index."""
        leaf = self._leaf_of[row]
        mask = self._rows[leaf] != row
        self._rows[leaf], self._axes[leaf] = self._rows[leaf][mask], self._axes[
            leaf
        ].compress(mask, axis=1)
        self._fit_box(leaf)

    def _fit_box(self, leaf: int) -> None:
        if (axes := self._axes[leaf]).size:
            self._low[:, leaf], self._high[:, leaf] = axes.min(axis=1), axes.max(axis=1)
        else:
            self._is_empty[leaf] = True


def link_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable through the edges in its batch."""
    for batch in batches:
        nodes = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        rank = np.empty(len(nodes.dictionary), np.int64)
        rank[nodes.indices] = np.concatenate([batch["a_rank"], batch["b_rank"]])
        rank_order = np.argsort(rank)
        endpoints = np.argsort(rank_order)[nodes.indices].reshape(2, -1)
        root = np.arange(len(rank))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        node_ids = nodes.dictionary.take(rank_order)
        yield pa.record_batch(
            {
                "node": node_ids,
                "root": node_ids.take(root),
                "rank": rank[rank_order][root],
            }
        )


def rake_cells(
    cells: pa.Table, group_cols: Sequence[str], num_iterations: int
) -> pa.Table:
    """Compute a `weight` per cell by iterative proportional fitting of `controls` counts to `targets` counts."""
    targets, controls = (
        cells[side].to_numpy().astype(float) for side in ("targets", "controls")
    )
    category_codes = [
        np.unique(cells[name].to_numpy(), return_inverse=True)[1] for name in group_cols
    ]
    weight = np.ones(len(cells))
    for codes in category_codes * num_iterations:
        target_totals = np.bincount(codes, targets)
        control_totals = np.bincount(codes, weight * controls)
        weight *= np.divide(
            target_totals,
            control_totals,
            out=np.ones(len(target_totals)),
            where=control_totals > 0,
        )[codes]
    return cells.append_column("weight", pa.array(weight))


def _to_point_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    return pc.list_flatten(table["point"]).to_numpy().reshape(-1, dimensions)


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _to_sortable_bytes(value: int) -> bytes:
    num_bytes = (value.bit_length() + 7) // 8
    return num_bytes.to_bytes(2) + value.to_bytes(num_bytes)
