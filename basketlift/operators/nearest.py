"""An exact k-nearest-neighbour join.

Candidates are partitioned into tiles of bounded size. Each query first searches its home tile,
which gives a search radius, and then only the other tiles whose bounding box is within that radius.
Most queries need only one tile, so the cost is linear in the row count rather than quadratic.

In high dimensions, a grid has too many cells and bounding boxes prune too little. Candidates are then
assigned to random tiles and each query searches all of them, which bounds task size but not total work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlift.operators.kernels import nearest_in_tiles
from basketlift.operators.salting import (
    repartition_without_coalescing,
    broadcast_if_small,
    salt_join_sides,
)
from basketlift.operators.tiles import cut_into_tiles
from basketlift.sources.scratch import materialize

ROWS_PER_TILE = 8192
# Each additional axis doubles the number of grid cells per split.
MAX_GRID_AXES = 6

_POINT_COLUMNS = ("id", "point", "scale")
_NEIGHBOUR_SCHEMA = (
    "neighbour string, place int, distance double, kth_distance double, exact binary"
)
_FLOAT_TOLERANCE = 1e-12
# Queries per task, as a multiple of the tile size. Each task searches one tile of candidates.
_QUERY_TILES = 4


@dataclass(frozen=True)
class NearestNeighbourJoin:
    """Finds the k nearest neighbours among rows with the same non-null `block` columns.

    Rows have a string `id`, unique within the block, and integer arrays `point` and `scale`. Coordinate
    `i` is `weights[i] * point[i] / scale[i]`. Each block has one `scale`, which no point may exceed.
    Distance is Euclidean, and exact ties are broken by the smallest id.
    """

    block: Sequence[str]
    weights: Sequence[Fraction]
    k: int = 1
    tile_rows: int = ROWS_PER_TILE

    def __call__(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the block columns, `id`, `place` (0-based rank), `neighbour` and `distance`.

        Both inputs are read twice.
        """
        queries = queries.select(
            *self.block, *_POINT_COLUMNS, F.lit(True).alias("is_query")
        )
        candidates = candidates.select(
            *self.block, *_POINT_COLUMNS, F.lit(False).alias("is_query")
        )
        block_sizes = queries.union(candidates).groupBy(*self.block, "is_query").count()
        large_blocks = block_sizes.filter(
            f"count > if(is_query, {_QUERY_TILES}, 1) * {self.tile_rows}"
        )
        block = list(self.block)
        output_cols = [*self.block, "id", "place", "neighbour", "distance"]
        if large_blocks.isEmpty():
            return self.search_groups(queries, candidates, block).select(*output_cols)

        large_blocks = broadcast_if_small(large_blocks.select(*block))
        small = [
            df.join(large_blocks, block, "left_anti") for df in (queries, candidates)
        ]
        large = [
            df.join(large_blocks, block, "left_semi") for df in (queries, candidates)
        ]
        search = (
            self._search_near_tiles
            if len(self.weights) <= MAX_GRID_AXES
            else self._search_all_tiles
        )
        return (
            self.search_groups(*small, block)
            .select(*output_cols)
            .union(search(*large).select(*output_cols))
        )

    def _search_all_tiles(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        pruned = materialize(self._useful(candidates))
        tiled_candidates, tiled_queries = salt_join_sides(
            pruned, queries, self.block, "tile", self.tile_rows
        )
        return self._closest(self._visit(tiled_queries, tiled_candidates))

    def _search_near_tiles(
        self, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        tiling = cut_into_tiles(
            self._located(self._useful(candidates)),
            self.block,
            len(self.weights),
            self.tile_rows,
            self.k,
        )
        home_matches = self._visit(
            tiling.home_tiles(self._located(queries)), tiling.points
        )
        if not tiling.levels:
            return home_matches

        home_matches = materialize(home_matches)
        top_matches = home_matches.filter("place = 0")
        radius_queries = top_matches.selectExpr(
            *queries.columns, "tile AS home", "kth_distance AS radius"
        )
        margin = _FLOAT_TOLERANCE * float(max(self.weights))
        other_tile_queries = tiling.tiles_in_reach(
            self._located(radius_queries), margin
        ).filter("tile != home")
        return self._closest(
            home_matches.unionByName(self._visit(other_tile_queries, tiling.points))
        )

    def _useful(self, candidates: DataFrame) -> DataFrame:
        # Spark applies this limit before the shuffle, so a heavily duplicated point causes no skew.
        row_number = F.row_number().over(
            Window.partitionBy(*self.block, "point").orderBy("id")
        )
        return (
            candidates.withColumn("turn", row_number)
            .filter(F.col("turn") <= self.k)
            .drop("turn")
        )

    def _closest(self, matches: DataFrame) -> DataFrame:
        """Merge the per-tile results, keeping the k nearest neighbours of each query."""
        distance_window = Window.partitionBy(*self.block, "id").orderBy(
            "exact", "neighbour"
        )
        return (
            matches.withColumn("place", F.row_number().over(distance_window))
            .filter(F.col("place") <= self.k)
            .withColumn("place", F.col("place") - 1)
        )

    def _visit(
        self, tiled_queries: DataFrame, tiled_candidates: DataFrame
    ) -> DataFrame:
        """Search each query's `tile`. Tiles with many queries are replicated across several tasks."""
        keys = [*self.block, "tile"]
        queries, points = (
            df.select(*keys, *_POINT_COLUMNS, "is_query")
            for df in (tiled_queries, tiled_candidates)
        )
        salted = salt_join_sides(
            materialize(queries), points, keys, "piece", _QUERY_TILES * self.tile_rows
        )
        return self.search_groups(*salted, [*keys, "piece"])

    def search_groups(
        self, queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Search within groups of bounded size. Both sides must have the same columns, including `is_query`."""
        combined = repartition_without_coalescing(
            queries.unionByName(candidates), *keys
        )
        return combined.sortWithinPartitions(*keys, "is_query", "id").mapInArrow(
            partial(
                nearest_in_tiles, keys=list(keys), weights=list(self.weights), k=self.k
            ),
            StructType([*combined.schema, *StructType.fromDDL(_NEIGHBOUR_SCHEMA)]),
        )

    def _located(self, rows: DataFrame) -> DataFrame:
        weights = enumerate(map(float, self.weights))
        return rows.selectExpr(
            "*", *[f"point[{i}] / scale[{i}] * {w}D AS x{i}" for i, w in weights]
        )
