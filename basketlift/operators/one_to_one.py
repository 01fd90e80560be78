"""Exact greedy one-to-one matching of two point sets.

The result is the same as sorting all candidate pairs by distance, left id and right id, and keeping
those whose points are both still unmatched, but the cross product is never built. Instead, each pass
partitions the points into tiles of bounded size, gives each point a `horizon` within which no other
tile can hold a competing point, and removes the pairs that are final. A block that fits in one tile
takes one pass.

When the two sides are spatially separated, each pair depends on the earlier ones, so tiles cannot run
in parallel. The rows nearest the opposite side then form a single frontier tile. Its size (up to a
fixed cap) and the number of passes both grow with the square root of the block size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlift.operators.kernels import pair_in_tile
from basketlift.operators.nearest import NearestNeighbourJoin
from basketlift.operators.running import running, running_by_value
from basketlift.operators.salting import (
    repartition_without_coalescing,
    broadcast_if_small,
)
from basketlift.operators.tiles import ROOT_TILE, compute_bounding_boxes, cut_into_tiles
from basketlift.sources.scratch import materialize

ROWS_PER_TILE = 32768

_UNBOUNDED_RADIUS = 2**63 - 1
_MIN_PROGRESS_RATIO = 0.1
# Maximum frontier size, as a multiple of the tile size.
_FRONTIER_TILES = 32


@dataclass(frozen=True)
class OneToOneJoin:
    """Matches left and right rows one-to-one within the same non-null `block` columns.

    Rows have `is_left`, a string `id` that is unique within the block, and an integer array `point`.
    Squared distances must fit in 63 bits.
    """

    block: Sequence[str]
    dimensions: int
    tile_rows: int = ROWS_PER_TILE

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Return the block columns, the left `id`, its `partner` and their squared distance (`square`)."""
        unmatched = rows.select(*self.block, "is_left", "id", "point")
        results = []
        prev_remaining = None
        frontier_rows = None
        while True:
            block_sizes = materialize(
                unmatched.groupBy(*self.block)
                .agg(F.count("*").alias("size"), F.count_if("is_left").alias("lefts"))
                .filter("lefts BETWEEN 1 AND size - 1")
            )
            fits_in_tile = F.col("size") <= (frontier_rows or self.tile_rows)
            large_blocks = block_sizes.filter(~fits_in_tile)
            remaining, max_size = large_blocks.selectExpr(
                "sum(least(lefts, size - lefts))", "max(size)"
            ).first()
            small_block_rows = self._among(unmatched, block_sizes.filter(fits_in_tile))
            root_tile_cols = {
                "tile": F.lit(ROOT_TILE),
                "horizon": F.lit(_UNBOUNDED_RADIUS),
            }
            results.append(self._pair(small_block_rows.withColumns(root_tile_cols)))
            if remaining is None:
                return reduce(DataFrame.union, results)

            unmatched = self._among(unmatched, large_blocks)
            if "turn" not in unmatched.columns:
                unmatched = self._queued(unmatched)
                pairs = self._coincident_pairs(unmatched)
            else:
                # Per-tile matching stalls once each tile holds rows from only one side.
                if (
                    not frontier_rows
                    and prev_remaining
                    and remaining > prev_remaining * (1 - _MIN_PROGRESS_RATIO)
                ):
                    frontier_rows = self._frontier_rows(max_size)
                queue_heads = self._queue_heads(unmatched)
                if frontier_rows:
                    pairs = self._frontier_pairs(queue_heads, frontier_rows)
                else:
                    pairs = self._regional_pairs(queue_heads)
                prev_remaining = remaining
            results.append(materialize(pairs))
            matched_ids = results[-1].select(
                *self.block, F.explode(F.array("id", "partner")).alias("id")
            )
            unmatched = materialize(
                unmatched.join(matched_ids, [*self.block, "id"], "left_anti")
            )

    @property
    def _site(self) -> list[str]:
        return [*self.block, "is_left", "point"]

    def _among(self, rows: DataFrame, blocks: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(blocks), list(self.block), "left_semi")

    def _queued(self, rows: DataFrame) -> DataFrame:
        """Add `turn`, which numbers the rows at each point by id and sets their matching order."""
        range_partitioned = rows.repartitionByRange(*self._site, "id")
        bucketed = materialize(
            range_partitioned.withColumns(
                {"slice": F.spark_partition_id(), "n": F.lit(1)}
            )
        )
        numbered = running(bucketed, self._site, ["id"], F.col("slice"), sums=["n"])
        return materialize(
            numbered.select(*rows.columns, F.col("n_before").alias("turn"))
        )

    def _coincident_pairs(self, rows: DataFrame) -> DataFrame:
        """Match rows at the same point with an equi-join on `turn`, which handles any number of duplicates."""
        right = rows.filter("NOT is_left").withColumnRenamed("id", "partner")
        pairs = rows.filter("is_left").join(right, [*self.block, "point", "turn"])
        return pairs.select(
            *self.block, "id", "partner", F.lit(0).cast("long").alias("square")
        )

    def _queue_heads(self, rows: DataFrame) -> DataFrame:
        """Return the next rows to match at each point, ending a truncated queue with a sentinel row.

        The sentinel represents the omitted rows. Its horizon is 0, so it is never matched and it blocks
        any row that would match it.
        """
        head_size = max(self.tile_rows // 4, 1)
        min_turns = materialize(
            rows.groupBy(*self._site).agg(F.min("turn").alias("front"))
        )
        heads = rows.join(min_turns, self._site).filter(f"turn <= front + {head_size}")
        horizon = F.expr(
            f"if(turn = front + {head_size}, 0, {_UNBOUNDED_RADIUS})"
        ).alias("horizon")
        return materialize(heads.select(*self._site, "id", horizon))

    def _regional_pairs(self, rows: DataFrame) -> DataFrame:
        """Match all tiles in parallel, limiting each point's horizon to its tile's bounding box."""
        keys = [*self.block, "tile"]
        with_coords = rows.selectExpr(
            "*", *[f"point[{i}] AS x{i}" for i in range(self.dimensions)]
        )
        tiled = cut_into_tiles(
            with_coords, self.block, self.dimensions, self.tile_rows
        ).points
        margins = [f"x{i} - low{i}, high{i} - x{i}" for i in range(self.dimensions)]
        safe_radius = F.expr(f"least({', '.join(margins)}) + 1")
        with_bounds = tiled.join(
            compute_bounding_boxes(tiled, keys, self.dimensions), keys
        )
        return self._pair(
            with_bounds.withColumn(
                "horizon", F.least("horizon", safe_radius * safe_radius)
            )
        )

    def _frontier_rows(self, block_rows: int) -> int:
        return min(
            math.isqrt(block_rows * self.tile_rows), _FRONTIER_TILES * self.tile_rows
        )

    def _frontier_pairs(self, rows: DataFrame, max_rows: int) -> DataFrame:
        """Match mutual nearest neighbours, plus one tile of the rows closest to the opposite side."""
        block = list(self.block)
        nearest = self._favourites(rows)
        reversed_pairs = nearest.selectExpr(*block, "id AS partner", "partner AS id")
        mutual = nearest.filter("is_left").join(
            reversed_pairs, [*block, "id", "partner"], "left_semi"
        )

        # No row excluded from the tile has a partner closer than the cutoff.
        cutoffs = (
            running_by_value(nearest, block, "square", n=F.lit(1))
            .filter(f"n_before + n > {max_rows}")
            .groupBy(*block)
            .agg(F.min("square").alias("cutoff"))
        )
        frontier = (
            nearest.join(broadcast_if_small(cutoffs), block, "left")
            .filter("cutoff IS NULL OR square < cutoff")
            .withColumns(
                {"tile": F.lit(ROOT_TILE), "horizon": F.least("horizon", "cutoff")}
            )
        )
        return (
            self._pair(frontier)
            .union(mutual.select(*block, "id", "partner", "square"))
            .distinct()
        )

    def _favourites(self, rows: DataFrame) -> DataFrame:
        """Add each row's nearest `partner` on the opposite side and their squared distance (`square`)."""
        scaled = rows.withColumn(
            "scale", F.array_repeat(F.lit(1).cast("long"), self.dimensions)
        )
        nearest_join = NearestNeighbourJoin(
            [*self.block, "is_left"], [Fraction(1)] * self.dimensions
        )
        neighbours = nearest_join(
            scaled.withColumn("is_left", ~F.col("is_left")), scaled
        )
        partner_points = rows.selectExpr(*self.block, "id AS partner", "point AS there")
        deltas = [f"(point[{i}] - there[{i}])" for i in range(self.dimensions)]
        return materialize(
            neighbours.selectExpr(*self.block, "id", "neighbour AS partner")
            .join(partner_points, [*self.block, "partner"])
            .join(rows, [*self.block, "id"])
            .withColumn(
                "square", F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
            )
        )

    def _pair(self, tiles: DataFrame) -> DataFrame:
        keys = [*self.block, "tile"]
        dimensions = self.dimensions
        tiles = repartition_without_coalescing(
            tiles.select(*keys, "is_left", "id", "point", "horizon"), *keys
        )
        pairs = tiles.groupBy(*keys).applyInArrow(
            lambda tile: pair_in_tile(tile, dimensions),
            StructType(
                [*tiles.schema, *StructType.fromDDL("partner string, square bigint")]
            ),
        )
        return pairs.select(*self.block, "id", "partner", "square")
