"""An approximate nearest-neighbour join for percentile ranks, in one pass over a fixed grid.

Ranks are uniformly distributed by construction, so a regular grid gives balanced partitions without
the iterative splitting that the exact search needs, and each query searches a single cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.operators.nearest import NearestNeighbourJoin
from basketlift.operators.salting import broadcast_if_small, salt_join_sides
from basketlift.sources.scratch import materialize, materialize_table

ROWS_PER_CELL = 2048
MIN_PROVEN_FRACTION = 0.95

# Each cell also includes the candidates within this margin around it, as a fraction of the cell width.
_CELL_MARGIN = 0.125
_QUERY_CELLS = 16
_POINT_COLUMNS = ("id", "point", "scale")


@dataclass(frozen=True)
class GridJoin:
    """Finds one approximate nearest neighbour per query, taking the same input as `NearestNeighbourJoin`.

    A match is *proven* if no candidate outside the cell's margin could be closer by more than the relative
    tolerance `slack`. The remaining queries fall back to searching one candidate per cube of side `slack`,
    with an error of at most the cube's diagonal. If the fraction of proven queries in a block is below
    `MIN_PROVEN_FRACTION`, the fallback searches all of the block's candidates.
    """

    block: Sequence[str]
    weights: Sequence[Fraction]
    slack: float
    cell_rows: int = ROWS_PER_CELL

    def __call__(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the block columns, `id`, `place` (always 0), `neighbour` and its exact `distance`."""
        block = list(self.block)
        queries, candidates = (
            df.select(*block, *_POINT_COLUMNS) for df in (queries, candidates)
        )
        proven = materialize_table(self._proven(queries, candidates))
        unproven = materialize(queries.join(proven, [*block, "id"], "left_anti"))
        proven_flags = proven.selectExpr(*block, "1 AS proven").union(
            unproven.selectExpr(*block, "0")
        )
        proven_fractions = broadcast_if_small(
            proven_flags.groupBy(*block).agg(F.avg("proven").alias("share"))
        )

        cube = F.array(
            *[F.floor(_rank(axis) / self.slack) for axis in range(len(self.weights))]
        )
        downsampled = (
            candidates.join(proven_fractions, block)
            .filter("share < 1")
            .groupBy(
                *block,
                F.when(F.col("share") >= MIN_PROVEN_FRACTION, cube).otherwise(
                    F.col("point")
                ),
            )
            .agg(F.min(F.struct(*_POINT_COLUMNS)).alias("first"))
            .select(*block, "first.*")
        )
        return proven.union(
            NearestNeighbourJoin(block, self.weights)(
                unproven, materialize(downsampled)
            )
        )

    def _proven(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Search a grid of `side` by `side` cells over the first two axes and return the proven matches."""
        block = list(self.block)
        axes = range(min(len(self.weights), 2))
        side = F.col("side")
        cell_cols = [f"cell{axis}" for axis in axes]
        min_side = F.ceil((F.count("*") / self.cell_rows) ** (1 / len(axes)))
        sides = broadcast_if_small(
            candidates.groupBy(*block).agg(F.greatest(min_side, F.lit(2)).alias("side"))
        )

        def cell_index(axis: int, offset: float) -> Column:
            return F.least(
                F.greatest(F.floor(_rank(axis) * side + offset), F.lit(0)), side - 1
            )

        query_df = queries.join(sides, block)
        candidate_df = (
            candidates.groupBy(*block, "point", "scale")
            .agg(F.min("id").alias("id"))
            .join(sides, block)
        )
        boundary_distances = [F.lit(float("inf"))]
        for axis, name in enumerate(cell_cols):
            nearby_cells = F.sequence(
                cell_index(axis, -_CELL_MARGIN), cell_index(axis, _CELL_MARGIN)
            )
            query_df = query_df.withColumn(name, cell_index(axis, 0))
            candidate_df = candidate_df.withColumn(name, F.explode(nearby_cells))
            cell_offset = _rank(axis) * side - F.col(name)
            cell_width = float(self.weights[axis]) / side
            boundary_distances.append(
                F.when(F.col(name) > 0, (cell_offset + _CELL_MARGIN) * cell_width)
            )
            boundary_distances.append(
                F.when(
                    F.col(name) < side - 1,
                    (1 - cell_offset + _CELL_MARGIN) * cell_width,
                )
            )

        tagged = query_df.withColumn("is_query", F.lit(True)), candidate_df.withColumn(
            "is_query", F.lit(False)
        )
        salted = salt_join_sides(
            *tagged, [*block, *cell_cols], "piece", _QUERY_CELLS * self.cell_rows
        )
        matches = NearestNeighbourJoin(block, self.weights).search_groups(
            *salted, [*block, *cell_cols, "piece"]
        )
        is_proven = F.col("distance") <= (1 + self.slack) * F.least(*boundary_distances)
        return matches.filter(is_proven).select(
            *block, "id", "place", "neighbour", "distance"
        )


def _rank(axis: int) -> Column:
    return F.col("point")[axis] / F.col("scale")[axis]
