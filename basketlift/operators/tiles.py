"""Spatial partitioning of points into tiles of bounded size, and tile lookup for neighbour queries.

Uses only aggregations and joins. Point coordinates are the numeric columns `x0`, `x1`...
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators.salting import broadcast_if_small
from basketlift.sources.scratch import materialize, materialize_table

ROOT_TILE = ""

_PARTS_PER_SPLIT = 64
# With more levels per stage, codegen produces a method too large for the JVM to compile.
_LEVELS_PER_STAGE = 3


@dataclass(frozen=True)
class Tiling:
    """A spatial index: the points with their `tile`, and per tree level one row for each split tile.

    Each such row holds the tile's grid, its child tiles in `parts` (each with `tile`, `size` and a
    bounding box from `low` to `high`) and `routes`, which maps each grid cell to the nearest child,
    preferring those with at least `wanted` points. Bounding boxes of different tiles never overlap.
    """

    points: DataFrame
    levels: Sequence[DataFrame]
    block: Sequence[str]
    dimensions: int
    wanted: int

    def home_tiles(self, queries: DataFrame) -> DataFrame:
        """Assign each query point the `tile` that contains it, or a nearby one."""
        return self._descend(queries, lambda df: df.withColumnRenamed("near", "part"))

    def tiles_in_reach(self, queries: DataFrame, margin: float) -> DataFrame:
        """Return one row per query and `tile` within its `radius` that may contain its nearest neighbours.

        At each level the radius is tightened to the farthest corner of the nearest child with enough
        points, so even a query with a large initial radius is pruned to a few tiles.
        """
        max_distance_sql = _build_norm_sql(
            self.dimensions, "greatest(x# - near.low#, near.high# - x#)"
        )
        radius_sql = f"least(radius, if(near.size >= {self.wanted}, {max_distance_sql} + {margin}D, NULL))"
        is_contained_sql = (
            "(cells# = 1 OR least(x# - near.low#, near.high# - x#) >= radius)"
        )
        candidates_sql = f"if({' AND '.join(_expand_per_axis(self.dimensions, is_contained_sql))}, array(near), parts)"

        def select_children_in_radius(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("radius", F.expr(radius_sql))
                .withColumn("part", F.explode_outer(F.expr(candidates_sql)))
                .filter(
                    f"part IS NULL OR {_build_box_distance_sql(self.dimensions, 'x#')} <= radius"
                )
            )

        return self._descend(
            queries.withColumn("radius", F.col("radius") + margin),
            select_children_in_radius,
        )

    def _descend(
        self, queries: DataFrame, select_children: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Route queries down the tree. `select_children` adds `part`, given the split and its `near` child."""
        routed = queries.withColumn("tile", F.lit(ROOT_TILE))
        nearest = F.expr(f"routes[{_cell(self.dimensions)}]")
        for depth, splits in enumerate(self.levels, start=1):
            selected = select_children(
                routed.join(splits, [*self.block, "tile"], "left").withColumn(
                    "near", nearest
                )
            )
            routed = selected.selectExpr(
                *queries.columns, "coalesce(part.tile, tile) AS tile"
            )
            if depth % _LEVELS_PER_STAGE == 0 and depth < len(self.levels):
                routed = materialize(routed)
        return routed


def cut_into_tiles(
    points: DataFrame,
    block_keys: Sequence[str],
    dimensions: int,
    max_tile_rows: int,
    min_points: int = 1,
) -> Tiling:
    """Recursively partition each block's points until no tile exceeds `max_tile_rows`.

    Each split uses a grid over the tile's own bounding box, so dense regions get smaller tiles than
    sparse ones. Identical points cannot be separated; deduplicate or cap them first.
    """
    keys = [*block_keys, "tile"]
    points = materialize(points.withColumn("tile", F.lit(ROOT_TILE)))
    boxes = materialize(compute_bounding_boxes(points, keys, dimensions))
    levels = []
    has_extent_sql = " OR ".join(_expand_per_axis(dimensions, "low# < high#"))
    while not (
        oversized := boxes.filter(f"size > {max_tile_rows} AND ({has_extent_sql})")
    ).isEmpty():
        grids = broadcast_if_small(
            _build_grids(oversized, keys, dimensions, max_tile_rows)
        )
        reassigned = materialize_table(
            points.join(grids, keys, "left")
            .withColumn("cell", F.expr(f"if(side IS NULL, NULL, {_cell(dimensions)})"))
            .withColumns(
                {"parent": F.col("tile"), "tile": F.concat_ws(".", "tile", "cell")}
            )
            .select(*points.columns, "parent", "cell")
        )
        split_points = reassigned.filter("cell IS NOT NULL")
        boxes = materialize(
            compute_bounding_boxes(split_points, [*keys, "parent", "cell"], dimensions)
        )
        children = boxes.groupBy(*block_keys, F.col("parent").alias("tile")).agg(
            F.collect_list(F.struct(*boxes.drop(*block_keys, "parent").columns)).alias(
                "parts"
            )
        )
        splits = children.join(grids, keys).withColumn(
            "routes", F.expr(_build_routing_sql(dimensions, min_points))
        )
        levels.append(broadcast_if_small(splits))
        points = reassigned.drop("parent", "cell")
    return Tiling(points, levels, block_keys, dimensions, min_points)


def compute_bounding_boxes(
    points: DataFrame, keys: Sequence[str], dimensions: int
) -> DataFrame:
    """Return the point count (`size`) and bounding box (`low0`, `high0`...) for each key."""
    bound_exprs = _expand_per_axis(dimensions, "min(x#) AS low#", "max(x#) AS high#")
    return points.groupBy(*keys).agg(
        F.count("*").alias("size"), *map(F.expr, bound_exprs)
    )


def _build_grids(
    boxes: DataFrame, keys: Sequence[str], dimensions: int, max_tile_rows: int
) -> DataFrame:
    """Build a stride-indexed grid of cubic cells per box, aiming for a third of `max_tile_rows` per cell."""
    extents = ", ".join(_expand_per_axis(dimensions, "high# - low#"))
    strides = [
        f"stride{axis} * cells{axis} AS stride{axis + 1}" for axis in range(dimensions)
    ]
    return boxes.selectExpr(
        *keys,
        f"least(3 * size / {max_tile_rows}, {_PARTS_PER_SPLIT}) + 0.5 AS parts",
        f"size(filter(array({extents}), extent -> extent > 0)) AS spread_axes",
        "greatest(int(pow(parts, 1 / spread_axes)), 2) AS most",
        f"array_max(array({extents})) / most AS side",
        *_expand_per_axis(dimensions, "low# AS origin#"),
        *_expand_per_axis(
            dimensions, "least(int((high# - low#) / side) + 1, most) AS cells#"
        ),
        "1 AS stride0",
        *strides,
    ).drop("parts", "spread_axes", "most")


def _cell(dimensions: int) -> str:
    """Build SQL for a point's grid cell index, clamped to the nearest cell if it is outside the grid."""
    axis_index_sql = "floor(least(greatest((x# - origin#) / side, 0), cells# - 1))"
    return f"int({' + '.join(_expand_per_axis(dimensions, f'{axis_index_sql} * stride#'))})"


def _build_routing_sql(dimensions: int, min_points: int) -> str:
    distance_sql = _build_box_distance_sql(
        dimensions, "(origin# + side * (n div stride# % cells# + 0.5D))"
    )
    ranked_sql = f"transform(parts, part -> struct(part.size < {min_points}, part.cell != n, {distance_sql}, part))"
    return f"transform(sequence(0, stride{dimensions} - 1), n -> array_min({ranked_sql}).part)"


def _build_box_distance_sql(dimensions: int, point_sql: str) -> str:
    """Build SQL for the Euclidean distance from a point to the bounding box of `part`."""
    return _build_norm_sql(
        dimensions, f"greatest(part.low# - {point_sql}, {point_sql} - part.high#, 0D)"
    )


def _build_norm_sql(dimensions: int, component_sql: str) -> str:
    return (
        f"sqrt({' + '.join(_expand_per_axis(dimensions, f'pow({component_sql}, 2)'))})"
    )


def _expand_per_axis(dimensions: int, *templates: str) -> list[str]:
    """Expand SQL templates once per axis, replacing `#` with the axis index."""
    return [
        sql.replace("#", str(axis)) for axis in range(dimensions) for sql in templates
    ]
