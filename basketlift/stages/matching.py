"""Match each treated customer to the most similar control customers in the same week."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.config import MatchSettings
from basketlift.functions.segments import TIER_COLUMNS, is_known_segment, segment_tiers
from basketlift.operators.grid import GridJoin
from basketlift.operators.nearest import NearestNeighbourJoin
from basketlift.operators.one_to_one import OneToOneJoin
from basketlift.operators.projections import ProjectionJoin
from basketlift.operators.ranks import compute_percentile_ranks
from basketlift.operators.salting import lookup_join
from basketlift.sources.scratch import materialize
from basketlift.sources.tables import SchemaError, require_columns

# Maps each dormant segment to the control segments to drop in weeks with no target in that segment.
DORMANT_SEGMENTS = {"INACTIVE": ("INACTIVE", "NA"), "LAPSED": ("LAPSED", "NA")}

RANK_COLUMNS = {
    "spend_8wk": "rank_8wk",
    "spend_26wk": "rank_26wk",
    "cvm_value": "rank_value",
    "cvm_sow": "rank_sow",
}

_WORKING_COLUMNS = frozenset(
    ["is_target", "id", "point", "scale", "scope", "used_fallback"]
)


def uses_segments(settings: MatchSettings) -> bool:
    """Return whether the value segment `cvm` or its tiers are used as a blocking key or feature."""
    return not {"cvm", *TIER_COLUMNS}.isdisjoint(
        [*settings.block_by, *settings.features]
    )


def combine_cohorts(
    targets: DataFrame, controls: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Union both cohorts with an `is_target` flag, raising if either lacks a configured column.

    Extra target columns are preserved. A customer may appear once in each block.
    """
    columns = _get_matching_columns(settings)
    require_columns(targets, columns, "the target cohort")
    require_columns(controls, columns, "the control cohort")
    if conflicts := sorted(_WORKING_COLUMNS.intersection(targets.columns)):
        raise SchemaError(
            f"the target cohort has columns that matching needs for itself: {', '.join(conflicts)}"
        )
    return targets.withColumn("is_target", F.lit(True)).unionByName(
        controls.selectExpr(*columns, "false AS is_target"), allowMissingColumns=True
    )


def export_columns(pairs: DataFrame, settings: MatchSettings) -> list[str]:
    """Return the configured export columns, defaulting to the customer, distance and offer columns."""
    default_columns = [
        name
        for name in pairs.columns
        if any(part in name for part in ("crn", "dist", "offer_nbr"))
    ]
    require_columns(pairs, settings.export_columns or (), "the table of pairs")
    return list(settings.export_columns or default_columns)


def count_unknown_segments() -> Column:
    """Return an aggregate counting customers whose segment code has no tiers. Their tier ranks are 0."""
    return F.count_if(~is_known_segment())


def align_segments(cohorts: DataFrame) -> DataFrame:
    """Drop weeks without targets, and controls for dormant segments absent from the week's targets."""
    exclusions = [
        F.when(~F.max(F.col("cvm") == segment), F.lit(list(control_segments)))
        for segment, control_segments in DORMANT_SEGMENTS.items()
    ]
    excluded_segments = F.flatten(F.array_compact(F.array(*exclusions))).alias(
        "unwanted"
    )
    # One row per week, so this is small enough to broadcast.
    weeks = cohorts.filter("is_target").groupBy("ref_dt").agg(excluded_segments)
    aligned = cohorts.join(F.broadcast(weeks), "ref_dt")
    return aligned.filter("is_target OR NOT array_contains(unwanted, cvm)").drop(
        "unwanted"
    )


def build_ranked_pool(cohorts: DataFrame, settings: MatchSettings) -> DataFrame:
    """Add weekly feature ranks (`point / scale`) across both cohorts, aligning segments first if used."""
    if uses_segments(settings):
        cohorts = align_segments(cohorts).withColumns(segment_tiers())
    return compute_percentile_ranks(cohorts, ["ref_dt"], settings.features)


def get_rank_columns(features: Sequence[str]) -> list[Column]:
    """Return each feature's rank in a ranked pool as a named double column."""
    return [
        F.expr(f"point[{axis}] / scale[{axis}]").alias(
            RANK_COLUMNS.get(name, f"rank_{name}")
        )
        for axis, name in enumerate(features)
    ]


def get_rank_quartile(features: Sequence[str], feature: str) -> Column:
    """Return a feature's quartile, `ceil(4 * rank)`, using integer arithmetic for exact boundaries."""
    axis = list(features).index(feature)
    return F.expr(f"(4 * point[{axis}] + scale[{axis}] - 1) div scale[{axis}]")


def match_nearest(pool: DataFrame, settings: MatchSettings) -> DataFrame:
    """Match each target to its nearest controls `crn_0`, `crn_1`... at distances `dist_0`, `dist_1`...

    Matching is with replacement. Distances are divided by the square root of the number of features,
    which normalizes unweighted distances to [0, 1]. With `block_by`, a target whose block has no
    control falls back to the whole week and is flagged with `used_fallback`. The target's block columns,
    export columns and any columns that are neither matched on nor standard features are passed through.
    """
    consumed_columns = {
        *_get_matching_columns(settings),
        *RANK_COLUMNS,
        *_WORKING_COLUMNS,
    }
    required_columns = {
        "ref_dt",
        "crn",
        *settings.block_by,
        *(settings.export_columns or ()),
    }
    output_columns = [
        name
        for name in pool.columns
        if name in required_columns or name not in consumed_columns
    ]
    pool = pool.withColumn("id", F.col("crn"))
    targets = pool.filter("is_target")
    controls = pool.filter("NOT is_target")
    if not settings.block_by:
        matches = _find_nearest_controls(
            targets, controls, ["ref_dt"], settings
        ).withColumnRenamed("id", "crn")
        return (
            matches
            if len(output_columns) == 2
            else targets.select(output_columns).join(matches, ["ref_dt", "crn"])
        )

    # `scope` is the block key, or an empty string for the whole week, so one search also covers fallbacks.
    block_key = F.to_json(
        F.struct(
            *[F.col(name).cast("string").alias(name) for name in settings.block_by]
        )
    )
    join_keys = ["ref_dt", "scope"]
    controls = controls.select(
        "ref_dt", block_key.alias("scope"), "id", "point", "scale"
    )
    control_blocks = controls.selectExpr(
        *join_keys, "false AS used_fallback"
    ).distinct()
    # One customer may be a target in several blocks, so include the block key in the ID.
    targets = targets.withColumns(
        {"scope": block_key, "id": F.concat(block_key, "crn")}
    )
    targets = materialize(
        lookup_join(targets, control_blocks, join_keys, "left", spread_by=["crn"])
        .fillna({"used_fallback": True})
        .withColumn("scope", F.expr("if(used_fallback, '', scope)"))
    )
    # One row per week, so this is small enough to broadcast.
    fallback_weeks = F.broadcast(
        targets.filter("used_fallback").select(*join_keys).distinct()
    )
    fallback_controls = controls.drop("scope").join(fallback_weeks, "ref_dt").distinct()
    matches = _find_nearest_controls(
        targets, controls.unionByName(fallback_controls), join_keys, settings
    )
    return targets.join(matches, ["ref_dt", "id"]).select(
        *output_columns, *matches.columns[2:], "used_fallback"
    )


def match_one_to_one(pool: DataFrame, settings: MatchSettings) -> DataFrame:
    """Greedily match targets and controls within blocks, closest first, without replacement.

    The features must be unweighted and non-null, so that all their ranks share one denominator.
    """
    if settings.weights or set(settings.features) & set(TIER_COLUMNS):
        raise ValueError(
            "one-to-one matching needs unweighted features that are never null"
        )
    block_columns = ["ref_dt", *settings.block_by]
    dimensions = len(settings.features)
    points = pool.withColumnsRenamed({"crn": "id", "is_target": "is_left"})
    # One row per week, so this is small enough to broadcast.
    rank_scales = F.broadcast(pool.selectExpr("ref_dt", "scale[0] AS unit").distinct())
    return (
        OneToOneJoin(block_columns, dimensions)(points)
        .join(rank_scales, "ref_dt")
        .selectExpr(
            "ref_dt",
            "id AS crn",
            *settings.block_by,
            "partner AS crn_0",
            f"sqrt(square / {dimensions}) / unit AS dist_0",
        )
    )


def get_pair_members(pairs: DataFrame) -> DataFrame:
    """Return each (`ref_dt`, `crn`) on either side of the pairs, with `is_target` and its pair count `uses`."""
    members = pairs.selectExpr(
        "ref_dt", "stack(2, crn, true, crn_0, false) AS (crn, is_target)"
    )
    return members.groupBy(*members.columns).agg(F.count("*").alias("uses"))


def _get_matching_columns(settings: MatchSettings) -> list[str]:
    segment_columns = ["cvm"] if uses_segments(settings) else []
    unique_columns = dict.fromkeys(
        ["ref_dt", "crn", *segment_columns, *settings.block_by, *settings.features]
    )
    return [name for name in unique_columns if name not in TIER_COLUMNS]


def _find_nearest_controls(
    targets: DataFrame,
    controls: DataFrame,
    block_columns: Sequence[str],
    settings: MatchSettings,
) -> DataFrame:
    if settings.slack:
        matches = GridJoin(block_columns, settings.feature_weights, settings.slack)(
            targets, controls
        )
    elif settings.recall < 1:
        tolerance = settings.tolerance * math.sqrt(len(settings.features))
        projection_join = ProjectionJoin(
            block_columns,
            settings.feature_weights,
            settings.recall,
            tolerance,
            settings.seed,
        )
        matches = projection_join(targets, controls)
    else:
        matches = NearestNeighbourJoin(
            block_columns, settings.feature_weights, settings.neighbours
        )(targets, controls)
    distance = F.col("distance") / math.sqrt(len(settings.features))
    if settings.neighbours == 1:
        return matches.select(
            "ref_dt", "id", F.expr("neighbour AS crn_0"), distance.alias("dist_0")
        )
    return matches.groupBy("ref_dt", "id").agg(
        *[
            F.max(F.when(F.col("place") == rank, value)).alias(f"{name}_{rank}")
            for name, value in (("crn", F.col("neighbour")), ("dist", distance))
            for rank in range(settings.neighbours)
        ]
    )
