"""Audit of false positives from expanding product groups by path containment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.conditions import (
    LEVEL_KEYS,
    WILDCARD,
    extract_condition_value,
)
from basketlift.operators.salting import fan_out_join
from basketlift.plans.scope import FULL_SCOPE, Scope, whole_period
from basketlift.stages.catalog import deduplicate_listings, expand_groups


def expand_groups_by_level(groups: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Return the (`group_id`, `group_text`, `product_id`) rows where one listing meets every level condition.

    Groups constrain different sets of levels, so each listing is exploded to one row per set in use
    (fewer than 128) with its unconstrained levels set to null. This reduces the match to an equi-join.
    """
    level_values = [
        extract_condition_value("group_text", key) for key in LEVEL_KEYS.values()
    ]
    group_levels = groups.withColumn(
        "levels",
        F.array(*[F.when(~value.isin("", WILDCARD), value) for value in level_values]),
    ).filter("exists(levels, level -> level IS NOT NULL)")
    level_masks = group_levels.select(
        F.expr("collect_set(transform(levels, level -> level IS NOT NULL))")
    )
    listing_levels = (
        deduplicate_listings(product_feed)
        .select(
            "product_id",
            F.array(*LEVEL_KEYS).alias("path"),
            level_masks.scalar().alias("sets"),
        )
        .selectExpr("product_id", "path", "explode(sets) AS constrained")
        .selectExpr(
            "product_id",
            "zip_with(path, constrained, (v, keep) -> if(keep, v, NULL)) AS levels",
        )
    )
    matched = fan_out_join(
        group_levels.drop("product_id"), listing_levels, ["levels"], "inner"
    )
    return matched.select("group_id", "group_text", "product_id")


@whole_period
def strict_group_products(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each path-based group's products, flagged as strict matches, loose matches or both."""
    study = scope.study(spark, data_dir)
    groups = study.group_paths.filter("product_id = ''")
    strict_matches = expand_groups_by_level(groups, study.sources["product_advertised"])
    loose_matches = expand_groups(groups, study.advertised_paths)
    return (
        strict_matches.withColumn("strict", F.lit(True))
        .union(loose_matches.withColumn("strict", F.lit(False)))
        .groupBy(*strict_matches.columns)
        .agg(F.expr("max(strict) AS is_strict"), F.expr("max(NOT strict) AS is_loose"))
    )
