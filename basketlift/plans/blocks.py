"""Standalone entry points for the intermediate tables of the search-ad measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlift.functions.money import cast_decimals_to_double
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week, whole_period
from basketlift.stages.catalog import (
    find_covered_products,
    expand_groups,
    invalid_patterns,
    parse_groups,
)
from basketlift.stages.clicks import resolve_clicks
from basketlift.stages.cohorts import held_out_weeks
from basketlift.stages.spend import merge_cards, spend_by_week, build_spend_panel


@whole_period
def product_group_paths(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Parse each ad product group's condition text into a category path, a type path and a product id."""
    return parse_groups(scope.study(spark, data_dir).sources["ad_product_group"])


@whole_period
def advertised_product_paths(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the advertised products' category and type paths, normalized for matching to groups."""
    return scope.study(spark, data_dir).advertised_paths


@whole_period
def product_group_products(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Expand each ad product group to the products it matches by id, category path or type path."""
    study = scope.study(spark, data_dir)
    return expand_groups(
        study.group_paths, study.advertised_paths, study.settings.group_matching
    )


@whole_period
def pattern_group_products(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Expand each group to its products, treating paths as regular expressions, and flag invalid patterns.

    `status` is `listed`, `matched` or `invalid`. An invalid group gets one such row, with a null product.
    """
    study = scope.study(spark, data_dir)
    invalid = invalid_patterns(study.group_paths).selectExpr(
        "group_id", "group_text", "NULL", "'invalid'"
    )
    return find_covered_products(
        study.group_paths, study.advertised_paths, "pattern"
    ).union(invalid.distinct())


@scoped_by_week(time="time_utc")
def resolved_clicks(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Resolve each deduplicated ad click to the customers mapped to its device at click time."""
    study = scope.study(spark, data_dir)
    study.sources.check(["ad_click", "identity_map"])
    return resolve_clicks(study.click_feed, study.sources["identity_map"])


@scoped_by_week(time="time_utc")
def click_products(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the click detail table: each identified click joined to every product in its ad group."""
    return scope.study(spark, data_dir).click_products


@scoped_by_week(time="start_txn_time")
def basket_spend(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each customer's baskets with their line count and the amount paid net of rewards."""
    return cast_decimals_to_double(scope.study(spark, data_dir).baskets)


@scoped_by_week()
def product_spend(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return customer spend around product-ad clicks, by basket, article and channel."""
    return scope.study(spark, data_dir).product_spend


@scoped_by_week()
def week_channel_spend(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return online, offline and total net spend per customer and week."""
    daily_spend = scope.study(spark, data_dir).daily_spend()
    return cast_decimals_to_double(spend_by_week(daily_spend).drop("lines"))


@scoped_by_week()
def holdout_buyers(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the customers who purchased while in the marketing holdout, with line counts per week."""
    study = scope.study(spark, data_dir)
    return held_out_weeks(
        merge_cards(study.daily_spend()), study.sources["control_group"]
    )


@scoped_by_week()
def customer_week_segments(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return one value segment per customer and week, with its value and share-of-wallet tiers."""
    return scope.study(spark, data_dir).segments


@scoped_by_week()
def trailing_spend_panel(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return uniformly defined trailing spend, activity and recency per purchasing customer and week."""
    # Read the full history because recency has an unbounded lookback.
    return build_spend_panel(
        Scope(settings=scope.settings).study(spark, data_dir).daily_spend()
    )


@scoped_by_week()
def match_features(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return both cohorts with aligned segments and features as pooled weekly percentile ranks."""
    return scope.study(spark, data_dir).ranks


@scoped_by_week()
def customer_lift(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each treated customer's incremental spend over their control, with other campaigns' claims."""
    return cast_decimals_to_double(scope.study(spark, data_dir).lift)
