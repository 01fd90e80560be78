"""Product ad reports: conversion by product group, directly attributed articles and halo sales."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.functions.money import cast_decimals_to_double
from basketlift.functions.timeline import utc_week_start
from basketlift.operators.bands import Band, with_coverage_flags
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week, whole_period
from basketlift.sources.scratch import materialize
from basketlift.stages.attribution import add_click_instant, find_direct_purchases
from basketlift.stages.journeys import find_attributed_purchases, add_last_click

NEW_BUYER_WEEKS = 26


def compute_group_conversion(
    clicks: DataFrame, basket_articles: DataFrame, group_articles: DataFrame, band: Band
) -> DataFrame:
    """Count clicks followed by any purchase and by a direct purchase, per click week and product group."""
    product_clicks = add_click_instant(clicks.filter("is_product")).withColumnRenamed(
        "segment", "group_id"
    )
    attributed = materialize(
        find_attributed_purchases(
            basket_articles.drop("lines", "spend"), product_clicks, band
        )
    )
    direct_purchases = find_direct_purchases(attributed, clicks, group_articles, band)
    flagged = with_coverage_flags(
        product_clicks, attributed, ["crn"], band.reverse, converted=F.lit(True)
    )
    flagged = with_coverage_flags(
        flagged, direct_purchases, ["crn", "group_id"], band.reverse, direct=F.lit(True)
    )
    return flagged.groupBy(utc_week_start("time_utc").alias("ref_dt"), "group_id").agg(
        F.expr("count(*) AS click_count"),
        F.expr("count(DISTINCT crn) AS customers"),
        F.expr("count_if(converted) AS converted_clicks"),
        F.expr("count_if(direct) AS direct_clicks"),
        F.expr("count_if(direct) / count(*) AS direct_rate"),
    )


@scoped_by_week()
def product_group_performance(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report weekly clicks, customers and conversion for every clicked ad product group."""
    study = scope.widened(
        after=math.ceil(scope.settings.attribution_hours / (7 * 24))
    ).study(spark, data_dir)
    return compute_group_conversion(
        study.clicks, study.clicker_articles, study.group_articles, study.band
    )


def find_direct_buyers(
    clicks: DataFrame, basket_articles: DataFrame, group_articles: DataFrame, band: Band
) -> DataFrame:
    """Return each customer's weekly `spend` per article bought after a click on an ad covering it."""
    product_clicks = add_click_instant(clicks.filter("is_product"))
    attributed = materialize(
        find_attributed_purchases(basket_articles, product_clicks, band)
    )
    return (
        find_direct_purchases(attributed, clicks, group_articles, band)
        .drop("group_id")
        .distinct()
        .groupBy(utc_week_start("start_txn_time").alias("ref_dt"), "article_nbr", "crn")
        .agg(F.sum("spend").alias("spend"))
    )


def find_best_sellers(
    buyers: DataFrame, lines: DataFrame, cardholders: DataFrame, top: int
) -> DataFrame:
    """Return each week's `top` articles by direct spend, counting buyers who had not bought them recently."""
    keys = ["ref_dt", "article_nbr"]
    buyers = materialize(buyers)
    articles = buyers.groupBy(*keys).agg(
        F.expr("coalesce(sum(spend), 0) AS direct_spend"), F.expr("count(*) AS buyers")
    )
    order_by = F.desc("direct_spend"), F.asc("article_nbr")
    # At most `top` rows per week, so both broadcasts are bounded.
    top_articles = materialize(_take_top_n_per_key(articles, "ref_dt", top, *order_by))
    purchase_history = (
        lines.join(F.broadcast(top_articles), "article_nbr", "left_semi")
        .select(
            "lylty_card_nbr",
            "article_nbr",
            utc_week_start("start_txn_time").alias("bought_in"),
        )
        .distinct()
        .join(cardholders, "lylty_card_nbr")
        .selectExpr("crn AS buyer", "article_nbr AS bought", "bought_in")
        .distinct()
    )
    bought_before = F.expr(
        "crn = buyer AND article_nbr = bought "
        f"AND datediff(ref_dt, bought_in) BETWEEN 1 AND {7 * NEW_BUYER_WEEKS}"
    )
    new_buyer_counts = (
        buyers.join(F.broadcast(top_articles), keys, "left_semi")
        .join(purchase_history, bought_before, "left_anti")
        .groupBy(*keys)
        .agg(F.count("*").alias("new_buyers"))
    )
    return (
        cast_decimals_to_double(top_articles)
        .join(new_buyer_counts, keys, "left")
        .fillna(0)
        .select(
            "ref_dt", "position", "article_nbr", "direct_spend", "buyers", "new_buyers"
        )
    )


@scoped_by_week()
def top_direct_articles(
    spark: SparkSession, data_dir: str, top: int = 20, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Rank each week's articles by spend directly attributed to their ads, with new buyer counts."""
    study = scope.study(spark, data_dir)
    buyers = find_direct_buyers(
        study.clicks, study.clicker_articles, study.group_articles, study.band
    )
    lines = scope.widened(before=NEW_BUYER_WEEKS).study(spark, data_dir).lines
    return find_best_sellers(buyers, lines, study.holders, top)


def find_halo_articles(
    group_baskets: DataFrame,
    basket_articles: DataFrame,
    group_articles: DataFrame,
    top: int,
) -> DataFrame:
    """Return, per `group_id`, the `top` articles outside the group in the baskets attributed to it."""
    articles = (
        group_baskets.select("crn", "start_txn_time", "group_id")
        .join(basket_articles, ["crn", "start_txn_time"])
        .groupBy("group_id", "article_nbr")
        .agg(
            F.expr("count(*) AS baskets"),
            F.expr("coalesce(sum(spend), 0) AS halo_spend"),
        )
        .join(group_articles.hint("merge"), ["group_id", "article_nbr"], "left_anti")
    )
    order_by = F.desc("baskets"), F.desc("halo_spend"), F.asc("article_nbr")
    ranked = cast_decimals_to_double(
        _take_top_n_per_key(articles, "group_id", top, *order_by)
    )
    return ranked.select("group_id", "position", "article_nbr", "baskets", "halo_spend")


@whole_period
def halo_articles(
    spark: SparkSession, data_dir: str, top: int = 5, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report the top articles outside each product group that customers buy after clicking its ads."""
    study = scope.unstored().study(spark, data_dir)
    product_clicks = add_click_instant(study.clicks.filter("is_product"))
    articles = materialize(
        find_attributed_purchases(study.clicker_articles, product_clicks, study.band)
    )
    baskets = articles.groupBy("crn", "start_txn_time").agg(
        F.sum("spend").alias("spend")
    )
    attributed_baskets = add_last_click(
        baskets, study.clicks, study.band
    ).withColumnRenamed("segment", "group_id")
    return find_halo_articles(
        attributed_baskets.join(study.group_ids, "group_id"),
        articles,
        study.group_articles,
        top,
    )


def _take_top_n_per_key(
    df: DataFrame, key: str, top: int, *order_by: Column
) -> DataFrame:
    """Return the `top` rows per key with their `position`. Spark applies the limit per task before shuffling."""
    position = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= top)
