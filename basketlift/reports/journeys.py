"""Click-to-purchase reports: attribution, conversion lag and attribution window sensitivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.functions.money import cast_decimals_to_double
from basketlift.functions.timeline import (
    HOUR,
    mondays_between,
    utc_date,
    utc_week_start,
)
from basketlift.operators.bands import Band, build_band_deltas
from basketlift.operators.running import state_at
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week, whole_period
from basketlift.sources.scratch import materialize
from basketlift.stages.attribution import (
    add_click_instant,
    add_purchase_instant,
    find_direct_purchases,
)
from basketlift.stages.journeys import (
    find_attributed_purchases,
    add_last_click,
    add_next_basket,
)

WINDOW_HOURS = (1, 24, 72, 192, 336)

# Shares are added to and subtracted from a running sum. Decimals avoid floating-point residue.
_SHARE_TYPE = "decimal(34,18)"


@scoped_by_week(time="start_txn_time")
def last_click_baskets(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each basket that followed an ad click, with last-click attribution."""
    study = scope.study(spark, data_dir)
    return cast_decimals_to_double(
        add_last_click(study.clicker_baskets, study.resolved_clicks, study.band)
    )


def compute_linear_attribution(
    attributed_baskets: DataFrame, clicks: DataFrame, band: Band
) -> DataFrame:
    """Split each positive-spend basket equally among its clicks and sum the credit by week and segment.

    Avoids joining baskets to clicks. A basket's share is included in a running sum over the interval
    in which a click could be credited for it, and each click looks up that sum at its timestamp.
    """
    keys = ["crn", "ref_dt"]
    baskets = add_purchase_instant(attributed_baskets.filter("spend > 0"))
    credit_deltas = build_band_deltas(
        baskets.withColumn("ref_dt", utc_week_start("start_txn_time")),
        keys,
        band.reverse,
        baskets=F.lit(1),
        basket_credit=F.expr("1 / leading_clicks").cast(_SHARE_TYPE),
        spend_credit=F.expr("double(spend) / leading_clicks").cast(_SHARE_TYPE),
    )
    last_day = utc_date(F.timestamp_micros(F.col("at") + band.closes))
    click_weeks = add_click_instant(clicks).select(
        "crn",
        "at",
        "segment",
        F.explode(mondays_between(utc_date("time_utc"), last_day)).alias("ref_dt"),
    )
    credit_cols = ["basket_credit", "spend_credit"]
    credited = state_at(
        click_weeks, credit_deltas, keys, sums=["baskets", *credit_cols]
    ).filter("baskets > 0")
    return cast_decimals_to_double(
        credited.groupBy("ref_dt", "segment").agg(
            *[F.sum(c).alias(c) for c in credit_cols]
        )
    )


@scoped_by_week()
def multi_touch_credit(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return basket and spend credit per week and ad segment, using linear multi-touch attribution."""
    study = scope.study(spark, data_dir)
    attributed_baskets = add_last_click(
        study.clicker_baskets, study.resolved_clicks, study.band
    )
    return compute_linear_attribution(
        attributed_baskets, study.resolved_clicks, study.band
    )


def compute_purchase_lags(
    clicks: DataFrame, baskets: DataFrame, band: Band
) -> DataFrame:
    """Count conversions by click kind and whole hours to the next basket, with the cumulative rate."""
    lags = (
        add_next_basket(add_click_instant(clicks), baskets, band)
        .groupBy(
            F.expr("if(is_product, 'product', 'generic') AS click_kind"),
            F.expr(f"int((basket_at - at) div {HOUR}) AS lag_hours"),
        )
        .agg(F.count("basket_at").alias("conversions"), F.count("*").alias("clicks"))
    )
    # Window partitions are small: at most one row per hour of the attribution window.
    kind_window = Window.partitionBy("click_kind")
    rate = F.sum("conversions").over(kind_window.orderBy("lag_hours")) / F.sum(
        "clicks"
    ).over(kind_window)
    return (
        lags.withColumn("cumulative_rate", rate)
        .filter("conversions > 0")
        .drop("clicks")
    )


@whole_period
def click_to_purchase_lag(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the distribution of time to purchase after product and generic clicks."""
    study = scope.unstored().study(spark, data_dir)
    return compute_purchase_lags(study.clicks, study.clicker_baskets, study.band)


def count_responders_by_window(
    clicks: DataFrame,
    basket_articles: DataFrame,
    group_articles: DataFrame,
    window_hours: Sequence[int] = WINDOW_HOURS,
) -> DataFrame:
    """Count weekly responders by class for several attribution window lengths.

    A single pass finds each customer's minimum purchase lag after a click on an ad covering the
    article, a product click and any click. Each window is then a threshold on those three lags.
    """
    widest_band = Band.hours(max(window_hours))
    timed_clicks = add_click_instant(clicks)
    attributed = materialize(
        find_attributed_purchases(
            basket_articles.drop("lines", "spend"), timed_clicks, widest_band
        )
    )
    keys = ["crn", "kind", "group_id"]
    direct_purchases = find_direct_purchases(
        attributed, clicks, group_articles, widest_band
    )
    purchase_events = materialize(
        attributed.selectExpr(
            "crn", "stack(2, 'click', '', 'product', '') AS (kind, group_id)", "at"
        )
        .union(direct_purchases.selectExpr("crn", "'covering'", "group_id", "at"))
        .distinct()
    )
    kinds_expr = (
        "stack(3, 'click', '', 'product', '', 'covering', segment) AS (kind, group_id)"
    )
    click_events = (
        timed_clicks.selectExpr("*", kinds_expr)
        .filter("is_product OR kind = 'click'")
        .selectExpr(*keys, f"at + {widest_band.opens} AS at", "at AS clicked_at")
    )
    min_lags = (
        state_at(purchase_events, click_events, keys, maxima=["clicked_at"])
        .groupBy(utc_week_start(F.timestamp_micros("at")).alias("ref_dt"), "crn")
        .pivot("kind", ["covering", "product", "click"])
        .agg(F.expr(f"min(at - clicked_at) div {HOUR}"))
    )
    responder_counts = {
        kind: F.count_if(F.col(kind) < F.col("window_hours"))
        for kind in min_lags.columns[2:]
    }
    return (
        min_lags.withColumn("window_hours", F.explode(F.lit(list(window_hours))))
        .groupBy("ref_dt", "window_hours")
        .agg(
            responder_counts["covering"].alias("direct_crns"),
            (responder_counts["product"] - responder_counts["covering"]).alias(
                "indirect_crns"
            ),
            (responder_counts["click"] - responder_counts["product"]).alias(
                "generic_crns"
            ),
            responder_counts["click"].alias("responders"),
        )
        .filter("responders > 0")
    )


@scoped_by_week()
def attribution_window_sensitivity(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report how responder counts vary with the length of the attribution window."""
    study = scope.with_settings(attribution_hours=max(WINDOW_HOURS)).study(
        spark, data_dir
    )
    return count_responders_by_window(
        study.clicks, study.clicker_articles, study.group_articles
    )
