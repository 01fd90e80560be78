"""Identify responders: customers whose purchase followed an ad click or a web or app session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.timeline import utc_week_start
from basketlift.operators.bands import (
    Band,
    find_hot_slots,
    explode_to_slots,
    summarise_coverage,
    is_covered,
)
from basketlift.operators.salting import hint_shuffle_hash, fan_out_join, lookup_join
from basketlift.sources.scratch import materialize, materialize_table

RESPONDER_CLASSES = ("direct", "indirect", "generic")

# Maps each touchpoint that can precede a store visit to the session column that identifies it.
TOUCHPOINTS = {
    "web": "platform",
    "app": "platform",
    "browse": "activity",
    "search": "activity",
    "catalogue": "activity",
}

MAX_DIRECT_JOIN_GROUPS = 32

_BOUND_COLUMNS = ("first_at", "last_at")


def classify_responders(
    clicks: DataFrame,
    lines: DataFrame,
    holders: DataFrame,
    group_articles: DataFrame,
    band: Band,
    *by: str,
) -> DataFrame:
    """Assign a `responder_class` to each (`ref_dt`, `crn`) with a purchase in a click's attribution window.

    A customer is *direct* if they bought an article in a product group they had clicked, *indirect* if
    they bought something else after such a click, and *generic* if only non-product clicks preceded the
    purchase. The `by` columns are additional grouping keys.
    """
    exposure = summarise_coverage(
        add_click_instant(clicks),
        ["crn"],
        band,
        click=F.lit(True),
        product=F.col("is_product"),
    )
    attributed = materialize(
        _join_exposure(
            _add_time_slot(add_purchase_instant(lines), band), exposure, holders
        )
        .filter(is_covered("click"))
        .select(
            "crn",
            "slot",
            "article_nbr",
            "at",
            is_covered("product").alias("by_product"),
            *by,
        )
    )
    direct_purchases = find_direct_purchases(
        attributed.filter("by_product"), clicks, group_articles, band
    )
    direct, indirect, generic = RESPONDER_CLASSES
    responder_class = (
        F.when(F.count("group_id") > 0, direct)
        .when(F.max("by_product"), indirect)
        .otherwise(generic)
    )
    return (
        attributed.unionByName(direct_purchases, allowMissingColumns=True)
        .groupBy(_get_slot_week(), "crn", *by)
        .agg(responder_class.alias("responder_class"))
    )


def find_store_visitors(
    sessions: DataFrame, lines: DataFrame, holders: DataFrame, band: Band
) -> DataFrame:
    """Return each (`ref_dt`, `crn`) with an in-store purchase after a session, with `by_<touchpoint>` flags."""
    touchpoint_flags = {
        name: F.col(column) == name for name, column in TOUCHPOINTS.items()
    }
    session_events = sessions.withColumn("at", F.unix_micros("start_time"))
    exposure = summarise_coverage(
        session_events, ["crn"], band, session=F.lit(True), **touchpoint_flags
    )
    in_store_lines = filter_to_attribution_range(lines, session_events, band).filter(
        "checkout_type = 'instore'"
    )
    visits = (
        _add_time_slot(add_purchase_instant(in_store_lines), band)
        .groupBy("lylty_card_nbr", "slot")
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    return (
        _join_exposure(visits, exposure, holders)
        .filter(_has_touch_in_window("session"))
        .groupBy(_get_slot_week(), "crn")
        .agg(
            *[
                F.max(_has_touch_in_window(name)).alias(f"by_{name}")
                for name in TOUCHPOINTS
            ]
        )
    )


def find_direct_purchases(
    purchases: DataFrame, clicks: DataFrame, group_articles: DataFrame, band: Band
) -> DataFrame:
    """Match each purchase to every `group_id` that contains its `article_nbr` and was clicked in the window.

    This is a triangle join of customer, group and article, and either join order can explode: a bot clicks
    thousands of groups, and a staple article belongs to thousands of groups. Most customers' purchases are
    joined to their few clicks, with a 64-bit mask of each group's articles pruning most pairs before the
    exact join. Purchases by heavy clickers (hot keys) are instead joined to the article's groups that any
    heavy clicker clicked, so the fan-out is bounded by the catalog. All inputs are read more than once, and
    a group with multiple clicks or texts may produce duplicate rows.
    """
    join_keys = ["crn", "slot"]
    output_columns = [*purchases.columns, "group_id"]
    product_clicks = add_click_instant(clicks.filter("is_product")).selectExpr(
        "crn", "segment AS group_id", "at"
    )
    hot_slots = find_hot_slots(product_clicks, ["crn"], band, MAX_DIRECT_JOIN_GROUPS)
    article_bit = F.expr("shiftleft(1L, pmod(hash(article_nbr), 64))")
    masks = group_articles.groupBy("group_id").agg(F.bit_or(article_bit).alias("mask"))
    clicks_with_mask = lookup_join(
        product_clicks, masks, ["group_id"], "inner", spread_by=["crn", "at"]
    )
    cold_clicks = (
        explode_to_slots(clicks_with_mask, band)
        .withColumnRenamed("at", "clicked_at")
        .join(hot_slots, join_keys, "left_anti")
    )
    slotted_purchases = _add_time_slot(purchases, band)
    cold_matches = (
        slotted_purchases.join(cold_clicks.hint("shuffle_hash"), join_keys)
        .filter(band.after("clicked_at") & (article_bit.bitwiseAND(F.col("mask")) != 0))
        .join(
            group_articles.hint("shuffle_hash"),
            ["group_id", "article_nbr"],
            "left_semi",
        )
    )
    if hot_slots.isEmpty():
        return cold_matches.select(*output_columns)
    coverage = summarise_coverage(
        product_clicks.join(hot_slots, "crn", "semi"),
        ["crn", "group_id"],
        band,
        group=F.lit(True),
    )
    hot_clicks = materialize_table(coverage.join(hot_slots, join_keys, "left_semi"))
    hot_groups = hot_clicks.select("group_id").distinct()
    hot_articles = materialize_table(
        group_articles.join(hot_groups, "group_id", "left_semi").distinct()
    )
    hot_matches = (
        fan_out_join(
            slotted_purchases.join(hot_slots, join_keys, "left_semi"),
            hot_articles,
            ["article_nbr"],
            "inner",
        )
        .join(hot_clicks, [*join_keys, "group_id"])
        .filter(is_covered("group"))
    )
    return cold_matches.select(*output_columns).union(
        hot_matches.select(*output_columns)
    )


def filter_to_attribution_range(
    lines: DataFrame, touches: DataFrame, band: Band
) -> DataFrame:
    """Filter lines to the overall range of the touches' attribution windows, using a pushdown predicate."""
    first_at, last_at = touches.agg(F.min("at"), F.max("at")).first()
    if first_at is None:
        return lines.limit(0)
    return lines.filter(
        f"start_txn_time >= timestamp_micros({first_at + band.opens}) "
        f"AND start_txn_time < timestamp_micros({last_at + band.closes})"
    )


def add_click_instant(clicks: DataFrame) -> DataFrame:
    """Add `at`, the click time in epoch microseconds, to resolved clicks."""
    return clicks.withColumn("at", F.unix_micros("time_utc"))


def add_purchase_instant(purchases: DataFrame) -> DataFrame:
    """Add `at`, the transaction time in epoch microseconds, to sales lines or baskets."""
    return purchases.withColumn("at", F.unix_micros("start_txn_time"))


def _add_time_slot(purchases: DataFrame, band: Band) -> DataFrame:
    return purchases.withColumn("slot", band.slot(F.col("at")))


def _join_exposure(
    purchases: DataFrame, exposure: DataFrame, holders: DataFrame
) -> DataFrame:
    """Join each card's purchases to its holders' exposure in the same time slot.

    Exposure is mapped to cards first, so only exposed customers' purchases flow downstream. It has one row
    per holder and slot and is the build side of a hash join, so even a hot key such as a store card is
    streamed without a sort.
    """
    exposed_cards = exposure.join(hint_shuffle_hash(holders), "crn")
    return purchases.join(
        exposed_cards.hint("shuffle_hash"), ["lylty_card_nbr", "slot"]
    )


def _has_touch_in_window(kind: str) -> Column:
    return is_covered(kind, *_BOUND_COLUMNS)


def _get_slot_week() -> Column:
    return utc_week_start(F.timestamp_micros("slot")).alias("ref_dt")
