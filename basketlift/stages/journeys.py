"""Link individual touches (clicks, sessions) to individual purchases by the same customer.

Touches are read more than once, so materialize them before passing them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators.bands import (
    Band,
    find_hot_slots,
    explode_to_slots,
    build_band_deltas,
    with_coverage_flags,
)
from basketlift.operators.running import state_at
from basketlift.sources.scratch import materialize
from basketlift.stages.attribution import add_click_instant, add_purchase_instant

MAX_DIRECT_JOIN_CLICKS = 64


def find_attributed_purchases(
    purchases: DataFrame, touches: DataFrame, band: Band
) -> DataFrame:
    """Return the baskets or lines within a touch's attribution window (`band`), adding their time as `at`."""
    flagged = with_coverage_flags(
        add_purchase_instant(purchases), touches, ["crn"], band, led=F.lit(True)
    )
    return flagged.filter("led").drop("led")


def add_last_click(baskets: DataFrame, clicks: DataFrame, band: Band) -> DataFrame:
    """Return click-attributed baskets with their latest click and click count (`leading_clicks`).

    Baskets must be distinct. Ties on click time are broken by the smallest `segment`. Baskets are joined
    directly to the clicks that overlap their time slot, except in hot slots, which use a running aggregate.
    """
    timed_clicks = add_click_instant(clicks)
    slot_key = ["crn", "slot"]
    hot_slots = find_hot_slots(timed_clicks, ["crn"], band, MAX_DIRECT_JOIN_CLICKS)
    cold_clicks = explode_to_slots(timed_clicks, band).join(
        hot_slots, slot_key, "left_anti"
    )
    slotted_baskets = add_purchase_instant(baskets).withColumn(
        "slot", band.slot(F.col("at"))
    )
    if hot_slots.isEmpty():
        return _find_last_click_by_join(slotted_baskets, cold_clicks, band)
    slotted_baskets = materialize(slotted_baskets)
    hot_baskets = slotted_baskets.join(hot_slots, slot_key, "left_semi").drop("slot")
    hot_results = _find_last_click_by_timeline(
        hot_baskets, materialize(timed_clicks.join(hot_slots, "crn", "left_semi")), band
    )
    return _find_last_click_by_join(slotted_baskets, cold_clicks, band).union(
        hot_results
    )


def _find_last_click_by_join(
    baskets: DataFrame, clicks: DataFrame, band: Band
) -> DataFrame:
    candidate_clicks = clicks.selectExpr("crn", "slot", "at AS clicked_at", "segment")
    return (
        baskets.join(candidate_clicks.hint("shuffle_hash"), ["crn", "slot"])
        .filter(band.after("clicked_at"))
        .groupBy(*baskets.columns)
        .agg(
            F.count("*").alias("leading_clicks"),
            F.expr("min(struct(at - clicked_at AS wait, segment)) AS latest"),
        )
        .selectExpr(
            "crn",
            "start_txn_time",
            "timestamp_micros(at - latest.wait) AS click_time",
            "latest.segment",
            "leading_clicks",
            "spend",
        )
    )


def _find_last_click_by_timeline(
    baskets: DataFrame, timed_clicks: DataFrame, band: Band
) -> DataFrame:
    click_counts = timed_clicks.groupBy("crn", "at").agg(
        F.count("*").alias("clicks"),
        F.struct("at", F.min("segment").alias("segment")).alias("latest"),
    )
    deltas = build_band_deltas(
        click_counts, ["crn", "latest"], band, leading_clicks=F.col("clicks")
    )
    attributed_baskets = materialize(
        find_attributed_purchases(baskets, timed_clicks, band)
    )
    return state_at(
        attributed_baskets, deltas, ["crn"], sums=["leading_clicks"], maxima=["latest"]
    ).selectExpr(
        "crn",
        "start_txn_time",
        "timestamp_micros(latest.at) AS click_time",
        "latest.segment",
        "leading_clicks",
        "spend",
    )


def add_next_basket(touches: DataFrame, baskets: DataFrame, band: Band) -> DataFrame:
    """Add `basket_at`, the time of the first basket in each touch's attribution window, or null if none."""
    # Negate the timestamps so that a running maximum finds the next basket.
    reversed_touches = touches.withColumn("touch_at", F.col("at")).withColumn(
        "at", -F.col("at") - band.opens
    )
    basket_events = find_attributed_purchases(baskets, touches, band).selectExpr(
        "crn", "-at AS at", "-at AS latest"
    )
    return state_at(
        reversed_touches, basket_events, ["crn"], maxima=["latest"]
    ).selectExpr(
        *[name for name in touches.columns if name != "at"],
        "touch_at AS at",
        f"if(-latest < touch_at + {band.closes}, -latest, NULL) AS basket_at",
    )
