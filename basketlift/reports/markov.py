"""Channel attribution using a first-order Markov chain over customers' paths to purchase."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.timeline import HOUR, slot_start
from basketlift.operators.bands import Band
from basketlift.operators.running import running
from basketlift.plans.scope import FULL_SCOPE, Scope, whole_period
from basketlift.sources.schemas import PLATFORMS, UNKNOWN_ID
from basketlift.sources.scratch import materialize
from basketlift.stages.attribution import add_click_instant, filter_to_attribution_range
from basketlift.stages.journeys import add_next_basket
from basketlift.stages.purchases import aggregate_by_customer

START, BOUGHT, LOST = "start", "bought", "lost"


def get_channel_touches(clicks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the distinct (`crn`, `at`, `channel`) of ad clicks and signed-in site and app sessions."""
    ad_touches = add_click_instant(clicks).selectExpr(
        "crn", "at", "if(is_product, 'product_ad', 'generic_ad') AS channel"
    )
    visits = sessions.filter(F.col("platform").isin(*PLATFORMS)).filter(
        f"crn != '{UNKNOWN_ID}' AND start_time IS NOT NULL"
    )
    return ad_touches.union(
        visits.select("crn", F.unix_micros("start_time"), "platform")
    ).distinct()


def count_transitions(
    touches: DataFrame, baskets: DataFrame, band: Band
) -> Counter[tuple[str, str]]:
    """Count state transitions across all paths. Four channels yield only a few dozen counts.

    A path consists of a customer's touches with the same next basket, or those with no next basket.
    Full paths are never built; each touch only looks up the previous touch.
    """
    with_next_basket = materialize(add_next_basket(touches, baskets, band))
    with_previous_touch = running(
        with_next_basket.withColumn("touch", F.struct("at", "channel")),
        ["crn", "basket_at"],
        ["at", "channel"],
        slot_start(F.col("at"), HOUR),
        maxima=["touch"],
    )
    transitions = with_previous_touch.select(
        F.coalesce("touch_before.channel", F.lit(START)).alias("origin"),
        "channel",
        F.when(F.col("basket_at").isNull(), LOST).otherwise(BOUGHT).alias("ending"),
    ).filter("origin != channel")

    # A channel's transitions to an absorbing state are its inflow minus its outflow to other channels.
    transition_counts = Counter()
    for origin, channel, outcome, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        transition_counts[origin, channel] += count
        transition_counts[channel, outcome] += count
        if origin != START:
            transition_counts[origin, outcome] -= count
    return +transition_counts


def compute_removal_effects(
    transition_counts: Counter[tuple[str, str]],
) -> dict[str, float | None]:
    """Return, for each channel, the share of conversions lost if paths through it never converted."""
    channels = sorted({origin for origin, _ in transition_counts} - {START})
    if not any(transition_counts[channel, BOUGHT] for channel in channels):
        return dict.fromkeys(channels)

    def compute_conversion_rate(removed_channel: str | None) -> float:
        states = [
            START,
            *[channel for channel in channels if channel != removed_channel],
        ]
        outgoing = [
            sum(transition_counts[state, dest] for dest in (*channels, BOUGHT, LOST))
            for state in states
        ]
        count_matrix = np.array(
            [[transition_counts[state, dest] for dest in states] for state in states],
            dtype=float,
        )
        conversions = [transition_counts[state, BOUGHT] for state in states]
        return float(np.linalg.solve(np.diag(outgoing) - count_matrix, conversions)[0])

    return {
        channel: 1 - compute_conversion_rate(channel) / compute_conversion_rate(None)
        for channel in channels
    }


@whole_period
def markov_channel_credit(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Credit product ads, generic ads, site and app in proportion to their removal effects."""
    study = scope.unstored().study(spark, data_dir)
    touches = materialize(
        get_channel_touches(study.clicks, study.sources["digital_session"])
    )
    lines = filter_to_attribution_range(study.lines, touches, study.band)
    baskets = aggregate_by_customer(lines, study.holders, "start_txn_time")
    effects = compute_removal_effects(count_transitions(touches, baskets, study.band))
    total = sum(filter(None, effects.values()))
    return spark.createDataFrame(
        [
            (channel, effect, effect / total if total else None)
            for channel, effect in effects.items()
        ],
        "channel string, removal_effect double, credit_share double",
    )
