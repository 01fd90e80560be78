"""Identity resolution checks: click resolution rates and conflicting device ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.timeline import utc_week_start
from basketlift.operators.running import state_at
from basketlift.operators.spans import join_points_to_spans
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week, whole_period
from basketlift.sources.scratch import materialize
from basketlift.stages.clicks import (
    CLICK_KEY,
    get_click_rejection_reason,
    get_ownership_spans,
    filter_valid_clicks,
)


def compute_resolution_funnel(
    click_feed: DataFrame, resolved_clicks: DataFrame, match_rates: DataFrame
) -> DataFrame:
    """Count each week's distinct clicks: total, usable, resolved and ambiguous (multiple owners)."""
    click_counts = (
        click_feed.filter("event_time IS NOT NULL")
        .select(*CLICK_KEY)
        .distinct()
        .groupBy(utc_week_start("event_time").alias("ref_dt"))
        .agg(
            F.count("*").alias("click_count"),
            F.count_if(get_click_rejection_reason().isNull()).alias("usable"),
        )
    )
    resolved_counts = (
        resolved_clicks.groupBy("user_id", "time_utc", "segment")
        .agg(F.count("*").alias("owners"))
        .groupBy(utc_week_start("time_utc").alias("ref_dt"))
        .agg(
            F.expr("count(*) AS resolved"), F.expr("count_if(owners > 1) AS ambiguous")
        )
    )
    return (
        click_counts.join(resolved_counts, "ref_dt", "left")
        .fillna(0)
        .withColumn("observed_rate", F.col("resolved") / F.col("click_count"))
        .join(
            match_rates.withColumnRenamed("match_rate", "reported_rate"),
            "ref_dt",
            "left",
        )
    )


@scoped_by_week()
def identity_resolution_rate(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compare the weekly share of clicks resolved to a customer with the reported match rate."""
    study = scope.study(spark, data_dir)
    return compute_resolution_funnel(
        study.click_feed, study.resolved_clicks, study.match_rates
    )


def find_shared_device_periods(identities: DataFrame) -> DataFrame:
    """Find the distinct periods (`opens` to `closes`) in which one device maps to two customers.

    Two spans overlap if and only if one starts within the other. The first join finds the conflicting
    customers and the second fetches their spans, so a customer's own overlapping spans are never paired.
    """
    spans = materialize(get_ownership_spans(identities).distinct())
    span_starts = spans.selectExpr("user_id", "crn", "opens AS at", "closes AS own_end")
    other_spans = spans.withColumnRenamed("crn", "other")
    conflicts = (
        join_points_to_spans(span_starts, other_spans, ["user_id"])
        .filter("crn != other")
        .distinct()
    )
    overlaps = join_points_to_spans(
        conflicts,
        other_spans.withColumn("other_end", F.col("closes")),
        ["user_id", "other"],
    )
    return overlaps.selectExpr(
        "user_id",
        "least(crn, other) AS crn_a",
        "greatest(crn, other) AS crn_b",
        "at AS opens",
        "least(own_end, other_end) AS closes",
    ).distinct()


def count_clicks_in_periods(periods: DataFrame, click_feed: DataFrame) -> DataFrame:
    """Add the device's distinct click count for each period, as the difference of two running counts."""
    periods = materialize(periods)
    clicks = (
        filter_valid_clicks(click_feed)
        .select(*CLICK_KEY)
        .distinct()
        .join(periods, "user_id", "left_semi")
        .selectExpr("user_id", "unix_micros(event_time) AS at", "1 AS clicks")
    )
    boundaries = periods.selectExpr(
        "*", "stack(2, closes, 1, opens - 1, -1) AS (at, sign)"
    )
    running_counts = state_at(boundaries, clicks, ["user_id"], sums=["clicks"])
    return running_counts.groupBy(*periods.columns).agg(
        F.expr("sum(sign * clicks) AS click_count")
    )


@whole_period
def identity_span_conflicts(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report periods in which a device maps to two customers, with the count of clicks attributed to both."""
    sources = scope.sources(spark, data_dir)
    return count_clicks_in_periods(
        find_shared_device_periods(sources["identity_map"]), sources["ad_click"]
    ).selectExpr(
        "user_id",
        "crn_a",
        "crn_b",
        "timestamp_micros(opens) AS overlap_start",
        "timestamp_micros(closes) AS overlap_end",
        "click_count",
    )
