"""Resolve device-level ad clicks to customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.timeline import utc_date
from basketlift.operators.salting import fan_out_join, lookup_join
from basketlift.operators.spans import join_points_to_spans
from basketlift.sources.schemas import UNKNOWN_ID
from basketlift.sources.scratch import materialize_table

CLICK_KEY = ["user_id", "event_time", "segment_value_1"]

# Small enough for each task to sort its click details by week in memory during the write.
DETAILS_PER_TASK = 500_000


def get_click_rejection_reason() -> Column:
    """Return the reason a click feed row is invalid, or null if it is valid."""
    return (
        F.when(
            F.col("user_id").isNull() | (F.col("user_id") == UNKNOWN_ID), "no_device"
        )
        .when(F.col("event_time").isNull(), "no_time")
        .when(F.col("segment_value_1").isNull(), "no_segment")
    )


def filter_valid_clicks(feed: DataFrame) -> DataFrame:
    """Keep rows where `get_click_rejection_reason` is null, using predicates that support pushdown."""
    non_null_clicks = feed.filter(
        "event_time IS NOT NULL AND segment_value_1 IS NOT NULL"
    )
    return non_null_clicks.filter(F.col("user_id") != UNKNOWN_ID)


def get_ownership_spans(identities: DataFrame) -> DataFrame:
    """Return the spans (`opens` to `closes`, in epoch microseconds) when a known customer owns a known device."""
    known_identities = identities.filter(
        (F.col("user_id") != UNKNOWN_ID) & (F.col("crn") != UNKNOWN_ID)
    )
    return (
        _add_span_bounds(known_identities)
        .filter("opens <= closes")
        .select("user_id", "crn", "opens", "closes")
    )


def resolve_clicks(feed: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row per distinct click and customer who owned the device at click time."""
    resolved_clicks = join_points_to_spans(
        _prepare_clicks(feed), get_ownership_spans(identities), ["user_id"]
    )
    return resolved_clicks.select("crn", "user_id", "time_utc", "segment").distinct()


def flag_product_clicks(clicks: DataFrame, group_ids: DataFrame) -> DataFrame:
    """Add `is_product`, true if the clicked `segment` matches a `group_id`. Group IDs must be distinct."""
    groups = group_ids.selectExpr("group_id AS segment", "true AS is_product")
    flagged = lookup_join(clicks, groups, ["segment"], "left", spread_by=clicks.columns)
    return flagged.selectExpr(*clicks.columns, "is_product IS NOT NULL AS is_product")


def build_click_details(
    feed: DataFrame,
    identities: DataFrame,
    group_products: DataFrame,
    articles: DataFrame,
    divisions: Sequence[int],
) -> DataFrame:
    """Return one row per delivered click, identity span, product in the clicked group and product name.

    This is the audit trail, so duplicate clicks and placeholder customers are retained.
    """
    bound_columns = ["effective_time", "expiry_time"]
    spans = _add_span_bounds(
        identities.select("user_id", "crn", *bound_columns).distinct()
    )
    resolved_clicks = join_points_to_spans(
        _prepare_clicks(feed), spans, ["user_id"]
    ).drop("at", *bound_columns)
    product_names = (
        articles.filter(F.col("division_nbr").isin(*divisions))
        .selectExpr("article_nbr AS product_id", "article_name")
        .distinct()
    )
    products = lookup_join(
        group_products, product_names, ["product_id"], "left", spread_by=["group_id"]
    )
    join_inputs = map(
        materialize_table,
        (resolved_clicks, products.withColumn("segment", F.col("group_id"))),
    )
    return fan_out_join(
        *join_inputs, ["segment"], "left", task_rows=DETAILS_PER_TASK
    ).select(
        "crn",
        "user_id",
        "time_utc",
        utc_date("time_utc").alias("click_date"),
        "group_id",
        "group_text",
        "product_id",
        "article_name",
    )


def _prepare_clicks(feed: DataFrame) -> DataFrame:
    return filter_valid_clicks(feed).selectExpr(
        "user_id",
        "event_time AS time_utc",
        "segment_value_1 AS segment",
        "unix_micros(event_time) AS at",
    )


def _add_span_bounds(identities: DataFrame) -> DataFrame:
    return identities.selectExpr(
        "*",
        "unix_micros(effective_time) AS opens",
        "unix_micros(expiry_time) AS closes",
    )
