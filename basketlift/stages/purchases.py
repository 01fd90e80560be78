"""Prepare purchases for attribution, by transaction timestamp and for active cards only.

Sales are by far the largest table, so lines are pre-aggregated per card before the join to
cardholders. This also reduces the skew from store courtesy cards ahead of the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.timeline import mondays_between, utc_date, utc_week_start
from basketlift.operators.reduction import filter_by_keys
from basketlift.operators.salting import lookup_join
from basketlift.sources.schemas import ACTIVE_CARD, ONLINE_CHECKOUT, UNKNOWN_ID, VOIDED

BASKET_KEY = ("lylty_card_nbr", "start_txn_time")


def get_purchase_lines(
    sales: DataFrame,
    articles: DataFrame,
    divisions: Sequence[int],
    cards: DataFrame | None = None,
    **labels: Column,
) -> DataFrame:
    """Return non-voided, timestamped lines for products in `articles`, with `spend` net of rewards.

    If `cards` is given, lines for all other cards are dropped at the scan, before any shuffle.
    `labels` are additional columns, computed from a line's `division_nbr`.
    """
    in_divisions = F.col("division_nbr").isin(*divisions)
    products = (
        articles.filter(in_divisions).select("prod_nbr", "division_nbr").distinct()
    )
    valid_lines = (
        sales.filter(in_divisions)
        .filter(f"void_flag != '{VOIDED}' AND start_txn_time IS NOT NULL")
        .selectExpr(
            *BASKET_KEY,
            *products.columns,
            f"if(checkout_nbr = {ONLINE_CHECKOUT}, 'online', 'instore') AS checkout_type",
            "tot_amt_incld_gst - tot_reward_incld_gst AS spend",
        )
    )
    if cards is not None:
        valid_lines = filter_by_keys(valid_lines, cards.select("lylty_card_nbr"))
    lines = lookup_join(
        valid_lines,
        products,
        products.columns,
        "left_semi",
        spread_by=BASKET_KEY,
        strategy="shuffle_hash",
    )
    return lines.withColumns(labels).selectExpr(
        *BASKET_KEY,
        "substring_index(prod_nbr, '-', 1) AS article_nbr",
        "checkout_type",
        "spend",
        *labels,
    )


def get_active_cardholders(cards: DataFrame) -> DataFrame:
    """Return the distinct (`lylty_card_nbr`, `crn`) of active, registered cards."""
    active_cards = cards.filter(
        f"lylty_card_status = {ACTIVE_CARD} AND crn != '{UNKNOWN_ID}'"
    )
    return active_cards.select("lylty_card_nbr", "crn").distinct()


def aggregate_by_customer(
    lines: DataFrame, cardholders: DataFrame, *by: str
) -> DataFrame:
    """Count `lines` and sum `spend`, grouped by `crn` and the `by` columns."""
    card_totals = lines.groupBy("lylty_card_nbr", *by).agg(
        F.count("*").alias("lines"), F.sum("spend").alias("spend")
    )
    join_keys = [name for name in cardholders.columns if name in card_totals.columns]
    return (
        lookup_join(card_totals, cardholders, join_keys, "inner", spread_by=by)
        .groupBy("crn", *by)
        .agg(F.sum("lines").alias("lines"), F.sum("spend").alias("spend"))
    )


def get_click_weeks(clicks: DataFrame, lead_days: int, *by: str) -> DataFrame:
    """Return the distinct (`ref_dt`, `crn`, `*by`) with a click in the week or the `lead_days` before it."""
    click_date = utc_date("time_utc")
    weeks = F.explode(
        mondays_between(click_date, F.date_add(click_date, lead_days))
    ).alias("ref_dt")
    return clicks.select(weeks, "crn", *by).distinct()


def compute_clicker_spend(
    lines: DataFrame, cardholders: DataFrame, click_weeks: DataFrame
) -> DataFrame:
    """Sum spend by basket, article and channel for the customers and weeks in `click_weeks`."""
    detail_columns = ["start_txn_time", "article_nbr", "checkout_type"]
    dated_lines = lines.withColumn("ref_dt", utc_week_start("start_txn_time"))
    # Articles rarely repeat within a basket, so pre-aggregating per card would save nothing.
    clicker_cards = cardholders.join(click_weeks, "crn")
    clicker_lines = lookup_join(
        dated_lines,
        clicker_cards,
        ["lylty_card_nbr", "ref_dt"],
        "inner",
        spread_by=detail_columns,
    )
    return clicker_lines.groupBy("ref_dt", "crn", *detail_columns).agg(
        F.sum("spend").alias("spend")
    )
