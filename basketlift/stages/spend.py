"""Aggregate net spend for lift measurement, by trading day and for cards of any status.

`aggregate_daily_spend` scans the sales once. Outcomes, holdout buyers and matching features all
derive from its much smaller output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.functions.money import exact, exact_sum, split_by_magnitude
from basketlift.functions.timeline import week_of
from basketlift.operators.salting import broadcast_if_small, hint_shuffle_hash
from basketlift.sources.schemas import (
    ONLINE_CHECKOUT,
    PLACEHOLDER_IDS,
    SOLD,
    UNASSIGNED_ID,
    UNKNOWN_ID,
)
from basketlift.sources.scratch import materialize_table

# Maps each spend feature to (lookback days, number of weeks to average over).
SPEND_FEATURES = {"spend_8wk": (57, 8), "spend_26wk": (182, 26)}

FEW_CARDS = 16


def aggregate_daily_spend(
    sales: DataFrame, cards: DataFrame, divisions: Sequence[int], **labels: Column
) -> DataFrame:
    """Aggregate `lines` and `net` sales per `crn`, card, trading `day` (with its `ref_dt`) and line type.

    The line type is three flags: `sold` (not voided), `online` (null for an unknown checkout) and
    `assigned` (neither the card nor its holder is the '-1' placeholder). `labels` add grouping columns.
    """
    return _join_cardholders(
        _get_known_cardholders(cards),
        _aggregate_by_card_day(sales, divisions, **labels),
        *labels,
    )


def _get_known_cardholders(cards: DataFrame) -> DataFrame:
    return (
        cards.filter(F.col("crn") != UNKNOWN_ID)
        .select("lylty_card_nbr", "crn")
        .distinct()
    )


def _aggregate_by_card_day(
    sales: DataFrame, divisions: Sequence[int], **labels: Column
) -> DataFrame:
    return (
        sales.filter(F.col("division_nbr").isin(*divisions))
        .filter(f"lylty_card_nbr != '{UNKNOWN_ID}' AND start_txn_date IS NOT NULL")
        .groupBy(
            "lylty_card_nbr",
            F.expr("start_txn_date AS day"),
            F.expr(f"void_flag <=> '{SOLD}' AS sold"),
            F.expr(f"checkout_nbr = {ONLINE_CHECKOUT} AS online"),
            *[label.alias(name) for name, label in labels.items()],
        )
        .agg(F.count("*").alias("lines"), exact_sum("tot_net_excld_gst").alias("net"))
    )


def _join_cardholders(
    cardholders: DataFrame, card_totals: DataFrame, *labels: str
) -> DataFrame:
    is_assigned = F.expr(
        f"lylty_card_nbr != '{UNASSIGNED_ID}' AND crn != '{UNASSIGNED_ID}' AS assigned"
    )
    return card_totals.join(cardholders, "lylty_card_nbr").select(
        "crn",
        week_of("day").alias("ref_dt"),
        "day",
        "sold",
        "online",
        is_assigned,
        *labels,
        "lines",
        "net",
    )


def get_valid_cardholders(cards: DataFrame) -> DataFrame:
    """Return the distinct (`lylty_card_nbr`, `crn`) for cards of any status, excluding placeholder customers."""
    return (
        cards.filter(~F.col("crn").isin(*PLACEHOLDER_IDS))
        .select("lylty_card_nbr", "crn")
        .distinct()
    )


def get_eligible_lines(sales: DataFrame, divisions: Sequence[int]) -> DataFrame:
    """Return the card, `ref_dt`, `article_nbr` and `net` amount of each line that counts as spend."""
    return (
        sales.filter(
            F.col("division_nbr").isin(*divisions) & (F.col("void_flag") == SOLD)
        )
        .filter(~F.col("lylty_card_nbr").isin(*PLACEHOLDER_IDS))
        .withColumns(
            {"ref_dt": week_of("start_txn_date"), "net": F.col("tot_net_excld_gst")}
        )
        .selectExpr(
            "lylty_card_nbr",
            "ref_dt",
            "substring_index(prod_nbr, '-', 1) AS article_nbr",
            "net",
        )
    )


def get_weekly_articles(
    sales: DataFrame, cards: DataFrame, divisions: Sequence[int]
) -> DataFrame:
    """Return the (`ref_dt`, `crn`, `article_nbr`) of eligible lines, deduplicated per card."""
    card_articles = get_eligible_lines(sales, divisions).drop("net").distinct()
    return card_articles.join(get_valid_cardholders(cards), "lylty_card_nbr").select(
        "ref_dt", "crn", "article_nbr"
    )


def merge_cards(daily: DataFrame) -> DataFrame:
    """Sum across each customer's cards, so that fan-out in a join on `crn` is bounded by the date range."""
    totals = F.sum("lines").alias("lines"), exact(F.sum("net")).alias("net")
    return daily.groupBy(*daily.drop("lines", "net").columns).agg(*totals)


def aggregate_daily_spend_bounded(
    sales: DataFrame, cards: DataFrame, divisions: Sequence[int], **labels: Column
) -> DataFrame:
    """Like `aggregate_daily_spend`, but with at most `FEW_CARDS` rows per customer, day and line type.

    Only rows for customers with more cards than that are shuffled again to be merged.
    """
    cards = cards.filter(F.col("crn") != UNKNOWN_ID).select("lylty_card_nbr", "crn")
    hot_customers = broadcast_if_small(
        cards.groupBy("crn").count().filter(F.col("count") > FEW_CARDS)
    )
    if hot_customers.isEmpty():
        return aggregate_daily_spend(sales, cards, divisions, **labels)
    cold_cardholders, hot_cardholders = (
        _get_known_cardholders(cards.join(hot_customers, "crn", how))
        for how in ("anti", "semi")
    )
    # Both joins reuse one shuffle of the daily totals. Broadcasting `hot_cardholders` would compute them twice.
    card_totals = _aggregate_by_card_day(sales, divisions, **labels)
    merged = merge_cards(
        _join_cardholders(hint_shuffle_hash(hot_cardholders), card_totals, *labels)
    )
    return _join_cardholders(cold_cardholders, card_totals, *labels).unionByName(merged)


def materialize_daily_spend(daily: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize daily spend compactly: omit `ref_dt` and store small amounts as integers, restoring both on read."""
    compact_spend = daily.withColumns(split_by_magnitude("net")).drop("ref_dt", "net")
    restored_columns = {
        "ref_dt": week_of("day"),
        "net": F.coalesce(exact("net_small"), "net_large"),
    }
    return (
        materialize_table(compact_spend, *partition_by)
        .withColumns(restored_columns)
        .select(daily.columns)
    )


def filter_eligible_spend(daily: DataFrame) -> DataFrame:
    """Keep the `aggregate_daily_spend` rows that count as customer spend: both `sold` and `assigned`."""
    return daily.filter("sold AND assigned")


def spend_by_week(daily: DataFrame) -> DataFrame:
    """Sum spend and `lines` per (`ref_dt`, `crn`). Spend at an unknown checkout counts in the total only."""
    return (
        filter_eligible_spend(daily)
        .groupBy("ref_dt", "crn")
        .agg(
            exact(F.expr("sum(if(online, net, 0))")).alias("online_spend"),
            exact(F.expr("sum(if(NOT online, net, 0))")).alias("offline_spend"),
            exact(F.sum("net")).alias("total_spend"),
            F.sum("lines").alias("lines"),
        )
    )


def build_spend_panel(daily: DataFrame) -> DataFrame:
    """Compute spend, activity and recency features for each week's buyers, as of the start of that week."""
    # A lookback that is not a whole number of weeks also includes the last days of one earlier week.
    partial_week_sums = [
        F.expr(f"sum(if(weekday(day) >= {7 - days % 7}, net, NULL)) AS {name}_tail")
        for name, (days, _) in SPEND_FEATURES.items()
    ]
    weekly = (
        filter_eligible_spend(daily)
        .groupBy("ref_dt", "crn")
        .agg(
            F.sum("net").alias("net"),
            F.max("day").alias("last_day"),
            *partial_week_sums,
        )
        .withColumn("monday", F.unix_date("ref_dt"))
    )
    customer_window = Window.partitionBy("crn").orderBy("monday")

    def rolling_sum(column: str, from_weeks_ago: int, to_weeks_ago: int) -> Column:
        lookback_window = customer_window.rangeBetween(
            -7 * from_weeks_ago, -7 * to_weeks_ago
        )
        return F.coalesce(exact(F.sum(column).over(lookback_window)), F.lit(0))

    features = []
    for name, (days, weeks) in SPEND_FEATURES.items():
        full_weeks = days // 7
        spend = rolling_sum("net", full_weeks, 1) + rolling_sum(
            f"{name}_tail", full_weeks + 1, full_weeks + 1
        )
        features.append((spend.cast("double") / weeks).alias(name))
    return weekly.select(
        "ref_dt",
        "crn",
        *features,
        F.count("*")
        .over(customer_window.rangeBetween(-7 * 26, -7))
        .cast("int")
        .alias("active_weeks"),
        F.datediff("ref_dt", F.lag("last_day").over(customer_window)).alias(
            "days_since_purchase"
        ),
    )


def add_outcome(customers: DataFrame, weekly_spend: DataFrame) -> DataFrame:
    """Add the total spend for each (`ref_dt`, `crn`) as `outcome`, defaulting to 0."""
    spend = weekly_spend.selectExpr("ref_dt", "crn", "total_spend AS outcome")
    joined = customers.join(spend, ["ref_dt", "crn"], "left")
    return joined.withColumn("outcome", F.coalesce("outcome", F.lit(0)))
