"""Compute lift from matched pairs: the spend of treated customers minus that of their controls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.money import cast_decimals_to_double, exact
from basketlift.operators.salting import lookup_join
from basketlift.stages.attribution import RESPONDER_CLASSES
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY, join_on_customer_week

# "btl" (below the line) refers to other campaigns that are credited with part of a customer's lift.
MEASURES = (
    "tot_sale",
    "off_sales",
    "onl_sales",
    "inc_sale",
    "inc_sale_online",
    "inc_sale_offline",
    "btl_inc_sale",
)
SUMMARY_MEASURES = (
    "tot_sale",
    "off_sales",
    "onl_sales",
    "inc_sale",
    "btl_inc_sale",
    "net_inc_sale",
)

_CHANNELS = ("total_spend", "online_spend", "offline_spend")
_SPEND_COLUMNS = [
    f"{side}_{channel}" for side in ("crn", "crn0") for channel in _CHANNELS
]


def paired_spend(
    pairs: DataFrame,
    weekly_spend: DataFrame,
    treated: DataFrame,
    bucketed: bool = False,
) -> DataFrame:
    """Join each pair to both customers' spend for the week and the non-key columns of `treated`.

    Spend is null for a customer with no purchases, to distinguish that case from zero spend.
    """

    def select_spend(customer_col: str, side: str) -> DataFrame:
        channels = [f"{channel} AS {side}_{channel}" for channel in _CHANNELS]
        return weekly_spend.selectExpr("ref_dt", f"crn AS {customer_col}", *channels)

    label_columns = [name for name in treated.columns if name not in CUSTOMER_WEEK_KEY]
    labelled_pairs = join_on_customer_week(
        pairs.select(*CUSTOMER_WEEK_KEY, "crn_0"), treated, "left", bucketed
    )
    target_spend = join_on_customer_week(
        labelled_pairs, select_spend("crn", "crn"), "left", bucketed
    )
    # The join key can be skewed: one control may be matched to a large share of a week's targets.
    pair_spend = lookup_join(
        target_spend,
        select_spend("crn_0", "crn0"),
        ["ref_dt", "crn_0"],
        "left",
        spread_by=["crn"],
    )
    return pair_spend.select(
        *CUSTOMER_WEEK_KEY, "crn_0", *_SPEND_COLUMNS, *label_columns
    )


def compute_lift_per_customer(
    history: DataFrame, campaigns: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Compute the `MEASURES` for each treated customer with positive spend.

    Lift is allocated to channels in proportion to the customer's own spend, and is null if the
    control made no purchases.
    """
    label_columns = [
        name
        for name in history.columns
        if name not in (*_SPEND_COLUMNS, "last_updated")
    ]
    amounts = history.filter("crn_total_spend > 0").select(
        *label_columns,
        exact("crn_total_spend").alias("tot_sale"),
        exact("crn_offline_spend").alias("off_sales"),
        exact("crn_online_spend").alias("onl_sales"),
        (exact("crn_total_spend") - exact("crn0_total_spend")).alias("inc_sale"),
    )
    channel_lift = amounts.selectExpr(
        "*",
        "try_divide(double(inc_sale) * onl_sales, tot_sale) AS inc_sale_online",
        "try_divide(double(inc_sale) * off_sales, tot_sale) AS inc_sale_offline",
    )
    return join_on_customer_week(channel_lift, campaigns, "left", bucketed)


def build_lift_aggregates(
    measures: Sequence[str] = MEASURES, prefix: str = "", member: str = "true"
) -> list[Column]:
    """Build aggregates for `crns`, each measure and `net_inc_sale` over rows matching the `member` condition.

    Other rows contribute 0. A sum of only nulls is null, which also makes the net lift null.
    """
    sum_exprs = {name: f"sum(if({member}, {name}, 0))" for name in measures}
    net_lift = exact(F.expr(sum_exprs["inc_sale"])) - exact(
        F.expr(sum_exprs["btl_inc_sale"])
    )
    return [
        F.expr(f"count_if({member}) AS {prefix}crns"),
        *[
            F.expr(f"{sum_expr} AS {prefix}{name}")
            for name, sum_expr in sum_exprs.items()
        ],
        net_lift.alias(f"{prefix}net_inc_sale"),
    ]


def get_reported_match_rates(rates: DataFrame, advertiser: str) -> DataFrame:
    """Return the advertiser's maximum reported `match_rate` per date. The result is small enough to broadcast."""
    advertiser_rates = rates.filter(F.col("advertiser") == advertiser)
    return advertiser_rates.groupBy("ref_dt").agg(
        F.max("match_rate").alias("match_rate")
    )


def build_weekly_report(lift: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate lift overall and by responder class, for the weeks that have a match rate."""
    totals = build_lift_aggregates(prefix="all_")
    for name in RESPONDER_CLASSES:
        totals += build_lift_aggregates(
            prefix=f"{name}_", member=f"responder_class = '{name}'"
        )
    return cast_decimals_to_double(lift.groupBy("ref_dt").agg(*totals)).join(
        F.broadcast(rates), "ref_dt"
    )


def summarise_report(report: DataFrame) -> DataFrame:
    """Select the weekly report's overall totals, without the breakdown by responder class."""
    overall_columns = [f"all_{name} AS {name}" for name in SUMMARY_MEASURES]
    return report.selectExpr("ref_dt", *overall_columns, "match_rate")
