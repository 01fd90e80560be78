"""Build the weekly treated ("target") and untreated ("control") cohorts and their features."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.money import split_by_magnitude
from basketlift.functions.segments import segment_tiers
from basketlift.functions.timeline import week_of
from basketlift.operators.salting import hint_shuffle_hash
from basketlift.sources.schemas import MARKETING_HOLDOUT
from basketlift.stages.spend import SPEND_FEATURES

CUSTOMER_WEEK_KEY = ["ref_dt", "crn"]

# Unless `uniform_features` is set, target features use a wider rule than control features: voided
# lines are included, and the 26-week lookback is one day longer.
WIDE_LOOKBACK_DAYS = {"spend_8wk": 57, "spend_26wk": 183}
MAX_LOOKBACK_DAYS = max(WIDE_LOOKBACK_DAYS.values())

# Aggregates that a configured feature can compute over a customer's trailing weeks.
WINDOW_MEASURES = {
    "active_weeks": "count(week)",
    "total_spend": "sum(total_spend)",
    "online_spend": "sum(online_spend)",
    "offline_spend": "sum(offline_spend)",
}

_IN_LOOKBACK = f"datediff(ref_dt, day) BETWEEN 1 AND {MAX_LOOKBACK_DAYS}"


def get_weekly_scores(scores: DataFrame) -> DataFrame:
    """Return (`ref_dt`, `crn`) and segment code `cvm` for each dated score. Keys are not unique."""
    valid_scores = scores.filter(
        "pw_end_date IS NOT NULL AND macro_segment_curr IS NOT NULL"
    )
    return valid_scores.select(
        week_of("pw_end_date").alias("ref_dt"),
        "crn",
        F.expr("macro_segment_curr AS cvm"),
    )


def get_weekly_segments(scores: DataFrame) -> DataFrame:
    """Return the minimum segment code `cvm` per (`ref_dt`, `crn`), with its tiers."""
    segments = (
        get_weekly_scores(scores)
        .groupBy(*CUSTOMER_WEEK_KEY)
        .agg(F.min("cvm").alias("cvm"))
    )
    return segments.withColumns(segment_tiers())


def get_campaign_weeks(campaigns: DataFrame) -> DataFrame:
    """Sum the incremental sales attributed to other campaigns per (`ref_dt`, `crn`)."""
    return campaigns.groupBy(week_of("fw_start_date").alias("ref_dt"), "crn").agg(
        F.sum("inc_sales").alias("btl_inc_sale")
    )


def get_marketing_holdouts(holdouts: DataFrame) -> DataFrame:
    """Return the spans in which each `held_crn` is held out of marketing.

    Only the longest span per start date is kept, which limits join fan-out to one row per customer and date.
    """
    return (
        holdouts.filter(F.col("control_type") == MARKETING_HOLDOUT)
        .groupBy(F.col("crn").alias("held_crn"), "control_start_date")
        .agg(F.max("control_end_date").alias("control_end_date"))
    )


def held_out_weeks(daily: DataFrame, holdouts: DataFrame, *by: str) -> DataFrame:
    """Count the lines purchased during a marketing holdout per (`ref_dt`, `crn`, `*by`)."""
    in_holdout = F.expr(
        "crn = held_crn AND day BETWEEN control_start_date AND control_end_date"
    )
    return (
        daily.filter("sold")
        .join(get_marketing_holdouts(holdouts), in_holdout, "left_semi")
        .groupBy(*CUSTOMER_WEEK_KEY, *by)
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("sum(if(online, lines, 0)) AS online_lines"),
        )
    )


def select_target_members(treated: DataFrame) -> DataFrame:
    """Return the treated customers with `is_target` set to true."""
    return treated.selectExpr(*CUSTOMER_WEEK_KEY, "true AS is_target")


def select_control_members(
    held_out: DataFrame, treated: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return held-out buyers who were exposed to neither the treatment nor another campaign that week."""
    exposed = treated.select(*CUSTOMER_WEEK_KEY).union(
        campaigns.select(*CUSTOMER_WEEK_KEY)
    )
    unexposed = held_out.join(
        hint_shuffle_hash(exposed), CUSTOMER_WEEK_KEY, "left_anti"
    )
    return unexposed.selectExpr(*CUSTOMER_WEEK_KEY, "false AS is_target")


def join_on_customer_week(
    left: DataFrame, right: DataFrame, how: str = "inner", bucketed: bool = False
) -> DataFrame:
    """Join on (`ref_dt`, `crn`), without shuffling a side that is `bucketed` by `crn`.

    Spark uses buckets only if they cover every join key, so the week is then compared in a non-equi
    condition. This compares all pairs of a customer's weeks, a cost bounded by the date range.
    """
    if not bucketed:
        return left.join(right, CUSTOMER_WEEK_KEY, how)
    renamed = right.withColumnsRenamed({"ref_dt": "_week", "crn": "_crn"})
    return left.join(
        renamed, F.expr("crn = _crn AND datediff(ref_dt, _week) = 0"), how
    ).drop("_week", "_crn")


def filter_to_matching_weeks(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep rows whose `ref_dt` occurs in `other`. The rest are dropped at the scan, before any shuffle."""
    # One row per week, so this is small enough to broadcast.
    return df.join(
        F.broadcast(other.select("ref_dt").distinct()), "ref_dt", "left_semi"
    )


def with_segment(
    members: DataFrame, scores: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Add each distinct member's minimum `cvm` from `get_weekly_scores`, dropping members without a score.

    Spark uses a sort aggregate for the minimum of a string, so the join first narrows the scores to members.
    """
    scored = join_on_customer_week(
        hint_member_hash_join(members, bucketed),
        scores.select(*CUSTOMER_WEEK_KEY, "cvm"),
        bucketed=bucketed,
    )
    return scored.groupBy(*members.columns).agg(F.min("cvm").alias("cvm"))


def hint_member_hash_join(members: DataFrame, bucketed: bool = False) -> DataFrame:
    """Hint a shuffle hash join with `members` as the build side, to avoid sorting the larger side.

    Rows per customer are bounded by the date range, so partitions are not skewed. The hint is skipped
    if `bucketed`, because there are too few buckets for each to fit in memory.
    """
    return members if bucketed else members.hint("shuffle_hash")


def with_earlier_spend(
    members: DataFrame, daily: DataFrame, wide_rule: str = "false", *by: str
) -> DataFrame:
    """Add the `SPEND_FEATURES`: average weekly spend before `ref_dt`, or 0 if there is none.

    Rows that satisfy the SQL condition `wide_rule` include voided lines and use `WIDE_LOOKBACK_DAYS`.
    Members are joined to their daily spend on `crn` and the `by` columns.
    """
    key_aliases = {"crn": "buyer", **{name: f"buyer_{name}" for name in by}}
    keys_match = " AND ".join(
        f"{name} = {alias}" for name, alias in key_aliases.items()
    )
    join_condition = F.expr(
        f"{keys_match} AND {_IN_LOOKBACK} AND (sold OR {wide_rule})"
    )
    features = [
        _compute_weekly_average(name, wide_rule).alias(name) for name in SPEND_FEATURES
    ]
    buyer_spend = daily.select(*key_aliases, "day", "sold", "net").withColumnsRenamed(
        key_aliases
    )
    split_spend = buyer_spend.withColumns(split_by_magnitude("net"))
    return (
        members.join(split_spend, join_condition, "left")
        .groupBy(*members.columns)
        .agg(*features)
    )


def compute_target_and_control_features(
    daily: DataFrame, mondays: Sequence[date]
) -> DataFrame:
    """Compute target and control `SPEND_FEATURES` for every customer with a line in a week's lookback."""
    features = [
        _compute_weekly_average(name, wide_rule).alias(name.replace("spend", cohort))
        for cohort, wide_rule in (("target", "true"), ("control", "false"))
        for name in SPEND_FEATURES
    ]
    weeks = F.explode(F.lit(list(map(str, mondays))).cast("array<date>"))
    lookback_spend = (
        daily.withColumns(split_by_magnitude("net"))
        .withColumn("ref_dt", weeks)
        .filter(_IN_LOOKBACK)
    )
    return lookback_spend.groupBy(*CUSTOMER_WEEK_KEY).agg(*features)


def window_features(features: Iterable[str]) -> dict[str, tuple[str, int]]:
    """Parse feature names like `online_spend_4wk` into a `WINDOW_MEASURES` expression and a week count."""
    matches = (
        re.fullmatch(rf"({'|'.join(WINDOW_MEASURES)})_([0-9]+)wk", name)
        for name in features
    )
    windows = {
        match[0]: (WINDOW_MEASURES[match[1]], int(match[2]))
        for match in matches
        if match
    }
    if too_long := [
        name for name, (_, weeks) in windows.items() if 7 * weeks > MAX_LOOKBACK_DAYS
    ]:
        raise ValueError(
            f"features look back {MAX_LOOKBACK_DAYS} days at most: {', '.join(too_long)}"
        )
    return windows


def add_window_features(
    members: DataFrame, weekly_spend: DataFrame, windows: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add the given `window_features` over the full weeks before `ref_dt` in one pass, defaulting to 0."""
    age_days = "datediff(ref_dt, week)"
    aggregates = [
        F.expr(
            f"double(coalesce({measure} FILTER (WHERE {age_days} <= {7 * weeks}), 0)) AS {name}"
        )
        for name, (measure, weeks) in windows.items()
    ]
    join_condition = F.expr(
        f"crn = buyer AND {age_days} BETWEEN 1 AND {7 * max(weeks for _, weeks in windows.values())}"
    )
    buyer_spend = weekly_spend.withColumnsRenamed({"crn": "buyer", "ref_dt": "week"})
    return (
        members.join(buyer_spend, join_condition, "left")
        .groupBy(*members.columns)
        .agg(*aggregates)
    )


def build_membership_flags(**groups: DataFrame) -> DataFrame:
    """Return one row per (`ref_dt`, `crn`) in any of the groups, with a flag named after each group."""
    tagged = [
        df.select(*CUSTOMER_WEEK_KEY, F.lit(name).alias("tag"))
        for name, df in groups.items()
    ]
    flags = [F.max(F.col("tag") == name).alias(name) for name in groups]
    return reduce(DataFrame.union, tagged).groupBy(*CUSTOMER_WEEK_KEY).agg(*flags)


def _compute_weekly_average(feature: str, wide_rule: str) -> Column:
    days, weeks = SPEND_FEATURES[feature]
    lookback = f"if({wide_rule}, {WIDE_LOOKBACK_DAYS[feature]}, {days})"
    is_included = f"datediff(ref_dt, day) <= {lookback} AND (sold OR {wide_rule})"
    partial_sums = [
        f"coalesce(sum({column}) FILTER (WHERE {column} IS NOT NULL AND {is_included}), 0)"
        for column in ("net_small", "net_large")
    ]
    return F.expr(f"double({' + '.join(partial_sums)}) / {weeks}")
