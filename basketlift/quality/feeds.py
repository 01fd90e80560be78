"""Late-arrival and key-skew profiles for the sales and click feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.functions.timeline import utc_week_start
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week, whole_period

EVENT_TIME_COLUMNS = {"article_sales": "start_txn_time", "ad_click": "event_time"}
KEY_COLUMNS_BY_KIND = {
    "card": ("article_sales", "lylty_card_nbr"),
    "product": ("article_sales", "prod_nbr"),
    "device": ("ad_click", "user_id"),
    "segment": ("ad_click", "segment_value_1"),
}


def compute_arrival_curve(feed: DataFrame, event_time_col: str) -> DataFrame:
    """Count each week's rows by days from its Sunday to `load_date`, with the cumulative share loaded."""
    counts = (
        feed.filter(F.col(event_time_col).isNotNull())
        .withColumn("ref_dt", utc_week_start(event_time_col))
        .groupBy("ref_dt", F.expr("datediff(load_date, ref_dt) - 6 AS days_after_week"))
        .agg(F.count("*").alias("row_count"))
    )
    # Each window partition has only one row per load date, so it stays small.
    week_window = Window.partitionBy("ref_dt")
    cumulative_rows = F.sum("row_count").over(week_window.orderBy("days_after_week"))
    return counts.withColumn(
        "complete_share", cumulative_rows / F.sum("row_count").over(week_window)
    )


@scoped_by_week()
def late_arrival_profile(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Profile late-arriving sales and clicks, to decide when a week is complete enough to run."""
    sources = scope.sources(spark, data_dir)
    curves = [
        compute_arrival_curve(sources[name], event_time_col).select(
            F.lit(name).alias("source"), "*"
        )
        for name, event_time_col in EVENT_TIME_COLUMNS.items()
    ]
    return reduce(DataFrame.union, curves)


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find values in at least `share` of a column's non-null rows, without shuffling the long tail.

    A Misra-Gries summary yields at most `2 / share` candidates with no false negatives. A second
    scan counts only those candidates, which bounds the size of both the broadcast and the window.
    """
    values = df.select(F.col(column).alias("value")).filter("value IS NOT NULL")
    candidates = values.freqItems(["value"], share / 2).select(
        F.explode("value_freqItems").alias("key_value")
    )
    return (
        values.join(F.broadcast(candidates), F.expr("value = key_value"), "left")
        .groupBy("key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("estimated_rows") / F.col("total_rows") >= share)
    )


@whole_period
def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find skewed card, product, device and ad segment keys, such as store cards."""
    sources = scope.sources(spark, data_dir)
    heavy_hitters = [
        find_heavy_hitters(sources[table], column, share).select(
            F.lit(kind).alias("key_kind"), "*"
        )
        for kind, (table, column) in KEY_COLUMNS_BY_KIND.items()
    ]
    return reduce(DataFrame.union, heavy_hitters)
