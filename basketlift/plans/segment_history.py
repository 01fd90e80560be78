"""A type 2 slowly changing dimension (SCD) of each customer's value segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.sources.dataset import Dataset, collect_weeks
from basketlift.sources.scratch import materialize
from basketlift.sources.tables import Sources
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY, get_weekly_segments

HISTORY_TABLE = "segment_history"
WEEKLY_TABLE = "segment_weeks"


def build_segment_periods(segments: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive weeks with the same `cvm` into validity periods.

    A missing week does not close a period, and the latest period has a null `valid_to`.
    """
    # A customer has at most one row per week, so the number of weeks bounds each window partition.
    week_window, period_window = (
        Window.partitionBy("crn").orderBy(date_col)
        for date_col in ("ref_dt", "valid_from")
    )
    is_period_start = ~F.lag("cvm").over(week_window).eqNullSafe(F.col("cvm"))
    return (
        segments.withColumn("opened", F.when(is_period_start, F.col("ref_dt")))
        .withColumn("valid_from", F.max("opened").over(week_window))
        .groupBy("crn", "valid_from", "cvm")
        .count()
        .select(
            "crn",
            "valid_from",
            F.date_sub(F.lead("valid_from").over(period_window), 1).alias("valid_to"),
            "cvm",
            F.lag("cvm").over(period_window).alias("previous_cvm"),
            F.col("count").alias("scored_weeks"),
        )
    )


def update_segment_history(dataset: Dataset, segments: DataFrame) -> DataFrame:
    """Merge a batch of weekly segments into the stored history. The merge is idempotent and order-independent.

    The weekly rows are also stored, because a late-arriving week can split a period. Periods are rebuilt only
    for customers in the batch. If a customer has two codes for one week, the smaller wins, as in a single load.
    """
    batch = materialize(segments.select(*CUSTOMER_WEEK_KEY, "cvm"))
    existing = dataset.read_weeks(WEEKLY_TABLE, batch.schema, collect_weeks(batch))
    merged = (
        existing.union(batch).groupBy(*CUSTOMER_WEEK_KEY).agg(F.min("cvm").alias("cvm"))
    )
    dataset.replace_weeks(WEEKLY_TABLE, merged)
    weekly = dataset.read(WEEKLY_TABLE)
    if not dataset.exists(HISTORY_TABLE):
        return dataset.replace(HISTORY_TABLE, build_segment_periods(weekly))
    unchanged = dataset.read(HISTORY_TABLE).join(batch, "crn", "left_anti")
    return dataset.replace(
        HISTORY_TABLE,
        unchanged.union(build_segment_periods(weekly.join(batch, "crn", "left_semi"))),
    )


def segment_history_merge(
    spark: SparkSession,
    data_dir: str,
    merge_from: date = date(2025, 1, 6),
    dataset: str | None = None,
) -> DataFrame:
    """Load the weeks before `merge_from` into the history, merge the rest, and return the periods."""
    segments = get_weekly_segments(Sources.open(spark, data_dir)["customer_value"])
    output = Dataset.at(spark, dataset)
    is_incremental = F.col("ref_dt") >= merge_from
    update_segment_history(output, segments.filter(~is_incremental))
    return update_segment_history(output, segments.filter(is_incremental))
