"""Merge hold-out records into continuous periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.operators.spans import assign_merged_periods
from basketlift.plans.scope import FULL_SCOPE, Scope, whole_period


def merge_holdout_periods(holdouts: DataFrame) -> DataFrame:
    """Return continuous hold-out periods per customer and type, with the number of merged `spans`."""
    keys = ["crn", "control_type"]
    spans = (
        holdouts.selectExpr(
            *keys,
            "unix_date(control_start_date) AS opens",
            "unix_date(control_end_date) AS closes",
        )
        .dropna()
        .filter("opens <= closes")
        .distinct()
    )
    return (
        assign_merged_periods(spans, keys, gap=1)
        .groupBy(
            *keys,
            F.date_from_unix_date("period_opens").alias("period_start"),
            F.date_from_unix_date("period_closes").alias("period_end"),
        )
        .agg(F.count("*").alias("spans"))
    )


@whole_period
def merge_holdout_spans(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Merge each customer's overlapping and adjacent hold-out spans into continuous periods."""
    return merge_holdout_periods(scope.sources(spark, data_dir)["control_group"])
