"""Approximate reach and spend percentiles, computed from fixed-size mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.timeline import utc_week_start
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week, whole_period
from basketlift.sources.dataset import Dataset
from basketlift.stages.clicks import filter_valid_clicks
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY
from basketlift.stages.spend import spend_by_week

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%; the quantile rank error is under 0.05%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 2000


def reach_sketches(raw_clicks: DataFrame) -> DataFrame:
    """Return the `click_count` and a HyperLogLog `sketch` of devices per week and ad segment."""
    # Hash the ids first: the sketch ignores empty strings, which are valid device ids.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K)
    return (
        filter_valid_clicks(raw_clicks)
        .groupBy(
            utc_week_start("event_time").alias("ref_dt"),
            F.col("segment_value_1").alias("segment"),
        )
        .agg(F.count("*").alias("click_count"), sketch.alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge any set of sketches into clicks and estimated distinct `devices`, cubed by week and segment."""
    return sketches.cube("ref_dt", "segment").agg(
        F.sum("click_count").alias("click_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
    )


@whole_period
def approx_ad_reach(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Estimate distinct devices per ad segment and week. The stored sketches can be merged for other periods."""
    sketches = reach_sketches(scope.sources(spark, data_dir)["ad_click"])
    return estimate_reach(
        Dataset.at(spark, dataset).replace("reach_sketches", sketches)
    )


def compute_spend_quantiles(
    week_spend: DataFrame, segments: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute customer spend percentiles per week and segment, labelling missing segments 'UNSCORED'."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.expr("double(total_spend)"), fractions, _QUANTILE_ACCURACY
    )
    return (
        week_spend.filter("total_spend IS NOT NULL")
        .join(segments, CUSTOMER_WEEK_KEY, "left")
        .groupBy("ref_dt", F.expr("coalesce(cvm, 'UNSCORED') AS cvm"))
        .agg(F.count("*").alias("customers"), quantiles.alias("spend"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "ref_dt", "cvm", "customers", F.inline(F.arrays_zip("percentile", "spend"))
        )
        .select("ref_dt", "cvm", "percentile", "customers", "spend")
    )


@scoped_by_week()
def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Estimate weekly spend percentiles per value segment, for setting spend bands and detecting outliers."""
    study = scope.study(spark, data_dir)
    return compute_spend_quantiles(spend_by_week(study.daily_spend()), study.segments)
