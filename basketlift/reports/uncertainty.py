"""Standard errors and confidence intervals for weekly mean lift.

Pairs that share a control are not independent, so both the analytic and bootstrap methods
cluster by control, treating a control and all its pairs as one observation.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.operators.salting import repartition_without_coalescing
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week
from basketlift.sources.scratch import materialize

Z_95 = 1.96

# A Poisson(1) count exceeds this about once in 10^13 draws.
_MAX_POISSON_DRAW = 15


def compute_standard_errors(lift: DataFrame) -> DataFrame:
    """Compute weekly mean lift with naive and control-clustered standard errors and a 95% interval."""
    non_null_lift = materialize(
        lift.filter("inc_sale IS NOT NULL").select("ref_dt", "crn_0", "inc_sale")
    )
    weekly = non_null_lift.groupBy("ref_dt").agg(
        F.expr("count(*) AS pairs"),
        F.expr("double(sum(inc_sale)) / count(*) AS mean_lift"),
        F.expr("stddev_samp(inc_sale) / sqrt(count(*)) AS se_paired"),
    )
    return (
        _aggregate_by_control(non_null_lift)
        # Safe to broadcast: there is only one row per week.
        .join(F.broadcast(weekly), "ref_dt")
        .groupBy(*weekly.columns)
        .agg(
            F.expr("count(*) AS controls"),
            F.expr("sum(pow(cents / 100 - uses * mean_lift, 2)) AS squares"),
        )
        .selectExpr(
            "ref_dt",
            "pairs",
            "controls",
            "mean_lift",
            "se_paired",
            "sqrt(try_divide(squares * controls, controls - 1)) / pairs AS se_clustered",
            f"mean_lift - {Z_95} * se_clustered AS ci_low",
            f"mean_lift + {Z_95} * se_clustered AS ci_high",
        )
    )


@scoped_by_week()
def lift_standard_errors(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report standard errors for each week's mean lift, accounting for controls reused across pairs."""
    return compute_standard_errors(scope.study(spark, data_dir).lift)


def bootstrap_lift(lift: DataFrame, replicates: int = 1000, seed: int = 0) -> DataFrame:
    """Compute weekly mean lift with its Poisson bootstrap standard error and 95% percentile interval.

    Each weight is derived from a hash of the control and replicate, so tasks need no coordination,
    retries are deterministic, and only one row per task, week and replicate is shuffled.
    """
    controls = materialize(_aggregate_by_control(lift.filter("inc_sale IS NOT NULL")))
    replicate_means = (
        repartition_without_coalescing(controls, "ref_dt", "crn_0")
        .select(
            "ref_dt",
            "uses",
            "cents",
            F.xxhash64(F.lit(seed), "ref_dt", "crn_0").alias("lot"),
        )
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
        .withColumn("lot", F.xxhash64("lot", "replicate"))
        .withColumn("draws", _sample_poisson("lot"))
        .filter("draws > 0")
        .groupBy("ref_dt", "replicate")
        .agg(F.expr("sum(draws * cents) / (100 * sum(draws * uses)) AS mean"))
    )
    # Sum the replicates in sorted order so the floating-point result is exactly reproducible.
    bootstrap_stats = (
        replicate_means.groupBy("ref_dt")
        .agg(
            F.expr("array_sort(collect_list(mean)) AS means"),
            F.expr("percentile(mean, array(0.025, 0.975)) AS ends"),
        )
        .selectExpr(
            "ref_dt AS week",
            "aggregate(means, 0D, (total, m) -> total + m) / size(means) AS centre",
            "aggregate(means, 0D, (total, m) -> total + pow(m - centre, 2)) AS squares",
            "sqrt(try_divide(squares, size(means) - 1)) AS boot_se",
            "ends[0] AS boot_low",
            "ends[1] AS boot_high",
        )
    )
    weekly = controls.groupBy("ref_dt").agg(
        F.expr("sum(uses) AS pairs"),
        F.expr("count(*) AS controls"),
        F.expr("sum(cents) / (100 * sum(uses)) AS mean_lift"),
    )
    joined = weekly.join(
        bootstrap_stats, F.expr("ref_dt = week AND controls > 1"), "left"
    )
    return joined.select(*weekly.columns, "boot_se", "boot_low", "boot_high")


@scoped_by_week()
def bootstrap_lift_interval(
    spark: SparkSession, data_dir: str, seed: int = 0, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report a bootstrap confidence interval for each week's mean lift, without assuming normality."""
    return bootstrap_lift(scope.study(spark, data_dir).lift, seed=seed)


def _aggregate_by_control(lift: DataFrame) -> DataFrame:
    return lift.groupBy("ref_dt", "crn_0").agg(
        F.expr("count(*) AS uses"), F.expr("sum(bigint(inc_sale * 100)) AS cents")
    )


def _sample_poisson(hash_col: str) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) count by inverse transform sampling."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_DRAW)
    )
    cases = " ".join(
        f"WHEN {hash_col} < {int((cumulative_prob - 0.5) * 2**64)} THEN {count}"
        for count, cumulative_prob in enumerate(accumulate(probabilities))
    )
    return F.expr(f"CASE {cases} ELSE {_MAX_POISSON_DRAW} END")
