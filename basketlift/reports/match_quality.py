"""Match quality reports: cohort balance before and after matching, and control reuse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.segments import is_known_segment
from basketlift.operators.histogram import compute_histograms
from basketlift.operators.running import running_by_value
from basketlift.operators.salting import hint_shuffle_hash
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week
from basketlift.sources.scratch import materialize_table
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY
from basketlift.stages.matching import align_segments
from basketlift.stages.spend import SPEND_FEATURES

CALIPERS_PERMILLE = (1, 5, 20, 100, 1000)
POPULATION_KEY = ["ref_dt", "population", "feature"]


def compute_segment_mix(cohorts: DataFrame) -> DataFrame:
    """Compute cohort sizes per week and segment, including the controls left after segment alignment."""
    aligned_controls = (
        align_segments(cohorts)
        .filter("NOT is_target")
        .selectExpr("ref_dt", "cvm", "'kept'")
    )
    labeled_cohorts = cohorts.selectExpr(
        "ref_dt", "cvm", "if(is_target, 'target', 'control') AS side"
    )
    return (
        labeled_cohorts.union(aligned_controls)
        .groupBy("ref_dt", "cvm")
        .agg(
            F.expr("count_if(side = 'target') AS targets"),
            F.expr("count_if(side = 'control') AS controls"),
            F.expr("count_if(side = 'kept') AS controls_kept"),
        )
        .withColumn("encodable", is_known_segment())
        .withColumn("needs_fallback", F.expr("targets > 0 AND controls_kept = 0"))
    )


@scoped_by_week()
def cohort_segment_mix(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report the weekly segment mix, showing unknown codes, dropped controls and segments without controls."""
    return compute_segment_mix(scope.study(spark, data_dir).cohorts)


def get_population_values(cohorts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Unpivot both cohorts' spend features and the pair distance into `value` rows by `POPULATION_KEY`."""
    # Use `stack`: with `unpivot`, Spark does not reuse the shuffle across both sides of a later self-join.
    stack_args = ", ".join(f"'{name}', double({name})" for name in SPEND_FEATURES)
    return (
        cohorts.withColumn("population", F.expr("if(is_target, 'target', 'control')"))
        .selectExpr(
            "ref_dt",
            "population",
            f"stack({len(SPEND_FEATURES)}, {stack_args}) AS (feature, value)",
        )
        .union(pairs.selectExpr("ref_dt", "'matched'", "'dist_0'", "dist_0 AS value"))
    )


def build_population_histograms(
    cohorts: DataFrame, pairs: DataFrame, bins: int = 10
) -> DataFrame:
    """Build weekly histograms of both cohorts' spend features and of the pair distance."""
    histograms = compute_histograms(
        get_population_values(cohorts, pairs), POPULATION_KEY, "value", bins
    )
    return histograms.withColumnRenamed("count", "customers")


@scoped_by_week()
def feature_histograms(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the distribution of each numeric feature for targets, controls and matched pairs."""
    study = scope.study(spark, data_dir)
    return build_population_histograms(study.cohorts, study.pairs)


def count_control_uses(pairs: DataFrame) -> DataFrame:
    """Count the pairs that each matched control (`ref_dt`, `crn`) appears in."""
    return pairs.groupBy("ref_dt", F.col("crn_0").alias("crn")).agg(
        F.count("*").alias("uses")
    )


def compute_covariate_balance(cohorts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute standardised mean differences before and after matching, and the Kolmogorov-Smirnov statistic."""
    keys = ["ref_dt", "feature"]
    id_cols = ["ref_dt", "is_target", "uses"]
    members = cohorts.join(
        hint_shuffle_hash(count_control_uses(pairs)), CUSTOMER_WEEK_KEY, "left"
    ).fillna({"uses": 0})
    features = materialize_table(members.select(*id_cols, *SPEND_FEATURES))
    values = features.unpivot(id_cols, list(SPEND_FEATURES), "feature", "value")

    def variance_where(condition: str) -> Column:
        # Merging partial means can give a constant feature a tiny nonzero variance, so force it to 0.
        value = F.expr(f"if({condition}, value, NULL)")
        return F.var_samp(value) * (F.min(value) != F.max(value)).cast("int")

    moments = values.groupBy(*keys).agg(
        F.expr("avg(if(is_target, value, NULL)) AS target_mean"),
        F.expr("avg(if(is_target, NULL, value)) AS control_mean"),
        F.expr("try_divide(sum(value * uses), sum(uses)) AS matched_mean"),
        F.sqrt(
            (variance_where("is_target") + variance_where("NOT is_target")) / 2
        ).alias("spread"),
    )
    # Unmatched controls contribute to neither empirical CDF.
    ks_sample = values.filter("is_target OR uses > 0")
    cumulative_counts = running_by_value(
        ks_sample, keys, "value", t=F.expr("int(is_target)"), m=F.col("uses")
    )
    ks_stats = (
        cumulative_counts.filter("m_total > 0")
        .groupBy(*keys)
        .agg(
            F.expr(
                "max(abs((t_before + t) / t_total - (m_before + m) / m_total)) AS ks_after"
            )
        )
    )
    return moments.join(ks_stats, keys).selectExpr(
        *keys,
        "target_mean",
        "control_mean",
        "matched_mean",
        "try_divide(target_mean - control_mean, spread) AS smd_before",
        "try_divide(target_mean - matched_mean, spread) AS smd_after",
        "ks_after",
    )


@scoped_by_week()
def match_balance(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report how well matching balances prior spend between treated customers and controls."""
    study = scope.study(spark, data_dir)
    return compute_covariate_balance(study.cohorts, study.pairs)


def reuse(pool: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each week's available and used control counts, most reused control and effective sample size."""
    controls = pool.filter("NOT is_target").join(
        count_control_uses(pairs), CUSTOMER_WEEK_KEY, "left"
    )
    weekly = controls.groupBy("ref_dt").agg(
        F.expr("sum(uses) AS pairs"),
        F.expr("count(*) AS controls_available"),
        F.expr("count(uses) AS controls_used"),
        F.expr("max(uses) AS max_uses"),
        F.expr("min(struct(-coalesce(uses, 0), crn)).crn AS top_control"),
        F.expr("pow(sum(uses), 2) / sum(pow(uses, 2)) AS effective_controls"),
    )
    return weekly.filter("pairs > 0")


@scoped_by_week()
def control_reuse(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report how concentrated each week's pairs are on a few control customers."""
    study = scope.study(spark, data_dir)
    return reuse(study.pool, study.pairs)


def compute_lift_within_calipers(
    lift: DataFrame,
    pairs: DataFrame,
    calipers_permille: Sequence[int] = CALIPERS_PERMILLE,
) -> DataFrame:
    """Compute weekly lift for each caliper, using only the pairs whose distance is within it."""
    return (
        lift.filter("inc_sale IS NOT NULL")
        .join(pairs.select(*CUSTOMER_WEEK_KEY, "dist_0"), CUSTOMER_WEEK_KEY)
        .withColumn("caliper_permille", F.explode(F.lit(list(calipers_permille))))
        .withColumn(
            "kept",
            F.expr("if(dist_0 <= caliper_permille / 1000 + 1e-12, inc_sale, NULL)"),
        )
        .groupBy("ref_dt", "caliper_permille")
        .agg(
            F.expr("count(kept) AS kept_pairs"),
            F.expr("count(kept) / count(*) AS kept_share"),
            F.expr("double(sum(kept)) AS inc_sale"),
            F.expr("try_divide(double(sum(kept)), count(kept)) AS mean_lift"),
        )
    )


@scoped_by_week()
def caliper_sensitivity(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report how weekly lift changes when poorly matched pairs are excluded."""
    study = scope.study(spark, data_dir)
    return compute_lift_within_calipers(study.lift, study.pairs)
