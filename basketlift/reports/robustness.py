"""Robustness checks for lift: placebo tests, spillover, feature sensitivity and treatment overlap."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.money import cast_decimals_to_double
from basketlift.plans.digital import StoreVisitStudy
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week
from basketlift.plans.study import SearchAdStudy, Study
from basketlift.quality.households import find_households
from basketlift.reports.uncertainty import compute_standard_errors
from basketlift.session import map_concurrently
from basketlift.sources.scratch import materialize
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY
from basketlift.stages.purchases import get_click_weeks


def placebo(study: Study, seed: int = 0) -> DataFrame:
    """Label about half of each week's controls as treated and measure their lift against the rest."""
    assignment_hash = F.md5(F.concat_ws("/", F.lit(seed), *CUSTOMER_WEEK_KEY))
    placebo_study = study.sibling(type(study))
    placebo_study.cohorts = study.cohorts.filter("NOT is_target").withColumn(
        "is_target", assignment_hash < "8"
    )
    placebo_study.treated = placebo_study.cohorts.filter("is_target").select(
        *CUSTOMER_WEEK_KEY
    )
    return compute_standard_errors(placebo_study.lift).withColumn(
        "false_alarm", F.expr("ci_low > 0 OR ci_high < 0")
    )


@scoped_by_week()
def placebo_lift(
    spark: SparkSession, data_dir: str, draws: int = 5, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report the weekly false positive rate across placebo draws. A rate well over 5% indicates bias."""
    study = scope.study(spark, data_dir)
    # Only control spend is needed, since every draw takes both of its cohorts from the controls.
    study.week_spend = study.spend_of(study.cohorts.filter("NOT is_target"))
    trials = map_concurrently(spark, partial(placebo, study), range(draws))
    return (
        reduce(DataFrame.union, trials)
        .groupBy("ref_dt")
        .agg(
            F.expr("count(false_alarm) AS draws"),
            F.expr("count_if(false_alarm) AS false_alarms"),
            F.expr("avg(int(false_alarm)) AS false_alarm_rate"),
            F.expr("avg(mean_lift) AS mean_lift"),
        )
    )


def compute_spillover(
    lift: DataFrame, click_weeks: DataFrame, households: DataFrame
) -> DataFrame:
    """Compute weekly lift by whether the control, another household member or neither clicked an ad."""
    members = households.filter("members > 1").select("crn", "household")
    exposed_households = materialize(
        click_weeks.join(members, "crn")
        .selectExpr("ref_dt", "household", "true AS near")
        .distinct()
    )
    controls = lift.groupBy("ref_dt", F.col("crn_0").alias("crn")).agg(
        F.count("inc_sale").alias("pairs"), F.sum("inc_sale").alias("inc_sale")
    )
    exposure = (
        F.when(F.col("own"), "self").when(F.col("near"), "household").otherwise("none")
    )
    return (
        controls.filter("pairs > 0")
        .join(click_weeks.withColumn("own", F.lit(True)), CUSTOMER_WEEK_KEY, "left")
        .join(members, "crn", "left")
        # Use `crn` as the join key for single-person households to avoid skew from null keys.
        .withColumn("household", F.coalesce("household", "crn"))
        .join(exposed_households, ["ref_dt", "household"], "left")
        .groupBy("ref_dt", exposure.alias("control_exposure"))
        .agg(
            F.expr("count(*) AS controls"),
            F.expr("sum(pairs) AS pairs"),
            F.expr("double(sum(inc_sale)) / sum(pairs) AS mean_lift"),
        )
    )


@scoped_by_week()
def household_spillover(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report whether lift shrinks when controls were exposed to ads, directly or through their household."""
    study = scope.study(spark, data_dir)
    households = find_households(
        study.sources["identity_map"], study.sources["card_detail"]
    )
    return compute_spillover(
        study.lift, get_click_weeks(study.clicks, study.lead_days), households
    )


def compare_lift(
    baseline_lift: DataFrame, variant_lift: DataFrame, variant_name: str
) -> DataFrame:
    """Compare weekly lift for the customers in both matchings, and count those whose control changed."""
    variant = variant_lift.selectExpr(
        *CUSTOMER_WEEK_KEY, "crn_0 AS other_control", "inc_sale AS other_lift"
    )
    weekly = (
        baseline_lift.join(variant, CUSTOMER_WEEK_KEY)
        .groupBy("ref_dt")
        .agg(
            F.count("*").alias("pairs"),
            F.expr("count_if(crn_0 != other_control) AS rematched"),
            F.sum("inc_sale").alias("inc_sale"),
            F.sum("other_lift").alias(f"{variant_name}_inc_sale"),
        )
    )
    return cast_decimals_to_double(weekly)


@scoped_by_week()
def feature_rule_sensitivity(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report how matches and lift change if targets' prior spend excludes voids, as it does for controls."""
    study = scope.study(spark, data_dir)
    treated, _ = study.together("treated", "scored_held_out")
    uniform_study = study.sibling(SearchAdStudy)
    uniform_study.settings, uniform_study.treated = (
        replace(study.settings, uniform_features=True),
        treated,
    )
    return compare_lift(
        *map_concurrently(spark, attrgetter("lift"), [study, uniform_study]), "uniform"
    )


def compute_study_overlap(ad_lift: DataFrame, visit_lift: DataFrame) -> DataFrame:
    """Compute weekly customer counts and lift, by whether the customer is treated in one study or both."""
    ads = ad_lift.selectExpr(
        *CUSTOMER_WEEK_KEY, "true AS by_ads", "inc_sale AS ad_inc_sale"
    )
    visits = visit_lift.selectExpr(
        *CUSTOMER_WEEK_KEY, "true AS by_visits", "inc_sale AS visit_inc_sale"
    )
    claimed_by = (
        F.when(F.col("by_ads") & F.col("by_visits"), "both")
        .when(F.col("by_ads"), "search")
        .otherwise("store_visit")
    )
    sums = [F.sum(name).alias(name) for name in ("ad_inc_sale", "visit_inc_sale")]
    return cast_decimals_to_double(
        ads.join(visits, CUSTOMER_WEEK_KEY, "full")
        .groupBy("ref_dt", claimed_by.alias("claimed_by"))
        .agg(F.count("*").alias("crns"), *sums)
    )


@scoped_by_week()
def treatment_overlap(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report how much of the combined lift is double-counted across search ads and store visits."""
    ad_study = scope.study(spark, data_dir)
    return compute_study_overlap(
        *map_concurrently(
            spark, attrgetter("lift"), [ad_study, ad_study.sibling(StoreVisitStudy)]
        )
    )
