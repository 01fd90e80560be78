"""Customer funnel reports: stage attrition, hold-out contamination and responder retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week, whole_period
from basketlift.plans.study import SearchAdStudy
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY, build_membership_flags
from basketlift.stages.purchases import get_click_weeks


def compute_attrition(study: SearchAdStudy) -> DataFrame:
    """Count the responders remaining after each stage, by week and class."""
    lift = study.lift.selectExpr(*CUSTOMER_WEEK_KEY, "tot_sale", "inc_sale")
    stage_flags = build_membership_flags(
        with_segment=study.cohorts.filter("is_target"), matched=study.pairs
    )
    return (
        study.treated.join(stage_flags, CUSTOMER_WEEK_KEY, "left")
        .join(lift, CUSTOMER_WEEK_KEY, "left")
        .groupBy("ref_dt", "responder_class")
        .agg(
            F.count("*").alias("responders"),
            F.count_if("with_segment").alias("with_segment"),
            F.count_if("matched").alias("matched"),
            F.count("tot_sale").alias("with_spend"),
            F.count("inc_sale").alias("with_lift"),
        )
    )


@scoped_by_week()
def cohort_attrition(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report responder drop-off at each stage between attribution and the reported lift."""
    return compute_attrition(scope.study(spark, data_dir))


def compute_holdout_contamination(study: SearchAdStudy) -> DataFrame:
    """Count each week's held-out buyers who clicked, responded, received a campaign or serve as controls."""
    customer_flags = build_membership_flags(
        buyers=study.held_out,
        clicked=get_click_weeks(study.clicks, study.lead_days),
        responded=study.treated,
        campaigned=study.campaigns,
        controls=study.cohorts.filter("NOT is_target"),
    ).withColumn("controls_clicked", F.expr("controls AND clicked"))
    flag_counts = [
        F.count_if(flag).alias(flag)
        for flag in customer_flags.drop(*CUSTOMER_WEEK_KEY).columns
    ]
    return customer_flags.filter("buyers").groupBy("ref_dt").agg(*flag_counts)


@scoped_by_week()
def holdout_contamination(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report how many held-out buyers were exposed to ads or campaigns, including those used as controls."""
    return compute_holdout_contamination(scope.study(spark, data_dir))


def compute_retention(responders: DataFrame, week_spend: DataFrame) -> DataFrame:
    """Group customers by first response week and class, and count responders and buyers in each week onward."""
    cohort_keys = ["first_week", "first_class"]
    first_responses = responders.groupBy("crn").agg(
        F.min("ref_dt").alias("first_week"),
        F.min_by("responder_class", "ref_dt").alias("first_class"),
    )
    weekly_activity = (
        build_membership_flags(
            responding=responders, buying=week_spend.filter("total_spend > 0")
        )
        .join(first_responses, "crn")
        .groupBy(
            *cohort_keys,
            F.expr("int(datediff(ref_dt, first_week) div 7) AS weeks_since"),
        )
        .agg(
            F.count_if("responding").alias("responding"),
            F.count_if("buying").alias("buying"),
        )
    )
    week_spine = (
        first_responses.groupBy(*cohort_keys)
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("last_week", responders.select(F.max("ref_dt")).scalar())
        .withColumn(
            "weeks_since",
            F.expr("explode(sequence(0, int(datediff(last_week, first_week) / 7)))"),
        )
    )
    return (
        week_spine.drop("last_week")
        .join(weekly_activity, [*cohort_keys, "weeks_since"], "left")
        .fillna(0)
    )


@whole_period
def responder_retention(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report how many customers keep buying or respond again after their first ad response."""
    study = scope.study(spark, data_dir)
    return compute_retention(study.treated, study.week_spend)
