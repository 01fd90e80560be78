"""Lift breakdowns by responder class and value segment, over time, and by attributed ad segment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.functions.money import cast_decimals_to_double
from basketlift.functions.timeline import utc_week_start
from basketlift.operators.ranks import compute_medians
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week, whole_period
from basketlift.sources.scratch import materialize
from basketlift.stages.clicks import flag_product_clicks
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY
from basketlift.stages.journeys import add_last_click
from basketlift.weeks import ALL_WEEKS


def build_lift_cube(lift: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute counts, sums and exact median lift for every subset of `dimensions`; null marks a subtotal."""
    cube_rows = materialize(lift.select(*dimensions, "crn", "tot_sale", "inc_sale"))
    for dimension in dimensions:
        cube_rows = cube_rows.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(None)))
        )
    cube_rows = cube_rows.withColumn("cell", F.struct(*dimensions))
    totals = cube_rows.groupBy("cell").agg(
        F.count("*").alias("customer_weeks"),
        F.count_distinct("crn").alias("customers"),
        F.sum("tot_sale").alias("tot_sale"),
        F.sum("inc_sale").alias("inc_sale"),
    )
    # Spark's built-in median would collect all values for the grand total in a single task.
    medians = compute_medians(cube_rows, ["cell"], "inc_sale").withColumnRenamed(
        "median", "median_lift"
    )
    return cast_decimals_to_double(
        totals.join(medians, "cell", "left").select("cell.*", "*").drop("cell")
    )


@whole_period
def lift_rollup(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate lift by week, responder class and value segment, including all subtotals."""
    study = scope.study(spark, data_dir)
    lift = study.lift.join(study.cohorts.filter("is_target"), CUSTOMER_WEEK_KEY)
    return build_lift_cube(lift, ["ref_dt", "responder_class", "cvm"])


def compute_lift_trend(report: DataFrame) -> DataFrame:
    """Compute match-rate-adjusted lift, plus raw lift's weekly change, 4-week moving average and running total."""
    # The report has only one row per week, so an unpartitioned window is safe.
    date_window = Window.orderBy(F.unix_date("ref_dt"))
    lift = F.col("all_inc_sale")
    match_rate = F.col("match_rate")
    return report.select(
        "ref_dt",
        lift.alias("inc_sale"),
        F.when((match_rate > 0) & (match_rate <= 1), lift / match_rate).alias(
            "grossed_up"
        ),
        (lift - F.sum(lift).over(date_window.rangeBetween(-7, -7))).alias(
            "week_change"
        ),
        F.avg(lift).over(date_window.rangeBetween(-21, 0)).alias("mean_4wk"),
        F.sum(lift).over(date_window).alias("cumulative"),
    )


@scoped_by_week()
def lift_trend(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report the weekly lift trend, including lift grossed up for the unidentified audience."""
    # Read all weeks because the running total depends on the full history.
    return compute_lift_trend(
        replace(scope, weeks=ALL_WEEKS).study(spark, data_dir).report
    )


def attribute_lift_to_ad_segments(
    lift: DataFrame, attributed_baskets: DataFrame, group_ids: DataFrame
) -> DataFrame:
    """Attribute each customer's lift to the last click before their first ad-attributed basket of the week."""
    first_segments = attributed_baskets.groupBy(
        utc_week_start("start_txn_time").alias("ref_dt"), "crn"
    ).agg(F.min_by("segment", "start_txn_time").alias("segment"))
    segment_lift = (
        lift.join(first_segments, CUSTOMER_WEEK_KEY)
        .groupBy("ref_dt", "segment")
        .agg(
            F.count("*").alias("crns"),
            F.sum("tot_sale").alias("tot_sale"),
            F.sum("inc_sale").alias("inc_sale"),
        )
    )
    return flag_product_clicks(
        cast_decimals_to_double(segment_lift), group_ids
    ).selectExpr(
        "ref_dt",
        "segment",
        "is_product AS is_product_group",
        "crns",
        "tot_sale",
        "inc_sale",
    )


@scoped_by_week()
def lift_by_ad_segment(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report weekly lift by product group and keyword, using last-click attribution."""
    study = scope.study(spark, data_dir)
    lift = study.lift
    attributed_baskets = add_last_click(study.clicker_baskets, study.clicks, study.band)
    return attribute_lift_to_ad_segments(lift, attributed_baskets, study.group_ids)
