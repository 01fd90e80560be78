"""Robustness checks for matched lift: event study, stratification, raking and hold-out reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.operators.kernels import rake_cells
from basketlift.operators.salting import broadcast_if_small
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week
from basketlift.sources.schemas import PLACEHOLDER_IDS
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY, get_marketing_holdouts
from basketlift.stages.matching import get_pair_members, get_rank_quartile
from basketlift.stages.spend import add_outcome

WEEKS_BEFORE, WEEKS_AFTER = 8, 4


def compute_event_study(
    pairs: DataFrame,
    week_spend: DataFrame,
    weeks_before: int = WEEKS_BEFORE,
    weeks_after: int = WEEKS_AFTER,
) -> DataFrame:
    """Compute mean target and control spend by offset from each match week, within the sales date range."""
    spend = week_spend.selectExpr(
        "crn", "ref_dt AS observed", "bigint(total_spend * 100) AS cents"
    )
    totals = (
        get_pair_members(pairs)
        .join(spend, "crn")
        .withColumn("week_offset", F.expr("int(datediff(observed, ref_dt) / 7)"))
        .filter(F.col("week_offset").between(-weeks_before, weeks_after))
        .groupBy("ref_dt", "week_offset")
        .agg(
            F.expr("sum(if(is_target, cents * uses, 0)) AS target_cents"),
            F.expr("sum(if(is_target, 0, cents * uses)) AS control_cents"),
        )
    )
    sales_date_range = week_spend.select(
        F.array(F.min("ref_dt"), F.max("ref_dt"))
    ).scalar()
    week_spine = (
        pairs.groupBy("ref_dt")
        .agg(F.count("*").alias("pairs"))
        .withColumn(
            "week_offset",
            F.explode(F.sequence(F.lit(-weeks_before), F.lit(weeks_after))),
        )
        .filter(
            F.expr("date_add(ref_dt, 7 * week_offset)").between(
                sales_date_range[0], sales_date_range[1]
            )
        )
    )
    pre_period_gap = F.expr("avg(if(week_offset < 0, gap, NULL))").over(
        Window.partitionBy("ref_dt")
    )
    return (
        week_spine.join(totals, ["ref_dt", "week_offset"], "left")
        .selectExpr(
            "ref_dt",
            "week_offset",
            "pairs",
            "coalesce(target_cents, 0) / (100 * pairs) AS target_mean",
            "coalesce(control_cents, 0) / (100 * pairs) AS control_mean",
            "target_mean - control_mean AS gap",
        )
        .withColumn("adjusted_gap", F.col("gap") - pre_period_gap)
    )


@scoped_by_week()
def lift_event_study(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compare matched pairs before and after the response, to check pre-trends and lift persistence."""
    study = scope.study(spark, data_dir)
    extended_study = (
        scope.widened(WEEKS_BEFORE, WEEKS_AFTER).study(spark, data_dir)
        if scope.weeks.mondays
        else study
    )
    return compute_event_study(study.pairs, extended_study.week_spend)


def compare_within_strata(outcomes: DataFrame, strata_cols: Sequence[str]) -> DataFrame:
    """Compute the weekly mean difference between each target's `outcome` and its stratum's control mean."""
    strata = outcomes.groupBy("ref_dt", *strata_cols).agg(
        F.expr("count_if(is_target) AS targets"),
        F.expr(
            "avg(if(is_target, double(outcome), NULL)) - avg(if(is_target, NULL, double(outcome)))"
        ).alias("gap"),
    )
    covered_targets_sql = "sum(if(gap IS NULL, 0, targets))"
    return strata.groupBy("ref_dt").agg(
        F.expr("sum(targets) AS targets"),
        F.expr(f"{covered_targets_sql} AS covered_targets"),
        F.expr("count(gap) AS strata"),
        F.expr(f"try_divide(sum(targets * gap), {covered_targets_sql}) AS mean_lift"),
    )


@scoped_by_week()
def stratified_lift(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Estimate lift without matching, by comparing targets and controls within segment and spend quartile."""
    study = scope.study(spark, data_dir)
    quartile = get_rank_quartile(study.settings.matching.features, "spend_26wk")
    outcomes = add_outcome(
        study.pool.withColumn("quartile", quartile), study.week_spend
    )
    return compare_within_strata(outcomes, ["cvm", "quartile"])


def compute_raking_weights(
    customers: DataFrame, margin_cols: Sequence[str], iterations: int = 20
) -> DataFrame:
    """Compute a `weight` per control by raking to the targets' marginal counts for `iterations` passes.

    Customers with the same values in all `margin_cols` share a weight, so fitting runs on each week's
    contingency table, which is small for low-cardinality columns. `customers` is scanned twice.
    """
    cell_keys = ["ref_dt", *margin_cols]
    counts = customers.groupBy(*cell_keys).agg(
        F.expr("count_if(is_target) AS targets"),
        F.expr("count_if(NOT is_target) AS controls"),
    )
    weights = counts.groupBy("ref_dt").applyInArrow(
        lambda cells: rake_cells(cells, margin_cols, iterations),
        f"{counts.schema.toDDL()}, weight double",
    )
    controls = customers.filter("NOT is_target")
    return controls.join(broadcast_if_small(weights), cell_keys).select(
        "ref_dt", "crn", "weight"
    )


@scoped_by_week()
def raked_control_weights(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Weight the controls to match the treated cohort's segment and spend quartile distributions."""
    study = scope.study(spark, data_dir)
    features = study.settings.matching.features
    quartiles = {
        f"{name}_quartile": get_rank_quartile(features, name)
        for name in ("spend_8wk", "spend_26wk")
    }
    return compute_raking_weights(
        study.pool.withColumns(quartiles), ["cvm", *quartiles]
    )


def assign_experiment_arms(segments: DataFrame, holdouts: DataFrame) -> DataFrame:
    """Flag each scored (`ref_dt`, `crn`) with `is_held_out` as of that Monday, excluding placeholder IDs."""
    customers = segments.filter(~F.col("crn").isin(*PLACEHOLDER_IDS)).select(
        *CUSTOMER_WEEK_KEY
    )
    join_condition = F.expr(
        "crn = held_crn AND ref_dt BETWEEN control_start_date AND control_end_date"
    )
    with_holdouts = customers.join(
        get_marketing_holdouts(holdouts), join_condition, "left"
    )
    return with_holdouts.groupBy(*CUSTOMER_WEEK_KEY).agg(
        (F.count("held_crn") > 0).alias("is_held_out")
    )


def reconcile_lift(
    outcomes: DataFrame, lift: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compare the weekly `outcome` difference between arms with the marketed arm's ad and campaign lift."""
    marketed_filter = "FILTER (WHERE NOT is_held_out)"
    held_out_filter = "FILTER (WHERE is_held_out)"
    return (
        outcomes.join(
            lift.select(*CUSTOMER_WEEK_KEY, "inc_sale"), CUSTOMER_WEEK_KEY, "left"
        )
        .join(campaigns, CUSTOMER_WEEK_KEY, "left")
        .groupBy("ref_dt")
        .agg(
            F.expr(f"count(*) {marketed_filter} AS marketed"),
            F.expr(f"count(*) {held_out_filter} AS held_out"),
            F.expr(
                f"array(sum(outcome) {marketed_filter}, sum(outcome) {held_out_filter}) AS spent"
            ),
            F.expr(
                f"array(var_samp(outcome) {marketed_filter}, var_samp(outcome) {held_out_filter}) AS variance"
            ),
            F.expr(
                f"double(coalesce(sum(inc_sale) {marketed_filter}, 0)) AS ads_claimed"
            ),
            F.expr(
                f"double(coalesce(sum(btl_inc_sale) {marketed_filter}, 0)) AS campaigns_claimed"
            ),
        )
        .filter("marketed > 0 AND held_out > 0")
        .selectExpr(
            "ref_dt",
            "marketed",
            "held_out",
            "double(spent[0]) / marketed - double(spent[1]) / held_out AS mean_lift",
            "sqrt(variance[0] / marketed + variance[1] / held_out) AS standard_error",
            "mean_lift * marketed AS total_lift",
            "ads_claimed",
            "campaigns_claimed",
        )
    )


@scoped_by_week()
def holdout_reconciliation(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Reconcile attributed lift with total marketing lift from the hold-out experiment, including non-buyers."""
    study = scope.study(spark, data_dir)
    lift = study.lift
    arms = assign_experiment_arms(study.segments, study.sources["control_group"])
    return reconcile_lift(add_outcome(arms, study.week_spend), lift, study.campaigns)
