"""Lift by merchandise category, including the portion in advertised categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.conditions import WILDCARD
from basketlift.functions.money import cast_decimals_to_double, exact
from basketlift.operators.reduction import filter_by_keys
from basketlift.operators.salting import fan_out_join, lookup_join
from basketlift.plans.scope import FULL_SCOPE, Scope, scoped_by_week
from basketlift.sources.scratch import materialize_table
from basketlift.stages.cohorts import CUSTOMER_WEEK_KEY, filter_to_matching_weeks
from basketlift.stages.purchases import get_click_weeks
from basketlift.stages.spend import get_eligible_lines, get_valid_cardholders


def get_article_categories(advertised_products: DataFrame) -> DataFrame:
    """Map each advertised `article_nbr` to its top-level `category`, taking the minimum if it has several."""
    categorized = advertised_products.filter(
        ~F.col("product_category_level1").isin("", WILDCARD)
    )
    category = F.min("product_category_level1").alias("category")
    return categorized.groupBy(F.col("product_id").alias("article_nbr")).agg(category)


def category_spend(
    lines: DataFrame, holders: DataFrame, categories: DataFrame
) -> DataFrame:
    """Sum each cardholder's `net` spend by week and `category`, which is null for uncategorized articles."""
    cardholder_lines = filter_by_keys(lines, holders.select("lylty_card_nbr"))
    return (
        lookup_join(
            cardholder_lines,
            categories,
            ["article_nbr"],
            "left",
            spread_by=lines.columns,
        )
        .groupBy("lylty_card_nbr", "ref_dt", "category")
        .agg(F.sum("net").alias("net"))
        .join(holders, "lylty_card_nbr")
        .groupBy(*CUSTOMER_WEEK_KEY, "category")
        .agg(exact(F.expr("coalesce(sum(net), 0)")).alias("net"))
    )


def get_clicked_categories(
    clicked: DataFrame, group_articles: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return distinct (`ref_dt`, `crn`, `category`) rows for the articles in each clicked `segment`."""
    articles = group_articles.hint("merge")
    categorized_articles = lookup_join(
        articles, categories, ["article_nbr"], "inner", spread_by=["group_id"]
    )
    segment_categories = materialize_table(
        categorized_articles.selectExpr("group_id AS segment", "category").distinct()
    )
    return (
        fan_out_join(clicked, segment_categories, ["segment"], "inner")
        .drop("segment")
        .distinct()
    )


def compute_lift_by_category(
    pairs: DataFrame, spend: DataFrame, clicked: DataFrame
) -> DataFrame:
    """Compute target spend, control spend and lift per week and category.

    `clicked_inc_sale` is the lift from pairs whose target clicked an ad for that category.
    """
    pair_members = pairs.selectExpr(
        "ref_dt", "crn", "stack(2, crn, 1, crn_0, -1) AS (buyer, sign)"
    )
    totals = (
        fan_out_join(
            pair_members,
            spend.withColumnRenamed("crn", "buyer"),
            ["ref_dt", "buyer"],
            "inner",
        )
        .join(
            clicked.withColumn("is_clicked", F.lit(True)),
            [*CUSTOMER_WEEK_KEY, "category"],
            "left",
        )
        .groupBy("ref_dt", "category")
        .agg(
            F.expr("sum(if(sign > 0, net, 0)) AS target_spend"),
            F.expr("sum(if(sign < 0, net, 0)) AS control_spend"),
            F.expr("sum(sign * net) AS inc_sale"),
            F.expr("sum(if(is_clicked, sign * net, 0)) AS clicked_inc_sale"),
        )
    )
    return cast_decimals_to_double(totals)


@scoped_by_week()
def category_lift(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report weekly lift by merchandise category, and the portion in categories whose ads the customer clicked.

    A control is counted once per pair, so category lift sums to the total lift for each week.
    """
    study = scope.study(spark, data_dir)
    pairs = materialize_table(
        study.lift.filter("inc_sale IS NOT NULL").select(*CUSTOMER_WEEK_KEY, "crn_0")
    )
    paired_customers = pairs.select(
        F.explode(F.array("crn", "crn_0")).alias("crn")
    ).distinct()
    holders = get_valid_cardholders(study.sources["card_detail"]).join(
        paired_customers, "crn", "left_semi"
    )
    sales = study.sources["article_sales"].filter(
        study.weeks.spans_date("start_txn_date")
    )
    lines = filter_to_matching_weeks(
        get_eligible_lines(sales, study.settings.divisions), pairs
    )
    categories = get_article_categories(study.sources["product_advertised"])
    spend = materialize_table(category_spend(lines, holders, categories))
    clicked = get_click_weeks(study.resolved_clicks, study.lead_days, "segment")
    return compute_lift_by_category(
        pairs, spend, get_clicked_categories(clicked, study.group_articles, categories)
    )
