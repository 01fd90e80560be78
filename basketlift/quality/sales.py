"""Data quality checks for sales lines and the card and article master tables they reference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.functions.timeline import week_of
from basketlift.operators.salting import lookup_join
from basketlift.plans.scope import FULL_SCOPE, Scope, whole_period
from basketlift.sources.dataset import Dataset
from basketlift.sources.schemas import PLACEHOLDER_IDS, SOLD

STATUS_OK = "ok"


def add_exclusion_reason(
    sales: DataFrame, cards: DataFrame, divisions: Sequence[int]
) -> DataFrame:
    """Add a `verdict` column with the first reason each line is excluded from lift, or 'ok'."""
    card_status = cards.groupBy("lylty_card_nbr").agg(
        (F.count_if(~F.col("crn").isin(*PLACEHOLDER_IDS)) > 0).alias("registered")
    )
    validation_rules = {
        "no_date": F.col("start_txn_date").isNotNull(),
        "other_division": F.col("division_nbr").isin(*divisions),
        "void": F.col("void_flag") == SOLD,
        "no_card": ~F.col("lylty_card_nbr").isin(*PLACEHOLDER_IDS),
        "unknown_card": F.col("registered").isNotNull(),
        "no_customer": F.col("registered"),
        "no_amount": F.col("tot_net_excld_gst").isNotNull(),
    }
    failure_reasons = [
        F.when(~is_valid.eqNullSafe(True), reason)
        for reason, is_valid in validation_rules.items()
    ]
    status = F.coalesce(*failure_reasons, F.lit(STATUS_OK)).alias("verdict")
    enriched_sales = lookup_join(
        sales, card_status, ["lylty_card_nbr"], "left", spread_by=sales.columns
    )
    return enriched_sales.select(*sales.columns, status)


@whole_period
def validate_sales_lines(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Write valid and quarantined sales lines, and return weekly line counts and net sales by `verdict`."""
    sources = scope.sources(spark, data_dir)
    sources.check(["article_sales", "card_detail"])
    flagged_lines = add_exclusion_reason(
        sources["article_sales"], sources["card_detail"], scope.settings.divisions
    )
    output = Dataset.at(spark, dataset)
    stored_lines = output.replace_screened(
        "sales_lines", flagged_lines, F.col("verdict") == STATUS_OK
    )
    return stored_lines.groupBy(
        week_of("start_txn_date").alias("ref_dt"), "verdict"
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr("double(coalesce(sum(tot_net_excld_gst), 0)) AS net_sales"),
    )


def audit_keys(
    master: DataFrame, sales: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Find missing, duplicate or conflicting master table keys, with their master and sales row counts."""
    master_versions = (
        master.groupBy(*master.columns)
        .count()
        .selectExpr(*key_cols, "count", "true AS in_master")
    )
    sales_keys = sales.selectExpr(*key_cols, "1L", "false")
    problem = (
        F.when(F.col("master_rows") == 0, "missing")
        .when(F.col("versions") > 1, "conflicting")
        .otherwise("repeated")
    )
    return (
        master_versions.union(sales_keys)
        .dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.expr("count_if(in_master) AS versions"),
            F.expr("sum(if(in_master, count, 0)) AS master_rows"),
            F.expr("count_if(NOT in_master) AS sales_lines"),
        )
        .filter("master_rows != 1")
        .select(*key_cols, problem.alias("problem"), "master_rows", "sales_lines")
    )


@whole_period
def source_key_audit(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report duplicate, conflicting or missing card and product keys, with affected sales line counts."""
    sources = scope.sources(spark, data_dir)
    sales = sources["article_sales"]
    audit_cols = ["problem", "master_rows", "sales_lines"]
    card_issues = audit_keys(
        sources["card_detail"], sales, ["lylty_card_nbr"]
    ).selectExpr(
        "'card' AS source",
        "lylty_card_nbr AS key_value",
        "0 AS division_nbr",
        *audit_cols,
    )
    article_issues = audit_keys(
        sources["article_master"], sales, ["prod_nbr", "division_nbr"]
    )
    return card_issues.union(
        article_issues.selectExpr("'article'", "prod_nbr", "division_nbr", *audit_cols)
    )
