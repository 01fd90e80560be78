"""Group customers linked by shared devices or cards into households, where ad exposure can spill over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.operators.components import connected_components
from basketlift.plans.scope import FULL_SCOPE, Scope, whole_period
from basketlift.sources.schemas import PLACEHOLDER_IDS, UNKNOWN_ID
from basketlift.sources.scratch import materialize


def find_households(identities: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each customer's `household` ID (its smallest `crn`) and its number of `members`."""
    device_key = F.when(
        F.col("user_id") != UNKNOWN_ID, F.concat(F.lit("device "), "user_id")
    )
    is_valid_card = ~F.col("lylty_card_nbr").isin(*PLACEHOLDER_IDS)
    card_key = F.when(is_valid_card, F.concat(F.lit("card "), "lylty_card_nbr"))
    customer_items = (
        identities.select("crn", device_key.alias("item"))
        .union(cards.select("crn", card_key))
        .filter(~F.col("crn").isin(*PLACEHOLDER_IDS))
    )

    # Link each item's customers to its smallest crn, which connects them without generating all pairs.
    shared_items = materialize(
        customer_items.filter("item IS NOT NULL")
        .groupBy("item")
        .agg(F.min("crn").alias("a"), F.max("crn").alias("last"))
        .filter("a != last")
    )
    edges = (
        customer_items.join(shared_items, "item")
        .filter("crn != a")
        .selectExpr("a", "crn AS b")
        .distinct()
    )
    components = connected_components(edges)
    households = materialize(
        components.groupBy("root").agg(
            F.min("node").alias("household"), F.count("*").alias("members")
        )
    )
    household_members = components.join(households, "root").withColumnRenamed(
        "node", "crn"
    )
    return (
        customer_items.select("crn")
        .distinct()
        .join(household_members, "crn", "left")
        .selectExpr(
            "crn",
            "coalesce(household, crn) AS household",
            "coalesce(members, 1) AS members",
        )
    )


@whole_period
def customer_households(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Assign every customer to a household based on shared devices and cards."""
    sources = scope.sources(spark, data_dir)
    return find_households(sources["identity_map"], sources["card_detail"])
