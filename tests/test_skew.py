"""Tests that join partitions stay balanced with broadcast disabled and a third of the rows on one key."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators.ranks import compute_percentile_ranks
from basketlift.operators.salting import lookup_join
from basketlift.plans.study import SearchAdStudy
from basketlift.quality.catalog import expand_groups_by_level
from basketlift.quality.sales import add_exclusion_reason
from basketlift.stages.catalog import parse_groups
from basketlift.stages.clicks import flag_product_clicks
from basketlift.stages.purchases import get_purchase_lines
from basketlift.weeks import Weeks
from tests.support import (
    MONDAY,
    assert_rows_equal,
    assert_results_equal,
    make_dataframe,
    make_timestamp,
    collect_rows,
    make_sale,
    run_reference_sql,
)

pytestmark = pytest.mark.usefixtures("nothing_broadcast")

SKEWED_KEYS = ["hot" if n % 3 == 0 else str(n % 300) for n in range(3000)]
SALES = [
    make_sale(key, make_timestamp(seconds=n), product=key)
    for n, key in enumerate(SKEWED_KEYS)
]


@pytest.fixture
def fixed_plans(spark):
    """Disable adaptive query execution, which would coalesce partitions this small."""
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.set("spark.sql.adaptive.enabled", True)


def listed_lines() -> DataFrame:
    articles = make_dataframe(
        [(key, 1005, key, "") for key in set(SKEWED_KEYS)], "article_master"
    )
    return get_purchase_lines(make_dataframe(SALES, "article_sales"), articles, [1005])


def judged_lines() -> DataFrame:
    sales = make_dataframe(
        SALES[:2000] + [(None, *line[1:]) for line in SALES[2000:]], "article_sales"
    )
    return add_exclusion_reason(
        sales,
        make_dataframe([(key, key, 1) for key in set(SKEWED_KEYS)], "card_detail"),
        [1005],
    )


def flagged_clicks() -> DataFrame:
    clicks = make_dataframe(list(enumerate(SKEWED_KEYS)), "at long, segment string")
    return flag_product_clicks(clicks, make_dataframe([("hot",)], "group_id string"))


def ranked_customers() -> DataFrame:
    rows = [(1, n, n % 3 and n, n % 2) for n in range(3000)]
    customers = make_dataframe(rows, "week int, crn int, spend int, tier int")
    return compute_percentile_ranks(customers, ["week"], ["spend", "tier"])


def covered_products() -> DataFrame:
    groups = make_dataframe(
        [(f"pgrid:{n}", 'CATEGORY_LEVEL_1 = "Tea"') for n in range(50)],
        "ad_product_group",
    )
    feed = make_dataframe(
        [(str(n), "Tea", *[None] * 6) for n in range(60)], "product_advertised"
    )
    return expand_groups_by_level(parse_groups(groups), feed)


@pytest.mark.usefixtures("fixed_plans")
@pytest.mark.parametrize(
    "joined",
    [listed_lines, judged_lines, flagged_clicks, ranked_customers, covered_products],
)
def test_hot_key_is_distributed_across_partitions(joined):
    partition_sizes = (
        joined()
        .select(F.spark_partition_id().alias("task"), "*")
        .toPandas()
        .task.value_counts()
    )

    assert partition_sizes.sum() == 3000 and partition_sizes.max() < 3000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(how):
    df = make_dataframe(
        list(enumerate([*SKEWED_KEYS[:200], None, None])), "_piece long, key string"
    )
    lookup_df = make_dataframe(
        [("hot", 1), ("hot", 2), ("1", 3), ("spare", 4), (None, 5)],
        "key string, value int",
    )

    result = lookup_join(df, lookup_df, ["key"], how, spread_by=["_piece"])

    assert_rows_equal(result, collect_rows(df.join(lookup_df, "key", how)))


def test_weekly_matching_is_unchanged_when_all_hot_keys_are_salted(spark, awkward_dir):
    study = SearchAdStudy.open(spark, awkward_dir, Weeks.of([MONDAY]))

    for name, result in (
        ("attribute_responders", study.treated),
        ("match_controls", study.pairs),
    ):
        assert_results_equal(
            result,
            run_reference_sql(awkward_dir, name).filter(pc.field("ref_dt") == MONDAY),
        )
