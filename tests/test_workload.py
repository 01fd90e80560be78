"""Tests that jobs avoid unnecessary scans, shuffles and materialisation of large tables."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from basketlift.operators.bands import Band
from basketlift.operators.salting import fan_out_join
from basketlift.plans.study import SearchAdStudy
from basketlift.plans.weekly import create_search_ad_job
from basketlift.reports import categories
from basketlift.sources.dataset import Dataset
from basketlift.stages import attribution
from basketlift.stages.attribution import MAX_DIRECT_JOIN_GROUPS, classify_responders
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    day,
    make_dataframe,
    make_timestamp,
    make_small_retailer_tables,
    run_reference_sql,
    write_sources,
)

CLICKS_SCHEMA = "crn string, time_utc timestamp, segment string, is_product boolean"
SALE_LINES_SCHEMA = (
    "lylty_card_nbr string, start_txn_time timestamp, article_nbr string"
)
CARDHOLDERS_SCHEMA = "lylty_card_nbr string, crn string"
GROUP_ARTICLES_SCHEMA = "group_id string, article_nbr string"


@pytest.fixture
def retailer(tmp_path) -> str:
    return write_sources(tmp_path / "sources", make_small_retailer_tables())


def test_click_products_are_written_without_repartitioning_by_week(
    spark, retailer, dataset, monkeypatch
):
    monkeypatch.setattr(Dataset, "_arranged", None)
    job = create_search_ad_job(spark, retailer, dataset=dataset.root)

    for _ in range(2):
        stored_df = job.replace_weeks("click_products", job.study.weekly_click_products)

    assert_results_equal(
        stored_df.drop("ref_dt"), run_reference_sql(retailer, "click_products")
    )


def test_history_aggregates_spend_only_for_matched_pairs(spark, retailer):
    study = SearchAdStudy.open(spark, retailer)
    pairs = [(day(-14), "ann", "bob"), (day(-14), "no sales", "bob")]
    study.pairs = make_dataframe(pairs, "ref_dt date, crn string, crn_0 string")
    study.treated = study.pairs.drop("crn_0")

    spend_df = study.history.select("crn", "crn_total_spend", "crn0_total_spend")

    assert_rows_equal(spend_df, [("ann", 30, 20), ("no sales", None, 20)])
    assert not study.holds("week_spend")
    assert_rows_equal(
        study.spend_of(study.treated).select("ref_dt", "crn"), [(day(-14), "ann")]
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_responder_classification_scans_sales_lines_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = make_dataframe(
        [("card", make_timestamp(hours=1), str(n)) for n in range(50)],
        SALE_LINES_SCHEMA,
    ).mapInArrow(count_rows, SALE_LINES_SCHEMA)
    clicks_df = make_dataframe([("ann", make_timestamp(), "tea", True)], CLICKS_SCHEMA)
    cardholders_df = make_dataframe([("card", "ann")], CARDHOLDERS_SCHEMA)

    responders_df = classify_responders(
        clicks_df,
        lines_df,
        cardholders_df,
        make_dataframe([("tea", "1")], GROUP_ARTICLES_SCHEMA),
        Band.hours(2),
    )

    assert_rows_equal(responders_df, [(day(0), "ann", "direct")])
    assert rows_read.value == 50


def test_high_volume_clicker_is_joined_only_to_clicked_groups(monkeypatch):
    monkeypatch.setattr(
        attribution, "fan_out_join", join_spy := Mock(wraps=fan_out_join)
    )
    clicks_df = make_dataframe(
        [
            ("script", make_timestamp(), str(n), True)
            for n in range(MAX_DIRECT_JOIN_GROUPS + 1)
        ],
        CLICKS_SCHEMA,
    )
    lines_df = make_dataframe(
        [("card", make_timestamp(hours=1), "tea")], SALE_LINES_SCHEMA
    )
    cardholders_df = make_dataframe([("card", "script")], CARDHOLDERS_SCHEMA)
    groups_df = make_dataframe(
        [("0", "tea"), ("never clicked", "tea")], GROUP_ARTICLES_SCHEMA
    )

    responders_df = classify_responders(
        clicks_df, lines_df, cardholders_df, groups_df, Band.hours(2)
    )

    assert_rows_equal(responders_df, [(day(0), "script", "direct")])
    assert_rows_equal(join_spy.call_args.args[1], [("0", "tea")])


def test_category_aggregation_skips_weeks_without_pairs(spark, retailer, monkeypatch):
    monkeypatch.setattr(
        categories,
        "category_spend",
        category_spend_spy := Mock(wraps=categories.category_spend),
    )

    lift_df = categories.category_lift(spark, retailer)

    assert_rows_equal(lift_df, [(day(-14), "Tea", 30, 20, 10, 0)])
    assert_rows_equal(
        category_spend_spy.call_args.args[0].select("ref_dt").distinct(), [(day(-14),)]
    )
