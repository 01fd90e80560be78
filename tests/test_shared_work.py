"""Tests that the stages shared by most reports avoid unnecessary shuffles and recomputation."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.config import load_settings
from basketlift.models.expected_spend import BASELINE_MODEL
from basketlift.models.linear import LinearModel
from basketlift.models.scoring import train_models
from basketlift.operators.bands import Band
from basketlift.operators.running import running_by_value, state_at
from basketlift.plans.study import SearchAdStudy
from basketlift.plans.weekly import create_search_ad_job
from basketlift.reports.match_quality import compute_covariate_balance
from basketlift.reports.robustness import feature_rule_sensitivity
from basketlift.sources.dataset import Dataset
from basketlift.stages.attribution import classify_responders, find_direct_purchases
from basketlift.stages.clicks import resolve_clicks
from basketlift.stages.cohorts import (
    select_control_members,
    held_out_weeks,
    with_earlier_spend,
)
from basketlift.stages.journeys import add_last_click
from basketlift.stages.purchases import compute_clicker_spend, get_purchase_lines
from basketlift.stages.spend import aggregate_daily_spend_bounded, merge_cards
from basketlift.streaming.responders import ResponderClassesJob
from basketlift.streaming.tables import ChangelogTable
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    day,
    make_dataframe,
    make_timestamp,
    make_sale,
    make_small_retailer_tables,
    run_reference_sql,
    write_sources,
)
from tests.test_reduction import iter_plan_operators


@pytest.fixture
def retailer(tmp_path) -> str:
    """Write the small retailer sources, adding a holdout customer's sale from long before any segment score."""
    return write_sources(
        tmp_path / "sources",
        make_small_retailer_tables(make_sale("bob", make_timestamp(days=-70))),
    )


def count_operator_output_rows(df: DataFrame, node_name: str, column: str) -> list[int]:
    """Execute `df` and return the output row count of each `node_name` operator whose schema has `column`."""
    df.collect()
    metric = "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
    return [
        operator.metrics().apply(metric).value()
        for operator in iter_plan_operators(df._jdf.queryExecution().executedPlan())
        if operator.nodeName() == node_name and column in operator.schema().fieldNames()
    ]


@pytest.mark.usefixtures("nothing_broadcast")
def test_clicker_spend_shuffles_once_for_join_and_once_for_aggregation():
    purchases = [
        (card, make_timestamp(), "tea", "online", Decimal(2))
        for card in ("red", "red", "blue", "other")
    ]
    schema = "lylty_card_nbr string, start_txn_time timestamp, article_nbr string, checkout_type string"
    lines = make_dataframe(purchases, f"{schema}, spend decimal(18,2)")
    cardholders = make_dataframe(
        [("red", "ann"), ("blue", "ann"), ("other", "bob")],
        "lylty_card_nbr string, crn string",
    )

    spend = compute_clicker_spend(
        lines, cardholders, make_dataframe([(day(0), "ann")], "ref_dt date, crn string")
    )

    assert len(count_operator_output_rows(spend, "Exchange", "article_nbr")) == 2
    assert_rows_equal(spend, [(day(0), "ann", make_timestamp(), "tea", "online", 6)])


def test_product_spend_is_written_without_repartitioning_by_week(
    spark, awkward_dir, dataset, monkeypatch
):
    monkeypatch.setattr(Dataset, "_arranged", None)
    job = create_search_ad_job(spark, awkward_dir, dataset=dataset.root)

    stored = job.replace_weeks("product_spend", job.study.product_spend)

    assert_results_equal(stored, run_reference_sql(awkward_dir, "product_spend"))


def test_min_segment_code_is_computed_only_for_cohort_members(spark, tmp_path):
    scores = [
        (crn, day(-13), code)
        for crn in ("ann", None, *"abcdef")
        for code in ("LOW", "HVMED", None)
    ]
    tables = {**make_small_retailer_tables(), "customer_value": scores * 2}
    study = SearchAdStudy.open(spark, write_sources(tmp_path, tables))
    study.treated = make_dataframe(
        [(day(-14), "ann"), (day(-14), "unscored")], "ref_dt date, crn string"
    )

    assert count_operator_output_rows(study.targets, "SortAggregate", "cvm") == [1]
    assert_rows_equal(study.targets, [(day(-14), "ann", "HVMED", 0, 0)])


@pytest.mark.parametrize("is_named", [False, True])
def test_click_products_are_written_with_zstd_compression(
    spark, retailer, dataset, is_named
):
    if is_named:
        dataset.named("details", buckets=2).replace("first", spark.range(1))
    job = create_search_ad_job(spark, retailer, dataset=dataset.root)

    stored = job.replace_weeks("click_products", job.study.weekly_click_products)

    assert_results_equal(
        stored.drop("ref_dt"), run_reference_sql(retailer, "click_products")
    )
    files = Path(dataset.path(job.table("click_products"))).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_last_click_uses_as_of_lookup_only_for_high_volume_clickers(monkeypatch):
    monkeypatch.setattr(
        "basketlift.stages.journeys.state_at", state_at_spy := Mock(wraps=state_at)
    )
    clicks = [
        (crn, make_timestamp(), segment)
        for crn in ("ann", "script")
        for segment in "ba"
    ]
    clicks += [
        ("ann", make_timestamp(days=2), "c"),
        *[("script", make_timestamp(days=7, minutes=n), "d") for n in range(99)],
    ]
    txn_times = [
        make_timestamp(seconds=0.9),
        make_timestamp(seconds=1),
        make_timestamp(days=8, microseconds=-1),
        make_timestamp(days=8),
    ]
    baskets = [
        (crn, txn_time, 1)
        for crn in ("ann", "script", "bob")
        for txn_time in (*txn_times, make_timestamp(days=20))
    ]

    result = add_last_click(
        make_dataframe(baskets, "crn string, start_txn_time timestamp, spend int"),
        make_dataframe(clicks, "crn string, time_utc timestamp, segment string"),
        Band.hours(192),
    )

    expected = []
    for crn, txn_time, spend in baskets:
        lags = [
            (txn_time - click_time, segment)
            for click_crn, click_time, segment in clicks
            if click_crn == crn
        ]
        if in_window := sorted(
            lag for lag in lags if timedelta(seconds=1) <= lag[0] < timedelta(days=8)
        ):
            expected.append(
                (
                    crn,
                    txn_time,
                    txn_time - in_window[0][0],
                    in_window[0][1],
                    len(in_window),
                    spend,
                )
            )
    assert_rows_equal(result, expected)
    assert_rows_equal(
        state_at_spy.call_args.args[1].select("crn").distinct(), [("script",)]
    )


def test_banners_reuse_clicks_only_with_same_matching_rules(spark, retailer):
    base_study = SearchAdStudy.open(spark, retailer)
    variety_settings = load_settings(banner="variety")
    compatible_study = SearchAdStudy.open(spark, retailer, settings=variety_settings)
    incompatible_study = SearchAdStudy.open(
        spark, retailer, settings=replace(variety_settings, group_matching="pattern")
    )

    for study in (compatible_study, incompatible_study):
        study.take_clicks_from(base_study)

    assert (
        compatible_study.clicks is base_study.clicks
        and compatible_study.group_products is base_study.group_products
    )
    assert_rows_equal(
        compatible_study.clicks.select("crn", "is_product"), [("ann", False)]
    )
    assert not incompatible_study.holds("clicks") and not incompatible_study.holds(
        "group_products"
    )


def test_streaming_job_classifies_only_clicker_purchase_lines(
    spark, retailer, monkeypatch
):
    classify_spy = Mock(wraps=classify_responders)
    monkeypatch.setattr(
        "basketlift.streaming.responders.classify_responders", classify_spy
    )

    result = ResponderClassesJob.replay(spark, retailer, deliveries=1)

    assert_rows_equal(result, [(day(-14), "ann", "generic", make_timestamp(days=-12))])
    assert_rows_equal(
        classify_spy.call_args.args[1].select("lylty_card_nbr"), [("ann",)]
    )


def test_changelog_read_merges_overlapping_time_ranges(dataset):
    changelog = ChangelogTable(dataset, "visits", "seen timestamp", "seen")
    changelog.add(
        make_dataframe(
            [(make_timestamp(days=n),) for n in range(30)], changelog.schema
        ),
        0,
    )
    time_ranges = [
        (make_timestamp(days=n), make_timestamp(days=n + length))
        for n, length in ((1, 9), (2, 1), (9, 3), (20, 0))
    ]

    result = changelog.around(
        make_dataframe(time_ranges, "first timestamp, last timestamp"), through=0
    )

    assert_rows_equal(result, [(make_timestamp(days=n),) for n in (*range(1, 13), 20)])
    assert result._jdf.queryExecution().analyzed().toString().count(">=") == 2


def test_training_aggregates_spend_only_for_training_rows(spark, retailer, dataset):
    study = SearchAdStudy.open(spark, retailer)

    train_models(study, day(-7), dataset)

    assert LinearModel.load(dataset, BASELINE_MODEL).intercept == 20
    assert not study.holds("week_spend")


def test_small_amounts_are_summed_as_integers_and_large_amounts_stay_exact():
    amounts = [
        "0.01",
        "999999.99",
        "999999.99",
        "1000000",
        "-1000000.01",
        f"{10**25}.07",
        f"{-10**25}",
    ]
    rows = [("ann", day(-1), True, amount) for amount in (*map(Decimal, amounts), None)]
    daily_spend = make_dataframe(
        rows, "crn string, day date, sold boolean, net decimal(28,2)"
    )

    features = with_earlier_spend(
        make_dataframe([(day(0), "ann")], "ref_dt date, crn string"), daily_spend
    )

    assert_rows_equal(features, [(day(0), "ann", 2000000.05 / 8, 2000000.05 / 26)])
    assert (
        "sum(UnscaledValue("
        in features._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_catalog_join_shuffles_few_click_purchase_pairs():
    clicks = [("ann", make_timestamp(), f"group {n}", True) for n in range(20)]
    purchases = [("ann", str(n), make_timestamp(hours=1)) for n in range(200)]
    lines = make_dataframe(
        purchases, "crn string, article_nbr string, start_txn_time timestamp"
    )

    direct_purchases = find_direct_purchases(
        lines.withColumn("at", F.unix_micros("start_txn_time")),
        make_dataframe(
            clicks, "crn string, time_utc timestamp, segment string, is_product boolean"
        ),
        make_dataframe(
            [(f"group {n}", str(n)) for n in range(30)],
            "group_id string, article_nbr string",
        ),
        Band.hours(2),
    ).select("group_id", "article_nbr")

    assert (
        max(count_operator_output_rows(direct_purchases, "Exchange", "group_id"))
        < 20 * 200 / 10
    )
    assert_rows_equal(direct_purchases, [(f"group {n}", str(n)) for n in range(20)])


def test_feature_rule_sensitivity_reuses_candidates_and_skips_week_spend(
    spark, retailer, monkeypatch
):
    monkeypatch.setattr(
        "basketlift.plans.study.held_out_weeks",
        holdout_spy := Mock(wraps=held_out_weeks),
    )
    monkeypatch.setattr(
        "basketlift.plans.study.Study.week_spend",
        property(Mock(side_effect=AssertionError)),
    )

    assert_rows_equal(
        feature_rule_sensitivity(spark, retailer), [(day(-14), 1, 0, 10, 10)]
    )
    holdout_spy.assert_called_once()


def test_daily_spend_is_merged_only_for_customers_with_many_cards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "basketlift.stages.spend.merge_cards", merge_spy := Mock(wraps=merge_cards)
    )
    cards = [
        ("0 of ann", "ann", 1),
        ("shared", "ann", 1),
        ("shared", "club", 1),
        ("shared", None, 1),
    ]
    cards += [(f"{n} of club", "club", 1) for n in range(40)]
    sales = [
        make_sale(card, make_timestamp()) for card in {card for card, _, _ in cards}
    ]
    tables = {"article_sales": sales, "card_detail": cards * 2}

    daily_spend = SearchAdStudy.open(
        spark, write_sources(tmp_path, tables)
    ).spend_history

    assert_rows_equal(
        daily_spend.select("crn", "lines", "net"),
        [("ann", 1, 10), ("ann", 1, 10), ("club", 41, 410)],
    )
    assert_rows_equal(merge_spy.call_args.args[0].select("crn").distinct(), [("club",)])


def test_responders_are_classified_without_materializing_group_text(spark, tmp_path):
    group_text = 'CATEGORY_LEVEL_1 = "Tea" / PRODUCT_TYPE_LEVEL_1 = "drinks"'
    listings = [
        ("1", "Tea", level, None, None, "drinks", None, None)
        for level in ("Green", "Loose")
    ]
    tables = {
        **make_small_retailer_tables(),
        "ad_product_group": [("pgrid:tea", group_text)],
        "product_advertised": listings,
    }
    study = SearchAdStudy.open(spark, write_sources(tmp_path, tables))

    assert_rows_equal(study.treated, [(day(-14), "ann", "direct")])
    assert not any(
        "group_text" in pq.read_schema(file).names
        for file in study.group_articles.inputFiles()
    )
    assert_rows_equal(study.group_products, [("tea", group_text, "1")])


@pytest.mark.usefixtures("nothing_broadcast")
def test_customer_with_many_cards_does_not_duplicate_daily_aggregation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("basketlift.operators.salting.BROADCAST_BYTES", 2**20)
    cards = [("ann", "ann", 1), *[(f"{n} of club", "club", 1) for n in range(40)]]
    tables = {
        "article_sales": [make_sale(card, make_timestamp()) for card, _, _ in cards],
        "card_detail": cards,
    }
    sources = SearchAdStudy.open(spark, write_sources(tmp_path, tables)).sources

    daily_spend = aggregate_daily_spend_bounded(
        sources["article_sales"], sources["card_detail"], [1005]
    )

    # One partial aggregate before the shuffle and one final aggregate after it.
    assert (
        count_operator_output_rows(
            daily_spend, "HashAggregate", "lylty_card_nbr"
        ).count(len(cards))
        == 2
    )
    assert_rows_equal(daily_spend.select("crn", "net"), [("ann", 10), ("club", 400)])


def test_daily_spend_is_stored_as_integers_without_precision_loss(spark, tmp_path):
    max_amount = "9999999999999999.99"
    amounts_by_card = {
        "small": ["0.01", "-0.03", None],
        "carry": ["999999.99", "0.01"],
        "mixed": ["1000000", "-2000000.01", "999999.99"],
        "huge": [max_amount] * 20,
        "refunded": [f"-{max_amount}", "-0.01"],
        "unpriced": [None],
    }
    sales = [
        make_sale(card, make_timestamp(days=2), amount)
        for card, amounts in amounts_by_card.items()
        for amount in amounts
    ]
    tables = {
        "article_sales": sales,
        "card_detail": [(card, card, 1) for card in amounts_by_card],
    }

    daily_spend = SearchAdStudy.open(
        spark, write_sources(tmp_path, tables)
    ).spend_history

    totals = {
        card: sum(map(Decimal, filter(None, amounts))) or None
        for card, amounts in amounts_by_card.items()
    }
    assert_rows_equal(
        daily_spend.select("ref_dt", "crn", "net"),
        [(day(0), *total) for total in totals.items()],
    )
    assert dict(daily_spend.dtypes)["net"] == "decimal(28,2)"
    assert (
        "decimal(8,2)"
        in dict(spark.read.parquet(*daily_spend.inputFiles()).dtypes).values()
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_lookups_with_few_rows_per_key_avoid_sort_merge_join():
    tables = {
        name: make_dataframe(rows, name)
        for name, rows in make_small_retailer_tables().items()
    }
    customer_weeks = make_dataframe(
        [(day(0), crn) for crn in ("ann", "bob", None)], "ref_dt date, crn string"
    )
    ann_weeks = customer_weeks.filter("crn = 'ann'")

    clicks = resolve_clicks(tables["ad_click"], tables["identity_map"])
    lines = get_purchase_lines(
        tables["article_sales"], tables["article_master"], [1005]
    )
    controls = select_control_members(customer_weeks, ann_weeks, ann_weeks)

    assert_rows_equal(clicks.select("crn"), [("ann",)])
    assert_rows_equal(
        lines.select("lylty_card_nbr", "spend"), [("ann", 30), ("bob", 20), ("bob", 5)]
    )
    assert_rows_equal(controls.select("crn"), [("bob",), (None,)])
    for df in (clicks, lines, controls):
        assert "SortMergeJoin" not in df._jdf.queryExecution().sparkPlan().toString()


def test_covariate_balance_includes_unmatched_controls_without_ranking_them(
    monkeypatch,
):
    ranking_spy = Mock(wraps=running_by_value)
    monkeypatch.setattr(
        "basketlift.reports.match_quality.running_by_value", ranking_spy
    )
    spend = {"ann": 1.0, "amy": 5.0, "used": 2.0, "unused": 6.0}
    members = [
        (day(0), crn, crn in ("ann", "amy"), value, value)
        for crn, value in spend.items()
    ]
    schema = "ref_dt date, crn string, is_target boolean, spend_8wk double, spend_26wk double"
    pairs = make_dataframe(
        [(day(0), crn, "used") for crn in ("ann", "amy")],
        "ref_dt date, crn string, crn_0 string",
    )

    result = compute_covariate_balance(make_dataframe(members, schema), pairs)

    expected_stats = 3, 4, 2, -1 / 8**0.5, 1 / 8**0.5, 0.5
    assert_rows_equal(
        result,
        [(day(0), feature, *expected_stats) for feature in ("spend_8wk", "spend_26wk")],
    )
    assert_rows_equal(
        ranking_spy.call_args.args[0].select("value").distinct(), [(1,), (2,), (5,)]
    )
