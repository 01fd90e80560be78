"""Boundary-condition tests for each stage, using hand-computed expected rows."""

from __future__ import annotations

from datetime import timedelta

from basketlift.operators.bands import Band
from basketlift.stages.attribution import MAX_DIRECT_JOIN_GROUPS, classify_responders
from basketlift.stages.catalog import expand_groups, get_listing_paths, parse_groups
from basketlift.stages.clicks import resolve_clicks
from basketlift.stages.cohorts import with_earlier_spend
from basketlift.stages.lift import (
    compute_lift_per_customer,
    paired_spend,
    build_weekly_report,
)
from basketlift.stages.matching import align_segments
from basketlift.stages.spend import (
    aggregate_daily_spend,
    spend_by_week,
    build_spend_panel,
)
from tests.support import (
    MICROSECOND,
    MONDAY,
    assert_rows_equal,
    day,
    make_dataframe,
    make_timestamp,
    make_sale,
)


def daily_spend(sales):
    cards = make_dataframe(
        [(card, card, 0) for card in {row[0] for row in sales}], "card_detail"
    )
    return aggregate_daily_spend(make_dataframe(sales, "article_sales"), cards, [1005])


def test_group_text_is_parsed_by_key_and_matched_literally():
    group_texts = {
        "reordered": 'CATEGORY_LEVEL_2 = "Tea" / CATEGORY_LEVEL_1 = "Dai.y(x"',
        "wildcard": 'CATEGORY_LEVEL_1 = "Dairy" / CATEGORY_LEVEL_2 = "Everything else"',
        "unclosed": 'CATEGORY_LEVEL_3 = "Te',
        "named": 'CATEGORY_LEVEL_1 = "Dairy" / PRODUCT_ID = "unlisted"',
        "other case": 'category_level_1 = "Dairy"',
    }
    groups = make_dataframe(
        [(f"pgrid:{name}", text) for name, text in group_texts.items()],
        "ad_product_group",
    )
    listings = [
        ("1", "Dai.y(x", "Tea", *[None] * 5),
        ("2", "Dairy", "Teacakes", *[None] * 5),
    ]

    result = expand_groups(
        parse_groups(groups),
        get_listing_paths(make_dataframe(listings, "product_advertised")),
    )

    assert_rows_equal(
        result.drop("group_text"),
        [
            ("reordered", "1"),
            ("wildcard", "2"),
            ("unclosed", "1"),
            ("unclosed", "2"),
            ("named", "unlisted"),
        ],
    )


def test_identity_interval_bounds_are_inclusive():
    start = make_timestamp()
    boundary = make_timestamp(hours=1)
    end = make_timestamp(hours=2)
    intervals = [
        ("device", "first", start, boundary),
        ("device", "second", boundary, end),
    ]
    click_times = [
        start - MICROSECOND,
        start,
        boundary,
        boundary,
        end,
        end + MICROSECOND,
    ]

    clicks = make_dataframe(
        [("device", time, "keyword", MONDAY) for time in click_times], "ad_click"
    )
    result = resolve_clicks(
        clicks,
        make_dataframe([*intervals, ("device", "0", start, end)], "identity_map"),
    )

    assert_rows_equal(
        result.select("crn", "time_utc"),
        [("first", start), ("first", boundary), ("second", boundary), ("second", end)],
    )


def test_responder_classification_at_attribution_window_boundaries():
    second = timedelta(seconds=1)
    eight_days = timedelta(days=8)
    click_lags = [
        ("too soon", second - MICROSECOND, "covers"),
        ("just after", second, "covers"),
        ("just in time", eight_days - MICROSECOND, "covers"),
        ("too late", eight_days, "covers"),
        ("other group", second, "other"),
        ("other group", eight_days, "covers"),
        ("keyword", second, "keyword"),
        ("script", second, "covers"),
        *[("script", second, f"group {n}") for n in range(MAX_DIRECT_JOIN_GROUPS)],
    ]
    customers = {crn for crn, _, _ in click_lags}

    result = classify_responders(
        make_dataframe(
            [
                (crn, make_timestamp() - lag, segment, segment != "keyword")
                for crn, lag, segment in click_lags
            ],
            "crn string, time_utc timestamp, segment string, is_product boolean",
        ),
        make_dataframe(
            [(crn, make_timestamp(), "1") for crn in customers],
            "lylty_card_nbr string, start_txn_time timestamp, article_nbr string",
        ),
        make_dataframe(
            [(crn, crn) for crn in customers], "lylty_card_nbr string, crn string"
        ),
        make_dataframe(
            [("covers", "1"), ("other", "2")], "group_id string, article_nbr string"
        ),
        Band.hours(192),
    )

    expected_classes = dict.fromkeys(["just after", "just in time", "script"], "direct")
    expected_classes |= {"other group": "indirect", "keyword": "generic"}
    assert_rows_equal(result, [(MONDAY, *item) for item in expected_classes.items()])


def test_lookback_windows_differ_between_cohorts():
    amounts = {0: "1", 1: "2", 57: "4", 58: "8", 182: "16", 183: "32", 184: "64"}
    sales = [
        make_sale("a", make_timestamp(days=-days_ago), amount)
        for days_ago, amount in amounts.items()
    ]
    daily_df = daily_spend(
        [*sales, make_sale("a", make_timestamp(days=-2), "128", void="Y")]
    )
    members = [(MONDAY, "a", True), (MONDAY, "a", False), (MONDAY, "new", True)]

    members_df = make_dataframe(members, "ref_dt date, crn string, is_target boolean")
    result = with_earlier_spend(members_df, daily_df, wide_rule="is_target")

    expected_features = [(134 / 8, 190 / 26), (6 / 8, 30 / 26), (0, 0)]
    assert_rows_equal(
        result, [member + values for member, values in zip(members, expected_features)]
    )
    this_week = build_spend_panel(daily_df).filter(f"ref_dt = '{MONDAY}'")
    assert_rows_equal(this_week, [(MONDAY, "a", 6 / 8, 30 / 26, 3, 1)])


def test_dormant_controls_are_kept_only_in_weeks_with_dormant_targets():
    target_segments = {
        day(0): ["LOW"],
        day(7): ["LAPSED"],
        day(14): ["LAPSED", "INACTIVE"],
        day(21): [],
    }
    codes = ["LOW", "LAPSED", "INACTIVE", "NA"]
    rows = [
        (week, cvm, True) for week in target_segments for cvm in target_segments[week]
    ]
    rows += [(week, cvm, False) for week in target_segments for cvm in codes]

    aligned = align_segments(
        make_dataframe(rows, "ref_dt date, cvm string, is_target boolean")
    )

    expected = {day(0): codes[:1], day(7): codes[:2], day(14): codes}
    assert_rows_equal(
        aligned.filter("NOT is_target"),
        [(week, cvm, False) for week in expected for cvm in expected[week]],
    )


def test_weekly_report_preserves_nulls_for_unknown_lift_and_missing_campaigns():
    sales = [
        make_sale("a", make_timestamp(), "30", checkout=100),
        make_sale("a", make_timestamp(), "10", checkout=None),
    ]
    sales += [
        make_sale("a0", make_timestamp(), "20"),
        make_sale("b", make_timestamp(), "5"),
        make_sale("refund", make_timestamp(), "-5"),
    ]
    pairs = [
        ("a", "a0", "direct"),
        ("b", "idle", "generic"),
        ("refund", "a0", "direct"),
    ]
    pairs_df = make_dataframe(
        [(MONDAY, *pair) for pair in pairs],
        "ref_dt date, crn string, crn_0 string, responder_class string",
    )
    history = paired_spend(
        pairs_df, spend_by_week(daily_spend(sales)), pairs_df.drop("crn_0")
    )
    lift = compute_lift_per_customer(
        history,
        make_dataframe([], "ref_dt date, crn string, btl_inc_sale decimal(28,2)"),
    )

    report = build_weekly_report(
        lift, make_dataframe([(MONDAY, 0.5)], "ref_dt date, match_rate double")
    ).first()

    assert (report.all_crns, report.all_tot_sale, report.all_inc_sale) == (2, 45, 20)
    assert (report.all_inc_sale_online, report.all_inc_sale_offline) == (15, 0)
    assert report.all_btl_inc_sale is None and report.all_net_inc_sale is None
    assert (
        report.direct_net_inc_sale,
        report.generic_inc_sale,
        report.indirect_crns,
    ) == (20, 0, 0)
