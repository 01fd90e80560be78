"""Tests for reports and audits on a synthetic retail dataset small enough to verify by hand.

In the first week, A is a direct responder, B is indirect, and C and U are generic (keyword) responders;
U has no segment. X, Y and Z are in the holdout group, but Z is contaminated by a campaign. A and B are
matched to control X, and C to control Y, giving lifts of 30, 20 and 30. In the second week, A spends 6
more than X. The click data ends ten days before the last sale.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from basketlift.models.expected_spend import regression_adjusted_lift
from basketlift.plans.pairings import segment_blocked_match
from basketlift.plans.study import SearchAdStudy
from basketlift.quality import catalog, feeds, holdouts, households, identities, sales
from basketlift.reports import (
    breakdowns,
    cross_checks,
    diagnostics,
    funnels,
    journeys,
    match_quality,
    products,
    robustness,
    uncertainty,
)
from basketlift.streaming.sales import stream_running_lift
from tests.support import day, make_timestamp, collect_rows, make_sale, write_sources

W0, W1, W2 = day(0), day(7), day(14)
FIRST_WEEK_FILTER = f"ref_dt = '{W0}'"
TEA_FILTER = 'CATEGORY_LEVEL_1 = "Tea"'


def timestamp_at_hour(hours: float):
    return make_timestamp(hours=hours)


def make_sale_at_hour(
    card: str, hours: float, amount: str | None, product: str = "2-EA", **overrides
) -> tuple:
    return make_sale(card, timestamp_at_hour(hours), amount, product, **overrides)


def clicks(device: str, hours: int, segment: str = "kw") -> tuple:
    return device, timestamp_at_hour(hours), segment, day(hours // 24 + 1)


TABLES = {
    "article_sales": [
        *[
            make_sale_at_hour(card, -240, amount)
            for card, amount in zip("ABXCY", ["80"] * 3 + ["800"] * 2)
        ],
        *[
            make_sale_at_hour("A", 2.5, "30", "1-EA", checkout=100),
            make_sale_at_hour("A", 2.5, "20", checkout=100),
        ],
        *[
            make_sale_at_hour("B", 48, "40"),
            make_sale_at_hour("C", 0.5, "100"),
            make_sale_at_hour("U", 24.5, "5", "1-EA"),
        ],
        *[
            make_sale_at_hour("X", 24, "20"),
            make_sale_at_hour("Y", 24, "70"),
            make_sale_at_hour("Z", 24, "9"),
        ],
        *[
            make_sale_at_hour("A", 168.5, "10"),
            make_sale_at_hour("X", 192, "4"),
            make_sale_at_hour("Y", 384, "7"),
        ],
        *[
            make_sale_at_hour("U", -2400, "1", void="Y"),
            make_sale_at_hour("U", -2400, "2", division=1021),
            make_sale_at_hour("U", -2400, None),
        ],
        *[make_sale_at_hour("0", -2400, "3"), make_sale_at_hour("ghost", -2400, "4")],
    ],
    "ad_click": [
        *[
            clicks("A", 0, "tea"),
            clicks("A", 1),
            clicks("B", 0, "tea"),
            clicks("C", 0),
            clicks("U", 24),
        ],
        *[
            clicks("Y", 144),
            clicks("shared", -1008),
            clicks("0", 0),
            clicks("stranger", 0),
        ],
        ("A", timestamp_at_hour(1), "kw", day(9)),
    ],
    "identity_map": [
        *[
            (crn, crn, make_timestamp(days=-99), make_timestamp(days=99))
            for crn in "ABCUY"
        ],
        ("shared", "X", make_timestamp(days=-50), make_timestamp(days=-40)),
        ("shared", "B", make_timestamp(days=-45), make_timestamp(days=-30)),
    ],
    "card_detail": [(crn, crn, 1) for crn in "ABCUXYZZ"],
    "article_master": [
        ("1-EA", 1005, "1", "Tea"),
        ("2-EA", 1005, "2", "Bun"),
        ("2-EA", 1005, "2", None),
    ],
    "ad_product_group": [("pgrid:tea", 'PRODUCT_ID = "1"'), ("pgrid:teas", TEA_FILTER)],
    "product_advertised": [("1", "Tea", *[None] * 6), ("2", "Teacakes", *[None] * 6)],
    "customer_value": [
        *[(crn, day(1), "HVHIGH" if crn in "CY" else "LOW") for crn in "ABCXYZ"],
        *[(crn, day(8), "LOW") for crn in "AX"],
    ],
    "control_group": [
        *[(crn, day(-99), day(99), 1) for crn in "YZ"],
        *[
            ("X", day(-99), day(0), 1),
            ("X", day(1), day(99), 1),
            ("X", None, day(99), 1),
        ],
    ],
    "campaign_sales": [("Z", W0, 3), ("A", day(2), 5), ("A", W0, None)],
    "digital_session": [
        (1, "A", timestamp_at_hour(0), "web", "browse"),
        (2, "B", timestamp_at_hour(24), "app", "search"),
    ],
    "advertiser_match_rate": [
        ("Supermarket_Search", W0, 0.5),
        ("Supermarket_Search", W1, 1.0),
    ],
}

# Maps each entry point to a SQL filter and the rows expected after applying it.
EXPECTED = {
    breakdowns.lift_trend: (
        "true",
        [(W0, 80, 160, None, 80, 80), (W1, 6, 6, -74, 43, 86)],
    ),
    breakdowns.lift_rollup: (
        "ref_dt IS NULL AND responder_class IS NULL",
        [
            (None, None, None, 4, 3, 200, 86, 25),
            (None, None, "LOW", 3, 2, 100, 56, 20),
            (None, None, "HVHIGH", 1, 1, 100, 30, 30),
        ],
    ),
    breakdowns.lift_by_ad_segment: (
        "true",
        [
            (W0, "kw", False, 2, 150, 60),
            (W0, "tea", True, 1, 40, 20),
            (W1, "kw", False, 1, 10, 6),
        ],
    ),
    funnels.cohort_attrition: (
        FIRST_WEEK_FILTER,
        [
            (W0, "direct", 1, 1, 1, 1, 1),
            (W0, "indirect", 1, 1, 1, 1, 1),
            (W0, "generic", 2, 1, 1, 1, 1),
        ],
    ),
    funnels.holdout_contamination: (
        f"ref_dt >= '{W0}'",
        [(W0, 3, 1, 0, 1, 2, 1), (W1, 1, 0, 0, 0, 1, 0), (W2, 1, 1, 0, 0, 0, 0)],
    ),
    funnels.responder_retention: (
        "weeks_since = 1",
        [
            (W0, "direct", 1, 1, 1, 1),
            (W0, "indirect", 1, 1, 0, 0),
            (W0, "generic", 1, 2, 0, 0),
        ],
    ),
    journeys.last_click_baskets: (
        "crn < 'C'",
        [
            ("A", timestamp_at_hour(2.5), timestamp_at_hour(1), "kw", 2, 50),
            ("A", timestamp_at_hour(168.5), timestamp_at_hour(1), "kw", 2, 10),
            ("B", timestamp_at_hour(48), timestamp_at_hour(0), "tea", 1, 40),
        ],
    ),
    journeys.multi_touch_credit: (
        "true",
        [
            (W0, "kw", 2.5, 130),
            (W0, "tea", 1.5, 65),
            (W1, "kw", 0.5, 5),
            (W1, "tea", 0.5, 5),
        ],
    ),
    journeys.click_to_purchase_lag: (
        "true",
        [
            ("product", 2, 1, 0.5),
            ("product", 48, 1, 1),
            ("generic", 0, 2, 2 / 6),
            ("generic", 1, 1, 3 / 6),
        ],
    ),
    journeys.attribution_window_sensitivity: (
        "true",
        [
            (W0, 1, 0, 0, 2, 2),
            (W0, 24, 1, 0, 2, 3),
            *[(W0, hours, 1, 1, 2, 4) for hours in (72, 192, 336)],
        ]
        + [(W1, 192, 0, 1, 0, 1), (W1, 336, 0, 1, 0, 1), (W2, 336, 0, 0, 1, 1)],
    ),
    products.product_group_performance: ("true", [(W0, "tea", 2, 2, 2, 1, 0.5)]),
    products.top_direct_articles: ("true", [(W0, 1, "1", 30, 1, 1)]),
    products.halo_articles: ("true", [("tea", 1, "2", 1, 40)]),
    match_quality.cohort_segment_mix: (
        FIRST_WEEK_FILTER,
        [(W0, "LOW", 2, 1, 1, True, False), (W0, "HVHIGH", 1, 1, 1, True, False)],
    ),
    match_quality.feature_histograms: (
        "population = 'target' AND feature = 'spend_8wk' AND customers > 0",
        [
            (W0, "target", "spend_8wk", 1, 10, 100, 2),
            (W0, "target", "spend_8wk", 10, 10, 100, 1),
            (W1, "target", "spend_8wk", 6, 15.75, 16.75, 1),
        ],
    ),
    match_quality.match_balance: (
        "feature = 'spend_8wk'",
        [
            (W0, "spend_8wk", 40, 55, 40, -15 / math.sqrt((2700 + 4050) / 2), 0, 0),
            (W1, "spend_8wk", 16.25, 12.5, 12.5, None, None, 1),
        ],
    ),
    match_quality.control_reuse: (
        "true",
        [(W0, 3, 2, 2, 2, "X", 9 / 5), (W1, 1, 1, 1, 1, "X", 1)],
    ),
    match_quality.caliper_sensitivity: (
        f"ref_dt = '{W1}' AND caliper_permille >= 100",
        [(W1, 100, 0, 0, None, None), (W1, 1000, 1, 1, 6, 6)],
    ),
    diagnostics.stored_run_diagnostics: (
        "population = 'target' AND feature = 'spend_8wk'",
        [
            ("supermarket", W0, "target", "spend_8wk", 3, 10, 40, 10, 100, None),
            (
                "supermarket",
                W1,
                "target",
                "spend_8wk",
                1,
                16.25,
                16.25,
                16.25,
                16.25,
                2 / 3,
            ),
        ],
    ),
    uncertainty.lift_standard_errors: (
        FIRST_WEEK_FILTER,
        [
            (
                W0,
                3,
                2,
                80 / 3,
                10 / 3,
                20 / 9,
                80 / 3 - 1.96 * 20 / 9,
                80 / 3 + 1.96 * 20 / 9,
            )
        ],
    ),
    cross_checks.lift_event_study: (
        f"{FIRST_WEEK_FILTER} AND week_offset IN (-2, 0, 2, 3)",
        [
            (W0, -2, 3, 320, 320, 0, 0),
            (W0, 0, 3, 190 / 3, 110 / 3, 80 / 3, 80 / 3),
            (W0, 2, 3, 0, 7 / 3, -7 / 3, -7 / 3),
        ],
    ),
    cross_checks.stratified_lift: (
        "true",
        [(W0, 3, 3, 2, 80 / 3), (W1, 1, 0, 0, None)],
    ),
    cross_checks.holdout_reconciliation: (
        "true",
        [
            (W0, 3, 3, 91 / 3, math.sqrt((3100 / 3 + 1057) / 3), 91, 80, 5),
            (W1, 1, 1, 6, None, 6, 6, 0),
        ],
    ),
    robustness.household_spillover: (
        "true",
        [
            (W0, "household", 1, 2, 25),
            (W0, "self", 1, 1, 30),
            (W1, "household", 1, 1, 6),
        ],
    ),
    robustness.feature_rule_sensitivity: (
        "true",
        [(W0, 3, 0, 80, 80), (W1, 1, 0, 6, 6)],
    ),
    robustness.treatment_overlap: (
        "true",
        [(W0, "both", 1, 20, 20), (W0, "search", 2, 60, None), (W1, "both", 1, 6, 6)],
    ),
    # The least-squares fit on the controls is 4.8192 + 0.081166 * pre-period spend.
    regression_adjusted_lift: (
        "crn != 'B'",
        [
            (W0, "A", 50, 11.3125, 38.6875),
            (W0, "C", 100, 69.7518, 30.2482),
            (W1, "A", 10, 15.3707, -5.3707),
        ],
    ),
    segment_blocked_match: (
        "crn != 'B'",
        [
            (W0, "A", "LOW", "X", 0, False),
            (W0, "C", "HVHIGH", "Y", 0, False),
            (W1, "A", "LOW", "X", 0.5, False),
        ],
    ),
    stream_running_lift: (
        f"txn_date <= '{day(2)}'",
        [(W0, W0, 150, 0, 150), (W0, day(1), 150, 110, 40), (W0, day(2), 190, 110, 80)],
    ),
    sales.validate_sales_lines: (
        "verdict != 'ok'",
        [
            (day(-105), verdict, 1, amount)
            for amount, verdict in enumerate(
                "no_amount void other_division no_card unknown_card".split()
            )
        ],
    ),
    sales.source_key_audit: (
        "true",
        [
            ("card", "0", 0, "missing", 0, 1),
            ("card", "ghost", 0, "missing", 0, 1),
            ("card", "Z", 0, "repeated", 2, 1),
            ("article", "2-EA", 1005, "conflicting", 2, 18),
            ("article", "2-EA", 1021, "missing", 0, 1),
        ],
    ),
    identities.identity_resolution_rate: (
        "true",
        [(W0, 8, 7, 6, 0, 0.75, 0.5), (day(-42), 1, 1, 1, 1, 1, None)],
    ),
    identities.identity_span_conflicts: (
        "true",
        [
            (
                "shared",
                "B",
                "X",
                timestamp_at_hour(-45 * 24),
                timestamp_at_hour(-40 * 24),
                1,
            )
        ],
    ),
    holdouts.merge_holdout_spans: ("crn = 'X'", [("X", 1, day(-99), day(99), 2)]),
    households.customer_households: ("members > 1", [("B", "B", 2), ("X", "B", 2)]),
    feeds.late_arrival_profile: (
        f"{FIRST_WEEK_FILTER} AND source = 'ad_click' AND days_after_week > -5",
        [
            ("ad_click", W0, -4, 1, 7 / 9),
            ("ad_click", W0, 1, 1, 8 / 9),
            ("ad_click", W0, 3, 1, 1),
        ],
    ),
    catalog.strict_group_products: (
        "true",
        [("teas", TEA_FILTER, "1", True, True), ("teas", TEA_FILTER, "2", False, True)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, open_shared, tmp_path_factory):
    """Run each entry point concurrently on the example and empty sources, returning futures of the rows."""
    scenarios = {"example": TABLES, "empty": {}}
    source_dirs = {
        scenario: write_sources(tmp_path_factory.mktemp(scenario), tables)
        for scenario, tables in scenarios.items()
    }

    def run_entry_point(entry_point, scenario):
        return collect_rows(
            entry_point(spark, source_dirs[scenario]).filter(EXPECTED[entry_point][0])
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as executor:
        patch.setattr(SearchAdStudy, "open", open_shared)
        list(
            executor.map(
                lambda source_dir: open_shared(spark, source_dir), source_dirs.values()
            )
        )
        return {
            (entry_point, scenario): executor.submit(
                run_entry_point, entry_point, scenario
            )
            for entry_point in EXPECTED
            for scenario in scenarios
        }


@pytest.mark.parametrize("entry_point", EXPECTED)
def test_result_matches_hand_calculated_values(results, entry_point):
    rows, (_, expected) = (
        results[entry_point, "example"].result(),
        EXPECTED[entry_point],
    )

    def approx_if_float(value):
        return pytest.approx(value, abs=1e-4) if isinstance(value, float) else value

    actual = [tuple(map(approx_if_float, row)) for row in rows]
    assert len(rows) == len(expected) and all(row in actual for row in expected), rows


@pytest.mark.parametrize("entry_point", EXPECTED)
def test_empty_sources_return_no_rows(results, entry_point):
    assert results[entry_point, "empty"].result() == []
