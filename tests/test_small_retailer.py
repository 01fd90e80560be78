"""Tests of studies and matching against hand-computed results for a retailer with three customers."""

from __future__ import annotations

import pytest

from basketlift.plans.blocks import holdout_buyers
from basketlift.plans.pairings import weighted_match
from basketlift.reports.categories import category_lift
from tests.support import (
    assert_rows_equal,
    day,
    make_timestamp,
    collect_rows,
    make_sale,
    make_small_retailer_tables,
    write_sources,
)

WEEK = day(-14)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write the source tables for three customers and return their directory.

    `bob` matches `ann` on 26-week spend and `cat` matches her on 8-week spend. The tie goes to `bob` by name.
    In the study week, `ann` spends 30 on tea in store and 12 on another product online, and `bob` spends 20 on tea.
    """
    prior_sales = [("ann", -20, "80"), ("bob", -20, "40"), ("bob", -100, "40")]
    prior_sales += [("cat", -20, "80"), ("cat", -100, "9")]
    tables = make_small_retailer_tables(
        *[
            make_sale(crn, make_timestamp(days=offset), amount)
            for crn, offset, amount in prior_sales
        ],
        make_sale("ann", make_timestamp(days=-11), "12", "2-EA", checkout=100),
        make_sale("cat", make_timestamp(days=-11), "7", checkout=100),
        make_sale("cat", make_timestamp(days=-11), "7", void="Y"),
    )
    tables["card_detail"].append(("cat", "cat", 1))
    tables["customer_value"].append(("cat", day(-13), "LOW"))
    tables["control_group"] = [
        ("bob", day(-14), day(-6), 1),
        ("cat", day(-11), day(-11), 1),
    ]
    tables["ad_product_group"] = [("pgrid:tea", 'CATEGORY_LEVEL_1 = "Tea"')]
    return write_sources(tmp_path_factory.mktemp("small"), tables)


def test_holdout_buyers_counts_non_voided_lines_within_holdout_period(spark, folder):
    assert_rows_equal(
        holdout_buyers(spark, folder), [(WEEK, "bob", 1, 0), (WEEK, "cat", 1, 1)]
    )


@pytest.mark.usefixtures("shared_stages")
def test_weighted_match_prefers_control_with_same_recent_spend(spark, folder):
    assert collect_rows(weighted_match(spark, folder)) == [
        (WEEK, "ann", "cat", pytest.approx(0.2 * 0.5 / 2))
    ]


@pytest.mark.usefixtures("shared_stages")
def test_category_lift_separates_clicked_category_from_other_spend(spark, folder):
    assert_rows_equal(
        category_lift(spark, folder),
        [(WEEK, "Tea", 30, 20, 10, 10), (WEEK, None, 12, 0, 12, 0)],
    )
