"""A tiny retailer, made up for the tests, whose tables are as awkward as their schemas allow.

Values come from short lists, so ties, repeats and exact boundaries are the rule. One card, one
customer and one device each hold about a third of their tables' rows.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import day, make_timestamp

CUSTOMERS = [
    "007",
    "7",
    "70",
    "-1",
    "0",
    "",
    "é9",
    "😀",
    "７",
    *map(str, range(100, 160)),
]
SEGMENTS = [
    "HVHIGH",
    "HVMED",
    "LOW",
    "LOW",
    "LVLF",
    "LAPSED",
    "INACTIVE",
    "NA",
    "hvhigh",
    "LOW ",
]
LEVELS = [
    "Tea",
    "Teacakes",
    "Dai.y(x",
    "Dairy",
    "É",
    "😀+",
    "Everything else",
    "",
    "else",
]
NAMES = [
    "",
    "NA",
    ' "quoted", ',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "007",
    "#",
    "ü" * 3000,
]
AMOUNTS = [
    Decimal(text) for text in ("10", "10", "20", "0.10", "0.20", "0.30", "0", "-10")
]
GROUP_TEXTS = [
    'PRODUCT_ID = "1"',
    'CATEGORY_LEVEL_1 = "Tea" / PRODUCT_ID = "2"',
    'PRODUCT_ID = "Everything else" / CATEGORY_LEVEL_1 = "Tea"',
    'CATEGORY_LEVEL_2 = "Tea" / CATEGORY_LEVEL_1 = "Dairy" / CATEGORY_LEVEL_2 = "É"',
    'CATEGORY_LEVEL_1 = "Dai.y(x" / CATEGORY_LEVEL_2 = "Everything else"',
    'PRODUCT_TYPE_LEVEL_1 = "😀+" / CATEGORY_LEVEL_3 = "É"',
    'CATEGORY_LEVEL_4 = "Teacakes',
    'CATEGORY_LEVEL_1 = "Everything " / CATEGORY_LEVEL_2 = "else"',
    'category_level_1 = "Tea" / CATEGORY_LEVEL_2 / BRAND = "line\nbreak"',
]
NON_NULL_COLUMNS = {
    "ad_click": {3},
    "advertiser_match_rate": {0, 1},
    "article_master": {0, 1},
    "article_sales": {10},
    "card_detail": {0},
    "control_group": {0},
    "customer_value": {0},
    "digital_session": {0},
    "identity_map": {0},
    "offer_use": {0},
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, injecting nulls into columns not in `NON_NULL_COLUMNS`."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_skewed_key(keys):
        return "100" if rng.random() < 1 / 3 else pick(keys)

    def random_timestamp(first_day):
        offset_micros = pick(
            [0, 0, 0, 1, 999_999, 1_000_000, -1, 1_800_000_000, 1_800_000_001]
        )
        return make_timestamp(
            days=rng.randint(first_day, 20),
            hours=pick([0, 0, 1, 12]),
            microseconds=offset_micros,
        )

    def random_load_date(event_time):
        return event_time.date() + timedelta(days=pick([0, 1, 1, 1, 1, 13]))

    def make_sales_line():
        txn_time = random_timestamp(pick([-21, -21, -21, -200]))
        return (
            *(
                pick_skewed_key(CUSTOMERS),
                txn_time,
                txn_time.date() + timedelta(days=pick([0, 0, 0, 1, -1])),
            ),
            *(
                pick([*products, "9-EA"]),
                pick([*divisions, 1005, 1021]),
                pick([100, 1, 2]),
            ),
            *(
                pick("NNNNNNNYRy"),
                pick(AMOUNTS),
                pick(AMOUNTS[3:7]),
                pick(AMOUNTS),
                random_load_date(txn_time),
            ),
        )

    def make_click():
        event_time = random_timestamp(-24)
        return (
            pick_skewed_key(CUSTOMERS[:40]),
            event_time,
            pick([*group_ids, "k1", "k2", " k1", ""]),
            random_load_date(event_time),
        )

    def random_short_interval():
        start = random_timestamp(-24)
        return start, start + timedelta(hours=pick([0, 1, 12, 48, -1]))

    def make_holdout():
        start_offset = rng.randint(-40, 20)
        end_date = pick(
            [
                day(start_offset - 1),
                day(start_offset),
                day(start_offset + 6),
                date(2099, 12, 31),
            ]
        )
        return (
            pick_skewed_key(CUSTOMERS),
            day(start_offset),
            end_date,
            pick([1, 1, 1, 2]),
        )

    products = ["1-EA", "1-CS-6", "2", "3-KG", "4-EA", "5-EA", "-EA"]
    divisions = [1005, 1030, 1060]
    group_ids = [f"{n:017}" for n in range(8)]
    feed_ids = [f"pgrid:{group_id}{pick(['', ':v2'])}" for group_id in group_ids] + [
        "pgrid"
    ]
    advertisers = ["Supermarket_Search", "Variety_Search", "supermarket_search"]
    always_valid_interval = make_timestamp(days=-400), make_timestamp(days=4000)
    tables = {
        "article_sales": [make_sales_line() for _ in range(5000)],
        "ad_click": [make_click() for _ in range(500)]
        + [("101", make_timestamp(seconds=9), "k1", day(1))] * 16,
        "identity_map": [(crn, crn, *always_valid_interval) for crn in CUSTOMERS]
        + [
            (
                pick_skewed_key(CUSTOMERS[:30]),
                pick(CUSTOMERS[:30]),
                *random_short_interval(),
            )
            for _ in range(300)
        ],
        "card_detail": [(crn, crn, 1) for crn in CUSTOMERS[:-2]]
        + [
            (pick(CUSTOMERS[:-2]), pick_skewed_key(CUSTOMERS), pick([0, 1, 1]))
            for _ in range(15)
        ],
        "article_master": [
            (product, division, product.split("-")[0], pick(NAMES))
            for product in products
            for division in [*divisions, pick(divisions)]
        ],
        "ad_product_group": [*zip(feed_ids, GROUP_TEXTS), (None, GROUP_TEXTS[2])]
        + [(pick(feed_ids), pick(GROUP_TEXTS)) for _ in range(4)],
        "product_advertised": [
            (pick("123456"), *rng.choices(LEVELS, k=7)) for _ in range(20)
        ],
        "customer_value": [
            (pick_skewed_key(CUSTOMERS), day(rng.randint(-28, 20)), pick(SEGMENTS))
            for _ in range(1300)
        ],
        "control_group": [make_holdout() for _ in range(900)],
        "campaign_sales": [
            (pick_skewed_key(CUSTOMERS), day(pick([-14, -8, 0, 6, 7])), pick(AMOUNTS))
            for _ in range(60)
        ],
        "digital_session": [
            (
                *(
                    rng.randrange(150),
                    pick_skewed_key(CUSTOMERS),
                    random_timestamp(-24),
                ),
                *(
                    pick(["web", "app", "Web"]),
                    pick(["browse", "search", "catalogue", "account"]),
                ),
            )
            for _ in range(200)
        ],
        "advertiser_match_rate": [
            (advertiser, day(offset), pick([0.0, 0.5, 0.75, 1.0, 1.5]))
            for advertiser in advertisers
            for offset in (-21, -13, -7, 0, 0, 7, 14)
        ],
    }

    def inject_nulls(table_name, row):
        non_null_indices = NON_NULL_COLUMNS.get(table_name, ())
        return tuple(
            v if i in non_null_indices or rng.random() > 0.03 else None
            for i, v in enumerate(row)
        )

    def inject_duplicates_and_nulls(table_name, rows):
        return [
            inject_nulls(table_name, row)
            for row in rows + rng.choices(rows, k=len(rows) // 10)
        ]

    tables = {
        name: inject_duplicates_and_nulls(name, rows) for name, rows in tables.items()
    }
    offers = [(1, "1"), (1, "2"), (2, "2"), (3, "5"), (3, ""), (4, "unsold")]
    redemptions = [
        (pick(offers), pick_skewed_key(CUSTOMERS), day(rng.randint(-21, 20)))
        for _ in range(120)
    ]
    offer_use_rows = [
        (offer, crn, use_date, article)
        for (offer, article), crn, use_date in redemptions
    ]
    return {
        **tables,
        "offer_use": inject_duplicates_and_nulls("offer_use", offer_use_rows),
    }
