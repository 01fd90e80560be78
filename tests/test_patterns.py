"""Test required-literal extraction, and check the regex join against a brute-force join."""

from __future__ import annotations

import random
import re
import warnings
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from basketlift.config import load_settings
from basketlift.functions.literals import extract_required_literals
from basketlift.operators.patterns import (
    find_candidate_pairs,
    is_valid_regex,
    join_on_pattern,
)
from basketlift.plans.blocks import pattern_group_products
from basketlift.plans.weekly import create_search_ad_job
from basketlift.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    day,
    make_dataframe,
    collect_rows,
    make_small_retailer_tables,
    run_reference_sql,
    write_sources,
)

REGEX_TOKENS = [*"aabbc😀 .|()*+?^$]", "{2}", "{0,1}", "(?:", "(?i)", "(?!a)"]
REGEX_TOKENS += ["[ab]", "[^]a]", r"\(", r"\w", r"\Q.\E"]


def compiled(pattern: str) -> re.Pattern | None:
    with warnings.catch_warnings(action="ignore"):
        try:
            return re.compile(pattern)
        except re.error:
            return None


def make_random_texts(tokens, count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(count)]


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        (r"^Dai.y \(new\)$", [["Dai"], ["y (new)"]]),
        ("Home (Care|Office supplies?)", [["Home "], ["Care", "Office supplie"]]),
        ("(?:Tea)+ [A-Z]{2}x*", [["Tea"], [" "]]),
        ("Tea|", []),
        (r"\d+.*", []),
        ("(?i)tea", []),
    ],
)
def test_extracts_required_literals(pattern, clauses):
    assert extract_required_literals(pattern) == clauses


def test_every_match_satisfies_every_clause():
    texts = make_random_texts("abcA😀 (].", 150)
    for pattern in filter(None, map(compiled, make_random_texts(REGEX_TOKENS, 20_000))):
        for clause in extract_required_literals(pattern.pattern):
            assert all(
                any(literal in text for literal in clause)
                for text in filter(pattern.search, texts)
            )


@pytest.mark.parametrize("count", [1500, 60])
def test_pattern_join_matches_brute_force(request, count):
    texts = [
        (n % 2, text)
        for n, text in enumerate([None, *make_random_texts("abcA😀 (].", count // 5)])
    ]
    patterns = [
        (n % 2, text)
        for n, text in enumerate(
            [None, ".", ".", "(", *make_random_texts(REGEX_TOKENS, count)]
        )
    ]
    texts = make_dataframe(texts, "tree int, text string")
    patterns = make_dataframe(patterns, "tree int, pattern string")
    valid_patterns = materialize(
        patterns.filter(is_valid_regex("pattern")).filter("pattern != ''")
    )
    expected = collect_rows(
        texts.filter("text != ''")
        .join(valid_patterns, "tree")
        .filter("text RLIKE pattern")
        .distinct()
    )
    if count < 100:
        request.getfixturevalue("nothing_broadcast")

    assert_rows_equal(join_on_pattern(texts, patterns, "tree"), expected)


def test_candidate_pairs_are_filtered_by_rarest_literal(spark):
    shelves = spark.range(1000, 1500).withColumn("tree", F.lit(0))
    texts = shelves.withColumn(
        "text", F.format_string("Food and household goods: shelf %d", "id")
    )
    patterns = shelves.withColumn(
        "pattern", F.format_string("Food and household goods.*%d$", "id")
    )

    assert find_candidate_pairs(texts, patterns, "tree").count() == 500


def test_pattern_group_products_match_python_regex_search(spark, data_dir):
    listings = collect_rows(run_reference_sql(data_dir, "advertised_product_paths"))
    expected = set()
    for group_id, text, *paths, product_id in collect_rows(
        run_reference_sql(data_dir, "product_group_paths")
    ):
        if product_id:
            expected.add((group_id, text, product_id, "listed"))
        for tree, path in enumerate([] if product_id else paths, start=1):
            if not compiled(path):
                expected.add((group_id, text, None, "invalid"))
            elif path:
                matched_products = (
                    row[0]
                    for row in listings
                    if row[tree] and compiled(path).search(row[tree])
                )
                expected.update(
                    (group_id, text, product, "matched") for product in matched_products
                )

    assert {row[-1] for row in expected} >= {"listed", "matched"}
    assert_rows_equal(pattern_group_products(spark, data_dir), expected)


def test_attribution_supports_pattern_matching_and_stores_invalid_patterns(
    spark, tmp_path, dataset
):
    tables = make_small_retailer_tables()
    settings = replace(load_settings(), group_matching="pattern")
    tables["ad_product_group"].append(
        ("pgrid:bad", 'PRODUCT_TYPE_LEVEL_1 = "Tea (loose"')
    )
    job = create_search_ad_job(
        spark, write_sources(tmp_path, tables), dataset=dataset.root, settings=settings
    )

    assert_rows_equal(job.store_treated(), [(day(-14), "ann", "direct")])
    invalid_patterns = dataset.read(job.table("invalid_patterns"))
    assert_rows_equal(
        invalid_patterns.drop("group_text"), [("bad", "type", "Tea (loose")]
    )
