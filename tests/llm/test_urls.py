"""Tests for URL filtering, checked against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from basketlift.llm.queries import URL_RULES, url_verdicts
from basketlift.llm.urls import apply_url_rules, build_rule_table
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_df_with_extra_columns,
    add_ids,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
OUTPUT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            host_suffix.count("."),
            verdict,
            host_suffix + path_prefix,
        )
        for host_suffix, path_prefix, verdict in rules
        if (host == host_suffix or host.endswith(f".{host_suffix}"))
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(
        matching_rules, default=("allow" if host else "block", None)
    )
    return host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://a.b.Example.ORG/en/123?x=/es/": ("example.org/en/1", "block"),
        "https://example.org/en/2": ("org/", "allow"),
        "https://notexample.org/es/": ("org/", "allow"),
        "https://example.org": (None, "allow"),
        "https://example.org:80/es/": (None, "allow"),
        "https://example.org/ES/#top": ("org/", "allow"),
        "x://com/de/?next=https://example.org/": ("com/de/", "block"),
        "example.org/es/": (None, "block"),
        None: (None, "block"),
        f"https://{'a.' * 50_000}com/de/{'x' * 500_000}": ("com/de/", "block"),
    }

    result = apply_url_rules(
        make_df_with_extra_columns(add_ids(cases), PAGES_SCHEMA, "host", "verdict"),
        build_rule_table(spark, URL_RULES),
    )

    expected = [(page_id, *outcome) for page_id, outcome in enumerate(cases.values())]
    assert_rows_equal(result.select("page_id", "rule", "verdict"), expected)
    assert_extra_columns_preserved(result)


@pytest.mark.usefixtures("nothing_broadcast")
def test_hash_prefix_collisions_are_resolved_by_full_digest():
    rng = random.Random(0)

    def make_random_host():
        return ".".join(rng.choices(["a", "b", "ab", "É"], k=rng.randint(1, 4)))

    def make_random_path():
        return "/" + "".join(rng.choices("xy/😀", k=rng.randrange(5)))

    rules = [
        (
            make_random_host(),
            rng.choice([make_random_path(), make_random_path(), ""]),
            rng.choice(["allow", "block"]),
        )
        for _ in range(400)
    ]
    pages = (
        add_ids(f"http://{make_random_host()}{make_random_path()}" for _ in range(300))
        + [(None, "http://a/x")] * 150
    )

    result = apply_url_rules(
        make_dataframe(pages, PAGES_SCHEMA),
        make_dataframe([*rules, (None, "/", "block")], RULES_SCHEMA),
        prefix_bytes=1,
    )

    assert_rows_equal(
        result.select(OUTPUT_COLUMNS),
        [(page_id, *reference_url_verdict(url, rules)) for page_id, url in pages],
    )


def test_handles_empty_rules_or_pages(spark):
    unmatched_df = apply_url_rules(
        make_dataframe([(1, "http://a/b")], PAGES_SCHEMA),
        make_dataframe([], RULES_SCHEMA),
        default="block",
    )

    assert_rows_equal(
        unmatched_df.select(OUTPUT_COLUMNS), [(1, "a", "/b", None, "block")]
    )
    assert apply_url_rules(
        make_dataframe([], PAGES_SCHEMA), build_rule_table(spark, URL_RULES)
    ).isEmpty()


def test_sample_pages_match_reference(spark, sample_dir):
    rules = [
        (*re.fullmatch("([^/]*)(.*)", rule).groups(), verdict)
        for rule, verdict in URL_RULES.items()
    ]
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url")

    assert_rows_equal(
        url_verdicts(spark, sample_dir),
        [(page_id, *reference_url_verdict(url, rules)) for page_id, url in pages],
    )
