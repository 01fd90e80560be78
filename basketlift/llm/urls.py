"""URL allowlists and blocklists, matched on hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.llm.columns import text_or_empty
from basketlift.llm.tables import join_lookup
from basketlift.operators.salting import lookup_join, get_unused_column_name
from basketlift.sources.scratch import materialize_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a rule table for `apply_url_rules` from a mapping such as `{"example.org/ads/": "block"}`."""
    parts = [(*rule.partition("/"), verdict) for rule, verdict in verdicts.items()]
    rows = [(host, slash + path, verdict) for host, slash, path, verdict in parts]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    url_column: str = "url",
    id_column: str = "page_id",
) -> DataFrame:
    """Add each URL's `host` and `path`, the best matching `rule`, and the resulting `verdict`.

    `rules` has columns `host`, `path` and `verdict`, and may be of any size. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then the
    one with the longer host, then block over allow. If no rule matches, the verdict is `default`.

    Each address is expanded into its host suffixes, and each suffix into one path prefix per path length
    among that host's rules. These are joined to the rules on the first `prefix_bytes` of their SHA-256,
    and matches are verified against the full digest.

    A URL that is null or lacks `://` has an empty host and path, and any URL without a host is
    blocked. Rules with no host or an unknown verdict are ignored, and a null path matches every path.
    Duplicate pages are preserved and duplicate rules count once; either table may be empty. The id is
    only used to salt hot addresses, and may be null.
    """
    hashed_rules = materialize_table(_listed(rules, prefix_bytes))
    max_depth, max_path_chars = (
        value or 0
        for value in hashed_rules.agg(F.max("depth"), F.max("path_chars")).first()
    )

    url = text_or_empty(url_column)
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    # Truncate to the part of a URL that any rule can match, so equivalent URLs are evaluated once.
    address = F.struct(
        F.substring_index("host", ".", -max_depth).alias("host"),
        F.substring("path", 1, max_path_chars).alias("path"),
    )
    expressions = _build_lookup_expressions(
        parsed_pages.select(address.alias("address")).distinct(),
        hashed_rules,
        prefix_bytes,
    )
    candidates = lookup_join(
        expressions, hashed_rules, ["prefix"], "inner", spread_by=["address"]
    )
    precedence = F.struct(F.length("rule"), "depth", F.col("verdict") == BLOCK)
    best_matches = (
        candidates.filter("digest = rule_digest")
        .groupBy("address")
        .agg(F.max_by(F.struct("rule", "verdict"), precedence))
    )

    match_col = get_unused_column_name("found", parsed_pages)
    fallback = F.when(F.col("host") == "", BLOCK).otherwise(default)
    output_columns = {
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], fallback),
    }
    return (
        join_lookup(parsed_pages, address, best_matches, match_col, F.col(id_column))
        .withColumns(output_columns)
        .drop(match_col)
    )


def _listed(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    host = _lower_ascii(F.col("host"))
    rule = F.concat(host, text_or_empty("path"))
    return valid_rules.select(
        rule.alias("rule"),
        "verdict",
        F.size(F.split("host", r"\.")).alias("depth"),
        F.length(text_or_empty("path")).alias("path_chars"),
        _hash_expression(rule).alias("rule_digest"),
        F.substring(_hash_expression(rule), 1, prefix_bytes).alias("prefix"),
        F.substring(_hash_expression(host), 1, prefix_bytes).alias("host_prefix"),
    ).distinct()


def _build_lookup_expressions(
    addresses: DataFrame, hashed_rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return, per `address`, the `digest` and `prefix` of each host suffix and path prefix that could match."""
    labels = F.split("address.host", r"\.")
    suffixes = F.transform(
        labels, lambda _, i: F.concat_ws(".", F.slice(labels, i + 1, F.size(labels)))
    )
    hosts = addresses.withColumn("host", F.explode(suffixes))
    hashed_hosts = hosts.withColumn(
        "host_prefix", F.substring(_hash_expression(F.col("host")), 1, prefix_bytes)
    )
    # Join fan-out is bounded: a host has no more distinct path lengths than its longest rule has characters.
    path_lengths = hashed_rules.select("host_prefix", "path_chars").distinct()
    digest = _hash_expression(F.concat("host", F.left("address.path", "path_chars")))
    return lookup_join(
        hashed_hosts, path_lengths, ["host_prefix"], "inner", spread_by=["address"]
    ).select(
        "address",
        digest.alias("digest"),
        F.substring(digest, 1, prefix_bytes).alias("prefix"),
    )


def _hash_expression(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
