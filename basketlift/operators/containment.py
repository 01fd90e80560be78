"""A substring join implemented with equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlift.operators.salting import lookup_join

_ANCHOR_LENGTH = 4


def join_on_containment(texts: DataFrame, patterns: DataFrame, key: str) -> DataFrame:
    """Return the distinct (`key`, `text`, `pattern`) rows where the pattern is a literal substring of the text.

    Avoids a cross join of texts and patterns. At each position in a text, the next few characters
    (the anchor) are used to look up the *lengths* of the patterns with that prefix, and the
    substrings of those lengths are semi-joined to the patterns. The cost per text therefore
    depends only on its length. Empty patterns match nothing. `patterns` is read twice.
    """
    patterns = patterns.select(key, "pattern").filter("pattern != ''")
    # Patterns shorter than a full anchor are indexed by their first character.
    pattern_lengths = patterns.selectExpr(
        key,
        f"left(pattern, if(length(pattern) < {_ANCHOR_LENGTH}, 1, {_ANCHOR_LENGTH})) AS anchor",
        "length(pattern) AS size",
    ).distinct()
    anchors = (
        texts.select(key, "text")
        .filter("text != ''")
        .distinct()
        .selectExpr("*", "explode(sequence(1, length(text))) AS start")
        .selectExpr(
            "*",
            f"stack(2, substr(text, start, 1), substr(text, start, {_ANCHOR_LENGTH})) AS anchor",
        )
    )
    return (
        lookup_join(
            anchors, pattern_lengths, [key, "anchor"], "inner", spread_by=["text"]
        )
        .filter("start + size - 1 <= length(text)")
        .selectExpr(key, "text", "substr(text, start, size) AS pattern")
        .join(patterns, [key, "pattern"], "left_semi")
        .select(key, "text", "pattern")
        .distinct()
    )
