"""A regular-expression join implemented with equi-joins."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.functions.literals import extract_required_literals
from basketlift.operators.containment import join_on_containment
from basketlift.operators.salting import fan_out_join, lookup_join
from basketlift.sources.scratch import materialize_table


def is_valid_regex(pattern: Column | str) -> Column:
    """Check whether a non-null pattern compiles, so that `rlike` can use it without failing the job."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def join_on_pattern(texts: DataFrame, patterns: DataFrame, key: str) -> DataFrame:
    """Return the distinct (`key`, `text`, `pattern`) rows where the Java regex matches anywhere in the text.

    Empty or null texts and empty, null or invalid patterns never match.
    """
    return (
        find_candidate_pairs(texts, patterns, key)
        .filter("text RLIKE pattern")
        .distinct()
    )


def find_candidate_pairs(texts: DataFrame, patterns: DataFrame, key: str) -> DataFrame:
    """Pair each valid pattern with the texts that contain a literal it requires, with no false negatives.

    All required literals are looked up in the texts, and each pattern joins on its most selective clause,
    so a pattern for one shelf is not tested against its whole department. A pattern with no required
    literals joins on the empty literal, which every text contains; that hot key is split across tasks.
    """

    @F.arrow_udf("array<array<string>>")
    def extract_clauses(batch: pa.Array) -> pa.Array:
        clauses = [
            extract_required_literals(pattern) or [[""]]
            for pattern in batch.to_pylist()
        ]
        return pa.array(clauses, pa.list_(pa.list_(pa.string())))

    texts = materialize_table(texts.select(key, "text").filter("text != ''").distinct())
    literals = materialize_table(
        patterns.select(key, "pattern")
        .filter("pattern != ''")
        .distinct()
        .filter(is_valid_regex("pattern"))
        .select(
            "*",
            F.posexplode_outer(extract_clauses("pattern")).alias("clause", "literals"),
        )
        .select(key, "pattern", "clause", F.explode_outer("literals").alias("literal"))
    )
    literal_matches = join_on_containment(
        texts, literals.selectExpr(key, "literal AS pattern"), key
    )
    inverted_index = materialize_table(
        texts.withColumn("literal", F.lit("")).union(literal_matches)
    )

    frequencies = inverted_index.groupBy(key, "literal").count()
    selective_literals = (
        lookup_join(
            literals, frequencies, [key, "literal"], "left", spread_by=["pattern"]
        )
        .groupBy(key, "pattern", "clause")
        .agg(
            F.expr("coalesce(sum(count), 0) AS texts"),
            F.collect_list("literal").alias("literals"),
        )
        .groupBy(key, "pattern")
        .agg(F.expr("min_by(literals, struct(texts, clause)) AS literals"))
        .select(key, "pattern", F.explode("literals").alias("literal"))
    )
    pairs = fan_out_join(
        materialize_table(selective_literals), inverted_index, [key, "literal"], "inner"
    )
    return pairs.select(key, "text", "pattern")
