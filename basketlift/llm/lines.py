"""Line deduplication by pairwise alignment: remove blocks of lines copied from an earlier document."""

from __future__ import annotations

from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.llm.columns import text_or_empty
from basketlift.llm.patience import find_common_blocks
from basketlift.llm.tables import (
    join_lookup,
    document_key,
    limit_arrow_batches,
    with_struct_fields,
)
from basketlift.operators.salting import salted_join, get_unused_column_name
from basketlift.sources.scratch import materialize_table

_WHITESPACE_CHARS = " \t\v\f\r"


def remove_duplicate_lines(
    docs_df: DataFrame,
    *,
    rare_limit: int = 1000,
    min_block_chars: int = 40,
    boilerplate_docs: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, adding `clean_text` and `n_removed_lines`.

    Lines are trimmed and compared by a 64-bit hash. A document with a smaller id counts as earlier.
    A line is rare if it appears in at most `rare_limit` documents. Each of those is paired with the earliest
    one, so the number of candidate pairs is linear in the lines rather than quadratic in the group size.
    Documents with identical line sequences are paired the same way. Each pair is aligned with patience diff,
    and only blocks that are contiguous in both documents are removed. A document that still has shared lines
    is then aligned with the earliest document containing each of its frequent lines, so `rare_limit` affects
    performance but never the result.

    An aligned block is removed, along with the blank lines inside it, if it has at least `min_block_chars`
    characters or covers both documents entirely. A shorter block may match by chance, so only its lines that
    appear in at least `boilerplate_docs` documents are removed. Repeats of a line within the earliest
    document containing it are kept.

    Null text produces an empty string, and long text is aligned without truncation. Null ids sort last, and
    ties on id are broken by a hash of the text. Rows with the same id and text are treated as one document
    and get the same result. The input may be empty.
    """
    limit_arrow_batches(docs_df.sparkSession)
    key = document_key(id_column, text_column)
    text = text_or_empty(text_column)
    shared_df = materialize_table(
        _find_shared_lines(docs_df.select(key.alias("key"), text.alias("text")))
    )
    shared_df = shared_df.withColumn(
        "is_boilerplate", F.col("holders") >= boilerplate_docs
    )
    align = partial(_align_shared_lines, shared_df, min_block_chars=min_block_chars)
    candidates_df = shared_df.filter("doc != source")
    is_rare = F.expr(f"holders <= {rare_limit} OR size(places) = 0")
    rare_matches_df = materialize_table(align(candidates_df.filter(is_rare)))
    line_counts_df = shared_df.select("doc", F.size("places")).union(
        rare_matches_df.select("doc", -F.size("copied"))
    )
    pending_df = (
        line_counts_df.toDF("doc", "n")
        .groupBy("doc")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )
    frequent_matches_df = align(
        candidates_df.filter(~is_rare).join(pending_df, "doc", "left_semi")
    )

    @F.arrow_udf("text string, removed long")
    def remove_lines(texts: pa.Array, positions: pa.Array) -> pa.Array:
        edits = zip(texts.to_pylist(), positions.to_pylist())
        results = [
            duplicates and _remove_lines(doc_text, set(duplicates))
            for doc_text, duplicates in edits
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed": pa.int64()})
        )

    edit_column = get_unused_column_name("edit", docs_df)
    joined_df = join_lookup(
        docs_df,
        key,
        _collect_positions_by_document(
            rare_matches_df.union(frequent_matches_df), "doc.key"
        ),
        edit_column,
        F.col(id_column),
    )
    # Texts with no duplicate block stay in the JVM instead of being sent to the Python worker.
    edited_df = joined_df.withColumn(
        edit_column,
        remove_lines(F.when(F.col(edit_column).isNotNull(), text), edit_column),
    )
    output_struct = F.struct(
        F.coalesce(F.col(edit_column)["text"], text).alias("clean_text"),
        F.coalesce(F.col(edit_column)["removed"], F.lit(0)).alias("n_removed_lines"),
    )
    return with_struct_fields(edited_df, output_struct).drop(edit_column)


def _find_shared_lines(texts_df: DataFrame) -> DataFrame:
    """Return one row per `doc` and `line` hash for lines that appear in more than one document.

    Each row has the line's positions (`places`), length (`chars`), document frequency (`holders`) and
    earliest document (`source`). Positions skip blank lines. A document's full line sequence is hashed as
    one extra line with no positions.
    """
    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))
    )
    hashed_lines = F.expr(
        "transform(lines, it -> struct(xxhash64(it) AS line, length(it) AS chars)) AS lines"
    )
    sequences_df = texts_df.select(
        "key", F.array_remove(trimmed_lines, "").alias("lines")
    ).select("key", hashed_lines)
    entries_sql = (
        "array_prepend(lines, struct(xxhash64(size(lines), lines) AS line, 0 AS chars))"
    )
    positions_df = materialize_table(
        sequences_df.dropDuplicates(["key"])
        .selectExpr(
            "struct(key, size(lines) AS size) AS doc",
            f"posexplode({entries_sql}) AS (n, entry)",
        )
        .groupBy("doc", "entry.line", "entry.chars")
        .agg(F.expr("collect_list(nullif(n, 0) - 1) AS places"))
    )
    line_stats_df = positions_df.groupBy("line").agg(
        F.count("*").alias("holders"), F.min("doc").alias("source")
    )
    return _join(
        positions_df, line_stats_df.filter("holders > 1"), ["line"], spread_by="doc"
    )


def _align_shared_lines(
    shared: DataFrame, ties: DataFrame, min_block_chars: int
) -> DataFrame:
    """Align the (`doc`, `source`) pairs in `ties` and return each `doc`'s duplicate positions as `copied`.

    Each pair receives only its common lines. The shorter document's lines are looked up in the longer one,
    so a document that copies from many sources, or is quoted by many, is not replicated for every pair.
    """
    by_size_sql = "if(doc.size < source.size, array(doc, source), array(source, doc))"
    pairs_df = ties.selectExpr(
        f"{by_size_sql}[0] AS short", f"{by_size_sql}[1] AS long"
    ).distinct()
    doc_lines_df = (
        shared.groupBy("doc")
        .agg(F.expr("collect_list(struct(line, places))"))
        .toDF("short", "lines")
    )
    short_lines_df = _join(
        pairs_df, doc_lines_df, ["short"], spread_by="long"
    ).selectExpr("short", "long", "inline(lines)")
    long_lines_df = shared.selectExpr(
        "doc AS long", "line", "places AS long_places", "chars", "is_boilerplate"
    )
    positions_sql = "if(short < long, array(places, long_places), array(long_places, places)) AS places"
    common_lines_df = (
        _join(short_lines_df, long_lines_df, ["long", "line"], spread_by="short")
        .groupBy(
            F.least("short", "long").alias("source"),
            F.greatest("short", "long").alias("doc"),
        )
        .agg(
            F.expr(
                f"collect_list(struct({positions_sql}, chars, is_boilerplate)) AS lines"
            )
        )
    )

    @F.arrow_udf("array<int>")
    def align(lines: pa.Array, sizes: pa.Array) -> pa.Array:
        positions = [
            _find_duplicate_positions(*pair, min_block_chars)
            for pair in zip(lines.to_pylist(), sizes.to_pylist())
        ]
        return pa.array(positions, pa.list_(pa.int32()))

    sizes = F.array("source.size", "doc.size")
    return _collect_positions_by_document(
        common_lines_df.withColumn("copied", align("lines", sizes)), "doc"
    )


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    """Run a salted sort-merge inner join. Both sides grow with the corpus, so neither is broadcast."""
    return salted_join(rows, table.hint("merge"), keys, "inner", spread_by=[spread_by])


def _collect_positions_by_document(matches_df: DataFrame, doc_column: str) -> DataFrame:
    positions_df = matches_df.select(
        F.col(doc_column).alias("doc"), F.explode_outer("copied").alias("at")
    ).dropna()
    return positions_df.groupBy("doc").agg(F.collect_set("at").alias("copied"))


def _find_duplicate_positions(
    lines: list[dict], sizes: list[int], min_block_chars: int
) -> list[int]:
    """Return the line positions to remove from the later of two documents, given their common lines and sizes."""

    def build_sequence(side: int) -> dict[int, int]:
        """Map positions to indices in `lines`, collapsing each gap to one placeholder that never matches."""
        common = {
            pos: index
            for index, line in enumerate(lines)
            for pos in line["places"][side]
        }
        gaps = {pos + 1: -1 - side for pos in (-1, *common) if pos + 1 < sizes[side]}
        return dict(sorted((gaps | common).items()))

    earlier = build_sequence(0)
    later = build_sequence(1)
    duplicate_positions = []
    positions = list(later)
    for block in find_common_blocks(list(earlier.values()), list(later.values())):
        block_lines = {positions[i]: lines[later[positions[i]]] for i in block}
        is_full_match = len(block) == sizes[0] == sizes[1]
        is_long = sum(line["chars"] for line in block_lines.values()) >= min_block_chars
        duplicate_positions += [
            pos
            for pos, line in block_lines.items()
            if is_full_match or is_long or line["is_boilerplate"]
        ]
    return duplicate_positions


def _remove_lines(text: str, positions: set[int]) -> tuple[str, int]:
    """Remove the lines at `positions` and blank lines within each run; return the text and removed count."""
    lines, removed_indices = text.split("\n"), set()
    non_blank_indices = [
        index for index, line in enumerate(lines) if line.strip(_WHITESPACE_CHARS)
    ]
    for is_duplicate, run in groupby(
        enumerate(non_blank_indices), lambda entry: entry[0] in positions
    ):
        if is_duplicate:
            block = [index for _, index in run]
            removed_indices.update(range(block[0], block[-1] + 1))
    return "\n".join(
        line for index, line in enumerate(lines) if index not in removed_indices
    ), len(removed_indices)
