"""Substring deduplication by matching texts against the suffix automata of reference shards.

Matching every text against every shard would be quadratic in the corpus size, so anchors (see
`minimizers`) are used as blocking keys to find candidates. Only the automata confirm a match.

1. Segments are grouped by anchor. The first occurrence of each variant in a group is a *reference*.
2. References are partitioned into shards of bounded size, and every later segment is routed as a *probe* to
   the shards that hold earlier occurrences of its anchor. Adjacent segments are merged into one excerpt.
3. Tasks build a word-level automaton for each shard. The most heavily probed automata are broadcast, up to
   the size limit; the others are built in the tasks that their probes are shuffled to.
4. The probes are streamed through the automata. Their matching statistics give the maximal spans of at least
   one window, which are removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.llm.arrays import IS_SPACE
from basketlift.llm.automata import ReferenceShard
from basketlift.llm.columns import text_or_empty
from basketlift.llm.minimizers import find_segments, salt_hot_anchors
from basketlift.llm.tables import (
    join_lookup,
    document_key,
    limit_arrow_batches,
    with_struct_fields,
)
from basketlift.operators.reduction import prefiltered_join
from basketlift.operators.salting import (
    repartition_without_coalescing,
    lookup_join,
    get_unused_column_name,
)
from basketlift.sources.scratch import materialize, materialize_table
from basketlift.sources.tally import ObservedMetrics

WORDS_PER_SHARD = 2**15
# The driver and every Python worker hold a copy of the broadcast automata.
BROADCAST_BYTES = 8 * 2**20
# A segment probes every earlier variant of its anchor up to this limit; above it, windows are routed individually.
HOT_ANCHOR_THRESHOLD = 8
# Words per block when sharding long texts, and words per task when splitting a hot shard's probes.
BLOCK_WORDS = 2**12
TASK_WORDS = 2**18

_PHRASE_WINDOW_RATIO = 0.4
_MIN_BYTES_PER_WORD = 24
_DOCUMENT_KEYS = ("doc", "version")
_LOCATION_KEYS = (*_DOCUMENT_KEYS, "start")
_SEGMENT_SCHEMA = "doc long, version long, start long, size long, anchor long, variant long, is_crowded boolean"
_SPAN_SCHEMA = "doc long, version long, start long, end long"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    shard_words: int = WORDS_PER_SHARD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one, so a passage's first
    occurrence is kept. Words are split on ASCII whitespace and compared exactly. Windows are evaluated on the
    original input and never cross documents. `shard_words` affects performance only, never the result.

    Adds `removed_spans` (maximal ranges of word offsets, end exclusive), `n_removed` (the number of words
    removed) and `clean_text` (the remaining words with their original whitespace).

    A null text is treated as empty, a text shorter than the window is unchanged, and a very long one is split
    across shards. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id
    and text are treated as one document and get the same result. The input may be empty.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be at least 1")
    limit_arrow_batches(docs.sparkSession)
    key = document_key(id_column, text_column)
    text = text_or_empty(text_column)
    has_duplicate_ids = (
        not docs.groupBy(key["id"]).count().filter("count > 1").isEmpty()
    )
    # Skip the text hash when ids are unique, since it would take up a fifth of each shuffled row.
    key = (
        key
        if has_duplicate_ids
        else F.struct(key["id"].alias("id"), F.lit(0).cast("long").alias("hash"))
    )
    corpus = docs.select(key["id"], key["hash"], text.cast("binary")).toDF(
        *_DOCUMENT_KEYS, "text"
    )
    corpus = (
        materialize_table(corpus.dropDuplicates(_DOCUMENT_KEYS))
        if has_duplicate_ids
        else corpus
    )

    spans = _merge_intervals(
        _find_repeated_spans(
            *_assign_excerpts_to_shards(
                corpus, _build_routes(corpus, window), shard_words
            ),
            window,
        )
    )
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end")))
    )
    spans_lookup = spans_by_doc.toDF("id", "hash", "spans").select(
        F.struct("id", "hash"), "spans"
    )

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                doc_spans and _remove_word_spans(doc_text, doc_spans)
                for doc_text, doc_spans in rows
            ],
            pa.binary(),
        )

    spans_column = get_unused_column_name("spans", docs)
    joined_df = join_lookup(docs, key, spans_lookup, spans_column, F.col(id_column))
    removed_spans = F.coalesce(spans_column, F.array())
    # Texts without repeated spans stay in the JVM and are not serialised to Python.
    clean_text = remove_spans(
        F.when(F.col(spans_column).isNotNull(), text.cast("binary")), spans_column
    ).cast("string")
    n_removed = F.aggregate(
        removed_spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    output_fields = F.struct(
        removed_spans.alias("removed_spans"),
        n_removed.alias("n_removed"),
        F.coalesce(clean_text, text).alias("clean_text"),
    )
    return with_struct_fields(joined_df, output_fields).drop(spans_column)


def _build_routes(corpus: DataFrame, window: int) -> DataFrame:
    """Return segments with an `is_reference` flag and `holders`, the blocks of the references to probe."""
    full_texts = corpus.withColumn("start", F.lit(0))
    phrase_routes = _route_segments(
        full_texts, window, math.ceil(_PHRASE_WINDOW_RATIO * window)
    )
    window_routes = _route_segments(
        _with_span_text(corpus, _merge_intervals(phrase_routes.filter("is_unsettled"))),
        window,
        window,
    )
    return phrase_routes.union(window_routes)


def _route_segments(excerpts: DataFrame, window: int, phrase_words: int) -> DataFrame:
    """Split excerpts into segments and route them in a single shuffle.

    A repeated variant only needs to probe its first occurrence. The first occurrence may share windows with any
    earlier variant of its anchor, and is flagged `is_unsettled` if there are too many variants to probe.
    """
    # Sort so that a retried task gets the same batches and therefore routes each row the same way.
    segments = excerpts.sortWithinPartitions(*_LOCATION_KEYS).mapInArrow(
        partial(_extract_segments, window=window, phrase_words=phrase_words),
        _SEGMENT_SCHEMA,
    )
    by_anchor = "PARTITION BY anchor"
    by_variant = "PARTITION BY anchor, variant"
    location = "struct(doc, version, start)"
    first_if_not_hot = "if(is_first AND NOT is_crowded, first, NULL)"
    candidates = (
        segments.selectExpr("*", f"count(*) OVER ({by_anchor}) AS company")
        .filter("company > 1 OR is_crowded")
        .selectExpr(
            "*",
            f"min({location}) OVER ({by_variant}) AS first",
            f"count(*) OVER ({by_variant}) > 1 AS is_repeated",
        )
        .withColumn("is_first", F.expr(f"first = {location}"))
        .withColumn("variants", F.expr(f"sum(int(is_first)) OVER ({by_anchor})"))
        .withColumn(
            "is_crowded",
            F.expr(
                f"max(is_crowded) OVER ({by_anchor}) OR variants > {HOT_ANCHOR_THRESHOLD}"
            ),
        )
        .withColumn(
            "firsts", F.expr(f"collect_list({first_if_not_hot}) OVER ({by_anchor})")
        )
    )
    references = F.expr(
        "if(is_first, filter(firsts, other -> other < first), array(first))"
    )
    routes = candidates.select(
        *_LOCATION_KEYS,
        F.expr(f"start + size + {window - 1} AS end"),
        F.expr(
            "is_first AND (is_repeated OR exists(firsts, other -> other > first)) AS is_reference"
        ),
        F.transform(
            references, lambda ref: _block_key(*[ref[name] for name in _LOCATION_KEYS])
        ).alias("holders"),
        F.expr("is_first AND is_crowded AS is_unsettled"),
    )
    return materialize_table(routes)


def _assign_excerpts_to_shards(
    corpus: DataFrame, routes: DataFrame, shard_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the reference and probe excerpts per `shard` and `task`, and the hottest shards by descending load."""
    block_key = _block_key(*map(F.col, _LOCATION_KEYS))
    target_blocks = F.array_prepend("holders", F.when(F.col("is_reference"), block_key))
    intervals = (
        routes.repartition(*_DOCUMENT_KEYS)
        .select(
            *_LOCATION_KEYS,
            "end",
            block_key.alias("block"),
            F.posexplode(target_blocks).alias("n", "holder"),
        )
        .filter("holder IS NOT NULL")
        .withColumn("is_reference", F.col("n") == 0)
    )
    spans = _merge_intervals(intervals, "block", "holder", "is_reference")
    metrics = ObservedMetrics(
        spans, words=F.expr("sum(if(is_reference, end - start, 0))")
    )
    spans = materialize(metrics.rows)
    n_shards = math.ceil((metrics["words"] or 1) / shard_words)
    spans = _merge_intervals(
        spans.withColumn("shard", F.pmod("holder", F.lit(n_shards))),
        "block",
        "shard",
        "is_reference",
    )

    shard_load = materialize(
        spans.groupBy("shard").agg(
            F.expr("sum(if(is_reference, 0, end - start)) AS words")
        )
    )
    max_broadcast_shards = BROADCAST_BYTES // (_MIN_BYTES_PER_WORD * shard_words)
    hot_shards = [
        row.shard
        for row in shard_load.orderBy(F.desc("words"), "shard").take(
            max_broadcast_shards
        )
    ]
    task_counts = shard_load.selectExpr(
        "shard", f"ceil(words / {TASK_WORDS}) AS tasks"
    ).filter("tasks > 1")
    task_expr = "explode(if(is_reference, sequence(0, tasks - 1), array(pmod(xxhash64(block), tasks)))) AS task"
    joined_df = lookup_join(
        spans, task_counts, ["shard"], "left", spread_by=_LOCATION_KEYS
    ).fillna({"tasks": 1})
    excerpts = _with_span_text(
        corpus,
        joined_df.selectExpr(
            *_LOCATION_KEYS, "end", "is_reference", "shard", task_expr
        ),
    )
    return materialize_table(excerpts), hot_shards


def _find_repeated_spans(
    excerpts: DataFrame, hot_shards: list[int], window: int
) -> DataFrame:
    """Return the spans of probe excerpts that occur at an earlier location in their shard's references."""
    serialised = _build_broadcast_automata(
        excerpts.filter("is_reference AND task = 0"), hot_shards
    )
    automata = excerpts.sparkSession.sparkContext.broadcast(serialised)
    is_broadcast = F.col("shard").isin(list(serialised))

    def match(
        shard: ReferenceShard, probes: pa.Table | pa.RecordBatch
    ) -> pa.RecordBatch:
        return pa.record_batch(
            list(shard.repeats(*_unpack_excerpts(probes), window).T),
            [*_LOCATION_KEYS, "end"],
        )

    def match_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in batch["shard"].unique():
                shard = ReferenceShard.from_bytes(automata.value[shard_id.as_py()])
                yield match(shard, batch.filter(pc.equal(batch["shard"], shard_id)))

    def build_and_match(group: pa.Table) -> pa.Table:
        shard = ReferenceShard.of(
            *_unpack_excerpts(group.filter(group["is_reference"]))
        )
        return pa.table(match(shard, group.filter(pc.invert(group["is_reference"]))))

    broadcast_matches = excerpts.filter(
        is_broadcast & ~F.col("is_reference")
    ).mapInArrow(match_broadcast, _SPAN_SCHEMA)
    shuffled = repartition_without_coalescing(
        excerpts.filter(~is_broadcast), "shard", "task"
    ).groupBy("shard", "task")
    return broadcast_matches.union(shuffled.applyInArrow(build_and_match, _SPAN_SCHEMA))


def _build_broadcast_automata(
    references: DataFrame, shards: list[int]
) -> dict[int, bytes]:
    """Return serialised automata for the longest prefix of `shards` that fits within `BROADCAST_BYTES`."""

    def build_automaton(group: pa.Table) -> pa.Table:
        serialised = ReferenceShard.of(*_unpack_excerpts(group)).to_bytes()
        return pa.table({"shard": group["shard"][:1], "automaton": [serialised]})

    by_shard = repartition_without_coalescing(
        references.filter(F.col("shard").isin(shards)), "shard"
    ).groupBy("shard")
    automata = materialize(
        by_shard.applyInArrow(build_automaton, "shard long, automaton binary")
    )
    sizes = dict(automata.select("shard", F.octet_length("automaton")).collect())
    cumulative_sizes = accumulate(sizes[shard] for shard in shards)
    broadcast_shards = [
        shard
        for shard, total in zip(shards, cumulative_sizes)
        if total <= BROADCAST_BYTES
    ]
    return dict(automata.filter(F.col("shard").isin(broadcast_shards)).collect())


def _block_key(doc: Column, version: Column, start: Column) -> Column:
    return F.xxhash64(doc, version, F.floor(start / BLOCK_WORDS))


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping intervals, grouped by document and `keys`."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS, *keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens",
            F.when(
                prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")
            ),
        )
        .withColumn("opens", F.max("opens").over(window_spec))
        .groupBy(*_DOCUMENT_KEYS, *keys, F.col("opens").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def _with_span_text(corpus: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the `text` of each word span from `start` to `end`. Texts without a span are not shuffled."""

    @F.arrow_udf("array<binary>")
    def slice_texts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        excerpts = map(
            _extract_excerpts, *[column.to_pylist() for column in (texts, starts, ends)]
        )
        return pa.array(excerpts, pa.list_(pa.binary()))

    def explode_excerpts(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("text", slice_texts("text", "run.start", "run.end"))
            .select(*_DOCUMENT_KEYS, F.inline_outer(F.arrays_zip("run", "text")))
            .select(*_DOCUMENT_KEYS, "run.*", "text")
        )

    span_struct = F.struct(spans.drop(*_DOCUMENT_KEYS).columns)
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(span_struct).alias("run")
    )
    return prefiltered_join(corpus, spans_by_doc, _DOCUMENT_KEYS, explode_excerpts)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int, phrase_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, locations = _unpack_excerpts(batch)
        salt = xxhash.xxh3_64_intdigest(locations.tobytes())
        segments = salt_hot_anchors(
            find_segments(texts, window, phrase_words), HOT_ANCHOR_THRESHOLD, salt
        )
        doc, version, offset = locations[segments.text].T
        hash_columns = {
            "anchor": segments.anchor.view(np.int64),
            "variant": segments.variant.view(np.int64),
        }
        location_columns = {
            "doc": doc,
            "version": version,
            "start": offset + segments.start,
            "size": segments.size,
        }
        yield pa.record_batch(
            {**location_columns, **hash_columns, "is_crowded": segments.is_crowded}
        )


def _unpack_excerpts(
    excerpts: pa.Table | pa.RecordBatch,
) -> tuple[list[bytes], np.ndarray]:
    return excerpts["text"].to_pylist(), np.column_stack(
        [excerpts[name].to_numpy() for name in _LOCATION_KEYS]
    )


def _extract_excerpts(text: bytes, starts: list[int], ends: list[int]) -> list[bytes]:
    words = text.split()
    return [b" ".join(words[start:end]) for start, end in zip(starts, ends)]


def _remove_word_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove each word span and its trailing whitespace, or its leading whitespace if it ends the text."""
    is_space = np.r_[True, IS_SPACE[np.frombuffer(text, np.uint8)]]
    word_starts = np.r_[np.flatnonzero(is_space[:-1] > is_space[1:]), len(text)]
    boundaries = [
        0,
        *word_starts[[span[field] for span in spans for field in ("start", "end")]],
        len(text),
    ]
    clean_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return clean_text.rstrip() if boundaries[-2] == len(text) else clean_text
