"""Exact substring deduplication using a distributed sparse suffix array.

1. Select suffixes at content-defined anchors (see `suffixes`).
2. Drop suffixes with a unique prefix, which cannot match, before any text is shuffled.
3. Range-partition the rest by prefix into buckets of bounded size, using sampled splitters.
4. Sort each bucket with multikey quicksort to group its equal windows.
5. Compare windows across buckets where a duplicate could lie on the other side of a splitter.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.llm.columns import let, running, text_or_empty
from basketlift.llm.suffixes import SortedBucket, find_segments, anchor_prefix_length
from basketlift.llm.tables import join_lookup, limit_arrow_batches
from basketlift.operators.salting import broadcast_if_small, get_unused_column_name
from basketlift.sources.scratch import materialize

ROWS_PER_BUCKET = 50_000
# Caps the sample size and splitter count. Past this limit buckets grow; no suffix is dropped.
MAX_BUCKETS = 200_000

_SAMPLES_PER_BUCKET = 32
_SEGMENTS_PER_BATCH = 10_000
# The `place` column bit-packs an anchor with the offsets back to its segment's first and last window.
_OFFSET_BITS = 16
_OFFSET_MASK = 2**_OFFSET_BITS - 1
_SEGMENT_SCHEMA = "digest binary, start int, before int, copied boolean, segment binary, ticket long, bucket int"

Splitter = tuple[bytes, int]


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    window: int = 200,
    bucket_rows: int = ROWS_PER_BUCKET,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `window` bytes that occurs more than once.

    Adds `removed_spans`, the maximal removed ranges as end-exclusive byte offsets, and `kept_bytes`,
    which may begin or end mid-character. All occurrences are removed, including the first. Matches may
    overlap and may occur within a single document, but never span two documents.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows count
    as repeats of each other. The id is only used to salt heavily duplicated texts, and may be null or
    non-unique. The input may be empty.
    """
    if not 1 <= window <= _OFFSET_MASK:
        raise ValueError(f"window must be from 1 to {_OFFSET_MASK} bytes")
    limit_arrow_batches(docs.sparkSession)
    content = text_or_empty(text_column).cast("binary")
    digest = F.substring(F.unhex(F.sha2(content, 256)), 1, 12)
    corpus = docs.select(digest.alias("digest"), content.alias("text"))
    repeated_spans = _find_repeated_spans(corpus, window, bucket_rows)
    spans_by_text = repeated_spans.groupBy("digest").agg(
        F.collect_set(F.struct("start", "end")).alias("stretches")
    )
    merged_spans = spans_by_text.select(
        "digest", let(F.sort_array("stretches"), _merge_intervals)
    )

    spans_col = get_unused_column_name("runs", docs)
    spans = F.coalesce(F.col(spans_col), F.array())
    output_columns = {
        "removed_spans": spans,
        "kept_bytes": let(content, lambda text: _remove_byte_spans(text, spans)),
    }
    return (
        join_lookup(docs, digest, merged_spans, spans_col, F.col(id_column))
        .withColumns(output_columns)
        .drop(spans_col)
    )


def _find_repeated_spans(texts: DataFrame, window: int, bucket_rows: int) -> DataFrame:
    """Return (`digest`, `start`, `end`) spans that together cover each text's repeated windows."""
    candidates = materialize(_find_candidate_positions(texts, window))
    splitters = texts.sparkSession.sparkContext.broadcast(
        _sample_splitters(texts, candidates, window, bucket_rows)
    )
    segments = (
        _deduplicate_texts(texts)
        .join(candidates, "digest")
        .mapInArrow(
            lambda batches: _extract_segments(batches, window, splitters.value),
            _SEGMENT_SCHEMA,
        )
    )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["bucket"][0].as_py()
        return _find_repeats_in_bucket(
            bucket, window, splitters.value[max(bucket_id - 1, 0) : bucket_id + 1]
        )

    spans = materialize(
        segments.drop("ticket")
        .repartitionById(len(splitters.value) + 1, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            process_bucket, "digest binary, start int, end int, at_boundary binary"
        )
    )
    # Each bucket emits a boundary window once, so a count above one means a match in another bucket.
    bucket_count = F.count("*").over(Window.partitionBy("at_boundary"))
    cross_bucket = (
        spans.filter("at_boundary IS NOT NULL")
        .withColumn("reports", bucket_count)
        .filter("reports > 1")
    )
    return (
        spans.filter("at_boundary IS NULL")
        .union(cross_bucket.drop("reports"))
        .drop("at_boundary")
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    return texts.groupBy("digest").agg(
        F.first("text").alias("text"), (F.count("*") > 1).alias("copied")
    )


def _find_candidate_positions(texts: DataFrame, window: int) -> DataFrame:
    """Return, per `digest`, the packed positions (`places`) of suffixes whose prefix hash is not unique."""
    # Sort so that a retried task sees the same batches and sends each row to the same partition.
    sorted_texts = texts.sortWithinPartitions("digest")
    prefix_hashes = sorted_texts.mapInArrow(
        partial(_hash_prefixes, window=window), "digest binary, place long, lead long"
    )
    # The prefix hash (`lead`) is null if already known to repeat within its batch. Those rows need not
    # be colocated, which avoids hot keys.
    by_prefix = Window.partitionBy(F.coalesce("lead", F.xxhash64("digest", "place")))
    candidates = prefix_hashes.withColumn("met", F.count("*").over(by_prefix)).filter(
        "met > 1 OR lead IS NULL"
    )
    return candidates.groupBy("digest").agg(F.collect_set("place").alias("places"))


def _hash_prefixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    prefix_length = anchor_prefix_length(window)
    for batch in batches:
        rows, positions, hash_chunks = [], [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            for anchors, first_starts, last_starts in find_segments(text, window):
                prefixes = (
                    text[anchor : anchor + prefix_length] for anchor in anchors.tolist()
                )
                hash_chunks.append(
                    np.fromiter(map(xxhash.xxh3_64_intdigest, prefixes), np.uint64)
                )
                offsets = ((anchors - first_starts) << _OFFSET_BITS) + (
                    anchors - last_starts
                )
                positions.append((anchors << 2 * _OFFSET_BITS) + offsets)
                rows.append(row)
        if rows:
            digests = batch["digest"].take(
                np.repeat(rows, [len(chunk) for chunk in positions])
            )
            hashes = np.concatenate(hash_chunks).view(np.int64)
            order = np.argsort(hashes)
            seen_twice = np.zeros(len(hashes), bool)
            seen_twice[order[2:]] = hashes[order[2:]] == hashes[order[:-2]]
            columns = [
                digests,
                np.concatenate(positions),
                pa.array(hashes, mask=seen_twice),
            ]
            yield pa.record_batch(columns, ["digest", "place", "lead"])


def _sample_splitters(
    texts: DataFrame, candidates: DataFrame, window: int, bucket_rows: int
) -> list[Splitter]:
    """Pick evenly spaced splitters from a sample. `ticket` breaks ties, so equal suffixes can be split."""
    num_suffixes = candidates.agg(F.sum(F.size("places"))).first()[0] or 0
    num_buckets = min(math.ceil(num_suffixes / bucket_rows), MAX_BUCKETS)
    if num_buckets < 2:
        return []
    stride = max(1, num_suffixes // (num_buckets * _SAMPLES_PER_BUCKET))
    sampled_positions = F.filter(
        "places", lambda pos: F.pmod(F.xxhash64("digest", pos), F.lit(stride)) == 0
    )
    sampled_candidates = broadcast_if_small(
        candidates.withColumn("places", sampled_positions).filter("size(places) > 0")
    )
    sample = materialize(
        _deduplicate_texts(texts.join(sampled_candidates, "digest", "left_semi"))
        .join(sampled_candidates, "digest")
        .mapInArrow(
            lambda batches: _extract_segments(batches, window, []), _SEGMENT_SCHEMA
        )
        .selectExpr("substring(segment, before + 1) AS suffix", "ticket")
    )
    partitioned = sample.repartitionByRange(num_buckets, "suffix", "ticket").withColumn(
        "part", F.spark_partition_id()
    )
    lower_bounds = (
        partitioned.groupBy("part").agg(F.min(F.struct("suffix", "ticket"))).collect()
    )
    return sorted(
        (bytes(suffix), tiebreaker) for _, (suffix, tiebreaker) in lower_bounds
    )[1:]


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int, splitters: list[Splitter]
) -> Iterator[pa.RecordBatch]:
    """Yield the segment at each packed position, with the bucket its suffix is assigned to."""

    def iter_segments(
        digest: bytes, text: bytes, copied: bool, places: list[int]
    ) -> Iterator[tuple]:
        for packed in places:
            anchor = packed >> 2 * _OFFSET_BITS
            before = (packed >> _OFFSET_BITS) & _OFFSET_MASK
            segment = text[anchor - before : anchor - (packed & _OFFSET_MASK) + window]
            tiebreaker = xxhash.xxh32_intdigest(digest, anchor)
            bucket_id = bisect_right(splitters, (segment[before:], tiebreaker))
            yield digest, anchor - before, before, copied, segment, tiebreaker, bucket_id

    column_names = [column.split()[0] for column in _SEGMENT_SCHEMA.split(",")]
    column_types = [
        pa.binary(),
        pa.int32(),
        pa.int32(),
        pa.bool_(),
        pa.binary(),
        pa.int64(),
        pa.int32(),
    ]
    rows = (
        row
        for batch in batches
        for record in batch.to_pylist()
        for row in iter_segments(**record)
    )
    while chunk := list(islice(rows, _SEGMENTS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), column_types)), column_names
        )


def _find_repeats_in_bucket(
    bucket: pa.Table, window: int, boundaries: list[Splitter]
) -> pa.Table:
    """Return the span of each segment that repeats within the bucket, plus the bucket's boundary windows.

    A window can have a duplicate in another bucket only if its bytes from the anchor onward are a prefix
    of the splitter between the buckets.
    """
    start, before, is_duplicate = (
        bucket[name].to_numpy() for name in ("start", "before", "copied")
    )
    data = np.frombuffer(b"".join(bucket["segment"].to_pylist()), np.uint8)
    sorted_bucket = SortedBucket(
        data, pc.binary_length(bucket["segment"]).to_numpy(), before, window
    )
    boundary_lcp = np.zeros(len(bucket), int)
    for suffix, _ in boundaries:
        boundary_lcp = np.maximum(boundary_lcp, sorted_bucket.shared_with(suffix))

    def build_spans(
        rows: np.ndarray, max_offset, min_offset, boundary_bytes: pa.Array
    ) -> pa.Table:
        anchors = (start + before)[rows]
        bounds = [
            pa.array(bound, pa.int32())
            for bound in (anchors - max_offset, anchors - min_offset + window)
        ]
        columns = [bucket["digest"].take(rows), *bounds, boundary_bytes]
        return pa.table(columns, ["digest", "start", "end", "at_boundary"])

    # All windows of a segment overlap, so the two outermost repeated windows bound the span to remove.
    max_offsets = np.full(len(bucket), -1)
    min_offsets = np.full(len(bucket), window)
    span_tables = []
    for offset in range(before.max() + 1):
        rows, content_ids = sorted_bucket.equal_windows(offset)
        _, first_indices, inverse, counts = np.unique_all(content_ids)
        repeated = rows[(counts[inverse] > 1) | is_duplicate[rows]]
        max_offsets[repeated], min_offsets[repeated] = offset, np.minimum(
            min_offsets[repeated], offset
        )
        boundary_rows = rows[first_indices][
            boundary_lcp[rows[first_indices]] >= window - offset
        ]
        if len(boundary_rows):
            span_tables.append(
                build_spans(
                    boundary_rows,
                    offset,
                    offset,
                    pa.array(sorted_bucket.windows(boundary_rows, offset)),
                )
            )
    rows = np.flatnonzero(max_offsets >= 0)
    span_tables.append(
        build_spans(
            rows, max_offsets[rows], min_offsets[rows], pa.nulls(len(rows), pa.binary())
        )
    )
    return pa.concat_tables(span_tables).combine_chunks()


def _merge_intervals(ordered: Column) -> Column:
    """Merge adjacent or overlapping intervals in an array sorted by start."""

    def merge(running_max_end: Column) -> Column:
        def build_interval(first_index: Column, next_index: Column) -> Column:
            start = ordered[first_index]["start"]
            end = running_max_end[F.coalesce(next_index, F.size(ordered))]
            return F.struct(
                start.cast("long").alias("start"), end.cast("long").alias("end")
            )

        indices = F.sequence(F.lit(0), F.size(ordered) - 1)
        group_starts = F.filter(
            indices, lambda i: (i == 0) | (ordered[i]["start"] > running_max_end[i])
        )
        return let(
            group_starts,
            lambda starts: F.zip_with(
                starts, F.slice(starts, 2, F.size(starts)), build_interval
            ),
        )

    return let(running(ordered["end"], F.greatest), merge)


def _remove_byte_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`. `concat_ws` needs strings, and the casts preserve every byte."""

    def slice_gap(start: Column, end: Column) -> Column:
        return F.substr(
            content, start + 1, F.coalesce(end, F.length(content)) - start
        ).cast("string")

    return F.concat_ws(
        "", F.zip_with(F.array_prepend(spans["end"], 0), spans["start"], slice_gap)
    ).cast("binary")
