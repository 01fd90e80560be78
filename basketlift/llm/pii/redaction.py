"""PII detection and redaction in a single pass of SQL expressions, with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.llm.columns import let, running, text_or_empty
from basketlift.llm.pii.candidates import candidates
from basketlift.llm.pii.features import features
from basketlift.llm.pii.model import SpanModel
from basketlift.llm.tables import with_struct_fields
from basketlift.operators.salting import get_unused_column_name

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def redact_pii(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add `pii_spans`, sorted by position, and `redacted_text`, with each span replaced by a tag like `[EMAIL]`.

    A span has a `kind`, `start` and `end` (code points, end exclusive), a calibrated `probability`, and
    a `base` flag. Base spans are well-formed e-mail addresses, IPv4 addresses, card numbers and international
    phone numbers, and are always kept. Any other candidate must meet the threshold for its kind, and is
    dropped if it overlaps a base span or is contained in another span. Overlapping spans share one tag.

    A null text is treated as empty and has no spans. Rows are processed independently, so ids may be
    null or duplicated, and an empty input gives an empty result.
    """
    text = text_or_empty(text_column)
    candidates_column = get_unused_column_name("candidates", docs)
    featurized = F.transform(
        candidates(text), lambda c: c.withField("f", F.when(~c["base"], features(c)))
    )
    scored = F.expr(
        f"transform({candidates_column}, c -> struct(c.kind AS kind, c.start AS start, c.end AS end, c.base AS base,"
        f" if(c.base, 1D, transform(array(c.f), f -> {model.probability_sql})[0]) AS probability))"
    )
    thresholds = F.map_from_arrays(
        F.lit(list(model.thresholds)), F.lit(list(model.thresholds.values()))
    )
    accepted = F.filter(
        scored, lambda span: span["probability"] >= thresholds[span["kind"]]
    )
    spans = let(
        let(_sort_spans(accepted), _drop_spans_overlapping_base), _drop_contained_spans
    )
    spans_df = with_struct_fields(
        docs.withColumn(candidates_column, featurized),
        F.struct(spans.alias("pii_spans")),
    ).drop(candidates_column)
    return spans_df.withColumn("redacted_text", _redact_spans(text, F.col("pii_spans")))


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, breaking ties by longest first, then base first, then highest probability."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            -span["end"],
            ~span["base"],
            -span["probability"],
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _drop_spans_overlapping_base(spans: Column) -> Column:
    """Drop non-base spans that overlap a base span.

    Starts are subtracted from the maximum int so that a reverse running maximum finds the next base span.
    """
    max_int = 2**31 - 1
    base_ends = F.transform(
        spans, lambda span: F.when(span["base"], span["end"]).otherwise(0)
    )
    inverted_starts = F.transform(
        spans, lambda span: F.when(span["base"], max_int - span["start"]).otherwise(0)
    )
    base_bounds = F.array(
        running(base_ends, F.greatest),
        F.reverse(running(F.reverse(inverted_starts), F.greatest)),
    )

    def drop_overlapping(bounds: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return span["base"] | (
                (bounds[0][index] <= span["start"])
                & (span["end"] <= max_int - bounds[1][index])
            )

        return F.filter(spans, should_keep)

    return let(base_bounds, drop_overlapping)


def _drop_contained_spans(spans: Column) -> Column:
    def drop_contained(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, index: span["base"] | (span["end"] > max_ends[index])
        )

    return let(running(spans["end"], F.greatest), drop_contained)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. The text is sliced as UTF-32 so that code point lookups need no scan."""

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(slice_text(max_ends[index], span["start"]), tag),
            )

        return F.concat_ws(
            "",
            F.transform(spans, render_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    running_max_ends = running(spans["end"], F.greatest)
    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            running_max_ends,
            lambda max_ends: build_redacted_text(utf32_bytes, max_ends),
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(redacted)
