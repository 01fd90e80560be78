"""Point-in-interval range joins and merging of intervals into periods (sessionization)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlift.functions.timeline import slot_start
from basketlift.operators.salting import (
    broadcast_if_small,
    hint_shuffle_hash,
    fan_out_join,
)

MAX_DIRECT_JOIN_SPANS = 64
MAX_DIRECT_JOIN_POINTS = 50_000

_ROWS_PER_SALT = 2048
# The largest power of four that does not exceed the span length.
_BIN_WIDTH_SQL = "shiftleft(1L, int((length(bin(closes - opens + 1)) - 1) div 2) * 2)"


def join_points_to_spans(
    points: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join points to spans on `keys` and the time range `opens <= at <= closes`.

    The result has the point columns plus the spans' payload columns (all but the keys and bounds).
    A point that matches several spans with the same payload may be returned once or several times.

    Keys with few points and spans use an equi-join followed by a range filter. Skewed keys use a
    binned range join instead, so their cost scales with the number of matches.
    """
    keys = list(keys)
    spans = spans.filter("opens <= closes")
    payload_cols = [
        name for name in spans.columns if name not in (*keys, "opens", "closes")
    ]
    output_cols = [*points.columns, *payload_cols]

    def join_directly(points_df: DataFrame, spans_df: DataFrame) -> DataFrame:
        joined = points_df.join(hint_shuffle_hash(spans_df), keys)
        return joined.filter("at BETWEEN opens AND closes").select(*output_cols)

    spans_with_width = spans.withColumn("_width", F.expr(_BIN_WIDTH_SQL))
    skewed_keys = (
        spans_with_width.select(*keys, "_width")
        .union(points.selectExpr(*keys, "NULL"))
        .groupBy(*keys)
        .agg(
            F.expr("bit_or(_width) AS _widths"),
            F.expr(
                f"count(_width) > {MAX_DIRECT_JOIN_SPANS} OR count(*) > {MAX_DIRECT_JOIN_POINTS} AS _crowded"
            ),
        )
        .filter("_crowded AND _widths > 0")
    )
    if skewed_keys.isEmpty():
        return join_directly(points, spans)
    skewed_keys = broadcast_if_small(skewed_keys)
    direct_matches = join_directly(
        *[df.join(skewed_keys, keys, "left_anti") for df in (points, spans)]
    )
    binned_matches = _join_by_bin(
        points.join(skewed_keys, keys),
        spans_with_width.join(skewed_keys, keys),
        keys,
        payload_cols,
    )
    return direct_matches.union(binned_matches.select(*output_cols))


def _join_by_bin(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    payload_cols: Sequence[str],
) -> DataFrame:
    """Range-join by exploding each span into the bins of size `_width` it overlaps (at most five).

    A bin is never wider than its spans, so each span covers a prefix or a suffix of the bin, and spans
    with the same payload aggregate into one row. Each point probes one bin per set bit in `_widths`.
    """
    bin_keys = [*keys, "_width", "_slot"]
    width = F.col("_width")
    first_bin, last_bin = (
        slot_start(F.col(bound), width) for bound in ("opens", "closes")
    )
    bin_index = (
        spans.withColumn("_slot", F.explode(F.sequence(first_bin, last_bin, width)))
        .groupBy(*bin_keys, *payload_cols)
        .agg(
            F.expr("max(if(opens < _slot, closes, NULL)) AS _until"),
            F.expr("min(if(opens >= _slot, opens, NULL)) AS _from"),
        )
    )
    probes = (
        points.withColumn("_width", F.explode(F.lit([4**power for power in range(32)])))
        .filter("(_width & _widths) > 0")
        .withColumn("_slot", slot_start(F.col("at"), width))
    )
    candidates = fan_out_join(
        probes, bin_index, bin_keys, "inner", piece_rows=_ROWS_PER_SALT
    )
    return candidates.filter("at <= _until OR at >= _from")


def assign_merged_periods(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add the `period_opens` and `period_closes` of the merged period that contains each span.

    `opens` and `closes` are integers. A span extends a period if it starts at most `gap` after the
    period's running end. Spans that start in the same bin of width `gap` always share a period, so
    they are pre-aggregated and the window processes at most one row per key and bin.
    `spans` is scanned twice.
    """
    spans = spans.withColumn("_slot", F.expr(f"opens - pmod(opens, {gap})"))
    bins = spans.groupBy(*keys, "_slot").agg(
        F.min("opens").alias("opens"), F.max("closes").alias("closes")
    )
    time_window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max("closes").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    extends_period = F.coalesce(F.col("opens") <= previous_max_end + gap, F.lit(False))
    period_window = Window.partitionBy(*keys, "period_opens")
    periods = (
        bins.withColumn("period_opens", F.when(~extends_period, F.col("opens")))
        .withColumn("period_opens", F.max("period_opens").over(time_window))
        .withColumn("period_closes", F.max("closes").over(period_window))
        .drop("opens", "closes")
    )
    return spans.join(periods, [*keys, "_slot"]).drop("_slot")
