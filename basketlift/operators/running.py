"""Running sums and maxima that avoid processing a whole key in one task.

A plain window sorts each key in a single task. Here each key's rows are split into buckets along
the sort order: one window runs within each bucket, and a second window over the per-bucket
aggregates supplies the offset from the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.functions.timeline import HOUR, slot_start
from basketlift.sources.scratch import materialize

_BUCKETS_PER_LOG_UNIT = 1000


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    A column `x` in `sums` adds `x_before` (0 on the first row) and the key's `x_total`. A column in
    `maxima` adds `x_before` (null on the first row). `order_by` must be unique within a key, and
    `bucket` must be non-decreasing in that order. Null keys are grouped like any other key.
    """
    rows = rows.withColumn("_cell", F.struct(*keys, bucket.alias("_bucket")))
    bucket_aggs = rows.groupBy("_cell").agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.max(name).alias(name) for name in maxima],
    )
    key_window = Window.partitionBy(*[F.col("_cell")[key] for key in keys]).orderBy(
        "_cell._bucket"
    )
    preceding_buckets = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = bucket_aggs.select(
        "_cell",
        *[F.sum(name).over(preceding_buckets).alias(f"{name}_before") for name in sums],
        *[F.sum(name).over(all_buckets).alias(f"{name}_total") for name in sums],
        *[
            F.max(name).over(preceding_buckets).alias(f"{name}_before")
            for name in maxima
        ],
    )

    preceding_rows = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = {}
    for name in sums:
        sum_in_bucket = F.coalesce(F.sum(name).over(preceding_rows), F.lit(0))
        running_cols[f"{name}_before"] = (
            F.coalesce(f"{name}_before", F.lit(0)) + sum_in_bucket
        )
    for name in maxima:
        running_cols[f"{name}_before"] = F.greatest(
            f"{name}_before", F.max(name).over(preceding_rows)
        )
    return rows.join(bucket_offsets, "_cell").withColumns(running_cols).drop("_cell")


def running_by_value(
    rows: DataFrame, keys: Sequence[str], value: str, **weights: Column
) -> DataFrame:
    """Return the cumulative distribution of a numeric column per key, with one row per distinct value.

    Each weight `w` is summed at the value (`w`), below it (`w_before`) and overall (`w_total`).
    Ties are aggregated before the shuffle, and the buckets are 0.1% wide on a log scale, so neither
    a frequent value nor a long tail causes skew. Nulls sort first.
    """
    value_totals = rows.groupBy(*keys, value).agg(
        *[F.sum(w).alias(name) for name, w in weights.items()]
    )
    numeric_value = F.col(value).cast("double")
    signed_log = F.signum(numeric_value) * F.log1p(F.abs(numeric_value))
    # The logarithm of a finite double is below 710, so the cap puts NaN in the last bucket.
    bucket = F.floor(F.least(signed_log, F.lit(710.0)) * _BUCKETS_PER_LOG_UNIT)
    return running(value_totals, keys, [value], bucket, sums=list(weights))


def state_at(
    probes: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """As-of join each probe to the sums and maxima of its key's changes up to its timestamp, inclusive.

    Both sides hold the timestamp in `at`. They are unioned into one timeline, so the cost is
    proportional to the sum of their sizes rather than the product. `probes` is read twice.
    """
    probe_times = probes.select(*keys, "at", F.lit(True).alias("_asked"))
    events = materialize(
        changes.unionByName(probe_times, allowMissingColumns=True)
        .groupBy(*keys, "at")
        .agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums],
            *[F.max(name).alias(name) for name in (*maxima, "_asked")],
        )
    )
    hour_bucket = slot_start(F.col("at"), HOUR)
    timeline = running(events, keys, ["at"], hour_bucket, sums=sums, maxima=maxima)
    states = timeline.filter("_asked").select(
        *keys,
        "at",
        *[(F.col(f"{name}_before") + F.col(name)).alias(name) for name in sums],
        *[F.greatest(f"{name}_before", name).alias(name) for name in maxima],
    )
    return probes.join(states, [*keys, "at"])
