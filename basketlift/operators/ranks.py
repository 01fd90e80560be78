"""Exact order statistics of large groups, computed from counts per distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.operators.running import running_by_value
from basketlift.operators.salting import lookup_join, is_broadcastable, salted_join
from basketlift.sources.scratch import materialize_table

MAX_PER_FEATURE_JOINS = 4

_LOOKUP_COLUMNS = ("_value", "_key")


def compute_percentile_ranks(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Rank numeric features within each key. The percentile rank of feature `i` is `point[i] / scale[i]`.

    Ties get their average rank and nulls get 0. Both arrays hold integers (twice the rank and twice the
    number of values) so that downstream comparisons can be exact. Up to `MAX_PER_FEATURE_JOINS` features
    are joined one at a time, so a low-cardinality feature needs no shuffle; beyond that, all features use
    a single join. Hot values, such as zero spend, are salted. `df` is read more than once.
    """
    values = [F.col(name).cast("double") for name in features]
    unpivoted = df.select(
        *keys, F.posexplode(F.array(*values)).alias("_axis", "_value")
    )
    value_counts = running_by_value(
        unpivoted,
        [*keys, "_axis"],
        "_value",
        tied=F.col("_value").isNotNull().cast("long"),
    )
    ranks = materialize_table(
        _add_lookup_columns(value_counts, keys, F.col("_value")).select(
            "_axis",
            *_LOOKUP_COLUMNS,
            F.expr("if(tied = 0, 0, 2 * tied_before + tied + 1) AS _point"),
            F.expr("greatest(2 * tied_total, 1) AS _scale"),
        )
    )
    if len(features) > MAX_PER_FEATURE_JOINS:
        return _lookup_ranks_in_single_join(df, keys, F.array(*values), ranks)
    ranked, axes = df, range(len(features))
    for axis in axes:
        axis_ranks = ranks.filter(f"_axis = {axis}").drop("_axis")
        renamed_ranks = axis_ranks.toDF(
            *_LOOKUP_COLUMNS, f"_point{axis}", f"_scale{axis}"
        )
        keyed = _add_lookup_columns(ranked, keys, values[axis])
        ranked = _join_ranks(
            keyed, renamed_ranks, _LOOKUP_COLUMNS, spread_by=df.columns
        )
    array_cols = [
        F.array(*[f"_{name}{axis}" for axis in axes]).alias(name)
        for name in ("point", "scale")
    ]
    return ranked.select(*df.columns, *array_cols)


def _join_ranks(
    df: DataFrame, ranks: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    # Ranks compress so well that files under Spark's broadcast threshold can still exhaust driver memory.
    join = lookup_join if is_broadcastable(ranks) else salted_join
    return join(df, ranks, on, "inner", spread_by=spread_by)


def _add_lookup_columns(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Add `_LOOKUP_COLUMNS`, which are never null and so act as null-safe join keys.

    The value comes first and stays outside the struct, because Spark's fast sort needs a primitive first key.
    """
    key = F.struct(*keys, value.isNull().alias("_is_null"))
    return df.withColumn("_key", key).withColumn(
        "_value", F.coalesce(value, F.lit(0.0))
    )


def _lookup_ranks_in_single_join(
    df: DataFrame, keys: Sequence[str], values: Column, ranks: DataFrame
) -> DataFrame:
    # Materialize the row ids so that they stay stable across task retries.
    with_row_id = materialize_table(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    unpivoted = with_row_id.select(
        "_row", *keys, F.posexplode(values).alias("_axis", "_value")
    )
    keyed = _add_lookup_columns(unpivoted, keys, F.col("_value")).select(
        "_row", "_axis", *_LOOKUP_COLUMNS
    )
    return (
        _join_ranks(keyed, ranks, [*_LOOKUP_COLUMNS, "_axis"], spread_by=["_row"])
        .groupBy("_row")
        .agg(
            F.expr("sort_array(collect_list(struct(_axis, _point, _scale))) AS _ranks")
        )
        .join(with_row_id, "_row")
        .select(
            *df.columns,
            F.col("_ranks._point").alias("point"),
            F.col("_ranks._scale").alias("scale"),
        )
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact `median` of each key's non-null values, averaging the middle two for even counts."""
    value_counts = running_by_value(
        df.dropna(subset=[value_col]), keys, value_col, tied=F.lit(1)
    )
    middle_values = value_counts.filter(
        "2 * tied_before <= tied_total AND tied_total <= 2 * (tied_before + tied)"
    )
    return middle_values.groupBy(*keys).agg(
        F.avg(value_col).cast("double").alias("median")
    )


def compute_roc_auc(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Return each key's `auc`: the probability that a positive outscores a negative, counting ties as half."""
    is_positive = F.col(label_col).cast("long")
    score_counts = running_by_value(
        df, keys, score_col, hits=is_positive, misses=1 - is_positive
    )
    concordant_pairs = F.expr("sum(hits * (misses_before + misses / 2))")
    total_pairs = F.expr("double(sum(hits)) * sum(misses)")
    return score_counts.groupBy(*keys).agg(
        F.try_divide(concordant_pairs, total_pairs).alias("auc")
    )
