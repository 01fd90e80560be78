"""Equal-width histograms as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators.salting import broadcast_if_small

# Float tolerances for treating a range as a single value, and a value as on a bin edge (in bin widths).
_ZERO_RANGE_TOLERANCE = 1e-12
_BIN_EDGE_TOLERANCE = 1e-9


def compute_histograms(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Return each key's `count` per 1-based `bin` between `range_low` and `range_high`, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A key with a single
    distinct value gets a range of width 1 centred on it. `df` is read twice.
    """
    padding = F.when(
        F.max(value_col) - F.min(value_col) <= _ZERO_RANGE_TOLERANCE, 0.5
    ).otherwise(0.0)
    ranges = broadcast_if_small(
        df.groupBy(*keys).agg(
            (F.min(value_col) - padding).alias("range_low"),
            (F.max(value_col) + padding).alias("range_high"),
        )
    )
    bin_position = (
        F.expr(f"({value_col} - range_low) / (range_high - range_low)") * num_bins
    )
    bin_counts = [F.count_if(F.col("_bin") == index) for index in range(num_bins)]
    return (
        df.join(ranges, list(keys))
        .withColumn(
            "_bin",
            F.least(F.floor(bin_position + _BIN_EDGE_TOLERANCE), F.lit(num_bins - 1)),
        )
        .groupBy(*ranges.columns)
        .agg(F.array(*bin_counts).alias("_counts"))
        .select("*", F.posexplode("_counts").alias("_bin", "count"))
        .selectExpr(*keys, "_bin + 1 AS bin", "range_low", "range_high", "count")
    )
