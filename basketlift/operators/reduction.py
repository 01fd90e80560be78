"""Semi-join reduction: drop a large table's non-matching rows at scan time.

A small key set is broadcast. A large one is summarized in Spark's runtime Bloom filter, which has a
bounded size, no false negatives and a false positive rate of about 1%. Only the rows that pass the
filter are shuffled for the exact join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.operators.salting import (
    salted_join,
    prepare_join_side,
    get_unused_column_name,
)
from basketlift.session import configured
from basketlift.sources.scratch import materialize_table
from basketlift.sources.tally import ObservedMetrics

BITS_PER_KEY = 10
# Enough for 54 million keys. Beyond that, more false positives reach the exact join.
MOST_FILTER_BYTES = 64 * 2**20

_BLOOM_FILTER_CONF_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column `keys_df`, without shuffling the other rows.

    Duplicate keys do not duplicate rows, and null keys never match. If `keys_df` is too large to broadcast,
    the result is materialized and hot keys are salted.
    """
    (key,) = keys_df.columns
    keys_df, is_small = prepare_join_side(keys_df)
    if is_small:
        return rows.join(F.broadcast(keys_df), key, "left_semi")

    count_col = get_unused_column_name("listed", keys_df)
    metrics = ObservedMetrics(
        keys_df.groupBy(key).agg(F.count(key).alias(count_col)), keys=F.count("*")
    )
    # Spark builds a Bloom filter only from a scan with a predicate. This one drops the null key.
    distinct_keys = (
        materialize_table(metrics.rows).filter(F.col(count_col) > 0).drop(count_col)
    )
    filtered = salted_join(
        rows,
        distinct_keys.hint("merge"),
        [key],
        "left_semi",
        spread_by=rows.columns,
        strategy="shuffle_hash",
    )
    with configured(rows.sparkSession, get_bloom_filter_settings(metrics["keys"])):
        return materialize_table(filtered)


def prefiltered_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Inner join without shuffling unmatched `rows`, then apply `transform`. `rows` must have no hot keys.

    If `table` is too large to broadcast, the result is materialized, so `transform` should drop bulky data.
    """
    table, is_small = prepare_join_side(table)
    if is_small:
        return transform(rows.join(F.broadcast(table), list(keys)))

    marker_col = get_unused_column_name("listed", table)
    metrics = ObservedMetrics(table.withColumn(marker_col, F.lit(1)), keys=F.count("*"))
    # As in `filter_by_keys`, the scan needs a predicate.
    materialized = (
        materialize_table(metrics.rows).filter(F.col(marker_col) > 0).drop(marker_col)
    )
    with configured(rows.sparkSession, get_bloom_filter_settings(metrics["keys"])):
        return materialize_table(
            transform(rows.join(materialized.hint("merge"), list(keys)))
        )


def get_bloom_filter_settings(keys: int) -> dict[str, object]:
    """Return Spark settings for a runtime Bloom filter of this many keys, lifting the default 10 MB limit."""
    keys = max(keys, 1)
    num_bits = min(BITS_PER_KEY * keys, 8 * MOST_FILTER_BYTES)
    return {
        f"{_BLOOM_FILTER_CONF_PREFIX}.enabled": "true",
        f"{_BLOOM_FILTER_CONF_PREFIX}.applicationSideScanSizeThreshold": 0,
        f"{_BLOOM_FILTER_CONF_PREFIX}.creationSideThreshold": "1t",
        f"{_BLOOM_FILTER_CONF_PREFIX}.expectedNumItems": keys,
        f"{_BLOOM_FILTER_CONF_PREFIX}.maxNumItems": keys,
        f"{_BLOOM_FILTER_CONF_PREFIX}.numBits": num_bits,
        f"{_BLOOM_FILTER_CONF_PREFIX}.maxNumBits": num_bits,
    }
