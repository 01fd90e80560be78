"""Helpers for reading and sampling corpus tables, and joining results back to their rows."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.operators.salting import lookup_join, get_unused_column_name

ARROW_BATCH_BYTES = 2 * 2**20

_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def document_key(id_column: str, text_column: str) -> Column:
    """Return a key that identifies and orders documents: the integer id (nulls last), then a text hash.

    The key depends only on the row, so it is deterministic across task retries.
    """
    numeric_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID))
    return F.struct(numeric_id.alias("id"), F.xxhash64(text_column).alias("hash"))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once.

    The single-element `explode` stops the optimizer from inlining the expression into downstream filters.
    """
    struct_col = get_unused_column_name("fields", df)
    df = df.withColumn(struct_col, F.explode(F.array(struct_expr)))
    field_columns = {
        field: F.col(struct_col)[field]
        for field in df.schema[struct_col].dataType.names
    }
    return df.withColumns(field_columns).drop(struct_col)


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str, spread_by: Column
) -> DataFrame:
    """Left join `lookup_df`, a (key, value) table with unique keys, and add its value as `output_col`.

    Unmatched rows get null. Hot keys are salted by `spread_by`.
    """
    key_col = get_unused_column_name(f"{output_col}_key", df)
    renamed_lookup = lookup_df.toDF(key_col, output_col)
    return lookup_join(
        df.withColumn(key_col, key),
        renamed_lookup,
        [key_col],
        "left",
        spread_by=[spread_by],
    ).drop(key_col)


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Sample at most `max_rows` rows by the hash of `hash_cols`, keeping all rows if they fit the limit."""
    row_hash = F.xxhash64(F.lit(max_rows), *hash_cols)
    sampled = df.filter(F.pmod(row_hash, F.lit(max(df.count(), 1))) < max_rows)
    return sampled.orderBy(row_hash).limit(max_rows)


def stratified_sample(
    df: DataFrame, max_rows: int, stratum: str, *hash_cols: str
) -> DataFrame:
    """Sample like `bounded_sample`, but include every value of `stratum`, however rare.

    `stratum` must be a low-cardinality, non-null column. A tenth of the sample is allocated equally
    across strata, and the rest in proportion to their row counts.
    """
    counts = dict(df.groupBy(stratum).count().collect())
    if (total := sum(counts.values())) <= max_rows:
        return df
    if max_rows < len(counts):
        raise ValueError(
            f"{max_rows} rows cannot stand for {len(counts)} values of {stratum}"
        )
    min_quota = max(max_rows // (10 * len(counts)), 1)
    stratum_size = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col(stratum)
    ]
    quota = min_quota + F.floor(
        stratum_size / total * (max_rows - min_quota * len(counts))
    )
    row_hash = F.xxhash64(F.lit(max_rows), *hash_cols)
    rank_col = get_unused_column_name("place", df)
    # Oversample first, so that few rows need ranking but the quota is still met with high probability.
    oversampled = df.filter(F.pmod(row_hash, stratum_size) < 2 * quota + 32)
    ranked = oversampled.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(stratum).orderBy(row_hash))
    )
    return ranked.filter(F.col(rank_col) <= quota).drop(rank_col)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts in Python workers, unless the session already sets a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)
