"""Size-checked broadcasts and salting, for hot keys that adaptive query execution (AQE) cannot split.

AQE splits join partitions by input size, so it misses keys whose cost comes from the output of a
many-to-many join, and it never splits a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.sources.scratch import is_materialized, materialize
from basketlift.sources.tally import ObservedMetrics, sum_row_bytes

BROADCAST_BYTES = 32 * 2**20
LOOKUP_PIECE_ROWS = 100_000
FAN_OUT_PIECE_ROWS = 512

_SAMPLES_PER_SALT = 1000
_MAX_COMPRESSION_RATIO = 32
_SIZE_CACHE: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_unused_column_name(base_name: str, *tables: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `tables`."""
    existing_names = {name.lower() for table in tables for name in table.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(rows: DataFrame, most_bytes: int | None = None) -> DataFrame:
    """Materialize a join side and add a broadcast hint if its measured size is within the limit.

    Broadcasting avoids shuffling the other side, and therefore any skewed partitions.
    """
    rows, size_bytes = _materialize_and_measure(rows)
    return F.broadcast(rows) if size_bytes <= (most_bytes or BROADCAST_BYTES) else rows


def _materialize_and_measure(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized rows and their size in bytes, which is measured in the same pass and cached."""
    if not is_materialized(rows):
        metrics = ObservedMetrics(rows, size=sum_row_bytes(rows))
        rows = materialize(metrics.rows)
        _SIZE_CACHE[rows] = metrics["size"]
    elif rows not in _SIZE_CACHE:
        _SIZE_CACHE[rows] = rows.select(sum_row_bytes(rows)).first()[0]
    return rows, _SIZE_CACHE[rows]


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a stored table can be broadcast, based on its in-memory size rather than its file size."""
    if _estimate_size_bytes(table) * _MAX_COMPRESSION_RATIO <= BROADCAST_BYTES:
        return True
    return table.select(sum_row_bytes(table)).first()[0] <= BROADCAST_BYTES


def _is_auto_broadcast(rows: DataFrame) -> bool:
    """Check whether the file-based size estimate is within the auto-broadcast threshold, without a scan."""
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hint_shuffle_hash(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a side with few rows per key, which avoids sorting both sides."""
    return table if _is_auto_broadcast(table) else table.hint("shuffle_hash")


def prepare_join_side(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the join side, materialized if it had to be measured, and whether it can be broadcast."""
    if _is_auto_broadcast(table):
        return table, True
    table, size_bytes = _materialize_and_measure(table)
    return table, size_bytes <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[Column | str],
    strategy: str = "merge",
) -> DataFrame:
    """Inner, left, semi or anti join possibly skewed `rows` to a lookup table with few rows per key.

    A small table is broadcast, and a small `rows` uses a plain join. Otherwise falls back to `salted_join`.
    """
    keys = list(keys)
    if not _is_auto_broadcast(table) and _is_auto_broadcast(rows):
        return rows.join(table, keys, how)
    table, is_small = prepare_join_side(table)
    if is_small:
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how, spread_by=spread_by, strategy=strategy)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[Column | str],
    strategy: str = "merge",
) -> DataFrame:
    """Run a `lookup_join` as a shuffle join, salting the hot keys. `rows` is read twice.

    A row's salt comes from the hash of `spread_by`, which should vary within a key, and the table's rows are
    replicated for each salt. Hot keys are detected from a sample, which affects the plan but never the result.
    `strategy` is the Spark join hint: `shuffle_hash` suits a narrow table and leaves the rows unsorted.
    """
    keys = list(keys)
    row_hash = F.xxhash64(*spread_by)
    num_salts_col, salt_col = (
        get_unused_column_name(name, rows, table) for name in ("pieces", "piece")
    )
    stride = max(1, LOOKUP_PIECE_ROWS // _SAMPLES_PER_SALT)
    sampled = rows.filter(F.pmod(F.xxhash64(row_hash), F.lit(stride)) == 0)
    salt_counts = sampled.groupBy(*keys).agg(
        F.ceil(F.count("*") * stride / LOOKUP_PIECE_ROWS).alias(num_salts_col)
    )
    hot_keys = broadcast_if_small(salt_counts.filter(F.col(num_salts_col) > 1))
    # Null keys never match, so their rows can go to any partition.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.coalesce(num_salts_col, F.lit(1)))
    )
    salted = (
        rows.join(hot_keys, keys, "left").withColumn(salt_col, salt).drop(num_salts_col)
    )
    hot_salts = hot_keys.select(
        *keys, F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1)).alias(salt_col)
    )
    replicated = table.join(hot_salts, keys, "left").fillna({salt_col: 0})
    # Without the hint, Spark broadcasts a table with small files once it finds that there are no hot keys.
    return salted.join(replicated.hint(strategy), [*keys, salt_col], how).drop(salt_col)


def salt_join_sides(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    piece_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt each key's `rows` into buckets of about `piece_rows`, and replicate `other` for each salt.

    Both sides get the column `salt_col`; joining or grouping on it along with `keys` pairs
    every row with each of its matches in `other` exactly once. Small keys get salt 0.
    `rows` is read up to three times, and only the rows of hot keys are materialized.
    """
    keys = list(keys)
    salt_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / piece_rows).alias("_pieces")
    )
    hot_keys, size_bytes = _materialize_and_measure(salt_counts.filter("_pieces > 1"))
    if not size_bytes:
        return rows.withColumn(salt_col, F.lit(0)), other.withColumn(salt_col, F.lit(0))
    hot_keys = broadcast_if_small(hot_keys)
    # Hashing a row id spreads even identical rows. The salt is materialized to stay stable across task retries.
    row_hash = F.xxhash64(F.monotonically_increasing_id())
    salted = materialize(
        rows.join(hot_keys, keys)
        .withColumn(salt_col, F.pmod(row_hash, "_pieces"))
        .drop("_pieces")
    )
    # A salt bucket can be empty by chance, and a row replicated to it would appear to have no match.
    used_salts = salted.select(*keys, salt_col).distinct()
    replicated = other.join(broadcast_if_small(used_salts), keys, "left").fillna(
        {salt_col: 0}
    )
    return (
        rows.join(hot_keys, keys, "left_anti")
        .withColumn(salt_col, F.lit(0))
        .unionByName(salted),
        replicated,
    )


def repartition_without_coalescing(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys`, or round-robin, without letting AQE coalesce small but expensive partitions."""
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    piece_rows: int | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Run an inner or left equi-join that spreads its output across all tasks, regardless of per-key fan-out.

    A small right side is broadcast and the left is repartitioned evenly. Otherwise both sides are counted,
    and if any key would produce more than `piece_rows` squared rows, both are salted to form a grid.
    With `task_rows`, the sides are always counted and each output partition has about that many rows.
    """
    keys = list(keys)
    piece_rows = piece_rows or FAN_OUT_PIECE_ROWS
    if not task_rows and _is_auto_broadcast(right):
        # File sizes account for neither compression nor the rows added by an explode, so measure the data.
        # For the same reason, the merge hint below stops Spark from choosing a broadcast on its own.
        right, size_bytes = _materialize_and_measure(right)
        if size_bytes <= BROADCAST_BYTES:
            return repartition_without_coalescing(left).join(
                F.broadcast(right), keys, how
            )
    tagged_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    output_count = F.expr(
        "double(count_if(_is_left)) * greatest(count_if(NOT _is_left), 1) AS _output"
    )
    output_counts = tagged_keys.groupBy(*keys).agg(output_count)
    salt_cols = []
    max_key_rows, total_rows = output_counts.agg(
        F.max("_output"), F.sum("_output")
    ).first()
    if max_key_rows and max_key_rows > piece_rows**2:
        right, left = salt_join_sides(right, left, keys, "_column", piece_rows)
        left, right = salt_join_sides(
            left, right, [*keys, "_column"], "_row", piece_rows
        )
        salt_cols = ["_row", "_column"]
    num_tasks = (
        int((total_rows or 0) // task_rows) + 1
        if task_rows
        else _get_shuffle_partitions(left)
    )
    joined = (
        left.repartition(num_tasks, *keys, *salt_cols)
        .join(right.hint("merge"), [*keys, *salt_cols], how)
        .drop(*salt_cols)
    )
    # Spark gives a join at least `spark.sql.shuffle.partitions` partitions.
    return (
        joined.coalesce(num_tasks)
        if num_tasks < _get_shuffle_partitions(left)
        else joined
    )
