"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from basketlift.sources.files import resolve_hadoop_path

_MATERIALIZED: WeakSet[DataFrame] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="basketlift-")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    location = new_scratch_path(spark, prefix)
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def is_materialized(rows: DataFrame) -> bool:
    """Return whether this DataFrame instance came from `materialize` or `materialize_table`."""
    return rows in _MATERIALIZED


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and truncate its lineage. Use for results that are read more than once."""
    if rows not in _MATERIALIZED:
        get_shared_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _MATERIALIZED.add(rows)
    return rows


def materialize_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` as Parquet, which allows pruning and gives the planner accurate size statistics.

    A checkpoint inherits its plan's size estimate. Iteratively joining one with DataFrames derived from
    it raises that estimate to a power on each iteration, until the arithmetic alone stalls query planning.
    """
    if rows not in _MATERIALIZED:
        path = create_temp_dir(rows.sparkSession, "table")
        rows.write.partitionBy(*partition_by).mode("append").parquet(path)
        rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
        _MATERIALIZED.add(rows)
    return rows
