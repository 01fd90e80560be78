"""Output tables registered in the session catalog, so analysts can query them as `database.table`."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlift.sources import files


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns, bucketing column and compression codec."""

    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    codec: str | None = None


@dataclass(frozen=True)
class Database:
    """A database whose tables are stored under the fully qualified path `root`.

    Tables are external, so their files outlive an in-memory catalog and a later session can register
    them again. All bucketed tables use the same number of `buckets`, so they join without a shuffle.
    """

    spark: SparkSession
    root: str
    name: str
    buckets: int

    def __post_init__(self) -> None:
        validate_name(self.name, "database")
        if self.buckets < 1:
            raise ValueError("a table needs at least one bucket")
        if self.spark.catalog.databaseExists(self.name):
            location = self.spark.catalog.getDatabase(self.name).locationUri
            if self.root not in (
                files.qualify_path(self.spark, uri)
                for uri in (location, unquote(location))
            ):
                raise FileExistsError(
                    f"database {self.name} lies in {location} and is left alone"
                )

    def has(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._named(table))

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self._named(table))

    def declare(self, table: str, schema: StructType, layout: TableLayout) -> None:
        """Register a table in the catalog, replacing any existing entry, and recover its partitions."""
        self._create()
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        # Overwrite dynamically only with one partition column. With several, static mode clears all subpartitions.
        overwrite_mode = "dynamic" if len(layout.partition_by) == 1 else "static"
        codec_option = (
            f", compression {_to_sql_literal(layout.codec)}" if layout.codec else ""
        )
        clauses = [
            f"USING parquet OPTIONS (partitionOverwriteMode '{overwrite_mode}'{codec_option})"
        ]
        if layout.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(layout.partition_by)})")
        if bucket_col := layout.bucket_by:
            clauses.append(
                f"CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {self.buckets} BUCKETS"
            )
        full_name = self._named(table)
        path = f"{self.root}/{table}"
        self.spark.sql(f"DROP TABLE IF EXISTS {full_name}")
        self.spark.sql(
            f"CREATE TABLE {full_name} ({columns}) {' '.join(clauses)} LOCATION {_to_sql_literal(path)}"
        )
        if layout.partition_by and files.exists(self.spark, path):
            self.spark.catalog.recoverPartitions(full_name)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Create or replace an unpartitioned table."""
        self._create()
        rows.write.saveAsTable(
            self._named(table), "parquet", "overwrite", path=f"{self.root}/{table}"
        )

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout,
        static_values: Mapping[str, object],
    ) -> None:
        """Overwrite the partition given by `static_values`, even if `rows` is empty.

        Without static values, overwrite the partitions present in `rows`.
        """
        dynamic_cols = [
            name for name in layout.partition_by if name not in static_values
        ]
        partition_spec = ", ".join(
            [
                *[
                    f"{name} = {_to_sql_literal(value)}"
                    for name, value in static_values.items()
                ],
                *dynamic_cols,
            ]
        )
        reordered = rows.select(*rows.drop(*layout.partition_by).columns, *dynamic_cols)
        insert_sql = (
            f"INSERT OVERWRITE {self._named(table)} PARTITION ({partition_spec})"
        )
        self.spark.sql(insert_sql + " SELECT * FROM {rows}", rows=reordered)

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_to_sql_literal(self.root)}"
        )

    def _named(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"


def validate_name(name: str, kind: str) -> None:
    """Raise ValueError unless `name` is a simple identifier, to prevent path traversal and SQL injection."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid {kind} name")


def _to_sql_literal(value: object) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", str(value)) + "'"
