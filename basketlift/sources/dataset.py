"""An output dataset: a directory of Parquet tables and CSV exports on any Hadoop file system."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlift.sources import files
from basketlift.sources.catalog import Database, TableLayout, validate_name
from basketlift.sources.csv_files import create_csv_writer, read_csv
from basketlift.sources.scratch import materialize_table, new_scratch_path
from basketlift.sources.tally import ObservedMetrics

log = logging.getLogger(__name__)

LOAD_NUMBER_COLUMN = "load_nbr"


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the dataset."""


class WriteResult(NamedTuple):
    """The row count and partition values of a write, observed while it runs."""

    rows: int
    partitions: frozenset[str]


@dataclass(frozen=True)
class Dataset:
    """Named tables under `root`, also registered in the session catalog if `database` is set.

    The dataset tracks the tables it creates, and their schemas, in `<root>/_tables`. It refuses to
    overwrite any other directory, so a wrong root or table name cannot destroy unrelated data.
    Concurrent writes to the same table are not supported.
    """

    spark: SparkSession
    root: str
    database: Database | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Dataset:
        """Open the dataset at `root` with its database, if any, or a new scratch dataset for None."""
        if root is None:
            return cls(spark, new_scratch_path(spark, "dataset"))
        if not root.strip():
            raise ValueError("the dataset folder must not be empty text")
        if db_config := files.read_text(spark, f"{root}/_tables/_database"):
            return cls(
                spark,
                root,
                Database(
                    spark, files.qualify_path(spark, root), *json.loads(db_config)
                ),
            )
        return cls(spark, root)

    def named(self, database: str, buckets: int) -> Dataset:
        """Bind the dataset to a database. The first write fixes its name and bucket count for later jobs."""
        if self.database and self.database.name == database:
            return self
        if self.has_tables():
            raise FileExistsError(
                f"{self.root} holds tables that are not those of database {database}"
            )
        location = files.qualify_path(self.spark, self.root)
        return Dataset(
            self.spark, self.root, Database(self.spark, location, database, buckets)
        )

    def path(self, name: str) -> str:
        """Return a table's path, validating its name to prevent path traversal."""
        validate_name(name, "table")
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a table has been written."""
        path_exists = files.exists(self.spark, self.path(name))
        return path_exists and bool(files.read_text(self.spark, self._record(name)))

    def has_tables(self, prefix: str = "") -> bool:
        """Return whether the dataset has created any table whose name starts with `prefix`."""
        return bool(files.glob_names(self.spark, self._record(f"{prefix}*"), most=1))

    def set_note(self, name: str, kind: str, text: str) -> None:
        """Overwrite a table's `kind` metadata, stored in a sidecar file next to its schema file."""
        self._own(name)
        files.write_text(self.spark, f"{self._record(name)}.{kind}", text)

    def note(self, name: str, kind: str) -> str | None:
        """Return a table's `kind` metadata, or None if it is unset or the table directory is missing."""
        path_exists = files.exists(self.spark, self.path(name))
        return (
            files.read_text(self.spark, f"{self._record(name)}.{kind}")
            if path_exists
            else None
        )

    def weeks(self, name: str) -> list[date]:
        """List the weeks that have a partition directory, including any that have been truncated."""
        return [date.fromisoformat(week) for week in self.week_folders(name)]

    def week_folders(self, name: str) -> dict[str, str]:
        """Return a weekly table's partition paths, keyed by each week's Monday as a string."""
        return {
            week: f"{self.path(name)}/ref_dt={week}"
            for week in self._suffixes(name, "ref_dt=")
        }

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, by default with the schema it was last written with."""
        if not self.exists(name):
            raise MissingTableError(f"table {name} is missing from {self.root}")
        schema = schema or StructType.fromJson(
            json.loads(files.read_text(self.spark, self._record(name)))
        )
        if self.database and (layout := self.note(name, "layout")):
            if not self.database.has(name):
                self.database.declare(name, schema, TableLayout(**json.loads(layout)))
            return self.database.read(name).select(*schema.names)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def read_weeks(
        self, name: str, schema: StructType, weeks: Iterable[date | str]
    ) -> DataFrame:
        """Read the given weeks without listing other partitions' files. Missing weeks yield no rows."""
        requested_weeks = set(map(str, weeks))
        paths = [
            path
            for week, path in self.week_folders(name).items()
            if week in requested_weeks
        ]
        return self.read_folders(name, schema, paths)

    def read_folders(
        self, name: str, schema: StructType, partition_paths: Sequence[str]
    ) -> DataFrame:
        """Read partitions by path, returning an empty DataFrame if no paths are given."""
        if not partition_paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*partition_paths).select(*schema.names)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a whole table, log its row count and return the stored table."""
        if self.database:
            # Spark drops the old table first, so materialize the input to surface failures before that.
            metrics = ObservedMetrics(materialize_table(rows), rows=F.count("*"))
            self.set_note(name, "layout", json.dumps(asdict(TableLayout())))
            self.database.replace(name, metrics.rows)
            self._declare(name, rows.schema)
            count = metrics["rows"]
        else:
            partitioned_df = rows.withColumn("table_part", F.lit("all"))
            count, _ = self._swap_in(
                name, rows.schema, partitioned_df, TableLayout(["table_part"]), ["all"]
            )
        log.info("loaded %d rows into %s", count, name)
        return self.read(name, rows.schema)

    def replace_screened(
        self, name: str, rows: DataFrame, is_valid: Column
    ) -> DataFrame:
        """Overwrite the partitions `<name>/status=accepted` and `<name>/status=quarantined` in one pass.

        Returns the rows of both, with their `status`.
        """
        status_df = rows.withColumn(
            "status", F.when(is_valid, "accepted").otherwise("quarantined")
        )
        self._swap_in(
            name,
            status_df.schema,
            status_df,
            TableLayout(["status"]),
            ["accepted", "quarantined"],
        )
        return self.read(name, status_df.schema)

    def replace_weeks(
        self,
        name: str,
        rows: DataFrame,
        weeks: Iterable[date | str] = (),
        order_by: Sequence[str] = (),
        bucket_by: str | None = None,
        is_balanced: bool = False,
        codec: str | None = None,
    ) -> WriteResult:
        """Overwrite the weekly partitions in `rows`, truncate any others in `weeks`, and keep the rest.

        In a database, each week is bucketed by the `bucket_by` column, which must not be skewed.
        Set `is_balanced` to skip the shuffle when `rows` already has well-sized partitions.
        `codec` overrides the session's compression codec.
        """
        targets = set(map(str, weeks))
        layout = TableLayout(["ref_dt"], self.database and bucket_by, codec)
        skip_shuffle = (
            (is_balanced or len(targets) == 1) and not order_by and not layout.bucket_by
        )
        output_df = rows if skip_shuffle else self._arranged(rows, layout, order_by)
        return self._swap_in(
            name, rows.schema, output_df, layout, targets & set(self.week_folders(name))
        )

    def replace_load(
        self, name: str, rows: DataFrame, load_number: int, bucket_by: str | None = None
    ) -> None:
        """Overwrite one `LOAD_NUMBER_COLUMN` partition, subpartitioned by week if `rows` has `ref_dt`."""
        week_columns = ["ref_dt"] if "ref_dt" in rows.columns else []
        layout = TableLayout(
            [LOAD_NUMBER_COLUMN, *week_columns], self.database and bucket_by
        )
        schema = rows.withColumn(LOAD_NUMBER_COLUMN, F.lit(load_number)).schema
        self._overwrite(
            name,
            schema,
            self._arranged(rows, layout) if week_columns else rows,
            layout,
            {LOAD_NUMBER_COLUMN: load_number},
        )
        self._declare(name, schema)

    def replace_within_weeks(
        self, name: str, rows: DataFrame, column: str, order_by: Sequence[str]
    ) -> None:
        """Overwrite the partitions present in `rows`, for a table partitioned by week and `column`."""
        writer = self._arranged(
            rows, TableLayout(), [column, *order_by]
        ).write.partitionBy("ref_dt", column)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._own(name)
        )
        self._declare(name, rows.schema)

    def export_csv(
        self,
        name: str,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        header: bool = True,
    ) -> str:
        """Overwrite the `<name>_csv` directory and return its path. File names sort in `order_by` order."""
        path = self._own(f"{name}_csv")
        create_csv_writer(rows.orderBy(*order_by) if order_by else rows, header).mode(
            "overwrite"
        ).save(path)
        return path

    def load_csv(self, name: str, path: str, schema: StructType | str) -> DataFrame:
        """Overwrite a table from CSV files, log its row count and return it.

        A malformed row fails the load and leaves the table unchanged.
        """
        return self.replace(name, read_csv(self.spark, path, schema))

    def _arranged(
        self, rows: DataFrame, layout: TableLayout, order_by: Sequence[str] = ()
    ) -> DataFrame:
        if layout.bucket_by:
            return rows.repartition(self.database.buckets, layout.bucket_by)
        # Rebalancing coalesces a small week into one file and splits a large one across many tasks.
        return rows.hint("rebalance", "ref_dt").sortWithinPartitions(
            "ref_dt", *order_by
        )

    def _swap_in(
        self,
        name: str,
        schema: StructType,
        rows: DataFrame,
        layout: TableLayout,
        targets: Iterable[str],
    ) -> WriteResult:
        """Overwrite the partitions present in `rows` and truncate any other partitions in `targets`.

        Spark stages the new files and moves them into place on job commit, so a failed job preserves
        the existing rows and reruns are idempotent.
        """
        (column,) = layout.partition_by
        partitions = F.concat_ws(" ", F.collect_set(column).cast("array<string>"))
        metrics = ObservedMetrics(rows, rows=F.count("*"), partitions=partitions)
        self._overwrite(name, schema, metrics.rows, layout, {})
        result = WriteResult(metrics["rows"], frozenset(metrics["partitions"].split()))
        for value in set(targets) - result.partitions:
            self._overwrite(
                name, schema, rows.drop(column).limit(0), layout, {column: value}
            )
        self._declare(name, schema)
        return result

    def _overwrite(
        self,
        name: str,
        schema: StructType,
        rows: DataFrame,
        layout: TableLayout,
        partition_spec: Mapping[str, object],
    ) -> None:
        """Overwrite the static `partition_spec` even if `rows` is empty; without one, overwrite dynamically."""
        path = "/".join(
            [
                self._own(name),
                *[f"{column}={value}" for column, value in partition_spec.items()],
            ]
        )
        if not self.database:
            writer = rows.write.partitionBy(
                *layout.partition_by[len(partition_spec) :]
            ).mode("overwrite")
            writer = writer.option(
                "partitionOverwriteMode", "static" if partition_spec else "dynamic"
            )
            writer.parquet(path, compression=layout.codec)
            return
        if not self.database.has(name) or not self._is_declared(name, schema):
            self.set_note(name, "layout", json.dumps(asdict(layout)))
            self.database.declare(name, schema, layout)
        self.database.overwrite(name, rows, layout, partition_spec)

    def _own(self, name: str) -> str:
        """Register a table if it is new and return its path. Fail if this dataset does not own it."""
        path = self.path(name)
        if not files.exists(self.spark, self._record(name)):
            if files.exists(self.spark, path) or (
                self.database and self.database.has(name)
            ):
                raise FileExistsError(
                    f"{path} was not written by this library and is left alone"
                )
            if self.database and not files.exists(
                self.spark, config_path := self._record("_database")
            ):
                files.write_text(
                    self.spark,
                    config_path,
                    json.dumps([self.database.name, self.database.buckets]),
                )
            files.write_text(self.spark, self._record(name))
        return path

    def _is_declared(self, name: str, schema: StructType) -> bool:
        return (
            files.read_text(self.spark, self._record(name))
            == schema.toNullable().json()
        )

    def _declare(self, name: str, schema: StructType) -> None:
        if not self._is_declared(name, schema):
            files.write_text(self.spark, self._record(name), schema.toNullable().json())

    def _record(self, name: str) -> str:
        return f"{self.root}/_tables/{name}"

    def _suffixes(self, name: str, prefix: str) -> list[str]:
        entries = files.glob_names(self.spark, f"{self.path(name)}/{prefix}*")
        return [entry.removeprefix(prefix) for entry in entries]


def collect_weeks(rows: DataFrame) -> list[date]:
    """Collect the sorted distinct `ref_dt` values (low cardinality). Fails outside years 1 to 9999."""
    weeks = rows.selectExpr("string(ref_dt)").dropna().distinct().collect()
    return sorted(date.fromisoformat(week) for (week,) in weeks)
