"""Read the source tables of a run and validate their schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlift.config import Settings, load_settings
from basketlift.session import map_concurrently
from basketlift.sources.schemas import SOURCE_SCHEMAS

_CATALOG_PREFIX = "table:"


class SchemaError(ValueError):
    """Raised when a table is missing required columns or has unexpected column types."""


@dataclass(frozen=True)
class Sources:
    """Source tables by name. A location is a Parquet path (absolute or relative to `root`) or `table:<name>`.

    Each table is validated against its declared schema on first access.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str]
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    _checked: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, settings: Settings | None = None
    ) -> Sources:
        """Open the source tables under `root`, using the locations configured in `settings`."""
        return cls(spark, root, (settings or load_settings()).sources)

    def __getitem__(self, name: str) -> DataFrame:
        if errors := self._faults(name):
            raise SchemaError("; ".join(errors))
        return self._checked[name]

    def using(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given tables overridden by DataFrames."""
        return replace(self, frames={**self.frames, **overrides})

    def check(self, names: Iterable[str]) -> None:
        """Validate tables concurrently and report all errors together. Jobs call this before writing."""
        if errors := list(chain(*map_concurrently(self.spark, self._faults, names))):
            raise SchemaError("; ".join(errors))

    def _faults(self, name: str) -> list[str]:
        if name in self._checked:
            return []
        try:
            df = self._read(name)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        actual_types = dict(df.dtypes)
        schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
        errors = []
        for column in schema:
            expected_type = column.dataType.simpleString()
            if column.name not in actual_types:
                errors.append(f"{name} lacks column {column.name}")
            elif actual_types[column.name] != expected_type:
                errors.append(
                    f"{name}.{column.name} is {actual_types[column.name]}, not {expected_type}"
                )
        if not errors:
            self._checked[name] = df.selectExpr(*schema.names)
        return errors

    def _read(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        location = self.locations[name]
        if location.startswith(_CATALOG_PREFIX):
            return self.spark.table(location.removeprefix(_CATALOG_PREFIX))
        return self.spark.read.parquet(
            location if "://" in location else posixpath.join(self.root, location)
        )


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise a `SchemaError` listing any of `columns` that are missing from `df`."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise SchemaError(f"{label} lacks columns: {', '.join(missing)}")
