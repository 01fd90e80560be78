"""Counts that are taken while rows are being written, and so cost no job of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_BYTES_PER_FIELD = 8


class ObservedMetrics:
    """Named aggregates of the first action on `rows`, which must read all of them.

    `tally[name]` waits for that action. Tally the very rows that are written: below a shuffle, a task
    that is run again would count twice.
    """

    def __init__(self, rows: DataFrame, /, **totals: Column) -> None:
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, *[total.alias(name) for name, total in totals.items()]
        )

    def __getitem__(self, name: str):
        return self._observation.get[name]


def sum_row_bytes(rows: DataFrame) -> Column:
    """An aggregate: the size of the rows in memory, at eight bytes a value plus the length of texts."""
    sizes = [
        _build_size_sql(_quote_identifier(field.name), field.dataType)
        for field in rows.schema
    ]
    return F.expr(f"coalesce(sum({_BYTES_PER_FIELD}L + {' + '.join(sizes)}), 0)")


def _build_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        content = f"octet_length({value})"
    elif isinstance(kind, StructType):
        content = " + ".join(
            _build_size_sql(f"{value}.{_quote_identifier(field.name)}", field.dataType)
            for field in kind
        )
    elif isinstance(kind, ArrayType):
        each = _build_size_sql("item", kind.elementType)
        summed = f"aggregate({value}, 0L, (total, item) -> total + {each})"
        content = f"{each}L * array_size({value})" if each.isdigit() else summed
    elif isinstance(kind, MapType):
        content = f"octet_length(to_json({value}))"
    else:
        return str(_BYTES_PER_FIELD)
    return f"{_BYTES_PER_FIELD}L + coalesce({content}, 0)"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
