"""Monetary amounts are summed as decimals, so totals are independent of row order, and output as doubles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_MILLION = 10**6
_SMALL_DECIMAL_TYPE = "decimal(8,2)"


def exact(column: Column | str) -> Column:
    """Cast an amount to two decimal places, with headroom to add and subtract without precision loss."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(28,2)")


def split_by_magnitude(name: str) -> dict[str, Column]:
    """Put each amount in either `<name>_small` or `<name>_large`, leaving the other null.

    Spark sums decimals with a precision of at most 8 as longs, which is much faster than wider decimals.
    """
    small_amount = F.col(name).try_cast(_SMALL_DECIMAL_TYPE)
    return {
        f"{name}_small": small_amount,
        f"{name}_large": F.when(small_amount.isNull(), F.col(name)),
    }


def exact_sum(name: str) -> Column:
    """Sum amounts of up to 18 digits into an `exact` total, or null if there are no values.

    Whole millions and remainders are summed separately so that both aggregates use integer arithmetic.
    """
    small_amount = F.col(name).try_cast(_SMALL_DECIMAL_TYPE)
    remainder_sum = F.sum(
        F.coalesce(small_amount, (F.col(name) % _MILLION).cast(_SMALL_DECIMAL_TYPE))
    )
    millions_sum = F.sum(
        F.when(small_amount.isNull(), F.expr(f"{name} div {_MILLION}"))
    )
    return F.coalesce(
        exact(millions_sum.cast("decimal(19,0)") * _MILLION + remainder_sum),
        exact(remainder_sum),
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
