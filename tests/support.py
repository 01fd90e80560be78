"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketlift.sources.schemas import SOURCE_SCHEMAS
from basketlift.statements import build_statement

MONDAY = date(2025, 1, 13)
MICROSECOND = timedelta(microseconds=1)


def make_timestamp(**offset: float) -> datetime:
    """A UTC time, counted from the start of `MONDAY`."""
    return datetime(2025, 1, 13, tzinfo=UTC) + timedelta(**offset)


def day(offset: int) -> date:
    """A date, counted from `MONDAY`."""
    return MONDAY + timedelta(days=offset)


def make_sale(
    card, when, amount="10", product="1-EA", checkout=1, void="N", division=1005
) -> tuple:
    """A row of article_sales that arrives the day after it was made."""
    money = None if amount is None else Decimal(amount)
    trading_day = when.date()
    loaded = when.date() + timedelta(days=1)
    return (
        card,
        when,
        trading_day,
        product,
        division,
        checkout,
        void,
        money,
        Decimal(0),
        money,
        loaded,
    )


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Rows under a DDL schema, or under that of the source table named `schema`."""
    fields = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def make_dataframe(rows: Sequence[tuple], schema: str) -> DataFrame:
    """`arrow_table` as a DataFrame."""
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema))


def write_sources(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every source table, empty unless given, and return the folder."""
    folder.mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, ()), name), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """All rows as tuples, timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(result: DataFrame, expected) -> None:
    """The result holds exactly these tuples, each as often, in any order."""
    assert Counter(collect_rows(result)) == Counter(expected)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """A DuckDB query over the source tables of a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """What a result's SQL statement gives for the tables of a folder."""
    return run_sql(data_dir, build_statement(name))


def assert_results_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Equal columns, types and rows in any order; doubles may differ by float error."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (result, expected)
    ]
    layouts = [list(zip(table.schema.names, table.schema.types)) for table in tables]
    assert layouts[0] == layouts[1]
    doubles = [name for name, kind in layouts[0] if pa.types.is_floating(kind)]
    others = [name for name, _ in layouts[0] if name not in doubles]
    got, wanted = (
        t.sort_by([(name, "ascending") for name in others + doubles]) for t in tables
    )
    assert collect_rows(got.select(others)) == collect_rows(wanted.select(others))
    for name in doubles:
        assert got[name].null_count == wanted[name].null_count, name
        np.testing.assert_allclose(
            got[name], wanted[name], rtol=1e-9, atol=1e-9, err_msg=name
        )


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Every file below a folder with its time of writing, to tell that nothing was written."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def make_small_retailer_tables(*extra_sales: tuple) -> dict[str, list[tuple]]:
    """Made-up tables in which `ann` clicks and buys two weeks before `MONDAY`, and `bob` is held out.

    Only `bob` buys in the week between, and nobody after it.
    """
    always = make_timestamp(days=-999), make_timestamp(days=999)
    purchases = [("ann", -12, "30"), ("bob", -12, "20"), ("bob", -5, "5")]
    return {
        "article_sales": [
            make_sale(crn, make_timestamp(days=n), paid) for crn, n, paid in purchases
        ]
        + list(extra_sales),
        "ad_click": [("phone", make_timestamp(days=-13), "tea", day(-12))],
        "identity_map": [("phone", "ann", *always)],
        "card_detail": [(crn, crn, 1) for crn in ("ann", "bob")],
        "article_master": [("1-EA", 1005, "1", "Tea")],
        "ad_product_group": [
            ("pgrid:tea", 'CATEGORY_LEVEL_1 = "T(ea|isane)"'),
            ("pgrid:x", 'BRAND = "x"'),
        ],
        "product_advertised": [("1", "Tea", *[None] * 6)],
        "customer_value": [
            (crn, day(n), "LOW") for crn in ("ann", "bob") for n in (-13, -6, 1)
        ],
        "control_group": [("bob", day(-99), day(99), 1)],
        "campaign_sales": [("ann", day(-14), Decimal(1))],
        "digital_session": [(1, "ann", make_timestamp(days=-13), "web", "browse")],
        "advertiser_match_rate": [
            ("Supermarket_Search", day(n), 0.5) for n in (-14, -7, 0)
        ],
    }
