"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCS_SCHEMA = "doc_id long, text string"

# Column names likely to collide with an operator's intermediate columns.
_WORKING_COLUMN_NAMES = "key doc found edit digest count row _key _fields _found _edit _edit_key _mix _piece _copy"


def make_random_sentence(
    seed: object, num_words: int, alphabet: str = "abcdefghilmnoprstu"
) -> str:
    """Generate a sentence of random words."""
    rng = random.Random(str(seed))
    return (
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
            for _ in range(num_words)
        )
        + "."
    )


def add_ids(texts: Iterable[str | None]) -> list[tuple]:
    """Pair each text with a sequential ID starting at 0."""
    return list(enumerate(texts))


def make_df_with_extra_columns(
    rows: Sequence[tuple], schema: str = DOCS_SCHEMA, *output_cols: str
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with intermediate and output names."""
    extra_cols = dict.fromkeys(
        [*_WORKING_COLUMN_NAMES.split(), *output_cols], F.lit("mine")
    )
    return make_dataframe(rows, schema).repartition(3).withColumns(extra_cols)


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    """Assert that each non-output column added by `make_df_with_extra_columns` appears once, with string type."""
    extra_dtypes = [
        dtype for dtype in result_df.dtypes if dtype[0] in _WORKING_COLUMN_NAMES.split()
    ]
    assert sorted(extra_dtypes) == sorted(
        (name, "string") for name in _WORKING_COLUMN_NAMES.split()
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
