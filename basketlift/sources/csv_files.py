"""Lossless CSV reading and writing, with headers and explicit schemas.

Nulls are written as empty fields and empty strings as a pair of quotes. Quotes are escaped by doubling,
backslashes are literal, and line breaks and surrounding whitespace are preserved. Types are never
inferred, so customer numbers keep their leading zeros and the segment code 'NA' stays a string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

RAW_TEXT_COLUMN = "raw_text"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default would treat NUL as an escape character in any value that contains a quote.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_csv_writer(df: DataFrame, header: bool = True) -> DataFrameWriter:
    """Create a UTF-8 CSV writer that adds a header to each file by default."""
    return (
        df.write.format("csv")
        .options(**_CSV_OPTIONS, lineSep="\n")
        .option("header", header)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, line_end: str = "\n"
) -> DataFrame:
    """Read CSV files, failing on a malformed row or a header that does not match the schema."""
    return (
        _create_csv_reader(spark, line_end)
        .schema(schema)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_permissive(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    line_end: str = "\n",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, keeping each malformed row's parseable fields and its original text in `raw_text`.

    Spark validates only the fields that a query uses, so materialize the result before filtering it.
    Values may contain line breaks only with `multi_line`, which makes files non-splittable.
    """
    fields = [*StructType.fromDDL(schema), StructField(RAW_TEXT_COLUMN, StringType())]
    reader = (
        _create_csv_reader(spark, line_end)
        .option("multiLine", multi_line)
        .schema(StructType(fields))
    )
    return reader.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_TEXT_COLUMN
    ).csv(path)


def read_csv_header(
    spark: SparkSession, path: str, *, line_end: str = "\n"
) -> list[str]:
    """Return the column names from the header of the CSV files in a directory."""
    return _create_csv_reader(spark, line_end).csv(path).columns


def _create_csv_reader(spark: SparkSession, line_end: str) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS,
        lineSep=line_end,
        multiLine=True,
        enforceSchema=False,
        enableDateTimeParsingFallback=False,
        # Empty fields are always null. The default nullValue would also read quoted empty strings as null.
        nullValue=uuid.uuid4().hex,
    )
