"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 128


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(pattern: str, text: Column) -> Column:
    """Count the matches of a regular expression in the text."""
    return F.regexp_count(text, F.lit(pattern))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of non-negative integers: element i combines the first i values, starting at 0.

    The result ends with the aggregate of all values. Appending to an array copies it, so long arrays are
    scanned in blocks that are then merged.
    """

    def scan(values: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(values, F.array(F.lit(0)), append_next)

    def scan_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: scan(F.slice(values, start, _SCAN_BLOCK_SIZE))
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(block, 1, _SCAN_BLOCK_SIZE), lambda value: combine(carry, value)
        )

    def merge_blocks(blocks: Column) -> Column:
        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(carries, 1, F.size(blocks)), apply_carry)
        )

    return let(let(numbers, scan_blocks), merge_blocks)
