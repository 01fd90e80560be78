"""Checksums for payment card numbers (Luhn) and IBANs (mod 97)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of a string's digits modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    return F.aggregate(
        F.transform(digits, weight_digit), F.lit(0), lambda acc, term: (acc + term) % 10
    )


def iban_remainder(value: Column) -> Column:
    """Return the IBAN modulo 97 after moving its first four characters to the end, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return F.aggregate(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0), F.lit(0), update_remainder
    )
