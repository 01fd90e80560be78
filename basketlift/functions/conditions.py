"""The condition text of ad product groups, such as `CATEGORY_LEVEL_1 = "Tea" / BRAND = "Acme"`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ad platform's wildcard value, and mappings from product feed columns to its condition keys.
WILDCARD = "Everything else"
CATEGORY_KEYS = {
    f"product_category_level{n}": f"CATEGORY_LEVEL_{n}" for n in (1, 2, 3, 4)
}
TYPE_KEYS = {f"product_type_level{n}": f"PRODUCT_TYPE_LEVEL_{n}" for n in (1, 2, 3)}
PRODUCT_KEY = "PRODUCT_ID"

LEVEL_KEYS = CATEGORY_KEYS | TYPE_KEYS


def extract_condition_value(condition: Column | str, key: str) -> Column:
    """Extract the first value for `key`, or an empty string if absent. The closing quote is optional."""
    return F.coalesce(F.regexp_extract(condition, f'{key} = "([^"]*)', 1), F.lit(""))


def build_hierarchy_path(levels: Iterable[Column | str]) -> Column:
    """Concatenate levels without a separator and remove wildcards. Levels must be non-null."""
    return F.replace(F.concat(*levels), F.lit(WILDCARD))
