"""Map ad product groups to the products they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.functions.conditions import (
    CATEGORY_KEYS,
    PRODUCT_KEY,
    TYPE_KEYS,
    extract_condition_value,
    build_hierarchy_path,
)
from basketlift.operators.containment import join_on_containment
from basketlift.operators.patterns import is_valid_regex, join_on_pattern
from basketlift.operators.salting import fan_out_join
from basketlift.sources.scratch import materialize_table

# Position within the feed's product_group_id of the 17-digit ID that clicks reference.
_ID_START, _ID_LENGTH = 7, 17

_GROUP_COLUMNS = ("group_id", "group_text")
_UNPIVOT_PATHS_SQL = "stack(2, 'category', pc, 'type', pt)"
_PATH_JOINS = {"literal": join_on_containment, "pattern": join_on_pattern}


def parse_groups(feed: DataFrame) -> DataFrame:
    """Parse each distinct group text into its category path `pc`, type path `pt` and `product_id`."""
    groups = feed.select(
        F.substring("product_group_id", _ID_START, _ID_LENGTH).alias("group_id"),
        F.col("product_group").alias("group_text"),
    ).distinct()
    keys_by_column = {
        "pc": CATEGORY_KEYS.values(),
        "pt": TYPE_KEYS.values(),
        "product_id": [PRODUCT_KEY],
    }
    return groups.withColumns(
        {
            name: build_hierarchy_path(
                extract_condition_value("group_text", key) for key in keys
            )
            for name, keys in keys_by_column.items()
        }
    )


def deduplicate_listings(feed: DataFrame) -> DataFrame:
    """Deduplicate the advertised product feed after replacing nulls with empty strings."""
    return feed.select("product_id", *CATEGORY_KEYS, *TYPE_KEYS).fillna("").distinct()


def get_listing_paths(feed: DataFrame) -> DataFrame:
    """Return each distinct listing's `product_id`, category path `pc` and type path `pt`."""
    return deduplicate_listings(feed).select(
        "product_id",
        build_hierarchy_path(CATEGORY_KEYS).alias("pc"),
        build_hierarchy_path(TYPE_KEYS).alias("pt"),
    )


def expand_groups(
    groups: DataFrame,
    listings: DataFrame,
    matching: str = "literal",
    *,
    distinct: bool = True,
) -> DataFrame:
    """Expand groups into (`group_id`, `group_text`, `product_id`) rows for the products they cover.

    With `distinct=False`, a product appears once per matching path, which avoids shuffling the
    expanded rows.
    """
    return find_covered_products(groups, listings, matching, distinct=distinct).drop(
        "status"
    )


def find_covered_products(
    groups: DataFrame, listings: DataFrame, matching: str, *, distinct: bool = True
) -> DataFrame:
    """Return the same rows as `expand_groups`, with a `status` column.

    A group that specifies a product ID covers only that product, with status `listed`. Any other group
    covers the products whose category or type path contains its own, with status `matched`. Paths are
    matched as literal substrings, or as regular expressions if `matching` is `pattern`. Matching runs
    once per distinct path, regardless of how many groups and products share it.
    """
    patterns = _get_path_patterns(groups)
    product_paths = materialize_table(
        listings.selectExpr(
            "product_id", f"{_UNPIVOT_PATHS_SQL} AS (tree, text)"
        ).distinct()
    )
    path_matches = materialize_table(
        _PATH_JOINS[matching](product_paths, patterns, "tree")
    )
    group_paths = fan_out_join(path_matches, patterns, ["tree", "pattern"], "inner")
    by_path = fan_out_join(group_paths, product_paths, ["tree", "text"], "inner")
    by_id = groups.filter("product_id != ''").selectExpr(
        *_GROUP_COLUMNS, "product_id", "'listed' AS status"
    )
    group_products = by_id.union(
        by_path.selectExpr(*_GROUP_COLUMNS, "product_id", "'matched'")
    )
    return group_products.distinct() if distinct else group_products


def invalid_patterns(groups: DataFrame) -> DataFrame:
    """Return the group, `tree` and `pattern` of each path that is not a valid regular expression."""
    return _get_path_patterns(groups).filter(~is_valid_regex("pattern"))


def _get_path_patterns(groups: DataFrame) -> DataFrame:
    return groups.filter("product_id = ''").selectExpr(
        *_GROUP_COLUMNS, f"{_UNPIVOT_PATHS_SQL} AS (tree, pattern)"
    )
