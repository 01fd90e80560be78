"""Parsing, validation and canonical serialization of the JSON arguments of tool calls."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

# An argument of the form {"$result": "<call id>"} is a reference to that call's result.
REFERENCE_KEY = "$result"

_TYPE_NAMES = {
    dict: {"object"},
    list: {"array"},
    str: {"string"},
    int: {"integer", "number"},
    float: {"number"},
    bool: {"boolean"},
    type(None): {"null"},
}
# JSON Schema keywords that constrain a single value, mapped to (applicable type, predicate).
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: set(names) <= set(value)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

Schema = Mapping[str, Any] | bool


def canonical_json(value: Any) -> str:
    """Serialize to JSON with sorted keys, no whitespace and no unnecessary escapes."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_arguments(text: str | None) -> dict | None:
    """Parse tool call arguments, returning None unless they are a single unambiguous JSON object.

    Whole numbers are parsed as integers, and null or empty text means no arguments. Nesting depth is
    limited only by what `json` can parse and serialize.
    """
    try:
        value = json.loads(
            text or "{}", parse_float=_parse_number, object_pairs_hook=_parse_object
        )
        canonical_json({"messages": [{"tool_calls": [{"arguments": value}]}]}).encode()
        return value if isinstance(value, dict) else None
    except (ValueError, RecursionError):
        return None


def find_references(value: Any) -> Iterator[str]:
    """Yield the ids of the calls whose results `value` references."""
    stack = [value]
    while stack:
        if _is_reference(value := stack.pop()):
            yield value[REFERENCE_KEY]
        stack += _children(value)


def check_schema(schema: Schema) -> None:
    """Raise ValueError if a JSON Schema uses keywords that `find_violations` does not enforce."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := set(schema)
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
        - set(_LIMIT_KEYWORDS)
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    direct_subschemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for subschema in [
        *direct_subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ]:
        check_schema(subschema)


def find_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation. Nested references skip keyword checks."""
    if schema is False:
        yield f"{path} not allowed"
    if isinstance(schema, bool) or (path != "$" and _is_reference(value)):
        return
    actual_types = _TYPE_NAMES[type(value)]
    expected_types = schema.get("type", actual_types)
    if actual_types.isdisjoint(
        [expected_types] if isinstance(expected_types, str) else expected_types
    ):
        yield f"{path} type"
    if "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield f"{path} enum"
    if all(
        any(find_violations(value, option, path))
        for option in schema.get("anyOf", [True])
    ):
        yield f"{path} anyOf"
    for keyword, (json_type, predicate) in _LIMIT_KEYWORDS.items():
        if (
            keyword in schema
            and json_type in actual_types
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_violations(value[name], subschema, f"{path}.{name}")


def _parse_number(text: str) -> float | int:
    value = float(text)
    return (
        int(value)
        if math.isfinite(value) and value.is_integer() and abs(value) < 2**53
        else value
    )


def _parse_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(value := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return value


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _children(value: Any) -> list:
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )
