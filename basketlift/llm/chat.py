"""Format logged conversations as canonical JSON, with tool calls linked to their results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.llm.chat_order import (
    CALL,
    MESSAGE,
    with_prefix_sum,
    link_and_order_tool_calls,
)
from basketlift.llm.columns import text_or_empty
from basketlift.llm.tables import limit_arrow_batches
from basketlift.llm.tool_arguments import (
    Schema,
    canonical_json,
    check_schema,
    parse_arguments,
    find_references,
    find_violations,
)
from basketlift.operators.salting import lookup_join
from basketlift.sources.scratch import materialize_table

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
MESSAGES_PER_PART = 4096

_ROLES = ("system", "user", "assistant", "tool")
_SORT_PREFIX_CHARS = 8


def format_conversations(
    turns_df: DataFrame,
    tool_schemas: Mapping[str, Schema],
    *,
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Return one row per conversation part: `conv_id`, `part`, `json`, counts, `problems` and `valid`.

    `turns_df` must have `conv_id`, `turn`, `role` and `text`. It may also have `tool_calls` (see
    `TOOL_CALLS_SCHEMA`) and, on rows with role `tool`, `tool_call_id`. Other columns are ignored.
    `tool_schemas` maps each tool name to its JSON Schema.

    Results are hash-joined to calls on conversation and call id, and are placed after their call regardless
    of when they were logged. Each conversation is sorted topologically: a call that depends on the result of
    a later call is deferred until after that result and gets its own message. Otherwise the logged order is
    preserved. Arguments are validated against the tool's schema. Validation errors are reported in
    `problems` and never cause rows to be dropped.

    After sorting, a conversation with more than `part_messages` messages is split into consecutive parts
    numbered from 0. Concatenating the parts gives the same messages for any part size.

    Duplicate rows are removed, and ties on `turn` are broken by role and content. Null text is treated as
    empty, and long text is not truncated. A null turn sorts last and is reported as a problem. A null or
    unknown role is also reported. Rows with a null `conv_id` form one conversation. Empty input produces
    an empty result.
    """
    for schema in tool_schemas.values():
        check_schema(schema)
    limit_arrow_batches(turns_df.sparkSession)

    @F.arrow_udf("array<string>")
    def extract_references(arguments: pa.Array) -> pa.Array:
        references = (
            text and sorted(set(find_references(parse_arguments(text))))
            for text in arguments.to_pylist()
        )
        return pa.array([ids or [] for ids in references], pa.list_(pa.string()))

    @F.arrow_udf("json string, n_messages int, n_calls int, problems array<string>")
    def serialise(batch: pa.Array) -> pa.Array:
        count_fields = {"n_messages": pa.int32(), "n_calls": pa.int32()}
        record_type = pa.struct(
            {"json": pa.string(), **count_fields, "problems": pa.list_(pa.string())}
        )
        return pa.array(
            [_serialise_steps(steps, tool_schemas) for steps in batch.to_pylist()],
            record_type,
        )

    steps_df = _steps(turns_df)
    step_keys_df = steps_df.select(
        _hash_columns("conv_id"), "place", "call_id", extract_references("arguments")
    )
    step_keys_df = materialize_table(
        step_keys_df.toDF("conversation", "place", "call_id", "use").distinct()
    )
    ordering_df = _assign_parts(
        step_keys_df,
        materialize_table(link_and_order_tool_calls(step_keys_df)),
        part_messages,
    )

    payload_columns = [
        "role",
        "text",
        "call_id",
        "name",
        "arguments",
        "has_calls",
        "is_paired",
        "problems",
    ]
    path = F.coalesce("path", F.array("place"))
    step = F.struct(
        "place.phase",
        "place.lacks_turn",
        (F.size(path) > 1).alias("has_waited"),
        *payload_columns,
    )
    sorted_steps = F.sort_array(F.collect_set(F.struct(path, step.alias("step"))))[
        "step"
    ]
    return (
        lookup_join(steps_df, ordering_df, ["place"], "left", spread_by=["conv_id"])
        .groupBy("conv_id", F.expr("coalesce(part, 0L) AS part"))
        .agg(sorted_steps.alias("steps"))
        .select("conv_id", "part", serialise("steps").alias("record"))
        .select("conv_id", "part", "record.*")
        .withColumn("valid", F.size("problems") == 0)
    )


def _steps(turns_df: DataFrame) -> DataFrame:
    """Explode turns into one row per message and per tool call, each with its `place` sort key."""

    def column_or_null(name: str, data_type: str) -> Column:
        return F.col(name) if name in turns_df.columns else F.lit(None).cast(data_type)

    def normalise_call(call: Column) -> Column:
        return F.struct(
            *[
                call[field].cast("string").alias(field)
                for field in ("id", "name", "arguments")
            ]
        )

    messages_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        "role",
        text_or_empty("text").alias("text"),
        F.coalesce(
            F.transform(
                column_or_null("tool_calls", TOOL_CALLS_SCHEMA), normalise_call
            ),
            F.array(),
        ).alias("calls"),
        F.when(
            F.col("role") == "tool",
            column_or_null("tool_call_id", "string").cast("string"),
        ).alias("call_id"),
    )
    role_ranks = [
        F.when(F.col("role") == role, rank) for rank, role in enumerate(_ROLES)
    ]
    sort_key = F.struct(
        F.isnull("turn").alias("lacks_turn"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce(*role_ranks, F.lit(len(_ROLES))).alias("role"),
        F.substring("text", 1, _SORT_PREFIX_CHARS).alias("lead"),
        "uid",
        F.expr(f"if(n = 0, {MESSAGE}, {CALL}) AS phase"),
        "n",
    )
    return (
        messages_df.withColumn("uid", _hash_columns(*messages_df.columns))
        .selectExpr("*", "posexplode(array_prepend(calls, NULL)) AS (n, call)")
        .withColumn("place", sort_key)
        .selectExpr(
            "conv_id",
            "place",
            "role",
            "if(n = 0, text, NULL) AS text",
            "if(n = 0, call_id, call.id) AS call_id",
            "call.name",
            "call.arguments",
            "size(calls) > 0 AS has_calls",
        )
    )


def _assign_parts(
    step_keys_df: DataFrame, linked_df: DataFrame, part_messages: int
) -> DataFrame:
    """Return the linked steps with their `part`, plus every other step that falls after the first part."""
    oversized_df = (
        step_keys_df.groupBy("conversation")
        .count()
        .filter(F.col("count") > part_messages)
        .drop("count")
    )
    if oversized_df.isEmpty():
        return linked_df.withColumn("part", F.lit(0))
    steps_df = (
        lookup_join(
            step_keys_df,
            oversized_df,
            ["conversation"],
            "left_semi",
            spread_by=["place"],
        )
        .join(linked_df, "place", "left")
        .selectExpr("conversation", "place", "coalesce(path, array(place)) AS path")
        # A call that is not deferred stays in its original message, so it does not count as a new one.
        .withColumn("n", F.expr(f"int(place.phase = {MESSAGE} OR size(path) > 1)"))
    )
    prefix_sums_df = with_prefix_sum(steps_df, ["conversation"], ["path"])
    parts_df = prefix_sums_df.selectExpr(
        "place", f"(n_before + n - 1) div {part_messages} AS part"
    )
    return linked_df.join(parts_df.filter("part > 0"), "place", "full")


def _hash_columns(*columns: str) -> Column:
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, 16)


def _serialise_steps(
    steps: list[dict], tool_schemas: Mapping[str, Schema]
) -> tuple[str, int, int, list[str]]:
    """Serialise sorted steps and return the JSON, message count, call count and validation problems."""
    messages = []
    problems = set()
    can_append_call = False
    for step in steps:
        problems.update(step["problems"] or ())
        if step["phase"] == MESSAGE:
            problems.update(_validate_message(step))
            can_append_call = step["role"] == "assistant" and bool(step["text"])
            if step["text"] or step["role"] != "assistant" or not step["has_calls"]:
                tool_fields = (
                    {"tool_call_id": step["call_id"]} if step["role"] == "tool" else {}
                )
                messages.append(
                    {"role": step["role"], "content": step["text"], **tool_fields}
                )
            continue
        parsed_arguments = parse_arguments(step["arguments"])
        problems.update(_validate_tool_call(step, parsed_arguments, tool_schemas))
        if step["has_waited"] or not can_append_call:
            messages.append({"role": "assistant", "content": ""})
            can_append_call = True
        arguments = step["arguments"] if parsed_arguments is None else parsed_arguments
        call = {"id": step["call_id"], "name": step["name"], "arguments": arguments}
        messages[-1].setdefault("tool_calls", []).append(call)
    n_calls = sum(step["phase"] == CALL for step in steps)
    return (
        canonical_json({"messages": messages}),
        len(messages),
        n_calls,
        sorted(problems),
    )


def _validate_message(message: dict) -> Iterator[str]:
    if message["lacks_turn"]:
        yield "missing_turn"
    if message["role"] not in _ROLES:
        yield "unknown_role"
    if message["role"] == "tool" and not message["is_paired"]:
        yield f"result_without_call {message['call_id']}"
    if message["has_calls"] and message["role"] != "assistant":
        yield "call_outside_assistant_turn"


def _validate_tool_call(
    call: dict, arguments: dict | None, tool_schemas: Mapping[str, Schema]
) -> Iterator[str]:
    if not call["is_paired"]:
        yield f"call_without_result {call['call_id']}"
    if call["name"] not in tool_schemas:
        yield f"unknown_tool {call['call_id']}"
    if arguments is None:
        yield f"malformed_arguments {call['call_id']}"
    else:
        violations = find_violations(arguments, tool_schemas.get(call["name"], True))
        yield from (
            f"invalid_arguments {call['call_id']} {violation}"
            for violation in violations
        )
