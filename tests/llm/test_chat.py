"""Linking, ordering, checking and writing conversations. All turns are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest

from basketlift.llm.chat import TOOL_CALLS_SCHEMA, format_conversations
from basketlift.llm.queries import conversation_records
from basketlift.llm.tool_arguments import (
    canonical_json,
    check_schema,
    parse_arguments,
    find_violations,
)
from tests.llm.support import make_df_with_extra_columns, read_stored_rows
from tests.support import make_dataframe

TURNS_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
FIND_TOOL_SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 1},
        "n": {"type": "integer", "minimum": 1},
        "tags": {"type": "array", "items": {"enum": ["a", 1]}},
        "near": {"anyOf": [{"type": "null"}, {"type": "string", "pattern": "^[A-Z]"}]},
    },
}


def make_turn(turn, role="user", text="hi"):
    return turn, role, text, None, None


def calls(turn, text="", name="find", **arguments):
    return (
        turn,
        "assistant",
        text,
        [(call_id, name, value) for call_id, value in arguments.items()],
        None,
    )


def answers(turn, call_id, text="ok"):
    return turn, "tool", text, None, call_id


def formatted(conversations: dict, **options) -> list:
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    records_df = format_conversations(
        make_df_with_extra_columns(rows, TURNS_SCHEMA, "json", "uid", "home"),
        {"find": FIND_TOOL_SCHEMA},
        **options,
    )
    return records_df.orderBy("conv_id", "part").collect()


def summarise_messages(record) -> list[str]:
    """Return each message's tool call IDs joined with `+`, or its content if it has no tool calls."""
    return [
        "+".join(call["id"] for call in message.get("tool_calls", ()))
        or message["content"]
        for message in json.loads(record.json)["messages"]
    ]


def make_out_of_order_conversation(rng: random.Random) -> list[tuple]:
    """Generate sparsely numbered turns with randomly placed tool results.

    Tool calls may depend on the results of both earlier and later calls.
    """
    turns, call_ids = [], [f"c{n}" for n in range(12)]
    levels = {call_id: rng.randrange(3) for call_id in call_ids}

    def make_arguments(call_id: str) -> str:
        lower_level_ids = [
            other_id for other_id in levels if levels[other_id] < levels[call_id]
        ]
        return json.dumps(
            {
                "q": "x",
                "tags": [
                    {"$result": other_id}
                    for other_id in lower_level_ids
                    if rng.random() < 0.3
                ],
            }
        )

    for turn in sorted(rng.sample(range(5000), 8)):
        turn_calls = {
            call_ids[-1]: make_arguments(call_ids.pop())
            for _ in range(min(len(call_ids), rng.choice([2, 3])))
        }
        turns += [
            make_turn(turn, text=f"at {turn}"),
            calls(turn, rng.choice(["", "Wait."]), **turn_calls),
        ]
        turns += [
            answers(rng.randrange(9000), call_id, call_id.upper())
            for call_id in turn_calls
        ]
    return turns


def reference_message_summary(turns: list[tuple]) -> list[str]:
    """Compute the expected `summarise_messages` output in a single pass over the turns.

    Each call or result is deferred until its dependencies are emitted. Results are named by their upper-cased call ID.
    """
    summary, emitted, pending = [], set(), []

    def emit(name: str, merge_with_previous: bool) -> None:
        summary.append(
            "+".join(filter(None, [summary.pop(), name]))
            if merge_with_previous
            else name
        )
        emitted.add(name)
        for dependent, dependencies in pending:
            if dependencies == {name}:
                emit(dependent, merge_with_previous=False)
            dependencies.discard(name)

    for _, _, text, tool_calls, _ in (turn for turn in turns if turn[1] != "tool"):
        tags = {
            name: json.loads(arguments)["tags"]
            for name, _, arguments in tool_calls or ()
        }
        call_dependencies = [
            (name, {tag["$result"].upper() for tag in tags[name]}) for name in tags
        ]
        has_ready_call = any(
            dependencies <= emitted for _, dependencies in call_dependencies
        )
        summary += (
            [""] if has_ready_call else [text] * bool(text or not call_dependencies)
        )
        for name, dependencies in call_dependencies + [
            (name.upper(), {name}) for name, _ in call_dependencies
        ]:
            if dependencies <= emitted:
                emit(name, merge_with_previous=name.islower())
            else:
                pending.append((name, dependencies - emitted))
    return summary


@pytest.mark.parametrize(
    ("arguments", "broken"),
    [
        ('{"q": "x", "n": 2.0, "tags": ["a", 1], "near": null}', []),
        ('{"q": {"$result": "c1"}}', []),
        ("", ["$ required"]),
        (
            '{"q": "", "n": true, "x": 1}',
            ["$.n type", "$.q minLength", "$.x not allowed"],
        ),
        ('{"q": "x", "n": 0, "tags": [true]}', ["$.n minimum", "$.tags[0] enum"]),
        ('{"q": "x", "near": "a"}', ["$.near anyOf"]),
    ],
)
def test_validates_arguments_against_schema(arguments, broken):
    assert list(find_violations(parse_arguments(arguments), FIND_TOOL_SCHEMA)) == broken


# Deliberately corrupted arguments.
@pytest.mark.parametrize(
    "text",
    [
        "{",
        "[1]",
        '{"a": NaN}',
        '{"a": 1e999}',
        '{"a": 1, "a": 2}',
        '{"a": "\\ud800"}',
        '{"a":' * 9999,
    ],
)
def test_malformed_or_ambiguous_arguments_parse_to_none(text):
    assert parse_arguments(text) is None


def test_equivalent_arguments_have_same_canonical_json():
    variants = ['{"b": 1.0, "a": "\\u00e9"}', '{ "a":"é" ,\n"b":1e0}']

    assert {canonical_json(parse_arguments(text)) for text in variants} == {
        '{"a":"é","b":1}'
    }


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


def test_deeply_nested_arguments_are_valid():
    assert parse_arguments('{"a":' * 500 + "1" + "}" * 500)


@pytest.mark.parametrize("part_messages", [1, 7, 4096])
def test_concatenated_parts_match_reference_with_turn_gaps_and_duplicates(
    part_messages,
):
    rng = random.Random(part_messages)
    conversations = {
        conv_id: make_out_of_order_conversation(rng) for conv_id in range(20)
    }

    records = formatted(
        {conv_id: conversations[conv_id] * (conv_id + 1) for conv_id in conversations},
        part_messages=part_messages,
    )

    assert all(
        record.valid and record.n_messages <= part_messages for record in records
    )
    for conv_id, turns in conversations.items():
        parts = [record for record in records if record.conv_id == conv_id]
        assert [record.part for record in parts] == list(range(len(parts)))
        assert [
            entry for record in parts for entry in summarise_messages(record)
        ] == reference_message_summary(turns)


def test_orders_tool_calls_and_results_by_dependency():
    plain_args = '{"q": "x"}'
    uses_a = '{"q": {"$result": "a"}}'
    uses_b = '{"q": {"$result": "b"}}'
    conversations = {
        1: [
            make_turn(0),
            calls(1, "Wait.", a='{"q": "é", "n": 2.0}'),
            make_turn(2, text="bye"),
            answers(9000, "a"),
        ],
        2: [
            calls(1, b=uses_a, a=plain_args, c=plain_args),
            *map(answers, (0, 2, 3), "bca", "BCA"),
        ],
        3: [
            calls(0, a=plain_args),
            answers(1, "a", "one"),
            calls(2, a=uses_a),
            answers(3, "a", "two"),
        ]
        * 2,
        4: [calls(0, a=uses_b, b=uses_a), answers(1, "a", "A"), answers(2, "b", "B")],
        5: [calls(0, a=uses_b), answers(1, "a")],
    }

    late, dependent, reused, circular, dangling = formatted(conversations)

    assert late.json == (
        '{"messages":[{"content":"hi","role":"user"},{"content":"Wait.","role":"assistant","tool_calls":'
        '[{"arguments":{"n":2,"q":"é"},"id":"a","name":"find"}]},'
        '{"content":"ok","role":"tool","tool_call_id":"a"},{"content":"bye","role":"user"}]}'
    )
    assert summarise_messages(dependent) == ["a+c", "A", "b", "B", "C"]
    assert summarise_messages(reused) == ["a", "one", "a", "two"]
    assert (
        late.valid
        and dependent.valid
        and reused.valid
        and (reused.n_messages, reused.n_calls) == (4, 2)
    )
    assert circular.problems == ["dependency_cycle"] and circular.n_calls == 2
    assert dangling.problems == ["unknown_reference b"] and summarise_messages(
        dangling
    ) == ["a", "ok"]


def test_reports_validation_errors_without_dropping_messages():
    invalid_tool_turns = [calls(0, a="{", b="{}"), calls(1, name="other", c=None)]
    invalid_tool_turns += [answers(2, "a"), answers(3, "a", "again")]
    edge_case_turns = [
        make_turn(None),
        make_turn(1, None, None),
        make_turn(1, "assistant", "x" * 2_000_000),
    ]
    edge_case_turns += [make_turn(1, text="b"), make_turn(1, text="a")]

    null_id_record, invalid_record = formatted(
        {None: edge_case_turns, 1: invalid_tool_turns}
    )

    assert [text[:2] for text in summarise_messages(null_id_record)] == [
        "a",
        "b",
        "xx",
        "",
        "hi",
    ]
    assert null_id_record.problems == ["missing_turn", "unknown_role"]
    assert (
        summarise_messages(invalid_record) == ["a+b", "ok", "c", "again"]
        and not invalid_record.valid
    )
    assert invalid_record.problems == [
        "call_without_result b",
        "call_without_result c",
        "invalid_arguments b $ required",
        "malformed_arguments a",
        "result_without_call a",
        "unknown_tool c",
    ]


@pytest.mark.usefixtures("nothing_broadcast")
def test_splits_long_conversations_into_bounded_parts():
    long_conversation = [make_turn(n, text=f"{n}") for n in range(9)] + [
        calls(9, a='{"q": "x"}'),
        answers(10, "a"),
        make_turn(11),
    ]
    same_turn_conversation = [make_turn(0, text=f"{n}") for n in range(200)]

    first, second, *same_turn_parts = formatted(
        {1: long_conversation, 2: same_turn_conversation}, part_messages=11
    )

    assert (summarise_messages(first), summarise_messages(second)) == (
        [*"012345678", "a", "ok"],
        ["hi"],
    )
    assert sorted(
        int(text) for part in same_turn_parts for text in summarise_messages(part)
    ) == list(range(200))
    assert max(part.n_messages for part in same_turn_parts) <= 11


def test_reused_call_id_pairs_with_results_in_order_across_parts():
    # Synthetic turns in which every tool call has the same ID.
    def make_exchanges(turns, delay):
        call_turns = [calls(turn, f"ask {turn}", a='{"q": "x"}') for turn in turns]
        return call_turns + [
            answers(turn + delay, "a", f"answer {turn}") for turn in turns
        ]

    late_result_turns = range(0, 40, 4)
    boundary_turns = (9, 11, 13)
    same_turn_exchanges = [calls(0, f"ask {n}", a='{"q": "x"}') for n in range(30)]
    same_turn_exchanges += [answers(1, "a", f"answer {n}") for n in range(30)]
    conversations = {
        1: make_exchanges(late_result_turns, 1000),
        2: make_exchanges(boundary_turns, 1),
        3: same_turn_exchanges,
    }

    records = formatted(conversations, part_messages=10)

    assert sum(len(record.problems) for record in records) == 0
    texts = {conv_id: [] for conv_id in conversations}
    for record in records:
        texts[record.conv_id] += [
            message["content"] for message in json.loads(record.json)["messages"]
        ]
    for conv_id, turns in ((1, late_result_turns), (2, boundary_turns)):
        assert texts[conv_id] == [
            text for turn in turns for text in (f"ask {turn}", f"answer {turn}")
        ]
    assert sorted(texts[3][1::2]) == sorted(f"answer {n}" for n in range(30))


def test_empty_input_returns_empty_output():
    assert format_conversations(make_dataframe([], TURNS_SCHEMA), {}).isEmpty()


def test_sample_conversations_without_tool_columns_preserve_all_turns(
    spark, sample_dir
):
    records_df = conversation_records(spark, sample_dir).orderBy("conv_id")

    actual = [
        (record.conv_id, message["role"], message["content"])
        for record in records_df.collect()
        for message in json.loads(record.json)["messages"]
    ]
    turns = sorted(
        read_stored_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert actual == [(conv_id, role, text) for conv_id, _, role, text in turns]
