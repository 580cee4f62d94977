"""Tests for linking, ordering, validating and serializing tool calls in synthetic chats."""

import json

import pytest
from pyspark.sql.functions import col, lit, parse_json

from railclock.frames import create_local_dataframe
from railclock.llm.chat import TOOL_CALLS_SCHEMA, format_conversations
from railclock.llm.json_schema import parse_json_strict, schema_depth, find_violations
from railclock.llm.queries import formatted_conversations
from tests.llm.corpora import read_table_rows
from tests.support import evaluate, records

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = {"echo": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_tool_call(
    call_id: str | None,
    *depends_on: str,
    name: str = "echo",
    arguments: str | None = "{}",
):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_tool_call_message(conv_id: int, turn: int, *calls: dict) -> tuple:
    return conv_id, turn, "assistant", "on it", list(calls), None


def result(conv_id: int, turn: int, call_id: str | None) -> tuple:
    return conv_id, turn, "tool", f"for {call_id}", None, call_id


def collect_formatted_conversations(spark, rows: list[tuple], **options) -> list[dict]:
    conflicting_columns = dict.fromkeys(("json", "place", "layer"), lit(0))
    messages = create_local_dataframe(spark, rows, MESSAGES_SCHEMA).withColumns(
        conflicting_columns
    )
    return records(
        format_conversations(messages, TOOLS, **options).orderBy("conv_id", "part")
    )


def to_canonical_json(messages: list[dict]) -> str:
    return json.dumps(
        {"messages": messages}, sort_keys=True, separators=",:", ensure_ascii=False
    )


def test_orders_tool_calls_and_results_by_dependency(spark):
    arguments = ' {"z": [1.50, null, "\\u00e9"], "n" : 1} '
    calls = (
        make_tool_call("c", "a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("a", arguments=arguments),
        make_tool_call("d"),
    )
    rows = [
        result(1, 0, "c"),
        result(1, 9, "a"),
        result(1, 3, "d"),
        result(1, None, "b"),
    ]
    rows += [
        make_tool_call_message(1, 2, *calls),
        (1, 1, "user", 'say "é"\n', None, None),
    ]
    rows += [(1, 4, "assistant", "done", [], None)]

    def make_exchange(content: str, *ids: str) -> list[dict]:
        arguments_by_id = {"a": {"n": 1, "z": [1.5, None, "é"]}}
        tool_calls = [
            {"id": id_, "name": "echo", "arguments": arguments_by_id.get(id_, {})}
            for id_ in ids
        ]
        return [
            {"role": "assistant", "content": content, "tool_calls": tool_calls},
            *(
                dict(role="tool", name="echo", tool_call_id=i, content=f"for {i}")
                for i in ids
            ),
        ]

    first_message = {"role": "user", "content": 'say "é"\n'}
    last_message = {"role": "assistant", "content": "done"}
    expected = [
        first_message,
        *make_exchange("on it", "a", "d"),
        *make_exchange("", "b"),
        *make_exchange("", "c"),
        last_message,
    ]
    assert collect_formatted_conversations(spark, rows) == [
        {
            "conv_id": 1,
            "part": 0,
            "n_messages": 9,
            "problems": [],
            "json": to_canonical_json(expected),
        }
    ]


def test_reports_all_validation_errors_without_dropping_messages(spark):
    def make_exchange_rows(conv_id: int, turn: int, *calls: dict) -> list[tuple]:
        return [
            make_tool_call_message(conv_id, turn, *calls),
            *(result(conv_id, 9, c["id"]) for c in calls),
        ]

    cases = [
        (
            [make_tool_call_message(0, 1, make_tool_call("a"))],
            ["a: call without a result"],
        ),
        ([result(1, 1, "a")], ["a: result without a call"]),
        (
            make_exchange_rows(2, 1, make_tool_call("a")) * 2,
            ["a: repeated call id", "a: repeated result"],
        ),
        (
            make_exchange_rows(
                3, 1, make_tool_call("a", "b"), make_tool_call("b", "a")
            ),
            [f"{i}: dependency cycle" for i in "ab"],
        ),
        (
            make_exchange_rows(4, 1, make_tool_call("a", "x")),
            ["x: needed but never called"],
        ),
        (
            make_exchange_rows(5, 1, make_tool_call("a", "b"))
            + make_exchange_rows(5, 2, make_tool_call("b")),
            ["b: needed before it is called"],
        ),
        (
            make_exchange_rows(6, 1, make_tool_call("a"))
            + make_exchange_rows(6, 2, make_tool_call("b", "a")),
            [],
        ),
        (
            make_exchange_rows(7, 1, make_tool_call("a", name="other")),
            ["a: unknown tool"],
        ),
        (
            make_exchange_rows(8, 1, make_tool_call("a", arguments='{"n": 1} x')),
            ["a: arguments are not JSON"],
        ),
        (
            make_exchange_rows(9, 1, make_tool_call("a", arguments=None)),
            ["a: arguments are not JSON"],
        ),
        (
            make_exchange_rows(10, 1, make_tool_call("a", arguments='{"n": "1"}')),
            ["a: $.n has the wrong type"],
        ),
        (make_exchange_rows(11, 1, make_tool_call(None)), ["null: missing id"]),
        ([(12, None, None, None, None, None)], ["unknown: unknown role"]),
    ]
    actual = collect_formatted_conversations(
        spark, [row for rows, _ in cases for row in rows]
    )
    assert [row["problems"] for row in actual] == [problems for _, problems in cases]
    assert [len(json.loads(row["json"])["messages"]) for row in actual] == [
        len(r) for r, _ in cases
    ]


def test_validates_arguments_at_every_nesting_level(spark):
    row_schema = {
        "type": "object",
        "properties": {"size": {"enum": [1, "big"]}},
        "required": ["size"],
    }
    schema = {
        "type": "object",
        "properties": {
            "count": {"type": "integer", "minimum": 1, "maximum": 3},
            "note": {"type": ["string", "null"]},
            "rows": {"type": "array", "items": row_schema},
            "scores": {"additionalProperties": {"type": "number"}},
        },
        "required": ["count"],
        "additionalProperties": False,
    }
    expected = {
        '{"count": 3.0, "note": null, "rows": [{"size": "big", "x": 1}], "scores": {"a": 1}}': [],
        '{"count": 1, "rows": []}': [],
        "{}": ["$.count is missing"],
        "[1]": ["$ has the wrong type"],
        '{"count": 4, "extra": 1}': [
            "$.extra is not allowed",
            "$.count is out of range",
        ],
        '{"count": 1.5, "note": true}': [
            "$.count has the wrong type",
            "$.note has the wrong type",
        ],
        '{"count": null}': ["$.count has the wrong type"],
        '{"count": 1, "scores": {"a": "1"}}': ["$.scores.a has the wrong type"],
        '{"count": 1, "rows": [{}, {"size": "1"}]}': [
            "$.rows[0].size is missing",
            "$.rows[1].size is not a listed value",
        ],
    }
    schema_variant = parse_json(lit(json.dumps(schema)))
    violations = find_violations(
        parse_json_strict(col("text")), schema_variant, schema_depth(schema)
    )
    assert evaluate(spark, violations, "text string", expected) == list(
        expected.values()
    )


def test_rejects_schemas_with_unsupported_constraints(spark):
    messages = create_local_dataframe(
        spark,
        [make_tool_call_message(1, 1, make_tool_call("a")), result(1, 2, "a")],
        MESSAGES_SCHEMA,
    )
    unsupported = {
        "$ref": "#",
        "const": 1,
        "pattern": "a",
        "items": [{}],
        "exclusiveMinimum": 0,
    }
    unsupported |= dict.fromkeys(("anyOf", "oneOf", "allOf"), [{}])
    unsupported |= dict.fromkeys(("minLength", "maxLength", "minItems", "maxItems"), 1)
    for keyword, value in [*unsupported.items(), ("items", False)]:
        flat_schema = {keyword: value}
        nested_schema = {
            "properties": {"n": {"items": {"additionalProperties": flat_schema}}}
        }
        with pytest.raises(ValueError) as exc_info:
            format_conversations(messages, {"flat": flat_schema, "deep": nested_schema})
        expected_paths = (
            f"flat.{keyword}, deep.properties.n.items.additionalProperties.{keyword}"
        )
        assert str(exc_info.value).endswith(expected_paths)

    annotated_schema = {
        "title": "Echo",
        "x-group": 1,
        "properties": {"pattern": {"default": {"not": 1}}},
    }
    assert (
        format_conversations(messages, {"echo": annotated_schema}).first()["problems"]
        == []
    )


def test_splits_long_conversations_across_rows(spark):
    texts = [f"turn {turn}" for turn in range(94)] + ["long " * 100_000]
    rows = [(None, turn, "user", text, None, None) for turn, text in enumerate(texts)]
    rows += [(1, 0, "user", "same", None, None)] * 25 + [
        (2, 0, "user", "short", None, None)
    ]
    actual = collect_formatted_conversations(spark, rows[::-1], messages_per_part=10)
    assert [row["n_messages"] for row in actual] == [*[10] * 9, 5, 10, 10, 5, 1]
    contents = [
        message["content"]
        for row in actual
        for message in json.loads(row["json"])["messages"]
    ]
    assert contents == [row[3] for row in rows]


def test_sample_conversations_round_trip(spark, sample):
    expected: dict[int, list] = {}
    for row in sorted(
        read_table_rows(sample, "conversations"), key=lambda row: row["turn"]
    ):
        message = {"role": row["role"], "content": row["text"]}
        expected.setdefault(row["conv_id"], []).append(message)
    actual = formatted_conversations(spark, sample).select("conv_id", "json").collect()
    assert dict(actual) == {
        conv_id: to_canonical_json(messages) for conv_id, messages in expected.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_conversations(spark, []) == []
