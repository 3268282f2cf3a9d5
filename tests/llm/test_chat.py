"""Tests for chat formatting. All turns and tool calls are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoalmark.llm.chat import (
    CALLS_TYPE,
    format_conversations,
    sort_calls_topologically,
)
from shoalmark.llm.tool_schemas import (
    canonical_json,
    check_schema,
    matches_schema,
    parse_json,
)
from tests.support import rows

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "tide": {
        "type": "object",
        "properties": {
            "port": {"type": "string"},
            "days": {"type": "integer", "minimum": 1},
        },
        "required": ["port"],
        "additionalProperties": False,
    }
}


def call(call_id, *depends_on, name="tide", arguments='{"port": "Cádiz"}') -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_message(turn, *calls) -> dict:
    return {"turn": turn, "role": "assistant", "tool_calls": list(calls)}


def result(turn, call_id, text="high") -> dict:
    return {"turn": turn, "role": "tool", "text": text, "tool_call_id": call_id}


def formatted(spark, conversations: dict, **options):
    messages = [
        {"conv_id": conv_id, **message}
        for conv_id, turns in conversations.items()
        for message in turns
    ]
    df = spark.createDataFrame(messages[::-1], MESSAGES_SCHEMA).withColumn(
        "json", lit("clash")
    )
    return format_conversations(df, TOOLS, **options)


def test_calls_and_results_are_formatted_as_canonical_json_in_dependency_order(spark):
    messages = [
        {"turn": 0, "role": "user", "text": 'Tides\n"today"?'},
        make_tool_call_message(
            1,
            call("b", "a", arguments='{ "port": "C\\u00e1diz", "days": 2.0 }'),
            call("a"),
        ),
        result(2, "b", "low"),
        {"turn": 3, "role": "assistant", "text": "Done."},
        result(4, "a"),
    ]
    expected = (
        '{"messages":[{"content":"Tides\\n\\"today\\"?","role":"user"},{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"port":"Cádiz"},"depends_on":[],"id":"a","name":"tide"},'
        '{"arguments":{"days":2,"port":"Cádiz"},"depends_on":["a"],"id":"b","name":"tide"}]},'
        '{"content":"high","role":"tool","tool_call_id":"a"},{"content":"low","role":"tool","tool_call_id":"b"},'
        '{"content":"Done.","role":"assistant"}]}'
    )
    records = formatted(spark, {1: messages, None: messages})
    assert rows(records) == [
        (conv_id, 0, expected, 5, 2, [], True) for conv_id in (1, None)
    ]


def test_reports_validation_problems_without_dropping_messages(spark, as_on_a_cluster):
    results = [result(5, "a"), result(6, "b")]
    cases = [
        ("unknown_role", [{"turn": None, "role": None, "text": None}] * 2),
        (
            "unknown_tool",
            [make_tool_call_message(0, call("a", name="wind")), results[0]],
        ),
        (
            "malformed_arguments",
            [make_tool_call_message(0, call("a", arguments='{"port": ')), results[0]],
        ),
        (
            "invalid_arguments",
            [make_tool_call_message(0, call("a", arguments=None)), results[0]],
        ),
        (
            "dependency_cycle",
            [make_tool_call_message(0, call("a", "b"), call("b", "a")), *results],
        ),
        (
            "unmet_dependency",
            [
                make_tool_call_message(0, call("a", "b")),
                make_tool_call_message(1, call("b", "a")),
                *results,
            ],
        ),
        (
            "unmet_dependency",
            [make_tool_call_message(0, call("a", "nowhere")), results[0]],
        ),
        ("missing_call_id", [make_tool_call_message(0, call(None)), result(1, None)]),
        (
            "duplicate_call_id",
            [
                make_tool_call_message(0, call("a")),
                make_tool_call_message(1, call("a")),
                results[0],
            ],
        ),
        (
            "duplicate_result",
            [make_tool_call_message(0, call("a")), results[0], results[0]],
        ),
        ("orphan_result", results),
        ("unanswered_call", [make_tool_call_message(0, call("a"))]),
    ]
    records = formatted(
        spark, {conv_id: messages for conv_id, (_, messages) in enumerate(cases)}
    )
    expected = [
        (conv_id, [problem], False, len(messages))
        for conv_id, (problem, messages) in enumerate(cases)
    ]
    assert rows(records, "conv_id", "problems", "valid", "n_messages") == expected


def test_long_conversation_is_split_into_multiple_records(spark, as_on_a_cluster):
    turns = [{"turn": turn, "role": "user", "text": str(turn)} for turn in range(95)]
    last = {"turn": None, "role": "user", "text": "x" * 10**6}
    records = rows(
        formatted(spark, {1: [*turns, last], 2: turns[:3]}, max_messages=20),
        "conv_id",
        "part",
        "json",
    )
    assert [record[:2] for record in records] == [
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 0),
    ]
    contents = [
        message["content"]
        for record in records[:5]
        for message in json.loads(record[2])["messages"]
    ]
    assert contents == [message["text"] for message in [*turns, last]]


def test_tool_columns_are_optional_for_text_only_and_empty_tables(spark):
    df = spark.createDataFrame(
        [(1, 0, "user", "Hello")], "conv_id long, turn long, role string, text string"
    )
    assert rows(format_conversations(df, {}), "json") == [
        ('{"messages":[{"content":"Hello","role":"user"}]}',)
    ]
    assert format_conversations(df.limit(0), {}).collect() == []


@given(
    st.permutations(range(7)), st.sets(st.tuples(st.integers(0, 6), st.integers(0, 6)))
)
def test_acyclic_calls_are_sorted_topologically(call_ids, pairs):
    edges = {(src, dst) for src, dst in pairs if src < dst}
    ordered, has_cycle = sort_calls_topologically(
        [call(dst, *(a for a, b in edges if b == dst)) for dst in call_ids]
    )
    ids = [tool_call["id"] for tool_call in ordered]
    assert not has_cycle and sorted(ids) == list(range(7))
    assert all(ids.index(src) < ids.index(dst) for src, dst in edges)


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        ({"type": "integer"}, "2.0", "true"),
        ({"type": ["string", "null"], "maxLength": 1}, "null", '"ab"'),
        ({"enum": [1, "a"]}, "1", "true"),
        ({"exclusiveMaximum": 3}, '"text"', "3"),
        ({"items": {"pattern": "^a"}, "minItems": 1}, '["ab"]', '["ba"]'),
        ({"anyOf": [{"const": 1}, {"type": "array"}]}, "[]", "2"),
        (TOOLS["tide"], '{"port": ""}', '{"port": "", "extra": 1}'),
    ],
)
def test_schema_keywords(schema, valid, invalid):
    assert matches_schema(parse_json(valid), schema) and not matches_schema(
        parse_json(invalid), schema
    )


def test_rejects_json_without_canonical_form_and_unsupported_schema_keywords():
    assert (
        canonical_json(parse_json('{"b": [1e2, -0.0, 0.50], "a": "\\u00e9"}'))
        == '{"a":"é","b":[100,0,0.5]}'
    )
    for text in ("NaN", "1e999", '{"a": 1, "a": 2}', '"\\ud800"', "[" * 100_000):
        with pytest.raises(ValueError):
            parse_json(text)
    with pytest.raises(ValueError, match="multipleOf"):
        check_schema({"properties": {"days": {"multipleOf": 2}}})
