"""Tests for tool call linking and validation. All chat turns, tools and results are synthetic."""

import hashlib
import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dawncast.llm.json_schema import (
    to_canonical_json,
    parse,
    require_supported,
    iter_violations,
)
from dawncast.llm.tool_calls import (
    MESSAGES_SCHEMA,
    link_tool_calls,
    plan_calls,
    build_transcripts,
)
from tests.support import make_df, settings

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
        "additionalProperties": False,
    },
    "ping": True,
}


def make_tool_call(call_id, *depends_on, name="ping", arguments=None) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_assistant_message(turn, *calls, conv_id=1) -> dict:
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "assistant",
        "tool_calls": list(calls),
    }


def result(turn, call_id, text, conv_id=1) -> dict:
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "tool",
        "text": text,
        "tool_call_id": call_id,
    }


def link_messages(spark, *messages):
    colliding_columns = dict.fromkeys(
        ["message", "key", "step", "json", "position", "problems", "row"], lit("own")
    )
    return link_tool_calls(
        make_df(spark, MESSAGES_SCHEMA, *messages)
        .repartition(3)
        .withColumns(colliding_columns),
        TOOLS,
    )


def test_canonical_json_normalizes_equivalent_values():
    assert (
        to_canonical_json(parse('{ "b": [1.0, 1e2, -0.0, 0.5], "a": "\\u00e9\\n" }'))
        == '{"a":"é\\n","b":[1,100,0,0.5]}'
    )


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "{", "[" * 200_000],
    ids=range(6),
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": "integer"}, ["$:type"]),
        (
            3,
            {"type": ["null", "number"], "minimum": 3, "exclusiveMaximum": 3},
            ["$:exclusiveMaximum"],
        ),
        (True, {"enum": [1, "x"]}, ["$:enum"]),
        (1, {"const": 1.0, "minLength": 5}, []),
        ("ab", {"maxLength": 1, "pattern": "^b"}, ["$:maxLength", "$:pattern"]),
        (
            [1, "x"],
            {"items": {"type": "integer"}, "minItems": 3},
            ["$:minItems", "$[1]:type"],
        ),
        ({"b": 1}, TOOLS["add"], ["$.a:required", "$.b:forbidden"]),
        (2.5, {"anyOf": [{"type": "integer"}, {"maximum": 2}]}, ["$:anyOf"]),
    ],
)
def test_schema_violations(value, schema, expected):
    assert list(iter_violations(value, schema)) == expected


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported({"properties": {"a": {"items": {"oneOf": []}}}})


def test_calls_are_topologically_sorted():
    rng = random.Random(0)
    calls = [
        make_tool_call(str(n), *map(str, rng.sample(range(n), min(n, 2))))
        for n in range(300)
    ]
    order = [planned["id"] for planned in plan_calls(rng.sample(calls, 300), TOOLS)]
    assert all(
        order.index(dep_id) < order.index(call["id"])
        for call in calls
        for dep_id in call["depends_on"] or ()
    )


def test_conversation_serializes_to_canonical_json(spark):
    messages = [
        {"conv_id": 1, "turn": 0, "role": "user", "text": "Sum, s'il vous plaît"},
        make_assistant_message(
            1,
            make_tool_call("y", "x", name="add", arguments='{ "a": 2.0 }'),
            make_tool_call("x"),
        ),
        result(2, "y", "4"),
        result(3, "x", "pong"),
    ]
    [row] = build_transcripts(
        link_messages(spark, *messages, *messages), max_messages=2
    ).collect()
    assert (row.n_messages, row.n_tool_messages, row.problems) == (4, 2, [])
    assert row.json == (
        '{"messages":[{"content":"Sum, s\'il vous plaît","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":'
        '[{"arguments":{},"id":"x","name":"ping"},{"arguments":{"a":2},"id":"y","name":"add"}]},'
        '{"content":"pong","name":"ping","role":"tool","tool_call_id":"x"},'
        '{"content":"4","name":"add","role":"tool","tool_call_id":"y"}]}'
    )


def test_reports_all_problems_without_dropping_messages(spark):
    messages = [
        make_assistant_message(
            1,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            None,
            make_tool_call("c", "e", name=None),
            make_tool_call(None, name="add", arguments="{"),
        ),
        *(
            result(turn, call_id, f"r{turn}")
            for turn, call_id in enumerate(["a", "b", "c", "c", "z", None], 2)
        ),
        make_assistant_message(
            8,
            make_tool_call("c"),
            make_tool_call("e", "a", None, name="add", arguments='{"a": "1"}'),
            make_tool_call("f", "nowhere"),
        ),
        result(0, "e", "early"),
        result(9, "f", "of another conversation", conv_id=2),
    ]
    rows = (
        link_messages(spark, *messages)
        .filter("conv_id = 1 AND role = 'tool'")
        .orderBy("position")
        .collect()
    )
    assert [
        (
            json.loads(row.json)["tool_call_id"],
            json.loads(row.json)["content"],
            row.problems,
        )
        for row in rows
    ] == [
        ("c", "r4", ["unknown_tool", "unknown_dependency"]),
        (None, None, ["malformed_arguments", "missing_result"]),
        ("a", "r2", ["cyclic_dependency"]),
        ("b", "r3", ["cyclic_dependency"]),
        ("c", "r5", ["duplicate_result"]),
        ("z", "r6", ["orphan_result"]),
        (None, "r7", ["orphan_result"]),
        ("c", None, ["duplicate_call_id"]),
        ("e", "early", ["invalid_arguments:$.a:type"]),
        ("f", None, ["unknown_dependency", "missing_result"]),
    ]


def test_handles_nulls_tied_turns_and_conversation_spanning_partitions(spark):
    long_text = "word " * 200_000
    messages = [
        {"conv_id": 1, "turn": n // 2, "role": "user", "text": f"{n // 2} {n}"}
        for n in range(1000)
    ]
    messages += [
        {},
        make_assistant_message(1, make_tool_call("a"), conv_id=None),
        result(None, "a", long_text, conv_id=None),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        null_id_transcript, *parts = (
            build_transcripts(link_messages(spark, *messages), 300)
            .orderBy("conv_id", "part")
            .collect()
        )
    assert [
        (m["role"], m["content"])
        for m in json.loads(null_id_transcript.json)["messages"]
    ] == [
        (None, None),
        ("assistant", None),
        ("tool", long_text),
    ]
    assert [part.n_messages for part in parts] == [300, 300, 300, 100]
    turns = [
        int(message["content"].split()[0])
        for part in parts
        for message in json.loads(part.json)["messages"]
    ]
    assert turns == [n // 2 for n in range(1000)]


def test_messages_with_special_characters_are_canonical(spark):
    special_chars = 'é"\\\x1f\n😀'
    messages = [
        make_assistant_message(
            1,
            make_tool_call(special_chars, name=special_chars, arguments=special_chars),
            make_tool_call(None, name=None),
        ),
        result(2, special_chars, special_chars),
    ]
    serialized = [
        row.json
        for row in link_messages(
            spark,
            *messages,
            {"role": special_chars, "text": special_chars},
            make_assistant_message(3, None),
        ).collect()
    ]
    assert len(serialized) == 5 and serialized == [
        to_canonical_json(parse(message)) for message in serialized
    ]


def test_skewed_call_id_is_linked_to_one_result(spark):
    messages = [
        make_assistant_message(2 * n, make_tool_call("same"), make_tool_call(None))
        for n in range(600)
    ]
    messages += [
        result(2 * n + 1, call_id, f"r{n}")
        for n in range(600)
        for call_id in ("same", "lost")
    ]
    rows = link_messages(spark, *messages).filter("role = 'tool'").collect()
    assert [json.loads(row.json)["content"] for row in rows if not row.problems] == [
        "r0"
    ]
    expected = {
        "duplicate_call_id": 599,
        "duplicate_result": 599,
        "missing_result": 600,
        "orphan_result": 600,
    }
    assert Counter(problem for row in rows for problem in row.problems) == expected


def test_empty_table_returns_no_transcripts(spark):
    assert build_transcripts(link_messages(spark)).collect() == []


def reference_link_tool_calls(messages: list[dict]) -> list[tuple[dict, set[str]]]:
    """Link one conversation's tool calls by brute force and return each output message with its problems."""

    def sort_key(message: dict) -> tuple:
        # Break ties on turn using the digest of the message's JSON with null fields omitted.
        calls = [
            {k: v for k, v in call.items() if v is not None}
            for call in message.get("tool_calls", ())
        ]
        fields = {
            k: calls if k == "tool_calls" else v
            for k, v in message.items()
            if v is not None
        }
        digest = hashlib.sha256(
            json.dumps(fields, separators=(",", ":")).encode()
        ).digest()
        return message["turn"] is not None, message["turn"] or 0, digest

    def topological_sort(calls: list[dict]) -> list[tuple[dict, bool]]:
        ids = [call["id"] for call in calls]
        ordered = []
        pending = list(range(len(calls)))
        dependencies = [
            {ids.index(dep_id) for dep_id in call["depends_on"] or () if dep_id in ids}
            for call in calls
        ]
        while ready := [i for i in pending if dependencies[i] <= set(ordered)]:
            ordered.append(pending.pop(pending.index(ready[0])))
        return [(calls[i], i in pending) for i in ordered + pending]

    log = [message for _, message in sorted({sort_key(m): m for m in messages}.items())]
    output = []
    seen_ids = set()
    call_ids = {
        call["id"] for message in log for call in message.get("tool_calls", ())
    } - {None}
    results_by_id = {
        m["tool_call_id"]: m
        for m in reversed(log)
        if m["role"] == "tool" and m["tool_call_id"] in call_ids
    }
    for message in log:
        entry = {"content": message.get("text"), "role": message["role"]}
        prior_ids = set(seen_ids)
        if message["role"] == "tool":
            if results_by_id.get(call_id := message["tool_call_id"]) is not message:
                problem = "duplicate_result" if call_id in call_ids else "orphan_result"
                output.append(
                    (entry | {"name": None, "tool_call_id": call_id}, {problem})
                )
            continue
        output.append((entry, set()))
        for call, is_cyclic in topological_sort(calls := message.get("tool_calls", [])):
            arguments = (
                call["arguments"]
                if call["arguments"] == "{"
                else json.loads(call["arguments"] or "{}")
            )
            entry.setdefault("tool_calls", []).append(
                {"arguments": arguments, "id": call["id"], "name": call["name"]}
            )
            tool_result = (
                None if call["id"] in seen_ids else results_by_id.get(call["id"])
            )
            problem_flags = {
                "unknown_tool": call["name"] not in TOOLS,
                "malformed_arguments": arguments == "{",
                "invalid_arguments:$.a:required": call["name"] == "add"
                and arguments == {},
                "cyclic_dependency": is_cyclic,
                "unknown_dependency": set(call["depends_on"] or ())
                - prior_ids
                - {other["id"] for other in calls},
                "duplicate_call_id": call["id"] in seen_ids,
                "missing_result": call["id"] not in seen_ids and tool_result is None,
            }
            tool_message = {
                "content": tool_result and tool_result["text"],
                "name": call["name"],
                "tool_call_id": call["id"],
            }
            output.append(
                (
                    tool_message | {"role": "tool"},
                    {name for name, flagged in problem_flags.items() if flagged},
                )
            )
            seen_ids |= {call["id"]} - {None}
    return output


def test_random_conversations_with_errors_and_null_or_tied_turns_match_reference(spark):
    rng, ids = random.Random(5), [*"abcdefg", None]

    def random_call() -> dict:
        call_kwargs = {
            "name": rng.choice(["add", "ping", "pong"]),
            "arguments": rng.choice([None, "{", '{"a": 1}']),
        }
        return make_tool_call(
            rng.choice(ids), *rng.sample(ids[:-1], rng.randrange(3)), **call_kwargs
        )

    def random_message(conv_id: int | None) -> dict:
        turn = rng.choice([None, *range(7)])
        text = rng.choice([None, "yes", "no"])
        text_message = {
            "conv_id": conv_id,
            "turn": turn,
            "role": rng.choice(["user", None]),
            "text": text,
        }
        assistant_message = make_assistant_message(
            turn, *(random_call() for _ in range(rng.randint(1, 4))), conv_id=conv_id
        )
        return rng.choice(
            [
                text_message,
                assistant_message,
                *[result(turn, rng.choice(ids), text, conv_id)] * 2,
            ]
        )

    conversations = {
        conv_id: [random_message(conv_id) for _ in range(rng.randint(1, 14))]
        for conv_id in [None, *range(80)]
    }
    rows = (
        link_messages(spark, *sum(conversations.values(), conversations[0]))
        .orderBy("position")
        .collect()
    )
    for conv_id, messages in conversations.items():
        actual = [
            (json.loads(row.json), set(row.problems))
            for row in rows
            if row.conv_id == conv_id
        ]
        assert actual == reference_link_tool_calls(messages)
    assert len({problem for row in rows for problem in row.problems}) == 9
