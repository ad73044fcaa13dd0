"""Tool calls: links, order, checked arguments and canonical JSON."""

import json

from storeledger.llm.tool_chats import Tool, format_tool_chats

TOOLS = {"find": Tool({"q": "string", "n": "integer", "deep": "boolean"}, ("q",)), "now": Tool({})}
SCHEMA = "chat_id long, turn long, role string, text string, call_id string, tool string, arguments string, needs array<string>, place string"


def call(turn, call_id, tool="find", arguments='{"q": "x"}', needs=None, chat=1):
    return (chat, turn, "assistant", None, call_id, tool, arguments, needs, "")


def result(turn, call_id, text="ok", chat=1):
    return (chat, turn, "tool", text, call_id, None, None, None, "")


def formatted(spark, rows):
    lines = format_tool_chats(spark.createDataFrame(rows, SCHEMA), TOOLS).collect()
    return sorted(lines, key=lambda r: (r["chat_id"] or 0, r["place"] or 0, r["depth"], r["call_id"] or "", r["step"]))


def test_calls_follow_the_results_they_need(spark):
    # A made-up chat that was logged out of order.
    rows = [(1, 0, "user", "hi", None, None, None, None, ""), call(1, "c", needs=["b", "a", "gone"]), result(1, "c"),
            call(2, "b", needs=["a"]), result(2, "b"), result(1, "a", "early"), call(3, "a"), call(3, "a")]
    lines = formatted(spark, rows)
    assert [(r["call_id"], r["role"]) for r in lines] == [
        (None, "user"), ("a", "assistant"), ("a", "tool"), ("b", "assistant"), ("b", "tool"), ("c", "assistant"), ("c", "tool")]
    assert all(r["error"] is None for r in lines)


def test_json_is_canonical(spark):
    rows = [call(0, "a", arguments='{ "q":"é\\u0041", "n" : 3 }'), result(0, "a", 'say "x"\n')]
    first, second = formatted(spark, rows)
    assert first["message"] == '{"role":"assistant","tool_call":{"arguments":"{\\"n\\":3,\\"q\\":\\"éA\\"}","id":"a","name":"find"}}'
    assert json.loads(second["message"]) == {"content": 'say "x"\n', "role": "tool", "tool_call_id": "a"}


def test_faults_are_named(spark):
    cases = {
        "missing argument q": '{"n": 1}',
        "argument q is not of type string": '{"q": 1}',
        "argument n is not of type integer": '{"q": "", "n": 1.5}',
        "argument deep is not of type boolean": '{"q": "", "deep": null}',
        "unknown argument": '{"q": "", "z": 1}',
        "arguments are not an object": "[1]",
        "arguments are not JSON": "{q",
        None: '{"q": "", "n": 1, "deep": false}',
    }
    rows = [x for i, a in enumerate(cases.values()) for x in (call(i, f"c{i}", arguments=a), result(i, f"c{i}"))]
    assert [r["error"] for r in formatted(spark, rows) if r["step"] == 1] == list(cases)
    rows = [call(0, "x", "other"), result(0, "x"), call(1, "y"), result(2, "z"), call(3, "r"), result(3, "r"), call(4, "r"),
            call(5, "p", needs=["q"]), call(6, "q", needs=["p"]), result(5, "p"), result(6, "q"), call(7, None), call(8, "n", "now", "{}"),
            result(8, "n")]
    errors = {(r["turn"], r["step"]): r["error"] for r in formatted(spark, rows)}
    assert {k: v for k, v in errors.items() if v} == {
        (0, 1): "unknown tool", (1, 1): "call without result", (2, 2): "result without call", (4, 1): "repeated call id",
        (5, 1): "call in a cycle", (6, 1): "call in a cycle", (7, 1): "call without id"}


def test_empty_and_null_rows(spark):
    assert formatted(spark, []) == []
    assert len(formatted(spark, [(None,) * 9, (1, None, None, None, None, None, None, None, "")])) == 2


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from storeledger.llm import tool_chats

    written, frozen = [], tool_chats.frozen
    monkeypatch.setattr(tool_chats, "frozen", lambda df: written.append(1) or frozen(df))
    names = [f"c{i:03}" for i in range(100)]
    # Logged backwards: the last turn comes first in the chain. Call c050 needs two others.
    rows = [call(200 - i, name, needs=[names[i - 1]] if i else None) for i, name in enumerate(names)]
    rows[50] = call(150, "c050", needs=["c049", "c010"])
    lines = {r["call_id"]: (r["place"], r["depth"]) for r in formatted(spark, [*rows, call(0, "loop", needs=["loop"]), call(1, "after", needs=["loop", "c003"])])}
    assert {name: lines[name] for name in names} == {name: (200, i) for i, name in enumerate(names)}
    assert len(written) < 20
