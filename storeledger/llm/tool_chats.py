"""Chats with tool calls, as one line of canonical JSON per message.

Calls are joined to their results by identifier, ordered so that a call follows
the results it needs, and their arguments checked against the tools' schemas. All
of it is built-in column functions; no chat is gathered in one place, so a very
long one is no different from many short ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.session import frozen

# The variant types that each JSON schema type admits.
_ADMITTED = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL[(].*[)]",
    "boolean": "BOOLEAN",
    "object": "OBJECT<.*>",
    "array": "ARRAY<.*>",
}


@dataclass(frozen=True)
class Tool:
    """A tool's arguments: the JSON type of each, and which must be given.
    Other arguments than these are not allowed."""

    types: Mapping[str, str]
    required: tuple[str, ...] = field(default=())


def _argument_error(tool: Tool, arguments: Column) -> Column:
    """The first fault of parsed ``arguments`` under the tool's schema, or null."""
    error = F.when(~F.schema_of_variant(arguments).rlike("^OBJECT<"), "arguments are not an object")
    given = F.json_object_keys(F.to_json(arguments))
    for name in tool.required:
        error = error.when(~F.array_contains(given, name), f"missing argument {name}")
    for name, kind in tool.types.items():
        value = F.schema_of_variant(F.variant_get(arguments, f"$['{name}']", "variant"))
        error = error.when(
            F.array_contains(given, name) & ~F.coalesce(value.rlike(f"^({_ADMITTED[kind]})$"), F.lit(False)),
            f"argument {name} is not of type {kind}",
        )
    allowed = F.array(*map(F.lit, tool.types)) if tool.types else F.array().cast("array<string>")
    return error.when(F.size(F.array_except(given, allowed)) > 0, "unknown argument")


def _ordered(calls: DataFrame) -> DataFrame:
    """Add ``place`` and ``depth`` to ``calls`` (chat_id, call_id, turn, needs).

    A call without needs is at its own turn and depth 0. Others come no earlier
    than the calls they need and one deeper than the deepest. Each round looks twice
    as far back as the one before: from the calls that lie ``reach`` needs behind a
    call, it takes what they know of those behind them. A chain of a thousand calls
    takes ten rounds. What reaches back further than its chat has calls is part of a
    cycle, or waits for one, and keeps its turn with a null depth. Needs that no call
    has are ignored."""
    key, reach = ["chat_id", "call_id"], 1
    known = calls.select("chat_id", F.col("call_id").alias("need"))
    back = calls.select(*key, F.explode(F.array_distinct("needs")).alias("need")).join(known, ["chat_id", "need"])
    back = frozen(back.select(*key, "need"))
    longest = calls.groupBy("chat_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    state = calls.select(*key, F.col("turn").alias("place"), F.lit(0).alias("depth"))
    while not back.isEmpty() and reach <= 2 * longest:
        behind = back.join(state.withColumnRenamed("call_id", "need"), ["chat_id", "need"])
        behind = behind.groupBy(*key).agg(F.max("place").alias("place_behind"), F.max("depth").alias("depth_behind"))
        state = frozen(
            state.join(behind, key, "left").select(
                *key,
                F.greatest("place", "place_behind").alias("place"),
                F.coalesce(F.col("depth_behind") + reach, "depth").alias("depth"),
            )
        )
        further = back.select("chat_id", F.col("call_id").alias("need"), F.col("need").alias("beyond"))
        back = frozen(back.join(further, ["chat_id", "need"]).select(*key, F.col("beyond").alias("need")).distinct())
        reach *= 2
    endless = back.select(*key).distinct().withColumn("endless", F.lit(True))
    ordered = calls.join(state, key, "left").join(endless, key, "left")
    settled = F.col("endless").isNull()
    return ordered.select(
        *calls.columns,
        F.coalesce(F.when(settled, F.col("place")), "turn").alias("place"),
        F.when(settled, F.col("depth")).alias("depth"),
    )


def format_tool_chats(messages: DataFrame, tools: Mapping[str, Tool]) -> DataFrame:
    """``chat_id, place, depth, turn, step, role, call_id, message, error`` for
    every message; sorting a chat by ``place, depth, call_id, step`` (nulls first)
    gives its lines.

    ``messages``: ``chat_id, turn, role, text``, and for calls ``call_id, tool,
    arguments`` (JSON text) and ``needs`` (ids of calls whose results it uses);
    a result has the role 'tool' and the ``call_id`` it answers. Other columns
    are ignored, exact copies of a message count once.

    Plain messages (step 0) come before the calls (1) of their turn, and a result
    (2) directly after its call, wherever it was logged. ``error`` names the first fault: a call without
    result, with the id of an earlier call, in a cycle, of an unknown tool or
    with arguments that its schema does not allow; a result without call. Faulty
    messages stay, so a reader may drop their chats. ``message`` has its keys
    in alphabetical order and leaves out nulls."""
    columns = ["chat_id", "turn", "role", "text", "call_id", "tool", "arguments", "needs"]
    messages = messages.select(*columns).distinct()
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    is_call = ~is_result & F.col("tool").isNotNull()
    key = ["chat_id", "call_id"]

    calls = messages.where(is_call)
    firsts = calls.groupBy(*key).agg(F.min_by(F.struct("turn", "needs"), F.struct("turn", "tool", "arguments")).alias("m"))
    firsts = _ordered(firsts.select(*key, "m.turn", "m.needs")).select(
        *key, F.col("turn").alias("call_turn"), "place", "depth"
    )
    answered = messages.where(is_result).select(*key).distinct().withColumn("answered", F.lit(True))
    links = firsts.join(answered, key, "left")

    parsed = F.try_parse_json("arguments")
    fault = F.when(F.col("call_turn").isNull(), "call without id")
    fault = fault.when(F.col("turn") != F.col("call_turn"), "repeated call id").when(F.col("depth").isNull(), "call in a cycle")
    fault = fault.when(F.col("answered").isNull(), "call without result")
    fault = fault.when(~F.col("tool").isin(*tools), "unknown tool").when(parsed.isNull(), "arguments are not JSON")
    for name, tool in tools.items():
        fault = fault.when(F.col("tool") == name, _argument_error(tool, parsed))
    result_fault = F.when(F.col("call_turn").isNull(), "result without call")

    call = F.struct(
        F.coalesce(F.to_json(parsed), F.col("arguments")).alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name")
    )
    message = F.struct(
        F.col("text").alias("content"),
        "role",
        F.when(is_call, call).alias("tool_call"),
        F.when(is_result, F.col("call_id")).alias("tool_call_id"),
    )
    return messages.join(links, key, "left").select(
        "chat_id",
        F.coalesce(F.when(is_call | is_result, F.col("place")), "turn").alias("place"),
        F.coalesce(F.when(is_call | is_result, F.col("depth")), F.lit(0)).alias("depth"),
        "turn",
        F.when(is_result, 2).when(is_call, 1).otherwise(0).alias("step"),
        "role",
        "call_id",
        F.to_json(message).alias("message"),
        F.when(is_call, fault).when(is_result, result_fault).alias("error"),
    )
