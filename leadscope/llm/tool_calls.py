"""Chat formatting for tool use: link calls with results, order them, check arguments, write canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.llm.tables import WorkFolder, work_folder

LINK = ["conv_id", "call_id"]
# JSON schema type names and the Python types that stand for them.
TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "array": list,
    "object": dict,
    "null": type(None),
}


def schema_problems(value: object, schema: dict, where: str = "arguments") -> list[str]:
    """What in ``value`` breaks the schema's type, enum, required, properties, additionalProperties or items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds if k in TYPES)
    if kinds and not fits:
        return [f"{where}: not {' or '.join(kinds)}"]
    found = [f"{where}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{where}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, item in sorted(value.items()):
            if name in known:
                found += schema_problems(item, known[name], f"{where}.{name}")
            elif schema.get("additionalProperties", True) is False:
                found.append(f"{where}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            found += schema_problems(item, schema["items"], f"{where}[{i}]")
    return found


def canonical(value: object) -> str:
    """JSON with sorted keys, no spare spaces and unescaped text, so that equal values give equal strings."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parsed(text: str | None) -> tuple[object, bool]:
    """The value of a JSON text, or the text itself if it isn't JSON.

    Text with half of a surrogate pair can't be written as UTF-8; it counts as not JSON.
    """
    try:
        value = json.loads(text or "{}")
        canonical(value).encode()
        return value, True
    except (ValueError, RecursionError):
        return text, False


def argument_problems(arguments: str | None, schema: str | None) -> list[str]:
    """What is wrong with a call's arguments, or with the schema of its tool."""
    value, is_json = parsed(arguments)
    rules, is_schema = parsed(schema)
    if schema is None:
        return ["unknown tool"]
    if not is_json:
        return ["arguments: not JSON"]
    if not is_schema or not isinstance(rules, dict):
        return ["schema: not a JSON object"]
    try:
        return schema_problems(value, rules)
    except (AttributeError, TypeError):
        return ["schema: malformed"]


def distinct_messages(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Every distinct call and result with its number ``n`` of equal rows, and whether it ``can_link``."""
    calls = calls.select(*LINK, "turn", F.struct("turn", "name", "arguments", "needs").alias("call"))
    results = results.select(*LINK, "turn", F.struct("turn", "content").alias("result"))
    both = calls.unionByName(results, allowMissingColumns=True)
    can_link = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull() & F.col("turn").isNotNull()
    return both.groupBy(*LINK, "turn", "call", "result").agg(F.count("*").alias("n")).withColumn("can_link", can_link)


def link(messages: DataFrame) -> DataFrame:
    """One row per call identifier of a conversation, with its first call, first result and their numbers."""
    number = lambda kind: F.coalesce(F.sum(F.when(F.col(kind).isNotNull(), F.col("n"))), F.lit(0))
    return messages.where("can_link").groupBy(*LINK).agg(
        F.min("call").alias("call"), F.min("result").alias("result"), number("call").alias("n_calls"), number("result").alias("n_results")
    )


def joined_messages(messages: DataFrame, linked: DataFrame) -> DataFrame:
    """The messages to write: first calls with the first results, and all other calls and results by themselves."""
    firsts = linked.withColumnsRenamed({"call": "first_call", "result": "first_result"})
    is_first = F.coalesce(F.col("call") == F.col("first_call"), F.lit(False))
    is_joined = F.coalesce((F.col("result") == F.col("first_result")) & (F.col("n_calls") > 0), F.lit(False))
    result = F.when(is_first, F.col("first_result")).otherwise(F.col("result"))
    rest = ["level", "n_calls", "n_results", "can_link"]
    found = messages.where("can_link").join(firsts, LINK).where(~is_joined).select(*LINK, "turn", "call", result.alias("result"), *rest)
    return found.unionByName(messages.where("not can_link").drop("n"), allowMissingColumns=True)


def levels(calls: DataFrame, work: WorkFolder) -> DataFrame:
    """``level`` of each call: 0 if it needs no other call, else one more than the highest that it needs.

    Needs that name no call of the conversation don't count.  Calls in a cycle,
    or behind one, get no level.  Each round settles one level for all
    conversations at once.
    """
    nodes = calls.select(*LINK).distinct()
    needs = calls.select(*LINK, F.explode("call.needs").alias("needed")).distinct()
    known = nodes.select("conv_id", F.col("call_id").alias("needed"))
    open_needs = work.save(needs.join(known, ["conv_id", "needed"]), "needs-0")
    left = work.save(nodes, "left-0")
    level, settled = 0, None
    while not left.isEmpty():
        ready = work.save(left.join(open_needs, LINK, "left_anti"), f"ready-{level}")
        if ready.isEmpty():
            break
        found = ready.withColumn("level", F.lit(level))
        settled = found if settled is None else settled.union(found)
        level += 1
        done = ready.select("conv_id", F.col("call_id").alias("needed"))
        open_needs = work.save(open_needs.join(done, ["conv_id", "needed"], "left_anti"), f"needs-{level}")
        left = work.save(left.join(ready, LINK, "left_anti"), f"left-{level}")
    return settled if settled is not None else nodes.withColumn("level", F.lit(0))


def link_problems(row: dict) -> list[str]:
    """What is wrong between the calls and results of a message's identifier."""
    found = [f"no {kind}" for kind in ("call", "result") if not row[f"n_{kind}s"]]
    if row["is_call"] and row["result_turn"] is not None and row["result_turn"] < row["turn"]:
        found.append("result before call")
    if row["n_calls"] and row["level"] is None:
        found.append("needs form a cycle")
    return found + [f"repeated {kind}" for kind in ("call", "result") if row[f"n_{kind}s"] > 1]


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call with its result, ready to be written in the order ``conv_id, level, turn, call_id``.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON) and ``needs``
    (identifiers of calls whose results it uses); ``results`` has ``conv_id, turn,
    call_id, content``; ``tools`` has ``name`` and ``schema`` (JSON).

    ``message`` is the canonical JSON of the call with its result.  ``problems``
    lists what is wrong: a missing or repeated call or result, a result before its
    call, an unknown tool, a schema that is no JSON object, arguments that aren't JSON
    or break the schema, or a cycle of needs.  Of repeated calls and results the earliest are linked; each
    other one that differs has a row of its own, at the level of its identifier.
    So has each call or result without an identifier or a turn, without a level.
    """
    with work_folder(calls.sparkSession, "tool-calls") as work:
        messages = work.save(distinct_messages(calls, results), "messages")
        linked = work.save(link(messages), "linked")
        order = levels(linked.where("n_calls > 0"), work)
        schemas = tools.where("name is not null").groupBy("name").agg(F.min("schema").alias("schema"))
        rows = (
            joined_messages(messages, linked.join(order, LINK, "left"))
            .withColumn("name", F.col("call.name"))
            .join(schemas, "name", "left")
            .select(*LINK, "level", "turn", "name", "call.arguments", "schema", "n_calls", "n_results", "can_link",
                    F.col("call").isNotNull().alias("is_call"), F.col("result.turn").alias("result_turn"), F.col("result.content").alias("content"))
        )

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                messages, problems = [], []
                for row in batch.to_pylist():
                    arguments, _ = parsed(row["arguments"])
                    found = argument_problems(row["arguments"], row["schema"]) if row["is_call"] else []
                    if row["can_link"]:
                        found += link_problems(row)
                    else:
                        found.append("no turn" if row["conv_id"] is not None and row["call_id"] is not None else "no identifier")
                    messages.append(canonical({"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]}))
                    problems.append(found)
                columns = [batch[c] for c in ("conv_id", "call_id", "level", "turn")]
                columns += [pa.array(messages, pa.string()), pa.array(problems, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "call_id", "level", "turn", "message", "problems"])

        schema = rows.select(*LINK, "level", "turn").schema.add("message", "string").add("problems", T.ArrayType(T.StringType()))
        return rows.mapInArrow(write, schema).checkpoint()
