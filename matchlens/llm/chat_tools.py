"""Link tool calls with their results in chats and write them as canonical JSON.

A call and its result share an identifier; a call can name an earlier call whose
result it uses. Logs do not always hold them in that order. Each event gets a
sort key under which a result follows its call and a call follows what it uses,
while everything else stays where it was. Arguments are checked against the
parameters that the tool declares.

The output has one row per event, sorted by ``(conv_id, at_turn, depth, step,
turn, position)``, so a conversation of any length never meets in one task.

Defined cases: of calls that repeat an identifier within a conversation, the first is linked
and the others are ``repeated call``; of results the first is linked and the others are
``repeated result``. A call without a result is ``no result``, a result without a
call ``no call``. A call that uses itself, directly or through others, is
``circular`` and stays at its own turn, as one that uses an unknown call does.
A NULL identifier links nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.workspace import materialize

#: Declared type of a parameter and the types of JSON values that it accepts.
JSON_TYPES = {
    "string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$", "boolean": "^BOOLEAN$",
    "object": "^OBJECT.*", "array": "^ARRAY.*",
}

#: Parameters by tool: name to ``(type, required)``.
Schemas = dict[str, dict[str, tuple[str, bool]]]


def argument_problem(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with the JSON arguments of a call, NULL if nothing is."""
    value = F.try_parse_json(arguments)
    text = F.to_json(value)
    given = F.json_object_keys(text)
    is_object = F.schema_of_variant(value).startswith("OBJECT")
    checks = F.when(value.isNull() | ~is_object, F.lit("arguments are not a JSON object"))
    for tool, parameters in schemas.items():
        problems = [F.when(F.size(F.array_except(given, F.array(*map(F.lit, parameters)))) > 0, F.lit("unknown parameter"))]
        for parameter, (kind, required) in parameters.items():
            part = F.variant_get(value, f"$['{parameter}']", "variant")
            if required:
                problems.append(F.when(~F.array_contains(given, parameter), F.lit(f"{parameter} is missing")))
            problems.append(F.when(F.array_contains(given, parameter) & ~F.schema_of_variant(part).rlike(JSON_TYPES[kind]), F.lit(f"{parameter} is not of type {kind}")))
        checks = checks.when(name == tool, F.coalesce(*problems))
    return checks.otherwise(F.lit("unknown tool"))


def call_order(calls: DataFrame) -> DataFrame:
    """Sort keys of ``calls(conv_id, call_id, uses, turn)``: ``(conv_id, call_id, at_turn, depth, circular)``.

    A call moves to the latest turn among itself and all calls it builds on;
    ``depth`` counts the steps from there. Each round doubles the number of steps
    looked back over, so chains of any length take few rounds.
    """
    known = calls.select("conv_id", F.col("call_id").alias("uses"))
    linked = calls.join(known, ["conv_id", "uses"], "left_semi").select("conv_id", "call_id", "uses", "turn")
    first = F.struct(F.col("turn").alias("at_turn"), F.lit(0).cast("long").alias("depth")).alias("latest")
    state = materialize(calls.select("conv_id", "call_id", first).join(linked.drop("turn"), ["conv_id", "call_id"], "left"), "call-order")
    looked_back, n_calls = 1, None
    while True:
        open_calls = state.where("uses IS NOT NULL").count()
        n_calls = n_calls or open_calls + 1
        if not open_calls or looked_back > n_calls:
            break
        earlier = state.select("conv_id", F.col("call_id").alias("uses"), F.col("latest").alias("theirs"), F.col("uses").alias("next"))
        moved = F.struct(F.col("theirs.at_turn").alias("at_turn"), (F.col("theirs.depth") + looked_back).alias("depth"))
        state = materialize(
            state.join(earlier, ["conv_id", "uses"], "left")
            .select("conv_id", "call_id", F.greatest("latest", F.when(F.col("theirs").isNotNull(), moved)).alias("latest"), F.col("next").alias("uses")),
            "call-order")
        looked_back *= 2
    return state.select("conv_id", "call_id", "latest.at_turn", "latest.depth", F.col("uses").isNotNull().alias("circular"))


def _first(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``repeated``: not the first row of its ``(conv_id, call_id)``; rows without an identifier never repeat."""
    rank = F.row_number().over(Window.partitionBy("conv_id", "call_id", F.when(F.col("call_id").isNull(), F.struct(*order))).orderBy(*order))
    return rows.withColumn("repeated", F.col("call_id").isNotNull() & (rank > 1))


def linked_events(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """Events of chats in order, each as a line of canonical JSON.

    ``messages(conv_id, turn, role, text, tool_calls, tool_call_id)``, where
    ``tool_calls`` is an array of ``(call_id, name, arguments, uses)`` and
    ``tool_call_id`` names the call that a message of role ``tool`` answers.
    """
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("position", "c")).select("conv_id", "turn", "position", "c.*")
    calls = materialize(_first(calls, "turn", "position", "name", "arguments"), "calls")
    results = materialize(_first(messages.where("role = 'tool'").select("conv_id", F.col("tool_call_id").alias("call_id"), "turn", "text"), "turn", "text"), "results")
    first_calls = calls.where("NOT repeated AND call_id IS NOT NULL")
    order = call_order(first_calls.select("conv_id", "call_id", "uses", "turn"))
    keys = ["conv_id", "call_id"]
    answered = results.where("NOT repeated").select(*keys, F.lit(True).alias("answered"))
    first_calls = materialize(first_calls.join(order, keys, "left").join(answered, keys, "left"), "linked-calls")
    rest = calls.where("repeated OR call_id IS NULL")
    call_status = F.when(F.col("circular"), "circular").when(F.col("answered"), "linked").otherwise("no result")
    line = lambda **fields: F.to_json(F.struct(*[c.alias(k) for k, c in sorted(fields.items())]))
    problem = argument_problem(F.col("name"), F.col("arguments"), schemas)
    call_line = line(arguments=F.coalesce(F.to_json(F.try_parse_json("arguments")), F.col("arguments")), id=F.col("call_id"), name=F.col("name"), role=F.lit("call"))

    own = lambda df: df.select(
        "conv_id", F.when(F.col("circular"), F.col("turn")).otherwise(F.coalesce("at_turn", "turn")).alias("at_turn"),
        F.when(F.col("circular"), 0).otherwise(F.coalesce("depth", F.lit(0))).cast("long").alias("depth"),
        F.lit(1).alias("step"), "turn", "position", F.lit("call").alias("kind"), "call_id", "status", problem.alias("problem"), call_line.alias("line"))
    no_order = dict(at_turn=F.lit(None).cast("long"), depth=F.lit(None).cast("long"), circular=F.lit(False))
    all_calls = own(first_calls.withColumn("status", call_status)).unionByName(
        own(rest.withColumns(no_order).withColumn("status", F.when(F.col("repeated"), "repeated call").otherwise("no result"))))
    of_call = first_calls.select(*keys, F.when(F.col("circular"), F.col("turn")).otherwise(F.col("at_turn")).alias("call_turn"), F.when(F.col("circular"), 0).otherwise(F.col("depth")).alias("call_depth"))
    matched = results.join(of_call, keys, "left")
    all_results = matched.select(
        "conv_id", F.greatest("call_turn", F.when(F.col("call_turn").isNull(), F.col("turn"))).alias("at_turn"), F.coalesce("call_depth", F.lit(0)).cast("long").alias("depth"),
        F.lit(2).alias("step"), "turn", F.lit(0).alias("position"), F.lit("result").alias("kind"), "call_id",
        F.when(F.col("repeated"), "repeated result").when(F.col("call_turn").isNull(), "no call").otherwise("linked").alias("status"),
        F.lit(None).cast("string").alias("problem"), line(content=F.col("text"), id=F.col("call_id"), role=F.lit("result")).alias("line"))
    said = messages.where("role IS DISTINCT FROM 'tool'").select(
        "conv_id", F.col("turn").alias("at_turn"), F.lit(0).cast("long").alias("depth"), F.lit(0).alias("step"), "turn", F.lit(0).alias("position"),
        F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"), F.lit("said").alias("status"), F.lit(None).cast("string").alias("problem"),
        line(content=F.col("text"), role=F.col("role")).alias("line"))
    return all_calls.unionByName(all_results).unionByName(said)
