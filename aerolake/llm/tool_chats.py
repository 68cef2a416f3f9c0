"""Conversations with tool calls, linked, checked and written as canonical JSON.

Uses DataFrame operations only. Calls and results meet in a join on their identifier.
A call may build on the results of others, its parents; the length of the longest such
chain is its place in the topological order, found by doubling the reach of each call in
every step. Arguments are checked against the parameters that their tool declares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored


def _depths(calls: DataFrame) -> DataFrame:
    """For each call the longest chain of calls it builds on, null if that has no end.

    A parent that does not exist ends a chain. ``call_turn`` is the latest turn of the call
    and all that it builds on, or its own if it depends on a circle. After each step the links
    span twice as many calls, so long chains take few steps."""
    state = stored(calls.groupBy("conv_id", "call_id").agg(F.lit(0).cast("long").alias("depth"), F.max("turn").alias("own"), F.max("turn").alias("latest")), "depths")
    known = state.select("conv_id", F.col("call_id").alias("above"))
    links = stored(calls.select("conv_id", "call_id", F.col("parent_id").alias("above")).distinct().join(known, ["conv_id", "above"]), "links")
    most = state.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    span = 1
    while span <= most and not links.isEmpty():
        up = state.select("conv_id", F.col("call_id").alias("above"), F.col("depth").alias("more"), F.col("latest").alias("later"))
        reached = links.join(up, ["conv_id", "above"]).groupBy("conv_id", "call_id").agg(F.max("more").alias("more"), F.max("later").alias("later"))
        state = stored(
            state.join(reached, ["conv_id", "call_id"], "left").select(
                "conv_id", "call_id", F.coalesce(F.col("more") + span, "depth").alias("depth"), "own", F.greatest("latest", "later").alias("latest")
            ),
            "depths",
        )
        further = links.select("conv_id", F.col("call_id").alias("above"), F.col("above").alias("next"))
        links = stored(links.join(further, ["conv_id", "above"]).select("conv_id", "call_id", F.col("next").alias("above")).distinct(), "links")
        span *= 2
    # A chain with more links than its conversation has calls runs in a circle.
    endless = links.select("conv_id", "call_id", F.lit(True).alias("endless")).distinct()
    return state.join(endless, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", F.when(F.col("endless").isNull(), F.col("depth")).alias("depth"),
        F.when(F.col("endless"), F.col("own")).otherwise(F.col("latest")).alias("call_turn"),
    )


def _fits(value: Column, declared: Column) -> Column:
    """Whether a JSON value is of a declared type; a type that is not known fits nothing."""
    kind = F.schema_of_variant(value)
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return (
        ((declared == "string") & (kind == "STRING"))
        | ((declared == "integer") & (kind == "BIGINT"))
        | ((declared == "number") & number)
        | ((declared == "boolean") & (kind == "BOOLEAN"))
        | ((declared == "object") & kind.startswith("OBJECT"))
        | ((declared == "array") & kind.startswith("ARRAY"))
    )


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, in order of name; empty if nothing is."""
    missing = F.filter(F.map_keys(parameters), lambda p: parameters[p]["required"] & ~F.map_contains_key(arguments, p))
    given = F.map_keys(arguments)
    extra = F.filter(given, lambda a: ~F.map_contains_key(parameters, a))
    wrong = F.filter(given, lambda a: F.map_contains_key(parameters, a) & ~_fits(arguments[a], parameters[a]["type"]))

    def told(what, names):
        return F.transform(names, lambda name: F.concat(F.lit(what), name))

    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.array_sort(F.concat(told("missing ", missing), told("unexpected ", extra), told("wrong type ", wrong))))
    )


def format_tool_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every message of every conversation as canonical JSON, in an order to train on.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``parent_id``,
    ``tool`` and ``arguments`` (JSON text). A row with role ``assistant`` and a ``call_id`` is
    a call, one with role ``tool`` a result, any other a plain message. ``tools`` has one
    row per ``tool`` and ``parameter`` with its JSON ``type`` and whether it is ``required``;
    a tool without parameters has one row with a null parameter.

    Returns ``conv_id``, ``turn``, ``step``, ``depth``, ``role``, ``call_id``, ``problems`` and
    ``json``. Sorting a conversation by step puts each result behind its call, and each
    call behind all results it builds on. No two rows share a step. Turns only rise along the
    steps: a result takes its call's turn, and a call logged before one it builds on takes
    that one's turn. Within a turn, plain messages come first. A call that is logged several
    times with different parents builds on all of them and takes its last turn. ``depth`` is the
    number of calls in the longest chain that a call builds on, null for plain messages and
    circles. ``json`` has sorted keys, no spaces and no null fields.
    Problems are listed for bad arguments, unknown tools, calls without a result, without
    a conversation or in a circle, and results without a call; no row is dropped for them. Exact repeats of a row
    count once, and if one id has several different calls or results each is kept and
    linked. Null ids link to nothing; empty tables give no rows."""
    fields = ["conv_id", "turn", "role", "text", "call_id", "parent_id", "tool", "arguments"]
    messages = messages.select(*fields).distinct()
    is_call = F.coalesce((F.col("role") == "assistant") & F.col("call_id").isNotNull(), F.lit(False))
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))

    calls = messages.where(is_call)
    depths = _depths(calls)
    answered = messages.where(is_result).select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))

    entry = F.struct("parameter", F.struct(F.lower("type").alias("type"), F.coalesce("required", F.lit(False)).alias("required")))
    declared = (
        tools.where("tool is not null").groupBy("tool", "parameter").agg(F.min("type").alias("type"), F.max("required").alias("required"))
        .groupBy("tool").agg(F.map_from_entries(F.collect_list(F.when(F.col("parameter").isNotNull(), entry))).alias("parameters"))
    )
    value = F.try_parse_json("arguments")
    is_object = F.schema_of_variant(value).startswith("OBJECT")
    parsed = F.when(is_object, F.from_json(F.when(is_object, F.col("arguments")), "map<string, variant>"))
    checked = (
        calls.join(depths, ["conv_id", "call_id"], "left").join(answered, ["conv_id", "call_id"], "left").join(declared, "tool", "left")
        .select(
            "conv_id", F.greatest("turn", "call_turn").alias("turn"), *fields[2:], "depth",
            F.concat(
                _problems(parsed, F.col("parameters")),
                F.when(F.col("answered").isNull(), F.array(F.lit("no result"))).otherwise(F.array()),
                F.when(F.col("conv_id").isNull(), F.array(F.lit("no conversation")))
                .when(F.col("depth").isNull(), F.array(F.lit("builds on itself"))).otherwise(F.array()),
            ).alias("problems"),
        )
    )
    results = messages.where(is_result).join(depths, ["conv_id", "call_id"], "left").select(
        "conv_id", F.coalesce("call_turn", "turn").alias("turn"), *fields[2:], "depth",
        F.when(F.col("call_turn").isNull(), F.array(F.lit("no call"))).otherwise(F.array()).cast("array<string>").alias("problems"),
    )
    plain = messages.where(~is_call & ~is_result).withColumns({"depth": F.lit(None).cast("long"), "problems": F.array().cast("array<string>")})
    call = F.when(is_call, F.struct(F.coalesce(F.to_json(value), F.to_json(F.struct("arguments"))).alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name")))
    line = F.to_json(F.struct(call.alias("call"), F.when(~is_call, F.col("call_id")).alias("call_id"), F.col("text").alias("content"), "role"))
    rows = plain.unionByName(checked).unionByName(results).withColumn("json", line)
    # Ranges split a conversation of any size, and whatever tells rows apart is part of their order.
    linked = is_call | is_result
    order = ["conv_id", "turn", linked, F.col("depth").isNull(), "depth", is_result, "call_id", "json", "parent_id", "tool", "arguments", "text"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("conv_id", "turn", F.monotonically_increasing_id().alias("step"), "depth", "role", "call_id", "problems", "json")
