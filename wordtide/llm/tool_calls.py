"""Tool calls of chats, linked to their results and written as canonical JSON.

Calls and results meet in a hash join on their chat and the call's identifier. A
call may name another call whose result it needs; following these references by
doubling steps gives every call its depth and the last turn it has to wait for. So
each call comes after what it needs and each result after its call, all else keeps
the order of its turns, and no chat is gathered in one place. Arguments are parsed
once and checked against the tool's parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.sizing import bounded_broadcast

# JSON Schema types and how Spark names the type of a parsed value.
TYPE_NAMES = {
    "string": "STRING", "integer": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN",
    "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID",
}


KEY = ["chat_id", "call_id"]


def _waits(calls: DataFrame) -> DataFrame:
    """Each call's ``depth``, the references behind it, and ``latest``, the last turn of all they lead to.

    ``calls`` has the key, ``after`` and ``ends``, the last turn of a call and its
    results. Both are null in and behind a circle. Each round doubles the reach.
    """
    known = calls.select("chat_id", F.col("call_id").alias("after"), F.col("call_id").alias("next"), F.col("ends").alias("latest"))
    state = (calls.select(*KEY, "after").join(known, ["chat_id", "after"], "left")
             .select(*KEY, "next", F.col("next").isNotNull().cast("long").alias("depth"), "latest").checkpoint())
    total, reach = state.count(), 1
    while reach <= 2 * total and not state.where("next IS NOT NULL").isEmpty():
        ahead = state.select("chat_id", F.col("call_id").alias("next"), F.col("next").alias("beyond"), F.col("depth").alias("more"), F.col("latest").alias("later"))
        moved = (state.where("next IS NOT NULL").join(ahead, ["chat_id", "next"])
                 .select(*KEY, F.col("beyond").alias("next"), (F.col("depth") + F.col("more")).alias("depth"), F.greatest("latest", "later").alias("latest")))
        state = state.where("next IS NULL").unionByName(moved).checkpoint()
        reach *= 2
    done = F.col("next").isNull()
    return state.select(*KEY, F.when(done, F.col("depth")).alias("depth"), F.when(done, F.col("latest")).alias("latest"))


def canonical_number(number: Column) -> Column:
    """A JSON number's one spelling: plain digits without needless zeros, or a double's where they don't suffice."""
    double = number.try_cast("double")

    def exact(kind: str) -> Column:
        plain = number.try_cast(kind)
        return F.when(plain.cast("double") == double, plain.cast("string"))

    fraction = F.regexp_replace(exact("decimal(38,18)"), "[.]?0+$", "")
    spelled = F.coalesce(exact("decimal(38,0)"), fraction, double.cast("string"), number)
    return F.when(F.rlike(number, F.lit("^-?[0-9]+$")) & (number != "-0"), number).otherwise(spelled)


def canonical_json(text: Column) -> Column:
    """JSON as ``to_json`` writes it, with equal numbers spelled alike; strings stay as they are."""
    # Raw control characters can't occur in JSON, so they can stand for what is escaped while quotes are counted.
    shielded = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    pieces = F.transform(F.split(shielded, '"'), lambda piece, i: F.when(i % 2 == 1, piece).otherwise(F.array_join(F.transform(
        F.regexp_extract_all(piece, F.lit("-?[0-9][-+.0-9eE]*|[^-0-9]+"), F.lit(0)),
        lambda t: F.when(F.rlike(t, F.lit("^-?[0-9]")), canonical_number(t)).otherwise(t)), "")))
    return F.replace(F.replace(F.array_join(pieces, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed ``arguments``, given ``parameters`` (name, type, required), as sorted messages."""
    given = F.expr("try_cast(parsed AS MAP<STRING, VARIANT>)")
    kinds = F.transform_values(given, lambda _, v: F.schema_of_variant(v))
    # A number is an integer by its value, however it is written.
    fractions = F.map_filter(given, lambda _, v: F.rlike(canonical_number(F.to_json(v)), F.lit("^[^E]*[.][^E]*$|E-")))
    pattern = F.create_map(*[F.lit(x) for pair in TYPE_NAMES.items() for x in pair])

    def check(p: Column) -> Column:
        kind = F.get(F.map_values(F.map_filter(kinds, lambda k, _: k == p["name"])), 0)
        return (F.when(kind.isNull() & p["required"], F.concat(F.lit("missing "), p["name"]))
                .when(kind.isNotNull() & (~F.rlike(kind, F.concat(F.lit("^"), F.coalesce(pattern[p["type"]], F.lit(".*")), F.lit("$")))
                                          | (p["type"] == "integer") & F.map_contains_key(fractions, p["name"])),
                      F.concat(F.lit("wrong type "), p["name"])))

    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"])),
                          lambda k: F.concat(F.lit("unknown "), k))
    return (F.when(arguments.isNull() | given.isNull(), F.array(F.lit("not an object")))
            .when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .otherwise(F.array_sort(F.concat(F.filter(F.transform(parameters, check), lambda e: e.isNotNull()), unknown))))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Every call, result and other message as one row, to be read in the order ``chat_id``, ``place``, ``depth``, ``kind``, ``turn``.

    ``calls``: ``chat_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text)
    and ``after`` (the call of the same chat whose result it needs, or null).
    ``results``: ``chat_id``, ``turn``, ``call_id``, ``content``. ``tools``: ``name`` and
    ``parameters``, an array of ``name``, ``type`` (as in JSON Schema) and ``required``.
    ``messages``: what else was said, with ``chat_id``, ``turn``, ``role``, ``content``.

    Returned: ``chat_id``, ``place`` (the turn, or a later one that a reference makes it
    wait for), ``depth``, ``turn``, ``kind`` (0 call, 1 result, 2 other message, at
    depth 0), ``call_id``, ``linked``, ``errors`` and ``message``, JSON with sorted keys, no
    spaces and one spelling per number. Identifiers count within their chat.
    Identical calls or results are one message. A result without a call has no
    depth and is not linked; neither is a call without a result. Calls in a
    circle of references have no depth. Further calls under a used identifier, by
    turn, report ``repeated identifier``. Rows without a chat or an identifier stay, unlinked
    and without depth; empty tables add no rows.
    """
    calls = calls.select("chat_id", "turn", "call_id", "name", "arguments", "after").distinct().checkpoint()
    results = results.select("chat_id", "turn", "call_id", "content").distinct().checkpoint()
    own = F.struct(F.col("turn").isNull(), "turn", F.xxhash64("turn", "name", "arguments", "after"), "after")
    named = "chat_id IS NOT NULL AND call_id IS NOT NULL"
    answered = results.where(named).groupBy(*KEY).agg(F.max("turn").alias("told"), F.lit(True).alias("answered"))
    first = (calls.where(named).groupBy(*KEY).agg(F.min(own).alias("first")).join(answered, KEY, "left")
             .select(*KEY, "first", "answered", "first.after", F.greatest("first.turn", "told").alias("ends")).checkpoint())
    known = first.select(*KEY, "first", "answered").join(_waits(first), KEY).checkpoint()
    listed = bounded_broadcast(tools.where("name IS NOT NULL").groupBy("name").agg(F.first("parameters").alias("parameters")))
    asked = (calls.join(known, KEY, "left").join(listed, "name", "left")
             .withColumn("parsed", F.try_parse_json("arguments"))
             .withColumn("repeated", F.coalesce(own != F.col("first"), F.lit(False)))
             .withColumn("errors", F.concat(argument_errors(F.col("parsed"), F.col("parameters")),
                                            F.when(F.col("repeated"), F.array(F.lit("repeated identifier"))).otherwise(F.array()))))
    call_rows = asked.select(
        "chat_id", F.greatest("turn", "latest").alias("place"), "depth", "turn", F.lit(0).alias("kind"), "call_id",
        (F.coalesce("answered", F.lit(False)) & ~F.col("repeated")).alias("linked"), "errors",
        canonical_json(F.to_json(F.struct(F.coalesce("parsed", F.to_variant_object(F.array("arguments"))).alias("arguments"),
                                          F.col("call_id").alias("id"), "name", F.lit("assistant").alias("role")))).alias("message"))
    told = results.join(known.select(*KEY, "depth", "latest", F.col("first.turn").alias("asked"), F.lit(True).alias("found")), KEY, "left")
    result_rows = told.select(
        "chat_id", F.greatest("turn", "asked", "latest").alias("place"), "depth", "turn", F.lit(1).alias("kind"), "call_id",
        F.coalesce("found", F.lit(False)).alias("linked"),
        F.when(F.col("found"), F.array().cast("array<string>")).otherwise(F.array(F.lit("no such call"))).alias("errors"),
        F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role"))).alias("message"))
    rows = call_rows.unionByName(result_rows)
    if messages is None:
        return rows
    return rows.unionByName(messages.select(
        "chat_id", F.col("turn").alias("place"), F.lit(0).cast("long").alias("depth"), "turn", F.lit(2).alias("kind"),
        F.lit(None).cast("string").alias("call_id"), F.lit(False).alias("linked"), F.array().cast("array<string>").alias("errors"),
        F.to_json(F.struct("content", "role")).alias("message")))
