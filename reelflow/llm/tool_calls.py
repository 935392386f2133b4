"""Link tool calls of conversations to their results and write both as canonical JSON.

Calls and results are joined by conversation and identifier. A call may name an earlier
one whose result it builds on (``after``); its depth is the number of calls it builds on,
and sorting a conversation by depth, then turn, is a topological order. Depths come from
pointer doubling: every round joins each call with the one its pointer has reached and
adds up the steps, so a chain of n calls takes log2 n rounds and no conversation, however
long, is gathered in one task.

Arguments are checked against the tool's JSON schema (type, required, properties,
additionalProperties, enum and items). Every distinct call is returned once, with the first
problem found as its ``status``: ``no_id``, ``unknown_tool``, ``bad_schema``, ``bad_arguments``,
``cyclic``, ``repeated_id``, ``no_result`` or ``ok``.

Call ids may repeat in a conversation. A result, or a call that builds on another, means the
latest call with that id up to its own turn, or the first one if all come later. Of several
results for a call the first counts. Where calls of one turn share an id, nothing tells which
of them is meant: the first by name and arguments is taken, and the others are ``repeated_id``.
A call that builds on an unknown one has depth 0. Rows without a call id are each kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache, reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm import text as tx

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
          "integer": int, "number": (int, float)}


def conforms(value, schema: dict | bool) -> bool:
    """Whether a JSON value fits a schema. A malformed schema raises an error."""
    if isinstance(schema, bool):
        return schema
    kinds = schema.get("type", [*_TYPES])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if isinstance(value, bool):
        kinds = [k for k in kinds if k == "boolean"]
    if not any(isinstance(value, _TYPES[k]) for k in kinds) or "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, list):
        return all(conforms(x, schema.get("items", True)) for x in value)
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        return {*schema.get("required", ())} <= {*value} and all(
            conforms(x, known.get(k, others)) for k, x in value.items())
    return True


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _parsed(text: str | None):
    """The value of a JSON text in a list; an empty one if it isn't JSON or nested too deeply."""
    try:
        return [json.loads(text or "", parse_constant=_no_constant)]
    except (ValueError, RecursionError):
        return []


@lru_cache(1000)
def _fits(schema: str) -> Callable[[object], bool | None]:
    """Whether arguments fit a schema given as JSON text; None where the schema is no valid one."""
    parsed = _parsed(schema)

    def fits(value):
        try:
            return conforms(value, parsed[0])
        except RecursionError:
            return False
        except (AttributeError, IndexError, KeyError, TypeError):
            return None

    return fits


def canonical(value) -> str:
    """JSON with sorted keys, no spare white space and plain Unicode; half characters,
    which UTF-8 can't hold, stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _same(*pairs: tuple[str, str]) -> Column:
    """Whether columns are equal in pairs, null to null."""
    return reduce(and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in pairs))


def _meant(first: DataFrame, mentions: DataFrame) -> DataFrame:
    """``mentions`` (_c, _id, _t, _after) with ``_to``, the key of the call that an id means
    at a turn. ``first``: conv_id, call_id, turn and _key of a call for each turn. ``_after``:
    whether a call of the same turn can be meant."""
    calls = first.select(F.col("conv_id").alias("_c"), F.col("call_id").alias("_id"), F.col("turn").alias("_t"),
                         F.lit(1).alias("_place"), "_key")
    asked = mentions.distinct().select("_c", "_id", "_t", F.when(F.col("_after"), 2).otherwise(0).alias("_place"),
                                       F.lit(None).cast("long").alias("_key"))
    # A row for each turn at most, without contents, so that one id of a long conversation fits a task.
    turns = Window.partitionBy("_c", "_id").orderBy("_t", "_place")
    before = turns.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = turns.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    to = F.coalesce(F.last("_key", True).over(before), F.first("_key", True).over(whole))
    return calls.unionByName(asked).withColumn("_to", to).where("_place <> 1 AND _to IS NOT NULL").select(
        "_c", "_id", "_t", (F.col("_place") == 2).alias("_after"), "_to")


def _depths(steps: DataFrame) -> DataFrame:
    """(_key, depth) for calls (_key, _to), where ``_to`` is the call that each builds on;
    the depth is null in a cycle."""
    steps = tx.stored(steps.select("_key", "_to", F.col("_to").isNotNull().cast("long").alias("depth")))
    most = steps.count()
    reach = 1
    while reach <= most and steps.where("_to IS NOT NULL").limit(1).count():
        there = steps.select(F.col("_key").alias("_id"), F.col("_to").alias("_next"), F.col("depth").alias("_more"))
        steps = tx.stored(steps.join(there, F.col("_to") == F.col("_id"), "left").select(
            "_key", F.col("_next").alias("_to"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth")))
        reach *= 2
    return steps.select("_key", F.when(F.col("_to").isNull(), F.col("depth")).alias("depth"))


def link_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls``: conv_id, turn, call_id, name, arguments (JSON text), after; ``results``:
    conv_id, turn, call_id, content; ``tools``: name, schema (JSON text). Other columns
    are ignored. Returns conv_id, turn, call_id, depth, status and ``message``, the call
    with its arguments and result; null where the arguments aren't JSON."""
    columns = ["conv_id", "turn", "call_id", "name", "arguments", "after"]
    calls = calls.select(*columns)
    # Keys depend on the partitioning, so they are written before they are used.
    named = tx.stored(calls.where("call_id IS NOT NULL").distinct().withColumn(
        "_key", F.monotonically_increasing_id()))
    first = tx.stored(named.groupBy("conv_id", "call_id", "turn").agg(
        F.min(F.struct("name", "arguments", "after", "_key"))["_key"].alias("_key")))
    answers = results.where("call_id IS NOT NULL").groupBy("conv_id", "call_id", "turn").agg(
        F.min(F.struct("content")).alias("_r"))
    own = F.col("after") != F.col("call_id")
    mentions = named.where("after IS NOT NULL").select(
        F.col("conv_id").alias("_c"), F.col("after").alias("_id"), F.col("turn").alias("_t"), own.alias("_after"))
    meant = tx.stored(_meant(first, mentions.unionByName(answers.select(
        F.col("conv_id").alias("_c"), F.col("call_id").alias("_id"), F.col("turn").alias("_t"),
        F.lit(True).alias("_after")))))
    depths = _depths(named.withColumn("_own", own).join(
        meant, _same(("conv_id", "_c"), ("after", "_id"), ("turn", "_t"), ("_own", "_after")), "left"))
    answers = answers.join(meant.where("_after"), _same(("conv_id", "_c"), ("call_id", "_id"), ("turn", "_t"))).groupBy(
        F.col("_to").alias("_key")).agg(F.min(F.struct("turn", "_r"))["_r"]["content"].alias("content"),
                                        F.lit(True).alias("answered"))
    linked = (named.join(depths, "_key").join(first.select("_key", F.lit(True).alias("first")), "_key", "left")
              .join(answers, "_key", "left"))
    linked = linked.select(*columns[:5], "depth", "content", "answered", "first").unionByName(
        calls.where("call_id IS NULL").select(*columns[:5]), allowMissingColumns=True)
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))

    def judge(row: dict) -> tuple[str, str | None]:
        arguments = _parsed(row["arguments"])
        try:
            message = canonical({"call": {"arguments": arguments[0], "id": row["call_id"], "name": row["name"]},
                                 "result": row["content"]})
        except (IndexError, ValueError, RecursionError):
            message = None  # no JSON, a number too large for one, or nested too deeply
        if row["call_id"] is None:
            return "no_id", message
        if row["schema"] is None:
            return "unknown_tool", message
        fits = message is not None and _fits(row["schema"])(arguments[0])
        if fits is None:
            return "bad_schema", message
        if not fits:
            return "bad_arguments", message
        if row["depth"] is None:
            return "cyclic", message
        return ("repeated_id" if not row["first"] else "ok" if row["answered"] else "no_result"), message

    def run(batches):
        for batch in batches:
            judged = [judge(row) for row in batch.to_pylist()]
            kept = [batch.column(c) for c in ("conv_id", "turn", "call_id", "depth")]
            yield pa.RecordBatch.from_arrays(
                [*kept, *(pa.array([x[i] for x in judged], pa.string()) for i in (0, 1))],
                names=["conv_id", "turn", "call_id", "depth", "status", "message"])

    tx.small_batches(calls.sparkSession)
    return linked.join(schemas, "name", "left").mapInArrow(
        run, "conv_id long, turn long, call_id string, depth long, status string, message string")
