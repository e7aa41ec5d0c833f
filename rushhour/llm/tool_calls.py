"""Link tool calls in chats to their results, order them, check their arguments, and write them as JSON."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None),
}


# Schema keywords that are checked, and those that only describe.
_CHECKED = frozenset(["type", "enum", "minimum", "maximum", "required", "properties", "additionalProperties", "items"])
_DESCRIPTIVE = frozenset(["$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly"])
# Steps along a cycle double in every round; no real chain is this long.
_LONGEST = 1 << 40


def canonical_json(value: object) -> str:
    """JSON text with sorted keys, no spaces and characters as they are; ``ValueError`` for what JSON or UTF-8 cannot hold."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def unsupported_keywords(schema: object) -> set[str]:
    """Keywords of a schema and those inside it that :func:`schema_problems` does not check."""
    if not isinstance(schema, dict):
        return set()
    inner = [*schema.get("properties", {}).values(), schema.get("items")]
    return schema.keys() - _CHECKED - _DESCRIPTIVE | {k for s in inner for k in unsupported_keywords(s)}


def schema_problems(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """Where ``value`` departs from a JSON schema: type, enum, bounds, required and further properties, items."""
    kinds = schema.get("type", list(_TYPES))
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if not any(isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at}: not one of the allowed values")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            found.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k in known:
                found += schema_problems(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [p for i, v in enumerate(value) for p in schema_problems(v, schema["items"], f"{at}[{i}]")]
    return found


def _format_call(call_id: str, name: str, arguments: str | None, schema: str | None, result: str | None, answered: bool) -> tuple[str, list[str]]:
    problems = [] if answered else ["no result"]
    value: object = arguments
    try:
        parsed = json.loads(arguments or "", parse_constant=_no_constant)
        canonical_json(parsed)
        value = parsed
    except (ValueError, RecursionError):  # broken, nested too deeply, or with numbers or characters that cannot be written
        problems.append("arguments: not JSON")
    else:
        problems += ["unknown tool"] if schema is None else _checked(value, schema)
    record = {"id": call_id, "name": name, "arguments": value}
    return canonical_json(record | ({"result": result} if answered else {})), sorted(problems)


def _checked(value: object, schema: str) -> list[str]:
    try:
        rules = json.loads(schema)
        return schema_problems(value, rules) + [f"schema: {k} is not supported" for k in unsupported_keywords(rules)]
    except (ValueError, TypeError, KeyError, AttributeError, RecursionError):
        return ["schema: not usable"]


def call_levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, level)``: the most calls that come before each one on a chain.

    ``after`` names the calls of the same chat whose results a call uses, one or an array; null and
    unknown ids count as none. Each round sets finished calls aside. A link to a call that itself has
    one link left is replaced by that one, so a chain costs only the logarithm of its length in
    rounds. A call on a cycle, or behind one, has a null level.
    """
    key = ["conv_id", "call_id"]
    after = F.col("after") if calls.schema["after"].dataType.typeName() == "array" else F.array("after")
    nodes = calls.select(*key).distinct().withColumn("level", F.lit(0).cast("long")).checkpoint()
    known = nodes.select("conv_id", F.col("call_id").alias("up"))
    links = calls.select(*key, F.explode(after).alias("up"), F.lit(1).cast("long").alias("steps")).distinct().join(known, ["conv_id", "up"]).checkpoint()
    finished = []
    while True:
        left = links.groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct("up", "steps")).alias("only"))
        status = nodes.join(left, key, "left").checkpoint()
        done = status.where("n is null").select(*key, "level")
        if done.isEmpty():
            break
        finished.append(done)
        ups = status.select("conv_id", F.col("call_id").alias("up"), F.col("level").alias("up_level"), "n", F.col("only").alias("next"), F.col("only.up").alias("over"))
        ended = done.select("conv_id", F.col("call_id").alias("over"), F.lit(True).alias("ended"))
        # What waits for a finished call alone is finished next, so links to it stay.
        passed = (F.col("n") == 1) & F.col("ended").isNull()
        met = links.join(ups.join(ended, ["conv_id", "over"], "left").withColumn("passed", F.coalesce(passed, F.lit(False))), ["conv_id", "up"])
        reached = met.where("n is null or passed").groupBy(*key).agg(F.max(F.col("up_level") + F.col("steps")).alias("reached"))
        moved = met.where("n is not null").select(
            *key, F.when(F.col("passed"), F.col("over")).otherwise(F.col("up")).alias("up"),
            F.when(F.col("passed"), F.least(F.col("steps") + F.col("next.steps"), F.lit(_LONGEST))).otherwise(F.col("steps")).alias("steps"),
        )
        links = moved.groupBy(*key, "up").agg(F.max("steps").alias("steps")).checkpoint()
        nodes = status.where("n is not null").select(*key, "level").join(reached, key, "left")
        nodes = nodes.select(*key, F.greatest("level", "reached").alias("level"))
    levels = nodes.select(*key, F.lit(None).cast("long").alias("level"))
    for done in finished:
        levels = levels.unionByName(done)
    return levels


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each of ``calls`` with its result, level, problems and canonical JSON.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``after``
    (see :func:`call_levels`);
    ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``content``; ``schemas`` has ``name`` and
    ``schema``, a JSON schema. Sorting a chat by ``level``, ``turn`` and ``call_id`` puts every call
    behind all that it uses. Of several results for one id the first by turn counts, so repeated
    ids never multiply rows. Calls without id or chat are kept, without level and result. Arguments that
    are no JSON, or that JSON or UTF-8 cannot hold when written again, stay as text; schemas that are
    broken or use other keywords than those checked are reported as problems too.
    """
    first = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("found"))
    schemas = schemas.groupBy("name").agg(F.min("schema").alias("schema"))
    rows = calls.select("conv_id", "turn", "call_id", "name", "arguments").join(first, ["conv_id", "call_id"], "left").join(schemas, "name", "left")
    rows = rows.join(call_levels(calls.where("conv_id is not null and call_id is not null")), ["conv_id", "call_id"], "left")

    def form(ids: pd.Series, names: pd.Series, arguments: pd.Series, schemas: pd.Series, results: pd.Series, answered: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_format_call(*r) for r in zip(ids, names, arguments, schemas, results, answered)], columns=["json", "problems"])

    inputs: list[str | Column] = ["call_id", "name", "arguments", "schema", F.col("found.content"), F.col("found").isNotNull()]
    rows = rows.withColumn("formed", F.pandas_udf(form, "json string, problems array<string>")(*inputs))
    cyclic = F.col("level").isNull() & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    problems = F.when(cyclic, F.array_append("formed.problems", "cycle")).otherwise(F.col("formed.problems"))
    return rows.select("conv_id", "turn", "call_id", "name", "level", (F.size(problems) == 0).alias("valid"), problems.alias("problems"), F.col("formed.json").alias("json"))
