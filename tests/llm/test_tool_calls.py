import json
import random

from rushhour.llm.tool_calls import call_levels, link_tool_calls, schema_problems

CALLS = "conv_id long, turn int, call_id string, name string, arguments string, after string"
RESULTS = "conv_id long, turn int, call_id string, content string"


def test_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain written backwards, a cycle, repeated ids, and broken arguments.
    calls = [(1, 9 - i, f"c{i}", "add", '{"b": 2, "a":%d}' % i, f"c{i - 1}" if i else None) for i in range(9)]
    calls += [(2, 1, "x", "add", '{"a":1}', "y"), (2, 2, "y", "add", "{", "x"), (2, 3, "z", "none", "[]", "x"), (3, 1, "d", "add", '{"a":"é"}', "gone")]
    calls += [(3, 1, "d", "add", '{"a":"é"}', "gone"), (None, 1, "n", "add", '{"a":1}', None), (4, 1, None, "add", None, None)]
    results = [(1, 20, f"c{i}", "ok") for i in range(9)] + [(3, 5, "d", "late"), (3, 4, "d", "early"), (9, 1, "q", "stray")]
    schema = {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"]}
    schemas = spark.createDataFrame([("add", json.dumps(schema))] * 2, "name string, schema string")
    calls, results = spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS)
    rows = link_tool_calls(calls, results, schemas).collect()
    got = {(r["conv_id"], r["call_id"]): r for r in rows}
    assert len(rows) == 16
    assert [got[1, f"c{i}"]["level"] for i in range(9)] == list(range(9)) and all(got[1, f"c{i}"]["valid"] for i in range(9))
    assert got[1, "c3"]["json"] == '{"arguments":{"a":3,"b":2},"id":"c3","name":"add","result":"ok"}'
    assert [got[2, c]["problems"] for c in "xyz"] == [["no result", "cycle"], ["arguments: not JSON", "no result", "cycle"], ["no result", "unknown tool", "cycle"]]
    assert got[3, "d"]["problems"] == ["arguments.a: not integer"] and '"result":"early"' in got[3, "d"]["json"] and got[3, "d"]["level"] == 0
    assert link_tool_calls(calls.limit(0), results, schemas).count() == 0


def test_schema_problems():
    schema = {"type": "object", "properties": {"n": {"type": "number", "maximum": 3}, "l": {"type": "array", "items": {"enum": ["a"]}}}, "additionalProperties": False}
    assert schema_problems({"n": 2.5, "l": ["a"]}, schema) == []
    assert schema_problems({"n": 4, "l": ["b"], "x": 1}, schema) == ["arguments.n: out of range", "arguments.l[0]: not one of the allowed values", "arguments.x: unknown"]
    assert schema_problems({"n": True}, schema) == ["arguments.n: not number"]


def _plain_levels(after):
    levels = {}
    while True:
        ready = {c: max((levels[u] + 1 for u in ups if u in after), default=0) for c, ups in after.items() if c not in levels and all(u in levels for u in ups if u in after)}
        if not ready:
            return {c: levels.get(c) for c in after}
        levels |= ready


def test_levels_equal_a_plain_topological_order(spark):
    # Made-up chats: random graphs with and without cycles, and long chains that meet.
    draw = random.Random(9)
    chats = {}
    for chat in range(25):
        n = draw.randint(1, 25)
        cyclic = chat % 3 == 0
        chats[chat] = {f"c{i}": [f"c{draw.randrange(n if cyclic else max(i, 1)) if i or cyclic else 99}" for _ in range(draw.choice([0, 1, 1, 2, 3]))] for i in range(n)}
    chats[90] = {f"c{i}": [f"c{i - 1}"] + ([f"c{i - 40}"] if i % 40 == 0 else []) for i in range(121)}
    chats[91] = {"c0": ["c0"], "c1": ["c0", "c2"], "c2": []}
    for graph in chats.values():
        graph["c0"] = [u for u in graph["c0"] if u != "c0" or len(graph) % 2]
    rows = [(chat, call, [*ups, None]) for chat, graph in chats.items() for call, ups in graph.items()]
    got = call_levels(spark.createDataFrame(rows, "conv_id long, call_id string, after array<string>")).collect()
    assert {(r["conv_id"], r["call_id"]): r["level"] for r in got} == {(chat, c): level for chat, graph in chats.items() for c, level in _plain_levels(graph).items()}
    assert len(got) == len(rows)


def test_odd_arguments_and_schemas_are_reported(spark):
    # Made-up arguments that are broken, too deep, or hold what JSON and UTF-8 cannot.
    odd = ['{"a":"\\ud83d"}', "[" * 100_000, '{"a":NaN}', "[1e999]", "9" * 5000, ""]
    calls = [(1, i, f"c{i}", "add", text, None) for i, text in enumerate(odd)]
    calls += [(2, i, f"c{i}", name, '{"a":"x"}', None) for i, name in enumerate(["broken", "list", "kind", "pattern", "fine"])]
    results = [(chat, 50, f"c{i}", "ok") for chat in (1, 2) for i in range(6)]
    schemas = [("add", "{}"), ("broken", "{"), ("list", "[1]"), ("kind", '{"type":"text"}'), ("pattern", '{"properties":{"a":{"pattern":"y"}}}'), ("fine", '{"title":"t"}')]
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame(schemas, "name string, schema string")).collect()
    got = {(r["conv_id"], r["turn"]): r for r in rows}
    assert all(got[1, i]["problems"] == ["arguments: not JSON"] and json.loads(got[1, i]["json"])["arguments"] == text for i, text in enumerate(odd))
    assert [got[2, i]["problems"] for i in range(5)] == [["schema: not usable"]] * 3 + [["schema: pattern is not supported"], []]
