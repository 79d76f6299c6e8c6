import json
import random

from wordtide.llm.tool_calls import link_tool_calls

# The chats below are made up for the test.
CALLS = "chat_id long, turn long, call_id string, name string, arguments string, after string"
RESULTS = "chat_id long, turn long, call_id string, content string"
TOOLS = "name string, parameters array<struct<name:string,type:string,required:boolean>>"


def ORDER(r):
    return r.place, r.depth, r.kind, r.turn


SEARCH = [("search", [("query", "string", True), ("limit", "integer", False)]), (None, None)]


def test_linking_order_validation_and_json(spark):
    calls = [(1, 3, "c2", "search", '{ "query": "b", "limit": 2 }', "c1"), (1, 1, "c1", "search", '{"query":"é","limit":"x"}', None),
             (1, 5, "c3", "search", '{"z": {"b": 1, "a": [1, 2]}}', "c2"), (1, 5, "c3", "search", '{"z": {"b": 1, "a": [1, 2]}}', "c2"),
             (2, 1, "c4", "unknown", "{}", None), (2, 3, "c5", "search", "[1]", "gone"), (2, 5, "c6", "search", "{bad", None),
             (3, 1, "x", "search", '{"query":"q"}', "y"), (3, 2, "y", "search", '{"query":"q"}', "x"), (3, 9, "x", "search", '{"query":"q"}', None),
             (None, None, None, None, None, None)]
    results = [(1, 2, "c1", "first"), (1, 4, "c2", None), (9, 1, "nobody", "lost"), (None, None, None, None)]
    found = link_tool_calls(*(spark.createDataFrame(r, s) for r, s in ((calls, CALLS), (results, RESULTS), (SEARCH, TOOLS)))).collect()
    assert len(found) == len(calls) - 1 + len(results)
    order = sorted((r for r in found if r.chat_id == 1), key=ORDER)
    assert [(r.call_id, r.kind) for r in order] == [("c1", 0), ("c1", 1), ("c2", 0), ("c2", 1), ("c3", 0)]
    errors = {(r.call_id, r.turn, r.kind): r.errors for r in found}
    assert errors["c1", 1, 0] == ["wrong type limit"] and errors["c2", 3, 0] == []
    assert errors["c3", 5, 0] == ["missing query", "unknown z"]
    assert errors["c4", 1, 0] == ["unknown tool"] and errors["c5", 3, 0] == errors["c6", 5, 0] == ["not an object"]
    assert errors["x", 9, 0] == ["repeated identifier"] and errors["nobody", 1, 1] == ["no such call"]
    assert all(r.depth is None for r in found if r.call_id in ("x", "y"))
    assert {r.call_id for r in found if r.linked} == {"c1", "c2"}
    for r in found:
        if r.call_id in ("c1", "c2", "c3"):
            assert r.message == json.dumps(json.loads(r.message), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_other_messages_open_their_chat(spark):
    messages = [(1, 0, "system", "Be brief."), (1, 1, "user", "Where?"), (1, 1, "user", "Where?"), (2, 0, "user", None)]
    calls, results = [(1, 2, "c1", "search", '{"query":"q"}', None)], [(1, 3, "c1", "There.")]
    found = link_tool_calls(*(spark.createDataFrame(r, s) for r, s in (
        (calls, CALLS), (results, RESULTS), (SEARCH, TOOLS), (messages, "chat_id long, turn long, role string, content string")))).collect()
    chat = sorted((r for r in found if r.chat_id == 1), key=ORDER)
    assert [json.loads(r.message)["role"] for r in chat] == ["system", "user", "user", "assistant", "tool"]
    assert chat[0].message == '{"content":"Be brief.","role":"system"}' and len(found) == 6
    assert not any(r.errors for r in found)


def test_identifiers_count_within_their_chat(spark):
    calls = [(c, 1, "call_0", "search", '{"query":"q"}', None) for c in range(3)] + [(0, 3, "call_1", "search", '{"query":"q"}', "call_0")]
    results = [(0, 2, "call_0", "a"), (1, 2, "call_0", "b"), (2, 2, "call_1", "c"), (None, 2, "call_0", "d")]
    found = link_tool_calls(*(spark.createDataFrame(r, s) for r, s in ((calls, CALLS), (results, RESULTS), (SEARCH, TOOLS)))).collect()
    assert {(r.chat_id, r.call_id, r.kind) for r in found if r.linked} == {(c, "call_0", k) for c in (0, 1) for k in (0, 1)}
    assert not any("repeated identifier" in r.errors for r in found) and {r.depth for r in found if r.call_id == "call_1" and r.chat_id == 0} == {1}


def test_numbers_by_their_value(spark):
    numbers = {"1": "1", "1.0": "1", "1e2": "100", "100": "100", "1.50": "1.5", "-0": "0", "-0.0": "0", "12345678901234567890": "12345678901234567890",
               "1e25": "1" + "0" * 25, "2.5E-3": "0.0025", "1e300": "1.0E300", "10e299": "1.0E300", "1e-30": "1.0E-30", "-7.25e1": "-72.5"}
    text = r'1.0, \"2.0\" : [3.0] \\'
    calls = [(1, i, f"c{i}", "search", f'{{"query":"{text}","limit":[{n}],"n":{n}}}', None) for i, n in enumerate(numbers)]
    tools = [("search", [("query", "string", True), ("limit", "array", True), ("n", "integer", True)])]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), spark.createDataFrame(tools, TOOLS)).collect()
    for r, n in zip(sorted(found, key=lambda r: r.turn), numbers.values(), strict=True):
        assert r.message == f'{{"arguments":{{"limit":[{n}],"n":{n},"query":"{text}"}},"id":"{r.call_id}","name":"search","role":"assistant"}}'
        assert r.errors == ([] if "." not in n or n == "1.0E300" else ["wrong type n"])


def plain_places(calls, results):
    """Depth and place of every call by following its references one by one; none in and behind a circle."""
    by_key = {(c[0], c[2]): c for c in calls}
    ends = {k: max([c[1]] + [r[1] for r in results if (r[0], r[2]) == k]) for k, c in by_key.items()}
    out = {}
    for key, call in by_key.items():
        place, depth, seen, at = call[1], 0, {key}, (call[0], call[5])
        while at in by_key:
            if at in seen:
                place, depth = call[1], None
                break
            seen.add(at)
            place, depth, at = max(place, ends[at]), depth + 1, (at[0], by_key[at][5])
        out[key] = place, depth
    return out


def test_random_chats_equal_references_followed_one_by_one(spark):
    rng = random.Random(4)
    calls = [(c, t, f"call_{i}", "search", '{"query":"q"}', rng.choice([None, f"call_{rng.randrange(14)}", f"call_{i // 2}" if i else None]))
             for c in range(30) for i, t in enumerate(rng.sample(range(0, 60, 2), 12))]
    results = [(c, t + rng.choice([1, 1, 5, -3]), i, "r") for c, t, i, *_ in calls if rng.random() < 0.8]
    found = link_tool_calls(*(spark.createDataFrame(r, s) for r, s in ((calls, CALLS), (results, RESULTS), (SEARCH, TOOLS)))).collect()
    expected, order = plain_places(calls, results), {}
    assert {(r.chat_id, r.call_id): (r.place, r.depth) for r in found if r.kind == 0} == expected
    for r in found:
        order[r.chat_id, r.call_id, r.kind] = (r.place, -1 if r.depth is None else r.depth, r.kind, r.turn)
    for c, _, i, _, _, after in calls:
        assert order[c, i, 0] < order.get((c, i, 1), (99,))
        if expected[c, i][1]:
            assert order.get((c, after, 1), order[c, after, 0]) < order[c, i, 0]


def test_late_messages_keep_their_turn(spark):
    messages = [(1, 0, "user", "Where?"), (1, 6, "user", "And now?")]
    calls = [(1, t, f"c{t}", "search", '{"query":"q"}', None) for t in (3, 7)]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([(1, 4, "c3", "x")], RESULTS), spark.createDataFrame(SEARCH, TOOLS),
                            spark.createDataFrame(messages, "chat_id long, turn long, role string, content string")).collect()
    assert [r.turn for r in sorted(found, key=ORDER)] == [0, 3, 4, 6, 7]


def test_long_chains_and_empty_tables(spark):
    calls = spark.createDataFrame([(1, i, f"c{i}", "search", '{"query":"q"}', f"c{i - 1}" if i else None) for i in range(70)], CALLS)
    results, tools = spark.createDataFrame([], RESULTS), spark.createDataFrame(SEARCH, TOOLS)
    assert {r.call_id: r.depth for r in link_tool_calls(calls, results, tools).collect()} == {f"c{i}": i for i in range(70)}
    assert link_tool_calls(calls.limit(0), results, tools.limit(0)).count() == 0
