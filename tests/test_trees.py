"""Share trees and field profiles over small made-up records."""

import json

from ledgertide.operators.trees import roots
from ledgertide.plans.audits import field_profile, share_trees

from feedkit import envelope, feed, settle_row


def test_deep_chains_bushes_and_loops(spark, scratch):
    # A chain of 40 records, a root with many children, a loop of 7 with a tail, a record that is its own parent.
    parent = {f"c{i:02}": f"c{i - 1:02}" if i else None for i in range(40)}
    parent |= {"b": None} | {f"b{i}": "b" for i in range(50)}
    parent |= {f"l{i}": f"l{(i * 3 + 1) % 7}" for i in range(7)} | {"a1": "a2", "a2": "a3", "a3": "l5", "s": "s"}
    got = {r.id: (r.root_id, r.looped, r.level) for r in roots(
        spark.createDataFrame(list(parent.items()), "id string, parent_id string"), f"{scratch}/all").collect()}
    want = {}
    for id_ in parent:
        path = [id_]
        while (up := parent[path[-1]]) is not None and up not in path:
            path.append(up)
        want[id_] = (path[-1], False, len(path)) if up is None else (min(path[path.index(up):]), True, None)
    assert got == want
    assert roots(spark.createDataFrame([], "id string, parent_id string"), f"{scratch}/none").count() == 0


def test_blank_and_unknown_parents_are_none(spark, scratch):
    rows = [("1", None, 5), ("2", "1", None), ("3", "2", 7), ("4", " ", 1), ("5", "gone", 2), (" ", "1", 3), ("6", " ", 4)]
    got = share_trees(spark.createDataFrame(rows, "id string, parent_id string, amount int"), f"{scratch}/rounds").collect()
    assert sorted(tuple(r) for r in got) == [
        ("1", False, 4, 3, 15), ("4", False, 1, 1, 1), ("5", False, 1, 1, 2), ("6", False, 1, 1, 4)]


def test_types_and_missing_fields(spark):
    odd = '{"a": 1.0, "b": 10000000000000000000000000000000000000000000, "c": 1e3, "d": {"x": 1}, "e": [1], "f": true, "g": "9", "h": null}'
    line = envelope("x", "t", "c", after={"a": 7}, pos=1)
    lines = [line, line.replace('{"a": 7}', odd), envelope("x", "t", "d", before={"h": "z"}, pos=2), "{bad",
             envelope("shop", "settle_profit", "c", after={k: v for k, v in settle_row("1", 4, 5).items() if k != "rate"} | {"extra": 1}, pos=3)]
    got = {(r.source_table, r.field, r.value_type): (r.lines, r.first_offset, r.last_offset)
           for r in field_profile(feed(spark, lines)).collect()}
    small = {k[1:]: v for k, v in got.items() if k[0] == "t"}
    kinds = {"a": "number", "b": "integer", "c": "number", "d": "object", "e": "array", "f": "boolean", "g": "string", "h": "null"}
    want = {(f, kind): (1, 1, 1) for f, kind in kinds.items()} | {(f, "missing"): (2, 0, 2) for f in "bcdefg"}
    want |= {("a", "integer"): (1, 0, 0), ("a", "missing"): (1, 2, 2), ("h", "string"): (1, 2, 2), ("h", "missing"): (1, 0, 0)}
    assert small == want
    assert got["settle_profit", "rate", "missing"] == got["settle_profit", "extra", "integer"] == (1, 4, 4)
    assert len([k for k in got if k[0] == "settle_profit"]) == len(json.loads(lines[4])["after"]) + 1


def test_profile_reads_the_feed_once(spark):
    lines = [envelope("x", "t", "c", after={"a": 1}, pos=1)]
    leaves = field_profile(feed(spark, lines))._jdf.queryExecution().optimizedPlan().collectLeaves()
    found = {leaves.apply(i).nodeName() for i in range(leaves.size())}
    assert {name.split()[0] for name in found} == {"InMemoryRelation"}
