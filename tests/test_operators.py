"""Operators on small built inputs, checked against brute-force Python."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from eventide.functions.json_check import is_json_object
from eventide.operators.graph import bfs_hops, connected_components, pagerank
from eventide.operators.schema import (
    Field, SchemaError, load_positional_schema, schema_problem, schema_validation,
)
from eventide.operators.sequence import number_rows
from eventide.operators.topk import top_k_with_ties


def test_top_k_keeps_ties_at_the_cut(spark):
    rng = random.Random(3)
    rows = [(f"k{i}", rng.choice([1, 2, 2, 3, 5, 5, 5, 8, None])) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, n bigint")
    for k in (1, 3, 4, 10, 400):
        got = {(r.key, r.n, r.rank) for r in top_k_with_ties(df, "n", k).collect()}
        valued = [(key, n) for key, n in rows if n is not None]
        expect = set()
        for key, n in valued:
            rank = 1 + sum(1 for _, m in valued if m > n)
            if rank <= k:
                expect.add((key, n, rank))
        assert got == expect, k


def test_top_k_of_empty_input(spark):
    df = spark.createDataFrame([], "key string, n bigint")
    assert top_k_with_ties(df, "n", 5).count() == 0


def test_number_rows_follows_the_sort(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, 10, 20]), rng.random())
            for _ in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c double").repartition(7)
    out = number_rows(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(),
                           F.col("c").desc_nulls_first()], "pos").collect()
    assert sorted(r.pos for r in out) == list(range(1, len(rows) + 1))

    def key(r):
        return (r.a is not None, r.a or 0, r.b is not None, r.b or 0, -r.c)

    ordered = sorted(out, key=lambda r: r.pos)
    assert [key(r) for r in ordered] == sorted(key(r) for r in ordered)


def test_schema_problems_in_order():
    good = [Field(0, "a", "string"), Field(1, "b", "number")]
    assert schema_problem(good) is None
    assert schema_problem([Field(0, "a", "string"), Field(2, "b", "number")]) == "position_gap"
    assert schema_problem([Field(0, " a", "string"), Field(1, "a", "Number")]) == "padded_name"
    assert schema_problem([Field(0, "a", "string"), Field(1, "a", "number")]) == "duplicate_name"
    assert schema_problem([Field(0, "a", "string"), Field(1, "b", "Number")]) == "bad_type"


def test_schema_validation_table(spark):
    specs = spark.createDataFrame([
        ("ok", 0, "a", "string"), ("ok", 1, "b", "number"),
        ("gap", 0, "a", "string"), ("gap", 2, "b", "number"),
        ("pad", 0, "a ", "string"), ("pad", 1, "b", "number"),
        ("dup", 0, "a", "string"), ("dup", 1, "a", "bogus"),
        ("typ", 0, "a", "string"), ("typ", 1, "b", "Number"),
    ], "schema_name string, position int, field_name string, field_type string")
    got = {r.schema_name: (r.fields, r.valid, r.problem)
           for r in schema_validation(specs).collect()}
    assert got == {"ok": (2, True, None), "gap": (2, False, "position_gap"),
                   "pad": (2, False, "padded_name"), "dup": (2, False, "duplicate_name"),
                   "typ": (2, False, "bad_type")}
    with pytest.raises(SchemaError):
        load_positional_schema(specs, "dup")
    assert [f.name for f in load_positional_schema(specs, "ok")] == ["a", "b"]


# Made-up JSON texts for the test, valid and invalid.
@pytest.mark.parametrize("text,valid", [
    ('{"a": 1}', True), (' {"a": [1, 2.5e3, null, true]} ', True), ("{}", True),
    ('{"a": NaN}', False), ('{"a": Infinity}', False), ('{"a": 007}', False),
    ('{"a": +5}', False), ('{"a": "x\ty"}', False), ('{"a": "x"', False), ("[1]", False),
    ('{"a": 1} {"b": 2}', False), ('{"a": "say "hi""}', False), ('{"a": US}', False),
    ("", False), ('{"a": "\\u00e9"}', True),
])
def test_json_object_validation(text, valid):
    assert is_json_object(text) is valid


def test_pagerank_matches_power_iteration(spark):
    # A made-up weighted graph with a dangling node (c has out-edges, e has none).
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("d", "a", 1.0)]
    nodes = ["a", "b", "c", "d", "e"]
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.rank for r in pagerank(e, n).collect()}
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    r = {x: 1 / len(nodes) for x in nodes}
    for _ in range(500):
        dangling = sum(r[x] for x in nodes if out[x] == 0)
        new = {x: 0.15 / len(nodes) + 0.85 * dangling / len(nodes) for x in nodes}
        for s, d, w in edges:
            new[d] += 0.85 * r[s] * w / out[s]
        r = new
    assert sum(got.values()) == pytest.approx(1.0)
    for x in nodes:
        assert got[x] == pytest.approx(r[x], abs=1e-9)


def test_connected_components_match_search(spark):
    rng = random.Random(11)
    names = [f"n{i:02d}" for i in range(60)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(45)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    expect = {}
    for start in adj:
        if start in expect:
            continue
        seen, todo = {start}, [start]
        while todo:
            x = todo.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        for x in seen:
            expect[x] = min(seen)
    assert got == expect


def test_bfs_hops_match_search(spark):
    edges = [("s", "a"), ("a", "b"), ("b", "c"), ("s", "c"), ("c", "d"), ("x", "y"), ("d", "s")]
    got = {r.node: r.hops for r in
           bfs_hops(spark.createDataFrame(edges, "src string, dst string"), "s").collect()}
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    dist, todo = {"s": 0}, deque(["s"])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    assert got == dist
