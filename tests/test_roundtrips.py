"""Jobs without reference SQL, checked by exact round trips or brute force on the tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict, deque

import pytest
from eventide.plans import graphs, nested
from eventide.plans.flat_events_sql import with_flat_events
from tests.oracle import duckdb_rows


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_preview_gives_three_parsed_lines(spark, data_dir):
    rows = nested.preview_rows(spark, data_dir).collect()
    assert len(rows) == 3
    assert all(r.Actor1 is not None and r.DateAdded is not None for r in rows)


def _country_rows(data_dir):
    _, rows = duckdb_rows(data_dir, with_flat_events(
        "SELECT Actor1CountryCode, Actor2CountryCode, QuadClass FROM flat_events "
        "WHERE Actor1CountryCode <> '' AND Actor2CountryCode <> ''"))
    return rows


def test_conflict_reach_matches_search(spark, data_dir):
    got = {r.country: r.hops for r in graphs.conflict_reach(spark, data_dir).collect()}
    adj = defaultdict(set)
    for a, b, q in _country_rows(data_dir):
        if q == 4:
            adj[a].add(b)
    dist, todo = {"QMH": 0}, deque(["QMH"])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    assert got == dist


def test_country_rank_matches_power_iteration(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = {r.country: r.rank for r in graphs.country_influence_rank(spark, data_dir).collect()}
    rows = _country_rows(data_dir)
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    weight, out = Counter(), Counter()
    for a, b, _ in rows:
        if a != b:
            weight[(a, b)] += 1
            out[a] += 1
    n = len(nodes)
    r = {x: 1 / n for x in nodes}
    for _ in range(400):
        dangling = sum(r[x] for x in nodes if out[x] == 0)
        new = {x: 0.15 / n + 0.85 * dangling / n for x in nodes}
        for (a, b), w in weight.items():
            new[b] += 0.85 * r[a] * w / out[a]
        r = new
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0)
    for x in nodes:
        assert got[x] == pytest.approx(r[x], abs=1e-8)


def test_actor_communities_match_search(spark, data_dir):
    got = {r.code: (r.component, r.size)
           for r in graphs.actor_communities(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, with_flat_events(
        "SELECT DISTINCT Actor1Code, Actor2Code FROM flat_events WHERE Actor1Code <> '' "
        "AND Actor2Code <> '' AND Actor1Code <> Actor2Code"))
    adj = defaultdict(set)
    for a, b in rows:
        adj[a].add(b)
        adj[b].add(a)
    expect = {}
    for start in adj:
        if start in expect:
            continue
        seen, todo = {start}, [start]
        while todo:
            x = todo.pop()
            for y in adj[x] - seen:
                seen.add(y)
                todo.append(y)
        root = min(seen, key=lambda s: s.encode("utf-8"))
        for x in seen:
            expect[x] = (root, len(seen))
    assert got == expect


def test_merge_winners_match_reference_ranking(spark, data_dir):
    """Ties between equal keys may keep either row, but the winning event id, date added
    and mention count are fully determined by the ranking."""
    got = sorted((r.EventId, r.DateAdded, r.NumMentions)
                 for r in nested.merge_event_updates(spark, data_dir)
                 .select("EventId", "DateAdded", "NumMentions").collect())
    sql = (
        "WITH src AS (SELECT CAST(EventId AS BIGINT) AS EventId, DateAdded, NumMentions, "
        f"1 AS s FROM ({nested.IMPORT_EVENTS_NESTED_SQL}) WHERE EventId <> 0), "
        "tgt AS (SELECT EventId, DateAdded, NumMentions, 0 AS s FROM event_archive), "
        "ranked AS (SELECT *, row_number() OVER (PARTITION BY EventId ORDER BY "
        "CASE WHEN DateAdded <> '' THEN TRY_CAST(DateAdded AS BIGINT) END DESC NULLS LAST, "
        "s DESC, NumMentions DESC) AS rn FROM (SELECT * FROM src UNION ALL SELECT * FROM tgt)) "
        "SELECT EventId, DateAdded, NumMentions FROM ranked WHERE rn = 1")
    _, expect = duckdb_rows(data_dir, sql)
    assert got == sorted(expect)
