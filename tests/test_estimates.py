"""Approximate, sampled and learned jobs, checked against exact answers computed with
DuckDB over the same tables; and plan shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import numpy as np
import pytest

from eventide.plans import actors, approx, models, places, timing
from eventide.plans.events import flat_event_table
from eventide.plans.flat_events_sql import with_flat_events
from tests.oracle import duckdb_rows


def _rank_ok(values, v, q, n):
    e = max(1, 0.01 * n)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + e and at_or_below >= q * n - e


def test_approx_distinct_actors_within_five_percent(spark, mid_dir):
    got = {r.Year: r.actors for r in approx.approx_distinct_actors(spark, mid_dir).collect()}
    _, exact = duckdb_rows(mid_dir, with_flat_events(
        "SELECT Year, count(DISTINCT Actor1Code) FROM flat_events "
        "WHERE Actor1Code <> '' AND Year IS NOT NULL GROUP BY Year"))
    assert set(got) == {y for y, _ in exact}
    for year, n in exact:
        assert abs(got[year] - n) <= 0.05 * n, year


def test_tone_quantiles_have_bounded_rank_error(spark, mid_dir):
    got = {r.EventRootCode: r for r in approx.approx_tone_quantiles(spark, mid_dir).collect()}
    _, rows = duckdb_rows(mid_dir, with_flat_events(
        "SELECT EventRootCode, AvgTone FROM flat_events WHERE AvgTone IS NOT NULL"))
    groups: dict = {}
    for code, tone in rows:
        groups.setdefault(code, []).append(tone)
    assert set(got) == set(groups)
    for code, values in groups.items():
        r = got[code]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5, len(values))
        assert _rank_ok(values, r.p90, 0.9, len(values))


def test_latency_percentiles_have_bounded_rank_error(spark, mid_dir):
    got = {r.query: r for r in timing.approx_latency_percentiles(spark, mid_dir).collect()}
    _, rows = duckdb_rows(mid_dir, "SELECT query, seconds FROM query_runs "
                                   "WHERE seconds IS NOT NULL")
    groups: dict = {}
    for q, s in rows:
        groups.setdefault(q, []).append(s)
    assert set(got) == set(groups)
    for q, values in groups.items():
        assert got[q].n == len(values)
        assert _rank_ok(values, got[q].p50, 0.5, len(values))
        assert _rank_ok(values, got[q].p95, 0.95, len(values))


def test_sample_is_reproducible_and_about_one_percent(spark, mid_dir):
    first = approx.sample_events(spark, mid_dir, seed=5).collect()
    second = approx.sample_events(spark, mid_dir, seed=5).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, second))
    n = flat_event_table(spark, mid_dir).count()
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def _name_key(s):
    return " ".join(unicodedata.normalize("NFC", s).split()).upper()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_actor_name_counts_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.name: (r.mentions, r.as_actor1)
           for r in actors.actor_name_counts(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, with_flat_events(
        "SELECT Actor1Name, Actor2Name FROM flat_events"))
    expect: dict = {}
    for a1, a2 in rows:
        for name, first in ((a1, 1), (a2, 0)):
            if name is None:
                continue
            key = _name_key(name)
            if key:
                m, f = expect.get(key, (0, 0))
                expect[key] = (m + 1, f + first)
    assert got == expect


def test_place_name_variants_match_python(spark, data_root):
    data_dir = f"{data_root}/odd"
    got = {r.name: (r.spellings, tuple(r.variants), r.events)
           for r in places.place_name_variants(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, with_flat_events(
        "SELECT ActionGeo_FullName FROM flat_events WHERE ActionGeo_FullName <> ''"))
    counts = Counter(r[0] for r in rows)
    by_key: dict = {}
    for raw, n in counts.items():
        key = _name_key(raw)
        if key:
            by_key.setdefault(key, []).append((raw, n))
    expect = {k: (len(v), tuple(sorted(s for s, _ in v)), sum(n for _, n in v))
              for k, v in by_key.items() if len(v) > 1}
    assert got == expect


def test_top_locations_are_the_exact_top(spark, mid_dir):
    got = [(r.ActionGeo_FullName, r.events)
           for r in places.approx_top_locations(spark, mid_dir).collect()]
    _, rows = duckdb_rows(mid_dir, with_flat_events(
        "SELECT ActionGeo_FullName FROM flat_events WHERE ActionGeo_FullName <> ''"))
    counts = Counter(unicodedata.normalize("NFC", r[0]) for r in rows)
    assert len(got) == min(20, len(counts))
    for name, n in got:
        assert counts[name] == n
    cut = sorted(counts.values(), reverse=True)[len(got) - 1]
    assert all(n >= cut for _, n in got)


def test_tone_model_beats_the_mean(spark, mid_dir):
    r = models.tone_regression(spark, mid_dir).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.rmse_model <= 0.95 * r.rmse_baseline


def test_volume_forecast_uses_the_whole_history_and_empty_months(spark, mid_dir):
    rows = models.monthly_volume_forecast(spark, mid_dir).collect()
    _, months = duckdb_rows(mid_dir, with_flat_events(
        "SELECT ActionGeo_CountryCode, MonthYear // 100 * 12 + MonthYear % 100 - 1, count(*) "
        "FROM flat_events WHERE ActionGeo_CountryCode <> '' AND MonthYear % 100 BETWEEN 1 AND 12 "
        "AND MonthYear > 0 AND MonthYear <= TRY_CAST(substr(DATEADDED, 1, 6) AS BIGINT) "
        "GROUP BY ALL"))
    last = max(m for _, m, _ in months)
    for r in rows[:20]:
        own = {m: n for c, m, n in months if c == r.ActionGeo_CountryCode}
        y = [own.get(m, 0) for m in range(min(own), last + 1)]
        slope, offset = np.polyfit(range(len(y)), y, 1) if len(y) > 1 else (0, y[0])
        assert r.history_months == len(y) and r.last_events == y[-1]
        assert abs(r.forecast_events - max(0, slope * len(y) + offset)) < 1e-6
        assert r.next_month == (last + 1) // 12 * 100 + (last + 1) % 12 + 1


def test_sample_does_not_depend_on_the_splits(spark, mid_dir):
    first = {r.EventId for r in approx.sample_events(spark, mid_dir).collect()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert {r.EventId for r in approx.sample_events(spark, mid_dir).collect()} == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_clusters_label_every_placed_event(spark, mid_dir):
    rows = models.event_location_clusters(spark, mid_dir, k=5).collect()
    assert {r.cluster for r in rows} <= set(range(5))
    sizes = Counter(r.cluster for r in rows)
    assert all(r.cluster_events == sizes[r.cluster] for r in rows)


# ---------------------------------------------------------------- plan shapes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filtered_report_splits_each_line_once(spark, small_dir):
    df = places.goldstein_monthly_trend(spark, small_dir)
    plan = _plan(df)
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan


def test_top_k_never_sorts_everything(spark, small_dir):
    from eventide.plans import tone
    plan = _plan(tone.top_tone_events(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_python_normalizer_runs_after_pre_aggregation(spark, small_dir):
    for df in (actors.actor_name_counts(spark, small_dir),
               places.approx_top_locations(spark, small_dir)):
        plan = _plan(df)
        python_at = plan.index("ArrowEvalPython")
        # The plan prints top-down: an aggregation below the Python step means Python sees
        # distinct spellings, not events.
        assert "HashAggregate" in plan[python_at:]


def test_reports_aggregate_before_the_shuffle(spark, small_dir):
    from eventide.plans import volume
    plan = _plan(volume.events_per_year(spark, small_dir))
    exchange_at = plan.index("Exchange hashpartitioning")
    assert "partial_count" in plan[exchange_at:]
