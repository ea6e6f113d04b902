"""Conflict between countries: places on both sides of the 180th meridian and near the poles, and
forecasts against a constant. The events are made up for the tests."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.plans import actors, conflicts, linkage, places
from eventide.plans.conflicts import month_number
from eventide.plans.flat_events_sql import with_flat_events
from tests.event_rows import flat_lines
from tests.oracle import assert_same_rows, duckdb_rows


def distance(a, b):
    (lat1, long1), (lat2, long2) = (map(math.radians, p) for p in (a, b))
    h = (math.sin((lat2 - lat1) / 2) ** 2
         + math.cos(lat1) * math.cos(lat2) * math.sin((long2 - long1) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_near_places_meet_across_the_meridian_and_the_poles(spark):
    places = [(0.0, 179.9), (0.0, -179.9), (0.2, 180.0), (0.2, -180.0), (89.9, 0.0), (89.9, 180.0),
              (89.9, 90.0), (-90.0, 3.0), (-89.5, -100.0), (50.0, 8.0), (50.5, 8.5), (50.0, 9.5),
              (0.0, 0.0)]
    want = {(*a, *b) for a in places for b in places if distance(a, b) <= 100}
    got = conflicts.near_places(spark.createDataFrame(places, "lat double, long double"), 100)
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want) > len(places)


def test_spread_counts_the_following_week(spark):
    day = datetime.date(2000, 2, 27)
    rows = [(0.0, 179.9, 0, 2), (0.0, -179.9, 1, 3), (0.0, -179.9, 7, 5), (0.0, 179.9, 8, 7),
            (40.0, 0.0, 1, 9)]
    daily = spark.createDataFrame([(a, b, day + datetime.timedelta(d), n) for a, b, d, n in rows],
                                  "lat double, long double, day date, events bigint")
    got = {(r.lat, r.long, (r.day - day).days): r.followups
           for r in conflicts.followed_by(daily).collect()}
    assert got == {(0.0, 179.9, 0): 8, (0.0, -179.9, 1): 12, (0.0, -179.9, 7): 7,
                   (0.0, 179.9, 8): 0, (40.0, 0.0, 1): 0}


@pytest.mark.parametrize("name", ["conflict_spread", "retaliation_delays", "dyad_month_panel",
                                  "escalation_patterns"])
def test_few_events_match_reference_sql(spark, tmp_out, name):
    events = [{"Actor1CountryCode": a, "Actor2CountryCode": b, "QuadClass": q, "Day": d,
               "MonthYear": str(d)[:6], "EventRootCode": f"{q}{g}", "GoldsteinScale": g, "ActionGeo_Lat": lat,
               "ActionGeo_Long": 10}
              for a, b, q, d, g, lat in [
                  ("QA", "QB", 1, 19991203, 0, 0), ("QA", "QB", 2, 19991225, 0, 0),
                  ("QA", "QB", 4, 20000101, -5, 0), ("QA", "QB", 4, 20000101, 1, "-0.0"),
                  ("QA", "QB", 4, 20000103, "", 0.5), ("QB", "QA", 4, 20000103, 2, 0.6),
                  ("QB", "QA", 4, 20000410, 2, 91), ("QC", "QA", 1, 20000230, 3, 5),
                  ("QC", "QC", 4, 20000105, 3, 0), ("", "QA", 4, 20000106, 3, 0),
                  ("QA", "QB", 4, "007", 3, 0)]]
    data = flat_lines(spark, tmp_out, *events)
    assert_same_rows(getattr(conflicts, name)(spark, data), data,
                     getattr(conflicts, f"{name.upper()}_SQL"))


def test_forecasts_beat_a_constant(spark, mid_dir):
    months = conflicts._stored_pair_months(spark, mid_dir)
    last = months.agg(F.max("m")).first()[0]
    panel = conflicts.balanced_panel(months).withColumn("hit", F.col("conflicts") > 0)
    forecasts = conflicts.conflict_onset_forecast(spark, mid_dir).withColumn(
        "m", month_number(F.col("month")))
    constant = panel.where(F.col("m") <= last - 12).agg(
        F.avg(F.col("hit").cast("double"))).first()[0]
    ours, theirs = conflicts.forecast_errors(forecasts, constant)
    hits = forecasts.where("happened").count()
    assert ours <= theirs * (0.95 if hits >= 50 else 1.05)
    pairs = panel.select("source", "target").distinct().count()
    assert forecasts.count() == 13 * pairs
    assert forecasts.where("happened IS NULL").select("m").distinct().collect() == [(last + 1,)]
    wrong = forecasts.join(panel, ["source", "target", "m"]).where("happened != hit")
    assert wrong.isEmpty() and forecasts.where("probability NOT BETWEEN 0 AND 1").isEmpty()


def test_forecast_without_history(spark, tmp_out):
    data = flat_lines(spark, tmp_out, {"Actor1CountryCode": "QA", "Actor2CountryCode": "QB",
                                       "QuadClass": 4, "MonthYear": 200001})
    rows = {(r.source, r.month, r.happened) for r in
            conflicts.conflict_onset_forecast(spark, data).collect()}
    assert rows == {("QA", 200001, True), ("QB", 200001, False), ("QA", 200002, None),
                    ("QB", 200002, None)}


def test_reported_groups_match_all_pairs(spark, data_root, tmp_out):
    rng = random.Random(11)
    events = [{"EventId": rng.randrange(1, 90), "Day": 20000228 + rng.choice([0, 1, 73, 74]),
               "Actor1CountryCode": rng.choice(["", "QA", "QB"]),
               "Actor2CountryCode": rng.choice(["", "QA", "QC"]),
               "ActionGeo_Lat": rng.choice([0, 0.3, 0.8, 40]),
               "ActionGeo_Long": rng.choice([179.9, -179.9, 10])} for _ in range(70)]
    for data in (flat_lines(spark, tmp_out, *events), f"{data_root}/sf0.001"):
        _, rows = duckdb_rows(data, with_flat_events(
            "SELECT DISTINCT EventId, CAST(try_strptime(CAST(Day AS VARCHAR), '%Y%m%d') AS DATE) "
            "AS day, ActionGeo_Lat, ActionGeo_Long, coalesce(Actor1CountryCode, ''), "
            "coalesce(Actor2CountryCode, '') FROM flat_events WHERE EventId IS NOT NULL "
            "AND day IS NOT NULL AND Day BETWEEN 10000101 AND 99991231 "
            "AND ActionGeo_Lat BETWEEN -90 AND 90 AND ActionGeo_Long BETWEEN -180 AND 180"))
        group = {row[0]: row[0] for row in rows}

        def root(i):
            while group[i] != i:
                i = group[i]
            return i

        for i, a in enumerate(rows):
            for b in rows[:i]:
                codes = list(zip(a[4:], b[4:]))
                if (abs((a[1] - b[1]).days) <= 1 and all(x == y or not x or not y for x, y in codes)
                        and any(x and y for x, y in codes) and distance(a[2:4], b[2:4]) <= 50):
                    low, high = sorted((root(a[0]), root(b[0])))
                    group[high] = low
        sizes = Counter(root(i) for i in group)
        got = linkage.reported_event_groups(spark, data).collect()
        assert sorted(map(tuple, got)) == sorted((i, root(i), sizes[root(i)]) for i in group)
        assert data != tmp_out or max(sizes.values()) > 1


def test_turning_point_splits_where_scores_change(spark):
    def months(n):
        return [200001 + i % 12 + i // 12 * 100 for i in range(n)]
    clear = [("QA", "QB", m, 4.0 if i < 9 else -3.0) for i, m in enumerate(months(20))]
    early = [("QA", "QC", m, 5.0 if i < 2 else 1.0) for i, m in enumerate(months(14))]
    flat = [("QB", "QA", m, 1.0) for m in months(20)]
    short = [("QB", "QC", m, float(m)) for m in months(11)]
    scores = spark.createDataFrame(clear + early * 2 + flat + short,
                                   "source string, target string, month bigint, score double")
    got = {(r.source, r.target): r for r in actors.turning_points(scores).collect()}
    assert set(got) == {("QA", "QB"), ("QA", "QC")}
    assert tuple(got["QA", "QB"][2:]) == pytest.approx((200010, 4.0, -3.0, 1.0))
    assert got["QA", "QC"].month == 200007  # the sixth month is the first that may split


def test_places_get_the_coordinates_given_most_often(spark, tmp_out):
    def event(i, lat, long, **more):
        return {"EventId": i, "Year": 2000, "ActionGeo_FullName": "Town", "ActionGeo_CountryCode": "QA",
                "ActionGeo_Lat": lat, "ActionGeo_Long": long, **more}
    folder = flat_lines(spark, tmp_out, event(1, 5, 6), event(2, 5, 6), event(3, 1, 2),
                        event(4, "", ""), event(5, 95, 7), event(6, "", "", ActionGeo_ADM1Code="QA01"),
                        event(7, 3, "", ActionGeo_FullName=""), event(4, "", ""),
                        event(8, 1, 1, Actor1Geo_FullName="Town", Actor1Geo_CountryCode="QA"))
    rows = places.complete_event_places(spark, folder, f"{tmp_out}/out").collect()
    assert sorted((r.EventId, r.ActionGeo_Lat, r.ActionGeo_Long) for r in rows if r.EventId < 6) == [
        (1, 5, 6), (2, 5, 6), (3, 1, 2), (4, 5, 6), (4, 5, 6), (5, 5, 6)]
    rest = {r.EventId: r for r in rows if r.EventId > 5}
    assert (rest[6].ActionGeo_Lat, rest[7].ActionGeo_Lat, rest[7].ActionGeo_Long) == (None, 3, None)
    assert (rest[8].Actor1Geo_Lat, rest[8].Actor1Geo_Long, rest[8].ActionGeo_Lat) == (5, 6, 1)


def test_dense_escalation_makes_few_rows(spark):
    """Chains of a busy pair are counted by stretches of the calendar, not listed day by day."""
    rng, first = random.Random(5), datetime.date(1969, 6, 1)
    acts = {(first + datetime.timedelta(rng.randrange(900)), quad, code)
            for quad, code in ((1, "a"), (2, "a"), (2, "b"), (3, "c"), (4, "d")) for _ in range(300)}
    ends, chains = set(), {(day, quad, (code,)) for day, quad, code in acts}
    for _ in range(3):
        chains = {(day, quad, (*pattern, code)) for ended, last, pattern in chains
                  for day, quad, code in acts if quad > last and 1 <= (day - ended).days <= 5}
        ends |= {(pattern, day) for day, _, pattern in chains}
    rows = conflicts.pair_patterns(spark.createDataFrame(
        [("X", "Y", *a) for a in acts], "source string, target string, day date, quad int, "
                                        "code string"), 5).collect()
    got = Counter()
    for row in rows:
        got[tuple(row["pattern"])] += row["days"]
    assert got == Counter(pattern for pattern, _ in ends)
    assert len(rows) < len(ends) / 5
