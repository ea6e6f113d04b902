"""Alerts on conflict between two countries against a plain count, with late files and stops. The
events are made up for the tests."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from eventide.plans.flat_events_sql import EVENT_FLAT_LAYOUT
from eventide.streaming import alerts

START = datetime.date(1999, 11, 20)


def plain_alerts(events, span=30, threshold=3):
    def level(pair, day):
        return len({i for s, t, d, i in events if (s, t) == pair and day - span < d <= day})
    return {(s, t, START + datetime.timedelta(d), level((s, t), d)) for s, t, d, _ in events
            if level((s, t), d) >= threshold > level((s, t), d - 1)}


def land(folder, name, events):
    names = [name for name, _ in EVENT_FLAT_LAYOUT]
    with open(os.path.join(folder, name), "w") as file:
        for s, t, d, i in events:
            event = {"EventId": i, "Day": (START + datetime.timedelta(d)).strftime("%Y%m%d"),
                     "Actor1CountryCode": s, "Actor2CountryCode": t, "QuadClass": 4}
            file.write("\t".join(str(event.get(n, "")) for n in names) + "\n")


@pytest.fixture()
def specs(spark):
    return spark.createDataFrame(
        [("event_flat", i, n, "string" if k == "string" else "number")
         for i, (n, k) in enumerate(EVENT_FLAT_LAYOUT)],
        "schema_name string, position int, field_name string, field_type string")


def test_late_files_correct_alerts_and_a_stop_loses_none(spark, tmp_out, specs, monkeypatch):
    rng = random.Random(3)
    events = [(s, t, rng.randrange(240), rng.randrange(60)) for s, t in
              (("QA", "QB"), ("QB", "QA"), ("QA", "QC")) for _ in range(25)]
    landing, sink, ckpt = (os.path.join(tmp_out, x) for x in ("landing", "sink", "ckpt"))
    os.makedirs(landing)

    def run():
        return [tuple(r) for r in alerts.pair_alerts(spark, landing, specs, sink, ckpt,
                                                     max_files_per_trigger=1).collect()]
    assert run() == []
    for at in (0, 25, 50):
        land(landing, f"{at}.csv", events[at::3] if at == 0 else events[:at + 25] * 2)
        if at == 25:  # stop after the sightings are stored, before the alerts are
            with monkeypatch.context() as broken:
                broken.setattr(alerts, "flare_ups", None)
                with pytest.raises(Exception):
                    run()
        seen = events[0::3] + (events[:at + 25] if at else [])
        got = run()
        assert set(got) == plain_alerts(seen) and len(got) == len(set(got)) > 0
    assert sorted(run()) == sorted(got)


def test_rows_that_are_no_conflict_between_countries_raise_nothing(spark, tmp_out, specs):
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    land(landing, "a.csv", [("QA", "QA", 1, i) for i in range(5)] + [("", "QB", 1, 9)] * 5)
    assert alerts.pair_alerts(spark, landing, specs, f"{tmp_out}/s", f"{tmp_out}/c").count() == 0
