"""Jobs with files and state: year-range loading, archives, merge, quarantine, streams.

All inputs are built by the tests; event lines are made-up values in the flat layout.
"""

from __future__ import annotations

import datetime
import gzip
import io
import os
import zipfile

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventide.operators.parse import read_events_nested
from eventide.plans import  graphs, models
from eventide.plans.line_quality import classify_lines, latest_versions
from eventide.plans.loading import append_to_table, load_events, register_table
from eventide.plans.nested import NESTED_COLUMNS, merge_into_versioned, merge_updates
from eventide.sources.text_files import scan_text, scan_year_range
from tests.event_rows import flat_lines

FLAT_NAMES = [
    "EventId", "Day", "MonthYear", "Year", "FractionDate",
    *[f"Actor1{s}" for s in ["Code", "Name", "CountryCode", "KnownGroupCode", "EthnicCode",
                             "Religion1Code", "Religion2Code", "Type1Code", "Type2Code",
                             "Type3Code"]],
    *[f"Actor2{s}" for s in ["Code", "Name", "CountryCode", "KnownGroupCode", "EthnicCode",
                             "Religion1Code", "Religion2Code", "Type1Code", "Type2Code",
                             "Type3Code"]],
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone",
    *[f"{g}_{s}" for g in ["Actor1Geo", "Actor2Geo", "ActionGeo"]
      for s in ["Type", "FullName", "CountryCode", "ADM1Code", "Lat", "Long", "FeatureID"]],
    "DATEADDED", "SOURCEURL",
]
STRINGS = {i for i, n in enumerate(FLAT_NAMES)
           if n.endswith(("Code", "Name", "FullName", "ADM1Code")) or n in ("DATEADDED",
                                                                            "SOURCEURL")}


@pytest.fixture(scope="module")
def specs(spark):
    rows = [("event_flat", i, n, "string" if i in STRINGS else "number")
            for i, n in enumerate(FLAT_NAMES)]
    return spark.createDataFrame(rows, "schema_name string, position int, field_name string, "
                                       "field_type string")


def event_line(event_id, day, mentions=1, added="20130203", tone="1.5", country="QMH"):
    """A made-up flat event line with the given values."""
    cells = [""] * 58
    cells[0], cells[1] = str(event_id), str(day)
    cells[2], cells[3] = str(day)[:6], str(day)[:4]
    cells[7], cells[31], cells[34], cells[51] = country, str(mentions), tone, country
    cells[56] = added
    return "\t".join(cells).rstrip("\t")


def write_file(folder, name, lines, crlf=False):
    data = "".join(line + ("\r\n" if crlf else "\n") for line in lines).encode()
    path = os.path.join(folder, name)
    with (gzip.open(path, "wb") if name.endswith(".gz") else open(path, "wb")) as fh:
        fh.write(data)


def test_year_range_selects_by_file_name(spark, tmp_out, specs):
    raw = os.path.join(tmp_out, "raw")
    os.makedirs(raw)
    write_file(raw, "1995.csv", [event_line(1, 19950101)])
    write_file(raw, "1996.csv.gz", [event_line(2, 19960101), event_line(3, 19900101)])
    write_file(raw, "1997.csv.gz", [event_line(4, 19970101)], crlf=True)
    write_file(raw, "200001.csv.gz", [event_line(5, 20000101), ""])
    write_file(raw, "200002.csv", [event_line(6, 20000201)])
    write_file(raw, "1999.csv", [event_line(7, 19990101)])
    write_file(raw, "1998.csv", [event_line(8, 19980101)])
    table, count = load_events(spark, raw + "/", 1996, 2000, specs, table_name="t_years")
    ids = sorted((r.EventId for r in table.collect()), key=lambda x: (x is None, x))
    assert ids == [2, 3, 4, 5, 6, 7, 8, None] and count == 8
    assert spark.catalog.isCached("t_years")
    lines = {r.line for r in scan_year_range(spark, raw + "/", 1997, 1997).collect()}
    assert lines == {event_line(4, 19970101)}
    with pytest.raises(FileNotFoundError, match="1994"):
        scan_year_range(spark, raw + "/", 1994, 1996)
    for bad in [(raw, 1996, 1997), (raw + "/", 1997, 1996), (raw + "/", 1978, 1980)]:
        with pytest.raises(ValueError):
            scan_year_range(spark, *bad)


def test_scan_text_names_files_and_keeps_empty_lines(spark, tmp_out):
    write_file(tmp_out, "2001.csv.gz", ["a\tb", "", "c"], crlf=True)
    got = sorted(tuple(r) for r in scan_text(spark, tmp_out + "/*.gz").collect())
    assert got == [("2001.csv.gz", ""), ("2001.csv.gz", "a\tb"), ("2001.csv.gz", "c")]


def test_append_keeps_serving_cached_table(spark, specs):
    old = spark.createDataFrame([(event_line(1, 19990101),)], "line string")
    new = spark.createDataFrame([(event_line(1, 19990101),), (event_line(2, 20060101),)],
                                "line string")
    from eventide.operators.parse import flat_events
    register_table(spark, flat_events(old, specs), "t_append")
    spark.catalog.cacheTable("t_append")
    out = append_to_table(spark, "t_append", flat_events(new, specs))
    assert sorted(r.EventId for r in out.collect()) == [1, 1, 2]
    assert spark.catalog.isCached("t_append")
    assert spark.sql("SELECT count(*) FROM t_append").first()[0] == 3


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _nested(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return read_events_nested(df).withColumn("EventId", F.col("EventId").cast("bigint"))


def test_merge_picks_latest_and_is_idempotent(spark, tmp_out):
    target = _nested(spark, [event_line(1, 19990101, 5, "20130101"),
                             event_line(1, 19990101, 5, "20130101"),
                             event_line(2, 19990101, 9, "20130301"),
                             event_line(3, 19990101, 1, "")])
    source = _nested(spark, [event_line(1, 19990101, 7, "20130201"),
                             event_line(2, 19990101, 3, "20130101"),
                             event_line(3, 19990101, 2, ""),
                             event_line(4, 19990101, 1, "20130101"),
                             event_line(0, 19990101, 1, "20130101"), "junk"])
    merged, quarantine = merge_updates(target, source)
    got = {r.EventId: (r.NumMentions, r.DateAdded) for r in merged.collect()}
    assert got == {1: (7, "20130201"), 2: (9, "20130301"), 3: (2, ""), 4: (1, "20130101")}
    assert quarantine.count() == 2
    root = os.path.join(tmp_out, "table")
    once = merge_into_versioned(spark, root, target, source, os.path.join(tmp_out, "q"))
    twice = merge_into_versioned(spark, root, target, source, os.path.join(tmp_out, "q"))
    key = sorted(tuple(r) for r in once.select(*NESTED_COLUMNS).collect())
    assert sorted(tuple(r) for r in twice.select(*NESTED_COLUMNS).collect()) == key


def test_quarantine_reasons_and_latest_versions(spark, specs):
    from eventide.operators.schema import load_positional_schema
    fields = load_positional_schema(specs, "event_flat")
    lines = ["", "\t\t", "x\t" + "\t".join(["1"] * 60), "1\t2\t3", "1\t19990101\t199901\tUS",
             event_line(5, 19990101, mentions="N/A"), event_line(5, 19990101)]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.reason for r in classify_lines(df, fields).collect()]
    assert got == ["empty", "empty", "extra_fields", "missing_key", "missing_key",
                   "bad_number", None]
    versions = spark.createDataFrame(
        [(event_line(9, 19990101, 3, "20130101"),), (event_line(9, 19990101, 8, "20130101"),),
         (event_line(9, 19990101, 99, ""),), (event_line(8, 19990101, 1, "20130101"),)],
        "line string")
    latest = {r.EventId: r.NumMentions for r in latest_versions(versions, specs).collect()}
    assert latest == {9: 8, 8: 1}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["", "20130101", "20130202"]),
                          st.integers(0, 3)), min_size=1, max_size=12),
       st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["", "20130101", "20130202"]),
                          st.integers(0, 3)), min_size=1, max_size=12))
def test_merge_twice_changes_nothing(spark, target_rows, source_rows):
    """Made-up target and source rows: merging the same source into the merged table gives
    the merged table again, and every id of either side except 0 from the source appears
    once."""
    target = _nested(spark, [event_line(i, 19990101, m, a) for i, a, m in target_rows])
    source = _nested(spark, [event_line(i, 19990101, m, a) for i, a, m in source_rows])
    once, _ = merge_updates(target, source)
    twice, _ = merge_updates(once, source)
    rows_once = sorted(tuple(r) for r in once.select("EventId", "DateAdded", "NumMentions")
                       .collect())
    rows_twice = sorted(tuple(r) for r in twice.select("EventId", "DateAdded", "NumMentions")
                        .collect())
    assert rows_once == rows_twice
    ids = sorted(r[0] for r in rows_once)
    assert ids == sorted({i for i, _, _ in target_rows} | {i for i, _, _ in source_rows if i})


def test_scan_text_ends_lines_at_any_terminator(spark, tmp_out):
    path = os.path.join(tmp_out, "1999.csv")
    with open(path, "wb") as fh:
        fh.write(b"a\tb\nc\r\nd\re\n\nf")
    got = [r.line for r in scan_text(spark, path).collect()]
    assert got == ["a\tb", "c", "d", "e", "", "f"]


def test_a_failed_write_can_be_repeated(spark, tmp_out):
    from eventide.sources.storage import s3_uri, write_owned
    path = os.path.join(tmp_out, "copy")

    def stop_half_way(mode):
        spark.range(3).write.mode(mode).parquet(path)
        raise OSError("stopped")

    with pytest.raises(OSError):
        write_owned(stop_half_way, path, "numbers")
    write_owned(lambda mode: spark.range(5).write.mode(mode).parquet(path), path, "numbers")
    assert spark.read.parquet(path).count() == 5
    with pytest.raises(FileExistsError):
        write_owned(lambda mode: None, path, "other")
    # Somebody moves the output away and puts a table of their own in its place.
    os.rename(path, f"{path}-moved")
    spark.range(7).write.parquet(path)
    with pytest.raises(FileExistsError):
        write_owned(lambda mode: spark.range(1).write.mode(mode).parquet(path), path, "numbers")
    assert spark.read.parquet(path).count() == 7
    assert s3_uri("s3a://bucket/x") == "s3://bucket/x" and s3_uri("/x") == "/x"


def test_forecast_ignores_a_malformed_month_and_keeps_undated_rows(spark, tmp_out):
    months = [{"MonthYear": m, "ActionGeo_CountryCode": "QA", "DATEADDED": added}
              for m, added in ((200001, "20000105"), (200002, ""), (200003, "20000401"),
                               ("007", "20000401"))]
    row, = models.monthly_volume_forecast(spark, flat_lines(spark, tmp_out, *months)).collect()
    assert (row.history_months, row.last_events, row.next_month) == (3, 1, 200004)
    assert row.forecast_events == pytest.approx(1)


def test_conflict_reach_starts_from_the_most_active_country(spark, tmp_out):
    def event(source, target, quad):
        return {"Actor1CountryCode": source, "Actor2CountryCode": target, "QuadClass": quad}

    events = [event("QB", "QA", 4), event("QA", "QC", 4), event("QC", "QD", 4),
              event("QB", "", 1), event("", "QB", 1), event("QD", "QC", 1)]
    got = graphs.conflict_reach(spark, flat_lines(spark, tmp_out, *events)).collect()
    # QB and QC are named three times each; the lesser code leads.
    assert {r.country: r.hops for r in got} == {"QB": 0, "QA": 1, "QC": 2, "QD": 3}
