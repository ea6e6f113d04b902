"""Saved event tables: refreshed from archives, with their history, and migrated from the legacy
export. Small archives and records are made up for the tests; whole tables are compared with plain
versions of each job."""

from __future__ import annotations

import datetime
import io
import os
import re
import zipfile
from collections import Counter

import pytest

from eventide.operators import periods
from eventide.operators.parse import flat_events
from eventide.plans import history, migration, refresh
from eventide.plans.events import field_specs
from eventide.plans.flat_events_sql import EVENT_FLAT_LAYOUT
from eventide.plans.nested import IMPORT_EVENTS_NESTED_SQL
from tests.oracle import duckdb_rows

LISTING = "path string, modificationTime timestamp, length bigint, content binary"


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def archive(path: str, day: int, members: dict[str, str], cut: int | None = None) -> tuple:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as file:
        for name, text in members.items():
            file.writestr(name, text)
    content = data.getvalue()[:cut]
    return path, datetime.datetime(2013, 1, day), len(content), bytearray(content)


def flat_rows(spark, specs, lines: list[tuple[str, str]]) -> Counter:
    df = spark.createDataFrame(lines, "period string, line string")
    return Counter(map(tuple, flat_events(df, specs, keep=["period"]).collect()))


def test_deliveries_replace_whole_periods(spark, small_dir, tmp_out):
    specs, root = field_specs(spark, small_dir), f"{tmp_out}/table"
    saved = [("1999.csv", "1\tx"), ("2000.csv.gz", "2\tx"), ("2000.csv.gz", "2\tx"), (".csv", "3")]
    refresh.save_event_table(spark.createDataFrame(saved, "file_name string, line string"), specs,
                             root)
    archives = [archive("a/2000.zip", 2, {"2000.csv": "old\n"}),
                archive("b/2000.zip", 3, {"in/2000.csv": "10\ty\n10\ty\n\n", "notes.txt": "no"}),
                archive("c/2000.zip", 3, {"2000.csv": ""}),
                archive("d/2000.zip", 9, {"2000.csv": "lost\n" * 99}, cut=70),
                archive("e/2001.zip", 1, {"2001.extra.csv": "20", "1999.txt": "no"})]
    listing = spark.createDataFrame(archives, LISTING)
    assert refresh.refresh_from_archives(spark, root, listing, specs) == ["2000", "2001"]

    def rows():
        return Counter(map(tuple, refresh.read_event_table(spark, root, specs).collect()))

    want = flat_rows(spark, specs, [("1999", "1\tx"), ("2000", "10\ty"), ("2000", "10\ty"),
                                    ("2000", ""), ("2001", "20"), ("", "3")])
    assert rows() == want
    set_aside = refresh.read_unreadable(spark, root)
    assert [r.path for r in set_aside.collect()] == ["d/2000.zip"]

    # The same archives, and an older one, change nothing.
    number, files = periods.manifest(root)[0], sorted(os.listdir(root))
    assert refresh.refresh_from_archives(spark, root, listing, specs) == []
    assert refresh.refresh_from_archives(spark, root, listing.where("path < 'b'"), specs) == []
    assert periods.manifest(root)[0] == number and sorted(os.listdir(root)) == files
    assert refresh.read_unreadable(spark, root).count() == 1


def test_a_stopped_refresh_leaves_the_table_as_it_was(spark, small_dir, tmp_out, monkeypatch):
    specs, root = field_specs(spark, small_dir), f"{tmp_out}/table"
    lines = spark.createDataFrame([("1999.csv", "1")], "file_name string, line string")
    refresh.save_event_table(lines, specs, root)
    listing = spark.createDataFrame([archive("a.zip", 1, {"1999.csv": "2"})], LISTING)

    def stop(path, text):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(periods, "publish_text", stop)
        with pytest.raises(OSError):
            refresh.refresh_from_archives(spark, root, listing, specs)
    table = refresh.read_event_table(spark, root, specs)
    assert [r.EventId for r in table.collect()] == [1]
    assert refresh.refresh_from_archives(spark, root, listing, specs) == ["1999"]
    # A reader that began before still has its files.
    assert [r.EventId for r in table.collect()] == [1]
    assert [r.EventId for r in refresh.read_event_table(spark, root, specs).collect()] == [2]


def test_refreshed_table_matches_a_plain_version(spark, data_dir):
    _, saved = duckdb_rows(data_dir, "SELECT file_name, line FROM event_lines")
    _, archives = duckdb_rows(data_dir, "SELECT modificationTime, path, content FROM archive_files")
    lines: dict[str, list[str]] = {}
    for name, line in saved:
        lines.setdefault(name.partition(".")[0], []).append(line)
    for _, _, content in sorted(archives):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as file:
                members = {n: file.read(n).decode() for n in file.namelist()}
        except zipfile.BadZipFile:
            continue
        delivered: dict[str, list[str]] = {}
        for name, text in members.items():
            if name.endswith(".csv") and text:
                delivered.setdefault(os.path.basename(name).partition(".")[0], []).extend(
                    text.removesuffix("\n").split("\n"))
        lines |= delivered
    want = flat_rows(spark, field_specs(spark, data_dir),
                     [(p, line) for p, part in lines.items() for line in part])
    assert Counter(map(tuple, refresh.refresh_event_table(spark, data_dir).collect())) == want


HISTORY_SQL = f"""
WITH versions AS (
    SELECT CAST(EventId AS BIGINT) AS EventId, DateAdded, NumMentions, 1 AS newer
    FROM ({IMPORT_EVENTS_NESTED_SQL})
    UNION ALL SELECT EventId, DateAdded, NumMentions, 0 FROM event_archive
), dated AS (
    SELECT *, CAST(try_strptime(DateAdded, '%Y%m%d') AS DATE) AS valid_from FROM versions
    WHERE EventId <> 0 AND regexp_full_match(DateAdded, '[0-9]{{8}}')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY EventId, valid_from
                                 ORDER BY newer DESC, NumMentions DESC) AS place
    FROM dated WHERE valid_from IS NOT NULL
)
SELECT EventId, NumMentions, valid_from,
       lead(valid_from) OVER (PARTITION BY EventId ORDER BY valid_from) AS valid_to
FROM ranked WHERE place = 1
"""


def test_history_matches_reference_sql(spark, data_dir, tmp_out):
    table = history.event_history(spark, data_dir, tmp_out)
    got = table.select("EventId", "NumMentions", "valid_from", "valid_to").collect()
    _, want = duckdb_rows(data_dir, HISTORY_SQL)
    assert Counter(map(tuple, got)) == Counter(want)
    whole = history.event_versions(
        spark.read.parquet(f"{data_dir}/event_archive.parquet"),
        spark.read.parquet(f"{data_dir}/event_lines.parquet"))
    columns = table.columns[:-2]
    assert table.select(columns).exceptAll(whole.select(columns)).isEmpty()
    left_out = spark.read.parquet(f"{tmp_out}/left_out")
    assert left_out.count() == whole.where("reason IS NOT NULL").count()
    day = datetime.date(2000, 1, 1)
    known = {r.EventId for r in history.as_of(table, day).collect()}
    assert known == {i for i, _, start, end in want if start <= day and (not end or end > day)}


def plain_record(line: str) -> list[str] | None:
    """The values of one record of the export, by cutting at each next key in turn."""
    names = [name for name, _ in EVENT_FLAT_LAYOUT]
    if line == "{}":
        return []
    if not line.startswith(f'{{"{names[0]}":') or not line.endswith("}"):
        return None
    values, rest = [], line[len(names[0]) + 4:-1]
    for name in names[1:]:
        value, key, after = rest.partition(f',"{name}":')
        if not key:
            break
        values.append(value)
        rest = after
    return [*values, rest]


def plain_row(file_name: str, values: list[str]) -> tuple:
    row: list = [file_name]
    for i, (_, kind) in enumerate(EVENT_FLAT_LAYOUT):
        text = values[i] if i < len(values) else None
        if kind == "string":
            row.append(text and text[1:-1])
        elif text and re.fullmatch(r"[+-]?[0-9]+", text) and kind == "bigint":
            row.append(int(text) if abs(int(text)) < 2**63 else None)
        elif text and kind == "double" and re.fullmatch(
                r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            row.append(float(text))
        else:
            row.append(None)
    return tuple(row)


def test_migrated_export_matches_a_plain_version(spark, data_root, tmp_out):
    data = f"{data_root}/sf0.01"
    _, export = duckdb_rows(data, "SELECT file_name, line FROM event_json")
    want = Counter(plain_row(name, plain_record(line)) for name, line in export)
    got = Counter(map(tuple, migration.migrate_json_export(spark, data, tmp_out).collect()))
    assert got == want and sum(got.values()) == len(export)
    assert spark.read.parquet(f"{tmp_out}/left_out").count() == 0


def test_broken_records_are_recovered(spark, small_dir):
    texts = ['a "b" \\', '","Actor1Name":x', ',"Year":7', "", "\t{}", 'ñ"}']
    names = [name for name, _ in EVENT_FLAT_LAYOUT[:7]]
    rows = [(text, "{" + ",".join(f'"{n}":{v}' for n, v in zip(names, (
        "5", "null", "US", "007", "1e3", f'"{text}"', f'"{text}"'))) + "}") for text in texts]
    rows += [("left out", line) for line in (
        "", "{", '{"EventId":1', '{"Day":1}', '{"EventId":1,"Day":2,"MonthYear":3,"Year":4,'
        '"FractionDate":5,"Actor1Code":bare}', '{"EventId":1} ')] + [("none", "{}")]
    fields = migration.load_positional_schema(field_specs(spark, small_dir), "event_flat")
    got = migration.with_export_values(spark.createDataFrame(
        rows, "file_name string, line string"), fields).collect()
    for row in got:
        if row.file_name == "left out":
            assert row.reason
        elif row.file_name == "none":
            assert row.reason is None and row._fields == []
        elif row.file_name != '","Actor1Name":x':  # holds the next key, so it ends there
            assert row.reason is None
            assert row["_fields"][:5] == ["5", "null", "US", "007", "1e3"]
            assert row["_fields"][5:] == [row.file_name] * 2
