"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables.

Rows are compared as multisets; floating-point values match within a relative tolerance,
since the two engines may sum in different orders.
"""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb

REL_TOL = 1e-7
ABS_TOL = 1e-9


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _flatten(v):
    if isinstance(v, dict):
        return tuple(_flatten(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_flatten(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_flatten(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (2, "nan")
        return (3, float(v))
    if isinstance(v, tuple):
        return (4, tuple(_sort_key(x) for x in v))
    return (5, str(v))


def _same(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, check_names: bool = True):
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    if check_names:
        assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    a = sorted((_flatten(tuple(r)) for r in got), key=_sort_key)
    b = sorted((_flatten(tuple(r)) for r in expected), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
