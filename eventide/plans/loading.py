"""Loading event files into registered, cached tables, and growing them.

``load_events`` is the entry point: choose files by year, parse them flat, register the
table for SQL and optionally cache it, filling the cache at once with a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.parse import flat_events
from eventide.plans.events import event_lines, field_specs
from eventide.plans.flat_events_sql import with_flat_events
from eventide.sources.text_files import scan_year_range, select_year_range

DEFAULT_TABLE = "world_events"


def register_table(spark: SparkSession, df: DataFrame, name: str, replace: bool = True) -> None:
    """Name a table for SQL. By default an existing table of that name is replaced."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)


def cache_table(spark: SparkSession, name: str) -> int:
    """Keep a registered table in compressed columnar memory (spilling to disk) and fill
    the cache at once; returns the row count."""
    spark.catalog.cacheTable(name)
    return spark.table(name).count()


def load_events(spark: SparkSession, prefix: str, start_year: int, end_year: int,
                specs: DataFrame, table_name: str = DEFAULT_TABLE, cache: bool = True,
                min_partitions: int | None = None) -> tuple[DataFrame, int | None]:
    """Load event files for an inclusive year range, parse them flat, register the table
    under ``table_name`` and, when ``cache`` is set, cache it and count its rows.

    Returns the table and its row count (None when not cached).
    """
    lines = scan_year_range(spark, prefix, start_year, end_year, min_partitions)
    table = flat_events(lines, specs)
    register_table(spark, table, table_name)
    if not cache:
        return spark.table(table_name), None
    count = cache_table(spark, table_name)
    return spark.table(table_name), count


def union_loads(*tables: DataFrame) -> DataFrame:
    """Concatenate tables keeping every duplicate, matching columns by name; a column that
    one input lacks is NULL in its rows."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two overlapping year-range loads (1995-2000 and 2000-2003) concatenated by name, so
    the lines of year-2000 files appear twice."""
    lines, specs = event_lines(spark, data_dir), field_specs(spark, data_dir)
    first = flat_events(select_year_range(lines, 1995, 2000), specs)
    second = flat_events(select_year_range(lines, 2000, 2003), specs)
    return union_loads(first, second)


def append_to_table(spark: SparkSession, table_name: str, new_rows: DataFrame) -> DataFrame:
    """Append rows to a registered table and keep serving it under the same name.

    The combined table is registered under the name, cached and filled; the cache of the
    previous table is released only after that, so queries never run uncached.
    """
    previous = spark.table(table_name)
    was_cached = spark.catalog.isCached(table_name)
    combined = union_loads(previous, new_rows)
    combined.cache()
    combined.count()
    register_table(spark, combined, table_name)
    if was_cached:
        previous.unpersist()
    spark.catalog.cacheTable(table_name)
    return spark.table(table_name)


def yearly_files(lines: DataFrame) -> DataFrame:
    """Lines of yearly files: a four-digit name stem from 1979 to 2005."""
    stem = F.substring_index("file_name", ".", 1)
    return lines.filter(stem.rlike("^[0-9]{4}$") & stem.cast("int").between(1979, 2005))


def monthly_files(lines: DataFrame) -> DataFrame:
    """Lines of monthly files: a six-digit name stem (yyyymm)."""
    return lines.filter(F.substring_index("file_name", ".", 1).rlike("^[0-9]{6}$"))


def append_new_events(spark: SparkSession, data_dir: str,
                      table_name: str = DEFAULT_TABLE) -> DataFrame:
    """Load the yearly files as the served table, then append the newly arrived monthly
    files to it and keep serving the combined table, cached, under the same name."""
    lines, specs = event_lines(spark, data_dir), field_specs(spark, data_dir)
    existing = flat_events(yearly_files(lines), specs)
    register_table(spark, existing, table_name)
    cache_table(spark, table_name)
    return append_to_table(spark, table_name, flat_events(monthly_files(lines), specs))


UNION_ALL_SQL = with_flat_events(
    "SELECT * EXCLUDE (file_name, line) FROM flat_events "
    "WHERE TRY_CAST(substr(file_name, 1, 4) AS INTEGER) BETWEEN 1995 AND 2000 "
    "UNION ALL SELECT * EXCLUDE (file_name, line) FROM flat_events "
    "WHERE TRY_CAST(substr(file_name, 1, 4) AS INTEGER) BETWEEN 2000 AND 2003")

APPEND_NEW_EVENTS_SQL = with_flat_events(
    "SELECT * EXCLUDE (file_name, line) FROM flat_events "
    "WHERE regexp_full_match(split_part(file_name, '.', 1), '[0-9]{4}') "
    "AND TRY_CAST(split_part(file_name, '.', 1) AS INTEGER) BETWEEN 1979 AND 2005 "
    "UNION ALL SELECT * EXCLUDE (file_name, line) FROM flat_events "
    "WHERE regexp_full_match(split_part(file_name, '.', 1), '[0-9]{6}')")
