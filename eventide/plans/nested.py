"""Jobs on the nested event record: import, preview, projection, append and upsert."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import versions
from eventide.operators.parse import read_events_nested
from eventide.operators.schema import NESTED_EVENT_TYPE
from eventide.plans.events import event_lines
from eventide.session import scratch_dir
from eventide.sources.storage import write_owned
from eventide.sources.tables import read_table

LOG = logging.getLogger(__name__)

NESTED_COLUMNS = [f.name for f in NESTED_EVENT_TYPE.fields]
NESTED_TABLE = "nested_events"


def import_nested(lines: DataFrame, table_name: str = NESTED_TABLE) -> tuple[DataFrame, int]:
    """Parse every line into the nested record, register it for SQL under ``table_name``
    and return it with its row count (one row per line: nothing is dropped or fails)."""
    nested = read_events_nested(lines)
    nested.createOrReplaceTempView(table_name)
    return nested, nested.count()


def import_events_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested import of all event lines, registered as ``nested_events``. The row count is
    logged."""
    nested, rows = import_nested(event_lines(spark, data_dir))
    LOG.info("%s holds %d rows", NESTED_TABLE, rows)
    return nested


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` parsed nested records, in no requested order, to check by eye.

    The limit is applied to the raw scan, so only ``n`` lines are read and parsed.
    """
    return read_events_nested(read_table(spark, data_dir, "event_lines").limit(n))


def select_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Struct fields by dot notation from the saved nested archive. Parquet reads only the
    requested leaves of each struct."""
    archive = read_table(spark, data_dir, "event_archive")
    return archive.select("EventId",
                          F.col("Actor2.Name").alias("Actor2Name"),
                          F.col("ActionGeo.CountryCode").alias("ActionGeoCountryCode"),
                          F.col("ActionGeo.Lat").alias("ActionGeoLat"))


SELECT_NESTED_SQL = (
    "SELECT EventId, Actor2.Name AS Actor2Name, ActionGeo.CountryCode AS ActionGeoCountryCode, "
    "ActionGeo.Lat AS ActionGeoLat FROM event_archive")


def nested_import_for_archive(lines: DataFrame) -> DataFrame:
    """Nested parse of lines with ``EventId`` widened to bigint, as the archive stores it."""
    return (read_events_nested(lines)
            .withColumn("EventId", F.col("EventId").cast("bigint")))


def append_nested_import(spark: SparkSession, archive_path: str, lines: DataFrame) -> DataFrame:
    """Append a new nested import of ``lines`` to the Parquet archive at ``archive_path``.

    Existing files are left untouched (append mode adds new files only) and nothing is
    deduplicated. Returns the whole archive read back.
    """
    existing = spark.read.parquet(archive_path)
    new = nested_import_for_archive(lines).select(*existing.columns)
    new.write.mode("append").parquet(archive_path)
    return spark.read.parquet(archive_path)


def _date_rank(c: str = "DateAdded"):
    """DateAdded read as a number; '' or text that is not a number ranks lowest."""
    return F.when(F.col(c) != "", F.col(c).try_cast("bigint"))


def merge_updates(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert ``source`` rows into ``target``, one row per event id.

    The winner of an id has the greatest DateAdded read as a number ('' lowest); on equal
    dates a source row beats a target row, then more mentions win, and a hash of the whole
    row settles any remaining tie so that the result is deterministic. Duplicate target
    rows collapse. Source rows with EventId 0 are not merged and come back as the second
    result, the quarantine.

    The merge is one aggregation by event id with ``max_by``, which aggregates partially
    on the map side, so a hot id never gathers its rows in one task.
    """
    cols = NESTED_COLUMNS
    tgt = target.select(*cols).withColumn("_src", F.lit(0))
    src_all = source.select(*cols)
    quarantine = src_all.filter(F.col("EventId") == 0)
    src = src_all.filter(F.col("EventId") != 0).withColumn("_src", F.lit(1))
    both = tgt.unionByName(src)
    rank = F.struct(_date_rank(), F.col("_src"), F.col("NumMentions"),
                    F.xxhash64(*[F.col(c) for c in cols]))
    merged = (both.groupBy("EventId")
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("w"))
              .select("w.*"))
    return merged, quarantine


def merge_into_versioned(spark: SparkSession, table_root: str, base: DataFrame,
                         source: DataFrame, quarantine_path: str) -> DataFrame:
    """Merge ``source`` into the latest version of the table at ``table_root`` (or into
    ``base`` when the table has no version yet) and commit the result as a new version.

    Rerunning with the same source changes nothing: every source row already won or lost
    against the same rows, and ties are settled deterministically.
    """
    current = versions.latest(spark, table_root)
    target = base if current is None else current
    merged, quarantine = merge_updates(target, source)
    write_owned(lambda mode: quarantine.write.mode(mode).parquet(quarantine_path),
                quarantine_path, "merge-quarantine")
    n = versions.commit(merged, table_root)
    return spark.read.parquet(versions.version_path(table_root, n))


def merge_event_updates(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Upsert re-issued and updated events from the raw lines into the nested archive, whose
    versions are kept in ``out_dir``."""
    out = out_dir or scratch_dir(spark, "merged-archive")
    archive = read_table(spark, data_dir, "event_archive")
    source = nested_import_for_archive(event_lines(spark, data_dir))
    return merge_into_versioned(spark, f"{out}/table", archive, source, f"{out}/quarantine")



def _nested_sql() -> str:
    int_re = "[+-]?[0-9]+"
    flt_re = r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"

    def s(i):
        return f"coalesce(f[{i + 1}], '')"

    def n(i):
        return (f"coalesce(CASE WHEN regexp_full_match(f[{i + 1}], '{int_re}') "
                f"THEN TRY_CAST(f[{i + 1}] AS INTEGER) END, 0)")

    def x(i):
        t = f"trim(f[{i + 1}], ' ')"
        return (f"coalesce(CASE WHEN regexp_full_match({t}, '{flt_re}') "
                f"THEN TRY_CAST({t} AS FLOAT) END, CAST(0 AS FLOAT))")

    actor = ["Code", "Name", "CountryCode", "KnownGroupCode", "EthnicCode", "Religion1Code",
             "Religion2Code", "Type1Code", "Type2Code", "Type3Code"]

    def actor_sql(start):
        return "struct_pack(" + ", ".join(
            f'"{a}" := {s(start + k)}' for k, a in enumerate(actor)) + ")"

    def geo_sql(start):
        return (f'struct_pack("Type" := {n(start)}, FullName := {s(start + 1)}, '
                f"CountryCode := {s(start + 2)}, ADM1Code := {s(start + 3)}, "
                f'Lat := {x(start + 4)}, "Long" := {x(start + 5)}, FeatureID := {n(start + 6)})')

    cols = [
        f"{n(0)} AS EventId", f"{n(1)} AS Day", f"{n(2)} AS MonthYear", f"{n(3)} AS Year",
        f"{x(4)} AS FractionDate", f"{actor_sql(5)} AS Actor1", f"{actor_sql(15)} AS Actor2",
        f"CAST((({n(25)}::BIGINT + 128) % 256 + 256) % 256 - 128 AS TINYINT) AS IsRootEvent",
        f"{s(26)} AS EventCode", f"{s(27)} AS EventBaseCode", f"{s(28)} AS EventRootCode",
        f"{n(29)} AS QuadClass", f"{x(30)} AS GoldsteinScale", f"{n(31)} AS NumMentions",
        f"{n(32)} AS NumSources", f"{n(33)} AS NumArticles", f"{x(34)} AS AvgTone",
        f"{geo_sql(35)} AS Actor1Geo", f"{geo_sql(42)} AS Actor2Geo",
        f"{geo_sql(49)} AS ActionGeo", f"{s(56)} AS DateAdded",
    ]
    return ("WITH split_lines AS (SELECT CASE WHEN rtrim(line, chr(9)) = '' "
            "THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f "
            "FROM event_lines) SELECT " + ", ".join(cols) + " FROM split_lines")


# Reference SQL for the nested parse of every event line.
IMPORT_EVENTS_NESTED_SQL = _nested_sql()
