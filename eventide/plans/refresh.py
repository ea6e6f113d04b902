"""Keeping a saved event table up to date from uploaded zip archives.

An archive delivers whole periods (a year or a month of events). Its lines take the place of what
the table held for them; nothing else is touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.parse import flat_events
from eventide.operators.periods import manifest, read_periods, replace_periods
from eventide.operators.schema import EVENT_FLAT, flat_event_type, load_positional_schema
from eventide.plans.archives import archive_files, archive_lines
from eventide.plans.events import event_lines, field_specs
from eventide.session import scratch_dir
from eventide.sources import archives as zips
from eventide.sources.storage import exists

UNREADABLE = "_unreadable"


def period_of(name: str | Column) -> Column:
    """The period a file holds: its base name before the first dot."""
    return F.substring_index(F.substring_index(name, "/", -1), ".", 1)


def read_event_table(spark: SparkSession, root: str, specs: DataFrame) -> DataFrame:
    """The saved event table: ``period`` and the flat event columns."""
    fields = flat_event_type(load_positional_schema(specs, EVENT_FLAT)).fields
    return read_periods(spark, root, T.StructType([T.StructField("period", T.StringType()),
                                                   *fields]))


def save_event_table(lines: DataFrame, specs: DataFrame, root: str) -> None:
    """Save event lines (``file_name, line``) as the table at ``root``; periods that it already
    holds are replaced."""
    names = [r.period for r in lines.select(period_of("file_name").alias("period"))
             .distinct().collect()]
    rows = flat_events(lines.withColumn("period", period_of("file_name")), specs, keep=["period"])
    replace_periods(rows, root, {name: {} for name in names})


def deliveries(archives: DataFrame) -> DataFrame:
    """What every archive holds: ``path, modified, period, lines, reason``. An archive that cannot
    be fully unpacked has one row with the reason and no period."""
    return (archives.select("path", F.unix_micros("modificationTime").alias("modified"), "content")
            .mapInPandas(zips.period_batches, zips.PERIOD_SCHEMA))


def refresh_from_archives(spark: SparkSession, root: str, archives: DataFrame,
                          specs: DataFrame) -> list[str]:
    """Bring the table at ``root`` up to date and return the periods that were replaced.

    Of several archives with lines of a period the latest wins, then the greatest path. The table
    remembers from which archive a period came, so the same archives change nothing a second time,
    and an older one never replaces a newer. Unreadable archives are listed, each once, in the
    folder ``_unreadable`` with path and reason.
    """
    found_dir = scratch_dir(spark, "deliveries")
    deliveries(archives).write.parquet(found_dir)
    found = spark.read.parquet(found_dir)
    set_aside = found.where("reason IS NOT NULL").select("path", "modified", "reason")
    if exists(f"{root}/{UNREADABLE}"):
        known = spark.read.parquet(f"{root}/{UNREADABLE}")
        set_aside = set_aside.join(known, ["path", "modified"], "left_anti")
    if not set_aside.isEmpty():
        set_aside.write.mode("append").parquet(f"{root}/{UNREADABLE}")

    latest = (found.where("lines > 0").groupBy("period")
              .agg(F.max(F.struct("modified", "path")).alias("best")).select("period", "best.*"))
    current = manifest(root)[1]
    new = {r.period: {"modified": r.modified, "archive": r.path} for r in latest.collect()
           if (r.modified, r.path) > (current.get(r.period, {}).get("modified", float("-inf")),
                                      current.get(r.period, {}).get("archive", ""))}
    if not new:
        return []
    chosen = spark.createDataFrame([(o["archive"], period) for period, o in new.items()],
                                   "path string, period string")
    lines = (archive_lines(archives.join(chosen, "path", "left_semi"))
             .withColumn("period", period_of("member"))
             .join(chosen, ["path", "period"], "left_semi"))
    replace_periods(flat_events(lines, specs, keep=["period"]), root, new)
    return sorted(new)


def read_unreadable(spark: SparkSession, root: str) -> DataFrame:
    """Archives that could not be unpacked: ``path, modified, reason``."""
    if not exists(f"{root}/{UNREADABLE}"):
        return spark.createDataFrame([], "path string, modified bigint, reason string")
    return spark.read.parquet(f"{root}/{UNREADABLE}")


def refresh_event_table(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Bring a saved event table up to date from uploaded archives, period by period.

    The table lies in ``out_dir``. If there is none yet, the event lines of the data folder are
    saved as its first state. Returns the table.
    """
    root = (out_dir or scratch_dir(spark, "event-table")).rstrip("/")
    specs = field_specs(spark, data_dir)
    if not manifest(root)[0]:
        save_event_table(event_lines(spark, data_dir), specs, root)
    refresh_from_archives(spark, root, archive_files(spark, data_dir), specs)
    return read_event_table(spark, root, specs)
