"""Every version of every event, with the dates between which it was current."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.dates import event_date
from eventide.plans.events import event_lines
from eventide.plans.nested import NESTED_COLUMNS, nested_import_for_archive
from eventide.session import scratch_dir
from eventide.sources.storage import write_owned
from eventide.sources.tables import read_table


def event_versions(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of the nested archive and of newly parsed lines, with ``newer`` (1 for lines),
    ``valid_from`` and the ``reason`` for which a row cannot be a version, or null."""
    rows = (archive.select(*NESTED_COLUMNS, F.lit(0).alias("newer"))
            .unionByName(nested_import_for_archive(lines)
                         .select(*NESTED_COLUMNS, F.lit(1).alias("newer"))))
    return (rows.withColumn("valid_from", event_date(F.col("DateAdded")))
            .withColumn("reason", F.when(F.col("EventId") == 0, "no event id")
                        .when(F.col("valid_from").isNull(), "no date added")))


def history_of(versions: DataFrame) -> DataFrame:
    """One row per event and date added, with ``valid_from`` and ``valid_to``; the latter is the
    date of the event's next version, or null.

    If an event has several rows of one date, a line beats the archive, then more mentions win,
    and a hash settles the rest. Repeated rows of an event collapse in each task before they are
    shuffled, so an event that is repeated very often is no burden.
    """
    row = F.struct(*NESTED_COLUMNS)
    best = F.struct("newer", "NumMentions", F.xxhash64(*NESTED_COLUMNS))
    winners = (versions.where("reason IS NULL").groupBy("EventId", "valid_from")
               .agg(F.max_by(row, best).alias("row")).select("row.*", "valid_from"))
    later = Window.partitionBy("EventId").orderBy("valid_from")
    return winners.withColumn("valid_to", F.lead("valid_from").over(later))


def as_of(history: DataFrame, day: datetime.date) -> DataFrame:
    """The events as they were known on a day, one row per event."""
    day = F.lit(day)
    return history.where((F.col("valid_from") <= day)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def event_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep every version of each event from the saved archive and the raw lines, with the dates
    it was current, to query the data as of any day.

    The history is saved in ``out_dir/history``. Rows without an event id or a calendar date of
    their addition are saved in ``out_dir/left_out`` with the reason.
    """
    root = (out_dir or scratch_dir(spark, "event-history")).rstrip("/")
    versions = event_versions(read_table(spark, data_dir, "event_archive"),
                              event_lines(spark, data_dir))
    left_out = versions.where("reason IS NOT NULL").drop("newer", "valid_from")
    for name, rows in (("left_out", left_out), ("history", history_of(versions))):
        write_owned(lambda mode, rows=rows, name=name: rows.write.mode(mode).option(
            "compression", "zstd").parquet(f"{root}/{name}"), f"{root}/{name}", f"event-{name}")
    return spark.read.parquet(f"{root}/history")
