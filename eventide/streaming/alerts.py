"""Alerts on flare-ups of material conflict between two countries, kept up to date as event files
arrive.

Two tables grow with every micro-batch, each in a folder of its own batch: the sightings (which
event was reported for which pair and day) and the changes of alerts. A batch only changes levels in
the days that follow its own sightings, so only the months around them are read again. A late row
can move an alert or take it back; this is written as a change, too. A batch that is run again after
a stop finds its folder finished, or replaces what was left of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.dates import event_date
from eventide.plans.events import present
from eventide.sources.storage import exists
from eventide.streaming.jobs import FILES_PER_BATCH, changelog_writer, flat_event_stream

PAIR = ["source", "target"]
SIGHTINGS = "source string, target string, day date, event_id bigint, month int, batch_id bigint"
ALERTS = "source string, target string, day date, events bigint, batch_id bigint"


def conflict_sightings(flat: DataFrame) -> DataFrame:
    """``source, target, day, event_id, month`` of material conflict between two countries.
    ``month`` is a yyyymm, by which the sightings are stored."""
    codes = F.col("Actor1CountryCode"), F.col("Actor2CountryCode")
    return (flat.where((F.col("QuadClass") == 4) & F.col("EventId").isNotNull()
                       & present("Actor1CountryCode") & present("Actor2CountryCode")
                       & (codes[0] != codes[1]))
            .select(codes[0].alias("source"), codes[1].alias("target"),
                    event_date(F.col("Day")).alias("day"), F.col("EventId").alias("event_id"))
            .where("day IS NOT NULL").withColumn("month", month_of("day")))


def month_of(day: str):
    return (F.year(day) * 100 + F.month(day)).cast("int")


def flare_ups(sightings: DataFrame, span: int = 30, threshold: int = 3) -> DataFrame:
    """Days on which a pair's level reaches ``threshold``: ``source, target, day, events``.

    The level of a day is the number of different events among the sightings of the ``span`` days
    that end with it. An event raises the level on the day it is seen and lowers it ``span`` days
    later, or when it is seen again, so levels are running sums over the days of a pair.
    """
    again = F.lead("day").over(Window.partitionBy(*PAIR, "event_id").orderBy("day"))
    steps = (sightings.select(*PAIR, "event_id", "day").distinct()
             .withColumn("until", F.least(F.date_add("day", span), again))
             .select(*PAIR, F.inline(F.array(
                 F.struct(F.col("day"), F.lit(1).alias("step")),
                 F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))))
             .groupBy(*PAIR, "day").agg(F.sum("step").alias("step")))
    upto = Window.partitionBy(*PAIR).orderBy("day")
    return (steps.withColumn("events", F.sum("step").over(upto))
            .where((F.col("events") >= threshold) & (F.col("events") - F.col("step") < threshold))
            .select(*PAIR, "day", "events"))


def read_alerts(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The alerts that hold after all batches, or after those with a number below ``before``."""
    log = spark.read.schema(ALERTS).option("basePath", f"{sink}/alerts").parquet(f"{sink}/alerts")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    return (log.groupBy(*PAIR, "day")
            .agg(F.max_by(F.struct("events"), "batch_id").alias("last"))
            .where("last.events IS NOT NULL").select(*PAIR, "day", "last.events"))


def alert_writer(sink: str, span: int, threshold: int):
    """``foreachBatch`` function that stores the sightings of a batch, then the alerts it changes:
    a row with the new level, or without one if the alert no longer holds."""
    store = changelog_writer(f"{sink}/alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{sink}/sightings/batch_id={batch_id}"
        if exists(f"{sink}/alerts/batch_id={batch_id}/_SUCCESS"):
            return
        if not exists(f"{folder}/_SUCCESS"):
            (batch.distinct().hint("rebalance", "month").write.partitionBy("month")
             .mode("overwrite" if exists(folder) else "errorifexists").parquet(folder))
        seen = spark.read.schema(SIGHTINGS).parquet(f"{sink}/sightings")
        new = seen.where(F.col("batch_id") == batch_id)
        # Levels change from a new sighting's day until `span` days later, and depend on as many
        # days before. The months that this touches are at most those of the calendar.
        around = F.explode(F.sequence(F.date_trunc("month", F.date_sub("day", span)),
                                      F.date_add("day", span).cast("timestamp"),
                                      F.expr("INTERVAL 1 MONTH")))
        months = [r.month for r in new.select("month", "day").distinct().select(around.alias("at"))
                  .select(month_of("at").alias("month")).distinct().collect()]
        touched = new.select(*PAIR, F.explode(F.sequence("day", F.date_add("day", span)))
                             .alias("day")).distinct()
        near = (seen.where(F.col("month").isin(months))
                .join(new.select(*PAIR).distinct(), PAIR, "left_semi"))
        now = flare_ups(near, span, threshold).join(touched, [*PAIR, "day"], "left_semi")
        held = read_alerts(spark, sink, batch_id) if exists(f"{sink}/alerts") else \
            spark.createDataFrame([], ALERTS).drop("batch_id")
        held = held.join(touched, [*PAIR, "day"], "left_semi").withColumnRenamed("events", "held")
        changed = (now.join(held, [*PAIR, "day"], "full")
                   .where(~F.col("events").eqNullSafe(F.col("held"))).drop("held"))
        store(changed, batch_id)

    return write


def pair_alerts(spark: SparkSession, landing: str, specs: DataFrame, sink: str, checkpoint: str,
                span: int = 30, threshold: int = 3,
                max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Take in the event files that have landed and return the current alerts: ``source, target,
    day, events``, one for each day on which a pair's level reaches ``threshold`` events within
    ``span`` days. The order in which files arrive does not matter, nor do repeated lines."""
    sink = sink.rstrip("/")
    stream = conflict_sightings(flat_event_stream(spark, landing, specs, max_files_per_trigger))
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(alert_writer(sink, span, threshold)).trigger(availableNow=True).start())
    query.awaitTermination()
    if not exists(f"{sink}/alerts"):
        return spark.createDataFrame([], ALERTS).drop("batch_id")
    return read_alerts(spark, sink)
