"""Event volume reports: counts by year, month, day, class and event code.

Each report is one hash aggregation over the flat parse. Spark aggregates partially on the
map side, so a hot key (a year or code holding a third of all rows) is collapsed within each
task before the shuffle, and the shuffle carries one row per key per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.events import count_rows, count_when, flat_event_table, present
from eventide.plans.flat_events_sql import with_flat_events


def events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and average tone per parsed event year (NULL year is its own group)."""
    flat = flat_event_table(spark, data_dir)
    return flat.groupBy("Year").agg(count_rows().alias("events"),
                                    F.avg("AvgTone").alias("avg_tone"))


EVENTS_PER_YEAR_SQL = with_flat_events(
    "SELECT Year, count(*) AS events, avg(AvgTone) AS avg_tone FROM flat_events GROUP BY Year")


def events_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and total mentions per month of the event date (``MonthYear``, yyyymm)."""
    flat = flat_event_table(spark, data_dir)
    return flat.groupBy("MonthYear").agg(
        count_rows().alias("events"),
        F.coalesce(F.sum("NumMentions"), F.lit(0)).cast("bigint").alias("mentions"))


EVENTS_PER_MONTH_SQL = with_flat_events(
    "SELECT MonthYear, count(*) AS events, CAST(coalesce(sum(NumMentions), 0) AS BIGINT) "
    "AS mentions FROM flat_events GROUP BY MonthYear")


def daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, root events and average Goldstein score per event day."""
    flat = flat_event_table(spark, data_dir)
    return flat.groupBy("Day").agg(
        count_rows().alias("events"),
        count_when(F.col("IsRootEvent") == 1).alias("root_events"),
        F.avg("GoldsteinScale").alias("avg_goldstein"))


DAILY_EVENT_VOLUME_SQL = with_flat_events(
    "SELECT Day, count(*) AS events, count(*) FILTER (WHERE IsRootEvent = 1) AS root_events, "
    "avg(GoldsteinScale) AS avg_goldstein FROM flat_events GROUP BY Day")


def quad_class_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and events per year and quad class (verbal/material cooperation/conflict)."""
    flat = flat_event_table(spark, data_dir)
    return flat.groupBy("Year", "QuadClass").agg(
        count_rows().alias("events"),
        F.coalesce(F.sum("NumMentions"), F.lit(0)).cast("bigint").alias("mentions"))


QUAD_CLASS_MENTIONS_SQL = with_flat_events(
    "SELECT Year, QuadClass, count(*) AS events, CAST(coalesce(sum(NumMentions), 0) AS BIGINT) "
    "AS mentions FROM flat_events GROUP BY Year, QuadClass")


def event_root_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each root event code among the events of each year.

    The window that totals a year runs over the aggregated rows (years x codes), never over
    raw events.
    """
    flat = flat_event_table(spark, data_dir).filter(F.col("Year").isNotNull())
    per_code = flat.groupBy("Year", "EventRootCode").agg(count_rows().alias("events"))
    year_total = F.sum("events").over(Window.partitionBy("Year"))
    return per_code.select("Year", "EventRootCode", "events",
                           (F.col("events") / year_total).alias("share"))


EVENT_ROOT_SHARE_SQL = with_flat_events(
    "SELECT Year, EventRootCode, count(*) AS events, "
    "count(*) / sum(count(*)) OVER (PARTITION BY Year) AS share "
    "FROM flat_events WHERE Year IS NOT NULL GROUP BY Year, EventRootCode")


def root_event_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of root events (lead events of a story) per root event code."""
    flat = flat_event_table(spark, data_dir)
    agg = flat.groupBy("EventRootCode").agg(
        count_rows().alias("events"),
        count_when(F.col("IsRootEvent") == 1).alias("root_events"))
    return agg.withColumn("ratio", F.col("root_events") / F.col("events"))


ROOT_EVENT_RATIO_SQL = with_flat_events(
    "SELECT EventRootCode, count(*) AS events, count(*) FILTER (WHERE IsRootEvent = 1) "
    "AS root_events, count(*) FILTER (WHERE IsRootEvent = 1) / count(*) AS ratio "
    "FROM flat_events GROUP BY EventRootCode")


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root event code: events, total mentions, average Goldstein score and tone."""
    flat = flat_event_table(spark, data_dir)
    return flat.groupBy("EventRootCode").agg(
        count_rows().alias("events"),
        F.sum("NumMentions").alias("mentions"),
        F.avg("GoldsteinScale").alias("avg_goldstein"),
        F.avg("AvgTone").alias("avg_tone"))


GROUP_AGGREGATE_SQL = with_flat_events(
    "SELECT EventRootCode, count(*) AS events, sum(NumMentions) AS mentions, "
    "avg(GoldsteinScale) AS avg_goldstein, avg(AvgTone) AS avg_tone "
    "FROM flat_events GROUP BY EventRootCode")


def event_code_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts at the root, base and full event code levels, plus a grand total.

    Every event counts once at each level, so the lines are parsed and grouped once.
    """
    levels = {"root": F.col("EventRootCode"), "base": F.col("EventBaseCode"),
              "code": F.col("EventCode"), "all": F.lit("")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("level"), code.alias("code"))
                               for name, code in levels.items()]))
    counted = (flat_event_table(spark, data_dir).select(each.alias("at"))
               .select("at.level", "at.code", F.lit(1).alias("n"))
               .filter(present("code") | (F.col("level") == "all")))
    nothing = spark.range(1).select(F.lit("all").alias("level"), F.lit("").alias("code"),
                                    F.lit(0).alias("n"))
    return (counted.union(nothing).groupBy("level", "code")
            .agg(F.sum("n").cast("bigint").alias("events")))


EVENT_CODE_ROLLUP_SQL = with_flat_events(
    "SELECT 'root' AS level, EventRootCode AS code, count(*) AS events FROM flat_events "
    "WHERE EventRootCode <> '' GROUP BY EventRootCode "
    "UNION ALL SELECT 'base', EventBaseCode, count(*) FROM flat_events "
    "WHERE EventBaseCode <> '' GROUP BY EventBaseCode "
    "UNION ALL SELECT 'code', EventCode, count(*) FROM flat_events "
    "WHERE EventCode <> '' GROUP BY EventCode "
    "UNION ALL SELECT 'all', '', count(*) FROM flat_events")
