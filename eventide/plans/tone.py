"""Tone reports: the quick-start top-k, projections, sorted listings and tone statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.fields import DECIMAL_TOKEN, field, float_or_zero
from eventide.operators.parse import FIELDS_COL, with_fields
from eventide.operators.sequence import number_rows
from eventide.plans.events import count_rows, count_when, event_lines, flat_event_table, present
from eventide.plans.flat_events_sql import with_flat_events

ACTOR2_TONE = ["Actor2Code", "Actor2Name", "Actor2CountryCode", "AvgTone"]


def top_tone_events(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k events with the highest average tone, with the second actor's code, name and
    country: the quick-start query.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its own k
    best rows, so nothing is fully sorted.
    """
    flat = flat_event_table(spark, data_dir)
    return flat.select(*ACTOR2_TONE).orderBy(F.col("AvgTone").desc_nulls_last()).limit(k)


TOP_TONE_EVENTS_SQL = with_flat_events(
    "SELECT Actor2Code, Actor2Name, Actor2CountryCode, AvgTone FROM flat_events "
    "ORDER BY AvgTone DESC NULLS LAST LIMIT 10")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second actor's code, name and country plus the tone of every event, verbatim."""
    return flat_event_table(spark, data_dir).select(*ACTOR2_TONE)


SELECT_COLUMNS_SQL = with_flat_events(
    "SELECT Actor2Code, Actor2Name, Actor2CountryCode, AvgTone FROM flat_events")


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flat table sorted by day, event id and descending tone (NULLs first in
    every key), with each row's 1-based position in that order."""
    flat = flat_event_table(spark, data_dir).select("Day", "EventId", "AvgTone")
    ordered = number_rows(flat, [F.col("Day").asc_nulls_first(),
                                 F.col("EventId").asc_nulls_first(),
                                 F.col("AvgTone").desc_nulls_first()], "position")
    return ordered.select("position", "Day", "EventId", "AvgTone")


ORDER_BY_SQL = with_flat_events(
    "SELECT row_number() OVER (ORDER BY Day ASC NULLS FIRST, EventId ASC NULLS FIRST, "
    "AvgTone DESC NULLS FIRST) AS position, Day, EventId, AvgTone FROM flat_events")


def tone_by_actor_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and average tone per first-actor country, most positive first."""
    flat = flat_event_table(spark, data_dir).filter(present("Actor1CountryCode"))
    return (flat.groupBy("Actor1CountryCode")
            .agg(count_rows().alias("events"), F.avg("AvgTone").alias("avg_tone"))
            .orderBy(F.col("avg_tone").desc_nulls_last(), "Actor1CountryCode"))


TONE_BY_ACTOR_COUNTRY_SQL = with_flat_events(
    "SELECT Actor1CountryCode, count(*) AS events, avg(AvgTone) AS avg_tone FROM flat_events "
    "WHERE Actor1CountryCode <> '' GROUP BY Actor1CountryCode")


def nested_vs_flat_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average tone per root event code under both readers.

    The flat reader skips a blank or malformed tone; the nested reader counts it as 0.0 and
    reads the tone as a 32-bit float. Both come from one split of each line.
    """
    fields = with_fields(event_lines(spark, data_dir))
    token = field(F.col(FIELDS_COL), 34)
    per_line = fields.select(
        F.coalesce(field(F.col(FIELDS_COL), 28), F.lit("")).alias("EventRootCode"),
        F.when(token.rlike(DECIMAL_TOKEN), token.try_cast("double")).alias("flat_tone"),
        float_or_zero(token).cast("double").alias("nested_tone"))
    return per_line.groupBy("EventRootCode").agg(
        count_rows().alias("events"),
        F.avg("flat_tone").alias("avg_tone_flat"),
        F.avg("nested_tone").alias("avg_tone_nested"))


def tone_anomaly_days(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Days whose average tone in an action country departs from that country's usual daily
    tone by more than ``threshold`` population standard deviations.

    Events are first reduced to one row per country and day; the per-country statistics
    are a window over those daily rows, whose number per country is bounded by the days of
    the calendar.
    """
    flat = (flat_event_table(spark, data_dir)
            .filter(F.col("Day").isNotNull() & F.col("AvgTone").isNotNull()
                    & present("ActionGeo_CountryCode")))
    daily = flat.groupBy("ActionGeo_CountryCode", "Day").agg(F.avg("AvgTone").alias("avg_tone"))
    country = Window.partitionBy("ActionGeo_CountryCode")
    stats = daily.select("*", F.avg("avg_tone").over(country).alias("m"),
                         F.stddev_pop("avg_tone").over(country).alias("s"))
    return (stats.filter((F.col("s") > 0)
                         & (F.abs(F.col("avg_tone") - F.col("m")) > threshold * F.col("s")))
            .select("ActionGeo_CountryCode", "Day", "avg_tone",
                    ((F.col("avg_tone") - F.col("m")) / F.col("s")).alias("z")))


TONE_ANOMALY_DAYS_SQL = with_flat_events(
    "SELECT ActionGeo_CountryCode, Day, avg_tone, (avg_tone - m) / s AS z FROM ("
    " SELECT *, avg(avg_tone) OVER (PARTITION BY ActionGeo_CountryCode) AS m,"
    " stddev_pop(avg_tone) OVER (PARTITION BY ActionGeo_CountryCode) AS s FROM ("
    "  SELECT ActionGeo_CountryCode, Day, avg(AvgTone) AS avg_tone FROM flat_events"
    "  WHERE Day IS NOT NULL AND AvgTone IS NOT NULL AND ActionGeo_CountryCode <> ''"
    "  GROUP BY ActionGeo_CountryCode, Day)) WHERE s > 0 AND abs(avg_tone - m) > 3 * s")


def late_reported_events(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Reporting lag per event year: days from the event date to the date it was added.

    Only rows whose ``Day`` and ``DATEADDED`` are both valid calendar dates written
    yyyymmdd are used.
    """
    flat = flat_event_table(spark, data_dir)
    day_text = F.col("Day").cast("string")
    day = F.when(day_text.rlike(r"^[0-9]{8}\z"), F.try_to_date(day_text, "yyyyMMdd"))
    added = F.when(F.col("DATEADDED").rlike(r"^[0-9]{8}\z"),
                   F.try_to_date(F.col("DATEADDED"), "yyyyMMdd"))
    lags = (flat.select("Year", day.alias("d"), added.alias("a"))
            .filter(F.col("d").isNotNull() & F.col("a").isNotNull())
            .select("Year", F.datediff("a", "d").alias("lag")))
    return lags.groupBy("Year").agg(
        count_rows().alias("events"),
        F.avg("lag").alias("avg_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        count_when(F.col("lag") > late_days).alias("late"))


LATE_REPORTED_EVENTS_SQL = with_flat_events(
    "SELECT Year, count(*) AS events, avg(lag) AS avg_lag, CAST(max(lag) AS INTEGER) AS max_lag,"
    " count(*) FILTER (WHERE lag > 30) AS late FROM ("
    " SELECT Year, date_diff('day', d, a) AS lag FROM ("
    "  SELECT Year, CASE WHEN regexp_full_match(CAST(Day AS VARCHAR), '[0-9]{8}')"
    "   THEN try_strptime(CAST(Day AS VARCHAR), '%Y%m%d')::DATE END AS d,"
    "   CASE WHEN regexp_full_match(DATEADDED, '[0-9]{8}')"
    "   THEN try_strptime(DATEADDED, '%Y%m%d')::DATE END AS a FROM flat_events)"
    " WHERE d IS NOT NULL AND a IS NOT NULL) GROUP BY Year")


NESTED_VS_FLAT_TONE_SQL = (
    "WITH " + "split_lines AS (SELECT CASE WHEN rtrim(line, chr(9)) = '' THEN CAST([] AS VARCHAR[]) "
    "ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f FROM event_lines) "
    "SELECT coalesce(f[29], '') AS EventRootCode, count(*) AS events, "
    "avg(CASE WHEN regexp_full_match(f[35], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " THEN TRY_CAST(f[35] AS DOUBLE) END) AS avg_tone_flat, "
    "avg(CAST(coalesce(CASE WHEN regexp_full_match(trim(f[35], ' '), "
    "'[+-]?(NaN|Infinity|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)')"
    " THEN TRY_CAST(trim(f[35], ' ') AS FLOAT) END, 0) AS DOUBLE)) AS avg_tone_nested "
    "FROM split_lines GROUP BY 1")
