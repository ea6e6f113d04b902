"""Actor reports: country pairs, top actor pairs, actor types, names and top events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.dates import event_date, week_start
from eventide.functions.text import name_key
from eventide.operators.topk import top_k_with_ties
from eventide.plans.events import count_rows, flat_event_table, present
from eventide.plans.flat_events_sql import with_flat_events


def country_pair_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, average Goldstein score and tone for each ordered pair of first and second
    actor countries."""
    flat = (flat_event_table(spark, data_dir)
            .filter(present("Actor1CountryCode") & present("Actor2CountryCode")))
    return flat.groupBy("Actor1CountryCode", "Actor2CountryCode").agg(
        count_rows().alias("events"),
        F.avg("GoldsteinScale").alias("avg_goldstein"),
        F.avg("AvgTone").alias("avg_tone"))


COUNTRY_PAIR_INTERACTIONS_SQL = with_flat_events(
    "SELECT Actor1CountryCode, Actor2CountryCode, count(*) AS events, "
    "avg(GoldsteinScale) AS avg_goldstein, avg(AvgTone) AS avg_tone FROM flat_events "
    "WHERE Actor1CountryCode <> '' AND Actor2CountryCode <> '' "
    "GROUP BY Actor1CountryCode, Actor2CountryCode")


def top_actor_pairs(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent ordered pairs of actor codes, every pair tied at the cut kept."""
    flat = flat_event_table(spark, data_dir).filter(present("Actor1Code") & present("Actor2Code"))
    pairs = flat.groupBy("Actor1Code", "Actor2Code").agg(count_rows().alias("events"))
    return top_k_with_ties(pairs, "events", k).select("Actor1Code", "Actor2Code", "events",
                                                      "rank")


TOP_ACTOR_PAIRS_SQL = with_flat_events(
    "SELECT * FROM (SELECT Actor1Code, Actor2Code, count(*) AS events, "
    "CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank FROM flat_events "
    "WHERE Actor1Code <> '' AND Actor2Code <> '' GROUP BY Actor1Code, Actor2Code) "
    "WHERE rank <= 50")


def actor_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-actor type code: events, distinct actor codes and average Goldstein score."""
    flat = flat_event_table(spark, data_dir).filter(present("Actor1Type1Code"))
    return flat.groupBy("Actor1Type1Code").agg(
        count_rows().alias("events"),
        F.countDistinct(F.when(present("Actor1Code"), F.col("Actor1Code"))).alias("actors"),
        F.avg("GoldsteinScale").alias("avg_goldstein"))


ACTOR_TYPE_PROFILE_SQL = with_flat_events(
    "SELECT Actor1Type1Code, count(*) AS events, "
    "count(DISTINCT CASE WHEN Actor1Code <> '' THEN Actor1Code END) AS actors, "
    "avg(GoldsteinScale) AS avg_goldstein FROM flat_events WHERE Actor1Type1Code <> '' "
    "GROUP BY Actor1Type1Code")


def actor_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each actor name occurs in either role, names normalized for case, white
    space and Unicode form.

    Events are first counted per raw spelling on the JVM; only the distinct spellings go
    through the Python normalizer, and the counts are then summed per normalized name.
    """
    flat = flat_event_table(spark, data_dir)
    roles = flat.select(F.explode(F.array(
        F.struct(F.col("Actor1Name").alias("raw"), F.lit(1).alias("first")),
        F.struct(F.col("Actor2Name").alias("raw"), F.lit(0).alias("first")))).alias("r"))
    spellings = (roles.select("r.raw", "r.first").filter(F.col("raw").isNotNull())
                 .groupBy("raw").agg(count_rows().alias("mentions"),
                                     F.sum("first").alias("as_actor1")))
    keyed = spellings.withColumn("name", name_key(F.col("raw")))
    return (keyed.filter(F.col("name").isNotNull() & (F.col("name") != ""))
            .groupBy("name").agg(F.sum("mentions").cast("bigint").alias("mentions"),
                                 F.sum("as_actor1").cast("bigint").alias("as_actor1")))


def most_mentioned_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most mentioned events, one row per event id (its largest mention count), every
    event tied at the cut kept."""
    flat = (flat_event_table(spark, data_dir)
            .filter(F.col("EventId").isNotNull() & F.col("NumMentions").isNotNull()))
    per_event = flat.groupBy("EventId").agg(F.max("NumMentions").alias("mentions"))
    return top_k_with_ties(per_event, "mentions", k).select("EventId", "mentions", "rank")


MOST_MENTIONED_EVENTS_SQL = with_flat_events(
    "SELECT * FROM (SELECT EventId, max(NumMentions) AS mentions, "
    "CAST(rank() OVER (ORDER BY max(NumMentions) DESC) AS INTEGER) AS rank FROM flat_events "
    "WHERE EventId IS NOT NULL AND NumMentions IS NOT NULL GROUP BY EventId) WHERE rank <= 20")


def actor_pair_tone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly events and average tone and Goldstein score per ordered pair of actor
    countries, to follow how relations between two countries warm or cool over time."""
    flat = (flat_event_table(spark, data_dir)
            .filter(F.col("Year").isNotNull() & present("Actor1CountryCode")
                    & present("Actor2CountryCode")))
    return flat.groupBy("Year", "Actor1CountryCode", "Actor2CountryCode").agg(
        count_rows().alias("events"),
        F.avg("AvgTone").alias("avg_tone"),
        F.avg("GoldsteinScale").alias("avg_goldstein"))


ACTOR_PAIR_TONE_TREND_SQL = with_flat_events(
    "SELECT Year, Actor1CountryCode, Actor2CountryCode, count(*) AS events, "
    "avg(AvgTone) AS avg_tone, avg(GoldsteinScale) AS avg_goldstein FROM flat_events "
    "WHERE Year IS NOT NULL AND Actor1CountryCode <> '' AND Actor2CountryCode <> '' "
    "GROUP BY Year, Actor1CountryCode, Actor2CountryCode")


def event_code_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one root event code is followed by another on the next event day between
    the same ordered pair of actor countries: a matrix of escalation and de-escalation.

    Each code counts for its day and, as the code that follows, for the day before. So one
    grouping by pair and day brings both sides of a step together, as two sets that hold at most
    the code vocabulary. ``transitions`` counts (pair, day) occurrences of the step.
    """
    codes = (flat_event_table(spark, data_dir)
             .filter(present("Actor1CountryCode") & present("Actor2CountryCode")
                     & present("EventRootCode"))
             .select("Actor1CountryCode", "Actor2CountryCode", "EventRootCode",
                     event_date(F.col("Day")).alias("d"))
             .filter(F.col("d").isNotNull()))
    sides = F.array(F.struct("d", F.col("EventRootCode").alias("from_code"),
                             F.lit(None).cast("string").alias("to_code")),
                    F.struct(F.date_sub("d", 1).alias("d"),
                             F.lit(None).cast("string").alias("from_code"),
                             F.col("EventRootCode").alias("to_code")))
    steps = (codes.select("Actor1CountryCode", "Actor2CountryCode", F.inline(sides))
             .groupBy("Actor1CountryCode", "Actor2CountryCode", "d")
             .agg(F.collect_set("from_code").alias("before"),
                  F.collect_set("to_code").alias("after")))
    return (steps.select(F.explode("before").alias("from_code"), "after")
            .select("from_code", F.explode("after").alias("to_code"))
            .groupBy("from_code", "to_code").agg(count_rows().alias("transitions")))


EVENT_CODE_TRANSITIONS_SQL = with_flat_events(
    ", codes AS (SELECT DISTINCT Actor1CountryCode AS a, Actor2CountryCode AS b, "
    "try_strptime(CAST(Day AS VARCHAR), '%Y%m%d')::DATE AS d, EventRootCode AS c "
    "FROM flat_events WHERE Actor1CountryCode <> '' AND Actor2CountryCode <> '' "
    "AND EventRootCode <> '' AND regexp_full_match(CAST(Day AS VARCHAR), '[0-9]{8}') "
    "AND try_strptime(CAST(Day AS VARCHAR), '%Y%m%d') IS NOT NULL) "
    "SELECT x.c AS from_code, y.c AS to_code, count(*) AS transitions FROM codes x "
    "JOIN codes y ON x.a = y.a AND x.b = y.b AND y.d = x.d + 1 GROUP BY 1, 2")


def country_escalation_alerts(spark: SparkSession, data_dir: str, min_events: int = 5,
                              min_lift: float = 0.25) -> DataFrame:
    """Weeks in which the share of material-conflict events (quad class 4) between an
    ordered pair of actor countries jumps above the pair's long-run share.

    Weeks are 7-day windows starting on dates a multiple of 7 days after 1970-01-01, on
    valid event dates. A week is flagged when it holds at least ``min_events`` events of
    the pair and its conflict share exceeds the pair's share over all weeks by at least
    ``min_lift``. Events are reduced to one row per pair and week before the per-pair
    window, which then spans at most one row per calendar week.
    """
    flat = flat_event_table(spark, data_dir)
    day = event_date(F.col("Day"))
    pairs = ["Actor1CountryCode", "Actor2CountryCode"]
    weekly = (flat.filter(present("Actor1CountryCode") & present("Actor2CountryCode"))
              .select(*pairs, week_start(day).alias("week_start"), "QuadClass")
              .filter(F.col("week_start").isNotNull())
              .groupBy(*pairs, "week_start")
              .agg(count_rows().alias("events"),
                   F.count(F.when(F.col("QuadClass") == 4, 1)).alias("conflict_events")))
    pair = Window.partitionBy(*pairs)
    scored = weekly.select(
        "*", (F.col("conflict_events") / F.col("events")).alias("share"),
        (F.sum("conflict_events").over(pair) / F.sum("events").over(pair))
        .alias("baseline_share"))
    return (scored.withColumn("lift", F.col("share") - F.col("baseline_share"))
            .filter((F.col("events") >= min_events) & (F.col("lift") >= min_lift)))


COUNTRY_ESCALATION_ALERTS_SQL = with_flat_events(
    ", weekly AS (SELECT Actor1CountryCode, Actor2CountryCode, DATE '1970-01-01' + "
    "CAST(floor(date_diff('day', DATE '1970-01-01', d) / 7) * 7 AS INTEGER) AS week_start, "
    "count(*) AS events, count(*) FILTER (WHERE QuadClass = 4) AS conflict_events FROM ("
    " SELECT *, CASE WHEN regexp_full_match(CAST(Day AS VARCHAR), '[0-9]{8}') "
    " THEN try_strptime(CAST(Day AS VARCHAR), '%Y%m%d')::DATE END AS d FROM flat_events "
    " WHERE Actor1CountryCode <> '' AND Actor2CountryCode <> '') WHERE d IS NOT NULL "
    "GROUP BY 1, 2, 3), scored AS (SELECT *, conflict_events / events AS share, "
    "sum(conflict_events) OVER (PARTITION BY Actor1CountryCode, Actor2CountryCode) / "
    "sum(events) OVER (PARTITION BY Actor1CountryCode, Actor2CountryCode) AS baseline_share "
    "FROM weekly) SELECT *, share - baseline_share AS lift FROM scored "
    "WHERE events >= 5 AND share - baseline_share >= 0.25")


def actor_activity_sessions(spark: SparkSession, data_dir: str,
                            gap_days: int = 30) -> DataFrame:
    """Bursts of activity per actor code: ``actor, first_day, last_day, events``.

    An event counts for both of its actors, once if they are the same. A session goes on while
    each event day is at most ``gap_days`` after the actor's previous one. Events are counted per
    actor and day first, so the busiest actor has no more rows to sort than the calendar has days.
    """
    days = (flat_event_table(spark, data_dir)
            .select(event_date(F.col("Day")).alias("day"),
                    F.explode(F.array_distinct(F.array("Actor1Code", "Actor2Code")))
                    .alias("actor"))
            .filter(F.col("day").isNotNull() & present("actor"))
            .groupBy("actor", "day").agg(count_rows().alias("n")))
    by_day = Window.partitionBy("actor").orderBy("day")
    starts = F.datediff("day", F.lag("day").over(by_day)) > gap_days
    return (days.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("starts").over(by_day))
            .groupBy("actor", "session")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.sum("n").alias("events")).drop("session"))


ACTOR_ACTIVITY_SESSIONS_SQL = with_flat_events(
    ", dated AS (SELECT try_strptime(CAST(Day AS VARCHAR), '%Y%m%d')::DATE AS day, "
    "Actor1Code AS a, Actor2Code AS b FROM flat_events "
    "WHERE regexp_full_match(CAST(Day AS VARCHAR), '[0-9]{8}')), "
    "roles AS (SELECT a AS actor, day FROM dated UNION ALL "
    "SELECT b, day FROM dated WHERE a IS DISTINCT FROM b), "
    "gaps AS (SELECT actor, day, day - lag(day) OVER (PARTITION BY actor ORDER BY day) AS gap "
    "FROM roles WHERE actor <> '' AND day IS NOT NULL), "
    "sessions AS (SELECT actor, day, count(CASE WHEN gap > 30 THEN 1 END) OVER "
    "(PARTITION BY actor ORDER BY day ROWS UNBOUNDED PRECEDING) AS session FROM gaps) "
    "SELECT actor, min(day) AS first_day, max(day) AS last_day, count(*) AS events "
    "FROM sessions GROUP BY actor, session")


# ---------------------------------------------------------------- turning points


def turning_points(scores: DataFrame, least_months: int = 6) -> DataFrame:
    """The month that best parts the scores of each pair into earlier and later ones.

    Takes ``source, target, month, score`` and returns ``source, target, month, avg_before,
    avg_after, explained``. Both sides have scores in at least ``least_months`` months; the best
    month leaves the least sum of squares around the two averages, the earliest one of equals.
    ``explained`` is the part of all squares that the split takes away. Pairs without such a month or
    with equal scores only are left out.

    Scores are first summed up by month, so a pair has no more rows to go through than the
    calendar has months.
    """
    pair = Window.partitionBy("source", "target")
    earlier = pair.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    n, mean = F.col("n"), F.col("mean")
    months = (scores.groupBy("source", "target", "month")
              .agg(count_rows().alias("n"), F.avg("score").alias("mean"),
                   F.var_pop("score").alias("variance"), F.min("score").alias("low"),
                   F.max("score").alias("high"))
              .withColumn("n_all", F.sum("n").over(pair))
              .withColumn("sum_all", F.sum(n * mean).over(pair))
              .withColumn("months", count_rows().over(pair))
              .withColumn("differ", F.min("low").over(pair) < F.max("high").over(pair))
              .withColumn("n_before", F.sum("n").over(earlier))
              .withColumn("sum_before", F.sum(n * mean).over(earlier))
              .withColumn("months_before", count_rows().over(earlier)))
    off = mean - F.col("sum_all") / F.col("n_all")
    n_after = F.col("n_all") - F.col("n_before")
    gap = F.col("avg_before") - F.col("avg_after")
    splits = (months.withColumn("squares", F.sum(n * (F.col("variance") + off * off)).over(pair))
              .where(F.col("differ") & (F.col("months_before") >= least_months)
                     & (F.col("months") - F.col("months_before") >= least_months))
              .withColumn("avg_before", F.col("sum_before") / F.col("n_before"))
              .withColumn("avg_after", (F.col("sum_all") - F.col("sum_before")) / n_after)
              .withColumn("error", F.col("squares")
                          - F.col("n_before") * n_after / F.col("n_all") * gap * gap)
              .withColumn("least", F.min("error").over(pair)))
    # Errors that differ by rounding only count as equal.
    best = F.col("error") <= F.col("least") * (1 + 1e-9) + F.col("squares") * 1e-13
    explained = 1 - F.col("error") / F.col("squares")
    return (splits.where(best).groupBy("source", "target")
            .agg(F.min(F.struct(F.col("month").cast("int").alias("month"), "avg_before", "avg_after",
                                explained.alias("explained"))).alias("split"))
            .select("source", "target", "split.*"))


def relation_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month in which relations between two countries changed most, by their Goldstein
    scores, with the average score before and after."""
    month = F.col("MonthYear")
    used = (flat_event_table(spark, data_dir)
            .where(present("Actor1CountryCode") & present("Actor2CountryCode")
                   & (F.col("Actor1CountryCode") != F.col("Actor2CountryCode"))
                   & month.between(100001, 999912) & (month % 100).between(1, 12)
                   & F.col("GoldsteinScale").between(-10, 10)))
    return turning_points(used.select(F.col("Actor1CountryCode").alias("source"),
                                      F.col("Actor2CountryCode").alias("target"),
                                      month.alias("month"), F.col("GoldsteinScale").alias("score")))


RELATION_TURNING_POINTS_SQL = with_flat_events("""
, used AS (
    SELECT Actor1CountryCode AS source, Actor2CountryCode AS target, MonthYear AS month,
           GoldsteinScale AS score
    FROM flat_events
    WHERE Actor1CountryCode <> '' AND Actor2CountryCode <> '' AND GoldsteinScale BETWEEN -10 AND 10
      AND Actor1CountryCode <> Actor2CountryCode AND MonthYear BETWEEN 100001 AND 999912
      AND MonthYear % 100 BETWEEN 1 AND 12
), splits AS (
    SELECT s.source, s.target, s.month, avg(score) FILTER (u.month < s.month) AS avg_before,
           avg(score) FILTER (u.month >= s.month) AS avg_after,
           var_pop(score) FILTER (u.month < s.month) * count(*) FILTER (u.month < s.month)
           + var_pop(score) FILTER (u.month >= s.month) * count(*) FILTER (u.month >= s.month)
           AS error, var_pop(score) * count(*) AS squares
    FROM (SELECT DISTINCT source, target, month FROM used) s JOIN used u USING (source, target)
    GROUP BY s.source, s.target, s.month
    HAVING count(DISTINCT u.month) FILTER (u.month < s.month) >= 6
       AND count(DISTINCT u.month) FILTER (u.month >= s.month) >= 6 AND min(score) < max(score)
), best AS (
    SELECT *, min(error) OVER (PARTITION BY source, target) AS least FROM splits
)
SELECT source, target, CAST(month AS INTEGER) AS month, avg_before, avg_after,
       1 - error / squares AS explained
FROM best WHERE error <= least * (1 + 1e-9) + squares * 1e-13
QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY month) = 1
""".strip())
