"""How material conflict (quad class 4) spreads, is answered and can be foreseen."""

from __future__ import annotations

import logging
import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import ship_with_tasks
from eventide.functions.dates import EPOCH, event_date
from eventide.plans.events import count_rows, count_when, flat_event_table, present
from eventide.plans.flat_events_sql import with_flat_events
from eventide.session import checkpoint_root

ship_with_tasks(__name__)

LOG = logging.getLogger(__name__)

EARTH_KM = 6371.0


# ---------------------------------------------------------------- spread in space and time


def distance_km(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    half_lat, half_long = (F.sin(F.radians(b - a) / 2) for a, b in ((lat1, lat2), (long1, long2)))
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_long * half_long
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def near_places(places: DataFrame, km: float) -> DataFrame:
    """All pairs of ``places (lat, long)`` at most ``km`` apart, each with itself too, as ``lat,
    long, near_lat, near_long``.

    Places are put into cubes of that width in space, so only neighbouring cubes have to meet;
    neither the poles nor the 180th meridian need care.
    """
    lat, long = F.radians("lat"), F.radians("long")
    spot = (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))
    cubes = places.select("lat", "long", *[F.floor(EARTH_KM * v / km).alias(c)
                                           for c, v in zip("xyz", spot)])
    around = cubes
    for c in "xyz":
        around = around.withColumn(c, F.explode(F.array(*[F.col(c) + d for d in (-1, 0, 1)])))
    others = cubes.withColumnsRenamed({"lat": "near_lat", "long": "near_long"})
    apart = distance_km(F.col("lat"), F.col("long"), F.col("near_lat"), F.col("near_long"))
    return (around.join(others, ["x", "y", "z"]).where(apart <= km)
            .select("lat", "long", "near_lat", "near_long"))


def followed_by(daily: DataFrame, km: float = 100, days: int = 7) -> DataFrame:
    """``daily (lat, long, day, events)`` with ``followups``: the events of the next ``days`` days
    at most ``km`` away.

    Distances are taken between different places, not events. What happens around a place is then
    summed by day, and one pass over its days adds up each row's following days.
    """
    near = near_places(daily.select("lat", "long").distinct(), km)
    here = daily.withColumnsRenamed({"lat": "near_lat", "long": "near_long"})
    around = (near.join(here, ["near_lat", "near_long"]).groupBy("lat", "long", "day")
              .agg(F.sum("events").alias("around")))
    # A place is near itself, so every row of ``daily`` is among these days.
    number = F.datediff("day", F.lit(EPOCH).cast("date"))
    later = Window.partitionBy("lat", "long").orderBy(number).rangeBetween(1, days)
    sums = around.select("lat", "long", "day", F.coalesce(F.sum("around").over(later), F.lit(0))
                         .alias("followups"))
    return daily.join(sums, ["lat", "long", "day"])


def conflict_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how violence spreads: for each place and day with material conflict, how many more
    such events follow within 100 km and a week. Places without any stay, with 0."""
    lat, long = F.col("ActionGeo_Lat"), F.col("ActionGeo_Long")
    daily = (flat_event_table(spark, data_dir)
             .where((F.col("QuadClass") == 4) & lat.between(-90, 90) & long.between(-180, 180))
             .groupBy(lat.alias("lat"), long.alias("long"), event_date(F.col("Day")).alias("day"))
             .agg(count_rows().alias("events")).where("day IS NOT NULL"))
    checkpoint_root(spark)
    return followed_by(daily.checkpoint()).select("lat", "long", "day", "events", "followups")


CONFLICT_SPREAD_SQL = with_flat_events("""
, daily AS (
    SELECT ActionGeo_Lat + 0.0 AS lat, ActionGeo_Long + 0.0 AS long,
           CAST(try_strptime(CAST(Day AS VARCHAR), '%Y%m%d') AS DATE) AS day, count(*) AS events
    FROM flat_events
    WHERE QuadClass = 4 AND ActionGeo_Lat BETWEEN -90 AND 90 AND ActionGeo_Long BETWEEN -180 AND 180
          AND Day BETWEEN 10000101 AND 99991231
    GROUP BY ALL HAVING day IS NOT NULL
)
SELECT a.lat, a.long, a.day, a.events, CAST(coalesce(sum(b.events) FILTER (
    2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat))
        * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ** 2))) <= 100), 0) AS BIGINT)
    AS followups
FROM daily a LEFT JOIN daily b ON b.day BETWEEN a.day + 1 AND a.day + 7
GROUP BY ALL
""".strip())


# ---------------------------------------------------------------- answers between two countries


def country_pairs() -> Column:
    """Whether an event has two different actor countries."""
    return (present("Actor1CountryCode") & present("Actor2CountryCode")
            & (F.col("Actor1CountryCode") != F.col("Actor2CountryCode")))


def answers(attacks: DataFrame) -> DataFrame:
    """Different ``attacks (source, target, day)`` with the day of their ``answer``: the next
    later day on which the target attacks the source, or null.

    Both directions of a pair are read together from the last day to the first, keeping the
    earliest day seen of each, so attacks and answers are never paired with one another.
    """
    forth = F.col("source") < F.col("target")
    number = F.datediff("day", F.lit(EPOCH).cast("date"))
    later = (Window.partitionBy(F.least("source", "target"), F.greatest("source", "target"))
             .orderBy(-number).rangeBetween(Window.unboundedPreceding, -1))
    return attacks.withColumn("answer", F.when(
        forth, F.min(F.when(~forth, F.col("day"))).over(later)).otherwise(
        F.min(F.when(forth, F.col("day"))).over(later)))


def retaliation_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how fast countries answer material conflict in kind, for each ordered
    pair of countries. Several attacks on one day count once."""
    attacks = (flat_event_table(spark, data_dir)
               .where((F.col("QuadClass") == 4) & country_pairs())
               .select(F.col("Actor1CountryCode").alias("source"),
                       F.col("Actor2CountryCode").alias("target"),
                       event_date(F.col("Day")).alias("day"))
               .where("day IS NOT NULL").distinct())
    delay = F.datediff("answer", "day")
    return answers(attacks).groupBy("source", "target").agg(
        count_rows().alias("attack_days"), F.count("answer").alias("answered"),
        F.avg(delay).alias("avg_delay"), F.max(delay).alias("max_delay"))


RETALIATION_DELAYS_SQL = with_flat_events("""
, attacks AS (
    SELECT DISTINCT Actor1CountryCode AS source, Actor2CountryCode AS target,
           CAST(try_strptime(CAST(Day AS VARCHAR), '%Y%m%d') AS DATE) AS day
    FROM flat_events
    WHERE QuadClass = 4 AND Actor1CountryCode <> '' AND Actor2CountryCode <> ''
          AND Actor1CountryCode <> Actor2CountryCode AND Day BETWEEN 10000101 AND 99991231
), answered AS (
    SELECT a.source, a.target, a.day, min(b.day) AS answer
    FROM attacks a LEFT JOIN attacks b
         ON b.source = a.target AND b.target = a.source AND b.day > a.day
    WHERE a.day IS NOT NULL GROUP BY ALL
)
SELECT source, target, count(*) AS attack_days, count(answer) AS answered,
       avg(answer - day) AS avg_delay, CAST(max(answer - day) AS INTEGER) AS max_delay
FROM answered GROUP BY ALL
""".strip())


# ---------------------------------------------------------------- months of every pair


def month_number(month: Column) -> Column:
    """Months since year 0 of a yyyymm."""
    return (F.floor(month / 100) * 12 + month % 100 - 1).cast("int")


def year_month(number: Column) -> Column:
    """The yyyymm of a month number."""
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")


def pair_months(flat: DataFrame) -> DataFrame:
    """Events of ordered country pairs by month, where there are any: ``source, target, m`` (month
    number), ``events, conflicts, goldstein_sum, goldstein_count``."""
    month = F.col("MonthYear")
    return (flat.where(country_pairs() & month.between(100_001, 999_912)
                       & (month % 100).between(1, 12))
            .groupBy(F.col("Actor1CountryCode").alias("source"),
                     F.col("Actor2CountryCode").alias("target"), month_number(month).alias("m"))
            .agg(count_rows().alias("events"),
                 count_when(F.col("QuadClass") == 4).alias("conflicts"),
                 F.sum("GoldsteinScale").alias("goldstein_sum"),
                 F.count("GoldsteinScale").alias("goldstein_count")))


def balanced_panel(months: DataFrame, ahead: int = 0) -> DataFrame:
    """Every pair of ``months`` and its reverse in every calendar month from the first to the last
    used one, and ``ahead`` months more, with zeros for quiet months and ``received``: the
    conflicts of the reverse pair in the month before.

    Quiet months, counts and the other side's counts are all added up in one grouping, without a
    join.
    """
    ends = months.agg(F.min("m").alias("first"), F.max("m").alias("last"))  # one row
    sums = ("events", "conflicts", "goldstein_sum", "goldstein_count", "received")
    reverse = {"source": F.col("target"), "target": F.col("source")}
    pairs = months.select("source", "target").distinct()
    pairs = pairs.union(pairs.select(reverse["source"], reverse["target"])).distinct()
    quiet = (pairs.crossJoin(F.broadcast(ends)).select("source", "target", F.explode(
        F.sequence("first", F.col("last") + ahead)).alias("m")))
    received = months.where("conflicts > 0").select(
        *[c.alias(n) for n, c in reverse.items()], (F.col("m") + 1).alias("m"),
        F.col("conflicts").alias("received"))
    rows = (quiet.withColumn("inside", F.lit(True)).unionByName(months, allowMissingColumns=True)
            .unionByName(received, allowMissingColumns=True))
    return (rows.groupBy("source", "target", "m")
            .agg(F.max("inside").alias("inside"),
                 *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
            .where("inside").drop("inside"))


def _stored_pair_months(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return pair_months(flat_event_table(spark, data_dir)).checkpoint()


def dyad_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balanced monthly panel of country pairs that conflict studies start from, quiet
    months included, with the other side's conflicts of the month before (null in the first)."""
    panel = balanced_panel(_stored_pair_months(spark, data_dir))
    first = F.min("m").over(Window.partitionBy("source", "target"))
    return panel.withColumn("first", first).select(
        "source", "target", year_month(F.col("m")).alias("month"), "events", "conflicts",
        F.when(F.col("goldstein_count") > 0, F.col("goldstein_sum") / F.col("goldstein_count"))
        .alias("avg_goldstein"),
        F.when(F.col("m") > F.col("first"), F.col("received")).alias("received_before"))


DYAD_MONTH_PANEL_SQL = with_flat_events("""
, used AS (
    SELECT Actor1CountryCode AS source, Actor2CountryCode AS target, QuadClass, GoldsteinScale,
           MonthYear // 100 * 12 + MonthYear % 100 - 1 AS m
    FROM flat_events
    WHERE Actor1CountryCode <> '' AND Actor2CountryCode <> ''
          AND Actor1CountryCode <> Actor2CountryCode AND MonthYear BETWEEN 100001 AND 999912
          AND MonthYear % 100 BETWEEN 1 AND 12
), pairs AS (
    SELECT source, target FROM used UNION SELECT target, source FROM used
), months AS (
    SELECT unnest(range((SELECT min(m) FROM used), (SELECT max(m) + 1 FROM used))) AS m
), panel AS (
    SELECT p.source, p.target, c.m, count(u.m) AS events,
           count(*) FILTER (u.QuadClass = 4) AS conflicts, avg(u.GoldsteinScale) AS avg_goldstein
    FROM pairs p CROSS JOIN months c
         LEFT JOIN used u ON u.source = p.source AND u.target = p.target AND u.m = c.m
    GROUP BY ALL
)
SELECT a.source, a.target, CAST(a.m // 12 * 100 + a.m % 12 + 1 AS INTEGER) AS month, a.events,
       a.conflicts, a.avg_goldstein, b.conflicts AS received_before
FROM panel a LEFT JOIN panel b ON b.source = a.target AND b.target = a.source AND b.m = a.m - 1
""".strip())


# ---------------------------------------------------------------- forecasts


FEATURES = ["long_run", "last_year", "last_quarter", "last_month", "activity", "received"]


def onset_features(panel: DataFrame) -> DataFrame:
    """``happened`` (a conflict in that month) of every pair and month with features that rest on
    earlier months only."""
    months = Window.partitionBy("source", "target").orderBy("m")
    happened = (F.col("conflicts") > 0).cast("double")

    def before(value: Column, n: int | None) -> Column:
        start = Window.unboundedPreceding if n is None else -n
        return F.coalesce(F.sum(value).over(months.rowsBetween(start, -1)), F.lit(0.0))

    known = F.row_number().over(months) - 1
    share = (before(happened, None) + 0.1) / (known + 10)  # a few quiet months before the first
    return panel.select(
        "source", "target", "m", happened.alias("happened"), F.log(share).alias("long_run"),
        F.log1p(before(happened, 12)).alias("last_year"),
        F.log1p(before(happened, 3)).alias("last_quarter"),
        before(happened, 1).alias("last_month"),
        F.log1p(before(F.col("events").cast("double"), 12)).alias("activity"),
        F.log1p(F.col("received").cast("double")).alias("received"))


def forecast_errors(forecasts: DataFrame, constant: float) -> tuple[float, float]:
    """Mean squared errors of the forecasts and of a constant, where the outcome is known."""
    hit = F.col("happened").cast("double")
    row = forecasts.where("happened IS NOT NULL").agg(
        F.avg((F.col("probability") - hit) ** 2), F.avg((F.lit(constant) - hit) ** 2)).first()
    return tuple(math.nan if e is None else e for e in row)


def conflict_onset_forecast(spark: SparkSession, data_dir: str, tested: int = 12) -> DataFrame:
    """Learn to forecast, for every pair of countries, the chance of material conflict next month,
    and test the forecasts on the latest year.

    A logistic regression on the pair's own past, near and far, is fitted to the months before the
    last ``tested`` ones. It then forecasts each of those from the months before it, and the month
    after the last. The error of the forecasts and that of a constant, the share of months with
    conflict until then, are logged.
    """
    checkpoint_root(spark)
    months = _stored_pair_months(spark, data_dir)
    last = months.agg(F.max("m")).first()[0]
    if last is None:
        return spark.createDataFrame([], "source string, target string, month int, "
                                         "probability double, happened boolean")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        onset_features(balanced_panel(months, ahead=1))).checkpoint()
    known = rows.where(F.col("m") <= last - tested)
    constant, kinds = known.agg(F.avg("happened"), F.count_distinct("happened")).first()
    latest = rows.where(F.col("m") > last - tested)
    if kinds == 2:
        model = LogisticRegression(labelCol="happened", regParam=1e-4, maxIter=50).fit(known)
        latest = model.transform(latest).withColumn(
            "probability", F.get(vector_to_array("probability"), F.lit(1)))
    else:  # nothing to learn from: no earlier months, or all alike
        latest = latest.withColumn("probability", F.lit(float(constant or 0)))
    forecasts = latest.select(
        "source", "target", year_month(F.col("m")).alias("month"), "probability",
        F.when(F.col("m") <= last, F.col("happened") > 0).alias("happened"))
    LOG.info("mean squared error %.5f, of a constant %.5f",
             *forecast_errors(forecasts, constant or 0.0))
    return forecasts


# ---------------------------------------------------------------- escalation


#: Rising quad classes allow so many steps.
STEPS = 3


def following_days(ended: int, days: int) -> int:
    """The 1 to ``days`` days after each of a set of days; a set has a bit for each day."""
    reached, width = ended << 1, 1
    while width < days:
        step = min(width, days - width)
        reached |= reached << step
        width += step
    return reached


def chain_ends(acts: dict[tuple[int, str], int], days: int) -> dict[tuple[str, ...], int]:
    """The days on which each pattern of two or more acts ends. ``acts`` has the days of each quad
    class and code."""
    chains, ends = {((code,), quad): on for (quad, code), on in acts.items()}, {}
    for _ in range(STEPS):
        longer = {}
        for (pattern, last), ended in chains.items():
            near = following_days(ended, days)
            for (quad, code), on in acts.items():
                if quad > last and near & on:
                    key = (*pattern, code), quad
                    longer[key] = longer.get(key, 0) | near & on
        chains = longer
        for (pattern, _), ended in chains.items():
            ends[pattern] = ends.get(pattern, 0) | ended
    return ends


def pair_patterns(acts: DataFrame, days: int) -> DataFrame:
    """On how many days of a stretch each pair of countries completed a pattern: ``source, target,
    pattern, days``, from ``acts (source, target, day, quad, code)``.

    The calendar is cut into stretches. With the acts of the time before that its chains can reach
    back to, each stretch is complete in itself. So a task holds one pair's acts of little over a
    year, and chains are never listed day by day.
    """
    length, back = 12 * days, STEPS * days

    def complete(group: pa.Table) -> pa.Table:
        on: dict[tuple[int, str], int] = {}
        for quad, code, place in zip(*(group[c].to_pylist() for c in ("quad", "code", "place"))):
            on[quad, code] = on.get((quad, code), 0) | 1 << place
        counts = {p: (ended >> back).bit_count() for p, ended in chain_ends(on, days).items()}
        found = [(list(p), n) for p, n in counts.items() if n]
        return pa.table({
            "source": pa.array([group["source"][0].as_py()] * len(found), pa.string()),
            "target": pa.array([group["target"][0].as_py()] * len(found), pa.string()),
            "pattern": pa.array([p for p, _ in found], pa.list_(pa.string())),
            "days": pa.array([n for _, n in found], pa.int64())})

    number = F.datediff("day", F.lit(EPOCH).cast("date"))
    stretches = F.sequence(F.floor(number / length), F.floor((number + back) / length))
    return (acts.withColumn("stretch", F.explode(stretches))
            .select("source", "target", "stretch", "quad", "code",
                    (number - F.col("stretch") * length + back).alias("place"))
            .groupBy("source", "target", "stretch")
            .applyInArrow(complete, "source string, target string, pattern array<string>, "
                                    "days long"))


def escalation_patterns(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Find the chains of ever harsher acts through which relations between countries escalate,
    and how widespread and how frequent each chain is.

    A chain leads through rising quad classes (1 to 4), each act at most ``days`` days after the
    one before; other events may lie between. Returns the root codes of each ``pattern``, the
    ordered ``pairs`` of countries that went through it, and its ``completions``: days on which a
    pair reached its end.
    """
    acts = (flat_event_table(spark, data_dir)
            .where(F.col("QuadClass").between(1, 4) & present("EventRootCode") & country_pairs())
            .select(F.col("Actor1CountryCode").alias("source"),
                    F.col("Actor2CountryCode").alias("target"),
                    event_date(F.col("Day")).alias("day"), F.col("QuadClass").alias("quad"),
                    F.col("EventRootCode").alias("code"))
            .where("day IS NOT NULL").distinct())
    return (pair_patterns(acts, days).groupBy("pattern", "source", "target")
            .agg(F.sum("days").alias("days"))
            .groupBy("pattern").agg(count_rows().alias("pairs"), F.sum("days")
                                    .alias("completions")))


ESCALATION_PATTERNS_SQL = with_flat_events("""
, acts AS (
    SELECT DISTINCT Actor1CountryCode AS source, Actor2CountryCode AS target, QuadClass AS quad,
           EventRootCode AS code, CAST(try_strptime(CAST(Day AS VARCHAR), '%Y%m%d') AS DATE) AS day
    FROM flat_events
    WHERE QuadClass BETWEEN 1 AND 4 AND EventRootCode <> '' AND Actor1CountryCode <> ''
          AND Actor2CountryCode <> '' AND Actor1CountryCode <> Actor2CountryCode
          AND Day BETWEEN 10000101 AND 99991231
), two AS (
    SELECT b.*, [a.code, b.code] AS pattern FROM acts a JOIN acts b
        ON a.source = b.source AND a.target = b.target AND b.quad > a.quad
           AND b.day BETWEEN a.day + 1 AND a.day + 30
), three AS (
    SELECT b.*, list_append(a.pattern, b.code) AS pattern FROM two a JOIN acts b
        ON a.source = b.source AND a.target = b.target AND b.quad > a.quad
           AND b.day BETWEEN a.day + 1 AND a.day + 30
), four AS (
    SELECT b.*, list_append(a.pattern, b.code) AS pattern FROM three a JOIN acts b
        ON a.source = b.source AND a.target = b.target AND b.quad > a.quad
           AND b.day BETWEEN a.day + 1 AND a.day + 30
)
SELECT pattern, count(DISTINCT (source, target)) AS pairs,
       count(DISTINCT (source, target, day)) AS completions
FROM (SELECT * FROM two UNION ALL SELECT * FROM three UNION ALL SELECT * FROM four)
GROUP BY pattern
""".strip())
