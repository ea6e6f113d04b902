"""Place and source reports: grid cells, top countries, monthly trends, news hosts, and the
completion of missing coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import name_key, nfc, url_host
from eventide.operators.topk import top_k_with_ties
from eventide.plans.events import count_rows, field_specs, flat_event_table, present
from eventide.plans.flat_events_sql import with_flat_events
from eventide.plans.formats import read_flat_parquet, save_flat_parquet
from eventide.session import checkpoint_root, scratch_dir


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and average tone on a one-degree latitude/longitude grid of action places."""
    flat = (flat_event_table(spark, data_dir)
            .filter(F.col("ActionGeo_Lat").isNotNull() & F.col("ActionGeo_Long").isNotNull()))
    cells = flat.select(F.floor("ActionGeo_Lat").try_cast("int").alias("lat_cell"),
                        F.floor("ActionGeo_Long").try_cast("int").alias("lon_cell"),
                        "AvgTone")
    return cells.groupBy("lat_cell", "lon_cell").agg(count_rows().alias("events"),
                                                    F.avg("AvgTone").alias("avg_tone"))


GEO_GRID_COUNTS_SQL = with_flat_events(
    "SELECT TRY_CAST(floor(ActionGeo_Lat) AS INTEGER) AS lat_cell, "
    "TRY_CAST(floor(ActionGeo_Long) AS INTEGER) AS lon_cell, count(*) AS events, "
    "avg(AvgTone) AS avg_tone FROM flat_events "
    "WHERE ActionGeo_Lat IS NOT NULL AND ActionGeo_Long IS NOT NULL GROUP BY 1, 2")


def action_country_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k countries where most events took place, every country tied at the cut kept."""
    flat = flat_event_table(spark, data_dir).filter(present("ActionGeo_CountryCode"))
    per_country = flat.groupBy("ActionGeo_CountryCode").agg(count_rows().alias("events"))
    return top_k_with_ties(per_country, "events", k).select("ActionGeo_CountryCode", "events",
                                                            "rank")


ACTION_COUNTRY_TOP_SQL = with_flat_events(
    "SELECT * FROM (SELECT ActionGeo_CountryCode, count(*) AS events, "
    "CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank FROM flat_events "
    "WHERE ActionGeo_CountryCode <> '' GROUP BY ActionGeo_CountryCode) WHERE rank <= 20")


def goldstein_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly events and average Goldstein score per action country."""
    flat = (flat_event_table(spark, data_dir)
            .filter(F.col("MonthYear").isNotNull() & present("ActionGeo_CountryCode")))
    return flat.groupBy("MonthYear", "ActionGeo_CountryCode").agg(
        count_rows().alias("events"), F.avg("GoldsteinScale").alias("avg_goldstein"))


GOLDSTEIN_MONTHLY_TREND_SQL = with_flat_events(
    "SELECT MonthYear, ActionGeo_CountryCode, count(*) AS events, "
    "avg(GoldsteinScale) AS avg_goldstein FROM flat_events "
    "WHERE MonthYear IS NOT NULL AND ActionGeo_CountryCode <> '' "
    "GROUP BY MonthYear, ActionGeo_CountryCode")


def source_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct event ids per news source host (lower-cased) of the source URL."""
    flat = flat_event_table(spark, data_dir).filter(present("SOURCEURL"))
    hosts = (flat.select(url_host(F.col("SOURCEURL")).alias("host"), "EventId")
             .filter(F.col("host").isNotNull()))
    return hosts.groupBy("host").agg(count_rows().alias("events"),
                                     F.countDistinct("EventId").alias("distinct_events"))


SOURCE_HOST_COUNTS_SQL = with_flat_events(
    "SELECT host, count(*) AS events, count(DISTINCT EventId) AS distinct_events FROM ("
    " SELECT lower(regexp_extract(substr(SOURCEURL, strpos(SOURCEURL, '://') + 3), '^[^/?#]*'))"
    " AS host, EventId FROM flat_events WHERE SOURCEURL <> '' AND strpos(SOURCEURL, '://') > 0)"
    " GROUP BY host")


def approx_top_locations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent action place names (Unicode NFC), with their event counts.

    Counts are exact, which satisfies any error bound: events are first counted per raw
    spelling on the JVM (partial aggregation collapses a hot name inside each task), only
    distinct spellings are normalized in Python, and a bounded top-k picks the winners.
    """
    flat = flat_event_table(spark, data_dir).filter(present("ActionGeo_FullName"))
    spellings = flat.groupBy("ActionGeo_FullName").agg(count_rows().alias("events"))
    names = (spellings.select(nfc(F.col("ActionGeo_FullName")).alias("ActionGeo_FullName"),
                              "events")
             .groupBy("ActionGeo_FullName").agg(F.sum("events").cast("bigint").alias("events")))
    return names.orderBy(F.col("events").desc(), "ActionGeo_FullName").limit(k)


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action place names written in more than one way (case, white space, Unicode form):
    the normalized name, how many raw spellings map to it, the spellings themselves and
    the events they carry.

    Spellings are counted on the JVM first; only distinct spellings are normalized in
    Python, and the spelling list of one name is bounded by the ways it is written.
    """
    flat = flat_event_table(spark, data_dir).filter(present("ActionGeo_FullName"))
    spellings = flat.groupBy("ActionGeo_FullName").agg(count_rows().alias("events"))
    keyed = spellings.withColumn("name", name_key(F.col("ActionGeo_FullName")))
    return (keyed.filter(F.col("name") != "")
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.sort_array(F.collect_list("ActionGeo_FullName")).alias("variants"),
                 F.sum("events").cast("bigint").alias("events"))
            .filter(F.col("spellings") > 1))


def source_host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per news source host: first and last event day, events, and the host's share of
    all events that carry a source URL."""
    flat = flat_event_table(spark, data_dir).filter(present("SOURCEURL"))
    hosts = (flat.select(url_host(F.col("SOURCEURL")).alias("host"), "Day")
             .filter(F.col("host").isNotNull()))
    per_host = hosts.groupBy("host").agg(F.min("Day").alias("first_day"),
                                         F.max("Day").alias("last_day"),
                                         count_rows().alias("events"))
    # Both the rows and their total start from the checkpoint, so the archive is read once.
    checkpoint_root(spark)
    per_host = per_host.checkpoint()
    total = per_host.agg(F.sum("events")).scalar()
    return per_host.withColumn("share", F.col("events") / total)


SOURCE_HOST_ACTIVITY_SQL = with_flat_events(
    "SELECT host, min(Day) AS first_day, max(Day) AS last_day, count(*) AS events, "
    "count(*) / sum(count(*)) OVER () AS share FROM ("
    " SELECT lower(regexp_extract(substr(SOURCEURL, strpos(SOURCEURL, '://') + 3), '^[^/?#]*'))"
    " AS host, Day FROM flat_events WHERE SOURCEURL <> '' AND strpos(SOURCEURL, '://') > 0)"
    " GROUP BY host")


# ---------------------------------------------------------------- missing coordinates

PLACES = ("Actor1Geo", "Actor2Geo", "ActionGeo")


def _place(prefix: str) -> list:
    """Name, country and first-level region of a place; a missing code equals an empty one."""
    return [F.col(f"{prefix}_FullName").alias("name"),
            *[F.coalesce(f"{prefix}_{c}", F.lit("")).alias(a)
              for c, a in (("CountryCode", "country"), ("ADM1Code", "region"))]]


def _located(prefix: str):
    """Whether a place has coordinates on the globe."""
    return F.coalesce(F.col(f"{prefix}_Lat").between(-90, 90)
                      & F.col(f"{prefix}_Long").between(-180, 180), F.lit(False))


def _lost(prefix: str):
    """Whether a place has a name but no coordinates on the globe."""
    return present(f"{prefix}_FullName") & ~_located(prefix)


def gazetteer(flat: DataFrame) -> DataFrame:
    """The coordinates given most often to each named place of a flat event table: ``name, country,
    region, lat, long``; the southernmost, then westernmost of equals."""
    spots = F.filter(F.array(*[F.struct(
        *_place(p), F.col(f"{p}_Lat").alias("lat"), F.col(f"{p}_Long").alias("long"),
        (present(f"{p}_FullName") & _located(p)).alias("usable")) for p in PLACES]),
        lambda spot: spot["usable"])
    return (flat.select(F.inline(spots)).groupBy("name", "country", "region", "lat", "long")
            .agg(count_rows().alias("n")).groupBy("name", "country", "region")
            .agg(F.min(F.struct((-F.col("n")).alias("n"), "lat", "long")).alias("best"))
            .select("name", "country", "region", "best.lat", "best.long"))


def with_completed_places(flat: DataFrame) -> DataFrame:
    """A flat event table whose named places without coordinates on the globe get those that the
    same place has most often elsewhere in the table. A place that is nowhere located stays as it is.

    Only rows that lack something meet the gazetteer. Of these, places that need nothing look for a
    nameless one, spread by event, so that they do not gather in one task.
    """
    checkpoint_root(flat.sparkSession)
    known = gazetteer(flat).checkpoint()
    lost = _lost(PLACES[0]) | _lost(PLACES[1]) | _lost(PLACES[2])
    rows = flat.where(lost)
    for p in PLACES:
        name, country, region = _place(p)
        spread = F.xxhash64("EventId", "SOURCEURL").cast("string")
        rows = (rows.withColumn("_name", F.when(_lost(p), name).otherwise(""))
                .withColumn("_country", F.when(_lost(p), country).otherwise(spread))
                .withColumn("_region", region)
                .join(known.select(*[F.col(c).alias(f"_{c}") for c in known.columns]),
                      ["_name", "_country", "_region"], "left")
                .withColumn(f"{p}_Long", F.coalesce("_long", f"{p}_Long"))
                .withColumn(f"{p}_Lat", F.coalesce("_lat", f"{p}_Lat"))
                .select(*flat.columns))
    return flat.where(~lost).union(rows)


def complete_event_places(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Save the flat event table to ``out_dir`` with missing or impossible coordinates of named places
    filled in from the same place elsewhere, so that maps and distance queries lose fewer events."""
    out = out_dir or scratch_dir(spark, "completed-places")
    save_flat_parquet(with_completed_places(flat_event_table(spark, data_dir)), out)
    return read_flat_parquet(spark, out, field_specs(spark, data_dir))


COMPLETE_EVENT_PLACES_SQL = with_flat_events(
    ", spots AS (" + " UNION ALL ".join(
        f"SELECT {p}_FullName AS name, coalesce({p}_CountryCode, '') AS country, "
        f"coalesce({p}_ADM1Code, '') AS region, {p}_Lat AS lat, {p}_Long AS long FROM flat_events"
        for p in PLACES)
    + "), known AS (SELECT name, country, region, lat, long FROM spots WHERE name <> '' "
      "AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 "
      "GROUP BY name, country, region, lat, long QUALIFY row_number() "
      "OVER (PARTITION BY name, country, region ORDER BY count(*) DESC, lat, long) = 1) "
      "SELECT e.* EXCLUDE (file_name, line) REPLACE ("
    + ", ".join(f"CASE WHEN {p}_Lat BETWEEN -90 AND 90 AND {p}_Long BETWEEN -180 AND 180 "
                f"THEN {p}_{c} ELSE coalesce(k{i}.{c.lower()}, {p}_{c}) END AS {p}_{c}"
                for i, p in enumerate(PLACES) for c in ("Lat", "Long"))
    + ") FROM flat_events e " + " ".join(
        f"LEFT JOIN known k{i} ON k{i}.name = {p}_FullName AND k{i}.country = "
        f"coalesce({p}_CountryCode, '') AND k{i}.region = coalesce({p}_ADM1Code, '')"
        for i, p in enumerate(PLACES)))
