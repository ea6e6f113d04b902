"""Real events behind several event ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.dates import event_date
from eventide.operators.graph import connected_components
from eventide.plans.conflicts import near_places
from eventide.plans.events import count_rows, flat_event_table
from eventide.session import checkpoint_root


def report_links(reports: DataFrame, km: float) -> DataFrame:
    """Links ``a, b`` that connect all ids whose ``reports (id, day, lat, long, actor1, actor2)``
    may tell of one event: at most a day and ``km`` apart, no actor contradicting, and one actor
    known to both.

    Reports that agree in everything are one spot, for which its least id stands; so a place with
    thousands of reports a day gives thousands of links, not millions of pairs. Spots meet by a
    nearby place, a day and an actor.
    """
    spot = ["day", "lat", "long", "actor1", "actor2"]
    known = reports.where("actor1 != '' OR actor2 != ''")
    spots = known.groupBy(*spot).agg(F.min("id").alias("least"))
    checkpoint_root(reports.sparkSession)
    spots = spots.checkpoint()
    actors = F.array(*[F.struct(F.lit(i).alias("role"), F.col(f"actor{i}").alias("code"))
                       for i in (1, 2)])
    by_actor = spots.select("*", F.inline(F.filter(actors, lambda a: a["code"] != "")))
    others = by_actor.select(*[F.col(c).alias(f"near_{c}") for c in by_actor.columns])
    near = near_places(spots.select("lat", "long").distinct(), km)
    days = F.explode(F.array("day", F.date_add("day", 1)))  # the day before is found from there
    around = by_actor.join(near, ["lat", "long"]).select("*", days.alias("near_day"))

    def agree(name: str):
        a, b = F.col(name), F.col(f"near_{name}")
        return (a == b) | (a == "") | (b == "")

    between = (around.withColumnsRenamed({"role": "near_role", "code": "near_code"})
               .join(others, ["near_lat", "near_long", "near_day", "near_role", "near_code"])
               .where(agree("actor1") & agree("actor2") & (F.col("least") != F.col("near_least")))
               .select(F.col("least").alias("a"), F.col("near_least").alias("b")))
    within = known.join(spots, spot).select(F.col("id").alias("a"), F.col("least").alias("b"))
    return within.where("a != b").union(between).distinct()


def reported_event_groups(spark: SparkSession, data_dir: str, km: float = 50) -> DataFrame:
    """Find real events that were reported under several event ids, by day, place and actors, so
    that they can be counted once.

    Returns each id with the least id of its group and the group's size. Reports belong together
    directly or through others; see ``report_links``.
    """
    lat, long = F.col("ActionGeo_Lat"), F.col("ActionGeo_Long")
    codes = [F.coalesce(f"Actor{i}CountryCode", F.lit("")).alias(f"actor{i}") for i in (1, 2)]
    reports = (flat_event_table(spark, data_dir)
               .where(F.col("EventId").isNotNull() & lat.between(-90, 90) & long.between(-180, 180))
               .select(F.col("EventId").alias("id"), event_date(F.col("Day")).alias("day"),
                       lat.alias("lat"), long.alias("long"), *codes)
               .where("day IS NOT NULL").distinct())
    checkpoint_root(spark)
    reports = reports.checkpoint()
    groups = connected_components(report_links(reports, km)).withColumnRenamed("node", "id")
    found = (reports.select("id").distinct().join(groups, "id", "left")
             .select(F.col("id").alias("EventId"), F.coalesce("component", "id").alias("group_id")))
    sizes = found.groupBy("group_id").agg(count_rows().alias("size"))
    return found.join(sizes, "group_id").select("EventId", "group_id", "size")
