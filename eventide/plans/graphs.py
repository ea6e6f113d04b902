"""Graph views of the events: who acts on whom, and which actors appear together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.graph import bfs_hops, connected_components, pagerank
from eventide.plans.events import count_rows, count_when, flat_event_table, present
from eventide.session import checkpoint_root


def country_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of actor countries on the directed graph of who acts on whom.

    Nodes are the countries of rows naming both actors' countries; an edge a -> b weighs
    the rows with first actor country a and second actor country b (a != b). Damping 0.85,
    uniform teleport, dangling rank spread uniformly; ranks sum to 1. The raw events are
    reduced to one row per country pair before any iteration.
    """
    flat = (flat_event_table(spark, data_dir)
            .filter(present("Actor1CountryCode") & present("Actor2CountryCode")))
    pairs = flat.groupBy(F.col("Actor1CountryCode").alias("src"),
                         F.col("Actor2CountryCode").alias("dst")).agg(
        count_rows().cast("double").alias("weight"))
    checkpoint_root(spark)
    pairs = pairs.checkpoint()  # nodes and edges both start from here
    nodes = (pairs.select(F.col("src").alias("node"))
             .union(pairs.select(F.col("dst").alias("node"))).distinct())
    edges = pairs.filter(F.col("src") != F.col("dst"))
    ranks = pagerank(edges, nodes)
    return ranks.select(F.col("node").alias("country"), "rank")


def actor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of actor codes that appear together in events.

    An undirected edge joins the two actor codes of a row when both are present and
    differ. Each code gets the least code of its component and the component's size.
    """
    flat = (flat_event_table(spark, data_dir)
            .filter(present("Actor1Code") & present("Actor2Code")
                    & (F.col("Actor1Code") != F.col("Actor2Code"))))
    edges = flat.select(F.col("Actor1Code").alias("a"), F.col("Actor2Code").alias("b")).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(count_rows().alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("code"), "component",
                                                "size")


def conflict_reach(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Hops of material conflict (quad class 4) from a source country to every country it
    reaches, on directed edges from first to second actor country.

    The source defaults to the most active country: the one named most often as an actor, the
    least code among equals. The events are counted once by country pair, which gives both.
    """
    pairs = (flat_event_table(spark, data_dir)
             .groupBy(F.col("Actor1CountryCode").alias("src"),
                      F.col("Actor2CountryCode").alias("dst"))
             .agg(count_rows().alias("n"), count_when(F.col("QuadClass") == 4).alias("conflicts")))
    checkpoint_root(spark)
    pairs = pairs.checkpoint()
    if source is None:
        named = (pairs.select(F.explode(F.array("src", "dst")).alias("country"), "n")
                 .filter(present("country")).groupBy("country").agg(F.sum("n").alias("n")))
        first = named.orderBy(F.desc("n"), "country").first()
        source = first["country"] if first else ""
    edges = pairs.filter((F.col("conflicts") > 0) & present("src") & present("dst")
                         ).select("src", "dst")
    return bfs_hops(edges, source).select(F.col("node").alias("country"),
                                          F.col("hops").cast("int").alias("hops"))
