"""Benchmark timing reports over a table of timed runs.

A timing table holds one row per timed run: ``run_id, query, iteration, started_at,
seconds``, with ``seconds`` NULL for a failed run. Queries are timed in sessions of
repeated runs, the first of which is usually slow (cold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.events import count_rows, count_when
from eventide.sources.tables import read_table


def query_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of timed benchmark runs."""
    return read_table(spark, data_dir, "query_runs")


def summarize_timings(runs: DataFrame) -> DataFrame:
    """Runs, failures and mean, maximum and minimum seconds per exact query text."""
    return runs.groupBy("query").agg(
        count_rows().alias("runs"),
        count_when(F.col("seconds").isNull()).alias("failed"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.min("seconds").alias("min_seconds"))


def timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark timings per query text (case and white space count)."""
    return summarize_timings(query_runs(spark, data_dir))


TIMING_SUMMARY_SQL = (
    "SELECT query, count(*) AS runs, count(*) FILTER (WHERE seconds IS NULL) AS failed, "
    "avg(seconds) AS avg_seconds, max(seconds) AS max_seconds, min(seconds) AS min_seconds "
    "FROM query_runs GROUP BY query")


def cold_warm_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first (cold) run of each query against its later (warm) runs."""
    runs = query_runs(spark, data_dir).filter(F.col("seconds").isNotNull())
    agg = runs.groupBy("query").agg(
        F.avg(F.when(F.col("iteration") == 1, F.col("seconds"))).alias("cold_avg"),
        F.avg(F.when(F.col("iteration") > 1, F.col("seconds"))).alias("warm_avg"))
    return agg.withColumn("ratio", F.when(F.col("warm_avg") != 0,
                                          F.col("cold_avg") / F.col("warm_avg")))


COLD_WARM_RATIO_SQL = (
    "SELECT query, cold_avg, warm_avg, CASE WHEN warm_avg <> 0 THEN cold_avg / warm_avg END "
    "AS ratio FROM (SELECT query, avg(seconds) FILTER (WHERE iteration = 1) AS cold_avg, "
    "avg(seconds) FILTER (WHERE iteration > 1) AS warm_avg FROM query_runs "
    "WHERE seconds IS NOT NULL GROUP BY query)")


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of run time per query text.

    ``percentile_approx`` keeps a bounded quantile summary per group (relative rank error
    1/accuracy), so a query with millions of runs never gathers its values in one place.
    """
    runs = query_runs(spark, data_dir).filter(F.col("seconds").isNotNull())
    return runs.groupBy("query").agg(
        count_rows().alias("n"),
        F.percentile_approx("seconds", 0.5, 10000).alias("p50"),
        F.percentile_approx("seconds", 0.95, 10000).alias("p95"))
