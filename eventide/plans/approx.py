"""Approximate and sampled views of the events for quick exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.parse import flat_events
from eventide.plans.events import count_rows, field_specs, flat_event_table, present
from eventide.sources.tables import read_table


def approx_distinct_actors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct first-actor codes per event year.

    HyperLogLog++ sketches merge across tasks in fixed memory; with ``rsd = 0.01`` the
    estimates stay well within 5% of the exact counts.
    """
    flat = (flat_event_table(spark, data_dir)
            .filter(present("Actor1Code") & F.col("Year").isNotNull()))
    return flat.groupBy("Year").agg(F.approx_count_distinct("Actor1Code", rsd).alias("actors"))


def approx_tone_quantiles(spark: SparkSession, data_dir: str,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of average tone per root event code.

    Each group keeps a bounded quantile summary (rank error at most n/accuracy), so a code
    holding a third of all events is summarized without gathering its values.
    """
    flat = flat_event_table(spark, data_dir).filter(F.col("AvgTone").isNotNull())
    return flat.groupBy("EventRootCode").agg(
        count_rows().alias("n"),
        F.percentile_approx("AvgTone", 0.5, accuracy).alias("p50"),
        F.percentile_approx("AvgTone", 0.9, accuracy).alias("p90"))


def sample_events(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                  seed: int = 20130203) -> DataFrame:
    """A reproducible random sample of parsed events: each row is kept with probability
    ``fraction``. The choice depends on the seed and the row's file and place in it, so the
    same input gives the same rows however the scan is split.

    Lines are sampled before they are parsed, so only the kept lines pay for parsing.
    """
    drawn = F.shiftrightunsigned(F.xxhash64("_metadata.file_name", "_metadata.row_index",
                                            F.lit(seed)), 11) / float(1 << 53)
    lines = read_table(spark, data_dir, "event_lines").where(drawn < fraction)
    return flat_events(lines, field_specs(spark, data_dir))
