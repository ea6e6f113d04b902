"""The filter that goes before joins of texts and lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.llm.key_filter import possible, with_possible


def test_filter_keeps_all_matches_and_little_else(spark):
    rows = spark.range(100_000).withColumn("key", F.when(F.col("id") > 0, F.col("id") * 7))
    wanted = rows.where("id % 50 = 0").select("key")
    kept = {r["id"] for r in possible(rows, wanted, "key").collect()}
    assert kept >= set(range(0, 100_000, 50)) and len(kept) < 2_500
    marked = with_possible(rows, wanted.limit(0), "key")
    assert marked.columns == ["id", "key", "_possible"]
    assert marked.where("NOT _possible").count() == 100_000
