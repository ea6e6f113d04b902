"""A small filter that tells most rows without a match before a join moves them.

Joins of whole texts or of many short rows with a few wanted keys would otherwise shuffle all of
the larger side. An exact join of what is left always follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys are hashed into so many bits. They are broadcast in words of 64, so there are at most
#: 262,144 rows to broadcast however many keys are wanted; then more rows pass the filter.
BITS = 1 << 24


def with_possible(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """The rows with a column ``_possible``: false if no row of ``wanted`` has the same ``keys``,
    true if one has, and for a few others. The keys have the same types on both sides; nulls are
    equal."""
    bit = F.pmod(F.xxhash64(*keys), F.lit(BITS))
    word, place = F.shiftright(bit, 6), bit.bitwiseAND(F.lit(63)).cast("int")
    words = wanted.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("_bits"))
    return (rows.withColumn("_at", word).join(F.broadcast(words), F.col("_at") == F.col("_word"),
                                              "left")
            .withColumn("_possible", F.coalesce(F.getbit("_bits", place) == 1, F.lit(False)))
            .drop("_at", "_word", "_bits"))


def possible(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """The rows whose ``keys`` are in ``wanted``, and a few others."""
    return with_possible(rows, wanted, *keys).where("_possible").drop("_possible")
