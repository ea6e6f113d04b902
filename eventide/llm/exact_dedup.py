"""Exact deduplication by sorting content.

Sampled splitters deal the texts, without their white space, to ranges; inside a range an
external sort puts equal texts next to each other, and neighbours are compared in full. Each run
of equal texts keeps the ids of its rows. A text that very many documents share is spread over
several ranges; the runs that this makes are few, and their texts are compared once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.stored import stored
from eventide.sources.tables import read_table

#: Copies of one text that a range holds, at least, and the most texts that can be spread.
COPIES, SPREAD = 1000, 100_000
BLANKS = r"[\x20\x09-\x0D]+"


def order_hash(content: Column) -> Column:
    """A number that spreads texts with a common beginning over ranges. It need not be unique."""
    return F.xxhash64(content)


def runs_of_equal_texts(documents: DataFrame, copies: int) -> DataFrame:
    """Sort and compare the texts: ``lead, order, part, rows, best, n, text_sha256, content`` of
    each run of equal ones. ``content`` is null unless the text is spread over parts."""
    content = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, "")
    texts = (documents.select(F.struct(F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                                       F.bitwise_not("doc_id").alias("id")).alias("row"),
                              content.alias("content"))
             .withColumn("order", order_hash(F.col("content"))))
    # Fewer than SPREAD texts can each have more than that part of all rows, so the table of
    # them has a bounded size.
    copies = max(copies, -(-documents.count() // SPREAD))
    frequent = stored(texts.groupBy("order").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") > copies)
                      .select("order", F.ceil(F.col("n") / copies).alias("parts")),
                      "frequent-texts")
    part = F.pmod(F.xxhash64("row"), F.col("parts"))  # null for all other texts
    return (texts.join(F.broadcast(frequent), "order", "left")
            .select(F.substring("content", 1, 16).alias("lead"), "order", part.alias("part"),
                    "content", "row")
            .repartitionByRange("lead", "order", "part")
            .groupBy("lead", "order", "part", "content")
            .agg(F.collect_list("row").alias("rows"), F.max("row").alias("best"),
                 F.count(F.lit(1)).alias("n"))
            .withColumn("text_sha256", F.sha2("content", 256))
            .withColumn("content", F.when(F.col("part").isNotNull(), F.col("content"))))


def equal_texts(documents: DataFrame, copies: int = COPIES) -> DataFrame:
    """Groups of documents whose texts are equal after deleting blanks, tabs and line ends.

    Takes ``doc_id, text`` and returns a row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. The row with the most characters in its original text stays, the smallest id
    among equals. A null text counts as empty, and a null id comes after all others. Of rows
    that repeat both id and text, one stays. A text with more than ``copies`` copies is spread.
    """
    runs = stored(runs_of_equal_texts(documents.select("doc_id", "text"), copies)
                  .withColumn("run", F.monotonically_increasing_id()), "equal-texts")
    joined = (runs.where("part IS NOT NULL").groupBy("content")
              .agg(F.max("best").alias("whole_best"), F.sum("n").alias("whole_n"),
                   F.collect_list("run").alias("runs"))
              .select(F.explode("runs").alias("run"), "whole_best", "whole_n"))
    keep = F.coalesce("whole_best", "best")
    stays = F.when(keep == F.col("best"), F.array_position("rows", F.col("best")) - 1)
    return (runs.drop("content").join(joined, "run", "left")
            .select(F.posexplode("rows").alias("at", "row"), keep.alias("keep"), "text_sha256",
                    F.coalesce("whole_n", "n").alias("group_size"), stays.alias("stays"))
            .select(F.bitwise_not("row.id").alias("doc_id"),
                    F.bitwise_not("keep.id").alias("keep_id"), "group_size",
                    F.col("at").eqNullSafe(F.col("stays")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether the document stays."""
    return equal_texts(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH rows AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY text_sha256
                                 ORDER BY chars DESC, doc_id NULLS LAST) AS place
    FROM rows
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY place) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       place = 1 AS kept, text_sha256
FROM ranked
"""
