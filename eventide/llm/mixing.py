"""Mixing sources to target weights by a low-discrepancy schedule.

The documents of each source are laid end to end in a shuffled order and cut into blocks of
equally many words. The mix is a sequence of slots. Slot ``t`` belongs to the source whose share
of all needed slots holds the point ``t / golden ratio`` modulo 1, so every stretch of the mix is
close to the target weights. The slots of a source are ranked and take its blocks in turn,
from the start again once all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.packing import WORD, word_count
from eventide.llm.stored import packed, stored, unpacked
from eventide.sources.tables import read_table

#: Points are whole numbers on a circle. Circle and step are neighbouring Fibonacci numbers, whose
#: ratio is the golden one, so points are exact and none comes twice.
CIRCLE, STEP = 956_722_026_041, 591_286_729_879
#: Slot numbers are multiplied in two halves, which keeps products below 2**63.
HALF = 1 << 20
#: Parts of a source's shuffled order that are summed separately.
PARTS = 4096
#: Slots that are ranked together.
STRETCH = 1 << 16
#: Length of the parts of the circle in which points find their source.
CELL = CIRCLE // 1024 + 1


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float,
                   most: float) -> DataFrame:
    """Target words of each source: ``source, source_no, source_size, target``.

    Sources in code-point order, null last, get ``weights`` in turn. Together they share
    ``total_share`` times all words, but none gets over ``most`` times its own size; what it
    cannot take is shared by the others by weight. A source is full when its limit for each unit
    of weight is below the level that the rest would reach, so one pass in the order of those
    limits settles all. There is one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.get(F.lit(list(weights)), F.col("source_no")
                                          % len(weights)).cast("double"))
              .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(total_share))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    reached = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    return (totals.withColumn("level", level)
            .withColumn("level", F.max(reached).over(everything))
            .select("source", "source_no", "source_size", F.least(
                F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
                .alias("target")))


def needed_slots(block: int) -> Column:
    """How many slots fill a source's target: all blocks of every whole round, the last of them
    shorter, and those of the round that the target ends in."""
    size, target = F.col("source_size"), F.round("target").cast("long")
    rounds = F.floor(target / size)
    return F.when(target > 0, rounds * F.ceil(size / block)
                  + F.ceil((target - rounds * size) / block)).otherwise(0).cast("long")


def scheduled_slots(targets: DataFrame, block: int) -> DataFrame:
    """The source of every slot and the slot's rank within it: ``slot, source_no, rank``.

    A source's share of the unit interval is its part of all needed slots. Points that advance by
    the golden ratio come back to a share of width ``w`` after less than ``2 / w`` steps, so twice
    the needed slots give every source, however small, all that it needs.
    """
    spark = targets.sparkSession
    needs = targets.select("source_no", needed_slots(block).alias("need")).where("need > 0")
    total = needs.agg(F.coalesce(F.sum("need"), F.lit(0))).first()[0]
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    low = F.coalesce(F.sum("need").over(before), F.lit(0)) / F.lit(max(total, 1))
    starts = (needs.withColumn("point", F.floor(low * CIRCLE))
              .withColumn("next", F.lead("point", 1, CIRCLE).over(Window.orderBy("source_no")))
              # A source is named again at the start of every cell that it reaches into.
              .withColumn("cell", F.explode(F.sequence(
                  F.floor(F.col("point") / CELL), F.floor((F.col("next") - 1) / CELL))))
              .select("cell", F.greatest("point", F.col("cell") * CELL).alias("point"),
                      F.lit(-1).cast("long").alias("slot"), "source_no"))
    high, rest = F.floor(F.col("slot") / HALF), F.col("slot") % HALF
    slots = (spark.range(0, 2 * total + 2).withColumnRenamed("id", "slot")
             .withColumn("point", (high * (HALF * STEP % CIRCLE) + rest * STEP) % CIRCLE)
             .select(F.floor(F.col("point") / CELL).alias("cell"), "point", "slot",
                     F.lit(None).cast("int").alias("source_no")))
    upto = Window.partitionBy("cell").orderBy("point", "slot")
    placed = (starts.union(slots)
              .withColumn("source_no", F.last("source_no", ignorenulls=True).over(upto))
              .where("slot >= 0")
              .select("slot", "source_no", F.floor(F.col("slot") / STRETCH).alias("stretch")))
    earlier = (Window.partitionBy("source_no").orderBy("stretch")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (placed.groupBy("source_no", "stretch").agg(F.count(F.lit(1)).alias("n"))
               .select("source_no", "stretch",
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    here = Window.partitionBy("source_no", "stretch").orderBy("slot")
    return (placed.withColumn("place", F.row_number().over(here) - 1)
            .join(offsets, ["source_no", "stretch"])
            .select("slot", "source_no", (F.col("offset") + F.col("place")).alias("rank")))


def laid_out(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Each document's place in the shuffled order of its source: adds ``position`` (words before
    it), ``part`` and ``place`` (which together tell repeated rows apart) to the sizes and
    targets."""
    known = targets.withColumnRenamed("source", "_source")
    rows = (sizes.join(known, sizes["source"].eqNullSafe(known["_source"])).drop("_source")
            .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("part", F.pmod(F.shiftrightunsigned("order", 40), F.lit(PARTS))))
    earlier = (Window.partitionBy("source_no").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (rows.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
               .select("source_no", "part",
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    here = Window.partitionBy("source_no", "part").orderBy("order", "doc_id", "size")
    return (rows.withColumn("place", F.row_number().over(here))
            .withColumn("within", F.coalesce(F.sum("size").over(
                here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .join(offsets, ["source_no", "part"])
            .withColumn("position", F.col("offset") + F.col("within"))
            .drop("offset", "within", "order"))


def mixture(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total_share: float = 1.5,
            most: float = 2.0, block: int = 256, seed: int = 7) -> DataFrame:
    """The mix of documents given as ``doc_id, source, size`` (in words).

    Returns the pieces of documents that the mix takes, at least one row per document, with the
    columns of ``sizes`` and ``source_size, target, part, place, slot, round, start, words``. A
    piece covers ``words`` words from ``start`` on and stands in slot ``slot``; ``round`` counts
    how often the source had been used up before. A document that is not taken has rows without a
    slot and with 0 words. ``part`` and ``place`` tell rows with the same id and source apart. The
    same input and seed give the same mix.
    """
    targets = stored(source_targets(sizes, weights, total_share, most), "mix-targets")
    first = F.floor(F.col("position") / block)
    last = F.floor((F.col("position") + F.greatest(F.col("size"), F.lit(1)) - 1) / block)
    pieces = (laid_out(sizes, targets, seed)
              .withColumn("block", F.explode(F.sequence(first, last)))
              .withColumn("start", F.greatest(F.col("block") * block - F.col("position"),
                                              F.lit(0)))
              .withColumn("end", F.least((F.col("block") + 1) * block - F.col("position"),
                                         F.col("size"))))
    blocks = F.greatest(F.ceil(F.col("source_size") / block), F.lit(1))
    before = F.floor(F.col("rank") / blocks) * F.col("source_size")
    taken = (scheduled_slots(targets, block)
             .join(targets.select("source_no", "source_size", "target"), "source_no")
             .withColumn("block", F.col("rank") % blocks)
             .withColumn("wanted", F.round("target") - before - F.col("block") * block)
             .where("wanted > 0").select("slot", "source_no", "block", "wanted", F.floor(
                 F.col("rank") / blocks).cast("int").alias("round")))
    end = F.least(F.col("end"), F.col("block") * block - F.col("position") + F.col("wanted"))
    words = F.greatest(F.coalesce(end - F.col("start"), F.lit(0)), F.lit(0)).cast("long")
    return (pieces.join(taken, ["source_no", "block"], "left")
            .select(*sizes.columns, "source_size", "target", "part", "place", "slot", "round",
                    "start", F.when(F.col("slot").isNull(), 0).otherwise(words).alias("words")))


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, text_hash, size`` of documents, stored so that texts are read once."""
    return stored(documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                                   word_count().alias("size")), "mix-sizes")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, with all their columns: a row for each time that the mix takes a
    document. The one at the end of a source's share is cut there, between words. Documents
    without words are left out.

    Rows are dealt out and sorted by the first slot of each, so every stretch of the result is
    mixed like the whole."""
    spans = (mixture(document_sizes(documents)).where("words > 0")
             .groupBy("doc_id", "text_hash", "source", "size", "part", "place", "round")
             .agg(F.min("start").alias("_start"), F.sum("words").alias("_words"),
                  F.min("slot").alias("_slot")))
    # Rows that repeat an id and a text are numbered on both sides and meet one to one. One key for
    # numbering and joining moves every text once only.
    copies = Window.partitionBy("doc_id", "text_hash", "source").orderBy("part", "place")
    spans = (spans.withColumn("_copy", F.dense_rank().over(copies))
             .groupBy(F.struct("doc_id", F.coalesce("text_hash", F.lit(0)).alias("_hash"),
                               "source").alias("_key"))
             .agg(F.collect_list(F.struct("_copy", "size", "_start", "_words", "_slot"))
                  .alias("_spans")))
    rows = (packed(documents, "doc_id", "text", "source").withColumn("_hash", F.xxhash64("text"))
            .withColumn("_key", F.struct("doc_id", "_hash", "source"))
            .withColumn("_no", F.row_number().over(
                Window.partitionBy("_key").orderBy(F.lit(0)))))
    own = F.filter("_spans", lambda span: span["_copy"] == F.col("_no"))
    taken = rows.join(spans, "_key").select("doc_id", "text", "source", "kept", F.inline(own))
    words = F.regexp_extract_all("text", F.lit(f"{WORD}[\\x20\\x09-\\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(words, F.col("_start").cast("int") + 1,
                                F.col("_words").cast("int")), "")
    mixed = (taken.withColumn("text", F.when(F.col("_words") == F.col("size"), F.col("text"))
                              .otherwise(part))
             .repartitionByRange("_slot").sortWithinPartitions("_slot"))
    return unpacked(mixed, documents, "doc_id", "text", "source")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes: ``doc_id, size, source_size, target,
    taken``, where ``source_size`` and ``target`` are those of its source and repeated words
    count each time."""
    mix = mixture(document_sizes(read_table(spark, data_dir, "documents")))
    return (mix.groupBy("doc_id", "source", "size", "source_size", "target", "part", "place")
            .agg(F.sum("words").cast("long").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
