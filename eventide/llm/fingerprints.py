"""Document fingerprints by winnowing.

Every pair of neighbouring words gets a hash, rolled up from the hashes of its words. Of every two
neighbouring hashes the lesser is chosen, the right one of equals, together with its position.
So any passage of three words that two texts share puts at least one common hash into both
fingerprints, and half of a short text is enough to find it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

GRAM = 2
WINDOW = 2
#: A choice is one number: 32 bits of hash above 31 bits that fall as the position rises.
PLACE_BITS = 31
LAST_PLACE = (1 << PLACE_BITS) - 1
#: Id that stands for a missing one, after all others.
NO_ID = (1 << 63) - 1


def _shifted(a: str, by: int) -> Column:
    return F.slice(a, by + 1, F.greatest(F.size(a) - by, F.lit(0)))


def with_choices(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the winnowed hashes of column ``text`` as an array ``name`` of choices, in order of
    position. A single word is a run of its own; an empty text has none."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    df = df.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    df = df.withColumn("_words", F.col(name))
    for shift in range(1, GRAM):  # hashes of 2, 3, ... words
        df = df.withColumn(name, F.zip_with(name, _shifted("_words", shift),
                                            lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn(name, F.slice(name, 1, _runs("_words", GRAM)))
    df = df.withColumn(name, F.transform(name, lambda h, i: F.shiftleft(
        h.bitwiseAND(F.lit(0xFFFFFFFF)), PLACE_BITS).bitwiseOR(F.lit(LAST_PLACE) - i)))
    df = df.withColumn("_runs", F.size(name))
    shift = 1
    while shift < WINDOW:  # least of 2, 4, ... neighbours; least() passes over nulls
        df = df.withColumn(name, F.zip_with(name, _shifted(name, shift),
                                            lambda a, b: F.least(a, b)))
        shift *= 2
    windows = F.when(F.col("_runs") == 0, 0).otherwise(
        F.greatest(F.col("_runs") - (WINDOW - 1), F.lit(1)))
    return (df.withColumn(name, F.array_distinct(F.slice(name, 1, windows)))
            .drop("_words", "_runs"))


def _runs(words: str, length: int) -> Column:
    return F.when(F.size(words) == 0, 0).otherwise(
        F.greatest(F.size(words) - (length - 1), F.lit(1)))


def hashes(choices: str) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(choices, lambda c: F.shiftright(c, PLACE_BITS)))


def as_text(choices: str) -> Column:
    """A fingerprint as text: ``hash@position`` in hexadecimal and decimal, blank-separated;
    positions count words from 0."""
    return F.array_join(F.transform(choices, lambda c: F.concat(
        F.lower(F.hex(F.shiftright(c, PLACE_BITS))), F.lit("@"),
        (F.lit(LAST_PLACE) - c.bitwiseAND(F.lit(LAST_PLACE))).cast("string"))), " ")


def likeness(a: str, b: str) -> Column:
    """Shared hashes of two sets as a part of all their hashes; 1 for two empty sets."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def add_fingerprint(documents: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the whole ``text`` as text column ``name`` (replaced if present);
    a null text counts as empty."""
    filled = documents.withColumn("_text", F.coalesce("text", F.lit("")))
    return (with_choices(filled, "_text", "_choices").withColumn(name, as_text("_choices"))
            .drop("_text", "_choices"))


def with_successor_rows(rows: DataFrame, blocks: int) -> DataFrame:
    """Deal rows with a column ``key`` to blocks of consecutive keys, each closed by copies of
    the rows that follow it, marked in column ``after``; the first rows also follow the last.

    The borders are approximate quantiles, one number per block. They occur in the data, so no
    block is empty.
    """
    shares = [i / blocks for i in range(1, blocks)]
    found = rows.agg(F.min("key"), F.percentile_approx("key", [0.0, *shares],
                                                       max(10_000, 10 * blocks))).first()
    borders = sorted({found[0], *found[1]}) if found[0] is not None else [0]
    steps = [1 << i for i in reversed(range(len(borders).bit_length()))]
    held = F.lit(borders).cast("array<bigint>")
    block = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(borders)) & (F.get(held, at + step - 1) <= F.col("key")),
        at + step).otherwise(at))
    placed = rows.withColumn("block", block)
    starts = F.get(held, F.col("block") - 1) == F.col("key")
    before = F.when(F.col("block") == 1, len(borders)).otherwise(F.col("block") - 1)
    place = F.struct(F.col("block").alias("block"), F.lit(False).alias("after"))
    follows = F.struct(before.alias("block"), F.lit(True).alias("after"))
    return (placed.withColumn("_at", F.explode(F.when(starts, F.array(place, follows))
                                               .otherwise(F.array(place))))
            .drop("block").select("*", "_at.block", "_at.after").drop("_at"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text ends in the beginning of the next document by id instead of its own last
    half. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; the last two are the likeness to the edited text and to the next
    document. Rows that share an id follow each other in the order of their texts' hashes.
    """
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"))
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (with_successor_rows(rows, blocks)
               .withColumn("tie", F.xxhash64("text")))
    in_order = Window.partitionBy("block").orderBy("after", "key", "tie")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    df = (ordered.withColumn("next_text", F.lead("text").over(in_order))
          .withColumn("n_chars", F.length("text").cast("long"))
          .withColumn("edited", F.concat(
              F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
              F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)))
          .drop("next_text"))
    df = with_choices(with_choices(df, "text", "own"), "edited", "changed")
    df = df.withColumn("own_set", hashes("own")).withColumn("changed_set", hashes("changed"))
    df = df.withColumn("next_set", F.lead("own_set").over(in_order))
    return df.where(~F.col("after")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own_set", "changed_set").alias("near_edited"),
        likeness("own_set", "next_set").alias("near_next"))
