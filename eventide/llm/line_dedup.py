"""Removing lines that repeat an earlier line, exactly or up to a few edits.

Equal lines are found by a 128-bit hash. Near copies may differ by one edit for every 20
characters of the shorter line, up to two; below 20 characters only equal lines count. Every line
is cut into one segment more than the edits allowed. If two lines are that close, one segment of
the shorter is unchanged in the longer, near its own place; so the segments are indexed by length
and number, and each line probes the index with the few substrings that can match. Every line that
shares a segment is compared with the earliest such line first, and only what that leaves open is
paired with further lines. Pairs are verified by an edit distance that keeps one bit for each
diagonal of the band. All of it uses Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.key_filter import possible, with_possible
from eventide.llm.stored import packed, stored, unpacked
from eventide.sources.tables import read_table

EDITS = 2
#: Characters that a line needs for each edit allowed.
EDIT_CHARS = 20
BLANKS = " \t\v\f\r"
#: Stands for a missing document id, after all others.
NO_ID = (1 << 63) - 1
#: Characters after which a hopeless comparison ends.
FIRST_LOOK = 12
#: Symbols whose counts tell lines apart.
COUNTED = string.ascii_lowercase + string.digits


def lines_of(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line_no, line, id, id2, place`` of every line that is not blank:
    numbered from 0, without blanks at either end, with two hashes of its content and one number
    that orders lines by document id and line number."""
    place = (F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).cast("decimal(20,0)")
             * F.lit(1 << 31).cast("decimal(10,0)") + F.col("line_no"))
    return (documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .withColumn("line", F.trim("line", F.lit(BLANKS)))
            .where("line != ''")
            .withColumn("id", F.xxhash64("line"))
            .withColumn("id2", F.xxhash64(F.lit("line"), "line"))
            .withColumn("place", place.cast("decimal(38,0)")))


def letter_counts(line: str) -> Column:
    """How often letters and digits occur in a line, modulo 32: 5 bits each, 12 to a number."""
    packed = []
    for low in range(0, len(COUNTED), 12):
        counts = F.lit(0).cast("long")
        for letter in COUNTED[low:low + 12]:  # of one byte each, so bytes can be counted
            n = F.octet_length(line) - F.octet_length(F.replace(F.col(line), F.lit(letter)))
            counts = F.shiftleft(counts, 5).bitwiseOR(n.bitwiseAND(F.lit(31)).cast("long"))
        packed.append(counts)
    return F.array(*packed)


def letters_apart(a: str, b: str) -> Column:
    """The least sum of differences that two lines' letter counts allow. A replacement adds at
    most 2 to it, an insertion or deletion 1."""
    total = F.lit(0)
    for i in range(len(COUNTED)):
        at, shift = divmod(i, 12)
        up = (F.shiftright(F.get(a, F.lit(at)), 5 * shift)
              - F.shiftright(F.get(b, F.lit(at)), 5 * shift)).bitwiseAND(F.lit(31))
        total = total + F.least(up, 32 - up)
    return total


def allowed_edits(edits: int) -> Column:
    """How many edits may lie between a line and an ``other_`` line."""
    shorter = F.least("length", "other_length")
    return F.least(F.floor(shorter / EDIT_CHARS).cast("int"), F.lit(edits))


def may_be_close(edits: int) -> Column:
    """Whether lengths and letter counts allow a line and an ``other_`` line to be close."""
    return (letters_apart("letters", "other_letters")
            <= 2 * allowed_edits(edits) - F.abs(F.col("length") - F.col("other_length")))


def segment_keys(edits: int) -> list[Column]:
    """Hashes of the ``edits + 1`` segments of a line, and of all other substrings by which it
    probes for lines of its own length or up to ``edits`` characters shorter. The lowest bit
    marks the line's own segments."""
    length, parts, keys = F.col("length"), edits + 1, []
    for shorter in range(edits + 1):
        total = length - shorter
        base = F.floor(total / parts).cast("int")
        longer_from = parts - total % parts  # the last segments are one longer
        for i in range(parts):
            start = base * i + F.greatest(F.lit(i) - longer_from, F.lit(0)) + 1
            size = base + F.when(F.lit(i) >= longer_from, 1).otherwise(0)
            low = max(-i, shorter - (edits - i))
            high = min(i, shorter + (edits - i))
            for move in range(low, high + 1):
                key = F.xxhash64(F.lit(parts), total, F.lit(i),
                                 F.substring("line", start + move, size))
                own = int(shorter == 0 and move == 0)
                keys.append(F.shiftleft(key, 1).bitwiseOR(F.lit(own).cast("long")))
    return keys


def with_segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """The lines with their ``length`` and ``keys``: the segment keys for each number of edits that
    may lie between the line and one of its length or shorter."""
    keys, first, count = [], F.lit(1), F.lit(0)
    for e in range(1, edits + 1):
        found = segment_keys(e)
        most = (e + 1) * EDIT_CHARS - 1 + e if e < edits else (1 << 31) - 1
        first = first + F.when(F.col("length") > most, len(found)).otherwise(0)
        count = count + F.when(F.col("length").between(e * EDIT_CHARS, most), len(found)
                               ).otherwise(0)
        keys += found
    # Not within a condition: there, Spark would compute the common parts of the keys anew.
    return (lines.withColumn("length", F.length("line"))
            .withColumn("keys", F.slice(F.array(*keys), first, count)))


def by_segment(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """A row for each of the lines' ``keys``: the columns, the ``key``, and whether it is of an
    ``own`` segment."""
    return (lines.select(*columns, F.explode("keys").alias("key"))
            .withColumn("own", F.col("key").bitwiseAND(F.lit(1).cast("long")) == 1)
            .withColumn("key", F.shiftright("key", 1)))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def without_common_start(pair: Column) -> Column:
    """The strings ``a`` and ``b`` of a struct without what both begin with. Its length is found
    in doubling steps, largest first."""
    a, b = pair["a"], pair["b"]
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(31))])
    least = F.least(F.length(a), F.length(b))
    common = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (step <= least - at) & (F.substring(a, at + 1, step) == F.substring(b, at + 1, step)),
        at + step).otherwise(at))
    return let(common, lambda n: F.struct(F.substring(a, n + 1, F.length(a)).alias("a"),
                                          F.substring(b, n + 1, F.length(b)).alias("b")))


def within_edits(a: Column, b: Column, edits: int, allowed: Column | None = None) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions or replacements apart, or at
    most ``allowed``, which may be less.

    What both begin and end with is cut off first. Then state ``e`` holds a bit for each diagonal
    of the band that is reached with at most ``e`` edits, and one character of ``b`` moves all
    diagonals at once.
    """
    width, mask = 2 * edits + 1, (1 << (2 * edits + 1)) - 1
    most = F.lit(edits) if allowed is None else allowed

    def compare(pair: Column) -> Column:
        x, y = pair["a"], pair["b"]
        reached = [sum(1 << (edits + i) for i in range(e + 1)) for e in range(edits + 1)]
        first = F.struct(F.split(x, "").alias("a"), F.split(y, "").alias("b"),
                         *[F.lit(r).alias(f"r{e}") for e, r in enumerate(reached)])

        def step(state: Column, j: Column) -> Column:
            char = F.get(state["b"], j)
            same = F.lit(0)
            for d in range(width):
                same = same + F.when(F.get(state["a"], j + (d - edits)) == char, 1 << d
                                     ).otherwise(0)
            after = [state["r0"].bitwiseAND(same)]
            for e in range(1, edits + 1):
                less = state[f"r{e - 1}"]
                after.append(state[f"r{e}"].bitwiseAND(same).bitwiseOR(less)
                             .bitwiseOR(F.shiftright(less, 1))
                             .bitwiseOR(F.shiftleft(after[-1], 1).bitwiseAND(F.lit(mask))))
            return F.struct(state["a"].alias("a"), state["b"].alias("b"),
                            *[r.alias(f"r{e}") for e, r in enumerate(after)])

        apart = F.length(x) - F.length(y)
        final = F.element_at(F.array(*[F.lit(1 << d) for d in range(width)]),
                             F.least(F.greatest(apart + edits + 1, F.lit(1)), F.lit(width)))

        def places(low: int | Column, high: Column) -> Column:
            return F.when(high > low, F.sequence(F.lit(low), high - 1)).otherwise(
                F.array().cast("array<int>"))

        def rest_of(state: Column) -> Column:
            alive = state[f"r{edits}"] != 0
            left = F.when(alive, places(FIRST_LOOK, F.length(y))).otherwise(
                F.array().cast("array<int>"))
            return F.aggregate(left, state, step, lambda end: F.get(F.array(
                *[end[f"r{e}"] for e in range(edits + 1)]), most).bitwiseAND(final) != 0)

        look = F.aggregate(places(0, F.least(F.length(y), F.lit(FIRST_LOOK))), first, step)
        return F.when(F.abs(apart) > edits, False).otherwise(
            let(look, rest_of))

    pair = F.struct(a.alias("a"), b.alias("b"))
    return let(let(let(pair, without_common_start), lambda rest: let(F.struct(
        F.reverse(rest["a"]).alias("a"), F.reverse(rest["b"]).alias("b")),
        without_common_start)), compare)


def close_pairs(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """``id, id2`` of every line of ``pairs (id, earlier)`` that is a near copy of the earlier line.
    Pairs take long to compare, so they are dealt out evenly."""
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = texts.select("id", "line", "length", "letters")
    others = lines.select(*[F.col(c).alias(f"other_{c}") for c in lines.columns])
    return (pairs.repartition(tasks, "id", "earlier").distinct()
            .join(lines, "id").join(others, F.col("earlier") == F.col("other_id"))
            .where(may_be_close(edits))
            .where(within_edits(F.col("line"), F.col("other_line"), edits, allowed_edits(edits)))
            .select("id", F.xxhash64(F.lit("line"), "line").alias("id2")).distinct())


def meeting_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``id, line, first`` of the lines that share a segment with a different line. ``lines`` has
    ``row, id, place, text_hash, keys``; equal lines may stand in it many times.

    No pairs are made to find them: a key matters if it has two different lines and is the segment
    of one. Only numbers of keys and rows are shuffled for that.
    """
    met = (by_segment(lines, "id").groupBy("key")
           .agg(F.min("id").alias("least"), F.max("id").alias("most"), F.max("own").alias("own"))
           .where("least != most AND own"))
    shared = stored(met.select("key"), "shared-segments")
    rows = stored(possible(by_segment(lines, "row").drop("own"), shared, "key")
                  .join(shared, "key", "left_semi").select("row").distinct(), "meeting-rows")
    found = stored(possible(lines.select("row", "id", "place", "text_hash"), rows, "row")
                   .join(rows, "row", "left_semi"), "meeting-lines")
    holders = stored(found.select(F.col("text_hash").alias("_hash")).distinct(), "line-holders")
    texts = possible(documents.withColumn("_hash", F.xxhash64("text")), holders, "_hash"
                     ).join(holders, "_hash", "left_semi")
    return (possible(lines_of(texts), found, "id", "place")
            .join(found.select("id", "place"), ["id", "place"], "left_semi")
            .groupBy("id", "line").agg(F.min("place").alias("first")))


def near_copies(texts: DataFrame, edits: int) -> DataFrame:
    """``id, id2`` of every line that is a near copy of a different line with an earlier first
    place. ``texts`` has ``id, line, first`` of each line once.

    Every line is first compared with the earliest line that shares a segment with it, which
    settles large families of near copies in as many comparisons as there are lines. Only what
    is still open then meets all earlier lines that share a segment and have like letter counts.
    """
    texts = stored(with_segment_keys(texts, edits).withColumn("letters", letter_counts("line")),
                   "line-texts")
    members = by_segment(texts, "id", "first").drop("own")
    earliest = stored(members.groupBy("key").agg(F.min(F.struct("first", "id")).alias("least"),
                                                 F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("key", F.col("least.id").alias("earlier")),
                      "earliest-lines")
    settled = stored(close_pairs(members.join(earliest, "key").where("id != earlier")
                                 .select("id", "earlier"), texts, edits), "settled-lines")
    open_ = texts.join(settled.select("id", F.lit(True).alias("settled")).distinct(), "id",
                       "left").select(
        "id", "first", "length", "letters", "keys", F.col("settled").isNull().alias("open"))
    columns = [c for c in open_.columns if c != "keys"]
    index = by_segment(open_, *[F.col(c).alias(f"other_{c}") for c in columns]).where("own"
                                                                                 ).drop("own")
    probes = by_segment(open_, *columns).drop("own")
    later = F.col("first") > F.col("other_first")
    # Lines of equal length probe for each other, so the later one's probe is enough.
    wanted = F.when(later, F.col("open")).otherwise(
        F.col("other_open") & (F.col("length") != F.col("other_length")))
    pairs = (probes.join(index, (probes["key"] == index["key"])
                         & (F.col("id") != F.col("other_id")) & wanted & may_be_close(edits))
             .select(F.when(later, F.col("id")).otherwise(F.col("other_id")).alias("id"),
                     F.when(later, F.col("other_id")).otherwise(F.col("id")).alias("earlier")))
    return settled.union(close_pairs(pairs, texts, edits))


def repeated_lines(documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """Lines to remove from each document: ``doc_id, text_hash, removed`` (sorted numbers).

    Of equal lines the first stays, by document id and line number; a line that is a near copy
    of a line with an earlier first place goes, too. Near copies are at most ``edits`` apart, and
    at most one for every 20 characters of the shorter line. Blank lines always stay. Rows that
    share an id count as one document; a null id comes last.
    """
    documents = documents.select("doc_id", "text")
    lines = stored(with_segment_keys(lines_of(documents), edits).drop("line")
                   .withColumn("row", F.monotonically_increasing_id()), "lines")
    repeated = stored(lines.groupBy("id", "id2")
                      .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-lines")
    near = near_copies(meeting_lines(documents, lines), edits)
    marked = stored(repeated.join(near.distinct().withColumn("near", F.lit(True)), ["id", "id2"],
                                  "full"), "marked-lines")
    gone = (possible(lines.drop("keys", "length", "row"), marked, "id", "id2")
            .join(marked, ["id", "id2"]).where("near OR place != first"))
    return (gone.groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_set("line_no")).alias("removed")))


def with_removed(documents: DataFrame, removed: DataFrame) -> DataFrame:
    """Documents, which have the hash of their text in ``_text_hash``, with the line numbers to
    remove in column ``_removed`` (null for none) in place of that hash."""
    gone = removed.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                          F.col("removed").alias("_removed"))
    return documents.join(gone, documents["doc_id"].eqNullSafe(gone["_id"])
                          & (documents["_text_hash"] == gone["_hash"]), "left"
                          ).drop("_id", "_hash", "_text_hash")


def without_repeated_lines(documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """The documents, all columns kept, with repeated lines taken out of ``text``. A document
    whose lines all go has an empty text; a null text stays null."""
    rows = packed(documents, "doc_id", "text")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    removed = stored(repeated_lines(documents, edits), "removed-lines")
    rows = with_possible(rows.withColumn("_text_hash", F.xxhash64("text")),
                         removed.withColumnRenamed("text_hash", "_text_hash"), "_text_hash")
    cleaned = with_removed(rows.where("_possible"), removed).withColumn("text", text)
    return unpacked(rows.where("NOT _possible").select("doc_id", "text", "kept")
                    .unionByName(cleaned.select("doc_id", "text", "kept")),
                    documents, "doc_id", "text")


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated lines of every document: ``doc_id, n_lines, n_removed, removed``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sizes = documents.select("doc_id", F.xxhash64("text").alias("_text_hash"), F.when(
        F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"))
    return with_removed(sizes, repeated_lines(documents)).select(
        "doc_id", "n_lines", F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("_removed", F.array().cast("array<int>")).alias("removed"))
