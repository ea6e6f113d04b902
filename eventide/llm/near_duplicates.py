"""Near duplicates: all pairs of texts whose sets of five-word runs have a Jaccard similarity of
at least 0.8, found with a MinHash LSH forest and verified exactly.

1. Every text gets its set of runs, a digest of the set and a MinHash signature. Texts with the
   same set are copies and go on as one.
2. The signature is cut into the keys of 16 prefix trees. Two sets meet in a tree if they share a
   prefix. Its length is the same for all sets: the greatest at which a pair at the threshold
   meets in some tree with the wanted probability.
3. Sets that meet are grouped around leaders by the similarity of their signatures. A set within
   the threshold of a leader needs no group of its own, and leaders link to whatever could, by
   the triangle inequality, be near to such a set. So near pairs end up connected without listing
   all pairs.
4. The connected sets are compared exactly, block by block, which gives each text its number of
   links and the final classes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventide.functions import ship_with_tasks
from eventide.llm.key_filter import possible, with_possible
from eventide.llm.shingles import shingles
from eventide.llm.stored import packed, stored, unpacked
from eventide.operators.graph import connected_components
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

TREES, LEVELS = 16, 6
HASHES = TREES * LEVELS
THRESHOLD, RECALL = 0.8, 0.995
#: What signatures may be off by, about 2.5 standard deviations.
SLACK = 0.1
#: Sets that are grouped around leaders in one task, and compared in one task.
BUCKET, BLOCK = 4000, 400
#: Runs of words in one block, and columns of one comparison.
BLOCK_RUNS, COLUMNS = 2_000_000, 20_000
#: Id that stands for a missing one, after all others.
NO_ID = (1 << 63) - 1

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
_TERMS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """Levels two sets must share in a tree: as many as leave a pair at the threshold the wanted
    chance to meet in one of the trees."""
    levels = LEVELS
    while levels > 1 and 1 - (1 - threshold ** levels) ** TREES < recall:
        levels -= 1
    return levels


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures, a row of 32-bit numbers for each set; none may be empty."""
    flat = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), HASHES), "<u4")
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((flat * _FACTORS[k] + _TERMS[k]) >> np.uint64(32), starts)
    return out


def text_features(documents: DataFrame) -> DataFrame:
    """``key, text_hash, set_id, n_runs, signature`` of every document."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            start = 0
            while start < len(batch):
                sets, end, size = [], start, 0
                while end < len(batch) and size < 500_000:
                    sets.append(shingles(batch["text"].iloc[end]))
                    size += len(sets[-1])
                    end += 1
                signed = iter(signatures([s for s in sets if len(s)]) if size else [])
                part = batch[["key", "text_hash"]].iloc[start:end]
                yield part.assign(
                    set_id=[hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    n_runs=[len(s) for s in sets],
                    signature=[next(signed).tobytes() if len(s) else None for s in sets])
                start = end

    return (documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                             F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"), "text")
            .mapInPandas(describe, "key long, text_hash long, set_id binary, n_runs int, "
                                   "signature binary"))


def leader_links(link: float, covered: float = THRESHOLD):
    """A function that groups the sets of one bucket around leaders. Whatever has a similarity of
    ``link`` to the same leader is connected; every set gets one link ``a, b`` to the first set of
    what it is connected to. ``leads`` marks leaders. A set with a similarity of ``covered`` to a
    leader does not become one."""

    def group(sets: pd.DataFrame) -> pd.DataFrame:
        sets = sets.sort_values("set_id")
        signed = np.frombuffer(b"".join(sets["signature"]), "<u4").reshape(len(sets), HASHES)
        group_of, leads = np.arange(len(sets)), np.zeros(len(sets), bool)
        open_ = np.ones(len(sets), bool)
        while open_.any():
            leader = int(open_.argmax())
            near = (signed == signed[leader]).mean(1)
            open_ &= near < covered
            open_[leader], leads[leader] = False, True
            joined = np.unique(group_of[near >= link])
            group_of[np.isin(group_of, joined)] = joined[0]
        ids = sets["set_id"].to_numpy()
        return pd.DataFrame({"a": ids[group_of], "b": ids, "leads": leads,
                             "bucket": sets["bucket"].iloc[0]})

    return group


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links that connect all near pairs of ``sets (set_id, signature)``: ``a, b``."""
    levels, width = prefix_length(), 4 * LEVELS
    keys = F.array(*[F.xxhash64(F.lit(t), F.substring("signature", 1 + t * width, 4 * levels))
                     for t in range(TREES)])
    buckets = (sets.where("signature IS NOT NULL").select("set_id", F.explode(keys)
                                                          .alias("bucket"))
               .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
               .where("n > 1")
               .withColumn("part", F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / BUCKET))))
    schema = "a binary, b binary, leads boolean, bucket long"
    links = stored(buckets.join(sets.select("set_id", "signature"), "set_id")
                   .groupBy("bucket", "part")
                   .applyInPandas(leader_links(2 * THRESHOLD - 1 - SLACK), schema), "near-links")
    # Leaders of the parts of a large bucket meet once more, each with each; what they stand for
    # may be another step away on either side. There can be as many leaders as sets, so they meet
    # in pairs of blocks, which together hold no more than a part.
    split = buckets.where(F.col("n") > BUCKET).select("bucket").distinct()
    leaders = links.where("leads").join(split, "bucket").select("bucket", F.col("b")
                                                                .alias("set_id"))
    count = F.count(F.lit(1))
    blocks = leaders.groupBy("bucket").agg(F.when(count <= BUCKET, 1).otherwise(
        F.ceil(2 * count / BUCKET)).cast("int").alias("blocks"))
    across = (leaders.join(blocks, "bucket").join(sets.select("set_id", "signature"), "set_id")
              .withColumn("block", F.pmod(F.xxhash64("set_id", F.lit(1)), "blocks").cast("int"))
              .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where("blocks = 1 OR partner != block")
              .select("bucket", "set_id", "signature", F.least("block", "partner").alias("low"),
                      F.greatest("block", "partner").alias("high"))
              .groupBy("bucket", "low", "high")
              .applyInPandas(leader_links(3 * THRESHOLD - 2 - SLACK, covered=2), schema))
    return links.union(across).where("a != b").select("a", "b").distinct()


def shared_runs(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many runs each set of one list shares with each set of another, by products of
    incidence matrices over a slab of runs at a time."""
    both = [*one, *other]
    runs, column = np.unique(np.concatenate(both), return_inverse=True)
    row = np.repeat(np.arange(len(both)), [len(s) for s in both])
    often = np.bincount(column, minlength=len(runs)) > 1
    place = np.cumsum(often) - 1
    keep = often[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(one), len(other)), np.float32)
    for low in range(0, int(often.sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        slab = np.zeros((len(both), COLUMNS), np.float32)
        slab[row[a:b], column[a:b] - low] = 1
        total += slab[:len(one)] @ slab[len(one):].T
    return total


def compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Exact comparison of two blocks of a component, or of one with itself. Returns for each set
    the documents it links to, and a link ``a, b`` to its first near set."""
    low, high = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
    rows = rows.sort_values("set_id").drop_duplicates("set_id")
    sides = [rows[rows["block"] == k] for k in ([low] if low == high else [low, high])]
    sets = [[shingles(t) for t in side["text"]] for side in sides]
    if not all(map(len, sets)):
        return pd.DataFrame(columns=["a", "b", "links"])
    one, other = sets[0], sets[-1]
    shared = shared_runs(one, other)
    sizes = [np.array([len(s) for s in x], np.float32) for x in (one, other)]
    near = shared >= np.float32(THRESHOLD) * (sizes[0][:, None] + sizes[1] - shared) - 1e-3
    if low == high:
        np.fill_diagonal(near, False)
    out = []
    for side, partner, links in ((sides[0], sides[-1], near), (sides[-1], sides[0], near.T)):
        ids, first = side["set_id"].to_numpy(), partner["set_id"].to_numpy()
        count = links @ partner["n"].to_numpy()
        out += [(ids[i], first[int(links[i].argmax())], int(count[i]))
                for i in np.flatnonzero(links.any(1))]
        if low == high:
            break
    if low == high:  # one link to a near set each does not connect a class; add a spanning forest
        out += [(rows["set_id"].iloc[a], rows["set_id"].iloc[b], 0) for a, b in _forest(near)]
    else:
        out += [(sides[0]["set_id"].iloc[a], sides[1]["set_id"].iloc[b], 0)
                for a, b in _forest_between(near)]
    return pd.DataFrame(out, columns=["a", "b", "links"])


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever ``near`` connects."""
    new, found = np.ones(len(near), bool), []
    while new.any():
        stack = [int(new.argmax())]
        new[stack[0]] = False
        while stack:
            a = stack.pop()
            for b in np.flatnonzero(near[a] & new):
                found.append((a, int(b)))
                new[b] = False
                stack.append(int(b))
    return found


def _forest_between(near: np.ndarray) -> list[tuple[int, int]]:
    n, m = near.shape
    both = np.zeros((n + m, n + m), bool)
    both[:n, n:], both[n:, :n] = near, near.T
    return [(min(a, b), max(a, b) - n) for a, b in _forest(both)]


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The near-duplicate class of every document: ``key, text_hash, class_id, class_size,
    links, class_hash``.

    ``key`` is the document's id (the largest long for a null id), ``class_id`` the least key of
    the class, ``class_hash`` the text hash that belongs to it, and ``links`` the number of other
    documents with a similarity of at least 0.8. Classes are connected by links. Texts of fewer
    than five words have one run, all their words; texts without words are copies of each other.
    """
    features = stored(text_features(documents.select("doc_id", "text")), "near-features")
    sets = stored(features.groupBy("set_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "text_hash"))
                       .alias("first"), F.first("n_runs").alias("n_runs"),
                       F.first("signature").alias("signature")), "near-sets")
    parts = connected_components(candidate_links(sets)).withColumnRenamed("node", "set_id")
    members = parts.join(sets.drop("signature"), "set_id")
    blocks = (members.groupBy("component")
              .agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_runs") / BLOCK_RUNS))
                   .cast("int").alias("blocks")))
    placed = stored(members.join(blocks, "component")
                    .select("component", "blocks", "set_id", "n", "first.key", "first.text_hash",
                            F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("block")),
                    "near-members")
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
                             F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"), "text")
    texts = possible(texts, placed, "key", "text_hash").join(placed, ["key", "text_hash"])
    pairs = texts.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    verified = stored(pairs.select("component", "set_id", "n", "text", "block",
                                   F.least("block", "partner").alias("low"),
                                   F.greatest("block", "partner").alias("high"))
                      .groupBy("component", "low", "high")
                      .applyInPandas(compare_blocks, "a binary, b binary, links long"),
                      "near-verified")
    links = verified.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select("a", "b")).withColumnRenamed("node", "set_id")
    known = (sets.select("set_id", "n", "first").join(links, "set_id", "left")
             .join(classes, "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id"))
             .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("n") - 1))
    whole = known.groupBy("component").agg(F.min("first").alias("least"),
                                           F.sum("n").alias("class_size"))
    return (features.select("key", "text_hash", "set_id")
            .join(known.select("set_id", "component", "links").join(whole, "component"), "set_id")
            .select("key", "text_hash", F.col("least.key").alias("class_id"), "class_size",
                    "links", F.col("least.text_hash").alias("class_hash")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, with all its columns: the one with the
    smallest id. Of repeated rows one stays."""
    classes = stored(near_duplicate_classes(documents), "near-classes")
    stays = (F.col("key") == F.col("class_id")) & (F.col("text_hash") == F.col("class_hash"))
    gone = stored(classes.where(~stays).select("key", "text_hash").distinct(), "near-gone")
    again = stored(classes.where(stays).groupBy("key", "text_hash").count().where("count > 1")
                   .select("key", "text_hash", F.lit(True).alias("_again")), "near-repeated")
    names = {"key": "_key", "text_hash": "_hash"}
    gone, again = gone.withColumnsRenamed(names), again.withColumnsRenamed(names)
    rows = with_possible(packed(documents, "doc_id", "text")
                         .withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
                         .withColumn("_hash", F.coalesce(F.xxhash64("text"), F.lit(0))),
                         gone.union(again.drop("_again")), "_key", "_hash")
    unique = rows.where("NOT _possible").drop("_possible")
    left = (rows.where("_possible").drop("_possible")
            .join(gone, ["_key", "_hash"], "left_anti").join(again, ["_key", "_hash"], "left"))
    once = left.where("_again").dropDuplicates(["_key", "_hash"])
    kept = unique.unionByName(left.where("_again IS NULL").union(once).drop("_again"))
    return unpacked(kept, documents, "doc_id", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id, class_id, class_size, links``. The
    class id is the smallest document id of the class."""
    def name(c):
        return F.when(F.col(c) != NO_ID, F.col(c))
    return (near_duplicate_classes(read_table(spark, data_dir, "documents"))
            .select(name("key").alias("doc_id"), name("class_id").alias("class_id"),
                    "class_size", "links"))
