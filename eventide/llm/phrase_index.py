"""A positional inverted index over documents, searched for phrases of benchmark items.

The index keeps, for every word, the places where it stands. It is cut into shards of bounded
size: each is one row with the postings of some whole documents, so a very frequent word is spread
over all shards. A search meets every shard with the queries in blocks. For each phrase it takes
the posting lists of its words, shifts each by the word's offset in the phrase and intersects them,
rarest word first; a phrase with a word that the shard lacks ends at once. What is left are exact
occurrences. With ``near``, the words of a phrase may stand in any order within so many words.

Words are runs of digits, letters a to z (capitals count as small) and characters outside ASCII.
They are compared by 64-bit hashes: between ten thousand query words and a billion different words
of documents, the chance of a single mix-up is below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import ship_with_tasks
from eventide.llm.shingles import word_hashes
from eventide.llm.stored import stored
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

#: Words after which a shard is closed. A longer document is a shard of its own.
SHARD_WORDS = 1 << 19
#: Query words after which a block of queries is closed.
BLOCK_WORDS = 1 << 17

INDEX_SCHEMA = ("shard bigint, doc_ids array<bigint>, sizes array<int>, terms binary, "
                "counts binary, steps binary")
QUERY_SCHEMA = "item_ids array<string>, item_sizes array<int>, item_terms binary"
MATCH_SCHEMA = "shard bigint, place int, item_id string, first int, last int"

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256))


def terms_of(text: str | None) -> np.ndarray:
    """The hashes of the words of a whole text, in order. A null text has none."""
    plain = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES)
    return word_hashes(plain.decode("utf-8"))


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Where each document begins in its shard. One place stays free between two documents, so
    no phrase can reach from one into the next."""
    return np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]).astype(np.int64)


def shard_row(shard: int, doc_ids: list, texts: list[np.ndarray]) -> tuple:
    """The postings of some documents: each different word, how often it occurs, and its places
    in order, as steps from one to the next."""
    sizes = np.array([len(t) for t in texts], np.int64)
    places = np.concatenate([start + np.arange(n) for start, n in zip(starts_of(sizes), sizes)])
    words = np.concatenate(texts)
    order = np.argsort(words, kind="stable")
    terms, counts = np.unique(words[order], return_counts=True)
    steps = np.diff(places[order].astype("<u4"), prepend=np.uint32(0))
    return (shard, doc_ids, sizes.tolist(), terms.astype("<u8").tobytes(),
            counts.astype("<u4").tobytes(), steps.tobytes())


def phrase_index(documents: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The index of the whole texts of ``documents (doc_id, text)``, one row per shard.

    Every input row is indexed, repeated ones too; a null or empty text has no words but keeps
    its place. Other columns are ignored. Write the result where later searches can read it.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        shard, doc_ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0
        names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(terms_of(text))
                held += len(texts[-1]) + 1
                if held >= shard_words:
                    yield pd.DataFrame([shard_row(shard, doc_ids, texts)], columns=names)
                    shard, doc_ids, texts, held = shard + 1, [], [], 0
        if texts:
            yield pd.DataFrame([shard_row(shard, doc_ids, texts)], columns=names)

    # As text, pandas keeps ids whole beside nulls.
    return documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(build, INDEX_SCHEMA)


def query_blocks(items: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The words of ``items (item_id, text)`` in blocks of bounded size. Items without words
    are left out."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, terms = [], []

        def block() -> pd.DataFrame:
            return pd.DataFrame([(ids, [len(t) for t in terms],
                                  np.concatenate(terms).astype("<u8").tobytes())],
                                columns=["item_ids", "item_sizes", "item_terms"])

        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"]):
                found = terms_of(text)
                if len(found):
                    ids.append(item_id)
                    terms.append(found)
                if sum(map(len, terms)) >= block_words:
                    yield block()
                    ids, terms = [], []
        if ids:
            yield block()

    return items.select(F.col("item_id").cast("string"), "text").mapInPandas(pack, QUERY_SCHEMA)


class Shard:
    """The posting lists of one shard."""

    def __init__(self, sizes, terms: bytes, counts: bytes, steps: bytes):
        self.sizes = np.asarray(sizes, np.int64)
        self.starts = starts_of(self.sizes)
        self.terms = np.frombuffer(terms, "<u8")
        self.ends = np.concatenate([[0], np.cumsum(np.frombuffer(counts, "<u4"), dtype=np.int64)])
        self.places = np.cumsum(np.frombuffer(steps, "<u4"), dtype=np.uint32).astype(np.int64)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word in this shard, or -1 for a word that does not occur."""
        if not len(self.terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def postings(self, number: int) -> np.ndarray:
        return self.places[self.ends[number]:self.ends[number + 1]]

    def document_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1

    def phrase(self, numbers: np.ndarray) -> np.ndarray:
        """Where the words stand one after the other: lists shifted by their offset and
        intersected from the rarest word on."""
        counts = self.ends[numbers + 1] - self.ends[numbers]
        first, *others = np.argsort(counts, kind="stable")
        found = self.postings(numbers[first]) - first
        for offset in others:
            if not len(found):
                break
            other = self.postings(numbers[offset]) - offset
            at = np.minimum(np.searchsorted(other, found), len(other) - 1)
            found = found[other[at] == found]
        return found

    def close_together(self, numbers: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last places of the shortest stretches of at most ``near`` words of one
        document that hold all the words, in any order."""
        lists = sorted((self.postings(n) for n in np.unique(numbers)), key=len)
        rare, close = lists[0], []
        for places in lists:
            at = np.searchsorted(rare, places)
            below = places - rare[np.maximum(at - 1, 0)]
            above = rare[np.minimum(at, len(rare) - 1)] - places
            close.append(places[np.minimum(np.abs(below), np.abs(above)) < near])
        events = np.unique(np.concatenate(close))
        start = np.full(len(events), np.iinfo(np.int64).max)
        for places in close:  # the latest place of each word up to every event
            at = np.searchsorted(places, events, "right") - 1
            start = np.minimum(start, np.where(at >= 0, places[np.maximum(at, 0)], -1))
        fits = (start >= 0) & (events - start < near)
        fits &= self.document_of(np.maximum(start, 0)) == self.document_of(events)
        first, last = start[fits], events[fits]
        shortest = np.concatenate([[True], first[1:] > first[:-1]])[:len(first)]
        return first[shortest], last[shortest]


def stretches(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge stretches that overlap or touch."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.concatenate([[True], first[1:] > last[:-1] + 1])
    return first[new], last[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(last) - 1]])]


def phrase_matches(index: DataFrame, items: DataFrame, window: int = 10,
                   near: int | None = None) -> DataFrame:
    """Where documents hold passages of items: ``shard, place, item_id, first, last``.

    Every run of ``window`` words of an item is searched; an item of fewer words is one run. A row
    is a stretch of words of one document (``place`` in ``shard``, words numbered from 0) that
    occurrences of an item's runs cover. By default a run must occur exactly. With ``near`` its
    words may stand in any order within ``near`` words.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                shard = Shard(row.sizes, row.terms, row.counts, row.steps)
                numbers = shard.numbers(np.frombuffer(row.item_terms, "<u8"))
                ends = np.cumsum(row.item_sizes)
                missing = np.concatenate([[0], np.cumsum(numbers < 0)])
                for item_id, size, end in zip(row.item_ids, row.item_sizes, ends):
                    length = min(window, size)
                    runs = np.arange(end - size, end - length + 1)
                    firsts, lasts = [], []
                    for at in runs[missing[runs + length] == missing[runs]]:
                        words = numbers[at:at + length]
                        if near is None:
                            first = shard.phrase(words)
                            last = first + length - 1
                        else:
                            first, last = shard.close_together(words, near)
                        firsts.append(first)
                        lasts.append(last)
                    if not sum(map(len, firsts)):
                        continue
                    first, last = stretches(np.concatenate(firsts), np.concatenate(lasts))
                    place = shard.document_of(first)
                    yield pd.DataFrame({
                        "shard": row.shard, "place": place, "item_id": item_id,
                        "first": first - shard.starts[place], "last": last - shard.starts[place]})

    # The queries are a given set, held in blocks; each shard meets each block once.
    return index.crossJoin(query_blocks(items)).mapInPandas(search, MATCH_SCHEMA)


def contaminated_documents(index: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of every indexed document stands in ``items``, one row per document: ``doc_id,
    n_words, n_hit`` (words inside an exact occurrence of ``window`` words of an item),
    ``item_ids`` (sorted as text) of the items found.

    Documents or items without words give no match. An item without an id counts its words, but
    is not listed.
    """
    matches = stored(phrase_matches(index, items, window), "phrase-matches")
    before = (Window.partitionBy("shard", "place").orderBy("first", "last")
              .rowsBetween(Window.unboundedPreceding, -1))
    seen = F.coalesce(F.max("last").over(before), F.lit(-1))
    hits = (matches.withColumn("new", F.greatest(F.lit(0), F.col("last") - F.greatest(
                F.col("first") - 1, seen)))
            .groupBy("shard", "place")
            .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id"))
                 .alias("item_ids")))
    documents = (index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "sizes"))
                              .alias("place", "document"))
                 .select("shard", "place", "document.*"))
    return (documents.join(hits, ["shard", "place"], "left")
            .select(F.col("doc_ids").alias("doc_id"), F.col("sizes").cast("long")
                    .alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: ``doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated``. The digest is of the found item ids, joined by commas."""
    index = stored(phrase_index(read_table(spark, data_dir, "documents")), "phrase-index")
    found = contaminated_documents(index, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long")
                        .alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256)
                        .alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
