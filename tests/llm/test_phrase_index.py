"""The phrase index against a plain search, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from eventide.llm import phrase_index
from eventide.sources.tables import read_table

SCHEMA = "doc_id bigint, text string, shard string, item_id string"


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(documents, items, window: int = 10):
    """For every document: words, words hit, ids of the items found."""
    out = []
    for doc_id, text in documents:
        words, hit, found = words_of(text), set(), set()
        for item_id, passage in items:
            item = words_of(passage)
            n = min(window, len(item))
            runs = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in runs:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)

    def prose(n):
        return " ".join(rng.choice("da Wo ñu re,mi so-la 12 x".split()) for _ in range(n))

    items = [(i, prose(n)) for i, n in enumerate([3, 5, 10, 11, 25, 40, 60, 1])]
    items += [(8, None), (9, "?! "), (10, "missing"), (5, items[4][1])]
    documents = [(i, prose(rng.randrange(300))) for i in range(30)]
    documents += [(30 + i, f"{prose(20)} {passage.upper()}\n{prose(5)}")
                  for i, (_, passage) in enumerate(items[:7])]
    documents += [(50, None), (51, ""), (52, "..."), (53, items[5][1]), (53, items[5][1]),
                  (None, items[6][1]), (54, "da " * 3000)]
    return documents, items


@pytest.mark.parametrize("window", [3, 10])
def test_contamination_matches_a_plain_search(spark, texts, window):
    documents, items = texts
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in documents], SCHEMA)
    index = phrase_index.phrase_index(df.repartition(3), shard_words=500)
    passages = spark.createDataFrame(items, "item_id bigint, text string")
    got = phrase_index.contaminated_documents(index, passages, window).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, list(r.item_ids)) for r in got), key=str
                  ) == plain_search(documents, items, window)


def test_words_close_together_match_a_plain_search(spark):
    rng = random.Random(4)
    documents = [(i, " ".join(rng.choice("abcdefgh") for _ in range(40))) for i in range(20)]
    items = [(0, "a b c"), (1, "h g h e"), (2, "d")]
    index = phrase_index.phrase_index(spark.createDataFrame(documents, "doc_id long, text string")
                                      .coalesce(1))
    found = phrase_index.phrase_matches(index, spark.createDataFrame(
        items, "item_id long, text string"), near=5).collect()
    covered = {(r.place, r.item_id, i) for r in found for i in range(r.first, r.last + 1)}
    shortest = set()
    for doc_id, text in documents:
        words = text.split()
        for item_id, passage in items:
            need = set(passage.split())
            spans = [(a, b) for a in range(40) for b in range(a, min(a + 5, 40))
                     if need <= set(words[a:b + 1]) and not need <= set(words[a + 1:b + 1])
                     and not need <= set(words[a:b])]
            shortest.update((doc_id, str(item_id), i) for a, b in spans for i in range(a, b + 1))
    assert covered == shortest and covered


def test_empty_tables(spark, texts):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b", None, "1")], SCHEMA)
    index = phrase_index.phrase_index(some)
    assert phrase_index.contaminated_documents(phrase_index.phrase_index(none), some).count() == 0
    assert [r.n_hit for r in phrase_index.contaminated_documents(index, none).collect()] == [0]


def test_benchmark_passages_in_sample_tables(spark, small_dir):
    documents = [tuple(r) for r in read_table(spark, small_dir, "documents")
                 .select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, small_dir, "benchmark")
             .select("item_id", "text").collect()]
    want = {(i, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
            for i, n, hit, ids in plain_search(documents, items)}
    got = phrase_index.benchmark_contamination(spark, small_dir).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(documents)
