"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

A text is encoded by both. Places where tokens of both end cut it into groups, and every token of
the one is linked with every token of the other in its group. How many documents link a pair of
ids says how well the two fit.

Documents are numbered in blocks of bounded size, and an inverted index holds one row for each pair
and block: bitmaps of the documents that link the pair, without their empty words. There is one
bitmap for each binary digit of the number of links in a document. Their union, counted, gives the
documents; the digits give back to every document the scores of its own links, without encoding
its text again.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import ship_with_tasks
from eventide.llm.stored import stored
from eventide.llm.token_matrices import PATTERN
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

#: Characters that are aligned at once, and links and documents after which a block is closed.
SLICE_CHARS = 1_000_000
BLOCK_LINKS = 1 << 22
BLOCK_DOCS = 1 << 16
#: Token pairs from which the equal tokens of a group are counted first.
LARGE_GROUP = 64

#: 64 documents of a bitmap: the digit it belongs to, the number of the word, and its bits.
BITS = np.dtype([("digit", "u1"), ("word", "<u2"), ("bits", "<u8")])

DOCUMENT_FIELDS = ("doc_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                   "groups_sha256 string")
INDEX_SCHEMA = f"block bigint, place int, {DOCUMENT_FIELDS}, a int, b int, docs bigint, bitmaps binary"


def byte_level_ranks(model: dict) -> dict[bytes, int]:
    """The bytes of every token of a byte-level vocabulary with its id. Printable bytes stand for
    themselves there, and the others for the characters from 256 on, in order. Ids must follow the
    order of the merges, so that they can serve as ranks."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    as_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(as_byte.__getitem__, token)): i for token, i in model["vocab"].items()}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
              for m in model["merges"]]
    if merged != sorted(merged) or len(ranks) != len(merged) + 256:
        raise ValueError("the ids of this vocabulary do not follow its merges")
    return ranks


class Alignment:
    """The tokens of some texts under both tokenizers, all in a row: ids, the text and the group
    of each, groups being numbered over all texts."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], a_sizes, b_sizes):
        self.texts = len(a)
        self.a, self.a_text = np.concatenate(a), np.repeat(np.arange(len(a)), list(map(len, a)))
        self.b, self.b_text = np.concatenate(b), np.repeat(np.arange(len(b)), list(map(len, b)))
        a_ends, b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        self.a_group = self._groups(a_ends, b_ends)
        self.b_group = self._groups(b_ends, a_ends)
        self.n_a, self.n_b = np.bincount(self.a_group), np.bincount(self.b_group)

    @staticmethod
    def _groups(ends: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The group of each token: how many common ends come before it."""
        if not len(ends):
            return np.zeros(0, np.int64)
        common = np.zeros(ends[-1] + 1, bool)
        common[other] = True
        shared = common[ends]
        return np.cumsum(shared) - shared

    def group_text(self) -> np.ndarray:
        """The text of each group."""
        first = np.cumsum(self.n_a) - self.n_a
        return self.a_text[first]

    def written(self, ids: list[bytes], vocabulary: int) -> list[bytes]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``. ``ids`` holds every id after each of
        the signs ``; , | ,``, one vocabulary after the other."""
        before_a, before_b = np.cumsum(self.n_a) - self.n_a, np.cumsum(self.n_b) - self.n_b
        a_place, b_place = np.arange(len(self.a)), np.arange(len(self.b))
        codes = np.zeros(len(self.a) + len(self.b), np.int64)
        codes[a_place + before_b[self.a_group]] = self.a + vocabulary * (
            a_place != before_a[self.a_group])
        codes[b_place + (before_a + self.n_a)[self.b_group]] = self.b + vocabulary * (
            2 + (b_place != before_b[self.b_group]))
        ends = np.cumsum(np.bincount(self.a_text, minlength=self.texts)
                         + np.bincount(self.b_text, minlength=self.texts))
        return [b"".join(map(ids.__getitem__, codes[start:end].tolist()))[1:]
                for start, end in zip([0, *ends[:-1]], ends)]

    @staticmethod
    def _counted(tokens, groups, large, vocabulary):
        """Ids, groups and numbers of tokens, equal ones of a large group taken together."""
        many = large[groups]
        if not many.any():
            return tokens, groups, np.ones(len(tokens), np.int64)
        keys, times = np.unique(groups[many] * vocabulary + tokens[many], return_counts=True)
        group = np.concatenate([groups[~many], keys // vocabulary])
        order = np.argsort(group, kind="stable")
        return (np.concatenate([tokens[~many], keys % vocabulary])[order], group[order],
                np.concatenate([np.ones((~many).sum(), np.int64), times])[order])

    def links(self, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair (``a * vocabulary + b``), text and number of links, once per pair and text and in
        that order."""
        if not len(self.a):
            return (np.zeros(0, np.int64),) * 3
        large = self.n_a * self.n_b > LARGE_GROUP
        a, a_group, a_times = self._counted(self.a, self.a_group, large, vocabulary)
        b, b_group, b_times = self._counted(self.b, self.b_group, large, vocabulary)
        n = np.bincount(b_group)
        partners = n[a_group]
        left = np.repeat(np.arange(len(a)), partners)
        right = (np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
                 + (np.cumsum(n) - n)[a_group[left]])
        keys = (a[left] * vocabulary + b[right]) * self.texts + self.group_text()[a_group[left]]
        times = a_times[left] * b_times[right]
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return (keys[first] // self.texts, keys[first] % self.texts,
                np.add.reduceat(times, first))


class Aligner:
    """Both tokenizers, from the contents of a byte-level vocabulary in JSON and of a
    sentencepiece model."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        ranks = byte_level_ranks(json.loads(byte_level)["model"])
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = np.zeros(len(ranks), np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))]
        self.b_sizes = np.array(list(map(len, self.b_bytes)), np.int64)
        self.vocabulary = max(len(ranks), len(self.b_bytes))
        self.ids = [b"%s%d" % (sign, i) for sign in (b";", b",", b"|", b",")
                    for i in range(self.vocabulary)]

    def align(self, texts: list[str | None]) -> Alignment:
        """Encode a blank and each text by the first tokenizer, and the text, before which the
        second puts a blank itself, by that. A text that is null or empty, or whose tokens do not
        spell it, has none."""
        texts = [t or "" for t in texts]
        nothing = np.zeros(0, np.int64)
        a, b = [], []
        for text, pieces in zip(texts, self.b.encode(texts, return_type="numpy", num_threads=1)):
            whole = b" " + text.encode("utf-8", "replace")
            same = text and b"".join(map(self.b_bytes.__getitem__, pieces.tolist())) == whole
            a.append(np.array(self.a.encode_ordinary(" " + text), np.int64) if same else nothing)
            b.append(pieces.astype(np.int64) if same else nothing)
        return Alignment(a, b, self.a_sizes, self.b_sizes)


def slices_of(texts: pd.Series, chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Cut a batch where its texts reach so many characters."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= chars or i + 1 == len(texts):
            yield slice(start, i + 1)
            start, held = i + 1, 0


def postings_of(pairs, places, times, vocabulary: int) -> pd.DataFrame:
    """The postings of a block, from its links: pair, document and number."""
    order = np.lexsort((places, pairs))
    pairs, places, times = pairs[order], places[order], times[order]

    def bitmaps(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pair, word = pairs[chosen], places[chosen] >> 6
        first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
        bits = np.bitwise_or.reduceat(
            np.uint64(1) << (places[chosen] & 63).astype(np.uint64), first)
        return pair[first], word[first], bits

    parts = []
    for digit in range(int(times.max()).bit_length()):
        chosen = (times >> digit) & 1 == 1
        if chosen.any():
            pair, word, bits = bitmaps(chosen)
            part = np.zeros(len(pair), BITS)
            part["digit"], part["word"], part["bits"] = digit, word, bits
            parts.append((pair, part))
    pair = np.concatenate([p for p, _ in parts])
    order = np.argsort(pair, kind="stable")
    pair, stored_bits = pair[order], np.concatenate([b for _, b in parts])[order]
    found, starts = np.unique(pair, return_index=True)
    union_pair, _, union = bitmaps(np.ones(len(pairs), bool))
    docs = np.add.reduceat(np.bitwise_count(union).astype(np.int64),
                           np.flatnonzero(np.diff(union_pair, prepend=-1)))
    data, ends = stored_bits.tobytes(), [*starts[1:], len(pair)]
    return pd.DataFrame({
        "a": found // vocabulary, "b": found % vocabulary, "docs": docs,
        "bitmaps": [data[s * BITS.itemsize:e * BITS.itemsize] for s, e in zip(starts, ends)]})


def pair_index(documents: DataFrame, byte_level: bytes, pieces: bytes,
               block_links: int = BLOCK_LINKS) -> DataFrame:
    """The index over the whole texts of ``documents (doc_id, text)``, in one table of two kinds
    of rows. Rows with ``place`` are the documents, numbered in their ``block``, with their token,
    group and link numbers; rows with ``a`` and ``b`` are the postings of that pair of ids.

    Texts that are null, empty or not spelled by their tokens have zeros and an empty digest.
    Repeated rows are documents of their own. Other columns are ignored. Store the table before
    use: encoding is the expensive part.
    """
    sources = documents.sparkSession.sparkContext.broadcast((byte_level, pieces))
    columns = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]

    def rows(block: int, values) -> pd.DataFrame:
        known = {"block": block, **values}
        return pd.DataFrame({c: known.get(c) for c in columns})

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        aligner = Aligner(*sources.value)
        block, place, held, links = TaskContext.get().partitionId() << 32, 0, 0, []

        def postings() -> Iterator[pd.DataFrame]:
            if held:
                yield rows(block, postings_of(*map(np.concatenate, zip(*links)),
                                              aligner.vocabulary))

        for batch in batches:
            for part in slices_of(batch["text"]):
                texts = batch["text"].iloc[part]
                found = aligner.align(list(texts))
                of_group = found.group_text()

                def per_text(values: np.ndarray, weights=None) -> np.ndarray:
                    return np.bincount(values, weights, len(texts)).astype(np.int64)

                yield rows(block, {
                    "place": np.arange(place, place + len(texts)),
                    "doc_id": batch["doc_id"].iloc[part].array, "n_a": per_text(found.a_text),
                    "n_b": per_text(found.b_text), "n_groups": per_text(of_group),
                    "n_links": per_text(of_group, found.n_a * found.n_b),
                    "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in
                                      found.written(aligner.ids, aligner.vocabulary)]})
                pairs, places, times = found.links(aligner.vocabulary)
                links.append((pairs, places + place, times))
                place, held = place + len(texts), held + len(pairs)
                if held >= block_links or place >= BLOCK_DOCS:
                    yield from postings()
                    block, place, held, links = block + 1, 0, 0, []
        yield from postings()

    kind = documents.schema["doc_id"].dataType  # as text, pandas keeps ids whole beside nulls
    return (documents.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(build, INDEX_SCHEMA).withColumn("doc_id", F.col("doc_id").cast(kind)))


def pair_counts(index: DataFrame) -> DataFrame:
    """``a, b, docs, best``: how many documents link a pair of ids, and whether no other partner
    of ``a`` is linked in more."""
    counts = index.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    most = F.max("docs").over(Window.partitionBy("a"))  # over the ids of one vocabulary at most
    return counts.withColumn("best", F.col("docs") == most)


def document_scores(index: DataFrame) -> DataFrame:
    """``block, place, n_best, count_sum`` of the documents with links: how many of their links
    are the best for their ``a``, and the sum of ``pair_counts`` over all links. The counts are
    joined to the postings, whose bitmaps lead back to the documents of each block."""
    def give_back(postings: pd.DataFrame) -> pd.DataFrame:
        lengths = postings["bitmaps"].map(len).to_numpy() // BITS.itemsize
        row = np.repeat(np.arange(len(postings)), lengths)
        bitmaps = np.frombuffer(b"".join(postings["bitmaps"]), BITS)
        counts, best = postings["total"].to_numpy(), postings["best"].to_numpy().astype(np.int64)
        sums = np.zeros((2, 64 * (int(bitmaps["word"].max()) + 1)), np.int64)
        for start in range(0, len(bitmaps), 1 << 18):
            part = bitmaps[start:start + (1 << 18)]
            bits = np.unpackbits(np.ascontiguousarray(part["bits"]).view(np.uint8),
                                 bitorder="little").reshape(-1, 64)
            at, bit = np.nonzero(bits)
            place = part["word"][at].astype(np.int64) * 64 + bit
            times = np.int64(1) << part["digit"][at].astype(np.int64)
            at = row[start + at]
            np.add.at(sums[0], place, times * best[at])
            np.add.at(sums[1], place, times * counts[at])
        place = np.flatnonzero(sums[1])
        return pd.DataFrame({"block": postings["block"].iloc[0], "place": place,
                             "n_best": sums[0][place], "count_sum": sums[1][place]})

    counts = pair_counts(index).withColumnRenamed("docs", "total")
    return (index.where("a IS NOT NULL").select("block", "a", "b", "bitmaps")
            .join(counts, ["a", "b"]).groupBy("block")
            .applyInPandas(give_back, "block bigint, place int, n_best bigint, count_sum bigint"))


def aligned_documents(index: DataFrame) -> DataFrame:
    """Every document of a stored index: ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``."""
    scores = document_scores(index)
    return (index.where("place IS NOT NULL").join(scores, ["block", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")],
                    "groups_sha256"))


def add_token_groups(documents: DataFrame, byte_level: bytes, pieces: bytes,
                     name: str = "token_groups") -> DataFrame:
    """Add the groups of each text as ``a1,a2|b1;a3|b2,b3``, ids of the first tokenizer before
    those of the second. A text without tokens has an empty one."""
    @F.pandas_udf("string")
    def groups(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        aligner = Aligner(byte_level, pieces)
        for texts in batches:
            yield pd.Series([g.decode() for part in slices_of(texts) for g in aligner.align(
                list(texts.iloc[part])).written(aligner.ids, aligner.vocabulary)], dtype=object)

    return documents.withColumn(name, groups("text"))


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def tokenizer_alignment(spark: SparkSession, data_dir: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` fit in every document.
    Both files lie in ``tokenizer_dir``, by default the folder of the environment variable
    TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    byte_level, pieces = (read_file(os.path.join(folder, name))
                          for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    documents = read_table(spark, data_dir, "documents")
    return aligned_documents(stored(pair_index(documents, byte_level, pieces), "token-pairs"))
