"""Packed token-id matrices for training.

Every text is encoded, ended by a separator token, and split without loss where it is longer
than a sequence. Each task packs its own pieces by best-fit decreasing: the piece goes to the
open sequence with the least room that still holds it, which a segment tree over the free
capacities finds. A task holds a bounded number of tokens at a time; the emptiest sequences are
taken apart again and packed with the tokens that follow. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from eventide.functions import ship_with_tasks
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

#: How the byte-pair vocabularies split a text before merging.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

SCHEMA = ("n_sequences int, sequence_length int, input_ids binary, cu_seqlens array<int>, "
          "position_resets array<int>, doc_ids array<bigint>, doc_offsets array<bigint>")


class FreeCapacities:
    """Segment tree over the amounts of free room from 0 to ``most``: which amounts some open
    sequence has. Finding the least amount of at least ``n`` takes a walk up and down."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.filled = bytearray(2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.size
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, n: int) -> tuple[int, int] | None:
        """Remove and return the fullest sequence with room for ``n``, with its room."""
        node = n + self.size
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.size
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return room, sequence


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack pieces of the given lengths (each at most ``capacity``) into sequences; returns the
    numbers of the pieces in each."""
    free, packed = FreeCapacities(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = free.take(lengths[i])
        room, sequence = found or (capacity, len(packed))
        if found is None:
            packed.append([])
        packed[sequence].append(i)
        if room > lengths[i]:
            free.add(room - lengths[i], sequence)
    return packed


def settled(sequences: list[list[tuple]], length: int, full: float,
            most: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Divide packed sequences into those that are final and the pieces to pack once more. Final are
    all that are at least ``full``, and the fullest others as far as more than ``most`` tokens would
    be left to pack."""
    final, again, amount = [], [], 0
    for used, pieces in sorted(((sum(len(p[2]) for p in s), s) for s in sequences),
                               key=lambda x: x[0]):
        if used >= full * length or amount + used > most:
            final.append(pieces)
        else:
            again += pieces
            amount += used
    return final, again


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte-pair ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def matrix_row(sequences: list[list[tuple]], length: int, padding: int) -> tuple:
    """One matrix: ids as little-endian 32-bit numbers row by row, the borders of all segments,
    where positions start again at 0, and each segment's document and offset in it. Padding is
    a segment of its own without a document."""
    ids = np.full((len(sequences), length), padding, "<i4")
    borders, docs, offsets = [0], [], []
    for row, pieces in enumerate(sequences):
        at = 0
        for doc, offset, tokens in pieces:
            ids[row, at:at + len(tokens)] = tokens
            at += len(tokens)
            borders.append(row * length + at)
            docs.append(doc)
            offsets.append(offset)
        if at < length:
            borders.append((row + 1) * length)
            docs.append(None)
            offsets.append(None)
    return len(sequences), length, ids.tobytes(), borders, borders[:-1], docs, offsets


def token_matrices(documents: DataFrame, ranks: dict[bytes, int], length: int = 2048,
                   rows: int = 32, held_tokens: int = 4_000_000,
                   full: float = 0.98) -> DataFrame:
    """Packed matrices of the whole texts of ``documents (doc_id, text)``.

    One output row is a matrix of up to ``rows`` sequences of ``length`` ids. A null text counts
    as empty; an empty text is its separator alone. Repeated rows are packed once each. The
    separator has the first id after the vocabulary and also pads.
    """
    end = max(ranks.values(), default=-1) + 1
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value,
                                     special_tokens={})
        held: list[tuple] = []
        done: list[list[tuple]] = []
        amount = 0

        def settle(last: bool) -> None:
            nonlocal held, amount
            packed = [[held[i] for i in row] for row in
                      best_fit_decreasing([len(p[2]) for p in held], length)]
            final, held = settled(packed, length, full, 0 if last else held_tokens // 2)
            done.extend(final)
            amount = sum(len(p[2]) for p in held)

        def matrices(last: bool) -> Iterator[pd.DataFrame]:
            while len(done) >= rows or last and done:
                yield pd.DataFrame([matrix_row(done[:rows], length, end)],
                                   columns=[c.split()[0] for c in SCHEMA.split(", ")])
                del done[:rows]

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                tokens = np.array(encoding.encode_ordinary(text or "") + [end], "<i4")
                doc = None if pd.isna(doc) else int(doc)
                held.extend((doc, i, tokens[i:i + length]) for i in range(0, len(tokens), length))
                amount += len(tokens)
                if amount >= held_tokens:
                    settle(last=False)
                    yield from matrices(last=False)
        settle(last=True)
        yield from matrices(last=True)

    return documents.select("doc_id", "text").mapInPandas(pack, SCHEMA)


def document_token_matrices(spark: SparkSession, data_dir: str,
                            ranks_path: str | None = None) -> DataFrame:
    """All documents as packed id matrices. ``ranks_path`` names the vocabulary; by default it
    is ``byte_bpe_50k.tiktoken`` in the folder of the environment variable TOKENIZER_DIR."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_matrices(read_table(spark, data_dir, "documents"), read_ranks(path))


def write_token_matrices(matrices: DataFrame, path: str) -> None:
    """Write matrices as Parquet files; the folder must not exist."""
    matrices.write.parquet(path)
