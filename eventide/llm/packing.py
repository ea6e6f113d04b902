"""Best-fit packing of documents into training sequences of several permitted lengths.

A document longer than the longest sequence is split without loss. Each task packs its own
pieces, longest first: a piece goes to the open sequence with the least room that still holds
it. If there is none, a new sequence is opened with the permitted length that costs least for
each word it can be expected to hold. At the end every sequence shrinks to the shortest permitted
length that holds its contents. Nothing is shuffled and each task holds a bounded number of
pieces at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import ship_with_tasks
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

CAPACITIES = (256, 512, 1024, 2048, 4096)
#: Runs of anything but blank, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def opening_size(lengths: list[int], at: int, capacities: tuple[int, ...],
                 overhead: int) -> int:
    """The permitted length to open for piece ``at`` of ``lengths`` (longest first).

    A sequence costs its length and a fixed overhead. What it can be expected to hold is found
    by filling it greedily with pieces that come next; the least cost for each word held wins,
    the shorter length on a tie.
    """
    best = None
    for capacity in capacities:
        if capacity < lengths[at]:
            continue
        used, i, looked = lengths[at], at + 1, 0
        while i < len(lengths) and looked < 16 and used < capacity:
            if used + lengths[i] <= capacity:
                used += lengths[i]
                i += 1
            else:
                i += max(1, (len(lengths) - i) // 4)
            looked += 1
        cost = (capacity + overhead) / max(1, used)
        if best is None or cost < best[0]:
            best = cost, capacity
    return best[1]


def pack_pieces(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES,
                overhead: int = 32) -> list[tuple[int, list[int]]]:
    """Pack pieces, none longer than the largest capacity; returns for each sequence its length
    and the numbers of its pieces. Amounts of free room are bits of one number, so the least
    sufficient room is its lowest set bit above the piece's length."""
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    falling = [lengths[i] for i in order]
    rooms, by_room, packed, used = 0, {}, [], []
    for at, piece in enumerate(order):
        n = falling[at]
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, sequence = opening_size(falling, at, capacities, overhead), len(packed)
            packed.append([])
            used.append(0)
        packed[sequence].append(piece)
        used[sequence] += n
        if room > n:
            by_room.setdefault(room - n, []).append(sequence)
            rooms |= 1 << (room - n)
    return [(min(c for c in capacities if c >= n), pieces) for n, pieces in zip(used, packed)]


def packed_pieces(sizes: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
                  held_pieces: int = 200_000) -> DataFrame:
    """Pack documents given as ``doc_id, size``.

    Returns one row per piece: ``doc_id, start, size`` (the words it covers), ``sequence_id``,
    ``capacity`` (the sequence's length) and ``position`` (where the piece starts in it). A null
    size counts as 0; a document without words is a piece of size 0 in some sequence. Sequence
    ids are unique but not consecutive.
    """
    capacities = tuple(sorted(capacities))
    largest = capacities[-1]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        next_id = 0

        def settle() -> pd.DataFrame:
            nonlocal held, next_id
            rows = []
            for capacity, pieces in pack_pieces([p[3] for p in held], capacities):
                at = 0
                for i in pieces:
                    task, doc, start, size = held[i]
                    rows.append((doc, start, size, (held[0][0] << 33) + next_id, capacity, at))
                    at += size
                next_id += 1
            held = []
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "size", "sequence_id",
                                                "capacity", "position"])
            return frame.astype({"doc_id": "Int64"})

        for batch in batches:
            for task, doc, size in zip(batch["task"], batch["doc_id"], batch["size"]):
                doc = None if pd.isna(doc) else int(doc)
                held.extend((int(task), doc, start, min(largest, int(size) - start))
                            for start in range(0, max(1, int(size)), largest))
                if len(held) >= held_pieces:
                    yield settle()
        if held:
            yield settle()

    return (sizes.select(F.spark_partition_id().cast("long").alias("task"),
                         F.col("doc_id").cast("long").alias("doc_id"),
                         F.coalesce("size", F.lit(0)).cast("long").alias("size"))
            .mapInPandas(pack, "doc_id long, start long, size long, sequence_id long, "
                               "capacity int, position int"))


def packed_sequences(documents: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
                     held_words: int = 2_000_000) -> DataFrame:
    """The texts of ``documents (doc_id, text)`` as training sequences.

    Returns one row per sequence: ``sequence_id, capacity, n_words, doc_ids, starts, sizes,
    text``. ``starts`` and ``sizes`` give the words that each piece covers in its document, and
    ``text`` joins the pieces with a blank line. Documents without words are left out. A task
    holds about ``held_words`` words at a time.
    """
    capacities = tuple(sorted(capacities))
    largest = capacities[-1]
    columns = ["sequence_id", "capacity", "n_words", "doc_ids", "starts", "sizes", "text"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        words, next_id = 0, 0

        def settle(task: int) -> pd.DataFrame:
            nonlocal held, words, next_id
            rows = []
            for capacity, pieces in pack_pieces([p[2] for p in held], capacities):
                docs, starts, sizes, texts = zip(*(held[i] for i in pieces))
                rows.append(((task << 33) + next_id, capacity, sum(sizes), docs, starts, sizes,
                             "\n\n".join(texts)))
                next_id += 1
            held, words = [], 0
            return pd.DataFrame(rows, columns=columns)

        task = 0
        for batch in batches:
            for task, doc, text in zip(batch["task"], batch["doc_id"], batch["text"]):
                starts = [m.start() for m in re.finditer(WORD, text or "")]
                doc = None if pd.isna(doc) else int(doc)
                for at in range(0, len(starts), largest):
                    size = min(largest, len(starts) - at)
                    end = starts[at + size] if at + size < len(starts) else len(text)
                    held.append((doc, at, size, text[starts[at] if at else 0:end]))
                    words += size
                if words >= held_words:
                    yield settle(int(task))
        if held:
            yield settle(int(task))

    return (documents.select(F.spark_partition_id().cast("long").alias("task"),
                             F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(pack, "sequence_id long, capacity int, n_words int, "
                               "doc_ids array<bigint>, starts array<bigint>, "
                               "sizes array<bigint>, text string"))


def word_count(text: str = "text"):
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of 256 to 4,096 words, with their texts."""
    return packed_sequences(read_table(spark, data_dir, "documents"))
