"""Token counts of whole texts under a sentencepiece model.

A text of ordinary length is encoded at once. A huge one is encoded in overlapping chunks with
offsets. Two neighbouring chunks are joined at a word start inside their overlap where both have
a token boundary and agree on the tokens before and after it. Such a boundary is stable when no
piece of the vocabulary holds a blank after another character, which is checked on the model:
then no token can span it, whatever stands further away. Where the overlap has no such place, it
is doubled, if need be up to the end of the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import ship_with_tasks
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

BLANK = "▁"


class TokenCounter:
    """Counts the tokens of texts as the model itself would give them, without begin, end or
    other added tokens."""

    def __init__(self, model: bytes, chunk: int = 50_000, overlap: int = 500):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.stable = not any(BLANK in p.lstrip(BLANK) for p in pieces)

    def counts(self, texts: list[str]) -> list[int]:
        short = iter(self.processor.encode([t for t in texts if not self._is_huge(t)],
                                           return_type="numpy", num_threads=1))
        return [self._huge(t) if self._is_huge(t) else len(next(short)) for t in texts]

    def _is_huge(self, text: str) -> bool:
        return self.stable and len(text) > 2 * self.chunk

    def _tokens(self, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
        """Begin, end and id of each token of a slice, as positions in the whole text."""
        found = self.processor.encode(text[start:end], return_type="offset_mapping")
        return [(start + a, start + b, i) for (a, b), i in zip(found["offsets"], found["ids"])]

    def _huge(self, text: str) -> int:
        """Encode chunk after chunk and splice; ``start`` is always a proven boundary."""
        total, start = 0, 0
        while True:
            length, overlap, cut = self.chunk, self.overlap, None
            while start + length < len(text) and cut is None:
                left = self._tokens(text, start, start + length)
                ahead = start + length - overlap
                right = self._tokens(text, ahead, min(len(text), ahead + 2 * overlap))
                cut = self._common(text, left, right, ahead, start + length)
                if cut is None:
                    overlap *= 2
                    length += overlap
            if cut is None:
                return total + len(self.processor.encode(text[start:], return_type="numpy"))
            total += sum(begin < cut for begin, _, _ in left)
            start = cut + 1

    @staticmethod
    def _common(text: str, left, right, low: int, high: int) -> int | None:
        """The blank nearest to the middle of the overlap that starts the same token in both
        encodings after the same token. The model puts one blank before whatever it encodes,
        so encoding goes on behind this one."""
        def boundaries(tokens):
            return {(a[2], b[0], b[2]) for a, b in zip(tokens, tokens[1:])}
        places = [at for _, at, _ in boundaries(left) & boundaries(right)
                  if low < at - 1 and at + 1 < high and text[at] == " "
                  and not text[at - 1].isspace() and not text[at + 1].isspace()
                  and BLANK not in text[at - 1:at + 2]]
        return min(places, key=lambda at: (abs(2 * at - low - high), at), default=None)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def add_token_counts(documents: DataFrame, model: bytes, name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of the whole ``text`` as column ``name`` (replaced if present).
    A null text counts as empty and has none. The model travels with the job, so executors
    need no copy of its file."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(model)
        for texts in batches:
            yield pd.Series(counter.counts([t or "" for t in texts]), dtype="int64")

    return documents.withColumn(name, count("text"))


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``model_path`` names the sentencepiece model; by default it is ``piece_bpe_32k.model`` in
    the folder of the environment variable TOKENIZER_DIR. ``over_limit`` marks texts of more
    than ``limit`` tokens.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (add_token_counts(documents, read_model(path))
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                    .alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit)
                    .alias("over_limit")))
