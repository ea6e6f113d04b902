"""Toxicity scores by compression distance.

A text is lower-cased and written as a sequence of 4-byte codes, one for each run of five
characters. In this form a phrase that a dictionary knows is one long match and anything else
is incompressible, so the compressed length of a short window says how much of it the
dictionary holds. Two zstandard dictionaries are trained, one on toxic and one on ordinary
texts; each holds the phrases that its own class has and the other hardly has. A window's
evidence is its length under the ordinary dictionary less its length under the toxic one. The
three strongest windows of a document count, and a logistic curve fitted on texts that the
dictionaries have not seen turns their sum into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import ship_with_tasks
from eventide.llm.labelled import fold, labelled_sample
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

GRAM = 5
WINDOW = 64
STRONGEST = 3
PHRASE = 16
SLICE = WINDOW * 4096


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the logistic curve ``1 / (1 + exp(-(slope * x + offset)))``."""

    toxic: bytes
    ordinary: bytes
    slope: float
    offset: float


def gram_codes(text: str) -> np.ndarray:
    """A 32-bit code for every run of five characters; white space counts as one blank."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    if len(chars) < GRAM:
        chars = np.concatenate([chars, np.full(GRAM - len(chars), 32, np.uint32)])
    n = len(chars) - GRAM + 1
    h = chars[:n] * np.uint32(0x9E3779B1)
    for i in range(1, GRAM):
        h = ((h ^ (h >> np.uint32(15))) + chars[i:i + n]) * np.uint32(0x9E3779B1)
    return h ^ (h >> np.uint32(13))


def plain(text: str | None) -> str:
    return f" {' '.join((text or '').lower().split())} "


def _typical(own: list[np.ndarray], other: list[np.ndarray], ratio: float) -> np.ndarray:
    """Codes that occur in at least four texts of ``own`` and, by share of texts, ``ratio``
    times as often as in ``other``."""
    def counts(texts):
        found = [np.unique(x) for x in texts] or [np.zeros(0, np.uint32)]
        return np.unique(np.concatenate(found), return_counts=True)
    codes, n = counts(own)
    codes_other, n_other = counts(other)
    there = np.zeros(len(codes))
    _, i, j = np.intersect1d(codes, codes_other, assume_unique=True, return_indices=True)
    there[i] = n_other[j]
    return codes[(n >= 4) & (n * len(other) > ratio * (there + 0.5) * len(own))]


def train_dictionary(own: list[np.ndarray], other: list[np.ndarray], size: int,
                     ratio: float = 8.0) -> bytes:
    """Phrases typical of ``own``, the most frequent last, where references are cheapest."""
    typical = _typical(own, other, ratio)
    phrases: Counter[bytes] = Counter()
    for codes in own:
        inside = np.isin(codes, typical).astype(np.int8)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], inside, [0]])))
        for start, end in zip(edges[::2], edges[1::2]):
            for at in range(start, end - 1, PHRASE):  # long phrases in parts
                phrases[codes[at:min(end, at + PHRASE)].tobytes()] += 1
    kept, used = [], 0
    for phrase, n in sorted(phrases.items(), key=lambda x: (-x[1], x[0])):
        if n < 3 or used + len(phrase) > size:
            break
        kept.append(phrase)
        used += len(phrase)
    return b"".join(reversed(kept)) or bytes(64)


class Distance:
    """Evidence of toxicity in whole texts, from two dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = self._compressor(toxic), self._compressor(ordinary)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters.from_level(
            1, window_log=16, hash_log=13, chain_log=13, min_match=7, write_content_size=False,
            write_dict_id=False, write_checksum=False)
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=params)

    def evidence(self, text: str | None) -> float:
        """Bytes that the toxic dictionary saves in the strongest windows of the text."""
        text, best = plain(text), np.zeros(0)
        for start in range(0, max(1, len(text) - GRAM + 1), SLICE):
            codes = gram_codes(text[start:start + SLICE + GRAM - 1])
            at = np.arange(0, len(codes), WINDOW)
            spans = np.stack([at, np.minimum(WINDOW, len(codes) - at)], 1).astype("<u8") * 4
            windows = zstandard.BufferWithSegments(codes.tobytes(), spans.tobytes())
            less = (self._lengths(self.ordinary, windows) - self._lengths(self.toxic, windows))
            best = np.sort(np.concatenate([best, less]))[-STRONGEST:]
        return float(best.sum())

    @staticmethod
    def _lengths(compressor, windows) -> np.ndarray:
        return np.array([len(x) for x in compressor.multi_compress_to_buffer(windows)], float)


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton steps with a small
    penalty that keeps them finite when the classes separate."""
    scale = max(1.0, float(np.abs(x).max(initial=1.0)))
    a = np.stack([x / scale, np.ones(len(x))], 1)
    w, ridge = np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge,
                               a.T @ (y - p) - ridge @ w)
        w = w + np.clip(step, -5, 5)
    return float(w[0] / scale), float(w[1])


def train(sample: pd.DataFrame, dictionary_bytes: int = 32768) -> ToxicityModel | None:
    """Fit a model on texts with a 0/1 ``label``; None when a class has no texts. Every third
    text is kept from the dictionaries and calibrates the curve."""
    if sample["label"].nunique() < 2:
        return None
    turn = sample.groupby("label").cumcount().to_numpy() % 3
    label = sample["label"].to_numpy()
    sides = [[gram_codes(plain(t)) for t in sample["text"][(label == side) & (turn > 0)]]
             for side in (0, 1)]
    toxic = train_dictionary(sides[1], sides[0], dictionary_bytes)
    ordinary = train_dictionary(sides[0], sides[1], dictionary_bytes)
    distance, unseen = Distance(toxic, ordinary), turn == 0
    x = np.array([distance.evidence(t) for t in sample["text"][unseen]])
    return ToxicityModel(toxic, ordinary, *fit_curve(x, label[unseen].astype(float)))


def add_toxicity(documents: DataFrame, model: ToxicityModel | None,
                 name: str = "toxicity") -> DataFrame:
    """Add the probability that ``text`` is toxic as column ``name`` (replaced if present).

    The whole text is read in slices of bounded size. A null text counts as empty; without a
    model every document gets 0.
    """
    if model is None:
        return documents.withColumn(name, F.lit(0.0))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance = Distance(model.toxic, model.ordinary)
        for texts in batches:
            yield pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, model.slope
                             * distance.evidence(t) + model.offset)))) for t in texts],
                            dtype="float64")

    return documents.withColumn(name, score("text"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 3000,
                 max_chars: int = 20_000_000) -> ToxicityModel | None:
    """Train on at most ``per_class`` whole labelled texts of each class, none of them from the
    held-out fifth of all ids."""
    return train(labelled_sample(documents, labels, "toxic", fold(5) != 0, per_class,
                                 max_chars))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``. ``held_out`` marks
    the fifth of all ids whose labels training never reads (a null id counts as not held
    out)."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    scored = add_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
