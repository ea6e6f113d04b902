"""Quality scores from random-indexing word vectors and a small network.

Frequent words stand for themselves; any other word stands for its shape (case, digits and
punctuation), and a word that repeats its predecessor stands for a repetition. Each of these
types gets a sparse random index vector; its word vector is the sum of the index vectors of its
neighbours in the training texts. A document is the mean of the vectors of its words, and a
two-layer network maps it to a probability, calibrated by a temperature on texts kept from
training.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import ship_with_tasks
from eventide.llm.labelled import fold, labelled_sample
from eventide.sources.tables import read_table

ship_with_tasks(__name__)

DIMENSIONS = 64
SLICE_WORDS = 1 << 18
CACHED_WORDS = 1 << 20

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
_REPEATED_SIGN = re.compile(r"([^\w\s])\1+")
REPEAT = "\trepeat"


def _case(match: re.Match) -> str:
    s = match.group()
    return "x" if s.islower() else "X" if s.isupper() and len(s) > 1 else "Xx"


def shape(word: str) -> str:
    """Case, digits and punctuation of a word: ``Hello!!!`` gives ``Xx!!``, after a tab that no
    word can hold."""
    signs = _REPEATED_SIGN.sub(r"\1\1", _DIGITS.sub("9", _LETTERS.sub(_case, word[:200])))
    return "\t" + signs[:16]


def index_vector(name: str) -> np.ndarray:
    """The sparse random vector of a type: eight entries of 1 or -1, fixed by its name."""
    rng = np.random.default_rng(zlib.crc32(name.encode("utf-8", "replace")))
    v = np.zeros(DIMENSIONS, np.float32)
    v[rng.choice(DIMENSIONS, 8, replace=False)] = rng.choice([-1, 1], 8)
    return v


class WordTypes:
    """Numbers of the types of words; types that training has not met have none."""

    def __init__(self, numbers: dict[str, int], frozen: bool):
        self.numbers, self.frozen, self.cache = numbers, frozen, {}

    def _number(self, word: str) -> int:
        name = word if word in self.numbers else shape(word)
        if not self.frozen:
            self.numbers.setdefault(name, len(self.numbers))
        number = self.numbers.get(name, -1)
        if len(self.cache) < CACHED_WORDS:
            self.cache[word] = number
        return number

    def sequence(self, words: list[str]) -> np.ndarray:
        repeat, get = self.numbers[REPEAT], self.cache.get
        out, before = [], None
        for word in words:
            number = get(word)
            out.append(repeat if word == before else
                       self._number(word) if number is None else number)
            before = word
        return np.array(out, np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Types, their vectors, and the network with its input scale and temperature."""

    numbers: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        z = logits(self.layers, (pooled - self.mean) / self.spread) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def logits(layers, x: np.ndarray) -> np.ndarray:
    return np.tanh(x @ layers[0] + layers[1]) @ layers[2] + layers[3]


def word_vectors(texts: list[np.ndarray], names: list[str]) -> np.ndarray:
    """Sums of the index vectors of the two neighbours on either side, at unit length, next to
    the type's own index vector."""
    index = np.stack([index_vector(n) for n in names])
    context = np.zeros_like(index)
    for ids in texts:
        for k in (1, 2):
            if len(ids) > k:
                np.add.at(context, ids[k:], index[ids[:-k]])
                np.add.at(context, ids[:-k], index[ids[k:]])
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return np.concatenate([context / np.maximum(length, 1e-6), index / np.sqrt(8)], 1)


def pool(types: WordTypes, vectors: np.ndarray, text: str | None) -> np.ndarray:
    """Mean word vector of a whole text, and the logarithm of its length in words."""
    words, counts = (text or "").split(), np.zeros(len(vectors))
    for i in range(0, len(words), SLICE_WORDS):
        ids = types.sequence(words[i:i + SLICE_WORDS])
        counts += np.bincount(ids[(ids >= 0) & (ids < len(vectors))], minlength=len(vectors))
    used = np.flatnonzero(counts)
    mean = counts[used] @ vectors[used] / max(1, len(words))
    return np.concatenate([mean, [np.log1p(len(words)) / 10]])


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60,
                  rate: float = 0.003) -> tuple[np.ndarray, ...]:
    """Two layers fitted by Adam on the cross entropy, from a fixed seed."""
    rng, width = np.random.default_rng(0), x.shape[1]
    layers = [rng.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden),
              rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second, t = [0 * p for p in layers], [0 * p for p in layers], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 128):
            rows = order[i:i + 128]
            h = np.tanh(x[rows] @ layers[0] + layers[1])
            z = np.clip(h @ layers[2] + layers[3], -30, 30)
            error = (1 / (1 + np.exp(-z)) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - h * h)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0),
                      h.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            t += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                layers[k] = layers[k] - rate * (first[k] / (1 - 0.9 ** t)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)
    return tuple(layers)


def best_temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The temperature from 1/4 to 8 with the least cross entropy."""
    choices = np.geomspace(0.25, 8, 41)
    loss = [np.mean(np.logaddexp(0, np.where(y > 0, -z, z) / t)) for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(sample: pd.DataFrame, frequent: int = 5000) -> QualityModel | None:
    """Fit a model on texts with a 0/1 ``label``; None when a class has no texts. Every fifth
    text is kept from the network and sets the temperature."""
    if sample["label"].nunique() < 2:
        return None
    seen: Counter[str] = Counter()
    for text in sample["text"]:
        seen.update(set(text.split()))
    words = sorted((w for w, n in seen.items() if n >= 20), key=lambda w: (-seen[w], w))
    numbers = {name: i for i, name in enumerate([REPEAT, *words[:frequent]])}
    types = WordTypes(numbers, frozen=False)
    vectors = word_vectors([types.sequence(t.split()) for t in sample["text"]], list(numbers)) \
        if sample["text"].str.strip().any() else np.zeros((len(numbers), 2 * DIMENSIONS))
    x = np.stack([pool(types, vectors, t) for t in sample["text"]])
    y = sample["label"].to_numpy(float)
    kept = sample.groupby("label").cumcount().to_numpy() % 5 == 4
    mean, spread = x[~kept].mean(0), x[~kept].std(0) + 1e-3
    layers = train_network((x[~kept] - mean) / spread, y[~kept])
    warmth = best_temperature(logits(layers, (x[kept] - mean) / spread), y[kept]) \
        if kept.any() else 1.0
    return QualityModel(numbers, vectors, mean, spread, layers, warmth)


def add_quality(documents: DataFrame, model: QualityModel | None,
                name: str = "quality") -> DataFrame:
    """Add the probability that ``text`` is of good quality as column ``name`` (replaced if
    present). Whole texts are read; a null text counts as empty. Without a model every
    document gets 0.5."""
    if model is None:
        return documents.withColumn(name, F.lit(0.5))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        types = WordTypes(model.numbers, frozen=True)
        for texts in batches:
            pooled = [pool(types, model.vectors, t) for t in texts]
            yield pd.Series(model.probability(np.stack(pooled)) if pooled else [],
                            dtype="float64")

    return documents.withColumn(name, score("text"))


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = 3000,
                max_chars: int = 20_000_000) -> QualityModel | None:
    """Train on at most ``per_class`` whole labelled texts of each class, none of them from the
    held-out third of all ids."""
    return train(labelled_sample(documents, labels, "quality", fold(3) != 1, per_class,
                                 max_chars))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``. ``held_out`` marks
    the third of all ids whose labels training never reads (a null id counts as not held
    out)."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_table(spark, data_dir, "labels"))
    scored = add_quality(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
