"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed letter n-grams, followed by a
linear softmax. Both are trained together by stochastic gradient descent on a
bounded sample; every text is then scored as a whole. Confidences are calibrated
on rows that the training did not see, and texts without a confident language are
marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.llm.annotate import annotated
from feedlink.llm.words import ALPHANUMERIC, LOWER_ASCII, text_bytes

UNDETERMINED = "und"
_DIGITS = np.isin(LOWER_ASCII, list(b"0123456789"))
_LETTER = ALPHANUMERIC & ~_DIGITS


def subwords(data: np.ndarray, buckets: int) -> np.ndarray:
    """Hash buckets of the 3- and 5-byte windows around letters, in UTF-8 and lower case.

    Anything but letters counts as a blank, so windows also see where words begin and end.
    """
    folded = np.zeros(len(data) + 10, np.uint8)
    folded[1: len(data) + 1] = np.where(_LETTER[LOWER_ASCII[data]], LOWER_ASCII[data], 0)
    # Latin letters with accents: the second byte of a capital is 32 below the small one's.
    capital = (folded[:-1] == 0xC3) & (folded[1:] >= 0x80) & (folded[1:] <= 0x9E)
    folded[1:][capital] += 32
    windows = np.ndarray((len(data),), "<u8", folded, strides=(1,))
    middle = folded[1: len(data) + 1] != 0
    found = []
    for width in (3, 5):
        keys = windows[middle] & np.uint64((1 << (8 * width)) - 1)
        found.append((keys * np.uint64(0x9E3779B97F4A7C15) + np.uint64(width)) >> np.uint64(64 - buckets))
    return np.concatenate(found).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list
    embeddings: np.ndarray   # one row per hash bucket
    weights: np.ndarray      # one column per language
    bias: np.ndarray
    buckets: int             # as a power of two
    temperature: float = 1.0

    def text_vector(self, data: np.ndarray) -> np.ndarray:
        total, count = np.zeros(self.embeddings.shape[1]), 0
        for at in range(0, len(data), 1 << 18):
            found = subwords(data[at: at + (1 << 18)], self.buckets)
            total += self.embeddings[found].sum(axis=0, dtype=np.float64)
            count += len(found)
        return total / max(count, 1)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = (vectors @ self.weights + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def row_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    data, bounds = text_bytes(texts)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        yield data[start:stop]


def training_sample(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, and never more than twice that on average.

    Rows are chosen by a hash of their text, so repeated runs choose the same ones.
    """
    order = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) / F.lit(float(1 << 62))
    counts = labelled.groupBy(label).count()
    # One row per label: small enough to send to every task.
    drawn = labelled.join(F.broadcast(counts), label).where(order * F.col("count") < per_label)
    return drawn.orderBy(order, label).select("text", label).limit(2 * per_label * max(counts.count(), 1))


def train_language_model(labelled: DataFrame, per_language: int = 400, buckets: int = 16, width: int = 16,
                         epochs: int = 6, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit a model to ``labelled(text, lang)``; rows without text or language are left out.

    The sample, about ``per_language`` texts of each language, is what reaches the
    Spark driver. A fifth of it only serves the calibration.
    """
    rows = training_sample(labelled.where("text is not null and lang is not null"), "lang", per_language).toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    random = np.random.default_rng(seed)
    model = LanguageModel(languages, (random.random((1 << buckets, width), np.float32) - 0.5) / width,
                          np.zeros((width, len(languages))), np.zeros(len(languages)), buckets)
    texts = [t.encode() for t in rows.column("text").to_pylist()]
    targets = np.array([languages.index(x) for x in rows.column("lang").to_pylist()], np.int64)
    bags = []
    for text in texts:
        found, counts = np.unique(subwords(np.frombuffer(text, np.uint8), buckets), return_counts=True)
        bags.append((found, (counts / max(counts.sum(), 1)).astype(np.float32)))
    order = random.permutation(len(bags))
    held, order = order[: len(order) // 5], order[len(order) // 5:]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(order):
            found, share = bags[i]
            if not len(found):
                continue
            vector = share @ model.embeddings[found]
            error = model.probabilities(vector[None])[0]
            error[targets[i]] -= 1
            back = model.weights @ error
            model.weights -= step * np.outer(vector, error)
            model.bias -= 0.01 * step * error
            # Each n-gram moves by its share, scaled so that the text's mean moves by one step.
            model.embeddings[found] -= (step * share / (share @ share))[:, None] * back.astype(np.float32)
    if len(held):
        vectors = np.array([bags[i][1] @ model.embeddings[bags[i][0]] for i in held])
        model.temperature = calibrated_temperature(model, vectors, targets[held])
    return model


def calibrated_temperature(model: LanguageModel, vectors: np.ndarray, targets: np.ndarray) -> float:
    """The temperature under which held-out labels are likeliest."""
    def loss(temperature: float) -> float:
        model.temperature = temperature
        chosen = model.probabilities(vectors)[np.arange(len(targets)), targets]
        return float(-np.log(np.maximum(chosen, 1e-12)).sum())

    return min(np.geomspace(0.25, 8, 41).tolist(), key=loss)


def with_language(docs: DataFrame, model: LanguageModel, least_confidence: float = 0.5, keep=None) -> DataFrame:
    """``docs`` with a struct ``language``: ``lang, score, rejected`` for ``text``.

    ``score`` is the calibrated probability of ``lang``. A null text or one without
    a letter gets the language ``und`` with score 0. Rejected are these and texts
    whose score is below ``least_confidence``, where the language is likelier wrong than right.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value

        def judge(batch):
            vectors = np.array([model.text_vector(data) for data in row_bytes(batch.column("text"))])
            lettered = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            if not model.languages:
                lettered = np.zeros(len(vectors), bool)
                scores, names = np.zeros(len(vectors)), np.full(len(vectors), UNDETERMINED)
            else:
                chances = model.probabilities(vectors)
                scores = np.where(lettered, chances.max(axis=1), 0.0)
                names = np.where(lettered, np.array(model.languages)[chances.argmax(axis=1)], UNDETERMINED)
            return [pa.array(names.tolist(), pa.string()), scores, ~lettered | (scores < least_confidence)]

        return judge

    return annotated(docs, "language", "lang string, score double, rejected boolean", prepare, keep,
                     has_letter=F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
