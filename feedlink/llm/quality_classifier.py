"""Text quality by logistic regression on hashed word n-grams.

Words are runs of letters and digits; every other visible character is a word of
its own, so decoration and broken markup are evidence like any other word. The
weights are fitted with follow-the-regularised-leader updates on a bounded sample
of labelled rows; a score is the sparse dot product of the weights with the
shares that a text's n-grams have in it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.llm.annotate import annotated
from feedlink.llm.words import ALPHANUMERIC, LOWER_ASCII, NOT_SPACE, mix, runs, span_hashes, text_blocks

# One n-gram for every word that repeats the word before it, whatever the word.
REPEAT = np.uint64(0xD1770D1770D1770D)
_MARKS = NOT_SPACE & ~ALPHANUMERIC[LOWER_ASCII]


def ngram_buckets(texts, bits: int, longest: int = 2):
    """Hash buckets of all 1- to ``longest``-grams of each text, repeats included."""
    for block in text_blocks(texts, ALPHANUMERIC, LOWER_ASCII):
        starts, ends = np.zeros(len(block.data) + 1, bool), np.zeros(len(block.data) + 1, bool)
        marks = np.flatnonzero(_MARKS[block.data])
        starts[block.starts] = starts[marks] = True
        ends[block.ends] = ends[marks + 1] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        words = span_hashes(block.data, starts, ends)
        bounds = np.searchsorted(starts, block.bounds)
        for first, last in zip(bounds[:-1], bounds[1:]):
            own = words[first:last]
            grams, found = own, [own]
            for n in range(1, min(longest, len(own))):
                grams = mix(grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[n:])
                grams[own[n:] == own[n - 1: -1]] = REPEAT
                found.append(grams)
            yield (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64)


class FollowTheLeader:
    """Logistic regression whose weights follow from summed gradients, one row at a time."""

    def __init__(self, bits: int, alpha: float, beta: float, l1: float, l2: float):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.sums, self.squares = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        sums = self.sums[at]
        rate = (self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2
        return np.where(np.abs(sums) <= self.l1, 0.0, (np.sign(sums) * self.l1 - sums) / rate)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        squares = self.squares[at]
        change = (np.sqrt(squares + gradient ** 2) - np.sqrt(squares)) / self.alpha
        self.sums[at] += gradient - change * weights
        self.squares[at] = squares + gradient ** 2


def draw_labels(labels: DataFrame, key: str, per_label: int = 3000) -> DataFrame:
    """About ``per_label`` rows of each quality label, chosen by a hash of their key.

    Drawing labels before their texts are fetched keeps the other texts where they are.
    """
    counts = {r["quality"]: r["count"] for r in labels.where("quality in (0, 1)").groupBy("quality").count().collect()}
    place = F.xxhash64(key).bitwiseAND(F.lit((1 << 62) - 1)) / F.lit(float(1 << 62))
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("quality") == label, F.lit(per_label / count)).otherwise(share)
    return labels.where(place < share).orderBy(place).limit(4 * per_label)


def train_quality_model(labelled: DataFrame, per_label: int = 3000, bits: int = 18, epochs: int = 4,
                        alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1,
                        seed: int = 11) -> np.ndarray:
    """Weights per hash bucket, then the intercept, from the sample ``labelled(text, quality)``.

    At most ``4 * per_label`` rows are used (see ``draw_labels``). Their n-gram shares
    are computed in tasks and sent to the Spark driver, which runs the updates in
    random order. Without any labelled row all weights are zero.
    """
    rows = labelled.where("quality in (0, 1)").select("text", F.col("quality").cast("int").alias("quality"))

    def bags(batches):
        import pyarrow as pa
        for batch in batches:
            found = [np.unique(b, return_counts=True) for b in ngram_buckets(batch.column("text"), bits)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array([f[0] for f in found], pa.list_(pa.int64())),
                 pa.array([f[1] / max(f[1].sum(), 1) for f in found], pa.list_(pa.float64()))],
                names=["quality", "buckets", "shares"])

    drawn = (rows.orderBy(F.xxhash64("text"), "quality").limit(4 * per_label)
             .mapInArrow(bags, "quality int, buckets array<long>, shares array<double>").toArrow())
    labels = drawn.column("quality").to_pylist()
    examples = [(np.append(b.values.to_numpy(), 1 << bits), np.append(s.values.to_numpy() * SCALE, 1.0))
                for b, s in zip(drawn.column("buckets"), drawn.column("shares"))]
    model = FollowTheLeader(bits, alpha, beta, l1, l2)
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            model.learn(*examples[i], labels[i])
    return model.weights()


# Shares are small numbers; this keeps their gradients above the L1 threshold.
SCALE = 10.0


def with_quality_score(docs: DataFrame, weights: np.ndarray, keep=None) -> DataFrame:
    """``docs`` with a struct ``classified``: ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    The score is the probability that the label is 1. A null or empty text has no n-grams
    and gets the score of the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    bits = len(weights).bit_length() - 1

    def prepare():
        weights = shared.value

        def judge(batch):
            sums = np.array([weights[found].mean(dtype=np.float64) if len(found) else 0.0
                             for found in ngram_buckets(batch.column("text"), bits)])
            scores = 1 / (1 + np.exp(-np.clip(SCALE * sums + weights[-1], -30, 30)))
            return [scores, (scores >= 0.5).astype(np.int32)]

        return judge

    return annotated(docs, "classified", "score double, predicted int", prepare, keep)
