"""Token counts without tokens: a Viterbi pass that only carries scores and counts."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedlink.llm.annotate import annotated
from feedlink.llm.pieces import Vocabulary, WordCache, normalizer


NEVER = float("-inf")


class PieceCounter:
    """The number of pieces in a word's best segmentation.

    An Aho-Corasick automaton lists all vocabulary matches by their end. At equal
    scores the segmentation with the longest last piece wins, as in the tokenizer,
    which keeps the first best way to reach a position. A character outside the
    vocabulary is one unknown piece, or as many byte pieces as it has bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.matches = vocabulary.automaton({piece: 1 for piece in vocabulary.scores})
        self.unknown, self.by_bytes = vocabulary.unknown_score, bool(vocabulary.byte_ids)
        self.singles = {p for p in vocabulary.scores if len(p) == 1}

    def __call__(self, word: str) -> int:
        scores, counts = [0.0] + [NEVER] * len(word), [0] * (len(word) + 1)
        known = self.singles.issuperset(word)
        # Matches come by their end, and those with one end by increasing start.
        for end, (length, score, pieces) in self.matches.iter(word) if known else self.with_unknown(word):
            score += scores[end + 1 - length]
            if score > scores[end + 1]:
                scores[end + 1], counts[end + 1] = score, counts[end + 1 - length] + pieces
        return counts[-1]

    def with_unknown(self, word: str) -> list:
        """The matches, and an unknown piece wherever the vocabulary lacks the character."""
        found = list(self.matches.iter(word))
        for at, char in enumerate(word):
            if char not in self.singles:
                found.append((at, (1, self.unknown, len(char.encode()) if self.by_bytes else 1)))
        return sorted(found, key=lambda match: (match[0], -match[1][0]))


def with_token_count(docs: DataFrame, model: bytes, keep=None) -> DataFrame:
    """``docs`` with a struct ``tokens``: ``n_tokens, n_chars`` of ``text``.

    ``model`` is a serialized SentencePiece model. A null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        vocabulary = Vocabulary.load(shared.value)
        normalize, split = normalizer(shared.value), vocabulary.words.findall
        count = WordCache(PieceCounter(vocabulary)).__getitem__

        def judge(batch):
            tokens = []
            for text in batch.column("text"):
                text = normalize(text.as_py() or "")
                tokens.append(sum(map(count, split(text))))
            return [np.array(tokens, np.int64), pc.fill_null(pc.utf8_length(batch.column("text")), 0).cast("int64")]

        return judge

    return annotated(docs, "tokens", "n_tokens long, n_chars long", prepare, keep)
