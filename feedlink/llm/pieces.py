"""Unigram segmentation of words into the pieces of a SentencePiece vocabulary.

A piece never spans a word border: the blank (written as a low line) only begins a
piece. The best segmentation of a text is therefore that of its words, one after
the other, and each distinct word needs to be segmented once per task.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import ahocorasick
import sentencepiece

BLANK = "▁"
LATIN = "A-Za-z\u00c0-\u024f"
# Words with the blanks before them; blanks at the end of a text are a word too.
WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+$")
# The same, with runs of Latin letters apart from what stands next to them.
LETTER_RUNS = re.compile(f"{BLANK}*[{LATIN}]+|{BLANK}*[^{BLANK}{LATIN}]+|{BLANK}+$")
MIXED = re.compile(f"[{LATIN}][^{LATIN}]|[^{BLANK}{LATIN}][{LATIN}]")
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces with their ids and log probabilities."""

    ids: dict
    scores: dict
    byte_ids: list = field(default_factory=list)
    unknown_id: int = 0

    @classmethod
    def load(cls, model: bytes) -> Vocabulary:
        """Read a serialized SentencePiece model.

        A unigram model brings log probabilities. A model of ranked merges brings
        ranks (0, -1, -2, ...); its pieces get the log probabilities that Zipf's law
        gives to their ranks, so that its vocabulary serves unigram segmentation too.
        """
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(reader.get_piece_size())
                 if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i))]
        given = {reader.id_to_piece(i): reader.get_score(i) for i in plain}
        ids = {reader.id_to_piece(i): i for i in plain}
        if all(float(s).is_integer() for s in given.values()):
            ranked = sorted(given, key=lambda p: (-given[p], ids[p]))
            total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
            given = {p: -math.log(rank) - total for rank, p in enumerate(ranked, 1)}
        spanning = [p for p in given if BLANK in p.lstrip(BLANK)]
        if spanning:
            raise ValueError(f"pieces that span words are not supported, such as {spanning[0]!r}")
        byte_ids = [i for i in range(reader.get_piece_size()) if reader.is_byte(i)]
        return cls(ids, given, byte_ids, reader.unk_id())

    @property
    def words(self) -> re.Pattern:
        """Splits a text where no piece can stand across; the finer split has fewer distinct words."""
        return WORDS if any(MIXED.search(p) for p in self.scores) else LETTER_RUNS

    @property
    def unknown_score(self) -> float:
        return min(self.scores.values()) - UNKNOWN_PENALTY

    def automaton(self, values: dict) -> ahocorasick.Automaton:
        """Finds all pieces of a text in one pass, as ``(length, score, value of the piece)``."""
        found = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            found.add_word(piece, (len(piece), score, values[piece]))
        found.make_automaton()
        return found


class WordCache(dict):
    """Results per word that are computed on first use and kept while the word stays in use.

    At ``most_words`` entries the cache starts anew, but takes over what it needs again.
    """

    def __init__(self, compute, most_words: int = 150_000):
        super().__init__()
        self.compute, self.most_words, self.older = compute, most_words, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.most_words:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


def normalizer(model: bytes):
    """The model's own text normalisation, with blanks written as in its pieces."""
    return sentencepiece.SentencePieceProcessor(model_proto=model).normalize
