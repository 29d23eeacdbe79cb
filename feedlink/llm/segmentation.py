"""SentencePiece encoding with the N best segmentations, and decoding.

A forward Viterbi pass over the piece lattice gives the best score of every
prefix. These scores are exact estimates of the way still to go for an A-star
search that starts at the end, so the search finds complete segmentations in the
order of their scores and touches little else. Words are independent parts of the
lattice: each distinct word is searched once per task, and the N best
segmentations of a text combine those of its words.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlink.llm.annotate import annotated
from feedlink.llm.pieces import BLANK, Vocabulary, WordCache, normalizer

# Scores are summed as integers, so that equal sums are equal in any order.
UNIT = 1 << 32
NEVER = float("-inf")
# The loss of a word that has no second segmentation.
NO_OTHER = 1 << 62
# Words that are kept from one batch to the next.
MOST_WORDS = 200_000
# Characters of text that are split into words at once.
ENCODED_TOGETHER = 1_000_000


class WordLattice:
    """Segmentations of single words. Among equal scores the longer last piece goes first.

    A character that the vocabulary lacks is written as its bytes, or as the unknown
    piece in a vocabulary without bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids, self.unknown_id = vocabulary.byte_ids, vocabulary.unknown_id
        self.unknown = round(vocabulary.unknown_score * UNIT)
        self.singles = {p for p in vocabulary.scores if len(p) == 1}
        self.automaton = vocabulary.automaton({p: (round(s * UNIT), np.int32(vocabulary.ids[p]).tobytes())
                                               for p, s in vocabulary.scores.items()})

    def edges(self, word: str):
        """``(end, (length, _, (score, ids)))`` of every piece in the word, by end and then longest first."""
        if self.singles.issuperset(word):
            return self.automaton.iter(word)
        found = list(self.automaton.iter(word))
        for at, char in enumerate(word):
            if char not in self.singles:
                ids = [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown_id]
                found.append((at, (1, 0, (self.unknown, np.array(ids, np.int32).tobytes()))))
        return sorted(found, key=lambda edge: (edge[0], -edge[1][0]))

    def best(self, word: str) -> tuple:
        """Piece ids (as int32 bytes) and score of the best segmentation, and what the next one loses.

        Seen from the end, the second best leaves the best path at one position by
        its second best way in, so the least such gap is the loss.
        """
        size = len(word)
        forward, second, back = [0] + [NEVER] * size, [NEVER] * (size + 1), [None] * (size + 1)
        for end, edge in self.edges(word):
            end += 1
            score = edge[2][0] + forward[end - edge[0]]
            if score > forward[end]:
                second[end] = forward[end]
                forward[end] = score
                back[end] = edge
            elif score > second[end]:
                second[end] = score
        found, loss, at = [], NO_OTHER, size
        while at:
            length, _, (_, ids) = back[at]
            found.append(ids)
            if forward[at] - second[at] < loss:
                loss = forward[at] - second[at]
            at -= length
        found.reverse()
        return b"".join(found), forward[size], loss

    def search(self, word: str, n: int) -> list:
        """``(loss, ids)`` of the ``n`` best segmentations, by A-star search from the end."""
        ends: list = [[] for _ in range(len(word) + 1)]
        for end, (length, _, (score, ids)) in self.edges(word):
            ends[end + 1].append((end + 1 - length, score, ids))
        forward = [0]
        for end in ends[1:]:
            forward.append(max([forward[start] + score for start, score, _ in end]))
        found: list = []
        # (loss against the best, order, position, ids after it); the latest entry goes first among equals.
        agenda, order = [(0, 0, len(word), b"")], 0
        while agenda and len(found) < n:
            loss, _, at, after = heapq.heappop(agenda)
            if not at:
                found.append((loss, after))
                continue
            for start, score, ids in reversed(ends[at]):
                order -= 1
                heapq.heappush(agenda, (loss + forward[at] - forward[start] - score, order, start, ids + after))
        return found


class WordTable(dict):
    """Numbers words in order of their first use and keeps their best segmentations in flat arrays."""

    def __init__(self, best):
        super().__init__()
        self.best, self.new = best, []
        self.ids = np.zeros(0, np.int32)
        # Of each word: where its ids start and how many there are, its score, and what its next segmentation loses.
        self.rows = np.zeros((4, 0), np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(self.best(word))
        number = self[word] = len(self)
        return number

    def add_new(self) -> None:
        """Take the words numbered since the last call into the arrays."""
        if self.new:
            ids, scores, losses = zip(*self.new)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.rows = np.concatenate((self.rows, np.array([starts, lengths, scores, losses])), axis=1)
            self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(ids), np.int32)))
            self.new = []


def joined_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def text_alternatives(losses: np.ndarray, search, n: int) -> list:
    """The next ``n - 1`` segmentations of a text after the best one, from those of its words.

    ``losses`` has what each word's second segmentation loses, and ``search(i)`` returns the
    segmentations of word ``i``. Each result is ``(loss, [(word, ids), ...])``, the words
    that differ from the best segmentation and their pieces. Only the ``n - 1``
    words with the least losses can take part, so only they are searched.
    """
    if n < 2 or not len(losses):
        return []
    last = min(n - 1, len(losses)) - 1
    chosen = np.flatnonzero(losses <= np.partition(losses, last)[last])
    chosen = [i for loss, i in sorted(zip(losses[chosen].tolist(), chosen.tolist()))[: n - 1] if loss < NO_OTHER]
    ways = [search(i) for i in chosen]
    losses = [[loss for loss, _ in way] for way in ways]
    agenda, seen, found = [(0, (0,) * len(losses))], set(), []
    while agenda and len(found) < n:
        loss, choice = heapq.heappop(agenda)
        found.append((loss, [(chosen[k], ways[k][c][1]) for k, c in enumerate(choice) if c]))
        for k, c in enumerate(choice):
            more = (*choice[:k], c + 1, *choice[k + 1:])
            if c + 1 < len(losses[k]) and more not in seen:
                seen.add(more)
                heapq.heappush(agenda, (loss - losses[k][c] + losses[k][c + 1], more))
    return found[1:]


def apply_changes(ids: list, changes: list) -> list:
    """The whole segmentation that ``changes`` make of the best one's ``ids``."""
    ids = list(ids)
    for change in sorted(changes, key=lambda c: -c["at"]):
        ids[change["at"]: change["at"] + change["length"]] = change["ids"]
    return ids


class Decoder:
    """Text from piece ids: pieces one after the other, blanks restored, the added first one removed."""

    def __init__(self, vocabulary: Vocabulary):
        parts = {i: p.replace(BLANK, " ").encode() for p, i in vocabulary.ids.items()}
        parts |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.parts = pa.array([parts.get(i, b"") for i in range(max([*parts, vocabulary.unknown_id]) + 1)], pa.large_binary())

    def __call__(self, ids: np.ndarray, bounds: np.ndarray) -> list:
        """The UTF-8 bytes of several texts; text ``i`` has the pieces ``ids[bounds[i]:bounds[i + 1]]``."""
        found = self.parts.take(pa.array(ids))
        _, offsets, data = found.buffers()
        at = np.frombuffer(offsets, np.int64, len(ids) + 1, found.offset * 8)[bounds].tolist()
        data = memoryview(data if data is not None else b"")
        return [bytes(data[start + (data[start: start + 1] == b" "): end]) for start, end in zip(at[:-1], at[1:])]


def lists(counts: list, values: pa.Array) -> pa.Array:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *counts]).astype(np.int32), values)


def with_pieces(docs: DataFrame, model: bytes, n: int = 4, keep=None) -> DataFrame:
    """``docs`` with a struct ``encoded`` that holds the ``n`` best segmentations of ``text``.

    ``ids`` and ``score`` (log probability) are the best one's; ``alternatives`` lists the next ones
    by their scores and by what they change in ``ids`` (see ``apply_changes``). ``n_pieces`` is the
    length of ``ids``, and ``restored`` says whether decoding them gives the text back. ``model`` is
    a serialized SentencePiece model. A null text is encoded like an empty one, as no pieces. Each of
    several repeated rows gets the same result; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        vocabulary = Vocabulary.load(shared.value)
        lattice, decode = WordLattice(vocabulary), Decoder(vocabulary)
        normalize, split = normalizer(shared.value), vocabulary.words.findall
        table = WordTable(lattice.best)
        ways = WordCache(lambda word: lattice.search(word, n), 10_000)

        def encode(texts: list) -> tuple:
            """Piece ids of all texts, and per text their number, score and alternatives, and whether they give it back."""
            nonlocal table
            if len(table) > MOST_WORDS:
                table = WordTable(lattice.best)
            words_of = [split(normalize(text)) for text in texts]
            numbers_of = [np.array([table[word] for word in words], np.int64) for words in words_of]
            table.add_new()
            ids, totals, others = [], [], []
            for words, numbers in zip(words_of, numbers_of):
                starts, lengths, scores, losses = table.rows[:, numbers]
                ids.append(table.ids[joined_runs(starts, lengths)])
                totals.append(int(scores.sum()))
                before = np.cumsum(lengths) - lengths
                others.append([((totals[-1] - loss) / UNIT, [(before[i], lengths[i], other) for i, other in changes])
                               for loss, changes in text_alternatives(losses, lambda i: ways[words[i]], n)])
            counts, ids = [len(own) for own in ids], np.concatenate(ids)
            decoded = decode(ids, np.cumsum([0, *counts]))
            return ids, list(zip(counts, totals, others, (own == text.encode() for own, text in zip(decoded, texts))))

        def judge(batch):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            cuts = np.searchsorted(ends, np.arange(ENCODED_TOGETHER, ends[-1] + 1, ENCODED_TOGETHER), "right")
            bounds = np.unique([0, *cuts, len(texts)])
            parts = [encode(texts[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]
            counts, totals, others, restored = zip(*(row for _, rows in parts for row in rows))
            ways_of = [way for own in others for way in own]
            changes = [change for _, own in ways_of for change in own]
            new_ids = pa.array(np.frombuffer(b"".join([c[2] for c in changes]), np.int32))
            changed = pa.StructArray.from_arrays(
                [pa.array([c[0] for c in changes], pa.int32()), pa.array([c[1] for c in changes], pa.int32()),
                 lists([len(c[2]) // 4 for c in changes], new_ids)], ["at", "length", "ids"])
            alternatives = pa.StructArray.from_arrays(
                [pa.array([score for score, _ in ways_of], pa.float64()), lists([len(own) for _, own in ways_of], changed)],
                ["score", "changes"])
            return [np.array(counts, np.int64), lists(counts, pa.array(np.concatenate([ids for ids, _ in parts]))),
                    np.array(totals, np.float64) / UNIT, lists([len(own) for own in others], alternatives), np.array(restored)]

        return judge

    fields = ("n_pieces long, ids array<int>, score double, alternatives array<struct<score: double, "
              "changes: array<struct<at: int, length: int, ids: array<int>>>>>, restored boolean")
    return annotated(docs, "encoded", fields, prepare, keep)
