"""Benchmark passages in training text, found with suffix arrays of the training text.

The words of a shard of documents are sorted as suffixes. Every window of a test
item's words is then located by binary search among them, which gives all its
verbatim occurrences at once. Windows that continue each other make up the
longest match, reported with its place in the document and in the item.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlink.llm.annotate import annotated
from feedlink.llm.quality_rules import per_row
from feedlink.llm.storage import stored
from feedlink.llm.words import ALPHANUMERIC, LOWER_ASCII, ngram_hashes, text_blocks


def ranked(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Dense ranks of positions whose sorted ``order`` is given."""
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Word positions in the order of the text that follows, compared over at least ``depth`` words.

    Ranks over 1, 2, 4, ... words are refined by sorting pairs of them. A pair and its
    position fit into one integer for up to two million words, which sorts fastest.
    """
    size = len(words)
    bits = max(size.bit_length(), 1)
    order = np.argsort(words, kind="stable")
    ranks, length = ranked(order, words), 1
    while length < depth:
        later = np.zeros(size, np.int64)
        later[: size - length] = ranks[length:] + 1
        if 3 * bits + 1 <= 63:
            order = np.sort((ranks << (2 * bits + 1)) | (later << bits) | np.arange(size)) & ((1 << bits) - 1)
        else:
            order = np.lexsort((later, ranks))
        ranks, length = ranked(order, ranks, later), 2 * length
    return order


def locate(words: np.ndarray, suffixes: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``queries``, the range of ``suffixes`` that begin with it."""
    size, width = queries.shape
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    every = np.arange(size)
    bounds = []
    for after in (False, True):
        low, high = np.zeros(size, np.int64), np.full(size, len(suffixes), np.int64)
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            middle = (low[open_] + high[open_]) // 2
            found = padded[suffixes[middle][:, None] + np.arange(width)]
            differs = found != queries[open_]
            first = differs.argmax(axis=1)
            at = every[: len(open_)]
            below = np.where(differs[at, first], found[at, first] < queries[open_, first], after)
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        bounds.append(low)
    return bounds[0], bounds[1]


class ItemWindows:
    """The distinct word windows of some test items, by their length."""

    def __init__(self, items: pa.Table, window: int):
        self.ids = items.column("item_id").to_pylist()
        self.by_length: dict = {}
        chunks = items.column("text").combine_chunks()
        found: dict = {}
        for block in text_blocks(chunks, ALPHANUMERIC, LOWER_ASCII):
            words = block.hashes()
            for row in range(block.rows):
                own = words[block.word_bounds[row]: block.word_bounds[row + 1]]
                if len(own):
                    found.setdefault(min(window, len(own)), []).append((block.first + row, own))
        for length, texts in found.items():
            keys = np.concatenate([ngram_hashes(own, length) for _, own in texts])
            items_of = np.concatenate([np.full(len(own) - length + 1, item) for item, own in texts])
            places = np.concatenate([np.arange(len(own) - length + 1) for _, own in texts])
            windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(own, length) for _, own in texts])
            # One entry per window and item: its first place there.
            order = np.lexsort((places, items_of, keys))
            keys, items_of, places = keys[order], items_of[order], places[order]
            first = np.ones(len(keys), bool)
            first[1:] = (keys[1:] != keys[:-1]) | (items_of[1:] != items_of[:-1])
            distinct = np.ones(len(keys), bool)
            distinct[1:] = keys[1:] != keys[:-1]
            owners = np.cumsum(distinct)[first] - 1
            self.by_length[length] = (windows[order[distinct]], np.searchsorted(owners, np.arange(distinct.sum() + 1)),
                                      items_of[first], places[first])

    def matches(self, words: np.ndarray, word_bounds: np.ndarray, step: int = 20_000):
        """``(item, place in it, position, length)`` arrays of all window occurrences inside one text."""
        suffixes = suffix_array(words, max(self.by_length, default=1))
        rows_end = np.repeat(word_bounds[1:], np.diff(word_bounds))
        for length, (windows, owner_bounds, items, places) in self.by_length.items():
            for at in range(0, len(windows), step):
                low, high = locate(words, suffixes, windows[at: at + step])
                hits = np.flatnonzero(high > low)
                which = np.repeat(hits, (high - low)[hits])
                start = np.repeat(low[hits] - np.concatenate(([0], np.cumsum((high - low)[hits])[:-1])),
                                  (high - low)[hits])
                positions = suffixes[np.arange(len(which)) + start] if len(which) else which
                inside = positions + length <= rows_end[positions] if len(which) else np.zeros(0, bool)
                positions, which = positions[inside], which[inside] + at
                count = owner_bounds[which + 1] - owner_bounds[which]
                entry = np.repeat(owner_bounds[which] - np.concatenate(([0], np.cumsum(count)[:-1]))[: len(which)], count) \
                    + np.arange(count.sum())
                yield items[entry], places[entry], np.repeat(positions, count), length


def joined(items, places, positions, length: int, word_bounds: np.ndarray) -> list:
    """Matches ``(item, place, position, length)`` with windows that continue each other in a row made one."""
    if not len(positions):
        return []
    order = np.lexsort((positions, positions - places, items))
    items, places, positions = items[order], places[order], positions[order]
    rows = np.searchsorted(word_bounds, positions, "right")
    new = np.ones(len(order), bool)
    new[1:] = ((items[1:] != items[:-1]) | (rows[1:] != rows[:-1])
               | (positions[1:] - places[1:] != positions[:-1] - places[:-1])
               | (positions[1:] > positions[:-1] + length))
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(order)) - 1
    return list(zip(items[firsts].tolist(), places[firsts].tolist(), positions[firsts].tolist(),
                    (positions[lasts] - positions[firsts] + length).tolist()))


MATCH = pa.struct([("item_id", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()),
                   ("length", pa.int64())])


def with_contamination(docs: DataFrame, items: DataFrame, window: int = 13, least_percent: int = 5, keep=None,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with a struct ``contamination`` about the passages of ``items(item_id, text)`` in ``text``.

    Its fields are ``n_words``, ``n_hit`` (words inside an occurrence of ``window`` consecutive
    item words; an item with fewer words is one window), ``matches`` (longest verbatim matches: ``item_id``,
    ``item_start``, ``start`` and ``length`` in words) and ``contaminated`` (hit words make up
    ``least_percent`` percent or more). Null texts have no words, on either side. Items
    without an id count for ``n_hit`` and appear with a null id.

    Items are searched in blocks of about ``block_bytes`` of text, so what is sent to the
    executors is bounded; each further block reads the result of the one before.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    fields = ("n_words long, n_hit long, matches array<struct<item_id: string, item_start: long, start: long, "
              "length: long>>, contaminated boolean")
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number)
        shared = docs.sparkSession.sparkContext.broadcast(ItemWindows(own.toArrow(), window))

        def prepare(shared=shared):
            windows = shared.value

            def judge(batch):
                before = batch.column("before").to_pylist() if "before" in batch.schema.names else None
                counts, hits, matches = [], [], []
                for block in text_blocks(batch.column("text"), ALPHANUMERIC, LOWER_ASCII, 1 << 22):
                    words, bounds = block.hashes(), block.word_bounds
                    found: list = [[] for _ in range(block.rows)]
                    change = np.zeros(len(words) + 1, np.int64)
                    for items_of, places, positions, length in windows.matches(words, bounds):
                        for item, place, at, size in joined(items_of, places, positions, length, bounds):
                            row = int(np.searchsorted(bounds, at, "right")) - 1
                            found[row].append({"item_id": windows.ids[item], "item_start": place,
                                               "start": at - int(bounds[row]), "length": size})
                    for row in range(block.rows):
                        found[row] += before[block.first + row] or [] if before else []
                        for match in found[row]:
                            at = int(bounds[row]) + match["start"]
                            change[at] += 1
                            change[at + match["length"]] -= 1
                    counts.append(block.word_counts())
                    hits.append(per_row(np.cumsum(change[:-1]) > 0, bounds))
                    matches += found
                counts, hits = np.concatenate(counts), np.concatenate(hits)
                return [counts, hits, pa.array(matches, pa.list_(MATCH)),
                        (hits > 0) & (100 * hits >= least_percent * counts)]

            return judge

        before = {"before": F.col("contamination.matches")} if number else {}
        columns = None if keep is None else [*keep, *(["text", "contamination"] if number < blocks - 1 else [])]
        docs = annotated(docs, "contamination", fields, prepare, columns, **before)
        if number < blocks - 1:
            docs = stored(docs, "matches")
    return docs
