"""Quality rules for text: counts of words, symbols and repeats, and compression bands.

Text that repeats itself compresses far better than prose, and text without any
language in it (encoded data, random characters) hardly at all. How well prose
compresses depends on its length, so each length range has its own band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from feedlink.llm.annotate import annotated
from feedlink.llm.words import (KEEP_CASE, NOT_SPACE, TextBlock, mix, ngram_hashes, runs, span_hashes, text_blocks)

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ratios of plain to compressed size, for texts of up to so many bytes.

    Each of ``bands`` is ``(most bytes, least ratio, greatest ratio)``. The greatest ratio
    lies about a fifth above that of ordinary prose in Latin script at that length. Scripts
    with more bytes a character compress better, so it rises by ``wide_script`` for each
    further byte that the characters take on average. The same bands judge
    fixed chunks of ``chunk_bytes``; a text fails when chunks outside their band
    make up more than ``chunk_share`` of it, which finds a long repetitive or
    encoded part inside an otherwise ordinary document.
    """

    bands: tuple = ((64, 0.0, 1.6), (128, 0.8, 1.7), (256, 0.8, 2.0), (512, 1.2, 2.3), (1024, 1.2, 2.7),
                    (4096, 1.5, 3.2), (1 << 62, 1.7, 3.5))
    wide_script: float = 0.25
    chunk_bytes: int = 8192
    chunk_share: float = 0.5
    level: int = 3

    def accept(self, size: int, packed: int, characters: int | None = None) -> bool:
        """Whether ``size`` bytes may compress to ``packed``; by default each is a character."""
        low, high = next((low, high) for most, low, high in self.bands if size <= most)
        high *= 1 + self.wide_script * (size / (characters or size) - 1)
        return low * packed <= size <= high * packed


def repeated_lines(block: TextBlock) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line of the same text."""
    starts, ends = runs(block.raw != ord("\n"), block.bounds)
    worded = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[worded], ends[worded]
    rows = np.searchsorted(block.bounds, starts, "right") - 1
    keys = span_hashes(block.raw, starts, ends) ^ mix(rows.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = rows[order[1:]][keys[order[1:]] == keys[order[:-1]]]
    return np.bincount(again, minlength=block.rows)


def repeated_window_words(block: TextBlock, words: np.ndarray, n: int) -> np.ndarray:
    """Per row, the words inside ``n``-word windows that occur at least twice in the text."""
    rows = block.word_rows()
    if len(words) < n:
        return np.zeros(block.rows, np.int64)
    keys = ngram_hashes(words, n) + mix(rows[: len(words) - n + 1].astype(np.uint64))
    inside = np.flatnonzero(rows[: len(words) - n + 1] == rows[n - 1:])
    ordered = np.sort(keys[inside])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    change = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, keys[inside]), len(twice) - 1)
        found = inside[twice[at] == keys[inside]]
        change[found] += 1
        change[found + n] -= 1
    covered = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
    return np.diff(covered[block.word_bounds])


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are true between successive bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])


def with_quality(docs: DataFrame, bands: CompressionBands = CompressionBands(), least_words: int = 20,
                 repeat_percent: int = 30, window: int = 8, keep=None) -> DataFrame:
    """``docs`` with a struct ``quality`` that holds counts and the verdict on ``text``.

    Its fields are ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, ratio, bad_chunk_share``. A text of fewer than ``least_words``
    words, or with more than ``repeat_percent`` percent of them in repeated windows,
    fails; of the others, those outside the compression bands are not kept. A null
    text counts as empty, so it fails. Every row is judged by itself, also a
    repeated one.
    """
    symbols = np.isin(KEEP_CASE, list(SYMBOLS.encode()))

    def prepare():
        packer = zstandard.ZstdCompressor(level=bands.level)

        def accepted(content: bytes, packed: int) -> bool:
            return bands.accept(len(content), packed, len(content.decode(errors="ignore")))

        def compression(content: bytes) -> tuple[float, float, bool]:
            size, bad = len(content), 0
            if not size:
                return 0.0, 0.0, False
            packed = len(packer.compress(content))
            for at in range(0, size, bands.chunk_bytes) if size > bands.chunk_bytes else ():
                part = content[at: at + bands.chunk_bytes]
                bad += len(part) * (not accepted(part, len(packer.compress(part))))
            return size / packed, bad / size, accepted(content, packed) and bad <= bands.chunk_share * size

        def judge(batch):
            columns = []
            for block in text_blocks(batch.column("text"), NOT_SPACE):
                counts = block.word_counts()
                begins = (block.raw & 0xC0) != 0x80
                repeats = repeated_window_words(block, block.hashes(), window)
                failed = (counts < least_words) | (100 * repeats > repeat_percent * counts)
                content, bounds = block.raw.tobytes(), block.bounds.tolist()
                ratios, shares, fits = zip(*(compression(content[a:b]) for a, b in zip(bounds, bounds[1:])))
                columns.append((counts, per_row(begins & NOT_SPACE[block.raw], block.bounds),
                                per_row(symbols[block.raw], block.bounds), repeated_lines(block), repeats,
                                failed, ~failed & np.array(fits), ratios, shares))
            return [np.concatenate(c) for c in zip(*columns)]

        return judge

    fields = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, ratio double, bad_chunk_share double")
    return annotated(docs, "quality", fields, prepare, keep)
