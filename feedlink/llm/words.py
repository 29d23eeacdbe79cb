"""Words, lines and n-grams of whole Arrow batches of text, as NumPy arrays.

A text column arrives as one block of UTF-8 bytes. Word separators are ASCII in
every rule used here, so word borders, ASCII lower-casing and hashes can all be
computed on that block at once instead of text by text. Hashes are 64 bits wide
and depend on content only, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256, dtype=np.uint8)
KEEP_CASE = _BYTES
LOWER_ASCII = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)

# Words are runs of bytes for which the table is true.
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyz")) | (_BYTES >= 0x80)

# Odd 64-bit multipliers (fractions of well-known irrational numbers).
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _M1
    h = (h ^ (h >> np.uint64(29))) * _M2
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[starts:ends]``, eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    h = left.astype(np.uint64) * _M2
    at = np.arange(len(starts))
    while len(at):
        n = left[at]
        h[at] = mix(h[at] ^ (eights[starts[at]] & _TAIL[np.minimum(n, 8)]))
        at = at[n > 8]
        left = left - 8
        starts = starts + 8
    return h


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive word hashes, whatever text they belong to."""
    count = max(len(words) - n + 1, 0)
    h = np.full(count, n, np.uint64)
    for i in range(n if count else 0):
        h = h * _M1 + words[i: i + count]
        h ^= h >> np.uint64(31)
    return mix(h)


@dataclass
class TextBlock:
    """Some consecutive rows of a batch with the borders of their words."""

    first: int            # row of the batch that the block starts with
    raw: np.ndarray       # UTF-8 bytes of all rows, one after the other
    data: np.ndarray      # the same after case folding
    bounds: np.ndarray    # byte range of row i: bounds[i] to bounds[i + 1]
    starts: np.ndarray    # byte range of each word
    ends: np.ndarray
    word_bounds: np.ndarray  # word range of row i: word_bounds[i] to word_bounds[i + 1]

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    def word_rows(self) -> np.ndarray:
        """The row (within the block) of every word."""
        return np.repeat(np.arange(self.rows), self.word_counts())


def runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true flags; runs stop at the bounds."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(flags) + 1, bool)
    before[1:] = flags
    now = np.zeros(len(flags) + 1, bool)
    now[:-1] = flags
    return np.flatnonzero(now & (edge | ~before)), np.flatnonzero(before & (edge | ~now))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the bounds of its rows; a null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]: bounds[-1]], bounds - bounds[0]


def text_blocks(texts: pa.Array, words: np.ndarray, case: np.ndarray = KEEP_CASE,
                block_bytes: int = 1 << 21) -> Iterator[TextBlock]:
    """Blocks of whole texts of about ``block_bytes`` (one longer text is a block of its own)."""
    data, bounds = text_bytes(texts)
    row = 0
    while row < len(bounds) - 1:
        stop = int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(bounds) - 1)
        raw = data[bounds[row]: bounds[stop]]
        own = bounds[row: stop + 1] - bounds[row]
        folded = raw if case is KEEP_CASE else case[raw]
        starts, ends = runs(words[folded], own)
        yield TextBlock(row, raw, folded, own, starts, ends, np.searchsorted(starts, own, "left"))
        row = stop
