"""Keys under which 64-bit fingerprints that differ in at most four bits meet.

A fingerprint is cut into six blocks. Four wrong bits leave at least two blocks
without an error, so one key is made for every two blocks: it holds both of them
exactly, and two of the other blocks as a fuzzy segment of up to 23 bits.

The fuzzy part uses the binary Golay code, whose 4,096 codewords have exactly one
within three bits of every 23-bit word. A word at distance three also takes its
five codewords at distance four. Two words that differ in at most two bits then
share at least one codeword. Whichever blocks the four errors fall into, some pair
of exact blocks has at most two of them in its fuzzy segment.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MOST_ERRORS = 4
BLOCK_BITS = [11, 11, 11, 11, 10, 10]
# The generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
CODE_BITS, CHECK_BITS = 23, 11


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit words by the generator polynomial; zero for codewords."""
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - CHECK_BITS)), words)
    return words


def error_patterns() -> np.ndarray:
    """For every syndrome the differences to the codewords that a word takes, the nearest first.

    There are one or six; a single one is repeated to fill the row.
    """
    found: list = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(MOST_ERRORS + 1):
        patterns = np.array([sum(1 << bit for bit in bits) for bits in combinations(range(CODE_BITS), weight)])
        for pattern, syndrome in zip(patterns.tolist(), syndromes(patterns).tolist()):
            if weight < 4 or found[syndrome][0].bit_count() == 3:
                found[syndrome].append(pattern)
    return np.array([(patterns * 6)[:6] for patterns in found])


class FuzzyKeys:
    """Computes the keys of many fingerprints at once."""

    def __init__(self):
        self.patterns = error_patterns()

    def codewords(self, words: np.ndarray) -> np.ndarray:
        """The numbers of the codewords of each word, one column per codeword."""
        return (words[:, None] ^ self.patterns[syndromes(words)]) >> CHECK_BITS

    def __call__(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All distinct keys, and the position of the fingerprint that each belongs to."""
        blocks, shift = [], 0
        for bits in BLOCK_BITS:
            blocks.append((fingerprints >> np.uint64(shift)).astype(np.int64) & ((1 << bits) - 1))
            shift += bits
        keys = []
        for number, (a, b) in enumerate(combinations(range(6), 2)):
            c, d = [block % 6 for block in range(b + 1, b + 6) if block % 6 != a][:2]
            exact = (number << 11 | blocks[a]) << 11 | blocks[b]
            keys.append(exact[:, None] << 12 | self.codewords(blocks[c] | blocks[d] << 11))
        keys = np.sort(np.concatenate(keys, axis=1), axis=1)
        new = np.ones(keys.shape, bool)
        new[:, 1:] = keys[:, 1:] != keys[:, :-1]
        return keys[new], np.nonzero(new)[0]
