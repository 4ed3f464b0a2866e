"""Minimal perfect hashing of 64-bit keys by levels of collision-free bits."""

from __future__ import annotations

import numpy as np

from streamledger.llm.common import mix

WORD = 64


def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    salt = mix(np.array([level + 1], np.uint64))
    # Mixed once, some keys share their last bits under every salt, and no level would part them.
    return mix(mix(keys.astype(np.uint64) ^ salt)) % np.uint64(words * WORD)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash function over distinct ``keys``.

    On each level, keys that are alone in their place set its bit; the others go on to
    the next level, which has two places for each of them.
    """
    levels = []
    while len(keys):
        words = -(-2 * len(keys) // WORD)
        at = _places(keys, len(levels), words)
        alone = np.bincount(at.astype(np.int64), minlength=words * WORD) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8").astype(np.uint64))
        keys = keys[~alone[at.astype(np.int64)]]
    return levels


class PerfectHash:
    """Numbers the keys it was built over from 0, without gaps; other keys get some number."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ones = [np.bitwise_count(words).astype(np.int64) for words in levels]
        starts = np.cumsum([0] + [o.sum() for o in ones])
        self.ranks = [start + np.cumsum(o) - o for start, o in zip(starts, ones)]

    def index(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (words, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = _places(keys[left], level, len(words))
            word, bit = (at // np.uint64(WORD)).astype(np.int64), at % np.uint64(WORD)
            own = np.uint64(1) << bit
            hit = (words[word] & own) > 0
            below = np.bitwise_count(words[word] & (own - np.uint64(1)))
            out[left[hit]] = (ranks[word] + below)[hit]
            left = left[~hit]
        return out
