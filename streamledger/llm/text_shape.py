"""Counts that describe the shape of a text: words, symbols, repeated lines and passages."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from streamledger.llm.common import mix

SYMBOLS = b"#*$%&|<>"
PASSAGE_WORDS = 5


class Shape(NamedTuple):
    words: int
    word_chars: int
    symbols: int
    dup_lines: int
    repeat_words: int


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a five-word passage which the text holds twice or more."""
    windows = len(codes) - PASSAGE_WORDS + 1
    if windows < 2:
        return 0
    passages = np.zeros(windows, np.uint64)
    for k in range(PASSAGE_WORDS):
        passages = mix(passages * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + windows])
    _, which, uses = np.unique(passages, return_inverse=True, return_counts=True)
    again = np.flatnonzero(uses[which] > 1)
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + PASSAGE_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def shape(data: bytes, words: list[bytes], codes: np.ndarray) -> Shape:
    """Shape of a UTF-8 text, given its words and a 64-bit code for each."""
    lines = [line for line in data.split(b"\n") if line.split()]
    return Shape(
        words=len(words),
        word_chars=len(b"".join(words).decode("utf-8", "replace")),
        symbols=len(data) - len(data.translate(None, SYMBOLS)),
        dup_lines=len(lines) - len(set(lines)),
        repeat_words=repeated_words(codes),
    )
