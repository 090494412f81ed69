"""Words of a text and hashes of their runs, vectorised within a document."""

from __future__ import annotations

import numpy as np
import xxhash

from ratinglab.llm.common import held

#: Words whose hashes a worker remembers.
REMEMBERED = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


class WordHashes(dict):
    """Word (bytes) to 64-bit hash; starts anew when it has grown to ``REMEMBERED`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` word hashes; none if there are fewer words."""
    n = len(words) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out, width = words, 1
    for bit in bin(length)[3:]:
        out = _join(out[:-width], out[width:]) if width < len(out) else out[:0]
        width *= 2
        if bit == "1":
            out = _join(out[:len(words) - width], words[width:])
            width += 1
    return out[:n]


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * _MIX) ^ (left >> _SHIFT)
    mixed = (mixed + right) * _MIX
    return mixed ^ (mixed >> _SHIFT)


def known_words() -> WordHashes:
    """One set of word hashes for all tasks that a worker runs."""
    return held("words", WordHashes)
