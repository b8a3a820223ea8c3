"""Hashes of words in a text, computed for all words at once."""

from __future__ import annotations

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes the bytes between any two positions of a text."""

    def __init__(self):
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        back = np.uint64(pow(int(STEP), -1, 2**64))
        self.powers, self.inverse = (np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, x))]) for x in (STEP, back))

    def of(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(raw) >= len(self.powers):
            self._grow(2 * len(raw))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[raw] * self.powers[:len(raw)])])
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


class Shingles:
    """Hashes of a text's sequences of ``words`` words, sorted and distinct."""

    def __init__(self, words: int):
        self.words, self.spans = words, Spans()

    def of(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)  # lowers A-Z only
        blank = np.concatenate([[True], _BLANK[raw], [True]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        if not len(edges):
            return np.zeros(0, np.uint64)
        words = self.spans.of(raw, edges[::2], edges[1::2])
        n = min(self.words, len(words))
        joined = np.full(len(words) - n + 1, np.uint64(n))
        for i in range(n):
            joined = mixed(joined * STEP + words[i:len(words) - n + 1 + i])
        return np.unique(joined)
