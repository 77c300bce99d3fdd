"""Token ids of texts from the ids of their words, each of which is encoded once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

#: Distinct words that are remembered; then the memory starts afresh.
REMEMBERED = 600_000


class WordTokens:
    """Encodes texts whose tokens never cross a word border.

    ``encode`` maps a list of distinct words to lists of ids.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.starts, self.flat = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def __call__(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, given as lists of words, and each text's number of ids."""
        if len(self.number) > REMEMBERED:
            self._forget()
        words = list(chain.from_iterable(texts))
        if new := [w for w in dict.fromkeys(words) if w not in self.number]:
            ids = self.encode(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))])
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        begin, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], sizes)]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])])
