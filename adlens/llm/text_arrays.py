"""Texts as flat numpy arrays: word bounds, word hashes and hashes of word runs.

A batch of texts is joined into one byte array, and words, lines and windows of
words are addressed by their bounds in it. A prefix sum of ``value * B**i``
(modulo 2**64) gives the hash of any run of bytes or words by one subtraction and
one multiplication with the inverse power, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)

BATCH_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``B**i`` and ``B**-i`` for i below ``n``."""
    def row(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return row(_BASE), row(pow(_BASE, -1, 2**64))


def _room(n: int) -> int:
    """Sizes rounded up, so that few different power tables are made."""
    return max(BATCH_BYTES * 2, 1 << int(n).bit_length())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over their range."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def marked(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes told apart by group, so that equal values of two groups differ."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def first_of_each(values: np.ndarray) -> np.ndarray:
    """True where a value appears for the first time."""
    first = np.zeros(len(values), bool)
    first[np.unique(values, return_index=True)[1]] = True
    return first


class RunHashes:
    """Hashes of runs ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _powers(_room(len(values) + 1))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


class TextBatch:
    """Several texts in one array. Word ``i`` covers bytes ``starts[i]:ends[i]``.

    Texts are separated by one line feed, which ends words and lines. The words
    of text ``t`` are ``word_offsets[t]:word_offsets[t + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        self.n = len(texts)
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, self.n)
        self.text_starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        space = _IS_SPACE[self.data]
        turns = np.flatnonzero(np.diff(space.view(np.int8), prepend=1, append=1))
        self.starts, self.ends = turns[::2], turns[1::2]
        self.word_offsets = np.searchsorted(self.starts, self.text_starts)
        self.n_words = np.diff(self.word_offsets)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        data = _LOWER[self.data] if lower else self.data
        return RunHashes(_BYTE_VALUES[data])(self.starts, self.ends)

    def byte_runs(self) -> RunHashes:
        return RunHashes(_BYTE_VALUES[self.data])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.text_starts[1:]] - sums[self.text_starts[:-1]]

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line bounds in bytes and the text of each line; texts are split at line feeds."""
        ends = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        return starts, ends, np.searchsorted(self.text_starts, starts, side="right") - 1


def encode(text: str | None) -> bytes:
    """UTF-8 bytes; a null text is empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def text_batches(texts: Iterable[str | None], limit: int = BATCH_BYTES) -> Iterator[tuple[int, int, list[bytes]]]:
    """Cut a column into runs of about ``limit`` bytes: ``(first row, end row, texts)``. Long texts stay whole."""
    held: list[bytes] = []
    size = first = 0
    row = -1
    for row, text in enumerate(texts):
        held.append(encode(text))
        size += len(held[-1])
        if size >= limit:
            yield first, row + 1, held
            held, size, first = [], 0, row + 1
    if held:
        yield first, row + 1, held
