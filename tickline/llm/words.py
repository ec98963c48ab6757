"""Words of texts as 64-bit hashes, and hashes of runs of words, for a whole batch at a time."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa

#: Words kept in a task's table before it is emptied, which bounds its memory.
MAX_WORDS = 1_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordHasher:
    """Hashes the lower-cased, white-space separated words of texts."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def hashes(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of all texts in order, and the number of words of each text."""
        rows = [(text or "").lower().split() for text in texts]
        known = self.known
        if len(known) > MAX_WORDS:
            known.clear()
        for words in rows:
            for word in set(words).difference(known):
                data = word.encode()
                known[word] = crc32(data) << 32 | crc32(data[::-1], len(data))
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        found = np.fromiter((h for words in rows for h in map(known.__getitem__, words)), np.uint64, int(counts.sum()))
        return mixed(found), counts


def runs_of(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within each text, and the number of runs of each text.

    A text with fewer words, but not without any, has one run of all its words.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    out = np.zeros(len(hashes), np.uint64)
    left = np.repeat(counts, counts) - place
    for k in range(size):
        word = np.roll(hashes, -k)
        out = np.where(left > k, mixed(out * np.uint64(31) + word + np.uint64(k)), out)
    keep = (left >= size) | (place == 0)
    return out[keep], np.bincount(owner[keep], minlength=len(counts))


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size``, so that a task holds Python copies of few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def batches_of(column, size: int = 512) -> Iterator[tuple[int, list[str | None]]]:
    """Values of an Arrow column in slices, with the place of each slice."""
    for at in range(0, len(column), size):
        yield at, column.slice(at, size).to_pylist()
