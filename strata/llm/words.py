"""Words of a text and their hashes, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash

Table = TypeVar("Table")
#: A word is a run of characters other than ASCII white space.
WORD = re.compile("[^\x20\x09-\x0d]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, so that what a task derives from them stays small."""
    for batch in batches:
        for start in range(0, max(1, len(batch)), rows):
            yield batch.slice(start, rows)


_kept: dict[Hashable, object] = {}


def kept_table(name: Hashable, make: Callable[[], Table]) -> Table:
    """The table that this Python worker keeps for its later tasks; one of another name takes its place, so memory holds one."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


class WordHashes(dict):
    """64-bit hash of each word, remembered for the first ``limit`` words, so for the frequent ones."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) < self.limit:
            self[word] = value
        return value


def shingle_hashes(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of the whole text.

    A-Z are lower-cased. A text with fewer words is one shingle; without any
    word, or NULL, it has none.
    """
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(1, len(codes) - width + 1)
    mixed = np.full(count, len(words) if len(words) < width else width, np.uint64)
    for k in range(min(width, len(codes))):
        mixed = (mixed ^ codes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)
