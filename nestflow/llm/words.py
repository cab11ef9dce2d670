"""Words of raw UTF-8 text, and stable 64-bit hashes of them, for code that runs inside tasks.

Working on bytes keeps two rules exact and fast: ``bytes.lower`` lower-cases A-Z alone, and
``bytes.split`` cuts at the six ASCII white-space characters alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Odd multipliers that turn the hashes of neighbouring words into one hash of the sequence.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], dtype=np.uint64)


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; a null is an empty text."""
    return (text or b"" for text in column.cast(pa.large_binary()).to_pylist())


class WordHashes(dict):
    """Word -> 64-bit hash, the same in every process; forgets everything once ``limit`` words are held."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def array(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, length: int = 3) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words, five at most."""
    runs = max(len(hashes) - length + 1, 0)
    found = np.zeros(runs, np.uint64)
    for place in range(length):
        found += hashes[place : place + runs] * MIX[place]
    return found
