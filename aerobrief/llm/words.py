"""Small helpers shared by the text operators.

A word is a run of anything but ASCII white space, which is how
``bytes.split()`` divides UTF-8 text, so words are handled as bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

LONGEST_KEPT_WORD = 64


class Memo(dict):
    """A dictionary that computes absent values and keeps a bounded number of them.

    Words repeat so much that most lookups hit; once ``limit`` words are held,
    further new ones are computed each time, so memory stays bounded however
    many different words a corpus has.
    """

    def __init__(self, make: Callable, limit: int = 500_000):
        super().__init__()
        self.make = make
        self.limit = limit

    def __missing__(self, word):
        value = self.make(word)
        if len(self) < self.limit and len(word) <= LONGEST_KEPT_WORD:
            self[word] = value
        return value


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes, without decoding them."""
    return texts.cast(pa.binary() if texts.type == pa.string() else pa.large_binary()).to_pylist()


HASHES = Memo(xxhash.xxh64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The 64-bit hash of every word, in order."""
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every window of ``length`` consecutive words."""
    count = len(hashes) - length + 1
    out = np.zeros(max(count, 0), np.uint64)
    for k in range(length):
        if count > 0:
            out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    return scrambled(out)
