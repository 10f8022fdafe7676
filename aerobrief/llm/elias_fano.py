"""Elias-Fano coding of ascending integers.

Each value is split into low bits, stored as they are, and a high part, stored
as one set bit per value in a bit string that is as long as the values are many
and spread. That takes about 2 + log2(largest / count) bits per value, and the
place of the i-th set bit gives the i-th value back without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QBQ")
_STEP = 64  # bytes of the high bit string between two entries of the select table


def encode(values: np.ndarray) -> bytes:
    """Encode ascending non-negative integers."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0)
    low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8)).tobytes()
    places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, np.uint8)
    high[places] = 1
    return _HEAD.pack(n, low_bits, len(low)) + low + np.packbits(high).tobytes()


class EliasFano:
    """Reads single values, or all of them, from ``encode``'s bytes."""

    def __init__(self, data: bytes):
        self.size, self.low_bits, low = _HEAD.unpack_from(data)
        self.low = np.frombuffer(data, np.uint8, low, _HEAD.size)
        self.high = np.frombuffer(data, np.uint8, offset=_HEAD.size + low)
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        # The number of values before each stretch.
        self.before = np.append(0, ones[_STEP - 1::_STEP])

    def __len__(self) -> int:
        return self.size

    def _low(self, first: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, np.int64)
        start = first * self.low_bits
        end = start + count * self.low_bits
        bits = np.unpackbits(self.low[start // 8:(end + 7) // 8])[start % 8:][:end - start]
        return bits.reshape(count, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value, from one stretch of the high bits."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        stretch = int(np.searchsorted(self.before, i, side="right")) - 1
        bits = np.unpackbits(self.high[stretch * _STEP:(stretch + 1) * _STEP])
        place = stretch * _STEP * 8 + int(np.flatnonzero(bits)[i - self.before[stretch]])
        return ((place - i) << self.low_bits) | int(self._low(i, 1)[0])

    def values(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.size)
        return (places.astype(np.int64) << self.low_bits) | self._low(0, self.size)
