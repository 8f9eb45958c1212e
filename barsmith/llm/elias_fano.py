"""Sorted integers in little more than their information, with direct access and successor search."""

from __future__ import annotations

from collections.abc import Iterable
from tempfile import TemporaryFile

import numpy as np

#: Bits of the low parts, which are stored as they are; only whole bytes, so that numpy reads them directly.
WIDTHS = {0: np.uint8, 8: np.uint8, 16: np.uint16, 32: np.uint32}


class EliasFano:
    """A non-decreasing sequence of non-negative integers.

    The low bits of each value lie in one array.  The high parts are one row of
    bits: a one for each value, and a zero for each step of the high part.
    """

    def __init__(self, size: int, width: int, lows: np.ndarray, bits: np.ndarray):
        self.size, self.width, self.lows, self.bits = size, width, lows, bits
        ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
        self._ones = np.concatenate([[0], ones[:-1]])
        self._zeros = 64 * np.arange(len(bits)) - self._ones
        self._steps = 64 * len(bits) - int(ones[-1])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """The sequence of these sorted values."""
        last = int(values[-1]) if len(values) else 0
        width = next((width for width in WIDTHS if last >> width <= 8 * len(values) + 64), 32)
        row = np.zeros((len(values) + (last >> width)) // 64 * 64 + 128, bool)
        row[(values >> width) + np.arange(len(values))] = True
        lows = (values & ((1 << width) - 1)).astype(WIDTHS[width]) if width else np.empty(0, np.uint8)
        return cls(len(values), width, lows, np.packbits(row, bitorder="little").view(np.uint64))

    def parts(self) -> list[np.ndarray]:
        """The arrays that hold the sequence; :meth:`from_parts` reads them back."""
        return [np.array([self.size, self.width]), self.lows, self.bits]

    @classmethod
    def from_parts(cls, head: np.ndarray, lows: np.ndarray, bits: np.ndarray) -> EliasFano:
        return cls(int(head[0]), int(head[1]), lows, bits)

    def to_bytes(self) -> bytes:
        """The sequence as one binary."""
        return np.array([self.size, self.width], "<i8").tobytes() + self.bits.tobytes() + self.lows.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        size, width = np.frombuffer(data, "<i8", 2).tolist()
        low_bytes = size * width // 8
        bits = np.frombuffer(data, np.uint64, (len(data) - 16 - low_bytes) // 8, 16)
        return cls(size, width, np.frombuffer(data, WIDTHS[width], size if width else 0, len(data) - low_bytes), bits)

    def decode(self) -> np.ndarray:
        """All values."""
        highs = np.flatnonzero(np.unpackbits(self.bits.view(np.uint8), bitorder="little")) - np.arange(self.size)
        return highs << self.width | self.lows if self.width else highs

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        highs = self._place(self._ones, index, np.uint64(0)) - index
        return highs << self.width | self.lows[index] if self.width else highs

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value in a strictly increasing sequence, -1 where it is missing.

        The zeros around a high part bound the few values that share it; among
        these the successor of the low part is searched.
        """
        high = values >> self.width
        known = high < self._steps
        high = np.where(known, high, 0)
        end = self._place(self._zeros, high, ~np.uint64(0)) - high
        first = np.zeros_like(end)
        above = np.flatnonzero(high)
        first[above] = self._place(self._zeros, high[above] - 1, ~np.uint64(0)) - high[above] + 1
        if self.width:
            low = (values & ((1 << self.width) - 1)).astype(self.lows.dtype)
            stop = end.copy()
            open_ = np.flatnonzero(first < stop)
            while len(open_):
                middle = (first[open_] + stop[open_]) >> 1
                less = self.lows[middle] < low[open_]
                first[open_[less]] = middle[less] + 1
                stop[open_[~less]] = middle[~less]
                open_ = open_[first[open_] < stop[open_]]
            known &= first < end
            known[known] = self.lows[first[known]] == low[known]
        return np.where(known & (first < end), first, -1)

    def _place(self, before: np.ndarray, rank: np.ndarray, flip: np.uint64) -> np.ndarray:
        """Place in the row of the one (or, flipped, zero) that has ``rank`` others before it."""
        word = np.searchsorted(before, rank, "right") - 1
        left, rest, place = self.bits[word] ^ flip, rank - before[word], word * 64
        for step in (32, 16, 8, 4, 2, 1):
            low = left & np.uint64((1 << step) - 1)
            count = np.bitwise_count(low)
            up = rest >= count
            rest -= count * up
            place += step * up
            left = np.where(up, left >> np.uint64(step), low)
        return place


def memory_mapped(arrays: Iterable[np.ndarray]) -> list[np.ndarray]:
    """The same arrays as views of a mapped temporary file, which goes when nothing uses them any more."""
    places, at = [], 0
    with TemporaryFile() as file:
        for array in arrays:
            places.append((array.dtype, len(array), at))
            at += file.write(np.ascontiguousarray(array).data.cast("B") if len(array) else b"")
            at += file.write(bytes(-at % 8 or 8))
        file.flush()
        whole = np.memmap(file, np.uint8, "r")
    return [np.frombuffer(whole, dtype, count, start) for dtype, count, start in places]
