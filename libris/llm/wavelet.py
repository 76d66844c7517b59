"""A wavelet matrix: a sequence of integers stored bit plane by bit plane.

The first plane holds the highest bit of every value in order. For the next plane the values
are reordered, those with a 0 bit first, and so on down to the lowest bit. With the number of
ones before any place of a plane (its rank), single values, the count of a value in a range and
the places of a value are found by one step per plane, without decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<4sIQ")
_MAGIC = b"WVM1"
#: Bytes of a plane between two stored ranks.
_BLOCK = 64


class WaveletMatrix:
    """Random access, counting and search over one stored sequence."""

    def __init__(self, length: int, planes: np.ndarray):
        self.length, self.planes = length, planes
        ones = np.bitwise_count(planes).astype(np.int64)
        padded = np.pad(ones, ((0, 0), (0, -ones.shape[1] % _BLOCK)))
        sums = padded.reshape(len(planes), -1, _BLOCK).sum(axis=2).cumsum(axis=1)
        self._ranks = np.pad(sums, ((0, 0), (1, 0)))
        self.zeros = length - self._ranks[:, -1]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        planes = np.zeros((bits, (len(values) + 7) // 8), np.uint8)
        for plane, shift in zip(planes, range(bits - 1, -1, -1)):
            ones = (values >> shift & 1).astype(bool)
            plane[:] = np.packbits(ones, bitorder="little")
            values = np.concatenate([values[~ones], values[ones]])
        return cls(len(values), planes)

    def to_bytes(self) -> bytes:
        return _HEADER.pack(_MAGIC, len(self.planes), self.length) + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, bits, length = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        planes = np.frombuffer(data, np.uint8, offset=_HEADER.size).reshape(bits, (length + 7) // 8)
        return cls(length, planes)

    def _ones_before(self, plane: int, place: int) -> int:
        byte, bit = divmod(place, 8)
        block = byte // _BLOCK
        count = int(self._ranks[plane, block]) + int(np.bitwise_count(self.planes[plane, block * _BLOCK:byte]).sum())
        return count + (int(self.planes[plane, byte]) & (1 << bit) - 1).bit_count() if bit else count

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for plane in range(len(self.planes)):
            bit = int(self.planes[plane, place // 8]) >> place % 8 & 1
            ones = self._ones_before(plane, place)
            place = int(self.zeros[plane]) + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` in a range stand behind the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            a, b = self._ones_before(plane, start), self._ones_before(plane, end)
            if value >> len(self.planes) - 1 - plane & 1:
                start, end = int(self.zeros[plane]) + a, int(self.zeros[plane]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a value among the places from ``start`` to before ``end``."""
        first, last = self._range(value, start, self.length if end is None else end)
        return last - first

    def places(self, value: int) -> np.ndarray:
        """All places of a value in ascending order, traced back plane by plane."""
        found = np.arange(*self._range(value, 0, self.length))
        for plane in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.length, bitorder="little").astype(bool)
            if value >> len(self.planes) - 1 - plane & 1:
                found = np.flatnonzero(ones)[found - self.zeros[plane]]
            else:
                found = np.flatnonzero(~ones)[found]
        return np.sort(found)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.length, kind)
        for i, plane in enumerate(self.planes[::-1]):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").astype(bool)
            zeros, before = int(self.zeros[len(self.planes) - 1 - i]), np.empty_like(values)
            before[~ones], before[ones] = values[:zeros], values[zeros:]
            values = before | ones.astype(kind) << kind(i)
        return values
