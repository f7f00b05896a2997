"""Wavelet matrix: a sequence of small integers as bit-planes with rank and select.

Plane k holds one bit of every value, the highest bit first; after each plane the
values are parted into those with a 0 and those with a 1, in order. Ranks over the
planes then answer what stands at a position, how often a value occurs before it, and
where its occurrences are, without unpacking the sequence. All methods take arrays.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import zstandard

MAGIC = b"WVMX1\n"


class BitPlane:
    """Packed bits with a running count for every 64 of them."""

    def __init__(self, words: np.ndarray, n: int):
        self.words, self.n = words, n
        self.before = np.zeros(len(words), np.int64)
        np.cumsum(np.bitwise_count(words[:-1]), out=self.before[1:])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        data = np.packbits(bits, bitorder="little")
        packed[:len(data)] = data
        return cls(packed.view(np.uint64), len(bits))

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each position (0 to n)."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def get(self, at: np.ndarray) -> np.ndarray:
        return ((self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.n, bitorder="little").view(bool)

    def select(self, ranks: np.ndarray, bit: bool) -> np.ndarray:
        """Position of the ``ranks``-th (from 0) bit with that value."""
        return np.flatnonzero(self.bits() == bit)[ranks]


class WaveletMatrix:
    def __init__(self, planes: list[BitPlane], n: int):
        self.planes, self.n = planes, n
        self.zeros = [n - int(p.ones(np.array([n]))[0]) for p in planes]

    @classmethod
    def of(cls, values: np.ndarray, bits: int | None = None) -> WaveletMatrix:
        """``bits``: width of a value; by default as many as the largest needs."""
        bits = bits or max(1, int(values.max(initial=0)).bit_length())
        planes = []
        for shift in reversed(range(bits)):
            one = ((values >> values.dtype.type(shift)) & values.dtype.type(1)).astype(bool)
            planes.append(BitPlane.of(one))
            values = np.concatenate((values[~one], values[one]))
        return cls(planes, len(values))

    def follow(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where a position ends up below the last plane on the way of ``value``."""
        for k, (plane, zeros) in enumerate(zip(self.planes, self.zeros, strict=True)):
            ones = plane.ones(at)
            one = (value >> (len(self.planes) - 1 - k)) & 1 > 0
            at = np.where(one, zeros + ones, at - ones)
        return at

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``value`` before position ``at``."""
        value, at = np.broadcast_arrays(np.asarray(value, np.int64), np.asarray(at, np.int64))
        return self.follow(value, at) - self.follow(value, np.zeros_like(at))

    def count(self, value: int) -> int:
        return int(self.rank(value, self.n)) if 0 <= value < 1 << len(self.planes) else 0

    def access(self, at: np.ndarray) -> np.ndarray:
        """Values at the positions ``at``."""
        at = np.asarray(at, np.int64)
        value = np.zeros(len(at), np.int64)
        for plane, zeros in zip(self.planes, self.zeros, strict=True):
            one, ones = plane.get(at), plane.ones(at)
            value = value << 1 | one
            at = np.where(one, zeros + ones, at - ones)
        return value

    def occurrences(self, value: int) -> np.ndarray:
        """All positions of ``value``, ascending."""
        many = self.count(value)
        if not many:
            return np.zeros(0, np.int64)
        at = int(self.follow(np.array([value]), np.array([0]))[0]) + np.arange(many)
        for k in reversed(range(len(self.planes))):
            one = bool(value >> (len(self.planes) - 1 - k) & 1)
            at = self.planes[k].select(at - self.zeros[k] * one, one)
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence: the partings undone from the last plane up."""
        values = np.zeros(self.n, np.uint32 if len(self.planes) > 16 else np.uint16)
        for k in reversed(range(len(self.planes))):
            one, above = self.planes[k].bits(), np.empty_like(values)
            above[~one] = values[:self.zeros[k]]
            above[one] = values[self.zeros[k]:] | values.dtype.type(1 << (len(self.planes) - 1 - k))
            values = above
        return values

    def to_bytes(self, **tables: np.ndarray) -> bytes:
        """One compressed file: a header, the planes, and any further integer ``tables``."""
        pack = zstandard.ZstdCompressor(level=1).compress
        parts = [pack(p.words.tobytes()) for p in self.planes]
        parts += [pack(np.ascontiguousarray(t, "<i8").tobytes()) for t in tables.values()]
        head = json.dumps({"n": self.n, "planes": len(self.planes), "tables": list(tables),
                           "sizes": [len(p) for p in parts]}).encode()
        return b"".join([MAGIC, struct.pack("<I", len(head)), head, *parts])

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[WaveletMatrix, dict[str, np.ndarray]]:
        if data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        at = len(MAGIC) + 4
        size = struct.unpack("<I", data[at - 4:at])[0]
        head = json.loads(data[at:at + size])
        at += size
        unpack, parts = zstandard.ZstdDecompressor().decompress, []
        for size in head["sizes"]:
            parts.append(unpack(data[at:at + size]))
            at += size
        planes = [BitPlane(np.frombuffer(p, np.uint64), head["n"]) for p in parts[:head["planes"]]]
        tables = {k: np.frombuffer(p, "<i8") for k, p in zip(head["tables"], parts[head["planes"]:], strict=True)}
        return cls(planes, head["n"]), tables
