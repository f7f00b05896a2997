"""Words of whole texts as numpy arrays, read straight from Arrow buffers.

A word is a maximal run of bytes other than space, tab and the line breaks
``\\n \\v \\f \\r``. Each word gets a 64-bit hash of its bytes; equal words have equal
hashes, and two different words share one with a chance of about 2**-54.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; keeps the arrays of one step in a few tens of MB.
STEP_BYTES = 1_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Bytes with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = have = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Hash of each ``values[start:end]``: a polynomial modulo 2**64, then mixed."""
    inverse = pow(base, -1, 1 << 64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    sums = (total[ends] - total[starts]) * powers(inverse, len(values) + 1)[starts]
    return mix(sums + (ends - starts).astype(np.uint64))


class Texts:
    """A few whole texts: their bytes and where each begins (``bounds`` has one more entry).

    ``lower`` turns A-Z into a-z.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = LOWER[raw[bounds[0]:bounds[-1]]] if lower else raw[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.n = len(column)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(starts, ends, firsts)``: byte ranges of all words; text i has words firsts[i]:firsts[i+1]."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = ~SPACE[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = self.bounds[:-1]
        begins[cuts] = inside[cuts]
        ends_at = np.zeros(len(inside), bool)
        ends_at[1:] = inside[:-1] & (~inside[1:] | begins[1:])
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends_at), np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return range_hashes(_BYTE[self.data], starts, ends)


def steps(batch: pa.RecordBatch, column: str, size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows holding about ``size`` bytes of ``column`` each (one row may hold more)."""
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
    part = np.cumsum(lengths) // size
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def owners(firsts: np.ndarray) -> np.ndarray:
    """Index of the text that each word belongs to."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
