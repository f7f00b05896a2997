"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

# Blocks with a side of at most this many rows or columns are multiplied directly.
LEAF = 32

# Whole numbers up to here are exact as floating-point numbers, whose products are much faster.
EXACT_FLOAT = 2**53


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < EXACT_FLOAT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _multiply(a: np.ndarray, b: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return _direct(a, b)
    n, k, m = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    p1 = _multiply(a11 + a22, b11 + b22, levels - 1)
    p2 = _multiply(a21 + a22, b11, levels - 1)
    p3 = _multiply(a11, b12 - b22, levels - 1)
    p4 = _multiply(a22, b21 - b11, levels - 1)
    p5 = _multiply(a11 + a12, b22, levels - 1)
    p6 = _multiply(a21 - a11, b11 + b12, levels - 1)
    p7 = _multiply(a12 - a22, b21 + b22, levels - 1)
    out = np.empty((2 * n, 2 * m), np.int64)
    out[:n, :m] = p1 + p4 - p5 + p7
    out[:n, m:] = p3 + p5
    out[n:, :m] = p2 + p4
    out[n:, m:] = p1 - p2 + p3 + p6
    return out


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """``a @ b`` for int64 matrices of any shape, padded with zeros to halve evenly.

    Sums wrap around like all int64 arithmetic, so the result is exact whenever it fits into int64.
    """
    shortest, levels = min(*a.shape, b.shape[1]), 0
    while shortest > leaf:
        shortest, levels = -(-shortest // 2), levels + 1
    step = 1 << levels
    rows, inner, columns = (-(-n // step) * step for n in (*a.shape, b.shape[1]))
    padded_a, padded_b = np.zeros((rows, inner), np.int64), np.zeros((inner, columns), np.int64)
    padded_a[:a.shape[0], :a.shape[1]] = a
    padded_b[:b.shape[0], :b.shape[1]] = b
    return _multiply(padded_a, padded_b, levels)[:a.shape[0], :b.shape[1]]
