"""Ordinary least squares with standard errors, over rows of any number.

The rows are only ever summed: each task folds its rows into one small matrix of products, Spark adds
these up, and the equations are solved for as many unknowns as there are columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Directions in which the (scaled) columns vary by less than this share of the most are not determined.
TOLERANCE = 1e-10


@dataclass
class Fit:
    """Coefficients and standard errors by column; None where the rows don't determine them."""

    coefficients: dict[str, float | None]
    std_errors: dict[str, float | None]
    n_rows: int


def _products(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Sums over all rows of the product of every two ``columns``."""
    k = len(columns)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(float)
            total += x.T @ x
        i, j = np.indices((k, k))
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    sums = df.select(*columns).mapInPandas(fold, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v"))
    out = np.zeros((k, k))
    for i, j, v in sums.collect():
        out[i, j] = v
    return out


def fit(df: DataFrame, features: Sequence[str], label: str) -> Fit:
    """Regress ``label`` on an intercept and ``features`` (numbers without NULLs).

    A coefficient is determined if no other mix of columns can stand in for its own. Standard errors
    are the classical ones, with the rows minus the independent columns as degrees of freedom.
    """
    features = list(features)
    means = df.agg(F.count(F.lit(1)), *[F.avg(c) for c in (*features, label)]).first()
    n = means[0]
    nothing = dict.fromkeys(features)
    if n == 0:
        return Fit(nothing, dict(nothing), 0)
    # Columns are centred, which takes the place of the intercept and keeps the products exact.
    centred = df.select(*[(F.col(c) - F.lit(float(m))).alias(c) for c, m in zip((*features, label), means[1:])])
    products = _products(centred, [*features, label])
    gram, with_label = products[:-1, :-1], products[:-1, -1]
    # A column whose spread is mere rounding error around its mean is constant.
    spread = np.sqrt(np.diag(gram))
    varies = spread > 1e-12 * np.sqrt(n) * np.maximum(1.0, np.abs(np.array(means[1:-1], float)))
    scale = np.where(varies, spread, 1.0)
    values, vectors = np.linalg.eigh(np.where(np.outer(varies, varies), gram, 0.0) / np.outer(scale, scale))
    kept = values > TOLERANCE * max(values.max(), 1.0)
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T
    determined = varies & (np.abs(vectors[:, ~kept]).max(axis=1, initial=0.0) < 1e-6)
    beta = inverse @ (with_label / scale) / scale

    free = n - 1 - int(kept.sum())
    errors = np.full(len(features), np.nan)
    if free > 0:
        fitted = sum((F.col(c) * F.lit(float(b)) for c, b in zip(features, beta)), F.lit(0.0))
        squares = centred.agg(F.sum(F.pow(F.col(label) - fitted, F.lit(2.0)))).first()[0]
        errors = np.sqrt(squares / free * np.diag(inverse)) / scale
    return Fit({c: float(b) if d else None for c, b, d in zip(features, beta, determined)},
               {c: float(e) if d and free > 0 else None for c, e, d in zip(features, errors, determined)}, n)
