"""Least squares with standard errors, and the weather effects built on it."""

import datetime as dt

import numpy as np
import pytest

from raintap.operators import least_squares
from tests.conftest import rows


def test_fit_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3)) * [1, 50, 0.01] + [5, 1000, 0]
    y = 2 + x @ [0.3, -0.02, 4.0] + rng.normal(size=300)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, y double")
    got = least_squares.fit(df.repartition(5), ["a", "b", "c"], "y")
    design = np.column_stack([np.ones(300), x])
    beta, rss, _, _ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(rss[0] / 296 * np.diag(np.linalg.inv(design.T @ design)))
    assert [got.coefficients[c] for c in "abc"] == pytest.approx(beta[1:], rel=1e-8)
    assert [got.std_errors[c] for c in "abc"] == pytest.approx(errors[1:], rel=1e-8)
    assert got.n_rows == 300


def test_what_the_rows_do_not_determine_is_none(spark):
    # b is twice a plus one, k never changes; c is still determined.
    data = [(float(i), 2.0 * i + 1, float(i * i % 7), 0.1, 3.0 * (i * i % 7) + i) for i in range(12)]
    df = spark.createDataFrame(data, "a double, b double, c double, k double, y double")
    got = least_squares.fit(df, ["a", "b", "c", "k"], "y")
    assert got.coefficients["a"] is None and got.coefficients["b"] is None and got.coefficients["k"] is None
    assert got.coefficients["c"] == pytest.approx(3.0) and got.std_errors["c"] == pytest.approx(0.0, abs=1e-6)
    two = least_squares.fit(df.limit(2), ["a"], "y")
    assert two.coefficients["a"] is not None and two.std_errors["a"] is None
    assert least_squares.fit(df.limit(0), ["a"], "y") == least_squares.Fit({"a": None}, {"a": None}, 0)
