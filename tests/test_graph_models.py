"""Line identity components, regression, forecasts, clusters and estimates, against brute force."""

import datetime as dt

import numpy as np
import pytest

from raintap.operators.graph import bipartite_components
from raintap.plans import approx, lines, network_days
from tests.conftest import rows
from tests.helpers import record, records_df, weather_row


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent.setdefault(("c", a), ("c", a))
        parent.setdefault(("l", b), ("l", b))
        ra, rb = find(("c", a)), find(("l", b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n[1]: find(n)[1] for n in parent if n[0] == "c"}


def test_components_match_union_find(spark):
    # A chain c5 - a - c3 - b - c1 needs several rounds; c7 - z stays alone.
    pairs = [("c5", "a"), ("c3", "a"), ("c3", "b"), ("c1", "b"), ("c7", "z"), ("c9", "y"), ("c8", "y"),
             ("c8", "x"), ("c2", "x")]
    edges = spark.createDataFrame(pairs, "code string, label string")
    comp, _ = bipartite_components(edges, "code", "label")
    assert dict(rows(comp)) == _union_find(pairs)


def test_line_identity_groups(spark):
    facts = records_df(spark, [
        record("01/01/2020", "000012", "Bus 12", "NAVIGO", "1"),
        record("01/01/2020", "12", " BUS  12", "NAVIGO", "1"),
        record("01/01/2020", "12", "Bus 12 bis", "NAVIGO", "1"),
        record("01/01/2020", "000013", None, "NAVIGO", "1"),
        record("01/01/2020", None, "Bus 12", "NAVIGO", "1"),
    ])
    got = rows(lines.line_identity_groups(facts))
    assert got == [("000012", "000012", 2, 2), ("000013", "000013", 1, 0), ("12", "000012", 2, 2)]


def _synthetic_days(start, n_days, rain_every=5, heavy_every=11):
    """Made-up daily records with exact multiplicative weekday and rain effects."""
    recs, wx = [], []
    for i in range(n_days):
        d = start + dt.timedelta(days=i)
        rain = 2 if i % heavy_every == 0 else (1 if i % rain_every == 0 else 0)
        level = 1000.0 * (1.5 if d.weekday() < 5 else 1.0) * (1.1 if rain == 1 else 1.25 if rain == 2 else 1.0)
        level *= 1.0 + 0.05 * (d.year - 2019)
        recs.append(record(d.strftime("%d/%m/%Y"), "001", "Bus 1", "NAVIGO", str(round(level))))
        wx.append(weather_row(d.strftime("%Y%m%d"), {0: "0,2", 1: "4,0", 2: "20,0"}[rain]))
    return recs, wx


def test_estimates_within_bounds(spark):
    recs = [record(f"{1 + i % 28:02d}/0{1 + i % 9}/2020", f"{i % 500:06d}", f"L{i % 700}",
                   ["NAVIGO", None][i % 2], str(i % 97)) for i in range(20000)]
    facts = records_df(spark, recs)
    lines_2020 = approx.approx_distinct_lines_per_year(facts).collect()
    assert lines_2020[0][1] == pytest.approx(500, rel=0.05)
    n_rows, keys = approx.approx_distinct_record_keys(facts).collect()[0]
    exact = len({r[:6] for r in recs})
    assert n_rows == 20000 and keys == pytest.approx(exact, rel=0.02)
    est = approx.sampled_yearly_totals(facts, fraction=0.5).collect()
    true = sum(i % 97 for i in range(20000))
    assert est[0][1] == pytest.approx(true, rel=0.05)
    q = {r[0]: r[1:] for r in network_days.approx_daily_total_quantiles(facts).collect()}
    assert all(v[2] > 0 for v in q.values())
