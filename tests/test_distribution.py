"""Rank-based exact percentiles against numpy on made-up groups."""

from __future__ import annotations

import random

import numpy as np
import pytest

from atelier.operators.distribution import exact_percentiles


def test_exact_percentiles_match_numpy(spark):
    rnd = random.Random(5)
    rows = []
    for key, n in (("big", 3000), ("one", 1), ("two", 2), (None, 17), ("ties", 40)):
        for _ in range(n):
            v = rnd.choice([1.0, 1.0, 2.5]) if key == "ties" else round(rnd.uniform(-5, 500), 2)
            rows.append((key, v))
    rows.append(("big", None))
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.p50, r.p90, r.p99) for r in exact_percentiles(df, "k", "v").collect()}
    for key in ("big", "one", "two", None, "ties"):
        values = np.array([v for k, v in rows if k == key and v is not None])
        want = [np.percentile(values, q) for q in (50, 90, 99)]
        assert got[key][0] == len(values)
        assert got[key][1:] == pytest.approx(want, rel=1e-12, abs=1e-9)
