"""Best cuts against all cuts, and nearest companies against all pairs."""

from __future__ import annotations

from itertools import combinations

import duckdb
import numpy as np
import pytest

from entrisk.plans import bins


def _cost(n, u, ends):
    total = 0
    for a, b in zip([0, *ends], ends):
        held, bad = n[a:b].sum(), u[a:b].sum()
        if held * 20 < n.sum():
            return np.inf
        total += bad * (held - bad) / held
    return total


def test_cuts_equal_trying_all():
    random = np.random.default_rng(4)
    for size in (1, 2, 5, 11):
        for _ in range(20):
            n = random.integers(1, 30, size)
            u = random.integers(0, n + 1)
            every = [[*inner, size] for k in range(5) for inner in combinations(range(1, size), k)]
            assert np.isclose(_cost(n, u, bins.best_cuts(n, u)), min(_cost(n, u, ends) for ends in every))


def test_bins_hold_all_labelled_companies(spark):
    rows = [(str(i), float(i % 50), None, float("nan") if i % 2 else 1.0, float(i), float(i)) for i in range(3000)]
    base = spark.createDataFrame(rows, "id string, empnum double, parnum double, exenum double, regcap double, reccap double")
    labels = spark.createDataFrame([(str(i), int(i % 50 >= 40)) for i in range(2500)] + [("unknown", 1)], "id string, label int")
    got = bins.measure_bins(base, labels).collect()
    by_name = {c: [r for r in sorted(got, key=lambda r: r.bin) if r.column_name == c] for c in bins.MEASURES}
    assert all(sum(r.companies for r in part) == 2501 for part in by_name.values())
    assert {(r.high <= 39, r.share) for r in by_name["empnum"] if r.bin} == {(True, 0.0), (False, 1.0)}
    assert min(r.low for r in by_name["empnum"] if r.share == 1 and r.bin) == 40
    assert [(r.bin, r.low, r.companies) for r in by_name["parnum"]] == [(0, None, 2501)]
    assert [(r.bin, r.low, r.companies) for r in by_name["exenum"]] == [(0, None, 1251), (1, 1.0, 1250)]
    assert bins.measure_bins(base, labels.limit(0)).count() == 0
