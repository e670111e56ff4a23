"""Links between made-up vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from entrisk.llm import vectors as m


@pytest.mark.parametrize("group_rows", [20_000, 150])
def test_links_equal_all_pairs(spark, monkeypatch, group_rows):
    monkeypatch.setattr(m, "GROUP_ROWS", group_rows)
    random = np.random.default_rng(1)
    base = random.normal(size=(700, 24)).astype(np.float32)
    base[300:500] = base[:200] + random.normal(size=(200, 24)) * 0.2  # near copies on either side of the threshold
    base[500:520] = base[0]
    labels = [None if i % 50 == 7 else i % 2 for i in range(700)]
    rows = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(base, labels))]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None, 1.0], 0), (904, [1.0, 2.0], 0), (None, [1.0, 2.0], 0), (905, [2.0, 4.0], 0)]
    table = spark.createDataFrame(rows + [(*r, "x") for r in odd], "vec_id long, embedding array<float>, label int, id string")
    got = {r.vec_id: r for r in m.vector_groups(table).collect()}
    assert len(got) == 707
    unit = base.astype(float) / np.linalg.norm(base.astype(float), axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    close = (unit @ unit.T >= 0.93 - 1e-12) & same & ~np.eye(700, dtype=bool)
    assert close.sum() > 300
    lowest = np.arange(700)
    while (nearer := np.where(close, lowest, 700).min(1).clip(max=lowest)).tolist() != lowest.tolist():
        lowest = nearer
    assert [got[i].n_links for i in range(700)] == close.sum(1).tolist()
    assert [got[i].component_id for i in range(700)] == lowest.tolist()
    assert all(got[i].kept == (lowest[i] == i) for i in range(700))
    assert [got[i].n_links for i in (900, 901, 902, 903, None)] == [0] * 5
    assert (got[904].component_id, got[905].component_id) == (904, 904)


def test_window_count_is_calibrated():
    assert m.least_collisions(16, 0.95, 0.99) == 13


def test_windows_hold_all_values_near_a_centre():
    values = np.random.default_rng(4).normal(size=333).round(1)  # many ties
    held = np.unpackbits(m.SortedLine(values).around(values, 0.25).view(np.uint8), axis=1, bitorder="little")
    near = np.abs(values[:, None] - values) <= 0.25
    assert held[:, :333][near].all() and not held[:, 333:].any()
    assert (held.sum(1) <= near.sum(1) + 2 * m.STEP).all()


def test_few_pairs_are_compared_and_close_ones_are_among_them():
    random = np.random.default_rng(5)
    rows = np.repeat(random.normal(size=(2000, 64)), 2, axis=0)
    rows += random.normal(size=rows.shape) * random.uniform(0.1, 0.27, size=(4000, 1))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    pairs = {(i, j) for block in m.colliding_pairs(rows, rows, 0.93) for i, j in zip(*block)}
    close = {(i, j) for i, j in np.argwhere(rows @ rows.T >= 0.93)}
    assert len(pairs) < 0.005 * 4000**2
    assert len(close & pairs) >= 0.995 * len(close) > 5000


def test_cutting_a_label_loses_no_link(spark, monkeypatch):
    random = np.random.default_rng(2)
    base = np.repeat(random.normal(size=(300, 64)), 3, axis=0)
    base += random.normal(size=base.shape) * 0.26  # pairs close to the threshold
    table = spark.createDataFrame([(i, v.tolist(), int(i % 9 == 0)) for i, v in enumerate(base)], "vec_id long, embedding array<float>, label int").cache()
    found = []
    for group_rows in (20_000, 120):
        monkeypatch.setattr(m, "GROUP_ROWS", group_rows)
        found.append({tuple(r) for r in m.vector_groups(table).collect()})
    assert found[0] == found[1] and sum(r[1] for r in found[0]) > 200


def test_empty_table(spark):
    assert m.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
