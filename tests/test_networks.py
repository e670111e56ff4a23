"""Shared addresses against a dense linear solver, shared people against union-find."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from entrisk.operators.components import connected_components
from entrisk.plans import networks


def _solved(rows, unlawful):
    homes = [sorted({a for a in addresses if a}) for _, *addresses in rows]
    at = defaultdict(list)
    for i, places in enumerate(homes):
        for a in places:
            at[a].append(i)
    system = np.eye(len(rows))
    seeds = np.array([float(i in unlawful) for i, *_ in rows])
    want = seeds.copy()
    for i, places in enumerate(homes):
        if places:
            want[i] = seeds[i] / 2
            for a in places:
                system[i, at[a]] -= 0.5 / len(places) / len(at[a])
    return dict(zip([r[0] for r in rows], np.linalg.solve(system, want)))


def test_address_risk_solves_the_equations(spark):
    pick = random.Random(2)
    place = lambda: pick.choice([None, "", "hub", "hub", *(f"a{i}" for i in range(60))])
    rows = [(f"c{i}", place(), place()) for i in range(400)] + [("x", "p", "p"), ("y", "p", None), ("z", None, "")]
    rows += [(f"chain{i}", f"k{i}", f"k{i + 1}") for i in range(30)]
    unlawful = {f"c{i}" for i in range(0, 400, 17)} | {"x", "chain0", "z"}
    base = spark.createDataFrame(rows, "id string, dom string, oploc string")
    labels = spark.createDataFrame([(i, int(i in unlawful)) for i, *_ in rows[::2]] + [(i, 1) for i in unlawful if i not in {r[0] for r in rows[::2]}], "id string, label int")
    got = {r.id: r.score for r in networks.shared_address_risk(base, labels).collect()}
    want = _solved(rows, unlawful)
    assert got.keys() == want.keys() and max(abs(got[i] - want[i]) for i in want) < 1e-9
    assert abs(got["x"] - 0.75) < 1e-9 and abs(got["y"] - 0.25) < 1e-9 and got["z"] == 1
    addresses = {i: len({a for a in both if a}) for i, *both in rows}
    assert abs(sum(got[i] * addresses[i] for i in got) - sum(addresses[i] for i in unlawful)) < 1e-6


def test_address_risk_without_unlawful_companies_or_rows(spark):
    base = spark.createDataFrame([("a", "p", "q"), ("b", "q", None)], "id string, dom string, oploc string")
    none = spark.createDataFrame([], "id string, label int")
    assert {tuple(r) for r in networks.shared_address_risk(base, none).collect()} == {("a", 0.0), ("b", 0.0)}
    assert networks.shared_address_risk(base.limit(0), none).count() == 0


def _groups(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_of_chains_hubs_and_random_links(spark):
    pick = random.Random(8)
    links = [(f"k{i:03}", f"k{i + 1:03}") for i in range(99)] + [("hub", f"h{i}") for i in range(300)]
    links += [(f"r{pick.randrange(300)}", f"r{pick.randrange(300)}") for _ in range(200)]
    got = connected_components(spark.createDataFrame(links + links[::3], "a string, b string"))
    want = {x: low for x, low in _groups(links).items() if any(x in link and link[0] != link[1] for link in links)}
    assert {r.node: r.component for r in got.collect()} == want


def test_people_group_companies_only_on_the_same_day(spark):
    pick = random.Random(3)
    person = lambda: pick.choice([f"{i:016x}" for i in range(1500)] + ["500万元", None, "ABCDEF0123456789"])
    rows = [(f"c{i % 220}", pick.choice([20200101093000, 20200102, 20200301000000]), person(), person()) for i in range(500)]
    change = spark.createDataFrame(rows, "id string, bgrq long, bgq string, bgh string")
    unlawful = {f"c{i}" for i in range(0, 220, 9)}
    labels = spark.createDataFrame([(i, 1) for i in unlawful] + [("c1", 0)], "id string, label int")
    at = defaultdict(list)
    for i, when, *people in rows:
        for p in people:
            if p and len(p) == 16 and p == p.lower():
                at[str(when)[:8], p].append(i)
    group = _groups([(x, together[0]) for together in at.values() for x in together] + [(r[0], r[0]) for r in rows])
    sizes, bad = Counter(group.values()), Counter(group[i] for i in group if i in unlawful)
    got = {tuple(r) for r in networks.grouped_by_people(change, labels).collect()}
    assert len(sizes) > 5 and got == {(i, g, sizes[g], bad[g]) for i, g in group.items()}


def test_companies_are_linked_by_number(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(networks, "connected_components", lambda links: seen.append(links.dtypes) or connected_components(links))
    lowest, highest = "0" * 16, "f" * 16
    rows = [("b", 20200101, lowest, None), ("a", 20200101, None, lowest), ("c", 20200101, highest, "x"), (None, 20200101, highest, lowest)]
    change = spark.createDataFrame(rows, "id string, bgrq long, bgq string, bgh string")
    labels = spark.createDataFrame([("b", 1)], "id string, label int")
    assert {tuple(r) for r in networks.grouped_by_people(change, labels).collect()} == {("a", "a", 2, 1), ("b", "a", 2, 1), ("c", "c", 1, 0)}
    assert seen == [[("a", "bigint"), ("b", "bigint")]]
