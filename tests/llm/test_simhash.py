"""SimHash groups against a brute-force version over small made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from entrisk.llm import simhash as m
from entrisk.llm.pair_blocks import pair_blocks
from entrisk.operators.components import connected_components


def _components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprint_matches_bit_by_bit_majority(spark):
    text = "The Cat\tsat on\nthe mat ÄÖ the cat sat on"
    words = text.replace("T", "t").replace("C", "c").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] & (2**64 - 1) for r in spark.createDataFrame([(s,) for s in shingles], "s string").selectExpr("xxhash64(s)").collect()]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert m.simhash(text) & (2**64 - 1) == expected
    assert m.simhash(None) == m.simhash(" \n") == 0
    assert m.simhash("one two") == m.simhash("ONE  two ")


def test_long_text_is_hashed_in_parts_like_one_whole():
    words = [f"w{i % 977}" for i in range(40_000)]
    whole = np.zeros(64, int)
    for i in range(len(words) - 2):
        whole += np.unpackbits(np.frombuffer(m.xxhash.xxh64_digest(" ".join(words[i : i + 3]), 42), np.uint8))
    expected = int.from_bytes(np.packbits(2 * whole > len(words) - 2).tobytes(), "big", signed=True)
    assert m.simhash(" ".join(words)) == expected


@pytest.mark.parametrize("dense", [False, True])
def test_tree_finds_every_close_pair(monkeypatch, dense):
    random = np.random.default_rng(1)
    points = random.integers(0, 2**63, 1200, dtype=np.uint64)
    if dense:  # a ball in which no boundary parts anything
        points[:600] = points[0] ^ (np.uint64(1) << random.integers(0, 64, 600, dtype=np.uint64))
    points[600:900] = points[:300] ^ (np.uint64(1) << random.integers(0, 64, 300, dtype=np.uint64))
    monkeypatch.setattr(m, "LEAF_ROWS", 40)
    ids = np.arange(len(points))
    links = m.close_links(points, ids, 2)
    got = _components(range(len(points)), lambda a, b, s=set(map(tuple, links.to_numpy())): (a, b) in s or (b, a) in s)
    assert got == _components(range(len(points)), lambda a, b: (int(points[a]) ^ int(points[b])).bit_count() <= 2)


def test_groups_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(5, base, "x"), (3, base + " tail", "x"), (9, None, None), (4, "", "x"), (7, "alone in here", "x"),
            (7, "alone in here", "x"), (None, base, "x"), (None, "no id at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = m.simhash_groups(docs).collect()
    assert len(got) == len(rows)
    prints = {r.doc_id: r.fingerprint for r in got if r.doc_id}
    assert prints[9] == prints[4] == "0" * 16
    expected = _components([3, 4, 5, 7, 9], lambda a, b: (int(prints[a], 16) ^ int(prints[b], 16)).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == expected
    assert sorted((r.component_id or 0) for r in got if r.doc_id is None) == [0, expected[5]]
    assert m.simhash_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 300)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 300)]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_blocks_of_a_large_group_bring_every_pair_together(spark):
    rows = spark.range(50).selectExpr("id", "if(id < 40, 1, 2) as g")
    blocks = pair_blocks(rows, ["g"], "id", 10).collect()
    met = {}
    for r in blocks:
        met.setdefault((r.g, r.left_part, r.right_part), []).append(r)
    pairs = {(a.id, b.id) for rows in met.values() for a in rows for b in rows if a.id < b.id}
    assert pairs == {(a, b) for a in range(50) for b in range(a + 1, 50) if (a < 40) == (b < 40)}
