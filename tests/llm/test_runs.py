"""Word runs against a search of all starts and periods. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from entrisk.llm import runs


def _all_runs(words):
    """Every maximal stretch that each period gives, without those that a smaller period gives too."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_a_search_of_all_periods(letters):
    pick = random.Random(letters)
    for _ in range(250):
        words = [pick.randrange(letters) for _ in range(pick.randrange(1, 60))]
        for _ in range(pick.randrange(3)):
            at = pick.randrange(len(words))
            period = words[at : at + pick.randrange(1, 12)]
            words[at:at] = (period * 9)[: pick.randrange(3 * len(period), 9 * len(period))]
        assert runs.find_runs(np.array(words)) == sorted(_all_runs(words), key=lambda r: (r[0], r[2])), words


def test_transform_sums_are_exact():
    random_ = np.random.default_rng(3)
    windows = random_.integers(0, runs.PRIME, (5, 32)).astype(np.uint64)
    blocks = windows[:, :16].copy()
    got = runs.squared_differences(blocks, windows)
    for row in range(5):
        for d in range(17):
            want = sum((int(a) - int(b)) ** 2 for a, b in zip(blocks[row], windows[row, d : d + 16])) % runs.PRIME
            assert got[row, d] == want
    assert np.array_equal(runs.transform_back(runs.transform(windows)), windows)


def test_documents_collapse_to_one_period(spark):
    rows = [
        (1, "x " + "a b c " * 5 + "y", 7),
        (1, "x " + "a b c " * 5 + "y", 7),
        (2, None, None),
        (3, " \n", 1),
        (4, "go\tgo go go go\u00a0go", 1),
        (5, "go " * 100_000 + "ü", 1),
        (None, " ".join(map(str, range(3000))) + " ok" * 6, 1),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in runs.collapse_runs(documents).collect()]
    assert got == [
        (1, [(1, 15, 3)], "x a b c y"),
        (1, [(1, 15, 3)], "x a b c y"),
        (2, [], ""),
        (3, [], ""),
        (4, [], "go go go go go\u00a0go"),
        (5, [(0, 100_000, 1)], "go ü"),
        (None, [(3000, 6, 1)], " ".join(map(str, range(3000))) + " ok"),
    ]
    assert runs.collapse_runs(documents.limit(0)).count() == 0
