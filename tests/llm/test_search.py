"""Ranked search against scoring every document for every item. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from entrisk.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _ranked(docs, items):
    counted = [(doc, Counter(_terms(text))) for doc, text in docs]
    total, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(_terms(text))
    rows = []
    for item, words in wanted.items():
        scores = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w]
            )
            if item is not None and doc is not None and score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:50], 1)]
    return sorted(rows)


def test_ranking_equals_scoring_everything(spark):
    pick = random.Random(4)
    words = ["the", "The", "of", "straße", "STRASSE", "İx", "a1", "x_y", "naïve", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(pick.choices(words, k=n)).replace(" w1", "-W1,")
    copy = text(12)
    docs = [(i, text(pick.randrange(1, 40))) for i in range(600)] + [(i, copy) for i in range(1000, 600, -1)]
    docs += [(2000, None), (2001, ""), (2002, "--"), (None, copy), (2003, "w5 " * 50_000), (2004, copy + " unheard"), (7, copy)]
    items = [(i, text(8)) for i in range(30)] + [(40, copy), (41, None), (42, "unknown"), (None, copy), (1, "w7 w8"), (43, "w9 " * 3)]
    documents = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double").repartition(5)
    benchmark = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    got = search.rank_documents(documents, benchmark)
    assert sorted(map(tuple, got.collect())) == _ranked(docs, items)
    assert search.rank_documents(documents.limit(0), benchmark).count() == 0
    assert search.rank_documents(documents, benchmark.limit(0)).count() == 0


def test_passes_over_parts_of_the_items_change_nothing(spark, monkeypatch):
    docs = [(i, f"w{i % 7} w{i % 5} common") for i in range(100)]
    items = [(i, f"w{i} common") for i in range(12)]
    monkeypatch.setattr(search, "PASS_WORDS", 8)
    got = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == _ranked(docs, items)
