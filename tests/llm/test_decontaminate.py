"""Benchmark leaks: exact, edited and absent passages in made-up texts."""

from __future__ import annotations

import random

import numpy as np

from entrisk.llm import decontaminate as m

PICK = random.Random(4)
VOCABULARY = ["".join(PICK.choices("abcdefghij", k=5)) for _ in range(3000)]


def _words(n):
    return PICK.choices(VOCABULARY, k=n)


def _brute(item, words):
    table = np.zeros((len(item) + 1, len(words) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(words, 1):
            step = m.MATCH if a == b else -m.CHANGE
            table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] - m.GAP, table[i, j - 1] - m.GAP)
    return table.max() / (m.MATCH * len(item))


def test_alignment_equals_the_full_table():
    random_ = np.random.default_rng(0)
    for _ in range(50):
        item, words = random_.integers(1, 6, 12), random_.integers(1, 6, 30)
        assert m.alignment(item, words)[0] == _brute(item, words)


def test_leaks_are_found_and_clean_documents_left(spark, monkeypatch):
    items = [_words(30) for _ in range(20)]
    docs, expected = [], set()
    for i in range(100):
        text = _words(300)
        if i % 4 == 0:
            passage = list(items[i % 20])
            for at in (5, 12, 13, 22, 27)[: i % 6]:  # changed words
                passage[at] = "changed"
            if i % 8 == 0:
                del passage[9]
            text[100:100] = [w.upper() + "," for w in passage]
            expected.add((i, i % 20))
        docs.append((i, " ".join(text), i))
    docs += [(200, None, 0), (201, "", 0), (None, " ".join(items[3]), 0), (202, " ".join(items[2] * 500), 0)]
    expected |= {(None, 3), (202, 2)}
    documents = spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(3)
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (50, None), (51, "two words")], "item_id long, text string")
    monkeypatch.setattr(m, "PASS_WORDS", 250)  # several passes
    found = m.find_leaks(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    kept = m.drop_leaking_documents(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, *_ in docs} - {d for d, _ in expected}
    assert m.find_leaks(documents, benchmark.limit(0)).count() == m.find_leaks(documents.limit(0), benchmark).count() == 0


def test_punctuation_between_words_and_scripts_without_spaces(spark):
    table = " | ".join(str(PICK.randrange(10_000)) for _ in range(20))
    chinese = "".join(chr(PICK.randrange(0x4E00, 0x9FFF)) for _ in range(40))
    benchmark = spark.createDataFrame([(1, table), (2, chinese), (3, " ".join(_words(20)))], "item_id long, text string")
    documents = spark.createDataFrame([(1, f"a - b {table} c"), (2, f"前{chinese[:20]}，{chinese[20:]}后"), (3, " ".join(_words(50)))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.score, r.end_word) for r in m.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 1): (1.0, 3 + 39), (2, 2): (1.0, 1 + 40 + 1)}
