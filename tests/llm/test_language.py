"""Language names: held-out accuracy, corrected bits and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from entrisk.llm import language

WORDS = {
    "da": "og det ikke jeg på en til er som hvad også noget skulle være meget gik huset drengen".split(),
    "it": "che di non la il per una sono mi ho questo perché anche bene quando sulla casa ragazzo".split(),
    "pt": "que não uma os para com você isso está muito quando também fazer então casa menino".split(),
}


def _held_out(i):
    return zlib.crc32(str(i).encode()) % 4 == 2


@pytest.fixture(scope="module")
def named(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(WORDS[lang], k=pick.randrange(4, 80))), lang) for i in range(900) for lang in [sorted(WORDS)[i % 3]]]
    odd = [(9000, None, "it"), (9001, " 12 $ \n", "it"), (9002, "non la casa", None), (None, "non la casa", "it"), (0, rows[0][1], "da"), (9003, "det er ikke " * 60_000, "da")]
    # equal parts of two languages
    odd.append((9004, " ".join(w for pair in zip(WORDS["da"], WORDS["pt"]) for w in pair) * 5, None))
    documents = spark.createDataFrame([(*r, 0.0) for r in rows + odd], "doc_id long, text string, lang string, score double").repartition(4)
    return rows, documents, language.name_languages(documents).collect()


def test_unseen_documents_are_named_right(named):
    rows, _, got = named
    truth = {i: lang for i, _, lang in rows}
    assert len(got) == 907 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id in truth and r.held_out]
    assert len(held) > 150 and all(r.held_out == _held_out(r.doc_id) for r in got if r.doc_id is not None)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.98


def test_odd_rows(spark, named):
    _, documents, got = named
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in (9000, 9001, 9002, None, 9003)] == ["und", "und", "it", "it", "da"]
    assert by_id[9004].ambiguous and not by_id[9003].ambiguous
    assert language.name_languages(documents.limit(0)).count() == 0
    nameless = documents.where("lang IS NULL")
    assert {(r.lang_pred, r.score) for r in language.name_languages(nameless).collect()} == {("und", 0.0)}
    one = documents.where("lang = 'it'")
    assert {r.lang_pred for r in language.name_languages(one).collect()} == {"it", "und"}


@pytest.mark.parametrize("count", [3, 4, 5, 6, 12, 60])
def test_codewords_correct_wrong_bits(count):
    codes = language.codewords(count)
    apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(apart) >= (2 if count == 3 else 4)
    assert all(abs(column.sum()) < count for column in codes.T)


def test_long_texts_are_cut_without_losing_ngrams(monkeypatch):
    text = " ".join(random.Random(1).choices(WORDS["it"], k=300))
    whole = np.sort(np.concatenate(list(language.ngrams(text))))
    monkeypatch.setattr(language, "PIECE", 250)
    pieces = np.sort(np.concatenate(list(language.ngrams(text))))
    assert abs(len(whole) - len(pieces)) <= 12 * (len(text) // 250 + 1)
