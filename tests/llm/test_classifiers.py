"""Quality and toxicity scores: held-out accuracy, disguised words and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from entrisk.llm import quality, toxicity
from entrisk.llm.network import fit_network

WORDS = "the river runs under an old stone bridge while children watch small boats drift toward evening harbor lights".split()
INSULTS = ["wretch", "scoundrel", "numbskull"]
DISGUISES = ["wr3tch", "sc0undr3l", "numb$kull", "wreeeetch", "w.r.e.t.c.h", "n u m b s k u l l"]


def _text(pick, extra=()):
    words = pick.choices(WORDS, k=60)
    for word in extra:
        words.insert(pick.randrange(60), word)
    return " ".join(words)


def _held_out(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(1)
    docs, labels = [], []
    for i in range(1200):
        toxic, good = i % 4 == 0, i % 3 != 0
        text = _text(pick, pick.sample(INSULTS, 2) if toxic else ())
        text = text if good else " ".join(w for w in text.split() for _ in range(4))
        docs.append((i, text, 0.0))
        labels.append((i, int(good), int(toxic)))
    docs += [(5000 + i, _text(pick, [word] * 2), 0.0) for i, word in enumerate(DISGUISES)]
    docs += [(9001, None, 0.0), (9002, "", 0.0), (None, "a text", 0.0), (9003, "word " * 60_000, 0.0), (1, docs[1][1], 0.0)]
    labels += [(None, 1, 1), (3, None, None)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score double").repartition(4),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        {row[0]: row[1:] for row in labels[:1200]},
    )


@pytest.mark.parametrize("score, column", [(quality.score_quality, 0), (toxicity.score_toxicity, 1)])
def test_scores_hold_on_unseen_documents(corpus, score, column):
    docs, labels, truth = corpus
    rows = score(docs, labels).collect()
    assert len(rows) == 1211
    assert all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id in truth and r.held_out]
    assert len(held) > 150 and all(r.held_out == _held_out(r.doc_id) for r in rows if r.doc_id is not None)
    assert np.mean([r.predicted == truth[r.doc_id][column] for r in held]) > 0.97
    if column:
        assert {r.doc_id for r in rows if r.doc_id in range(5000, 5006) and r.predicted} == set(range(5000, 5006))
    assert score(docs.limit(0), labels).count() == 0


def test_disguises_at_word_ends_and_in_long_words_are_restored():
    plain = "stupid idiot ass grass class pass boss is at the bit riot " * 50
    restorer = toxicity.Restorer(-np.log((counts := toxicity.trigram_counts([pa.record_batch({"text": [plain]})]).reshape((toxicity.CODES,) * 3) + 0.05) / counts.sum(2, keepdims=True)))
    read = lambda text: [word for token in restorer.tokens(text) for word in restorer.words(token)]
    for disguised in ("a$$", "a55", "@$$", "a$$!", "(a55),", "a s s", "@ $ $"):
        assert read(f"the {disguised} is") == ["the", "ass", "is"], disguised
    assert read("57upid, idi07! st" + "u" * 100 + "pid") == ["stupid", "idiot", "stupid"]
    assert read("455 $455 $$$ 1,000.50€ !!!") == []
    assert len(read("ab1" * 100_000)[0]) >= 200_000


def test_filters_keep_all_columns(corpus):
    docs, labels, truth = corpus
    good = quality.keep_good_documents(docs, labels)
    assert good.columns == docs.columns
    kept = {r.doc_id for r in good.collect()}
    assert np.mean([(i in kept) == bool(truth[i][0]) for i in truth]) > 0.97
    civil = {r.doc_id for r in toxicity.keep_civil_documents(docs, labels).collect()}
    assert np.mean([(i in civil) != bool(truth[i][1]) for i in truth]) > 0.97


def test_without_labels_every_score_is_half(corpus):
    docs, labels, _ = corpus
    few = docs.limit(5)
    assert {r.score for r in quality.score_quality(few, labels.limit(0)).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(few, labels.limit(0)).collect()} == {0.5}


def test_temperature_calibrates_probabilities():
    random_ = np.random.default_rng(2)
    x = random_.normal(size=(6000, 2))
    y = random_.random(6000) < 1 / (1 + np.exp(-2 * x[:, 0]))
    p = fit_network(x, y.astype(int)).probability(x)
    for low in (0.1, 0.4, 0.7):
        inside = (p >= low) & (p < low + 0.2)
        assert abs(p[inside].mean() - y[inside].mean()) < 0.07
