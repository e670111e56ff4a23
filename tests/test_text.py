"""Text vectors against a brute-force NumPy SVD, and token cleaning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from entrisk.ml.text_vectors import entity_svd
from entrisk.sources.tables import read_table


def _brute_force(news: pd.DataFrame, tfidf: bool, n: int = 2) -> pd.DataFrame:
    news = news.assign(term=news["positive_negtive"].str.lower())
    docs = sorted(news["id"].unique())
    kept = news[news["term"].str.len() >= 2]
    vocab = sorted(kept["term"].unique())
    counts = kept.groupby(["id", "term"]).size().unstack(fill_value=0).reindex(index=docs, columns=vocab, fill_value=0)
    a = counts.to_numpy(dtype=float)
    if tfidf:
        df = (a > 0).sum(axis=0)
        idf = np.log((1 + len(docs)) / (1 + df)) + 1
        a = a * idf
        norms = np.linalg.norm(a, axis=1, keepdims=True)
        a = np.divide(a, norms, out=np.zeros_like(a), where=norms > 0)
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    out = np.zeros((len(docs), n))
    for j in range(min(n, len(s))):
        if s[j] <= 1e-9 * s[0]:
            continue
        v = vt[j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        out[:, j] = a @ v
    return pd.DataFrame(out, index=docs)


def _check(got: pd.DataFrame, news: pd.DataFrame, tfidf: bool):
    want = _brute_force(news, tfidf)
    got = got.set_index("id").sort_index()
    assert list(got.index) == list(want.index)
    assert np.allclose(got.to_numpy(), want.to_numpy(), atol=1e-6)


def test_text_svd_takes_any_vocabulary(spark):
    # Made-up documents: one term of their own each, and one that all share.
    rows = [(str(i), f"term{i}") for i in range(12_000)] + [(str(i), "common") for i in range(12_000)]
    got = entity_svd(spark.createDataFrame(rows, "id string, t string"), "id", "t", n=1, tfidf=False)
    first = [r[1] for r in got.collect()]
    assert len(first) == 12_000 and max(first) - min(first) < 1e-6 and abs(first[0] - 1) < 0.01
