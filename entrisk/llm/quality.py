"""Text quality scores from random-indexing word vectors and a small network.

Every word has a fixed sparse random vector. A word's context vector is the sum
of the random vectors of its neighbours over the whole corpus, so words used
alike get similar vectors. Words share a fixed number of rows by their hash,
which keeps the table equally small for any corpus. A document is the mean and
spread of its words' vectors; a two-layer network turns that into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.llm.labels import is_held_out, labelled_texts
from entrisk.llm.network import Network, fit_network
from entrisk.llm.table_sums import summed_table

#: Rows of the word table, values in a vector, and places in which a random vector is not zero.
ROWS, SIZE, NONZERO = 32_768, 32, 4
#: Values that describe a document.
WIDTH = 2 * SIZE + 2
#: Documents with at least this probability of good quality are kept.
KEEP_FROM = 0.3


class WordRows(dict):
    """Word to table row, remembered for at most 300,000 words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = row = zlib.crc32(word.encode()) % ROWS
        return row


def context_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Summed random vectors of the words on either side of each word, by table row."""
    random = np.random.default_rng(11)
    places, signs = random.integers(0, SIZE, (ROWS, NONZERO)), random.choice([-1.0, 1.0], (ROWS, NONZERO))
    total, rows = np.zeros(ROWS * SIZE), WordRows()

    def add(found: list[int]) -> None:
        words = np.array(found, np.int64)
        word, near = np.concatenate([words[:-1], words[1:]]), np.concatenate([words[1:], words[:-1]])
        inside = (word >= 0) & (near >= 0)
        word, near = word[inside] * SIZE, near[inside]
        for k in range(NONZERO):
            total[:] += np.bincount(word + places[near, k], signs[near, k], ROWS * SIZE)

    waiting: list[int] = []
    for batch in batches:
        for text in batch.column(0):
            waiting.extend(map(rows.__getitem__, (text.as_py() or "").split()))
            waiting.append(-1)  # neighbours do not reach across documents
            if len(waiting) > 1_000_000:
                add(waiting)
                waiting.clear()
    add(waiting)
    return total


def word_vectors(documents: DataFrame) -> np.ndarray:
    """The context vectors learned from all texts, each of length 1 (or 0 if its row has no word)."""
    sums = summed_table(documents.select("text"), context_sums, ROWS * SIZE).reshape(ROWS, SIZE)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors and the network over their pooled values."""

    vectors: np.ndarray
    network: Network | None = None
    rows: WordRows = field(default_factory=WordRows)

    def pooled(self, text: str | None) -> np.ndarray:
        """Mean and standard deviation of all words' vectors, how alike neighbours are, and the logarithm of their number."""
        words = (text or "").split()
        total, squares, alike = np.zeros(SIZE), np.zeros(SIZE), 0.0
        for at in range(0, len(words), 100_000):
            found = self.vectors[np.fromiter(map(self.rows.__getitem__, words[at : at + 100_000]), np.int64)]
            total += found.sum(0)
            squares += np.einsum("ij,ij->j", found, found)
            alike += np.einsum("ij,ij->", found[1:], found[:-1])
        mean = total / max(len(words), 1)
        spread = np.sqrt(np.maximum(squares / max(len(words), 1) - mean**2, 0))
        return np.concatenate([mean, spread, [alike / max(len(words), 1), np.log1p(len(words))]])

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return self.network.probability(np.array([self.pooled(text) for text in texts]).reshape(-1, WIDTH))


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Word vectors from all texts, and a network from a bounded sample of labelled ones.

    Without labels of both kinds every text scores 0.5.
    """
    model = QualityModel(word_vectors(documents))

    def pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"features": [model.pooled(x).tolist() for x in frame["text"]], "label": frame["label"]})

    known = labelled_texts(documents, labels, "quality").mapInPandas(pool, "features array<double>, label int").toPandas()
    features = np.array(known["features"].tolist()).reshape(len(known), WIDTH)
    if known["label"].nunique() == 2:
        model.network = fit_network(features, known["label"].to_numpy())
    else:
        model.network = Network(np.zeros(WIDTH), np.ones(WIDTH), [np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability of good quality as a column; never evaluated twice for a row."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.scores(part))

    return score.asNondeterministic()(text)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``documents``.

    ``labels`` has ``doc_id`` and ``quality``; a null label or id is passed over
    and of repeated ids the higher label counts. Null and empty texts are scored
    as texts without words. Only ``doc_id`` and ``text`` are read, repeated rows
    stay, and an empty table gives an empty result.
    """
    model = fit_quality(documents, labels)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), quality_score(model, F.col("text")).alias("score")
    ).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, whose text is likely enough to be of good quality."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    scored = documents.select(F.struct(*columns).alias("row"), quality_score(fit_quality(documents, labels), F.col("text")).alias("score"))
    return scored.where(F.col("score") >= KEEP_FROM).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
