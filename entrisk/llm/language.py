"""Names the language of texts by error-correcting output codes over character n-grams.

Every language has a codeword of bits, and one binary classifier per bit tells
from a text's n-grams whether the bit is set. The codeword that the
classifiers' answers contradict least names the language, each answer weighted
by how sure it is, so single wrong classifiers are outvoted. A text that two
codewords fit about equally well is flagged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.llm.table_sums import summed_table

#: Lengths of the character n-grams, and hash buckets that they share.
LENGTHS, BUCKETS = (1, 2, 3, 4), 2**16
#: Characters whose n-grams are looked up at once.
PIECE = 100_000
#: From about so many n-grams on, an answer depends on their mix alone, so that long mixed texts stay in doubt.
ENOUGH = 50
#: Up to this many languages every way to part them in two is a bit; more languages take the best of random codes.
ALL_SPLITS = 6
#: Predictions whose score is lower are flagged as ambiguous.
SURE_FROM = 0.95
#: The answer for texts without letters.
UNKNOWN = "und"


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's language is kept for measuring: CRC-32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of the lower-cased text, piece by piece; whatever is no letter parts words.

    A text without letters gives nothing.
    """
    text = f" {(text or '').lower()} "
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at : at + PIECE + max(LENGTHS) - 1].encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
        codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
        if codes.any():
            found, key = [], np.zeros(len(codes), np.uint32)
            for n in range(1, max(LENGTHS) + 1):
                key = (key[: len(codes) - n + 1] + codes[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
                key ^= key >> np.uint32(15)
                if n in LENGTHS:
                    found.append(key % BUCKETS)
            yield np.concatenate(found)


def codewords(count: int) -> np.ndarray:
    """One row of -1 and 1 for each of ``count`` languages; no column is constant or repeats or inverts another."""
    if count <= ALL_SPLITS:
        splits = [{0, *rest} for size in range(count - 1) for rest in combinations(range(1, count), size)]
        return np.array([[1 if i in split else -1 for split in splits] for i in range(count)]).reshape(count, len(splits))
    random = np.random.default_rng(7)
    bits = 8 * int(np.ceil(np.log2(count)))
    codes = (np.sign(random.random((count, bits)) - 0.5).astype(int) for _ in range(200))
    return max(codes, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(count)))


class LanguageModel:
    """Codewords of the languages and the n-gram weights of each bit's classifier."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts`` holds how often each language's texts show each bucket."""
        self.languages, self.codes = languages, codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)  # languages count alike, however many texts they have
        sides = [np.stack([np.log(shares[bit == side].mean(0)) for side in (1, -1)]) for bit in self.codes.T]
        self.weights = np.array([yes - no for yes, no in sides], np.float32).reshape(-1, BUCKETS).T.copy()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and how sure it is, from 0 to 1."""
        total, found = np.zeros(self.weights.shape[1]), 0
        for grams in ngrams(text):
            total += self.weights[grams].sum(0, dtype=np.float64)
            found += len(grams)
        if not found or not self.languages:
            return UNKNOWN, 0.0
        answers = total / np.sqrt(found * (1 + found / ENOUGH))
        losses = np.logaddexp(0, -self.codes * answers).sum(1)
        fits = np.exp(losses.min() - losses)
        return self.languages[int(losses.argmin())], float(1 / fits.sum())


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of all documents that are not held out."""
    known = documents.where(~is_held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    languages = sorted(row[0] for row in known.select("lang").distinct().collect())
    places = {language: i * BUCKETS for i, language in enumerate(languages)}

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total, waiting, size = np.zeros(len(languages) * BUCKETS), [], 0
        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
                for grams in ngrams(text.as_py()):
                    waiting.append(grams + places[language])
                    size += len(grams)
                    if size > 1_000_000:
                        total += np.bincount(np.concatenate(waiting), minlength=len(total))
                        waiting, size = [], 0
        return total + np.bincount(np.concatenate(waiting), minlength=len(total)) if waiting else total

    counts = summed_table(known, count, len(languages) * BUCKETS) if languages else np.zeros(0)
    return LanguageModel(languages, counts.reshape(-1, BUCKETS))


def name_languages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``ambiguous`` for every row of ``documents``.

    Null texts and texts without a letter are ``und`` with score 0; so are all
    texts if no row names a language. Only ``doc_id``, ``text`` and ``lang`` are
    read. Null ids and repeated rows stay, and an empty table gives an empty
    result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out(F.col("doc_id")).alias("held_out"), "text")
    model = fit_languages(documents)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    named = rows.mapInArrow(name, "doc_id long, held_out boolean, lang_pred string, score double")
    return named.withColumn("ambiguous", F.col("score") < SURE_FROM)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return name_languages(spark.read.parquet(f"{folder}/documents.parquet"))
