"""Finds training documents that hold passages of benchmark items, edited copies included.

Every item's three-word sequences are counted over the whole corpus, and of
each two neighbouring sequences the rarer one becomes a seed. Where a seed
occurs in a document, Smith-Waterman alignment compares the item with the words
around it. The score is the share of the best possible alignment, so changed,
missing and added words lower it a little each, wherever they are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.llm.table_sums import summed_table

#: Words in a seed, and neighbouring sequences of which the rarest becomes one.
SEED_WORDS, RAREST_OF = 3, 2
#: Points for an equal word, and costs of a changed and of a missing or added one.
MATCH, CHANGE, GAP = 2, 1, 1
#: Alignments with at least this share of an item's full score are leaks.
LEAK_FROM = 0.5
#: Words of benchmark text that one pass over the documents carries to the tasks; more text takes more passes.
PASS_WORDS = 500_000
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
PUNCTUATION = ".,;:!?\"'()[]{}<>«»„“”‘’…-–—*_#$%&|/\\。、，．！？：；・「」『』（）《》〈〉【】"
#: Characters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese. Each counts as a word.
UNSPACED = "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30fa\u30fc-\u312f\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
CUT = re.compile(UNSPACED)


def split_words(text: str | None) -> list[str]:
    """Lower-case tokens between white space; scripts without spaces are cut into characters."""
    text = (text or "").lower()
    return (text if text.isascii() else CUT.sub(r" \g<0> ", text)).split()


class WordNumbers(dict):
    """Token to the number of its word in the benchmark, 0 for words that no item holds and -1 for punctuation alone."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, token: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        word = token.strip(PUNCTUATION)
        self[token] = number = self.vocabulary.get(word, 0) if word else -1
        return number


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Best local alignment of ``item`` with ``words``: its share of the full score, and where it ends in ``words``."""
    steps = GAP * np.arange(len(words) + 1)
    row, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    for word in item:
        ahead = np.maximum(row - GAP, 0)
        ahead[1:] = np.maximum(ahead[1:], row[:-1] + np.where(words == word, MATCH, -CHANGE))
        row = np.maximum.accumulate(ahead + steps) - steps
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best / (MATCH * len(item)), end


class Items:
    """Benchmark items as word numbers, with their seeds once the corpus has been counted."""

    def __init__(self, rows: Iterable[tuple[int, str | None]]):
        self.vocabulary: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray]] = []
        for item_id, text in rows:
            words = [w for token in split_words(text) if (w := token.strip(PUNCTUATION))]
            if len(words) >= SEED_WORDS:
                numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
                self.items.append((item_id, np.array(numbers, np.int64)))
        self.sequences = np.unique(np.concatenate([np.zeros(0, np.uint64), *(self._keys(x) for _, x in self.items)]))
        self.seeds = self.sequences
        self.places: dict[int, list[tuple[int, int]]] = {}
        self._start()

    def _start(self) -> None:
        self.numbers, self.seen = WordNumbers(self.vocabulary), {}

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("numbers", "seen")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._start()

    @staticmethod
    def _keys(words: np.ndarray) -> np.ndarray:
        """A hash of each sequence of SEED_WORDS word numbers."""
        words, last = words.astype(np.uint64), max(len(words) - SEED_WORDS + 1, 0)
        return sum((words[i : i + last] * MIXERS[i] for i in range(SEED_WORDS)), np.zeros(last, np.uint64))

    def _find(self, text: str | None, among: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The text's word numbers without punctuation, where which of ``among`` occur, and each word's place among all tokens."""
        tokens = split_words(text)
        words = np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))
        places = np.flatnonzero(words >= 0)
        words = words[places]
        known = words > 0
        last = max(len(words) - SEED_WORDS + 1, 0)
        whole = np.flatnonzero(np.logical_and.reduce([known[i : i + last] for i in range(SEED_WORDS)])) if last else np.arange(0)
        keys = self._keys(words)[whole]
        at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
        hit = among[at] == keys
        return words, whole[hit], at[hit], places

    def count(self, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(len(self.sequences))
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, self._find(text.as_py(), self.sequences)[2], 1)
        return total

    def choose_seeds(self, counts: np.ndarray) -> None:
        """Of each RAREST_OF neighbouring sequences of an item, the one that the corpus holds least often."""
        places = defaultdict(set)
        for number, (_, words) in enumerate(self.items):
            keys = self._keys(words)
            often = counts[np.searchsorted(self.sequences, keys)]
            for i in range(max(1, len(keys) - RAREST_OF + 1)):
                offset = i + int(often[i : i + RAREST_OF].argmin())
                places[int(keys[offset])].add((number, offset))
        self.seeds = np.array(sorted(places), np.uint64)
        self.places = {i: sorted(places[int(key)]) for i, key in enumerate(self.seeds)}

    def leaks(self, text: str | None) -> dict[int, tuple[float, int]]:
        """Items of which the text holds a passage, with the best score and the word number at which it ends."""
        words, where, which, places = self._find(text, self.seeds)
        starts = defaultdict(set)
        for position, seed in zip(where.tolist(), which.tolist()):
            for number, offset in self.places[seed]:
                starts[number].add(position - offset)
        found: dict[int, tuple[float, int]] = {}
        for number, begins in starts.items():
            item_id, item = self.items[number]
            spans: list[list[int]] = []
            for begin in sorted(begins):  # one alignment for seeds whose surroundings overlap
                low, high = max(0, begin - len(item) // 3), begin + len(item) + len(item) // 3
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = high
                else:
                    spans.append([low, high])
            for low, high in spans:
                around = words[low:high]
                if np.isin(around, item).sum() < LEAK_FROM * len(item):  # too few equal words for any alignment
                    continue
                key = (number, around.tobytes())
                if key not in self.seen:
                    if len(self.seen) > 20_000:
                        self.seen.clear()
                    self.seen[key] = alignment(item, around)
                score, end = self.seen[key]
                if score >= LEAK_FROM and score > found.get(item_id, (0, 0))[0]:
                    found[item_id] = (score, int(places[low + end - 1]) + 1)
        return found


def prepared_items(documents: DataFrame, benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in parts of about PASS_WORDS words, each with seeds chosen by counts over all documents."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")) + F.regexp_count("text", F.lit(UNSPACED)))).first()[0] or 0
    parts = 1 + int(words) // PASS_WORDS
    for part in range(parts):
        chosen = Items(map(tuple, items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()))
        if chosen.items:
            chosen.choose_seeds(summed_table(documents.select("text"), chosen.count, len(chosen.sequences)))
            yield chosen


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``end_word`` for every document row and item of which it holds a passage.

    ``benchmark`` has ``item_id`` and ``text``. Null texts and items of fewer
    than three words match nothing, where each character of a script without
    spaces is a word; null ids are passed through. Repeated
    documents give repeated rows, and of items with one id the best score
    counts. An empty table on either side gives an empty result.
    """
    schema = "doc_id long, item_id long, score double, end_word long"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = documents.sparkSession.createDataFrame([], schema)
    for items in prepared_items(documents, benchmark):

        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [
                    (doc, item, score, end)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for item, (score, end) in items.leaks(text.as_py()).items()
                ]
                columns = list(zip(*hits)) or [[], [], [], []]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["doc_id", "item_id", "score", "end_word"]
                )

        found = found.unionByName(rows.mapInArrow(run, schema))
    return found


def _without_leaks(items: Items, text: Column) -> Column:
    @F.pandas_udf("boolean")
    def clean(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([not items.leaks(x) for x in part], dtype=bool)

    return clean(text)


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, that hold no passage of a benchmark item."""
    kept = documents
    for items in prepared_items(documents, benchmark):
        kept = kept.where(_without_leaks(items, F.col("text")))
    return kept


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaks of all benchmark items in all documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
