"""Finds stretches of words that repeat with a fixed period, and texts without the repeats.

A run holds at least four periods. At every scale (2, 4, 8, ... words) the text
is cut into half-overlapping blocks. For each block, an exact integer number
theoretic transform gives the sums of squared differences to all following
places within a block's length; a zero marks a copy, and its distance seeds a
run, which is then extended word by word to both sides. A block holds at least
one whole period of the runs looked for at its scale, so its nearest copy lies
exactly one period on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods in a run, and words in it, at least.
PERIODS, WORDS = 4, 6
#: Sums are exact modulo this prime, 15 * 2**27 + 1; the root has order 2**27.
PRIME, ORDER = 2_013_265_921, 2**27
ROOT = pow(31, (PRIME - 1) // ORDER, PRIME)
#: Numbers that are transformed at once, and bytes of text whose words are held at once (one text at least).
AT_ONCE, TEXT_BYTES = 2**19, 2**21


@lru_cache(maxsize=64)
def _powers(half: int, back: bool) -> np.ndarray:
    """The first ``half`` powers of the root of unity of order ``2 * half``, or of its inverse."""
    root = pow(ROOT, ORDER // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if back else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number theoretic transform of every row (a power of two long), its values in bit-reversed order."""
    rows, half = rows.copy(), rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1]
        pairs[:, :, 0], pairs[:, :, 1] = (low + high) % PRIME, (low + (PRIME - high)) * _powers(half, False) % PRIME
        half //= 2
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Undoes ``transform``."""
    rows, half, size = rows.copy(), 1, rows.shape[1]
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1] * _powers(half, True) % PRIME
        pairs[:, :, 0], pairs[:, :, 1] = (low + high) % PRIME, (low + (PRIME - high)) % PRIME
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo the prime, between each block and its window from 0 to a block's length on.

    ``windows`` are twice as long as ``blocks``; equal words give zero.
    """
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, 0], turned[:, size + 1 :] = blocks[:, 0], blocks[:, :0:-1]
    products = transform_back(transform(turned) * transform(windows) % PRIME)[:, : size + 1]
    squares = np.zeros((len(windows), 2 * size + 1), np.uint64)
    np.cumsum(windows * windows % PRIME, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % PRIME).sum(1, keepdims=True)
    return (own + squares[:, size:] - squares[:, : size + 1] + 2 * (PRIME - products)) % PRIME


def nearest_copies(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """How far on the next copy of the ``size`` words at each start is, if no further than ``size``; else 0."""
    padded = np.concatenate([words, np.full(2 * size, words.max() + 1)]).astype(np.uint64)
    found = np.zeros(len(starts), np.int64)
    rows = max(1, AT_ONCE // (2 * size))
    for at in range(0, len(starts), rows):
        begin = starts[at : at + rows]
        windows = padded[begin[:, None] + np.arange(2 * size)]
        copies = squared_differences(windows[:, :size], windows)[:, 1:] == 0
        open_ = np.flatnonzero(copies.any(1))
        while len(open_):  # a sum can also be a multiple of the prime, so copies are compared
            distance = copies[open_].argmax(1) + 1
            same = np.array([np.array_equal(windows[i, :size], padded[begin[i] + d : begin[i] + d + size]) for i, d in zip(open_, distance)])
            found[at + open_[same]] = distance[same]
            copies[open_, distance - 1] = False
            open_ = open_[~same & copies[open_].any(1)]
    return found


def _equal_words(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the words one period later."""
    count, chunk = 0, 32
    while True:
        low = at + count if step > 0 else max(at - count - chunk + 1, 0)
        high = min(at + count + chunk, len(words) - period) if step > 0 else at - count + 1
        if low >= high:
            return count
        differ = np.flatnonzero((words[low:high] != words[low + period : high + period])[::step])
        if len(differ):
            return count + int(differ[0])
        count, chunk = count + high - low, chunk * 2


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers as (start, length, period), by start, then period.

    A run is as long as it can be, its period is the smallest that it has, and
    it holds at least PERIODS periods and WORDS words. No run may be longer than
    ``longest``, by default the whole sequence.
    """
    n = len(words)
    longest = n if longest is None else longest
    order = np.argsort(words, kind="stable")
    again = np.full(n, n + 1)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    reach = np.zeros(n, np.int64)  # up to where words from here on equal those one period of a known run later
    runs, size = [], 2
    while size <= longest // 2:
        # a block has no copy near by if one of its words has none; inside a known run it would only find that run again
        alone = np.concatenate([[0], np.cumsum(again > size)])
        starts = np.arange(0, n - size + 1, size // 2)
        starts = starts[(alone[starts + size] == alone[starts]) & (reach[starts] < starts + size)]
        for start, period in zip(starts.tolist(), nearest_copies(words, starts, size).tolist() if len(starts) else []):
            if period and reach[start] < start + size:
                first = start - _equal_words(words, start - 1, period, -1)
                end = start + size + _equal_words(words, start + size, period, 1)
                reach[first:end] = np.maximum(reach[first:end], end)
                if end + period - first >= max(WORDS, PERIODS * period):
                    runs.append((first, end + period - first, period))
        size *= 2
    return sorted(set(runs), key=lambda run: (run[0], run[2]))


def _collapse(texts: list[bytes]) -> tuple[list[list[dict[str, int]]], list[str]]:
    """Runs and collapsed text of every text."""
    numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers))
    split = [text.split() for text in texts]
    # one sequence for all texts; the mark between two of them occurs once, so no run crosses it
    parts = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
    joined = np.concatenate([x for i, part in enumerate(parts) for x in (part, [len(numbers) + i])])
    ends = np.cumsum([len(words) + 1 for words in split])
    runs: list[list[dict[str, int]]] = [[] for _ in texts]
    repeated: dict[int, np.ndarray] = {}
    for start, length, period in find_runs(joined, max(map(len, split))):
        i = int(np.searchsorted(ends, start, "right"))
        start -= int(ends[i]) - len(split[i]) - 1
        runs[i].append({"start": start, "length": length, "period": period})
        repeated.setdefault(i, np.zeros(len(split[i]), bool))[start + period : start + length] = True
    for i, dropped in repeated.items():
        split[i] = [split[i][k] for k in np.flatnonzero(~dropped)]
    return runs, [b" ".join(words).decode() for words in split]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``documents``.

    Words are parted by ASCII white space. ``runs`` lists ``start``, ``length``
    and ``period`` in words, by start, then period. ``collapsed`` is the text with
    only the first period of every run left, its words parted by one space. Null
    and empty texts have no runs and collapse to an empty text. Only ``doc_id``
    and ``text`` are read, null ids and repeated rows stay, and an empty table
    gives an empty result.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, begin, size = [], 0, 0
            for end, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= TEXT_BYTES or end == len(batch):
                    runs, collapsed = _collapse(texts)
                    ids = batch.column(0).slice(begin, end - begin)
                    yield pa.RecordBatch.from_arrays([ids, pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])
                    texts, begin, size = [], end, 0

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
