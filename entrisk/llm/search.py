"""Ranks all documents for each of many short queries, the items of a benchmark.

Only words of items can score, so every document is reduced to how often it
holds them and to its length factor. Documents that are equal in both form a
class, whatever else they say; copies and short texts fall into few classes. A
class is scored once, by its first document, and the best classes are then
expanded to their documents in the order of their ids.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrisk.sources.checkpoint import stored

#: Documents that are returned for each item.
BEST = 50
#: Words of items that one pass over the documents carries to the tasks; more text takes more passes.
PASS_WORDS = 500_000
#: A term is a run of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Scores that are held at once in a task.
AT_ONCE = 2**21


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in their order."""
    return (text or b"").translate(TERM_BYTES).split()


def count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms ``n``, and which of the numbered ``terms`` a document holds, with their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, found, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                held = sorted((numbers[word], often) for word, often in Counter(filter(numbers.__contains__, words)).items())
                lengths.append(len(words))
                found.extend(number for number, _ in held)
                counts.extend(often for _, often in held)
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def best_rows(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the BEST highest positive scores; of equal ones those with the lowest ids."""
    least = np.partition(scores, -BEST)[-BEST] if len(scores) > BEST else 1
    places = np.flatnonzero(scores >= max(least, 1))
    return places[np.lexsort((ids[places], -scores[places]))[:BEST]]


def score_classes(classes: DataFrame, weights: np.ndarray, holders: list[np.ndarray], items: np.ndarray) -> DataFrame:
    """Each task's best classes for every item: ``item_id``, ``score``, and the class by ``bag`` and ``first``.

    ``weights`` has a value for each term number, ``holders`` the places in
    ``items`` of the items that hold the term.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 3), np.int64)] * len(items)
        rows = max(1, AT_ONCE // len(items))
        for whole in batches:
            for batch in (whole.slice(at, rows) for at in range(0, len(whole), rows)):
                bag, first, m, found, counts = batch.columns
                bag, first = bag.to_numpy(), first.to_numpy()
                row = np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy())
                term, often = found.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
                parts = weights[term] * (1_000_000_000 * often // (1000 * often + 20 * m.to_numpy()[row]))
                order = np.argsort(term, kind="stable")
                cuts = np.flatnonzero(np.diff(term[order])) + 1
                total = np.zeros((len(items), len(batch)), np.int64)
                for same in np.split(order, cuts) if len(order) else []:
                    total[holders[term[same[0]]][:, None], row[same]] += parts[same]
                for i, scores in enumerate(total):
                    top = best_rows(scores, first)
                    merged = np.concatenate([best[i], np.column_stack([scores[top], bag[top], first[top]])])
                    best[i] = merged[best_rows(merged[:, 0], merged[:, 2])]
        for item, found in zip(items, best):
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), item)), *map(pa.array, found.T.copy())], names=["item_id", "score", "bag", "first"]
                )

    return classes.select("bag", "first", "m", "terms", "counts").mapInArrow(score, "item_id long, score long, bag long, first long")


def _cut(rows: DataFrame, by: str | list[str], order: list) -> DataFrame:
    """The first BEST rows of each group, numbered from 1 by ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= BEST)


def search_items(documents: DataFrame, queries: dict[int, set[bytes]]) -> DataFrame:
    """``rank_documents`` for items whose terms fit into every task."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    counted = stored(count_terms(documents, numbers), "search-terms")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    holders: dict[int, list[int]] = defaultdict(list)
    for place, item in enumerate(queries):
        for term in queries[item]:
            holders[numbers[term]].append(place)

    # a class: equal counts and length factor. The hash deals the rows, the values themselves part them
    factor = F.expr(f"50 + (50 * n * {n_docs}L) div {max(n_terms, 1)}L").alias("m")
    bags = counted.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", "terms", "counts", factor)
    bags = bags.withColumn("bag", F.xxhash64("terms", "counts", "m"))
    alike = Window.partitionBy("bag", "m", "terms", "counts").orderBy("doc_id")
    # no item can list more than BEST documents of a class; frames of rows let Spark cut large classes before the shuffle
    so_far = alike.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = stored(bags.withColumn("first", F.min("doc_id").over(so_far)).withColumn("place", F.row_number().over(alike)).where(f"place <= {BEST}"), "search-classes")

    scored = score_classes(members.where("place = 1"), weights, [np.array(holders[i]) for i in range(len(numbers))], np.array(list(queries), np.int64))
    classes = _cut(scored, "item_id", [F.desc("score"), "first"]).drop("rank")
    # at most BEST classes an item, so they fit into every task
    expanded = members.select("bag", "first", "doc_id").join(F.broadcast(classes), ["bag", "first"]).select("item_id", "doc_id", "score")
    return _cut(expanded, "item_id", [F.desc("score"), "doc_id"]).select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's BEST highest-scoring documents with a score above 0.

    A term of the item adds its weight, which is higher the fewer documents hold
    it, times a share that grows with its count in the document and falls with the
    document's length. Equal scores are ranked by ``doc_id``. Null and empty texts
    have no terms. Rows of ``benchmark`` with one id are one item with all their
    terms, and those without an id are passed over. Documents without an id count
    in the statistics but are not listed; repeated rows are documents of their
    own. An empty table on either side gives an empty result.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).where("item_id IS NOT NULL")
    parts = 1 + int(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // (6 * PASS_WORDS)
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(parts):
        queries: dict[int, set[bytes]] = defaultdict(set)
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            queries[item].update(terms(text))
        queries = {item: words for item, words in queries.items() if words}
        if queries:
            found = found.unionByName(search_items(documents, queries))
    return found


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
