"""Near-duplicate groups of documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits. Equal
fingerprints are merged first. A vantage-point tree then deals the distinct
ones into shards by their Hamming distance from chosen fingerprints. By the
triangle inequality, two fingerprints within ``max_bits`` of each other differ
by at most that much in their distance from any vantage point; so only those
just outside a boundary are copied to its inner side, and every close pair
meets in some shard. Each shard splits on in the same way until its leaves are
small enough to compare all fingerprints exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.llm.pair_blocks import pair_blocks
from entrisk.operators.components import connected_components
from entrisk.sources.checkpoint import freeze

#: Fingerprints collected to fit the shared upper tree; all fingerprints are then dealt by it.
SAMPLE_ROWS = 100_000
#: Fingerprints that a shard should hold, that a leaf compares at once, and that a task takes at most.
SHARD_ROWS, LEAF_ROWS, TASK_ROWS = 5_000, 500, 100_000


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint of a text as a signed integer.

    A-Z are lower-cased and words are what ASCII white space parts. A text of
    fewer words than a shingle is one shingle; one without words, or null, gets 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, ones, total = xxhash.xxh64_digest, np.zeros(64, np.int64), 0
    for at in range(0, max(1, len(words) - shingle_words + 1), 16_384):
        part = words[at : at + 16_384 + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.frombuffer(b"".join([digest(b" ".join(s), seed) for s in shingles]), np.uint8).reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, "doc_id long, fingerprint long")


class VantageTree:
    """Splits fingerprints by distance from vantage points; halves share what lies within ``margin`` of a boundary."""

    def __init__(self, sample: np.ndarray, leaf_rows: float, margin: int):
        self.margin, self.leaves = margin, 0
        self._random = np.random.default_rng(7)
        self.root = self._grow(sample, leaf_rows)

    def _grow(self, points: np.ndarray, leaf_rows: float):
        best = (0.95 * len(points) ** 2, None, 0)
        if len(points) > leaf_rows:
            for vantage in self._random.choice(points, 4):
                distance = np.bitwise_count(points ^ vantage)
                radius = int(np.median(distance))
                for r in (radius - 1, radius):
                    inner = np.count_nonzero(distance <= r + self.margin)
                    outer = np.count_nonzero(distance > r)
                    best = min(best, (inner**2 + outer**2, vantage, r), key=lambda x: x[0])
        _, vantage, radius = best
        if vantage is None:  # small enough, or so dense that a split would part nothing
            self.leaves += 1
            return self.leaves - 1
        distance = np.bitwise_count(points ^ vantage)
        inner, outer = points[distance <= radius + self.margin], points[distance > radius]
        return vantage, radius, self._grow(inner, leaf_rows), self._grow(outer, leaf_rows)

    def deal(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf's number with the positions of its points; a point near a boundary is in several leaves."""
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                yield node, rows
                continue
            vantage, radius, inner, outer = node
            distance = np.bitwise_count(points[rows] ^ vantage)
            todo.append((inner, rows[distance <= radius + self.margin]))
            todo.append((outer, rows[distance > radius]))


def _leaf_links(points: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links each fingerprint to the smallest id that chains of close pairs within the leaf reach."""
    close = [
        np.count_nonzero(np.bitwise_count(points[i : i + 256, None] ^ points[None]) <= max_bits, axis=1)
        for i in range(0, len(points), 256)
    ]
    left = np.flatnonzero(np.concatenate(close) > 1) if close else np.arange(0)
    while len(left):
        group, front, left = [left[:1]], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for i in range(0, len(front), 256):
                near |= (np.bitwise_count(points[front[i : i + 256], None] ^ points[left][None]) <= max_bits).any(axis=0)
            front, left = left[near], left[~near]
            group.append(front)
        found = ids[np.concatenate(group)]
        yield found, np.full(len(found), found.min())


def close_links(points: np.ndarray, ids: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links (a, b) that join the same fingerprints as all pairs within ``max_bits`` would, at most a few for each."""
    tree = VantageTree(points, LEAF_ROWS, max_bits)
    links = [x for _, rows in tree.deal(points) for x in _leaf_links(points[rows], ids[rows], max_bits)]
    if not links:
        return pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
    a, b = (np.concatenate(x) for x in zip(*links))
    return pd.DataFrame({"a": a, "b": b})[a != b].drop_duplicates()


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between the ids of distinct fingerprints (columns ``id``, ``fingerprint``) that differ in few bits."""
    count = distinct.count()
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    chosen = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = chosen.select("fingerprint").limit(2 * SAMPLE_ROWS).toPandas()["fingerprint"].to_numpy(np.int64)
    tree = VantageTree(sample.view(np.uint64), max(16, SHARD_ROWS * share), max_bits)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for shard, rows in tree.deal(points):
                if len(rows):
                    yield frame.iloc[rows].assign(shard=np.int32(shard))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return close_links(frame["fingerprint"].to_numpy(np.int64).view(np.uint64), frame["id"].to_numpy(), max_bits)

    dealt = freeze(distinct.select("id", "fingerprint").mapInPandas(deal, "id long, fingerprint long, shard int"))
    blocks = pair_blocks(dealt, ["shard"], "id", TASK_ROWS // 2)
    return blocks.groupBy("shard", "left_part", "right_part").applyInPandas(compare, "a long, b long")


def simhash_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``documents``.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id that links reach,
    itself included. Only the columns ``doc_id`` and ``text`` are read. Null and
    empty texts have fingerprint 0 and are linked like others. A row without
    doc_id joins its text's group but never names it: its component_id is null
    if no row of the same fingerprint has an id. Repeated rows stay repeated,
    and an empty table gives an empty result.
    """
    marked = freeze(fingerprints(documents, shingle_words))
    distinct = freeze(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"))
    groups = connected_components(link_fingerprints(distinct, max_bits))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(named, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``documents``, all columns, without near-duplicates: the smallest doc_id of each group stays.

    Of rows with one doc_id a single one stays. Rows without doc_id all stay, as nothing tells them apart.
    """
    first = simhash_groups(documents, shingle_words, max_bits).where("doc_id = component_id").select("doc_id")
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
