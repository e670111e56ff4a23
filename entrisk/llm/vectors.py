"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected on many random directions and sorted along each. Close
vectors have close projections, so a window around a vector's place in the sorted
order holds almost all of its near-duplicates. A pair is compared exactly, in
double precision, if it shares enough of the windows; how many is set so that a
pair just at the threshold passes with the wanted probability. Windows are sets of
bits, one for each vector, so that one operation counts 64 pairs. Labels of many
vectors are cut into parts of which any two meet in a task of their own, so that
the work of a task stays bounded and no pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.llm.pair_blocks import pair_blocks
from entrisk.operators.components import connected_components
from entrisk.sources.checkpoint import freeze

#: Directions whose window collisions are counted, the share of threshold pairs that one window holds, and that all steps find.
DIRECTIONS, IN_WINDOW, RECALL = 24, 0.95, 0.999
#: Vectors of a part; labels with more are cut into several.
GROUP_ROWS = 20_000
#: Windows begin and end at every so many places of a sorted order, rounded outwards.
STEP = 64


def least_collisions(directions: int = DIRECTIONS, inside: float = IN_WINDOW, recall: float = RECALL) -> int:
    """The largest count that a pair at the threshold reaches with probability ``recall``."""
    reached = 0.0
    for count in range(directions, 0, -1):
        reached += math.comb(directions, count) * inside**count * (1 - inside) ** (directions - count)
        if reached >= recall:
            return count
    return 1


class SortedLine:
    """Values sorted along one direction, and for every ``STEP``-th place the set of all before it."""

    def __init__(self, values: np.ndarray):
        order = np.argsort(values, kind="stable")
        place = np.full(-(-len(values) // 64) * 64, len(values))
        place[order] = np.arange(len(values))
        self.values = values[order]
        ends = np.arange(0, len(values) + STEP, STEP).clip(max=len(values))
        self.before = np.stack([np.packbits(place < end, bitorder="little").view(np.uint64) for end in ends])

    def around(self, centres: np.ndarray, window: float) -> np.ndarray:
        """For each centre the set of values at most ``window`` away, and a few next to them."""
        first = np.searchsorted(self.values, centres - window, "left") // STEP
        last = -(-np.searchsorted(self.values, centres + window, "right") // STEP)
        return self.before[first] ^ self.before[last]


def colliding_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i in ``left``, j in ``right``) of rows of length 1 that share enough windows."""
    size = left.shape[1]
    axes = np.random.default_rng(3).normal(size=(DIRECTIONS, size))
    axes = (axes / np.linalg.norm(axes, axis=1, keepdims=True)).T
    apart = math.sqrt(2 * (1 - cosine))
    # Projections of close vectors never differ by more than ``apart``; rounding may add a little.
    window = min(apart, 1.96 * apart / math.sqrt(size)) + 1e-9
    centres, lines = (left @ axes).T, [SortedLine(values) for values in (right @ axes).T]
    misses, block = DIRECTIONS - least_collisions(), 128
    for start in range(0, len(left), block):
        asked = centres[:, start : start + block]
        # within[m]: the pairs that have missed at most m windows so far.
        within = [np.full((asked.shape[1], lines[0].before.shape[1]), ~np.uint64(0)) for _ in range(misses + 1)]
        for line, at in zip(lines, asked):
            hit = line.around(at, window)
            for m in range(misses, 0, -1):
                within[m] &= hit
                within[m] |= within[m - 1]
            within[0] &= hit
        i, word = np.nonzero(within[misses])
        pair, bit = np.nonzero(np.unpackbits(within[misses][i, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        i, j = i[pair] + start, word[pair] * 64 + bit
        real = j < len(right)
        yield i[real], j[real]


def linked_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The colliding pairs that are as close as ``cosine``, by their exact cosine."""
    for i, j in colliding_pairs(left, right, cosine):
        for at in range(0, len(i), 100_000):
            a, b = i[at : at + 100_000], j[at : at + 100_000]
            near = np.einsum("ij,ij->i", left[a], right[b]) >= cosine
            if near.any():
                yield a[near], b[near]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of linked positions; ``root`` holds the first position of each one's group."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(frame: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """For each vector its number of links and the smallest id reached from it by links, within this block of pairs."""
    vectors = np.stack(frame["embedding"].to_numpy()).astype(np.float64)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, copies, part = frame["id"].to_numpy(), frame["copies"].to_numpy(), frame["part"].to_numpy()
    left, right = (np.flatnonzero(part == frame[side].iloc[0]) for side in ("left_part", "right_part"))
    one_part = frame["left_part"].iloc[0] == frame["right_part"].iloc[0]
    links, lowest, root = np.zeros(len(ids), np.int64), ids.copy(), np.arange(len(ids))
    for i, j in linked_pairs(unit[left], unit[right], cosine) if len(left) and len(right) else ():
        a, b = left[i], right[j]
        if one_part:  # each pair collides from both of its ends
            a, b = a[a < b], b[a < b]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        _unite(root, a, b)
    np.minimum.at(lowest, root, ids)
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "lowest": lowest[root[found]]})


def vector_groups(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked if their labels are equal, their lengths too, and
    their cosine is at least ``cosine``. Vectors without label, null or zero ones
    and those with null or non-finite values link with nothing. Exact copies are
    merged before the search and counted as links after it. Rows without vec_id
    link with nothing and have a null component_id. Repeated ids count as rows
    of their own, and an empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    marked = rows.withColumn("usable", usable)
    sound = marked.where("usable").select("vec_id", "label", F.size("embedding").alias("size"), "embedding")
    distinct = freeze(sound.groupBy("label", "size", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    blocks = pair_blocks(distinct, ["label", "size"], "id", GROUP_ROWS)
    found = freeze(
        blocks.groupBy("label", "size", "left_part", "right_part").applyInPandas(
            lambda frame: _compare(frame, cosine), "id long, links long, lowest long"
        )
    )
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    totals = found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    named = (
        distinct.join(totals.join(groups, "node", "left"), F.col("id") == F.col("node"), "left")
        .select("label", "size", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = sound.join(named, ["label", "size", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = marked.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.93."""
    return vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
