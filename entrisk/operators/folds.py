"""Reproducible splits: stratified folds, unshuffled folds, holdout, weights.

Assignment never depends on partitioning: shuffled orders come from an MD5 of
'<seed>:<key>' (then the key), unshuffled ones from the stored row order, and
positions from the distributed global rank.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrisk.operators.rank import global_rank, rank_within


def seeded_hash(key: str, seed: int) -> Column:
    """Lower-case hex MD5 of the text '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratified_folds(
    labels: DataFrame, k: int = 5, seed: int = 2020, key: str = "id", label: str = "label"
) -> DataFrame:
    """Shuffled ``k`` folds that keep the class balance.

    Within each label, rows are ordered by the seeded hash, then the key; the
    r-th row (from 0) goes to fold r mod k, so per class fold sizes differ by
    at most one.
    """
    staged = labels.select(key, label, seeded_hash(key, seed).alias("_h"))
    ranked = rank_within(staged, label, ["_h", key], out="_r")
    return ranked.select(key, label, F.pmod(F.col("_r"), F.lit(k)).cast("int").alias("fold"))


def _dealt_counts(class_sizes: list[tuple[object, int]], k: int) -> dict[object, list[int]]:
    """Per class, how many members fold f receives when all labels, sorted
    ascending, are dealt round robin (position i to fold i mod k)."""

    def upto(m: int, f: int) -> int:
        return max(0, math.ceil((m - f) / k))

    out, start = {}, 0
    for cls, n in sorted(class_sizes, key=lambda t: t[0]):
        out[cls] = [upto(start + n, f) - upto(start, f) for f in range(k)]
        start += n
    return out


def ordered_stratified_folds(
    labelled: DataFrame, order: list[str], k: int = 5, key: str = "id", label: str = "label"
) -> DataFrame:
    """Unshuffled stratified folds: contiguous blocks of each class in ``order``.

    Fold f receives as many members of class c as round-robin dealing of the
    sorted labels gives it; each class then fills fold 0, fold 1, ... in order.
    Only the per-class sizes (one number per class) reach the driver.
    """
    sizes = [(r[label], r["n"]) for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()]
    dealt = _dealt_counts(sizes, k)
    ranked = rank_within(labelled.select(key, label, *order), label, order, out="_r")
    fold = None
    for cls, counts in dealt.items():
        bound, expr = 0, None
        for f, n in enumerate(counts):
            bound += n
            cond = F.col("_r") < bound
            expr = F.when(cond, f) if expr is None else expr.when(cond, f)
        in_class = F.col(label) == F.lit(cls)
        fold = F.when(in_class, expr) if fold is None else fold.when(in_class, expr)
    return ranked.select(key, label, fold.cast("int").alias("fold"))


def holdout_split(
    labels: DataFrame, test_size: float = 0.2, seed: int = 2020, key: str = "id", label: str = "label"
) -> DataFrame:
    """Unstratified split: the first ceil(test_size * N) rows by seeded hash are 'valid'."""
    n = labels.count()
    cut = math.ceil(test_size * n)
    ranked = global_rank(labels.select(key, label, seeded_hash(key, seed).alias("_h")), ["_h", key], out="_r")
    part = F.when(F.col("_r") < cut, "valid").otherwise("train")
    return ranked.select(key, label, part.alias("part"))


def cost_weights(labels: DataFrame, beta: float = 2.0, label: str = "label") -> DataFrame:
    """Row weight 1 + (beta - 1) * label: positives count beta times in the loss."""
    weight = F.lit(1.0) + F.lit(beta - 1.0) * F.col(label).cast("double")
    return labels.withColumn("weight", weight)
