"""Score tables: (id, run, split, fold, score) rows side by side, averaged,
blended and written into a template. Runs are matched on the key, never by
position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class ScoreTableError(ValueError):
    """Runs do not cover the same ids exactly once."""


def check_run_coverage(scores: DataFrame, runs: Sequence[str], key: str = "id", run: str = "run") -> None:
    """Fail if a run holds an id twice or lacks an id another run has.

    Only two counts per run reach the driver.
    """
    subset = scores.where(F.col(run).isin(list(runs)))
    per_run = subset.groupBy(run).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("ids")
    ).collect()
    all_ids = subset.select(key).distinct().count()
    found = {r[run]: r for r in per_run}
    for r in runs:
        if r not in found:
            raise ScoreTableError(f"run {r!r} has no rows")
        if found[r]["rows"] != found[r]["ids"]:
            raise ScoreTableError(f"run {r!r} holds an id more than once")
        if found[r]["ids"] != all_ids:
            raise ScoreTableError(f"run {r!r} lacks ids that other runs have")


def align(
    scores: DataFrame, runs: Sequence[str], key: str = "id", extra: Sequence[str] = (), name: str = "score_{}"
) -> DataFrame:
    """One row per key with each run's score in its own column (one grouped pass)."""
    return scores.groupBy(key).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in extra],
        *[F.max(F.when(F.col("run") == r, F.col("score"))).alias(name.format(r)) for r in runs],
    )


def average(scores: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """Mean of non-NULL scores per group and how many were averaged."""
    return scores.groupBy(*by).agg(F.avg(score).alias("score"), F.count(score).alias("n_runs"))


def weighted_blend(scores: DataFrame, weights: Mapping[str, float], key: str = "id") -> DataFrame:
    """sum(w * s) / sum(w) per key; NULL if any weighted run has no score for it.

    Repeated copies of an (id, run) row count once.
    """
    runs = list(weights)
    wide = align(scores.where(F.col("run").isin(runs)), runs, key, name="_s_{}")
    total = float(sum(weights.values()))
    blended = sum(F.lit(float(w)) * F.col(f"_s_{r}") for r, w in weights.items()) / F.lit(total)
    return wide.select(key, blended.alias("score"))


def fill_template(template: DataFrame, scores: DataFrame, key: str = "id", score: str = "score") -> DataFrame:
    """Replace the template's score by ``scores`` (left join); every template row stays."""
    return template.drop(score).join(scores.select(key, score), key, "left").select(key, score)


def top_k_per_group(
    df: DataFrame, group: str, order: Sequence, k: int, value: str, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with ``rank`` 1..k.

    Candidates are cut to ``k`` inside hash buckets of ``value`` first, so no
    task ever ranks a whole group; the final ranking sees at most
    ``k * buckets`` rows per group. The result is exact: every row of the
    global top k is within the top k of its own bucket.
    """
    bucket = F.pmod(F.hash(F.col(value)), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_bucket", "_local")
    )
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)
