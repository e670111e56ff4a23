"""Classification metrics as aggregates: confusion counts, F1, summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def threshold(score: Column | str, t: float = 0.5) -> Column:
    """1 only when the score is strictly above ``t``; NULL stays NULL."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNotNull(), (s > F.lit(t)).cast("int"))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """2TP / (2TP + FP + FN), 0 when the denominator is 0."""
    denom = F.lit(2) * tp + fp + fn
    return F.when(denom > 0, (F.lit(2.0) * tp) / denom).otherwise(F.lit(0.0))


def confusion(
    df: DataFrame, by: Sequence[str], label: str = "label", pred: str = "pred"
) -> DataFrame:
    """tp, fp, fn, tn per group; a NULL prediction counts as 0."""
    p = F.coalesce(F.col(pred), F.lit(0))
    y = F.col(label)
    return df.groupBy(*by).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    )


def binary_f1(df: DataFrame, by: Sequence[str], label: str = "label", pred: str = "pred") -> DataFrame:
    """Positive-class F1 per group, with its confusion counts."""
    c = confusion(df, by, label, pred)
    return c.select(*by, "tp", "fp", "fn", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def per_class_f1(df: DataFrame, by: Sequence[str], label: str = "label", pred: str = "pred") -> DataFrame:
    """F1 of class 0 and of class 1 taken as the positive class, per group."""
    c = confusion(df, by, label, pred)
    one = c.select(*by, F.lit(1).alias("class"), f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))
    zero = c.select(*by, F.lit(0).alias("class"), f1_from_counts(F.col("tn"), F.col("fn"), F.col("fp")).alias("f1"))
    return zero.unionByName(one)


def summarize(df: DataFrame, by: Sequence[str], value: str = "f1", prefix: str = "f1") -> DataFrame:
    """Count, mean and population standard deviation of ``value`` per group."""
    return df.groupBy(*by).agg(
        F.count(value).alias("n_folds"),
        F.avg(value).alias(f"{prefix}_mean"),
        F.stddev_pop(value).alias(f"{prefix}_std"),
    )


def rank_desc(df: DataFrame, value: str, tie: str, out: str = "rank") -> DataFrame:
    """1-based rank by descending ``value``, ties by ascending ``tie``, no gaps.

    Meant for small tables (one row per run, config or feature).
    """
    w = Window.orderBy(F.desc(value), F.asc(tie))
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> float:
    """Area under the ROC curve (Mann-Whitney U), ties counted half.

    Rows get global positions by score; each tie group takes the mean of its
    (contiguous) positions. Only three sums reach the driver.
    """
    from entrisk.operators.rank import global_rank

    rows = df.select(F.col(label).alias("_y"), F.col(score).cast("double").alias("_s"))
    ranked = global_rank(rows, ["_s"], out="_pos")
    ties = ranked.groupBy("_s").agg(((F.min("_pos") + F.max("_pos")) / 2.0 + 1.0).alias("_avg_rank"))
    row = (
        ranked.join(ties, "_s")
        .agg(
            F.sum(F.when(F.col("_y") == 1, F.col("_avg_rank"))).alias("rank_sum"),
            F.count_if(F.col("_y") == 1).alias("P"),
            F.count_if(F.col("_y") == 0).alias("N"),
        )
        .first()
    )
    if not row["P"] or not row["N"]:
        return float("nan")
    u = float(row["rank_sum"]) - row["P"] * (row["P"] + 1) / 2.0
    return u / (row["P"] * row["N"])
