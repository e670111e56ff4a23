"""Early stopping on a validation-loss curve with a patience rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def early_stop(
    curves: DataFrame, patience: int, group: str = "run", step: str = "round", loss: str = "loss"
) -> DataFrame:
    """Best and stopping round per curve.

    Training stops at the first round t where no round in (t - patience, t]
    improves on the best loss of the rounds up to t - patience (or at the last
    round). ``best_round`` is the earliest round of the minimal loss up to the
    stop. Windows run per curve, so each task holds one curve's rounds.
    """
    by_step = Window.partitionBy(group).orderBy(step)
    before = by_step.rowsBetween(Window.unboundedPreceding, -patience)
    recent = by_step.rowsBetween(-(patience - 1), 0)
    marked = curves.select(
        group,
        step,
        loss,
        F.min(loss).over(before).alias("_best_before"),
        F.min(loss).over(recent).alias("_recent_best"),
    )
    stall = F.col("_best_before").isNotNull() & (F.col("_recent_best") >= F.col("_best_before"))
    stops = marked.groupBy(group).agg(
        F.coalesce(F.min(F.when(stall, F.col(step))), F.max(step)).alias("stop_round")
    )
    kept = curves.join(stops, group).where(F.col(step) <= F.col("stop_round"))
    best = kept.groupBy(group, "stop_round").agg(
        F.min_by(F.struct(F.col(loss), F.col(step)), F.struct(F.col(loss), F.col(step))).alias("_b")
    )
    return best.select(
        group,
        F.col("_b").getField(step).cast("int").alias("best_round"),
        F.col("_b").getField(loss).alias("best_loss"),
        F.col("stop_round").cast("int"),
    )
