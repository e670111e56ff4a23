"""Feature importances: one table over all fold models, and their ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrisk.operators.metrics import rank_desc


def rank_importances(per_fold: DataFrame, n_folds: int | None = None) -> DataFrame:
    """Mean importance per feature over folds, ranked from 1 (ties by name).

    ``per_fold`` has (feature, fold, importance). With ``n_folds`` a feature
    missing from a fold counts as 0 there.
    """
    if n_folds:
        mean = F.sum("importance") / F.lit(float(n_folds))
    else:
        mean = F.avg("importance")
    means = per_fold.groupBy("feature").agg(mean.alias("importance"))
    return rank_desc(means, "importance", "feature").select("feature", "importance", "rank")
