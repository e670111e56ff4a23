"""Fold cross-validation of one or many configurations on the same folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrisk.ml import boost
from entrisk.operators import metrics as me
from entrisk.sources.checkpoint import stored


@dataclass
class CVResult:
    oof: DataFrame       # id, label, fold, config, oof_score: by the fold model that never saw the row
    test: DataFrame      # id, score: mean over all fold models, so a repeated configuration weighs double
    fold_f1: DataFrame   # config, fold, tp, fp, fn, f1
    fitted: boost.Fitted


def cross_validate(
    labelled: DataFrame,
    test: DataFrame,
    columns: Sequence[str],
    configs: Sequence[boost.TreeParams],
    categorical: Sequence[str] = (),
    n_folds: int = 5,
    cut: float = 0.5,
) -> CVResult:
    """``labelled`` holds ``id``, ``label``, ``fold`` and the features; ``test`` holds ``id`` and the features.

    The scores are stored in the checkpoint folder, so no fit or scoring is repeated.
    """
    fits = [boost.Fit(p, "fold", f) for p in configs for f in range(n_folds)]
    fitted = boost.fit_all(labelled, columns, fits, categorical)
    held_out = boost.score_all(fitted, labelled, ["id", "label", "fold"])
    own = F.transform(
        F.sequence(F.lit(0), F.lit(len(configs) - 1)), lambda c: F.get("scores", c * n_folds + F.col("fold"))
    )
    oof = stored(
        held_out.select("id", "label", "fold", F.posexplode(own).alias("config", "oof_score")), "held-out-scores"
    )
    scored = stored(boost.score_all(fitted, test).select("id", boost.mean_score().alias("score")), "scores")
    fold_f1 = me.binary_f1(oof.withColumn("pred", me.threshold("oof_score", cut)), ["config", "fold"])
    return CVResult(oof, scored, fold_f1, fitted)
