"""Model jobs: single boosted model, cross-validation, ensembles, importances,
stacking, the cost-weighted holdout model, the end-to-end blend and its check
on hidden labels.

Scores are probabilities of label 1. Score tables and reports (fold F1, its
mean and spread, rankings) are written to the checkpoint folder; the log names
each report's columns and rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.functions.dates import floor_days, parse_datetime
from entrisk.ml import boost, cv
from entrisk.ml.text_vectors import entity_svd
from entrisk.operators import folds as fo
from entrisk.operators import metrics as me
from entrisk.operators import scores as sc
from entrisk.operators.importance import rank_importances
from entrisk.operators.rank import global_rank
from entrisk.plans import company as co
from entrisk.plans import features as fe
from entrisk.plans.reports import BLEND_WEIGHTS, RUNS
from entrisk.sources.checkpoint import stored
from entrisk.sources.tables import Tables

log = logging.getLogger("entrisk.scoring")

#: Code columns whose numbers carry no order.
CATEGORICAL = (
    "oplocdistrict", "industryphy", "industryco", "enttype", "enttypeitem", "enttypeminu", "enttypegb", "dom", "oploc", "opform",
)
DEFAULT_PARAMS = boost.config_params((0.149, 8, 4, 150, 18, 99))
DEEP_PARAMS = boost.TreeParams(
    learning_rate=0.05, max_depth=8, min_child_samples=10, n_estimators=10_000, num_leaves=256, feature_share=0.5
)
STACK_PARAMS = boost.TreeParams(learning_rate=0.05, max_depth=5, n_estimators=55, num_leaves=32)
HOLDOUT_PARAMS = boost.TreeParams(
    learning_rate=0.02, max_depth=6, min_child_samples=16, n_estimators=100_000, num_leaves=64, row_share=0.8, feature_share=0.4
)
SEEDS = (2020, 2021, 2022)


def _report(name: str, df: DataFrame) -> DataFrame:
    """Write a small report table (one row per fold, configuration or feature) and log it."""
    table = stored(df, f"report-{name}")
    for row in table.collect():
        log.info("%s %s", name, row.asDict())
    return table


def _scores(df: DataFrame, name: str) -> DataFrame:
    """Write (id, score) and read it back."""
    return stored(df.select("id", "score"), f"scores-{name}")


def _labelled(matrix: DataFrame) -> DataFrame:
    return matrix.where(F.col("label").isNotNull())


# ---------------------------------------------------------------- single model


def train_boosted(spark: SparkSession, root: str, params: boost.TreeParams = DEFAULT_PARAMS) -> DataFrame:
    """Boosted trees on the six-table features; early stopping on the 20% holdout."""
    t = Tables(spark, root)
    matrix = stored(fe.six_table_features(t), "six-table-features")
    split = fo.holdout_split(t("entprise_info")).select("id", (F.col("part") == "valid").alias("check"))
    fitted = boost.fit_all(
        _labelled(matrix).join(split, "id"), boost.numeric_features(matrix), [boost.Fit(params)], CATEGORICAL
    )
    scored = boost.score_all(fitted, matrix.where(F.col("role") == "test"))
    return _scores(scored.select("id", boost.mean_score().alias("score")), "boosted").withColumn("pred", me.threshold("score"))


# ---------------------------------------------------------------- cross-validation


def config_cv(t: Tables, configs: Sequence[boost.TreeParams]) -> cv.CVResult:
    """Configurations cross-validated on the six-table features and the same five folds."""
    matrix = stored(fe.six_table_features(t), "six-table-features")
    folds = fo.stratified_folds(t("entprise_info")).select("id", "fold")
    labelled = stored(_labelled(matrix).join(folds, "id"), "labelled-features")
    test = matrix.where(F.col("role") == "test")
    return cv.cross_validate(labelled, test, boost.numeric_features(matrix), configs, CATEGORICAL)


def cross_validate_report(
    spark: SparkSession, root: str, params: boost.TreeParams = DEFAULT_PARAMS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(test scores, per-fold F1, mean and population std of fold F1)."""
    result = config_cv(Tables(spark, root), [params])
    fold_f1 = _report("fold-f1", result.fold_f1.drop("config"))
    return result.test, fold_f1, _report("fold-f1-summary", me.summarize(fold_f1, []))


def cross_validate(spark: SparkSession, root: str, params: boost.TreeParams = DEFAULT_PARAMS) -> DataFrame:
    """Five fold fits; the fold-averaged probability of each company to be evaluated."""
    return cross_validate_report(spark, root, params)[0]


def cross_validate_fold_f1(spark: SparkSession, root: str, params: boost.TreeParams = DEFAULT_PARAMS) -> DataFrame:
    """Per fold of the five-fold model: confusion counts and F1 at a strict 0.5 cut,
    with the mean and population std of fold F1 on every row."""
    _, fold_f1, summary = cross_validate_report(spark, root, params)
    overall = summary.first()
    return fold_f1.withColumns({c: F.lit(overall[c]).cast("double") for c in ("f1_mean", "f1_std")})


def oof_predictions(spark: SparkSession, root: str, params: boost.TreeParams = DEFAULT_PARAMS) -> DataFrame:
    """Each labelled company scored by the fold model that never saw it."""
    return config_cv(Tables(spark, root), [params]).oof.select("id", "label", "fold", "oof_score")


# ---------------------------------------------------------------- ensembles


def config_ensemble(t: Tables, configs: Sequence[tuple] = boost.ENSEMBLE_CONFIGS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(test scores, mean and population std of fold F1 per configuration,
    configurations ranked by mean F1 with ties by id)."""
    result = config_cv(t, [boost.config_params(c) for c in configs])
    summary = _report("config-f1", me.summarize(result.fold_f1, ["config"]))
    ranking = _report("config-rank", me.rank_desc(summary.select("config", "f1_mean"), "f1_mean", "config"))
    return result.test, summary, ranking


def config_ensemble_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Twenty fixed configurations, each five-fold; test probabilities averaged."""
    return config_ensemble(Tables(spark, root))[0]


def seed_ensemble(
    t: Tables, seeds: Sequence[int] = SEEDS, params: boost.TreeParams = DEEP_PARAMS, n_folds: int = 5
) -> tuple[DataFrame, DataFrame]:
    """(id, role, score of every company; F1 per seed and fold)."""
    matrix = stored(fe.encoded_matrix(t), "encoded-features")
    labelled = _labelled(matrix)
    for s in seeds:
        folds = fo.stratified_folds(t("entprise_info"), k=n_folds, seed=s)
        labelled = labelled.join(folds.select("id", F.col("fold").alias(f"fold_{s}")), "id")
    labelled = stored(labelled, "labelled-features")
    fits = [boost.Fit(boost.with_seed(params, s), f"fold_{s}", f) for s in seeds for f in range(n_folds)]
    fitted = boost.fit_all(labelled, boost.numeric_features(matrix), fits)
    own = [
        F.struct(F.lit(s).alias("seed"), F.col(f"fold_{s}").alias("fold"), F.get("scores", i * n_folds + F.col(f"fold_{s}")).alias("score"))
        for i, s in enumerate(seeds)
    ]
    held_out = boost.score_all(fitted, labelled, ["id", "label", *[f"fold_{s}" for s in seeds]])
    oof = stored(held_out.select("id", "label", F.inline(F.array(*own))), "held-out-scores")
    train = oof.groupBy("id").agg(F.avg("score").alias("score")).select("id", F.lit("train").alias("role"), "score")
    rest = boost.score_all(fitted, matrix.where(F.col("label").isNull()))
    test = _scores(rest.select("id", boost.mean_score().alias("score")), "seeds").select("id", F.lit("test").alias("role"), "score")
    fold_f1 = _report("seed-fold-f1", me.binary_f1(oof.withColumn("pred", me.threshold("score")), ["seed", "fold"]))
    _report("seed-f1-summary", me.summarize(fold_f1, ["seed"]))
    return train.unionByName(test), fold_f1


def seed_ensemble_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Encoded features; five-fold depth-8 trees over several fold seeds, averaged."""
    return seed_ensemble(Tables(spark, root))[0]


# ---------------------------------------------------------------- importances


def fold_importance_table(t: Tables, params: boost.TreeParams = DEEP_PARAMS) -> DataFrame:
    """(feature, fold, importance) of five unshuffled fold models.

    Also writes the train and test feature tables, fold F1 and its summary.
    """
    base = t("base_info", stored_order=True).select("id", "_file", "_row")
    ordered = base.join(t("entprise_info").select("id", "label"), "id")
    folds = stored(fo.ordered_stratified_folds(ordered, ["_file", "_row"], k=5).select("id", "fold"), "ordered-folds")
    matrix = stored(fe.encoded_matrix(t, folds), "encoded-features")
    labelled = stored(_labelled(matrix).join(folds, "id"), "train-features")
    test = stored(matrix.where(F.col("label").isNull()), "test-features")
    columns = boost.numeric_features(matrix)
    result = cv.cross_validate(labelled, test, columns, [params])
    fold_f1 = _report("importance-fold-f1", result.fold_f1)
    _report("importance-f1-summary", me.summarize(fold_f1, []))
    rows = [
        (name, f, float(share))
        for f, model in enumerate(result.fitted.models)
        for name, share in zip(columns, model.featureImportances.toArray())
    ]
    return t.spark.createDataFrame(rows, "feature string, fold int, importance double")


def fold_importances(spark: SparkSession, root: str) -> DataFrame:
    """Feature importance of each of five fold models, one table."""
    return fold_importance_table(Tables(spark, root))


def importance_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean importance per feature over five unshuffled fold models, ranked."""
    return _report("importances", rank_importances(fold_importance_table(Tables(spark, root)), n_folds=5))


# ---------------------------------------------------------------- stacking


def stack(t: Tables, runs: Sequence[str] = RUNS[:3], params: boost.TreeParams = STACK_PARAMS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(test scores of the meta-model, its out-of-fold F1 per fold, its out-of-fold scores)."""
    scores = t("score_files").where(F.col("run").isin(list(runs)))
    sc.check_run_coverage(scores, runs)
    wide = sc.align(scores, runs, extra=["split"], name="{}")
    labels = t("entprise_info").select("id", "label")
    folds = fo.stratified_folds(labels).select("id", "fold")
    train = stored(wide.where(F.col("split") == "train").join(labels, "id").join(folds, "id"), "stack-features")
    test = wide.where(F.col("split") == "test")
    result = cv.cross_validate(train, test, runs, [params])
    whole = boost.fit_all(train.withColumn("check", F.lit(False)), runs, [boost.Fit(params)])
    scored = boost.score_all(whole, test).select("id", boost.mean_score().alias("score"))
    return _scores(scored, "stack"), _report("stack-fold-f1", result.fold_f1), result.oof


def stack_scores(spark: SparkSession, root: str) -> DataFrame:
    """A boosted meta-model over three runs' out-of-fold scores scores the evaluate companies."""
    return stack(Tables(spark, root))[0]


# ---------------------------------------------------------------- holdout model


def holdout_matrix(t: Tables) -> DataFrame:
    base = t("base_info")
    codes = co.sorted_label_codes(base)
    news = t("news_info")
    tfidf = entity_svd(news, "id", "positive_negtive", n=2, tfidf=True)
    counts = entity_svd(news, "id", "positive_negtive", n=2, tfidf=False)
    raw = base.select(
        "id", *[c for c in fe.ENCODED_RAW if c not in co.LABEL_ENCODED],
        floor_days(parse_datetime("opfrom"), parse_datetime("opto")).alias("opfrom_TIME"),
    )
    roles = co.label_roles(base, t("entprise_info"), t("entprise_evaluate"))
    return roles.join(raw, "id").join(codes, "id").join(tfidf, "id", "left").join(counts, "id", "left")


def holdout(t: Tables, beta: float = 2.0, params: boost.TreeParams = HOLDOUT_PARAMS) -> tuple[DataFrame, DataFrame]:
    """(template filled with scores, holdout F1 with a 0.5 cut)."""
    matrix = stored(holdout_matrix(t), "holdout-features")
    split = fo.holdout_split(t("entprise_info")).select("id", (F.col("part") == "valid").alias("check"))
    labelled = fo.cost_weights(_labelled(matrix), beta=beta).join(split, "id")
    fitted = boost.fit_all(labelled, boost.numeric_features(matrix), [boost.Fit(params)])
    valid = boost.score_all(fitted, labelled.where("check"), ["id", "label"]).withColumn("pred", me.threshold(boost.mean_score()))
    scored = boost.score_all(fitted, matrix.where(F.col("role") == "test")).select("id", boost.mean_score().alias("score"))
    return _scores(sc.fill_template(t("entprise_evaluate"), scored), "holdout"), _report("holdout-f1", me.binary_f1(valid, []))


def holdout_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Cost-weighted boosted model on an 80/20 holdout; scores fill the evaluation template."""
    return holdout(Tables(spark, root))[0]


# ---------------------------------------------------------------- end to end


def score_parts(t: Tables) -> dict[str, DataFrame]:
    """(id, score) of the companies to be evaluated, per part of the end-to-end score."""
    submitted = t("score_files").where(F.col("split") == "test").groupBy("id", "run").agg(F.max("score").alias("score"))
    return {
        "stack": stack(t)[0],
        "seed_ensemble": seed_ensemble(t)[0].where(F.col("role") == "test").select("id", "score"),
        "runs": submitted.groupBy("id").agg(F.avg("score").alias("score")),
        "config_ensemble": config_ensemble(t)[0],
    }


def blend_parts(t: Tables, parts: dict[str, DataFrame]) -> DataFrame:
    """Weights 1, 1, 1 and 2, in the order of ``parts``; every company to be evaluated keeps its row."""
    rows = [df.select("id", F.lit(name).alias("run"), "score") for name, df in parts.items()]
    long = rows[0]
    for more in rows[1:]:
        long = long.unionByName(more)
    return sc.fill_template(t("entprise_evaluate"), sc.weighted_blend(long, dict(zip(parts, BLEND_WEIGHTS.values()))))


def risk_scoring(spark: SparkSession, root: str) -> DataFrame:
    """One score per company to be evaluated: the stack, the seed ensemble, the mean of the
    submitted runs and, counted twice, the configuration ensemble."""
    t = Tables(spark, root)
    return _scores(blend_parts(t, score_parts(t)), "blend")


def hide_labels(t: Tables, share: float = 0.2, seed: int = 2020) -> tuple[Tables, DataFrame]:
    """Tables in which ``share`` of the labelled companies, first by seeded hash of
    the id, are to be evaluated instead; and those companies' labels."""
    labels = t("entprise_info").select("id", "label")
    ranked = global_rank(labels.withColumn("_h", fo.seeded_hash("id", seed)), ["_h", "id"], out="_r")
    marked = stored(ranked.select("id", "label", (F.col("_r") < math.ceil(share * labels.count())).alias("hidden")), "hidden-labels")
    hidden = marked.where("hidden").select("id", "label")
    evaluate = t("entprise_evaluate").unionByName(hidden.select("id", F.lit(None).cast("double").alias("score")))
    scores = t("score_files").join(hidden.select("id", F.lit(True).alias("_hidden")), "id", "left")
    scores = scores.withColumns({
        "split": F.when(F.col("_hidden"), "test").otherwise(F.col("split")),
        "fold": F.when(F.col("_hidden").isNull(), F.col("fold")),
    }).drop("_hidden")
    replaced = {
        "entprise_info": marked.where(~F.col("hidden")).select("id", "label"), "entprise_evaluate": evaluate, "score_files": scores,
    }
    return Tables(t.spark, t.root, replaced), hidden


def risk_scoring_holdout_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the end-to-end score and of its ensembles on companies whose labels were hidden."""
    t, hidden = hide_labels(Tables(spark, root))
    parts = score_parts(t)
    scorers = {k: parts[k] for k in ("config_ensemble", "seed_ensemble", "stack")} | {"blend": blend_parts(t, parts)}
    rows = []
    for name, df in scorers.items():
        known = stored(hidden.join(df, "id"), "hidden-scores")
        size = known.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("p")).first()
        auc = me.roc_auc(known) if 0 < size["p"] < size["n"] else None
        rows.append((name, size["n"], size["p"], auc))
    return spark.createDataFrame(rows, "scorer string, companies bigint, unlawful bigint, auc double")
