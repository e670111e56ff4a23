"""Reports over submitted score files and labels, and the fold assignments.

Score files hold one row per (id, run): 'train' rows are out-of-fold scores of
labelled companies (with their fold), 'test' rows score the companies to be
evaluated.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrisk.operators import folds as fo
from entrisk.operators import metrics as me
from entrisk.operators import scores as sc
from entrisk.sources.checkpoint import stored
from entrisk.sources.tables import read_table

RUNS = ("run_a", "run_b", "run_c", "run_d")

# Blend weights of the four runs (the last run counts double).
BLEND_WEIGHTS = {"run_a": 1.0, "run_b": 1.0, "run_c": 1.0, "run_d": 2.0}


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_files")


def _labelled_train_scores(spark: SparkSession, root: str, cut: float = 0.5) -> DataFrame:
    train = _scores(spark, root).where(F.col("split") == "train")
    labels = read_table(spark, root, "entprise_info").select("id", "label")
    return train.join(labels, "id").withColumn("pred", me.threshold("score", cut))


# ---------------------------------------------------------------- score tables


def align_scores(spark: SparkSession, root: str, runs: Sequence[str] = RUNS) -> DataFrame:
    """Each run's score side by side per company; fails on missing or repeated ids."""
    scores = _scores(spark, root)
    sc.check_run_coverage(scores, runs)
    wide = sc.align(scores, runs, extra=["split"], name="score_{}")
    return wide.select("id", "split", *[f"score_{r}" for r in runs])


ALIGN_SCORES_SQL = """
SELECT id, first(split) AS split,
       max(score) FILTER (WHERE run = 'run_a') AS score_run_a,
       max(score) FILTER (WHERE run = 'run_b') AS score_run_b,
       max(score) FILTER (WHERE run = 'run_c') AS score_run_c,
       max(score) FILTER (WHERE run = 'run_d') AS score_run_d
FROM score_files GROUP BY id
"""


def average_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per company and split over all runs and folds."""
    return sc.average(_scores(spark, root), ["id", "split"])


AVERAGE_PREDICTIONS_SQL = """
SELECT id, split, avg(score) AS score, count(score) AS n_runs FROM score_files GROUP BY id, split
"""


def threshold_scores(spark: SparkSession, root: str, t: float = 0.5) -> DataFrame:
    """Hard labels: 1 only when the score is strictly above the cut."""
    return _scores(spark, root).select("id", "run", "split", me.threshold("score", t).alias("pred"))


THRESHOLD_SCORES_SQL = """
SELECT id, run, split, CAST(CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS pred
FROM score_files
"""


def weighted_blend(
    spark: SparkSession, root: str, weights: Mapping[str, float] = BLEND_WEIGHTS
) -> DataFrame:
    """Weighted mean of the runs' test scores per company, written to the checkpoint folder."""
    test = _scores(spark, root).where(F.col("split") == "test")
    return stored(sc.weighted_blend(test, weights), "scores-weighted-blend")


WEIGHTED_BLEND_SQL = """
WITH w AS (
  SELECT id,
         max(score) FILTER (WHERE run = 'run_a') AS a, max(score) FILTER (WHERE run = 'run_b') AS b,
         max(score) FILTER (WHERE run = 'run_c') AS c, max(score) FILTER (WHERE run = 'run_d') AS d
  FROM score_files WHERE split = 'test' AND run IN ('run_a', 'run_b', 'run_c', 'run_d') GROUP BY id)
SELECT id, (a + b + c + 2 * d) / 5.0 AS score FROM w
"""


def fill_score_template(spark: SparkSession, root: str) -> DataFrame:
    """The evaluation template with its score replaced by the mean test score over runs, written to the checkpoint folder."""
    test = _scores(spark, root).where(F.col("split") == "test")
    per_run = test.groupBy("id", "run").agg(F.max("score").alias("score"))
    mean = per_run.groupBy("id").agg(F.avg("score").alias("score"))
    return stored(sc.fill_template(read_table(spark, root, "entprise_evaluate"), mean), "scores-template")


FILL_SCORE_TEMPLATE_SQL = """
WITH r AS (SELECT id, run, max(score) AS score FROM score_files WHERE split = 'test' GROUP BY id, run),
m AS (SELECT id, avg(score) AS score FROM r GROUP BY id)
SELECT e.id, m.score FROM entprise_evaluate e LEFT JOIN m ON e.id = m.id
"""


# ---------------------------------------------------------------- metrics


def binary_f1(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class F1 of each run's out-of-fold scores, strict 0.5 cut."""
    return me.binary_f1(_labelled_train_scores(spark, root), ["run"])


_TRAIN_PRED = """
WITH p AS (SELECT s.run, s.fold, e.label, CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS pred
           FROM score_files s JOIN entprise_info e ON s.id = e.id WHERE s.split = 'train')"""

BINARY_F1_SQL = _TRAIN_PRED + """,
c AS (SELECT run, count_if(pred = 1 AND label = 1) AS tp, count_if(pred = 1 AND label = 0) AS fp,
             count_if(pred = 0 AND label = 1) AS fn FROM p GROUP BY run)
SELECT run, tp, fp, fn, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM c
"""


def per_class_f1(spark: SparkSession, root: str) -> DataFrame:
    """F1 of each run for the lawful and for the unlawful class."""
    return me.per_class_f1(_labelled_train_scores(spark, root), ["run"])


PER_CLASS_F1_SQL = _TRAIN_PRED + """,
c AS (SELECT run, count_if(pred = 1 AND label = 1) AS tp, count_if(pred = 1 AND label = 0) AS fp,
             count_if(pred = 0 AND label = 1) AS fn, count_if(pred = 0 AND label = 0) AS tn FROM p GROUP BY run)
SELECT run, 0 AS class, CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) ELSE 0 END AS f1 FROM c
UNION ALL
SELECT run, 1 AS class, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM c
"""


def fold_f1(spark: SparkSession, root: str) -> DataFrame:
    return me.binary_f1(_labelled_train_scores(spark, root), ["run", "fold"])


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run, mean and population std of F1 over its out-of-fold folds."""
    return me.summarize(fold_f1(spark, root), ["run"])


_FOLD_F1 = _TRAIN_PRED + """,
c AS (SELECT run, fold, count_if(pred = 1 AND label = 1) AS tp, count_if(pred = 1 AND label = 0) AS fp,
             count_if(pred = 0 AND label = 1) AS fn FROM p GROUP BY run, fold),
f AS (SELECT run, fold, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM c)"""

CV_SUMMARY_SQL = _FOLD_F1 + """
SELECT run, count(f1) AS n_folds, avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std FROM f GROUP BY run
"""


def rank_configs(spark: SparkSession, root: str) -> DataFrame:
    """Runs by descending mean fold F1, ties by run name, ranks without gaps."""
    summary = cv_summary(spark, root).select("run", "f1_mean")
    return me.rank_desc(summary, "f1_mean", "run")


RANK_CONFIGS_SQL = _FOLD_F1 + """,
s AS (SELECT run, avg(f1) AS f1_mean FROM f GROUP BY run)
SELECT run, f1_mean, CAST(row_number() OVER (ORDER BY f1_mean DESC, run) AS INTEGER) AS rank FROM s
"""


# ---------------------------------------------------------------- folds


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 2020) -> DataFrame:
    """Reproducible shuffled stratified folds of the labelled companies."""
    return fo.stratified_folds(read_table(spark, root, "entprise_info"), k=k, seed=seed)


STRATIFIED_FOLDS_SQL = """
SELECT id, label, CAST((row_number() OVER (PARTITION BY label ORDER BY md5('2020:' || id), id) - 1) % 5 AS INTEGER) AS fold
FROM entprise_info
"""


def ordered_stratified_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Unshuffled stratified folds: contiguous blocks per class in stored order."""
    base = read_table(spark, root, "base_info", stored_order=True).select("id", "_file", "_row")
    labelled = base.join(read_table(spark, root, "entprise_info").select("id", "label"), "id")
    return fo.ordered_stratified_folds(labelled, ["_file", "_row"], k=k)


ORDERED_STRATIFIED_FOLDS_SQL = """
WITH b AS (SELECT id, row_number() OVER () AS rn FROM base_info),
l AS (SELECT b.id, e.label, b.rn FROM b JOIN entprise_info e ON b.id = e.id),
sz AS (SELECT label, count(*) AS n, sum(count(*)) OVER (ORDER BY label) - count(*) AS start FROM l GROUP BY label),
dealt AS (
  SELECT sz.label, f.f,
         greatest(0, ceil((sz.start + sz.n - f.f) / 5.0)) - greatest(0, ceil((sz.start - f.f) / 5.0)) AS a
  FROM sz, range(0, 5) f(f)),
bounds AS (SELECT label, f, sum(a) OVER (PARTITION BY label ORDER BY f) AS upper FROM dealt),
r AS (SELECT id, label, row_number() OVER (PARTITION BY label ORDER BY rn) - 1 AS r FROM l)
SELECT r.id, r.label, CAST((SELECT min(f) FROM bounds WHERE bounds.label = r.label AND r.r < bounds.upper) AS INTEGER) AS fold
FROM r
"""


def holdout_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 2020) -> DataFrame:
    """Unstratified 80/20 split of the labelled companies."""
    return fo.holdout_split(read_table(spark, root, "entprise_info"), test_size=test_size, seed=seed)


HOLDOUT_SPLIT_SQL = """
WITH r AS (SELECT id, label, row_number() OVER (ORDER BY md5('2020:' || id), id) - 1 AS r,
                  count(*) OVER () AS n FROM entprise_info)
SELECT id, label, CASE WHEN r < ceil(0.2 * n) THEN 'valid' ELSE 'train' END AS part FROM r
"""


def cost_weights(spark: SparkSession, root: str, beta: float = 2.0) -> DataFrame:
    """Row weights that make each unlawful company count beta times."""
    return fo.cost_weights(read_table(spark, root, "entprise_info").select("id", "label"), beta=beta)


COST_WEIGHTS_SQL = "SELECT id, label, 1.0 + (2.0 - 1.0) * label AS weight FROM entprise_info"


# ---------------------------------------------------------------- registered capital by class


def _labelled_capital(spark: SparkSession, root: str) -> DataFrame:
    base = read_table(spark, root, "base_info").select("id", "regcap")
    labels = read_table(spark, root, "entprise_info").select("id", "label")
    return base.join(labels, "id").where(F.col("regcap").isNotNull())


def top_values_by_class(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent registered-capital values per label class."""
    counts = _labelled_capital(spark, root).groupBy("label", "regcap").agg(F.count(F.lit(1)).alias("n"))
    top = sc.top_k_per_group(counts, "label", [F.desc("n"), F.asc("regcap")], k, value="regcap")
    return top.select("label", "rank", "regcap", "n")


TOP_VALUES_BY_CLASS_SQL = """
WITH c AS (SELECT e.label, b.regcap, count(*) AS n FROM base_info b JOIN entprise_info e ON b.id = e.id
           WHERE b.regcap IS NOT NULL GROUP BY e.label, b.regcap),
r AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, regcap) AS INTEGER) AS rank, regcap, n FROM c)
SELECT * FROM r WHERE rank <= 50
"""


def histogram_by_class(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of registered capital per label class, as counts.

    The per-class edges form a table with one row per class value.
    """
    rows = _labelled_capital(spark, root)
    edges = rows.groupBy("label").agg(F.min("regcap").alias("lo"), F.max("regcap").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw = F.floor((F.col("regcap") - F.col("lo")) / width) + 1
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    binned = rows.join(edges, "label").withColumn("bin", b).withColumn("_w", width)
    return binned.groupBy("label", "bin").agg(
        F.first(F.col("lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        F.first(F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("_w"))).alias("bin_hi"),
        F.count(F.lit(1)).alias("n"),
    )


HISTOGRAM_BY_CLASS_SQL = """
WITH r AS (SELECT e.label, b.regcap FROM base_info b JOIN entprise_info e ON b.id = e.id WHERE b.regcap IS NOT NULL),
ed AS (SELECT label, min(regcap) AS lo, max(regcap) AS hi FROM r GROUP BY label),
x AS (SELECT r.label, ed.lo, ed.hi, (ed.hi - ed.lo) / 10.0 AS w,
             CAST(CASE WHEN ed.hi = ed.lo THEN 1 ELSE least(floor((r.regcap - ed.lo) / ((ed.hi - ed.lo) / 10.0)) + 1, 10) END AS INTEGER) AS bin
      FROM r JOIN ed ON r.label = ed.label)
SELECT label, bin, first(lo + (bin - 1) * w) AS bin_lo,
       first(CASE WHEN bin = 10 THEN hi ELSE lo + bin * w END) AS bin_hi, count(*) AS n
FROM x GROUP BY label, bin
"""


# ---------------------------------------------------------------- blending and calibration


def weight_choices(highest: int = 3) -> list[tuple[int, ...]]:
    """Whole weights from 0 to ``highest`` for the four runs, without multiples of another choice."""
    choices = itertools.product(range(highest + 1), repeat=len(RUNS))
    return [w for w in choices if math.gcd(*w) == 1]


def blend_weight_search(spark: SparkSession, root: str) -> DataFrame:
    """Every choice of run weights with the out-of-fold F1 of its blend, best first.

    Scores are compared as decimals, so a blend of exactly 0.5 stays below the
    cut. The test rows, blended with the best weights, are written to the
    checkpoint folder.
    """
    scores = _scores(spark, root)
    wide = sc.align(scores.where(F.col("split") == "train"), RUNS, name="{}")
    labelled = read_table(spark, root, "entprise_info").select("id", "label").join(wide, "id", "left")
    names = [f"w_{r[-1]}" for r in RUNS]
    choices = F.array(*[F.struct(*[F.lit(w).alias(n) for n, w in zip(names, c)]) for c in weight_choices()])
    each = labelled.select("label", *RUNS, F.inline(choices))
    parts = [F.when(F.col(n) > 0, F.col(n) * F.col(r).cast("decimal(18,12)")).when(F.col(n) == 0, 0) for n, r in zip(names, RUNS)]
    pred = F.coalesce((2 * sum(parts) > sum(F.col(n) for n in names)).cast("int"), F.lit(0))
    f1 = me.binary_f1(each.withColumn("pred", pred), names)
    every = spark.range(1).select(F.inline(choices)).join(f1, names, "left").fillna(0)  # also without labelled companies
    order = Window.orderBy(F.desc("f1"), *names)
    ranked = stored(every.withColumn("rank", F.row_number().over(order)), "blend-weights")
    best = ranked.where(F.col("rank") == 1).first()
    if best:
        weights = {r: float(best[n]) for r, n in zip(RUNS, names) if best[n]}
        stored(sc.weighted_blend(scores.where(F.col("split") == "test"), weights), "scores-best-blend")
    return ranked


BLEND_WEIGHT_SEARCH_SQL = """
WITH w AS (
  SELECT CAST(a.a AS INT) AS w_a, CAST(b.b AS INT) AS w_b, CAST(c.c AS INT) AS w_c, CAST(d.d AS INT) AS w_d
  FROM range(4) a(a), range(4) b(b), range(4) c(c), range(4) d(d)
  WHERE gcd(gcd(a.a, b.b), gcd(c.c, d.d)) = 1),
s AS (
  SELECT e.id, e.label, max(CAST(round(score * 1000000) AS BIGINT)) FILTER (run = 'run_a') AS a,
         max(CAST(round(score * 1000000) AS BIGINT)) FILTER (run = 'run_b') AS b,
         max(CAST(round(score * 1000000) AS BIGINT)) FILTER (run = 'run_c') AS c,
         max(CAST(round(score * 1000000) AS BIGINT)) FILTER (run = 'run_d') AS d
  FROM entprise_info e LEFT JOIN score_files f ON e.id = f.id AND f.split = 'train' GROUP BY e.id, e.label),
p AS (
  SELECT w.*, label, coalesce(
    CASE WHEN w_a > 0 THEN w_a * a ELSE 0 END + CASE WHEN w_b > 0 THEN w_b * b ELSE 0 END
    + CASE WHEN w_c > 0 THEN w_c * c ELSE 0 END + CASE WHEN w_d > 0 THEN w_d * d ELSE 0 END
    > 500000 * (w_a + w_b + w_c + w_d), false) AS pred FROM w LEFT JOIN s ON true),
f AS (
  SELECT w_a, w_b, w_c, w_d, count(*) FILTER (pred AND label = 1) AS tp, count(*) FILTER (pred AND label = 0) AS fp,
         count(*) FILTER (NOT pred AND label = 1) AS fn FROM p GROUP BY ALL),
g AS (SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1 FROM f)
SELECT *, CAST(row_number() OVER (ORDER BY f1 DESC, w_a, w_b, w_c, w_d) AS INT) AS rank FROM g
"""


def calibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each run's scores as probabilities: the non-decreasing fit to the labels, linear between fitted scores.

    Equal scores are averaged first. A run without labelled rows gets NULL.
    """
    scores = stored(_scores(spark, root), "score-rows")
    labels = read_table(spark, root, "entprise_info").select("id", "label")
    fitted = stored(
        scores.where(F.col("split") == "train").join(labels, "id").groupBy("run", "score")
        .agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")),
        "fitted-scores",
    )
    known = [r["run"] for r in fitted.select("run").distinct().collect()]
    columns = ["id", "run", "split", "score"]
    out = scores.where(~F.col("run").isin(known)).select(*columns, F.lit(None).cast("double").alias("calibrated"))
    for run in sorted(known):
        learner = IsotonicRegression(featuresCol="score", weightCol="weight", predictionCol="calibrated")
        model = learner.fit(fitted.where(F.col("run") == run))
        out = out.unionByName(model.transform(scores.where(F.col("run") == run)).select(*columns, "calibrated"))
    return out
