"""Score-file reports and fold assignments against their DuckDB statements."""

from __future__ import annotations

import numpy as np
import pytest

from entrisk.operators.scores import ScoreTableError
from entrisk.plans import company as co
from entrisk.plans import reports as rp
from entrisk.plans.drift import column_drift, feature_drift
from entrisk.plans.history import YEARLY_RISK_HISTORY_SQL, yearly_risk_history
from tests.compare import assert_frames_equal

CASES = [
    (rp.align_scores, rp.ALIGN_SCORES_SQL, ["id"]),
    (rp.average_predictions, rp.AVERAGE_PREDICTIONS_SQL, ["id", "split"]),
    (rp.threshold_scores, rp.THRESHOLD_SCORES_SQL, ["id", "run"]),
    (rp.weighted_blend, rp.WEIGHTED_BLEND_SQL, ["id"]),
    (rp.fill_score_template, rp.FILL_SCORE_TEMPLATE_SQL, ["id"]),
    (rp.binary_f1, rp.BINARY_F1_SQL, ["run"]),
    (rp.per_class_f1, rp.PER_CLASS_F1_SQL, ["run", "class"]),
    (rp.cv_summary, rp.CV_SUMMARY_SQL, ["run"]),
    (rp.rank_configs, rp.RANK_CONFIGS_SQL, ["run"]),
    (rp.stratified_folds, rp.STRATIFIED_FOLDS_SQL, ["id"]),
    (rp.ordered_stratified_folds, rp.ORDERED_STRATIFIED_FOLDS_SQL, ["id"]),
    (rp.holdout_split, rp.HOLDOUT_SPLIT_SQL, ["id"]),
    (rp.cost_weights, rp.COST_WEIGHTS_SQL, ["id"]),
    (rp.top_values_by_class, rp.TOP_VALUES_BY_CLASS_SQL, ["label", "rank"]),
    (rp.histogram_by_class, rp.HISTOGRAM_BY_CLASS_SQL, ["label", "bin"]),
    (rp.blend_weight_search, rp.BLEND_WEIGHT_SEARCH_SQL, ["w_a", "w_b", "w_c", "w_d"]),
    (yearly_risk_history, YEARLY_RISK_HISTORY_SQL, ["id", "year"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, root, job, sql, key):
    got = job(spark, root).toPandas()
    want = duck.execute(sql).df()
    assert_frames_equal(got, want, key, rel=1e-9, abs_=1e-9)


def test_stratified_folds_balanced_and_layout_free(spark, root):
    folds = rp.stratified_folds(spark, root).toPandas()
    sizes = folds.groupby(["label", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    from entrisk.operators.folds import stratified_folds
    from entrisk.sources.tables import read_table

    shuffled = read_table(spark, root, "entprise_info").repartition(13).orderBy("label")
    again = stratified_folds(shuffled).toPandas()
    merged = folds.merge(again, on="id")
    assert (merged["fold_x"] == merged["fold_y"]).all()


def test_align_fails_on_missing_or_repeated(spark):
    # Made-up score rows for the test.
    rows = [("a", "r1", "test", None, 0.1), ("b", "r1", "test", None, 0.2), ("a", "r2", "test", None, 0.3)]
    df = spark.createDataFrame(rows, "id string, run string, split string, fold int, score double")
    from entrisk.operators.scores import check_run_coverage

    with pytest.raises(ScoreTableError):
        check_run_coverage(df, ["r1", "r2"])
    dup = df.unionByName(spark.createDataFrame([("b", "r2", "test", None, 0.4), ("b", "r2", "test", None, 0.4)], df.schema))
    with pytest.raises(ScoreTableError):
        check_run_coverage(dup, ["r1", "r2"])


def test_out_of_fold_target_encode_law(spark, root):
    """Changing labels inside fold f leaves fold f's encodings unchanged."""
    from entrisk.operators import encode
    from entrisk.operators.folds import stratified_folds
    from entrisk.sources.tables import read_table
    from pyspark.sql import functions as F

    labels = read_table(spark, root, "entprise_info")
    folds = stratified_folds(labels).select("id", "fold")
    base = read_table(spark, root, "base_info")
    staged = co.target_encoding_input(base, labels).join(folds, "id", "left")
    cols = list(co.TARGET_ENCODED)
    first = encode.target_encode(staged, cols, fold="fold").where(F.col("fold") == 2).toPandas()
    flipped = staged.withColumn("label", F.when(F.col("fold") == 2, 1 - F.col("label")).otherwise(F.col("label")))
    second = encode.target_encode(flipped, cols, fold="fold").where(F.col("fold") == 2).toPandas()
    a = first.sort_values("id").reset_index(drop=True)
    b = second.sort_values("id").reset_index(drop=True)
    for c in [f"te_{c}" for c in cols]:
        assert ((a[c] - b[c]).abs() < 1e-12).all(), c


def test_out_of_fold_matches_brute_force(spark, root):
    """Per fold, the encoding equals a full-data encoding fitted on the other folds."""
    import math

    got = co.out_of_fold_target_encode(spark, root).toPandas().set_index("id")
    folds = rp.stratified_folds(spark, root).toPandas().set_index("id")
    base = co.target_encoding_input(
        __import__("entrisk.sources.tables", fromlist=["read_table"]).read_table(spark, root, "base_info"),
        __import__("entrisk.sources.tables", fromlist=["read_table"]).read_table(spark, root, "entprise_info"),
    ).toPandas().set_index("id")
    base["fold"] = folds["fold"]
    c = "industryphy"
    for f in range(5):
        train = base[(base["label"].notna()) & (base["fold"] != f)]
        prior = train["label"].mean()
        stats = train.groupby(c)["label"].agg(["count", "mean"])
        members = base[base["fold"] == f]
        for idx, row in members.head(50).iterrows():
            if row[c] in stats.index:
                n, m = stats.loc[row[c], "count"], stats.loc[row[c], "mean"]
                w = 1 / (1 + math.exp(-(n - 1)))
                want = w * m + (1 - w) * prior if n > 1 else prior
            else:
                want = prior
            assert abs(got.loc[idx, f"te_{c}"] - want) < 1e-9


def test_calibrated_scores_rise_and_keep_the_mean_label(spark, root, duck):
    got = rp.calibrate_scores(spark, root).toPandas()
    assert len(got) == duck.execute("SELECT count(*) FROM score_files").fetchone()[0]
    labels = duck.execute("SELECT id, label FROM entprise_info").df()
    for _, run in got.groupby("run"):
        assert (run.sort_values("score")["calibrated"].diff().dropna() >= -1e-12).all()
        fitted = run[run["split"] == "train"].merge(labels, on="id")
        assert abs(fitted["calibrated"].mean() - fitted["label"].mean()) < 1e-9


def test_drift_matches_brute_force(spark):
    # Made-up values for the test.
    rows = [("train", 1.0, "b"), ("train", 2.0, "B"), ("train", None, "a"), ("test", 2.0, None), ("test", float("nan"), None)]
    df = spark.createDataFrame(rows, "role string, x double, s string")
    got = {r["column_name"]: r for r in column_drift(df, "made").collect()}
    assert got["x"]["distance"] == 0.5 and got["x"]["test_missing"] == 0.5 and abs(got["x"]["train_missing"] - 1 / 3) < 1e-12
    assert got["s"]["distance"] is None and got["s"]["test_missing"] == 1.0


def test_drift_of_a_column_matches_sorted_arrays(spark, root, duck):
    got = feature_drift(spark, root).toPandas().set_index(["source", "column_name"])
    groups = [
        np.sort(duck.execute(f"SELECT regcap FROM base_info JOIN {t} USING (id) WHERE regcap IS NOT NULL").df()["regcap"])
        for t in ("entprise_info", "entprise_evaluate")
    ]
    shares = [np.searchsorted(g, np.concatenate(groups), side="right") / len(g) for g in groups]
    assert abs(got.loc[("base", "regcap"), "distance"] - np.abs(shares[0] - shares[1]).max()) < 1e-12
    assert got["distance"].dropna().between(0, 1).all() and got.index.is_unique
