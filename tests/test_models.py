"""Model jobs: held-out ranking quality, fold coverage, stacking and importances."""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from entrisk.operators.folds import stratified_folds
from entrisk.operators.metrics import roc_auc
from entrisk.plans import scoring as sg
from entrisk.plans.features import encoded_matrix
from entrisk.sources.tables import COMPANY_TABLES, Tables, table_path


def auc(labels, scores) -> float:
    """Brute-force ROC AUC over all positive/negative pairs, ties counted half."""
    y, s = np.asarray(labels), np.asarray(scores, dtype=float)
    pos, neg = s[y == 1], s[y == 0]
    greater = (pos[:, None] > neg[None, :]).sum()
    ties = (pos[:, None] == neg[None, :]).sum()
    return (greater + 0.5 * ties) / (len(pos) * len(neg))


def _moved(id_: str) -> bool:
    return int(hashlib.md5(id_.encode()).hexdigest()[:8], 16) % 5 == 0


def _moved_copy(root):
    out = tempfile.mkdtemp(prefix="entrisk-moved-", dir="/tmp")
    for name in COMPANY_TABLES + ("score_files", "stop_words"):
        pq.write_table(pq.read_table(table_path(root, name)), table_path(out, name))
    info = pq.read_table(table_path(root, "entprise_info")).to_pandas()
    evaluate = pq.read_table(table_path(root, "entprise_evaluate")).to_pandas()
    mask = info["id"].map(_moved)
    hidden = info[mask]
    pq.write_table(pa.Table.from_pandas(info[~mask], preserve_index=False), table_path(out, "entprise_info"))
    moved = pd.DataFrame({"id": hidden["id"], "score": np.nan})
    pq.write_table(
        pa.Table.from_pandas(pd.concat([evaluate, moved], ignore_index=True), preserve_index=False),
        table_path(out, "entprise_evaluate"),
    )
    return out, hidden.set_index("id")["label"]


@pytest.fixture(scope="module")
def moved_root(root):
    """The tables with a fifth of the labelled companies, chosen by id hash, moved to the evaluate set."""
    return _moved_copy(root)


@pytest.fixture(scope="module")
def moved_large_root():
    """The same move at ten times the rows."""
    return _moved_copy(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def _check_ranking(spark, moved, job):
    root, hidden = moved
    got = job(spark, root).toPandas().set_index("id")
    assert got.index.is_unique
    assert got["score"].notna().all() and got["score"].between(0, 1).all()
    scored = got.loc[hidden.index, "score"]
    assert auc(hidden.values, scored.values) >= 0.70


@pytest.mark.parametrize("job", [sg.train_boosted, sg.cross_validate, sg.holdout_scoring], ids=lambda j: j.__name__)
def test_held_out_companies_rank_well(spark, moved_root, job):
    _check_ranking(spark, moved_root, job)


def test_holdout_model_ranks_held_out_companies_in_a_larger_table(spark, moved_large_root):
    _check_ranking(spark, moved_large_root, sg.holdout_scoring)


def test_oof_covers_each_labelled_company_once(spark, root, duck):
    oof = sg.oof_predictions(spark, root).toPandas()
    labelled = duck.execute("SELECT id FROM entprise_info").df()["id"]
    assert oof["id"].is_unique and set(oof["id"]) == set(labelled)
    assert oof["oof_score"].between(0, 1).all()
    assert set(oof["fold"]) == {0, 1, 2, 3, 4}
    assert auc(oof["label"], oof["oof_score"]) >= 0.70


def test_stack_beats_best_run_minus_margin(spark, root, duck):
    scores, fold_f1, oof = sg.stack(Tables(spark, root))
    test_ids = duck.execute("SELECT DISTINCT id FROM score_files WHERE split = 'test'").df()["id"]
    got = scores.toPandas()
    assert set(got["id"]) == set(test_ids) and got["score"].between(0, 1).all()
    meta = oof.toPandas()
    runs = duck.execute(
        "SELECT s.run, s.score, e.label FROM score_files s JOIN entprise_info e USING (id) "
        "WHERE s.split = 'train' AND s.run IN ('run_a', 'run_b', 'run_c')"
    ).df()
    best = max(auc(g["label"], g["score"]) for _, g in runs.groupby("run"))
    assert auc(meta["label"], meta["oof_score"]) >= best - 0.01


def test_ensembles_and_blend_rank_hidden_companies(spark, root, duck):
    got = sg.risk_scoring_holdout_auc(spark, root).toPandas().set_index("scorer")
    labelled = duck.execute("SELECT count(*) FROM entprise_info").fetchone()[0]
    assert set(got.index) == {"config_ensemble", "seed_ensemble", "stack", "blend"}
    assert (got["companies"] == -(-labelled // 5)).all()
    assert got.loc["blend", "auc"] >= 0.80
    assert (got.loc[["config_ensemble", "seed_ensemble"], "auc"] >= 0.70).all()


def test_labels_do_not_reach_their_own_fold_features(spark, root):
    t = Tables(spark, root)
    folds = stratified_folds(t("entprise_info")).select("id", "fold").toPandas()
    ids = set(folds.loc[folds["fold"] == 2, "id"])
    labels = t("entprise_info").toPandas()
    labels.loc[labels["id"].isin(ids), "label"] = 1 - labels.loc[labels["id"].isin(ids), "label"]
    folds = spark.createDataFrame(folds)
    flipped = Tables(spark, root, {"entprise_info": spark.createDataFrame(labels)})
    before, after = (
        encoded_matrix(x, folds).toPandas().set_index("id").sort_index().loc[sorted(ids)].drop(columns=["label"])
        for x in (t, flipped)
    )
    pd.testing.assert_frame_equal(before, after)


def test_fold_importances_sum_alike(spark, root):
    held_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    table = sg.fold_importances(spark, root).toPandas()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held_before
    assert (table["importance"] >= 0).all()
    assert sorted(table["fold"].unique()) == [0, 1, 2, 3, 4]
    sums = table.groupby("fold")["importance"].sum()
    assert np.allclose(sums, sums.iloc[0])
    assert table.groupby("feature").size().eq(5).all()


def test_roc_auc_operator_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    # Made-up labels and scores with many ties for the test.
    y = rng.integers(0, 2, 400)
    s = np.round(rng.random(400) * 0.5 + 0.3 * y, 1)
    df = spark.createDataFrame(pd.DataFrame({"label": y, "score": s}))
    assert abs(roc_auc(df) - auc(y, s)) < 1e-12
