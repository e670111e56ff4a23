"""Distributed global rank against a sort in pandas, under any partitioning."""

from __future__ import annotations

import numpy as np
import pandas as pd

from entrisk.operators.rank import global_rank, rank_within


def test_global_rank_matches_sort(spark):
    rng = np.random.default_rng(3)
    # Made-up keys with NULLs and a hot group for the test.
    g = np.where(rng.random(3000) < 0.4, "hot", rng.choice(list("abcde"), 3000))
    k = rng.permutation(3000).astype(float)
    pdf = pd.DataFrame({"g": g, "k": k})
    pdf.loc[::97, "k"] = np.nan
    df = spark.createDataFrame(pdf).repartition(11)
    got = global_rank(df, ["g", "k"], out="r").toPandas()
    want = pdf.sort_values(["g", "k"], na_position="first", kind="mergesort").reset_index(drop=True)
    merged = got.sort_values("r").reset_index(drop=True)
    assert list(merged["r"]) == list(range(3000))
    assert list(merged["g"]) == list(want["g"])
    assert np.array_equal(merged["k"].fillna(-1).to_numpy(), want["k"].fillna(-1).to_numpy())


def test_rank_within_groups(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.choice([0, 1], 2000, p=[0.9, 0.1]), "k": rng.permutation(2000)})
    got = rank_within(spark.createDataFrame(pdf).repartition(5), "g", ["k"], out="r").toPandas()
    want = pdf.assign(r=pdf.groupby("g")["k"].rank(method="first").astype(int) - 1)
    merged = got.merge(want, on=["g", "k"])
    assert (merged["r_x"] == merged["r_y"]).all()


def test_small_tables_are_ranked_in_few_partitions(spark):
    ranked = global_rank(spark.range(1000).repartition(5), ["id"], out="r")
    assert ranked.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ranked.where("r = id").count() == 1000
