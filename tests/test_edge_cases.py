"""Hand-worked edge cases on small frames built here (all values made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from entrisk.functions import dates, numeric, text
from entrisk.operators import aggregate as ag
from entrisk.operators import encode, metrics, scores
from entrisk.operators.curves import early_stop
from entrisk.operators.folds import _dealt_counts


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_group_stats_skip_nulls_and_sum_all_null_to_zero(spark):
    df = rows(spark, [("a", 1.0), ("a", 3.0), ("a", None), ("b", None)], "id string, x double")
    got = {r["id"]: r for r in ag.spec_aggregate(df, "id", {"x": ["mean", "std", "sum", "count"]}, lambda c, s: s).collect()}
    assert got["a"]["mean"] == 2.0 and abs(got["a"]["std"] - math.sqrt(2)) < 1e-12
    assert got["a"]["sum"] == 4.0 and got["a"]["count"] == 2
    assert got["b"]["sum"] == 0.0 and got["b"]["count"] == 0 and got["b"]["mean"] is None


@pytest.mark.parametrize("mode,want", [("each", 3), ("one", 2), ("ignore", 1)])
def test_distinct_with_nulls(spark, mode, want):
    df = rows(spark, [("a", 1.0), ("a", 1.0), ("a", None), ("a", None)], "id string, x double")
    assert df.groupBy("id").agg(ag.distinct_with_nulls(F.col("x"), mode).alias("n")).first()["n"] == want


def test_skew_null_below_three_and_zero_when_constant(spark):
    df = rows(spark, [("a", 1.0), ("a", 2.0), ("b", 5.0), ("b", 5.0), ("b", 5.0), ("c", 1.0), ("c", 2.0), ("c", 10.0)], "id string, x double")
    got = {r["id"]: r["s"] for r in df.groupBy("id").agg(ag.bias_corrected_skew(F.col("x")).alias("s")).collect()}
    assert got["a"] is None and got["b"] == 0.0
    xs = [1.0, 2.0, 10.0]
    m = sum(xs) / 3
    m2 = sum((x - m) ** 2 for x in xs) / 3
    m3 = sum((x - m) ** 3 for x in xs) / 3
    assert abs(got["c"] - math.sqrt(6) / 1 * m3 / m2 ** 1.5) < 1e-9


def test_count_encode_null_gives_null(spark):
    df = rows(spark, [("1", "a"), ("2", "a"), ("3", None)], "id string, c string")
    got = {r["id"]: r["c_COUNT"] for r in encode.count_encode(df, ["c"]).collect()}
    assert got == {"1": 2, "2": 2, "3": None}


def test_row_sums_and_null_counts(spark):
    df = rows(spark, [(1.0, None, 2.0)], "a double, b double, c double")
    r = df.select(
        numeric.sum_skip_null(["a", "b", "c"]).alias("s"),
        numeric.sum_strict(["a", "b", "c"]).alias("t"),
        numeric.null_count(["a", "b", "c"]).alias("n"),
    ).first()
    assert (r["s"], r["t"], r["n"]) == (3.0, None, 1)


def test_item_count(spark):
    df = rows(spark, [("a、、",), ("",), (None,)], "s string")
    assert [r["n"] for r in df.select(text.item_count("s").alias("n")).collect()] == [3, 1, None]


def test_prefix_flags(spark):
    df = rows(spark, [(None, None), ("340104001", "340104999"), ("340104", None)], "a string, b string")
    assert [r["f"] for r in df.select(text.prefix_match("a", "b").alias("f")).collect()] == [1, 1, 0]


def test_calendar_year_gap_and_floored_days(spark):
    df = rows(spark, [("2019-12-31", "2020-01-01 00:00:00", "2020-01-01 23:00:00", "2020-01-02 01:00:00")], "a string, b string, c string, d string")
    r = df.select(
        (F.year(dates.parse_datetime("b")) - F.year(dates.parse_datetime("a"))).alias("gap"),
        dates.floor_days(dates.parse_datetime("c"), dates.parse_datetime("d")).alias("fwd"),
        dates.floor_days(dates.parse_datetime("d"), dates.parse_datetime("c")).alias("back"),
        dates.packed_year(F.lit(20190131000000)).alias("y"),
        dates.parse_date(F.lit("3天前")).alias("rel"),
    ).first()
    assert (r["gap"], r["fwd"], r["back"], r["y"], r["rel"]) == (1, 0, -1, 2019, None)


def test_sorted_codes_numbers_and_text(spark):
    df = rows(spark, [("1", 2, "2"), ("2", 10, "10")], "id string, n long, s string")
    got = {r["id"]: (r["n"], r["s"]) for r in encode.sorted_codes(df, ["n", "s"]).collect()}
    assert got == {"1": (0, 1), "2": (1, 0)}


def test_first_appearance_codes(spark):
    df = rows(spark, [("1", "b", 0), ("2", "a", 1), ("3", None, 2), ("4", "b", 3)], "id string, c string, o int")
    got = {r["id"]: r["c"] for r in encode.first_appearance_codes(df, ["c"], F.col("o")).collect()}
    assert got == {"1": 0, "2": 1, "3": -1, "4": 0}


def test_rare_collapse_threshold(spark):
    data = [(str(i), "nine", i) for i in range(9)] + [(str(100 + i), "ten", 100 + i) for i in range(10)]
    df = rows(spark, data, "id string, c string, o int")
    got = encode.counts_collapse_codes(df, ["c"], F.col("o"), coded=[], min_count=10).select("c").distinct().collect()
    assert sorted(r["c"] for r in got) == ["-1", "ten"]


def test_target_encoding_values(spark):
    df = rows(spark, [("1", "A", 1), ("2", "A", 1), ("3", "A", 0), ("4", "B", 0), ("5", "C", None)], "id string, c string, label int")
    # prior = 2/4 = 0.5; A: n=3, mean 2/3; B: n=1 -> prior
    got = {r["id"]: r["te_c"] for r in encode.target_encode(df, ["c"]).collect()}
    w = 1 / (1 + math.exp(-2))
    assert abs(got["1"] - (w * 2 / 3 + (1 - w) * 0.5)) < 1e-12
    assert abs(got["1"] - 0.6468) < 1e-4
    assert got["4"] == 0.5 and got["5"] == 0.5


def test_blend_threshold_f1_and_population_std(spark):
    df = rows(spark, [("x", "r1", 0.1), ("x", "r2", 0.2), ("x", "r3", 0.3), ("x", "r4", 0.4), ("y", "r1", 0.5)], "id string, run string, score double")
    got = {r["id"]: r["score"] for r in scores.weighted_blend(df, {"r1": 1, "r2": 1, "r3": 1, "r4": 2}).collect()}
    assert abs(got["x"] - 0.28) < 1e-12 and got["y"] is None
    cut = rows(spark, [(0.5,), (0.500001,)], "s double").select(metrics.threshold("s").alias("p")).collect()
    assert [r["p"] for r in cut] == [0, 1]
    conf = rows(spark, [(1, 1), (1, 1), (0, 1), (1, 0)], "label int, pred int").withColumn("g", F.lit(1))
    f1 = metrics.binary_f1(conf, ["g"]).first()["f1"]
    assert abs(f1 - 2 / 3) < 1e-12
    none = rows(spark, [(0, 0)], "label int, pred int").withColumn("g", F.lit(1))
    assert metrics.binary_f1(none, ["g"]).first()["f1"] == 0.0
    s = metrics.summarize(rows(spark, [(1, 0.8), (1, 0.9)], "g int, f1 double"), ["g"]).first()
    assert abs(s["f1_mean"] - 0.85) < 1e-12 and abs(s["f1_std"] - 0.05) < 1e-12


def test_early_stop_rule(spark):
    losses = [5.0, 4.0, 3.0, 3.5, 3.6, 3.7, 2.0]
    df = rows(spark, [("r", i + 1, x) for i, x in enumerate(losses)], "run string, round int, loss double")
    r = early_stop(df, 2).first()
    # Round 5: rounds 4-5 do not beat the best of rounds 1-3 (3.0), so training stops there.
    assert (r["best_round"], r["best_loss"], r["stop_round"]) == (3, 3.0, 5)


def test_round_robin_dealing():
    assert _dealt_counts([(0, 7), (1, 3)], 5) == {0: [2, 2, 1, 1, 1], 1: [0, 0, 1, 1, 1]}
