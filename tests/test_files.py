"""CSV source and table sinks by exact round trip."""

from __future__ import annotations

import os

from entrisk.plans import features as fe
from entrisk.sources.files import read_csv_table, write_scores, write_table
from entrisk.sources.tables import read_table
from tests.compare import assert_frames_equal


def test_csv_round_trip_of_company_table(spark, root, scratch_dir):
    base = read_table(spark, root, "base_info")
    path = os.path.join(scratch_dir, "base_info.csv")
    write_table(base, path, fmt="csv")
    back = read_csv_table(spark, path, "base_info")
    assert back.schema == base.schema
    assert_frames_equal(back.toPandas(), base.toPandas(), ["id"])


def test_csv_reads_multiline_text_and_missing_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "news_info.csv")
    # Made-up rows: a quoted field with a line break, an empty field and a relative date.
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,positive_negtive,public_date\n"a","中立","2020-01-01"\n"b","消\n极",\n"c",积极,3天前\n')
    got = {r["id"]: (r["positive_negtive"], r["public_date"]) for r in read_csv_table(spark, path, "news_info").collect()}
    assert got == {"a": ("中立", "2020-01-01"), "b": ("消\n极", None), "c": ("积极", "3天前")}


def test_score_and_split_sinks(spark, root, scratch_dir):
    scores = spark.createDataFrame([("x", 0.25), ("y", None)], "id string, score double")
    path = os.path.join(scratch_dir, "scores")
    write_scores(scores, path, single_file=True)
    back = spark.read.option("header", True).schema("id string, score double").csv(path)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(scores.collect(), key=lambda r: r["id"])
    assert len([p for p in os.listdir(path) if p.endswith(".csv")]) == 1
    blocks = fe.assemble_child_blocks(spark, root)
    paths = fe.write_split(blocks, os.path.join(scratch_dir, "blocks"))
    train = spark.read.parquet(paths["train"])
    test = spark.read.parquet(paths["test"])
    assert train.count() + test.count() == blocks.count()
    assert {r["role"] for r in train.select("role").distinct().collect()} == {"train"}
