"""Composed matrices and ingestion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from entrisk.plans import features as fe
from entrisk.plans import ingest as ig
from entrisk.sources.tables import Tables
from tests.compare import assert_frames_equal


def test_assemble_child_blocks_matches_sql(spark, duck, root):
    got = fe.assemble_child_blocks(spark, root).toPandas()
    want = duck.execute(fe.ASSEMBLE_CHILD_BLOCKS_SQL).df()
    assert_frames_equal(got, want, ["id"], rel=1e-9, abs_=1e-9)


def test_ingest_counts_match_sql(spark, duck, root, scratch_dir):
    got = ig.ingest(spark, root, scratch_dir).toPandas()
    want = duck.execute(ig.INGEST_RAW_TABLES_SQL).df()
    assert_frames_equal(got, want, ["table_name"])
    back = spark.read.parquet(f"{scratch_dir}/base_info.parquet")
    assert back.count() == int(want.set_index("table_name").loc["base_info", "row_count"])


def test_ingest_fails_on_dangling_label(spark, root, scratch_dir):
    t = Tables(spark, root)
    frames = {name: t(name) for name in ("base_info", "entprise_info", "entprise_evaluate")}
    # A made-up labelled id that no company has.
    frames["entprise_info"] = frames["entprise_info"].unionByName(
        spark.createDataFrame([("f" * 40, 1)], "id string, label int")
    )
    stats = {n: ig.table_stats(df, n) for n, df in frames.items()}
    with pytest.raises(ig.IngestError):
        ig.check_references(frames, stats)


def test_multi_table_features_shape(spark, root, duck):
    df = fe.multi_table_features(spark, root)
    pdf = df.toPandas()
    n_ids = duck.execute("SELECT (SELECT count(*) FROM entprise_info) + (SELECT count(*) FROM entprise_evaluate)").fetchone()[0]
    assert len(pdf) == n_ids and pdf["id"].is_unique
    assert set(pdf["role"]) == {"train", "test"}
    for c in ("industryphy", "dom", "oploc", "opform"):
        assert (pdf[c] >= -1).all()
    assert pdf["dom_COUNT"].dropna().min() >= 1


def test_encoded_features_one_row_per_company(spark, root, duck):
    pdf = fe.encoded_features(spark, root).toPandas()
    assert len(pdf) == duck.execute("SELECT count(*) FROM base_info").fetchone()[0]
    assert pdf["id"].is_unique
    assert pdf["te_industryphy"].between(0, 1).all()


def test_feature_codes_ignore_partitioning(spark, root):
    t = Tables(spark, root)
    base = t("base_info", stored_order=True)
    a = fe.company_matrix(base).select("id", "dom", "industryphy").toPandas().sort_values("id").reset_index(drop=True)
    b = fe.company_matrix(base.repartition(7, F.rand(3))).select("id", "dom", "industryphy").toPandas().sort_values("id").reset_index(drop=True)
    assert a.equals(b)


def test_ingest_reads_delivered_csv(spark, root, scratch_dir):
    from entrisk.sources.files import write_table
    from entrisk.sources.tables import COMPANY_TABLES, read_table

    src = f"{scratch_dir}/csv"
    for name in COMPANY_TABLES:
        write_table(read_table(spark, root, name), f"{src}/{name}.csv", fmt="csv")
    from_csv = ig.ingest(spark, src, f"{scratch_dir}/typed", fmt="csv").toPandas().set_index("table_name")
    from_parquet = ig.ingest(spark, root, f"{scratch_dir}/typed2").toPandas().set_index("table_name")
    assert from_csv.equals(from_parquet)


def test_matrix_raw_columns_follow_the_sparse_drop(spark, root):
    from entrisk.plans import profile

    latest, kept = fe.table_facts(Tables(spark, root)("base_info"))
    dropped = {
        r["column_name"]
        for r in profile.drop_sparse_columns(spark, root).where(F.col("table_name") == "base_info").collect()
    }
    assert latest is not None
    assert set(kept) == set(fe.RAW_NUMERIC) - dropped
    assert "ptbusscope" not in kept and "regcap" in kept
