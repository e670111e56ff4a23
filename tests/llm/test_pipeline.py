"""The corpus pipeline on the small tables and on empty ones."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_columns_and_only_drop_documents(spark):
    folder = data_root("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        left = [r.doc_id for r in kept.select("doc_id").collect()]
        assert 0 < len(left) == len(set(left)) <= len(ids) and set(left) <= ids, name
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "ids", "n_tokens"] and 0 < tokens.count() < docs.count()


def test_empty_tables_stay_empty(spark, scratch_dir):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
