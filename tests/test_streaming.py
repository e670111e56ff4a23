"""Streaming jobs: several micro-batches, a stop and a restart, then the batch result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from entrisk.plans import children as ch
from entrisk.sources.tables import table_path
from entrisk.streaming import features as sf
from tests.compare import assert_frames_equal


def _split(root: str, name: str, src: str, parts: int = 3) -> list[str]:
    table = pq.read_table(table_path(root, name))
    n = table.num_rows
    step = n // parts + 1
    chunks = [table.slice(i * step, step) for i in range(parts)]
    # The last chunk also repeats rows of the first, as re-delivered rows would.
    import pyarrow as pa

    chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 50)])
    names = []
    for i, chunk in enumerate(chunks):
        names.append(os.path.join(src, f"part-{i:03d}.parquet"))
    return names, chunks


def _run(spark, job, batch_block, root, name, scratch_dir):
    src = os.path.join(scratch_dir, "landing")
    os.makedirs(src)
    paths, chunks = _split(root, name, src)
    for p, c in zip(paths[:2], chunks[:2]):
        pq.write_table(c, p)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    job(spark, src, out, ckpt).awaitTermination()
    first = spark.read.parquet(f"{out}/current").count()
    assert first > 0
    pq.write_table(chunks[2], paths[2])
    job(spark, src, out, ckpt).awaitTermination()
    got = spark.read.parquet(f"{out}/current").toPandas()
    want = batch_block(spark.read.schema(spark.read.parquet(src).schema).parquet(src)).toPandas()
    assert_frames_equal(got[list(want.columns)], want, ["id"], rel=1e-9, abs_=1e-9)


def test_change_stream_restart_equals_batch(spark, root, scratch_dir):
    _run(spark, sf.stream_change_features, ch.change_block, root, "change_info", scratch_dir)


def test_news_stream_restart_equals_batch(spark, root, scratch_dir):
    _run(spark, sf.stream_news_features, ch.news_block, root, "news_info", scratch_dir)


def test_registered_streams_equal_batch(spark, root):
    a = sf.change_features_stream(spark, root).toPandas()
    b = ch.change_features(spark, root).toPandas()
    assert_frames_equal(a[list(b.columns)], b, ["id"])
    c = sf.news_features_stream(spark, root).toPandas()
    d = ch.news_features(spark, root).toPandas()
    assert_frames_equal(c[list(d.columns)], d, ["id"], rel=1e-9, abs_=1e-9)


def test_registered_streams_read_tables_of_several_files(spark, root, scratch_dir):
    for name in ("change_info", "news_info"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    a = sf.change_features_stream(spark, scratch_dir).toPandas()
    b = ch.change_features(spark, root).toPandas()
    assert_frames_equal(a[list(b.columns)], b, ["id"])
    assert sf.news_features_stream(spark, scratch_dir).count() == ch.news_features(spark, root).count()
