"""Even, stable placement by the lookup table."""

from __future__ import annotations

from collections import Counter

from entrisk.llm import shards as m


def test_slots_are_shared_evenly_and_move_little():
    names = [f"s{i}" for i in range(20)]
    table = m.lookup_table(names, 4001)
    owned = Counter(table)
    assert max(owned.values()) - min(owned.values()) <= 1
    fewer = m.lookup_table(names[:-1], 4001)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.1 * 4001


def test_rows_are_placed_by_key_and_written(spark, scratch_dir):
    rows = spark.range(5000).selectExpr("nullif(id, 17) as id", "'x' as shard", "id % 7 as `a.b`")
    placed = m.place(rows, ["id"], ["a", "b", "c"])
    assert placed.columns == ["id", "a.b", "slot", "shard"] and placed.count() == 5000
    counts = Counter(r.shard for r in placed.collect())
    assert set(counts) == {"a", "b", "c"} and min(counts.values()) > 1400
    table = m.lookup_table(["a", "b", "c"])
    assert all(r.shard == "abc"[table[r.slot]] for r in placed.limit(100).collect())
    m.write_shards(rows, ["id"], ["a", "b", "c"], f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 5000
    assert m.place(rows.limit(0), ["id"], ["a"]).count() == 0


def test_shards_hold_every_document_once(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    placed = m.document_shards(spark, root)
    written = spark.read.parquet(placed.inputFiles()[0].split("/shard=")[0])
    assert written.columns == [*documents.columns, "slot", "shard"]
    assert written.select(*documents.columns).exceptAll(documents).count() == 0 and written.count() == documents.count() == placed.count()
    table = m.lookup_table(m.SHARDS)
    assert all(r.shard == m.SHARDS[table[r.slot]] for r in placed.collect())
