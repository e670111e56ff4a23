"""Places rows into shards by a lookup table that the shards fill in turns.

Each shard has its own order of preference over the slots of a table of prime
size, given by an offset and a step. The shards take turns, each claiming its
next free slot, until the table is full, so all own almost equally many slots.
A row's key hashes to a slot. When a shard is added or removed, few other slots
change hands, and few rows move.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.sources.checkpoint import scratch_path

#: Slots of the table: a prime, about a hundred times the number of shards at least.
SLOTS = 65_537
#: Shards of the document table.
SHARDS = [f"shard-{number:03d}" for number in range(256)]


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the position in ``shards`` of the shard that claims it; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, and at least one slot each")
    offsets = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    steps = [1 + xxhash.xxh64_intdigest(name, 2) % (slots - 1) for name in shards]
    table, taken = [-1] * slots, 0
    while True:
        for shard in range(len(shards)):
            while table[offsets[shard]] >= 0:
                offsets[shard] = (offsets[shard] + steps[shard]) % slots
            table[offsets[shard]] = shard
            taken += 1
            if taken == slots:
                return table


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def place(rows: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, which replace columns of these names.

    The table has ``slots`` rows whatever the size of the data, and is broadcast.
    Rows with equal keys share a shard; nulls are passed over in the hash, so a
    row of null keys has a fixed shard too. An empty table stays empty.
    """
    spark, table = rows.sparkSession, lookup_table(shards, slots)
    claimed = spark.createDataFrame([(i, shards[x]) for i, x in enumerate(table)], "_slot int, _shard string")
    slot = slot_of(*(F.col(f"`{key}`") for key in keys), slots=slots)
    held = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in ("slot", "shard"))).alias("row"), slot.alias("slot"))
    placed = held.join(F.broadcast(claimed), F.col("slot") == F.col("_slot"))
    return placed.select("row.*", "slot", F.col("_shard").alias("shard"))


def write_shards(rows: DataFrame, keys: list[str], shards: list[str], path: str, files: int = 4) -> None:
    """Writes one folder per shard below ``path``, each in about ``files`` files of even size."""
    placed = place(rows, keys, shards)
    part = F.pmod(F.xxhash64("slot", *keys), F.lit(files))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents into shards in the checkpoint folder; ``doc_id``, ``slot`` and ``shard`` as they stand there."""
    path = scratch_path(spark, "document-shards")
    write_shards(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"], SHARDS, path, files=1)
    return spark.read.parquet(path).select("doc_id", "slot", "shard")
