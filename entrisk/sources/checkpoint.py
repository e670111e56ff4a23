"""Reliable lineage cuts in the shared checkpoint folder.

Jobs that must see one fixed layout of an intermediate table (global ranks,
fold assignments) freeze it with ``DataFrame.checkpoint``. The folder comes from
the session: ``spark.checkpoint.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    The rows are persisted first, so writing the checkpoint does not compute
    them a second time.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    frozen = df.checkpoint(eager=True)
    df.unpersist()
    return frozen


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for a job's own outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as parquet into the checkpoint folder and read it back.

    Later plans start from the files, so neither a lost executor nor a second
    use computes the rows again. With ``by``, each value of that text column
    gets its own folder, and a filter on it reads (and sizes) only that folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.partitionBy(by) if by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
