"""Cuts large groups into blocks, so that comparing a group's rows in pairs never needs it whole in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, keys: list[str], row_id: str, limit: int) -> DataFrame:
    """Adds ``part``, ``left_part`` and ``right_part``; every pair of rows of a group meets in one (left, right).

    A group of at most ``limit`` rows stays as it is, with all three 0. A larger
    one is dealt into parts by the hash of ``row_id``, and each row is copied
    once for each part, so that any two parts meet in a task of their own. The
    table of large groups has at most count / limit rows, which bounds its
    broadcast.
    """
    large = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / F.lit(limit)).cast("int").alias("_parts"))
        .where("_parts > 1")
        .select(*(F.col(k).alias(f"_{k}") for k in keys), "_parts")
    )
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    return (
        rows.join(F.broadcast(large), same, "left")
        .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64(row_id), F.col("_parts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("left_part", F.least("part", "_other"))
        .withColumn("right_part", F.greatest("part", "_other"))
        .drop("_parts", "_other", *(f"_{k}" for k in keys))
    )
