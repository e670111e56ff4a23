"""Connected components of a link table, by alternating star contraction.

Every round hangs the neighbours of each node on the smallest node among them,
so long chains shrink by about half and a component ends as a star around its
smallest member. All state stays in tables in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrisk.sources.checkpoint import freeze


def _hang_on_lowest(links: DataFrame, above_only: bool) -> DataFrame:
    """Hangs each ``node`` and its ``other`` ends on the smallest of them all.

    The smallest ends are frozen before they are joined: only then can Spark
    split the links of a node that has very many.
    """
    lowest = freeze(links.groupBy("node").agg(F.min(F.least("node", "other")).alias("low")))
    moved = links.where("other > node") if above_only else links
    return (
        moved.join(lowest, "node")
        .select(F.col("other").alias("high"), "low")
        .unionByName(lowest.select(F.col("node").alias("high"), "low"))
        .where("high > low")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with a link to another.

    ``links`` has two columns of one type, ``a`` and ``b``. Direction, repeats,
    self-links and rows with a NULL end do not matter.
    """
    edges = freeze(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            break
        before = after
        down = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        up = edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        hung = _hang_on_lowest(down.unionByName(up), above_only=True)
        edges = freeze(_hang_on_lowest(hung.select(F.col("high").alias("node"), F.col("low").alias("other")), above_only=False).distinct())
    lows = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(lows)
