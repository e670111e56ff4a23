"""Global rank without a single-task window.

``row_number() over (order by ...)`` with no partition runs in one task. Here
the rows are range-partitioned on the sort key and sorted inside each
partition; each row's local position comes from ``monotonically_increasing_id``
and each partition's offset from a table with one row per partition (its size
is bounded by the partition count, so broadcasting it is safe). The staged
layout is stored first, so the counts and the positions always describe
the same layout, also when an executor is lost and a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrisk.sources.checkpoint import freeze, stored

_PART = "_rank_part"
_POS = "_rank_pos"


def global_rank(
    df: DataFrame,
    order_by: Sequence[str],
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the zero-based position of each row in the order ``order_by``.

    ``order_by`` should be unique per row; ties get distinct, arbitrary
    positions. Columns sort ascending with NULLs first, as ``orderBy`` does.
    """
    keys = [F.col(c) for c in order_by]
    # without a fixed number, small neighbouring ranges are joined to as many as the rows need
    ranges = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    staged = stored(
        ranges.sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id()),
        "ranked-rows",
    )
    sizes = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        staged.join(F.broadcast(offsets), _PART)
        .withColumn(out, F.col("_offset") + local)
        .drop(_PART, _POS, "_offset")
    )


def rank_within(
    df: DataFrame, group: str, order_by: Sequence[str], out: str = "rank"
) -> DataFrame:
    """Zero-based position inside each ``group`` value, by ``order_by``.

    Runs as one global rank over ``(group, *order_by)`` minus each group's
    first position, so a group holding most rows is still spread over tasks.
    The per-group table has one row per group value.
    """
    ranked = global_rank(df, [group, *order_by], out="_g_rank")
    starts = ranked.groupBy(group).agg(F.min("_g_rank").alias("_g_start"))
    return (
        ranked.join(starts, group)
        .withColumn(out, F.col("_g_rank") - F.col("_g_start"))
        .drop("_g_rank", "_g_start")
    )


def running_totals(df: DataFrame, group: str, order_by: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Replace each column of ``sums`` by its running total inside ``group``, in the order ``order_by``.

    Rows are range-partitioned, summed up inside their partition and raised by
    what earlier partitions hold of the same group, so one huge group is spread
    over tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = freeze(df.repartitionByRange(n, group, *order_by).withColumn(_PART, F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = staged.groupBy(group, _PART).agg(*[F.sum(c).alias(c) for c in sums])
    offsets = parts.select(group, _PART, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in sums])
    inside = Window.partitionBy(group, _PART).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumns({c: F.sum(c).over(inside) for c in sums})
    raised = local.join(F.broadcast(offsets), [group, _PART])
    return raised.withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in sums}).drop(_PART, *[f"_before_{c}" for c in sums])
