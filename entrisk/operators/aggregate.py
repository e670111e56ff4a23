"""Per-key aggregates built from a column -> statistics spec.

NULL rules follow the feature definitions: statistics skip NULLs, a group whose
values are all NULL sums to 0 (the coalesce sits inside the aggregate, so an
entity with no child rows still gets NULL after a left join), sample standard
deviation is NULL below two values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _mean(c: Column) -> Column:
    return F.avg(c)


def _sum_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _count(c: Column) -> Column:
    return F.count(c)


def _count_distinct(c: Column) -> Column:
    return F.count_distinct(c)


def distinct_with_nulls(c: Column, nulls: str = "each") -> Column:
    """Distinct values; ``nulls`` says how NULL rows count.

    'each': every NULL row counts once ([1, 1, NULL, NULL] gives 3);
    'one': all NULLs together count once (gives 2); 'ignore': gives 1.
    """
    distinct = F.count_distinct(c)
    if nulls == "each":
        return distinct + F.count_if(c.isNull())
    if nulls == "one":
        return distinct + F.max(c.isNull().cast("int"))
    if nulls == "ignore":
        return distinct
    raise ValueError(f"unknown nulls mode {nulls!r}")


def bias_corrected_skew(c: Column) -> Column:
    """Adjusted Fisher-Pearson skewness G1; NULL below 3 values, 0 if constant."""
    n = F.count(c)
    g1 = F.skewness(c)
    adjusted = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n >= 3, F.coalesce(adjusted, F.lit(0.0)))


STATS: dict[str, Callable[[Column], Column]] = {
    "mean": _mean,
    "std": F.stddev_samp,
    "max": F.max,
    "min": F.min,
    "sum": _sum_zero,
    "count": _count,
    "nunique": _count_distinct,
    "skew": bias_corrected_skew,
}


def stat_columns(
    spec: Mapping[str, Sequence[str]],
    name: Callable[[str, str], str],
) -> list[Column]:
    """Aggregate expressions for ``{column: [stat, ...]}``, named by ``name``."""
    return [
        STATS[stat](F.col(col)).alias(name(col, stat))
        for col, stats in spec.items()
        for stat in stats
    ]


def spec_aggregate(
    df: DataFrame,
    key: str | Sequence[str],
    spec: Mapping[str, Sequence[str]],
    name: Callable[[str, str], str],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One ``groupBy(key).agg`` over every column and statistic of ``spec``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*stat_columns(spec, name), *extra)


def first_by_order(
    df: DataFrame, key: str, cols: Sequence[str], order: Column, last: bool = False
) -> DataFrame:
    """The values of ``cols`` from each key's first (or last) row by ``order``.

    A per-key ``min_by`` of a struct: no sort of whole partitions, and NULL
    values of the chosen row are kept as they are.
    """
    picked = F.struct(*[F.col(c) for c in cols])
    chooser = F.max_by if last else F.min_by
    return (
        df.groupBy(key)
        .agg(chooser(picked, order).alias("_picked"))
        .select(key, *[F.col(f"_picked.{c}").alias(c) for c in cols])
    )
