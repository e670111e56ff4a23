"""How far the companies to be scored differ from those that models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.operators.rank import running_totals
from entrisk.plans.features import attach, child_blocks, entity_roles
from entrisk.sources.checkpoint import stored
from entrisk.sources.tables import Tables


def column_drift(df: DataFrame, source: str, role: str = "role") -> DataFrame:
    """Per column of ``df``: missing shares of the 'train' and 'test' rows and the
    largest difference between their cumulative value shares.

    Equal values are counted first, so only distinct values are put in order.
    """
    entries = []
    for c, t in df.dtypes:
        if c in ("id", role):
            continue
        number = F.lit(None).cast("double") if t == "string" else F.col(c).cast("double")
        text = F.col(c) if t == "string" else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(c).alias("column_name"), F.nanvl(number, F.lit(None)).alias("number"), text.alias("text")))
    values = stored(
        df.select(role, F.inline(F.array(*entries)))
        .groupBy("column_name", "number", "text")
        .agg(F.count_if(F.col(role) == "train").alias("train"), F.count_if(F.col(role) == "test").alias("test")),
        "column-values",
    )
    missing = F.col("number").isNull() & F.col("text").isNull()
    sizes = values.groupBy("column_name").agg(
        *[F.sum(g).alias(f"{g}_rows") for g in ("train", "test")],
        *[F.coalesce(F.sum(F.when(missing, F.col(g))), F.lit(0)).alias(f"{g}_null") for g in ("train", "test")],
    )
    totals = running_totals(values.where(~missing), "column_name", ["number", "text"], ["train", "test"])
    shares = [F.try_divide(F.col(g), F.col(f"{g}_rows") - F.col(f"{g}_null")) for g in ("train", "test")]
    distances = (
        totals.join(F.broadcast(sizes), "column_name")
        .groupBy("column_name")
        .agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    )
    return sizes.join(distances, "column_name", "left").select(
        F.lit(source).alias("source"),
        "column_name",
        F.try_divide("train_null", "train_rows").alias("train_missing"),
        F.try_divide("test_null", "test_rows").alias("test_missing"),
        "distance",
    )


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every company column and every child-table feature."""
    t = Tables(spark, root)
    roles = entity_roles(t("entprise_info"), t("entprise_evaluate")).select("id", "role")
    base = column_drift(t("base_info").join(roles, "id"), "base")
    return base.unionByName(column_drift(attach(roles, child_blocks(t)), "child"))
