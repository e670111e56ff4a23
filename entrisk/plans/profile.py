"""Missing-value profile of a table and the drop of almost-empty columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.sources.checkpoint import scratch_path, stored
from entrisk.sources.tables import SCHEMAS, read_table

PROFILED_TABLES = ("base_info", "annual_report_info")


def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: NULL rows, all rows and their share.

    A single aggregate pass over the table; the one wide row is unpivoted.
    """
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = wide.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
        ).alias("_p"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("_p.column_name").alias("column_name"),
        F.col("_p.null_count").cast("long").alias("null_count"),
        F.col("_rows").cast("long").alias("row_count"),
        F.try_divide(F.col("_p.null_count").cast("double"), F.col("_rows").cast("double")).alias("missing_share"),
    )


def null_profile(spark: SparkSession, root: str, tables: Sequence[str] = PROFILED_TABLES) -> DataFrame:
    """Share of missing values in every column of the company and report tables."""
    parts = [null_profile_of(read_table(spark, root, t), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sparse_columns(profile: DataFrame, ratio: float = 0.01) -> DataFrame:
    """Columns whose missing share is at least 1 - ratio (equality drops)."""
    return profile.where(F.col("missing_share") >= F.lit(1.0 - ratio) - F.lit(1e-12)).select(
        "table_name", "column_name", "missing_share"
    )


def drop_sparse_columns(
    spark: SparkSession, root: str, ratio: float = 0.01, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Columns of the company and report tables that are almost never filled.

    The tables without these columns are written to the checkpoint folder.
    """
    dropped = stored(sparse_columns(null_profile(spark, root, tables), ratio), "sparse-columns")
    write_without_sparse(spark, root, scratch_path(spark, "filled-columns"), dropped, tables)
    return dropped


def write_without_sparse(
    spark: SparkSession, root: str, out: str, sparse: DataFrame, tables: Sequence[str] = PROFILED_TABLES
) -> None:
    """Write each table below ``out`` without the columns that ``sparse`` lists for it."""
    listed = sparse.collect()
    for t in tables:
        names = [row["column_name"] for row in listed if row["table_name"] == t]
        read_table(spark, root, t).drop(*names).write.parquet(f"{out.rstrip('/')}/{t}.parquet")


def _profile_sql(table: str, schema) -> str:
    parts = []
    for field in schema.fields:
        c = field.name
        missing = f"({c} IS NULL OR isnan({c}))" if field.dataType.typeName() == "double" else f"{c} IS NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"CAST(count_if({missing}) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, "
            f"count_if({missing}) / count(*) AS missing_share FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, SCHEMAS[t]) for t in PROFILED_TABLES)

DROP_SPARSE_COLUMNS_SQL = (
    "SELECT table_name, column_name, missing_share FROM (\n"
    + NULL_PROFILE_SQL
    + "\n) WHERE missing_share >= 0.99 - 1e-12"
)
