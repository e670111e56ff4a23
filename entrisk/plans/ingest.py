"""Ingest the delivered company tables as typed tables.

Each table is read with its fixed schema and NaN turned into NULL; keys and
references are checked before anything is written, so a failed check writes
nothing. Per table, one grouped pass yields the row count, the number of
distinct ids and the number of repeated whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.sources.checkpoint import scratch_path
from entrisk.sources.files import read_csv_table
from entrisk.sources.tables import COMPANY_TABLES, read_table

UNIQUE_KEYS = ("base_info", "entprise_info", "entprise_evaluate")


class IngestError(ValueError):
    """The delivered tables break a key or reference rule."""


def table_stats(df: DataFrame, name: str) -> dict:
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    row = grouped.agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.count_distinct("id").alias("ids")
    ).first()
    rows = int(row["rows"] or 0)
    return {
        "table_name": name,
        "row_count": rows,
        "id_count": int(row["ids"] or 0),
        "repeat_rows": rows - int(row["distinct_rows"] or 0),
    }


def check_references(tables: dict[str, DataFrame], stats: dict[str, dict]) -> None:
    for name in UNIQUE_KEYS:
        s = stats[name]
        if s["row_count"] != s["id_count"]:
            raise IngestError(f"{name}: id repeats")
    base_ids = tables["base_info"].select("id")
    for name in ("entprise_info", "entprise_evaluate"):
        if tables[name].select("id").join(base_ids, "id", "left_anti").limit(1).count():
            raise IngestError(f"{name}: id missing from base_info")
    both = tables["entprise_info"].select("id").join(tables["entprise_evaluate"].select("id"), "id")
    if both.limit(1).count():
        raise IngestError("an id is both labelled and to be scored")


def ingest(
    spark: SparkSession, root: str, out: str, tables: Sequence[str] = COMPANY_TABLES, fmt: str = "parquet"
) -> DataFrame:
    """Check and write every table below ``out``; returns the per-table counts.

    ``fmt`` is the delivered format: 'parquet' (NAME.parquet) or 'csv' (NAME.csv).
    """
    if fmt == "csv":
        frames = {t: read_csv_table(spark, f"{root.rstrip('/')}/{t}.csv", t) for t in tables}
    else:
        frames = {t: read_table(spark, root, t) for t in tables}
    stats = {t: table_stats(frames[t], t) for t in tables}
    check_references(frames, stats)
    for t, df in frames.items():
        df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{t}.parquet")
    return spark.createDataFrame(
        [stats[t] for t in tables],
        "table_name string, row_count long, id_count long, repeat_rows long",
    )


def ingest_raw_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed copies of the company tables and their row, id and repeat counts.

    Without ``out`` the tables go to a fresh folder below the session's
    checkpoint folder.
    """
    return ingest(spark, root, out or scratch_path(spark, "ingest"))


def _ingest_sql() -> str:
    parts = []
    for t in COMPANY_TABLES:
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
            f"(SELECT count(DISTINCT id) FROM {t}) AS id_count, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeat_rows"
        )
    return "\nUNION ALL\n".join(parts)


INGEST_RAW_TABLES_SQL = _ingest_sql()
