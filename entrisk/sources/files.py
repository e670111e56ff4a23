"""Delivered CSV files in, feature and score tables out.

The company tables arrive as headered CSV: fields are quoted with '"', empty
fields are missing, and business scopes may hold line breaks inside quotes
(``multiLine``). Reading with the fixed schema avoids a type-inference pass
over the data; 'nan' text in a numeric field becomes NULL like an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.sources.tables import SCHEMAS, nan_to_null


def read_csv_table(spark: SparkSession, path: str, name: str, multiline: bool = True) -> DataFrame:
    """Read one delivered CSV table (file or folder) with table ``name``'s schema."""
    df = (
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("nanValue", "nan")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return nan_to_null(df)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, names: list[str]) -> dict[str, str]:
    """Convert ``src``/NAME.csv files to typed parquet tables ``dst``/NAME.parquet."""
    out = {}
    for name in names:
        target = f"{dst.rstrip('/')}/{name}.parquet"
        read_csv_table(spark, f"{src.rstrip('/')}/{name}.csv", name).write.mode("overwrite").parquet(target)
        out[name] = target
    return out


def write_table(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> None:
    """Write a feature or score table as parquet or headered CSV.

    ``single_file`` funnels the rows through one task and is meant for small
    outputs such as a submission of scores.
    """
    writer_df = df.coalesce(1) if single_file else df
    writer = writer_df.write.mode("overwrite")
    if fmt == "csv":
        (
            writer.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_scores(scores: DataFrame, path: str, fmt: str = "csv", single_file: bool = False) -> None:
    """Write an (id, score) table."""
    write_table(scores.select("id", F.col("score").cast("double")), path, fmt, single_file)
