"""Typed reads of the company tables.

Every table is read with a fixed schema, floating NaN becomes NULL, and on
request two columns carry the stored row order: ``_file`` (the file path) and
``_row`` (the row's index inside that file). Ordering by ``(_file, _row)`` is a
total order that does not depend on how Spark splits or schedules the scan, so
"first row in stored order" means the same thing on one core or a thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    "base_info": _schema(
        ("id", S), ("oplocdistrict", S), ("industryphy", S), ("industryco", L),
        ("dom", S), ("opscope", S), ("enttype", L), ("enttypeitem", L),
        ("opfrom", S), ("opto", S), ("state", I), ("orgid", S), ("jobid", S),
        ("adbusign", I), ("townsign", I), ("regtype", I), ("empnum", D),
        ("compform", D), ("parnum", D), ("exenum", D), ("opform", S),
        ("ptbusscope", D), ("venind", D), ("enttypeminu", L), ("midpreindcode", D),
        ("protype", D), ("oploc", S), ("regcap", D), ("reccap", D),
        ("forreccap", D), ("forregcap", D), ("congro", D), ("enttypegb", L),
    ),
    "annual_report_info": _schema(
        ("id", S), ("ANCHEYEAR", I), ("STATE", D), ("FUNDAM", D), ("MEMNUM", D),
        ("FARNUM", D), ("ANNNEWMEMNUM", D), ("ANNREDMEMNUM", D), ("EMPNUM", D),
        ("EMPNUMSIGN", D), ("BUSSTNAME", S), ("COLGRANUM", D), ("RETSOLNUM", D),
        ("DISPERNUM", D), ("UNENUM", D), ("COLEMPLNUM", D), ("RETEMPLNUM", D),
        ("DISEMPLNUM", D), ("UNEEMPLNUM", D), ("WEBSITSIGN", D),
        ("FORINVESTSIGN", D), ("STOCKTRANSIGN", D), ("PUBSTATE", D),
    ),
    "tax_info": _schema(
        ("id", S), ("START_DATE", S), ("END_DATE", S), ("TAX_CATEGORIES", S),
        ("TAX_ITEMS", S), ("TAXATION_BASIS", D), ("TAX_AMOUNT", D),
    ),
    "change_info": _schema(
        ("id", S), ("bgxmdm", L), ("bgq", S), ("bgh", S), ("bgrq", L),
    ),
    "news_info": _schema(
        ("id", S), ("positive_negtive", S), ("public_date", S),
    ),
    "other_info": _schema(
        ("id", S), ("legal_judgment_num", D), ("brand_num", D), ("patent_num", D),
    ),
    "entprise_info": _schema(("id", S), ("label", I)),
    "entprise_evaluate": _schema(("id", S), ("score", D)),
    "score_files": _schema(
        ("id", S), ("run", S), ("split", S), ("fold", I), ("score", D),
    ),
    "stop_words": _schema(("stopword", S)),
}

COMPANY_TABLES = (
    "base_info", "annual_report_info", "tax_info", "change_info",
    "news_info", "other_info", "entprise_info", "entprise_evaluate",
)

ORDER_COLS = ("_file", "_row")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every double or float column."""
    exprs = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            c = F.col(field.name)
            exprs.append(F.when(~F.isnan(c), c).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def read_table(
    spark: SparkSession, root: str, name: str, stored_order: bool = False
) -> DataFrame:
    """Read table ``name`` below ``root`` with its fixed schema.

    With ``stored_order`` the result gains ``_file`` and ``_row``.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if stored_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return nan_to_null(df)


def stored_order() -> Column:
    """Sort key for the stored row order of a table read with ``stored_order``."""
    return F.struct(*[F.col(c) for c in ORDER_COLS])


class Tables:
    """Lazy accessors for the company tables below one folder.

    ``replaced`` gives DataFrames to use in place of stored tables.
    """

    def __init__(self, spark: SparkSession, root: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.replaced = replaced or {}

    def __call__(self, name: str, stored_order: bool = False) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name]
        return read_table(self.spark, self.root, name, stored_order)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self(name)
        raise AttributeError(name)
