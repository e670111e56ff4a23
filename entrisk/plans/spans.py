"""Stretches of time in the child tables: bursts of registry changes and days covered by tax records.

Rows are first reduced to one per company, day and kind, of which there can only
be as many as there are days. So a company that holds a large share of a table is
combined before the shuffle and stays small in the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrisk.functions.dates import parse_date
from entrisk.sources.tables import read_table

#: Days that may lie between two changes of one burst.
BURST_DAYS = 30


def packed_day(c: Column | str) -> Column:
    """The date in the first eight digits (yyyyMMdd) of a packed number, NULL if they are none."""
    digits = (F.col(c) if isinstance(c, str) else c).cast("string")
    return parse_date(F.regexp_replace(digits, r"^(\d{4})(\d{2})(\d{2})\d*$", "$1-$2-$3"))


def bursts(change: DataFrame, days: int = BURST_DAYS) -> DataFrame:
    """(id, first_day, last_day, changes, change_types): runs of changes at most ``days`` days apart."""
    daily = change.select("id", "bgxmdm", packed_day("bgrq").alias("day")).where("day IS NOT NULL")
    daily = daily.groupBy("id", "day", "bgxmdm").agg(F.count("*").alias("n"))
    by_day = Window.partitionBy("id").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > days, F.lit(True))
    numbered = daily.withColumn("_begins", begins.cast("int")).withColumn("_burst", F.sum("_begins").over(by_day))
    return numbered.groupBy("id", "_burst").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("n").alias("changes"),
        F.count_distinct("bgxmdm").alias("change_types"),
    ).drop("_burst")


def change_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each company's bursts of registry changes."""
    return bursts(read_table(spark, root, "change_info"))


CHANGE_BURSTS_SQL = """
WITH dated AS (
    SELECT id, bgxmdm, TRY_CAST(substr(s, 1, 4) || '-' || substr(s, 5, 2) || '-' || substr(s, 7, 2) AS DATE) AS day
    FROM (SELECT *, CAST(bgrq AS VARCHAR) AS s FROM change_info)
), marked AS (
    SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY id ORDER BY day) <= 30 THEN 0 ELSE 1 END AS begins
    FROM dated WHERE day IS NOT NULL
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY day) AS burst FROM marked
)
SELECT id, min(day) AS first_day, max(day) AS last_day, count(*) AS changes, count(DISTINCT bgxmdm) AS change_types
FROM numbered GROUP BY id, burst
"""


def covered_days(tax: DataFrame) -> DataFrame:
    """Days that each company's records of one tax category cover, and the gaps between them."""
    key = ["id", "TAX_CATEGORIES"]
    periods = tax.select(*key, parse_date("START_DATE").alias("start"), parse_date("END_DATE").alias("end")).where("start <= end")
    longest = periods.groupBy(*key, "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.greatest(F.datediff("start", F.max("end").over(before)) - 1, F.lit(0)).cast("long")
    found = longest.withColumn("gap", F.coalesce(gap, F.lit(0))).groupBy(*key).agg(
        F.min("start").alias("first_day"),
        F.max("end").alias("last_day"),
        F.count_if(F.col("gap") > 0).alias("gaps"),
        F.sum("gap").alias("gap_days"),
        F.max("gap").alias("longest_gap"),
    )
    covered = F.datediff("last_day", "first_day") + 1 - F.col("gap_days")
    return found.select(*key, "first_day", "last_day", covered.alias("covered_days"), "gaps", "gap_days", "longest_gap")


def tax_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each company and kind of tax, the days that its tax records cover."""
    return covered_days(read_table(spark, root, "tax_info"))


# Marks every single day, unlike the job, which only compares periods.
TAX_COVERAGE_SQL = r"""
WITH days AS (
    SELECT DISTINCT id, TAX_CATEGORIES, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (
        SELECT id, TAX_CATEGORIES,
               CASE WHEN regexp_full_match(START_DATE, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(START_DATE AS DATE) END AS a,
               CASE WHEN regexp_full_match(END_DATE, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(END_DATE AS DATE) END AS b
        FROM tax_info
    ) WHERE a <= b
), steps AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY id, TAX_CATEGORIES ORDER BY day) - 1, 0) AS gap FROM days
)
SELECT id, TAX_CATEGORIES, min(day) AS first_day, max(day) AS last_day, count(*) AS covered_days,
       count(*) FILTER (gap > 0) AS gaps, CAST(sum(gap) AS BIGINT) AS gap_days, max(gap) AS longest_gap
FROM steps GROUP BY id, TAX_CATEGORIES
"""
