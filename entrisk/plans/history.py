"""What the records said about each company by the end of each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrisk.functions.dates import parse_datetime
from entrisk.sources.tables import Tables

YEARS = (2015, 2020)


def _known_from(year):
    """The first reported year in which something dated ``year`` is known."""
    return F.greatest(year.cast("int"), F.lit(YEARS[0])).alias("year")


def yearly_risk_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per company and year since its start: changes, news, tax and the latest report known by then.

    Each table is first reduced to one row per company and year; totals then run over a company's few years.
    """
    t = Tables(spark, root)
    digits = F.substring(F.col("bgrq").cast("string"), 1, 4)
    changed = t("change_info").select("id", "bgxmdm", _known_from(digits))
    by_type = changed.groupBy("id", "bgxmdm", "year").agg(F.count(F.lit(1)).alias("n"))
    first = by_type.groupBy("id", "bgxmdm").agg(F.min("year").alias("year"))
    dated = F.col("public_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
    blocks = [
        by_type.groupBy("id", "year").agg(F.sum("n").alias("changes")),
        first.groupBy("id", "year").agg(F.count("bgxmdm").alias("change_types")),
        t("news_info").where(dated).groupBy("id", _known_from(F.substring("public_date", 1, 4))).agg(
            F.count(F.lit(1)).alias("news"), F.count_if(F.col("positive_negtive") == "消极").alias("bad_news")
        ),
        t("tax_info").groupBy("id", _known_from(F.substring("END_DATE", 1, 4))).agg(F.sum("TAX_AMOUNT").alias("tax")),
        t("annual_report_info").groupBy("id", "ANCHEYEAR").agg(F.max("EMPNUM").alias("employees"))
        .groupBy("id", _known_from(F.col("ANCHEYEAR") + 1))
        .agg(F.max(F.struct(F.col("ANCHEYEAR").alias("report_year"), "employees")).alias("report")),
    ]
    years = F.explode(F.sequence(F.lit(YEARS[0]), F.lit(YEARS[1]))).alias("year")
    rows = t("base_info").select("id", F.year(parse_datetime("opfrom")).alias("start"), years)
    for block in blocks:
        rows = rows.join(block, ["id", "year"], "left")
    so_far = Window.partitionBy("id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("changes", "change_types", "news", "bad_news", "tax")}
    return (
        rows.withColumns({**totals, "report": F.max("report").over(so_far)})
        .where(F.coalesce(F.col("start") <= F.col("year"), F.lit(True)))
        .select("id", "year", *totals, "report.report_year", "report.employees")
    )


YEARLY_RISK_HISTORY_SQL = r"""
WITH s AS (
  SELECT b.id, CAST(y.y AS INTEGER) AS year FROM base_info b, range(2015, 2021) y(y)
  WHERE y.y >= CAST(substr(b.opfrom, 1, 4) AS INTEGER)),
c AS (SELECT s.id, s.year, count(*) AS changes, count(DISTINCT bgxmdm) AS change_types
      FROM s JOIN change_info c ON c.id = s.id AND CAST(substr(CAST(bgrq AS VARCHAR), 1, 4) AS INTEGER) <= s.year GROUP BY ALL),
n AS (SELECT s.id, s.year, count(*) AS news, count(*) FILTER (positive_negtive = '消极') AS bad_news
      FROM s JOIN (SELECT * FROM news_info WHERE regexp_full_match(public_date, '\d{4}-\d{2}-\d{2}')) n
      ON n.id = s.id AND CAST(substr(public_date, 1, 4) AS INTEGER) <= s.year GROUP BY ALL),
t AS (SELECT s.id, s.year, sum(TAX_AMOUNT) AS tax
      FROM s JOIN tax_info t ON t.id = s.id AND CAST(substr(END_DATE, 1, 4) AS INTEGER) <= s.year GROUP BY ALL),
l AS (SELECT s.id, s.year, max(ANCHEYEAR) AS report_year
      FROM s JOIN annual_report_info a ON a.id = s.id AND ANCHEYEAR < s.year GROUP BY ALL),
r AS (SELECT l.id, l.year, l.report_year, max(EMPNUM) AS employees
      FROM l JOIN annual_report_info a ON a.id = l.id AND a.ANCHEYEAR = l.report_year GROUP BY ALL)
SELECT s.id, s.year, coalesce(changes, 0) AS changes, coalesce(change_types, 0) AS change_types, coalesce(news, 0) AS news,
       coalesce(bad_news, 0) AS bad_news, coalesce(tax, 0) AS tax, report_year, employees
FROM s LEFT JOIN c USING (id, year) LEFT JOIN n USING (id, year) LEFT JOIN t USING (id, year) LEFT JOIN r USING (id, year)
"""
