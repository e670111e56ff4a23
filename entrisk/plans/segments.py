"""Where unlawful companies are found and expected, by industry, district and company type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.operators import scores as sc
from entrisk.sources.tables import Tables

SEGMENTS = ("industryphy", "oplocdistrict", "enttype")


def risk_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Companies, labels and expected unlawful ones per segment, with every subtotal and the grand total.

    A NULL in a segment column stands for all its values. Companies are first
    summed by all three columns, so that subtotals are built from few rows.
    """
    t = Tables(spark, root)
    test = sc.average(t("score_files").where("split = 'test'"), ["id"]).select("id", "score")
    to_score = t("entprise_evaluate").select("id", F.lit(1).alias("asked")).join(test, "id", "left")
    companies = t("base_info").select("id", *SEGMENTS).join(t("entprise_info").select("id", "label"), "id", "left").join(to_score, "id", "left")
    finest = companies.groupBy(*SEGMENTS).agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label") == 1).alias("unlawful"),
        F.count("asked").alias("to_score"),
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("expected"),
    )
    sums = ("companies", "labelled", "unlawful", "to_score", "expected")
    totals = finest.cube(*SEGMENTS).agg(*[F.sum(c).alias(c) for c in sums]).where("companies > 0")
    share = F.try_divide("unlawful", "labelled").alias("share")
    return totals.select(*SEGMENTS, "companies", "labelled", "unlawful", share, "to_score", "expected")


RISK_BY_SEGMENT_SQL = """
WITH s AS (SELECT id, avg(score) AS score FROM score_files WHERE split = 'test' GROUP BY id)
SELECT b.industryphy, b.oplocdistrict, b.enttype, count(*) AS companies, count(l.id) AS labelled,
       count(*) FILTER (WHERE l.label = 1) AS unlawful,
       count(*) FILTER (WHERE l.label = 1) / nullif(count(l.id), 0) AS share,
       count(e.id) AS to_score, coalesce(sum(s.score) FILTER (WHERE e.id IS NOT NULL), 0) AS expected
FROM base_info b LEFT JOIN entprise_info l ON l.id = b.id LEFT JOIN entprise_evaluate e ON e.id = b.id
LEFT JOIN s ON s.id = b.id
GROUP BY CUBE (b.industryphy, b.oplocdistrict, b.enttype) HAVING count(*) > 0
"""
