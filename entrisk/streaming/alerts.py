"""Warnings of bad news that follows registry changes, from two streams.

Articles and changes are counted per company and day in the streaming state,
which holds one small row for each, however many records a company has. There
is no watermark: either stream may run ahead, and a late row corrects earlier
alerts, as each micro-batch derives all alerts from the counts anew. The query's
checkpoint makes a restart go on where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrisk.functions.dates import parse_date
from entrisk.plans.spans import packed_day
from entrisk.sources.checkpoint import scratch_path
from entrisk.streaming.features import FILES_PER_BATCH, finish, run_to_current, stored_files, stream_table

BAD = "消极"
#: Changes count for bad news up to this many days later.
DAYS = 90


def daily_counts(news: DataFrame, changes: DataFrame) -> DataFrame:
    """Bad news and registry changes per company and day; rows without a real date don't count."""
    bad = news.where(F.col("positive_negtive") == BAD).select("id", parse_date("public_date").alias("day"), F.lit(True).alias("bad"))
    changed = changes.select("id", packed_day("bgrq").alias("day"), F.lit(False).alias("bad"))
    dated = bad.unionByName(changed).where("day IS NOT NULL")
    return dated.groupBy("id", "day").agg(F.count_if("bad").alias("bad_news"), F.count_if(~F.col("bad")).alias("changes"))


def alerts(daily: DataFrame) -> DataFrame:
    """Days with bad news on companies that changed within the ``DAYS`` days before, or on the day itself."""
    recent = Window.partitionBy("id").orderBy(F.unix_date("day")).rangeBetween(-DAYS, 0)
    return daily.select(
        "id", "day", "bad_news",
        F.sum("changes").over(recent).alias("changes"),
        F.max(F.when(F.col("changes") > 0, F.col("day"))).over(recent).alias("last_change"),
    ).where("bad_news > 0 AND changes > 0")


def stream_risk_alerts(
    spark: SparkSession, news: dict, changes: dict, out: str, checkpoint: str, files_per_batch: int = 1, once: bool = True
):
    """Keeps ``out``/current up to date; ``news`` and ``changes`` name each stream's folder (``source``) and file pattern (``glob``)."""
    rows = [
        stream_table(spark, where["source"], name, files_per_batch, where.get("glob"))
        for name, where in (("news_info", news), ("change_info", changes))
    ]
    return run_to_current(daily_counts(*rows), out, checkpoint, once, report=alerts)


def risk_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Both tables streamed in stored order to completion; the current alerts."""
    work = scratch_path(spark, "alert-stream")
    news, changes = (stored_files(spark, root, name) for name in ("news_info", "change_info"))
    query = stream_risk_alerts(spark, news, changes, f"{work}/out", f"{work}/checkpoint", FILES_PER_BATCH)
    return finish(spark, query, f"{work}/out")


RISK_ALERTS_SQL = """
WITH n AS (
  SELECT id, TRY_CAST(public_date AS DATE) AS day, count(*) AS bad_news FROM news_info
  WHERE positive_negtive = '消极' AND regexp_full_match(public_date, '\\d{4}-\\d{2}-\\d{2}') GROUP BY ALL),
c AS (SELECT id, CAST(try_strptime(left(CAST(bgrq AS VARCHAR), 8), '%Y%m%d') AS DATE) AS day FROM change_info)
SELECT n.id, n.day, n.bad_news, count(*) AS changes, max(c.day) AS last_change
FROM n JOIN c ON c.id = n.id AND c.day BETWEEN n.day - 90 AND n.day GROUP BY ALL
"""
