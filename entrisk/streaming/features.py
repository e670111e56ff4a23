"""Per-company change and news features kept current over a stream of rows.

Rows arrive as parquet files in a folder, processed in arrival order; there is
no watermark, so a late row (an older change date after newer ones) is never
dropped. Exact distinct counts come from streaming deduplication of
(id, field, value) items: the state holds each distinct value once, keyed by
the value itself, so a company with many changes is spread over the state
partitions. The aggregate runs in complete mode and each micro-batch rewrites
the current per-company table; the query's checkpoint makes a restart resume
from the last committed batch without losing or double-counting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.functions.dates import age_days, packed_year, parse_date
from entrisk.plans.children import NEWS_AS_OF, SENTIMENTS
from entrisk.sources.checkpoint import scratch_path
from entrisk.sources.tables import SCHEMAS, nan_to_null, table_path

# Stored files that one micro-batch takes, so that the current table is not rewritten for each.
FILES_PER_BATCH = 1000
CHANGE_FIELDS = ("bgxmdm", "bgq", "bgh", "bgrq")


def stream_table(spark: SparkSession, source: str, name: str, files_per_batch: int, glob: str | None) -> DataFrame:
    """Rows of the parquet files in folder ``source`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return nan_to_null(reader.parquet(source))


def stored_files(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Where a table's files lie: in a folder of its own, or as one file among other tables."""
    path = table_path(root, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    alone = len(files) == 1 and files[0].endswith(f"/{name}.parquet")
    return {"source": root, "glob": f"{name}.parquet"} if alone else {"source": path}


def change_items(rows: DataFrame) -> DataFrame:
    """(id, field, value, n): one counting item per row with a change type,
    plus one deduplicated item per distinct non-NULL field value."""
    counted = rows.where(F.col("bgxmdm").isNotNull()).select(
        "id", F.lit("rows").alias("field"), F.lit(None).cast("string").alias("value")
    )
    values = F.array(
        F.struct(F.lit("bgxmdm").alias("field"), F.col("bgxmdm").cast("string").alias("value")),
        F.struct(F.lit("bgq").alias("field"), F.col("bgq").alias("value")),
        F.struct(F.lit("bgh").alias("field"), F.col("bgh").alias("value")),
        F.struct(F.lit("bgrq").alias("field"), packed_year("bgrq").cast("string").alias("value")),
    )
    distinct = (
        rows.select("id", F.explode(values).alias("_i"))
        .select("id", "_i.field", "_i.value")
        .where(F.col("value").isNotNull())
        .dropDuplicates(["id", "field", "value"])
    )
    return counted.unionByName(distinct)


def change_state(items: DataFrame) -> DataFrame:
    def n(field: str):
        return F.count_if(F.col("field") == field)

    return items.groupBy("id").agg(
        n("rows").alias("changeinfo_bgxmdm_COUNT"),
        n("bgxmdm").alias("changeinfo_bgxmdm_NUNIQUE"),
        n("bgq").alias("changeinfo_bgq_NUNIQUE"),
        n("bgh").alias("changeinfo_bgh_NUNIQUE"),
        n("bgrq").alias("changeinfo_bgrq_NUNIQUE"),
    )


def news_state(rows: DataFrame, as_of: str = NEWS_AS_OF) -> DataFrame:
    staged = rows.select(
        "id", F.col("positive_negtive").alias("_s"), age_days(parse_date("public_date"), as_of).alias("_age")
    )
    per_sentiment = [
        F.when(
            F.count_if(F.col("_s") == w) > 0, F.count(F.when(F.col("_s") == w, F.col("_age")))
        ).alias(f"news_COUNT{i}")
        for i, w in enumerate(SENTIMENTS, start=1)
    ]
    return staged.groupBy("id").agg(
        F.count("_age").alias("public_date_COUNT"),
        F.max("_age").alias("public_MAX"),
        F.min("_age").alias("public_MIN"),
        F.avg("_age").alias("public_MEAN"),
        *per_sentiment,
    )


def run_to_current(
    state: DataFrame, out: str, checkpoint: str, once: bool = True, report: Callable[[DataFrame], DataFrame] = lambda current: current
):
    """Start the streaming query; each micro-batch rewrites ``out``/current with the ``report`` of the whole state."""
    current = f"{out.rstrip('/')}/current"

    def write(batch: DataFrame, batch_id: int) -> None:
        report(batch).write.mode("overwrite").parquet(current)

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_change_features(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1,
    glob: str | None = None, once: bool = True,
):
    rows = stream_table(spark, source, "change_info", files_per_batch, glob)
    return run_to_current(change_state(change_items(rows)), out, checkpoint, once)


def stream_news_features(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1,
    glob: str | None = None, as_of: str = NEWS_AS_OF, once: bool = True,
):
    rows = stream_table(spark, source, "news_info", files_per_batch, glob)
    return run_to_current(news_state(rows, as_of), out, checkpoint, once)


def finish(spark: SparkSession, query, out: str) -> DataFrame:
    query.awaitTermination()
    return spark.read.parquet(f"{out.rstrip('/')}/current")


def change_features_stream(spark: SparkSession, root: str) -> DataFrame:
    """change_info streamed in stored order to completion; the current per-company table."""
    work = scratch_path(spark, "change-stream")
    query = stream_change_features(
        spark, out=f"{work}/out", checkpoint=f"{work}/checkpoint", files_per_batch=FILES_PER_BATCH, **stored_files(spark, root, "change_info")
    )
    return finish(spark, query, f"{work}/out")


def news_features_stream(spark: SparkSession, root: str) -> DataFrame:
    """news_info streamed in stored order to completion; the current per-company table."""
    work = scratch_path(spark, "news-stream")
    query = stream_news_features(
        spark, out=f"{work}/out", checkpoint=f"{work}/checkpoint", files_per_batch=FILES_PER_BATCH, **stored_files(spark, root, "news_info")
    )
    return finish(spark, query, f"{work}/out")
