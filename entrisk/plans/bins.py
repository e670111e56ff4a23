"""Value ranges of company measures that best part unlawful from lawful companies.

Spark counts companies in fine ranges of about equal size, and the best cuts
between these are found exactly by dynamic programming.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.operators.rank import running_totals
from entrisk.sources.tables import read_table

MEASURES = ("empnum", "parnum", "exenum", "regcap", "reccap")
#: Bins of a measure at most; each holds at least one in so many companies with a value.
MOST_BINS, LEAST_ONE_IN = 5, 20
#: Fine ranges between which a measure can be cut. With fewer companies than that, every value is a range.
RANGES = 2_000


def best_cuts(companies: np.ndarray, unlawful: np.ndarray) -> list[int]:
    """Ends of the bins of neighbouring ranges whose summed ``unlawful * lawful / companies`` is lowest."""
    n, u = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (companies, unlawful))
    held, bad = n[None, :] - n[:, None], u[None, :] - u[:, None]
    cost = np.where(held * LEAST_ONE_IN >= n[-1], bad * (held - bad) / np.maximum(held, 1), np.inf)
    cost[np.tril_indices(len(n))] = np.inf
    best, steps = cost[0], []
    totals = [best[-1]]
    for _ in range(1, MOST_BINS):
        through = best[:, None] + cost
        steps.append(through.argmin(0))
        best = through.min(0)
        totals.append(best[-1])
    ends, end = [], len(n) - 1
    for step in reversed(steps[: int(np.argmin(totals))]):
        ends.append(end)
        end = int(step[end])
    return [*reversed(ends + [end])]


def fine_ranges(base: DataFrame, labels: DataFrame) -> DataFrame:
    """(column_name, range, low, high, companies, unlawful) of labelled companies; those without a value have range NULL."""
    known = base.select("id", *MEASURES).join(labels.select("id", (F.col("label") == 1).cast("long").alias("label")), "id", "right")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c), F.lit(None)).alias("value")) for c in MEASURES])
    values = known.select("label", F.inline(pairs)).groupBy("column_name", "value").agg(F.count("*").alias("companies"), F.sum("label").alias("unlawful"))
    filled = values.where("value IS NOT NULL").withColumn("_upto", F.col("companies"))
    placed = running_totals(filled, "column_name", ["value"], ["_upto"])
    totals = filled.groupBy("column_name").agg(F.sum("companies").alias("_all"))
    before = F.col("_upto") - F.col("companies")
    placed = placed.join(totals, "column_name").withColumn("range", F.floor(before * RANGES / F.greatest("_all", F.lit(RANGES))))
    rest = values.where("value IS NULL").withColumn("range", F.lit(None).cast("long"))
    rows = placed.select("column_name", "value", "companies", "unlawful", "range").unionByName(rest)
    return rows.groupBy("column_name", "range").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("companies").alias("companies"), F.sum("unlawful").alias("unlawful")
    )


def measure_bins(base: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per measure and bin, bins counted from 1; bin 0 holds companies without a value."""
    found = fine_ranges(base, labels).toPandas()  # at most RANGES + 1 rows per measure
    rows = []
    for name, ranges in found.groupby("column_name"):
        missing, ranges = ranges[ranges["range"].isna()], ranges[ranges["range"].notna()].sort_values("range")
        rows += [(name, 0, None, None, int(r.companies), int(r.unlawful)) for r in missing.itertuples()]
        begin = 0
        for number, end in enumerate(best_cuts(ranges["companies"].to_numpy(), ranges["unlawful"].to_numpy()) if len(ranges) else [], 1):
            part = ranges.iloc[begin:end]
            rows.append((name, number, float(part["low"].iloc[0]), float(part["high"].iloc[-1]), int(part["companies"].sum()), int(part["unlawful"].sum())))
            begin = end
    schema = "column_name string, bin int, low double, high double, companies bigint, unlawful bigint"
    return base.sparkSession.createDataFrame(rows, schema).withColumn("share", F.col("unlawful") / F.col("companies"))


def risk_bins(spark: SparkSession, root: str) -> DataFrame:
    """The few value ranges of five measures that best part unlawful from lawful companies."""
    return measure_bins(read_table(spark, root, "base_info"), read_table(spark, root, "entprise_info"))
