"""Per-company blocks from the child tables.

Each child table is reduced to one row per company with a single
``groupBy(id).agg`` (partial aggregation runs before the shuffle, so a company
holding a large share of the rows is combined map-side), and only then joined
to the entity table. Every block is a DataFrame -> DataFrame function plus a
job of ``(spark, root)`` that reads the table below ``root``. The SQL constants
state the same results for DuckDB over views named like the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.functions.dates import age_days, packed_year, parse_date
from entrisk.functions.numeric import null_count, sum_skip_null, sum_strict
from entrisk.functions.text import code_text
from entrisk.operators.aggregate import (
    distinct_with_nulls,
    first_by_order,
    spec_aggregate,
)
from entrisk.operators.encode import apply_codes, first_appearance_mapping
from entrisk.sources.checkpoint import stored
from entrisk.sources.tables import read_table, stored_order

NEWS_AS_OF = "2020-12-01 00:00:00"

# Sentiment words in the order of the three news count columns: neutral, negative, positive.
SENTIMENTS = ("中立", "消极", "积极")


# ---------------------------------------------------------------- news


def news_block(news: DataFrame, as_of: str = NEWS_AS_OF, sentiments: Sequence[str] = SENTIMENTS) -> DataFrame:
    """News count and age statistics, plus dated-article counts per sentiment.

    A sentiment the company never has gives NULL; one it has only with
    undated (relative or slashed) articles gives 0.
    """
    rows = news.select(
        "id",
        F.col("positive_negtive").alias("_s"),
        age_days(parse_date("public_date"), as_of).alias("_age"),
    )
    per_sentiment = [
        F.when(
            F.count_if(F.col("_s") == word) > 0,
            F.count(F.when(F.col("_s") == word, F.col("_age"))),
        ).alias(f"news_COUNT{i}")
        for i, word in enumerate(sentiments, start=1)
    ]
    return rows.groupBy("id").agg(
        F.count("_age").alias("public_date_COUNT"),
        F.max("_age").alias("public_MAX"),
        F.min("_age").alias("public_MIN"),
        F.avg("_age").alias("public_MEAN"),
        *per_sentiment,
    )


def news_features(spark: SparkSession, root: str, as_of: str = NEWS_AS_OF) -> DataFrame:
    """Per company, news count and age statistics and dated counts per sentiment."""
    return news_block(read_table(spark, root, "news_info"), as_of)


NEWS_FEATURES_SQL = r"""
WITH n AS (
  SELECT id, positive_negtive AS s,
         date_diff('day',
                   CASE WHEN regexp_full_match(public_date, '\d{4}-\d{2}-\d{2}')
                        THEN try_cast(public_date AS DATE) END,
                   DATE '2020-12-01') AS age
  FROM news_info)
SELECT id,
       count(age) AS public_date_COUNT, max(age) AS public_MAX, min(age) AS public_MIN,
       avg(age) AS public_MEAN,
       CASE WHEN count_if(s = '中立') > 0 THEN count(age) FILTER (WHERE s = '中立') END AS news_COUNT1,
       CASE WHEN count_if(s = '消极') > 0 THEN count(age) FILTER (WHERE s = '消极') END AS news_COUNT2,
       CASE WHEN count_if(s = '积极') > 0 THEN count(age) FILTER (WHERE s = '积极') END AS news_COUNT3
FROM n GROUP BY id
"""


# ---------------------------------------------------------------- tax

TAX_SPEC = {
    "TAX_CATEGORIES": ["count"],
    "TAX_ITEMS": ["count"],
    "TAXATION_BASIS": ["count"],
    "TAX_AMOUNT": ["max", "min", "mean"],
}


def tax_block(tax: DataFrame) -> DataFrame:
    """Filled categories, items and bases, and extremes and mean of amounts."""
    return spec_aggregate(tax, "id", TAX_SPEC, lambda c, s: f"PREV_{c}_{s.upper()}")


def tax_features(spark: SparkSession, root: str) -> DataFrame:
    """Per company, counts of filled tax fields and tax amount extremes and mean."""
    return tax_block(read_table(spark, root, "tax_info"))


TAX_FEATURES_SQL = """
SELECT id,
       count(TAX_CATEGORIES) AS PREV_TAX_CATEGORIES_COUNT,
       count(TAX_ITEMS) AS PREV_TAX_ITEMS_COUNT,
       count(TAXATION_BASIS) AS PREV_TAXATION_BASIS_COUNT,
       max(TAX_AMOUNT) AS PREV_TAX_AMOUNT_MAX,
       min(TAX_AMOUNT) AS PREV_TAX_AMOUNT_MIN,
       avg(TAX_AMOUNT) AS PREV_TAX_AMOUNT_MEAN
FROM tax_info GROUP BY id
"""


def tax_day_gap(tax: DataFrame) -> DataFrame:
    """Day-of-month of the end date minus that of the start date, per record."""
    gap = F.dayofmonth(parse_date("END_DATE")) - F.dayofmonth(parse_date("START_DATE"))
    return tax.select("id", "START_DATE", "END_DATE", gap.cast("int").alias("day_gap"))


def tax_day_of_month_gap(spark: SparkSession, root: str) -> DataFrame:
    """For each tax record, the difference of the day-of-month fields of its dates."""
    return tax_day_gap(read_table(spark, root, "tax_info"))


TAX_DAY_OF_MONTH_GAP_SQL = r"""
SELECT id, START_DATE, END_DATE,
       CAST(day(CASE WHEN regexp_full_match(END_DATE, '\d{4}-\d{2}-\d{2}') THEN try_cast(END_DATE AS DATE) END)
          - day(CASE WHEN regexp_full_match(START_DATE, '\d{4}-\d{2}-\d{2}') THEN try_cast(START_DATE AS DATE) END)
            AS INTEGER) AS day_gap
FROM tax_info
"""


# ---------------------------------------------------------------- changes

CHANGE_COLS = ("bgxmdm", "bgq", "bgh", "_year")
#: A company with more changes than this is spread over tasks.
MANY_CHANGES = 100_000


def _change_rows(change: DataFrame) -> DataFrame:
    return change.select("id", "bgxmdm", "bgq", "bgh", packed_year("bgrq").alias("_year"))


def change_block(change: DataFrame, many: int = MANY_CHANGES) -> DataFrame:
    """Number of changes and exact distinct types, before, after values and years.

    All changes of a company meet in one partition, each as one row, and equal
    values are counted there. Only companies with over ``many`` changes are
    spread over tasks: each of their values goes its own way, and equal ones meet.
    """
    rows = _change_rows(change)
    large = stored(rows.groupBy("id").count().where(F.col("count") > many).select("id", F.lit(True).alias("_large")), "many-changes")
    large = large.withColumnRenamed("id", "_id")
    together = F.struct(F.lit(0).cast("long").alias("_way"), *CHANGE_COLS)
    apart = [F.struct(F.xxhash64(F.lit(c), c).alias("_way"), *[(F.col(x) if x == c else F.lit(None)).alias(x) for x in CHANGE_COLS]) for c in CHANGE_COLS]
    marked = rows.join(F.broadcast(large), F.col("id").eqNullSafe(F.col("_id")), "left")
    sent = marked.select("id", F.inline(F.when(F.col("_large"), F.array(*apart)).otherwise(F.array(together)))).repartition("id", "_way")
    fields = [F.struct(F.lit(i).cast("byte").alias("_field"), F.col(c).cast("string").alias("_value")) for i, c in enumerate(CHANGE_COLS)]
    alike = sent.select("id", "_way", F.inline(F.array(*fields))).groupBy("id", "_way", "_field", "_value").agg(F.count("_value").alias("_n"))
    count = F.coalesce(F.sum(F.when(F.col("_field") == 0, F.col("_n"))), F.lit(0))
    names = ("bgxmdm", "bgq", "bgh", "bgrq")
    distinct = [F.count_if((F.col("_field") == i) & (F.col("_n") > 0)).alias(f"changeinfo_{c}_NUNIQUE") for i, c in enumerate(names)]
    return alike.groupBy("id").agg(count.alias("changeinfo_bgxmdm_COUNT"), *distinct)


def _sketched_count(value: Column) -> Column:
    """Distinct non-NULL values by a sketch of 2^14 buckets: about 0.8% off, nearly exact for small counts."""
    # hashed first, as sketches leave out empty texts
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(14)))


def change_block_approx(change: DataFrame) -> DataFrame:
    """``change_block`` with sketched distinct counts.

    A sketch lists the hashes of a few values and only becomes a table of fixed
    size when there are many, so the many companies with few changes cost a few
    bytes each, and a company with very many changes no more than 16 kB a column.
    """
    return _change_rows(change).groupBy("id").agg(
        F.count("bgxmdm").alias("changeinfo_bgxmdm_COUNT"),
        _sketched_count(F.col("bgxmdm")).alias("changeinfo_bgxmdm_NUNIQUE"),
        _sketched_count(F.col("bgq")).alias("changeinfo_bgq_NUNIQUE"),
        _sketched_count(F.col("bgh")).alias("changeinfo_bgh_NUNIQUE"),
        _sketched_count(F.col("_year")).alias("changeinfo_bgrq_NUNIQUE"),
    )


def change_features(spark: SparkSession, root: str) -> DataFrame:
    """Per company, number of registry changes and distinct counts of their fields."""
    return change_block(read_table(spark, root, "change_info"))


def approx_change_diversity(spark: SparkSession, root: str) -> DataFrame:
    """``change_features`` with approximate distinct counts, for very large tables."""
    return change_block_approx(read_table(spark, root, "change_info"))


CHANGE_FEATURES_SQL = """
SELECT id,
       count(bgxmdm) AS changeinfo_bgxmdm_COUNT,
       count(DISTINCT bgxmdm) AS changeinfo_bgxmdm_NUNIQUE,
       count(DISTINCT bgq) AS changeinfo_bgq_NUNIQUE,
       count(DISTINCT bgh) AS changeinfo_bgh_NUNIQUE,
       count(DISTINCT bgrq // 10000000000) AS changeinfo_bgrq_NUNIQUE
FROM change_info GROUP BY id
"""


# ---------------------------------------------------------------- annual reports

EXTREMES_SPEC = {
    "ANCHEYEAR": ["max"],
    "STATE": ["max"],
    "FUNDAM": ["max"],
    "EMPNUM": ["max"],
    "UNEEMPLNUM": ["max", "sum", "mean"],
}


def report_extremes_block(reports: DataFrame) -> DataFrame:
    """Latest year and largest state, funds and staff (each on its own), and
    max, sum and mean of unemployed staff."""
    return spec_aggregate(reports, "id", EXTREMES_SPEC, lambda c, s: f"PREV_{c}_{s.upper()}")


def annual_report_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per company, latest report year, largest state, funds and staff, and
    statistics of unemployed-staff numbers."""
    return report_extremes_block(read_table(spark, root, "annual_report_info"))


ANNUAL_REPORT_EXTREMES_SQL = """
SELECT id,
       max(ANCHEYEAR) AS PREV_ANCHEYEAR_MAX, max(STATE) AS PREV_STATE_MAX,
       max(FUNDAM) AS PREV_FUNDAM_MAX, max(EMPNUM) AS PREV_EMPNUM_MAX,
       max(UNEEMPLNUM) AS PREV_UNEEMPLNUM_MAX,
       coalesce(sum(UNEEMPLNUM), 0) AS PREV_UNEEMPLNUM_SUM,
       avg(UNEEMPLNUM) AS PREV_UNEEMPLNUM_MEAN
FROM annual_report_info GROUP BY id
"""

REPORT_MEASURES = (
    "FUNDAM", "EMPNUM", "COLGRANUM", "RETSOLNUM",
    "DISPERNUM", "UNENUM", "COLEMPLNUM", "RETEMPLNUM",
)
REPORT_STATS = ("mean", "std", "max", "min", "sum", "count")

# Paired headcount totals: graduates, retired soldiers, disabled, unemployed.
REPORT_TOTALS = {
    "school": ("COLGRANUM", "COLEMPLNUM"),
    "ret": ("RETSOLNUM", "RETEMPLNUM"),
    "dis": ("DISPERNUM", "DISEMPLNUM"),
    "une": ("UNENUM", "UNEEMPLNUM"),
}


def report_stats_block(reports: DataFrame) -> DataFrame:
    """Six statistics of eight measures, means of four strict row totals, and
    distinct website-sign and state values counting each missing row."""
    totals = [
        F.avg(sum_strict(list(pair))).alias(f"annual_{name}_num_all_mean")
        for name, pair in REPORT_TOTALS.items()
    ]
    distinct = [
        distinct_with_nulls(F.col(c), "each").alias(f"annual_{c}_unique_num")
        for c in ("WEBSITSIGN", "STATE")
    ]
    spec = {c: list(REPORT_STATS) for c in REPORT_MEASURES}
    return spec_aggregate(
        reports, "id", spec, lambda c, s: f"annual_{c}_{s}", extra=[*totals, *distinct]
    )


def annual_report_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per company, statistics of report measures, paired totals and distinct codes."""
    return report_stats_block(read_table(spark, root, "annual_report_info"))


def _report_stats_sql() -> str:
    stats = []
    for c in REPORT_MEASURES:
        stats += [
            f"avg({c}) AS annual_{c}_mean",
            f"stddev_samp({c}) AS annual_{c}_std",
            f"max({c}) AS annual_{c}_max",
            f"min({c}) AS annual_{c}_min",
            f"coalesce(sum({c}), 0) AS annual_{c}_sum",
            f"count({c}) AS annual_{c}_count",
        ]
    for name, (a, b) in REPORT_TOTALS.items():
        stats.append(f"avg({a} + {b}) AS annual_{name}_num_all_mean")
    for c in ("WEBSITSIGN", "STATE"):
        stats.append(f"count(DISTINCT {c}) + count_if({c} IS NULL) AS annual_{c}_unique_num")
    return "SELECT id,\n  " + ",\n  ".join(stats) + "\nFROM annual_report_info GROUP BY id"


ANNUAL_REPORT_STATS_SQL = _report_stats_sql()


def report_skew_block(reports: DataFrame) -> DataFrame:
    """Bias-corrected sample skewness of the eight report measures."""
    spec = {c: ["skew"] for c in REPORT_MEASURES}
    return spec_aggregate(reports, "id", spec, lambda c, s: f"annual_{c}_{s}")


def group_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per company, bias-corrected sample skewness of the annual-report measures."""
    return report_skew_block(read_table(spark, root, "annual_report_info"))


def _skew_sql() -> str:
    parts = []
    for c in REPORT_MEASURES:
        parts.append(
            f"""CASE WHEN count({c}) < 3 THEN NULL
     WHEN var_pop({c}) = 0 THEN 0.0
     ELSE sqrt(count({c}) * (count({c}) - 1.0)) / (count({c}) - 2.0)
          * ((avg({c}*{c}*{c}) - 3*avg({c})*avg({c}*{c}) + 2*pow(avg({c}), 3)) / pow(var_pop({c}), 1.5))
END AS annual_{c}_skew"""
        )
    return "SELECT id,\n  " + ",\n  ".join(parts) + "\nFROM annual_report_info GROUP BY id"


GROUP_SKEW_SQL = _skew_sql()


def funds_pivot_block(reports: DataFrame, years: Sequence[int] = range(2015, 2020)) -> DataFrame:
    """Count, sum and mean of funds per report year as columns; 0 for gaps.

    Conditional aggregates in one ``groupBy``: the years are given, so no
    extra job discovers pivot values.
    """
    cols = []
    for y in years:
        funds = F.when(F.col("ANCHEYEAR") == y, F.col("FUNDAM"))
        cols += [
            F.count(funds).alias(f"FUNDAM_{y}_count"),
            F.coalesce(F.sum(funds), F.lit(0.0)).alias(f"FUNDAM_{y}_sum"),
            F.coalesce(F.avg(funds), F.lit(0.0)).alias(f"FUNDAM_{y}_mean"),
        ]
    return reports.groupBy("id").agg(*cols)


def annual_funds_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per company and report year 2015-2019, count, sum and mean of funds."""
    return funds_pivot_block(read_table(spark, root, "annual_report_info"))


def _funds_pivot_sql() -> str:
    parts = []
    for y in range(2015, 2020):
        parts += [
            f"count(FUNDAM) FILTER (WHERE ANCHEYEAR = {y}) AS FUNDAM_{y}_count",
            f"coalesce(sum(FUNDAM) FILTER (WHERE ANCHEYEAR = {y}), 0) AS FUNDAM_{y}_sum",
            f"coalesce(avg(FUNDAM) FILTER (WHERE ANCHEYEAR = {y}), 0) AS FUNDAM_{y}_mean",
        ]
    return "SELECT id,\n  " + ",\n  ".join(parts) + "\nFROM annual_report_info GROUP BY id"


ANNUAL_FUNDS_PIVOT_SQL = _funds_pivot_sql()


def last_report_block(reports: DataFrame) -> DataFrame:
    """Signs of each company's latest report (greatest year, then stored last),
    even when they are NULL. Needs ``_file`` and ``_row``."""
    order = F.struct(
        F.col("ANCHEYEAR").isNotNull(), F.col("ANCHEYEAR"), F.col("_file"), F.col("_row")
    )
    picked = first_by_order(reports, "id", ["EMPNUMSIGN", "STOCKTRANSIGN"], order, last=True)
    return picked.select(
        "id",
        F.col("EMPNUMSIGN").alias("EMPNUMSIGN_state"),
        F.col("STOCKTRANSIGN").alias("STOCKTRANSIGN_state"),
    )


def last_report_values(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the employee-number and stock-transfer signs of its latest report."""
    return last_report_block(read_table(spark, root, "annual_report_info", stored_order=True))


LAST_REPORT_VALUES_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS rn FROM annual_report_info),
ranked AS (
  SELECT id, EMPNUMSIGN, STOCKTRANSIGN,
         row_number() OVER (PARTITION BY id ORDER BY ANCHEYEAR DESC NULLS LAST, rn DESC) AS k
  FROM r)
SELECT id, EMPNUMSIGN AS EMPNUMSIGN_state, STOCKTRANSIGN AS STOCKTRANSIGN_state
FROM ranked WHERE k = 1
"""


def state_cross_block(reports: DataFrame) -> DataFrame:
    """Code of each company's first report's website-sign/state pair, with pairs
    coded by first appearance. Needs ``_file`` and ``_row``."""
    order = stored_order()
    pairs = reports.select(
        "id",
        order.alias("_order"),
        F.concat(code_text("WEBSITSIGN", "nan"), F.lit("_"), code_text("STATE", "nan")).alias("WEBSITSIGN_STATE"),
    )
    codes = first_appearance_mapping(pairs, ["WEBSITSIGN_STATE"], F.col("_order"))
    firsts = first_by_order(pairs, "id", ["WEBSITSIGN_STATE"], F.col("_order"))
    return apply_codes(firsts, ["WEBSITSIGN_STATE"], codes, None).select("id", F.col("WEBSITSIGN_STATE").cast("int"))


def annual_state_cross(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the first-appearance code of its first report's sign/state pair."""
    return state_cross_block(read_table(spark, root, "annual_report_info", stored_order=True))


ANNUAL_STATE_CROSS_SQL = """
WITH r AS (
  SELECT id, row_number() OVER () AS rn,
         coalesce(CAST(WEBSITSIGN AS VARCHAR), 'nan') || '_' || coalesce(CAST(STATE AS VARCHAR), 'nan') AS pair
  FROM annual_report_info),
firsts AS (SELECT pair, min(rn) AS first_rn FROM r GROUP BY pair),
codes AS (SELECT pair, CAST(row_number() OVER (ORDER BY first_rn) - 1 AS INTEGER) AS code FROM firsts),
first_row AS (SELECT id, arg_min(pair, rn) AS pair FROM r GROUP BY id)
SELECT f.id, c.code AS WEBSITSIGN_STATE FROM first_row f JOIN codes c USING (pair)
"""


# ---------------------------------------------------------------- other counts

OTHER_COUNTS = ("legal_judgment_num", "brand_num", "patent_num")


def other_block(other: DataFrame) -> DataFrame:
    """Each company's first row in stored order, with the sum (NULL as 0) and
    missing count of its three counts. Needs ``_file`` and ``_row``."""
    first = first_by_order(other, "id", list(OTHER_COUNTS), stored_order())
    return first.select(
        "id",
        *OTHER_COUNTS,
        sum_skip_null(list(OTHER_COUNTS)).alias("other_SUM"),
        null_count(list(OTHER_COUNTS)).alias("other_NULL_SUM"),
    )


def other_info_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per company from other_info: its first stored row and two row features."""
    return other_block(read_table(spark, root, "other_info", stored_order=True))


OTHER_INFO_FEATURES_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS rn FROM other_info),
f AS (SELECT id, arg_min(struct_pack(a := legal_judgment_num, b := brand_num, c := patent_num), rn) AS v
      FROM r GROUP BY id)
SELECT id, v.a AS legal_judgment_num, v.b AS brand_num, v.c AS patent_num,
       coalesce(v.a, 0) + coalesce(v.b, 0) + coalesce(v.c, 0) AS other_SUM,
       CAST((v.a IS NULL)::INT + (v.b IS NULL)::INT + (v.c IS NULL)::INT AS INTEGER) AS other_NULL_SUM
FROM f
"""
