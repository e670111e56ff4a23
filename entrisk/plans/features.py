"""Feature matrices for labelled and to-be-scored companies.

``multi_table_features`` is the six-table matrix: company derivations, shared
category counts, rare-value collapse, first-appearance codes and the five child
blocks. ``encoded_features`` is the annual-report / cross / target-encoded
matrix. Both carry ``id``, ``label`` and ``role`` ('train', 'test') and can be
written as separate train and test tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.functions.dates import floor_days, parse_datetime
from entrisk.functions.numeric import null_count, sum_skip_null
from entrisk.functions.text import MISSING_TEXT, char_length, item_count, prefix_match
from entrisk.operators import encode
from entrisk.operators.folds import stratified_folds
from entrisk.plans import children as ch
from entrisk.plans import company as co
from entrisk.sources.checkpoint import stored
from entrisk.sources.tables import Tables, stored_order

# Raw company measures and flags that may enter the six-table matrix as they are;
# those the missing-value profile marks as almost never filled are dropped first.
RAW_NUMERIC = (
    "state", "adbusign", "townsign", "regtype", "empnum", "compform", "parnum", "exenum",
    "venind", "regcap", "reccap", "ptbusscope", "midpreindcode", "protype", "forreccap",
    "forregcap", "congro",
)
TEXT_CODES = {"oplocdistrict", "industryphy", "dom", "oploc", "opform"}


def entity_roles(labels: DataFrame, evaluate: DataFrame) -> DataFrame:
    """Labelled ids as 'train' with their label, evaluate ids as 'test'."""
    train = labels.select("id", F.col("label").cast("int"), F.lit("train").alias("role"))
    test = evaluate.select("id", F.lit(None).cast("int").alias("label"), F.lit("test").alias("role"))
    return train.unionByName(test)


def child_blocks(t: Tables, as_of: str = ch.NEWS_AS_OF) -> list[DataFrame]:
    return [
        ch.other_block(t("other_info", stored_order=True)),
        ch.news_block(t("news_info"), as_of),
        ch.tax_block(t("tax_info")),
        ch.change_block(t("change_info")),
        ch.report_extremes_block(t("annual_report_info")),
    ]


def attach(spine: DataFrame, blocks: list[DataFrame], key: str = "id") -> DataFrame:
    """Left-join per-entity blocks; entities absent from a block get NULLs."""
    out = spine
    for b in blocks:
        out = out.join(b, key, "left")
    return out


def assemble_child_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The five child blocks on every labelled or to-be-scored company.

    The 'train' and 'test' rows are written to folders of their own below the checkpoint folder.
    """
    t = Tables(spark, root)
    spine = entity_roles(t("entprise_info"), t("entprise_evaluate")).select("id", "role")
    return stored(attach(spine, child_blocks(t)), "child-blocks", by="role")


def _assemble_sql() -> str:
    return f"""
WITH spine AS (SELECT id, 'train' AS role FROM entprise_info UNION ALL SELECT id, 'test' AS role FROM entprise_evaluate),
o AS ({ch.OTHER_INFO_FEATURES_SQL}),
n AS ({ch.NEWS_FEATURES_SQL}),
t AS ({ch.TAX_FEATURES_SQL}),
c AS ({ch.CHANGE_FEATURES_SQL}),
a AS ({ch.ANNUAL_REPORT_EXTREMES_SQL})
SELECT spine.id, spine.role, o.* EXCLUDE (id), n.* EXCLUDE (id), t.* EXCLUDE (id), c.* EXCLUDE (id), a.* EXCLUDE (id)
FROM spine LEFT JOIN o ON spine.id = o.id LEFT JOIN n ON spine.id = n.id LEFT JOIN t ON spine.id = t.id
LEFT JOIN c ON spine.id = c.id LEFT JOIN a ON spine.id = a.id
"""


ASSEMBLE_CHILD_BLOCKS_SQL = _assemble_sql()


def table_facts(base: DataFrame, ratio: float = 0.01):
    """(latest parsed opfrom as text, RAW_NUMERIC without its almost-empty columns).

    One aggregate row over the table: the latest start and, per raw column,
    its NULL count; a column whose missing share is at least 1 - ratio is left
    out, as the sparse-column drop does.
    """
    row = base.agg(
        F.max(parse_datetime("opfrom")).cast("string").alias("_latest"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_NUMERIC],
    ).first()
    rows = row["_rows"]
    kept = [c for c in RAW_NUMERIC if not rows or row[c] / rows < 1.0 - ratio - 1e-12]
    return row["_latest"], kept


def company_matrix(base: DataFrame, min_count: int = 10, raw: list[str] | None = None) -> DataFrame:
    """Company derivations, category counts, rare collapse and codes.

    ``base`` needs ``_file`` and ``_row``. Counts are computed once and reused
    by the collapse; the four text categories are then coded by first
    appearance of their collapsed values.
    """
    start, end = parse_datetime("opfrom"), parse_datetime("opto")
    latest, kept = table_facts(base)
    to_latest = floor_days(start, F.lit(latest).cast("timestamp_ntz")) if latest is not None else F.lit(None).cast("long")
    derived = base.select(
        "id", "_file", "_row",
        *[c for c in co.COUNTED if c not in ("opscope_len", "oploc_len")],
        *(raw if raw is not None else kept),
        char_length("opscope", MISSING_TEXT).alias("opscope_len"),
        char_length("oploc", MISSING_TEXT).alias("oploc_len"),
        char_length("dom", MISSING_TEXT).alias("dom_len"),
        char_length("opform").alias("opform_len"),
        item_count("opscope").alias("opscope_COUNT"),
        prefix_match("orgid", "oplocdistrict").alias("district_FLAG1"),
        prefix_match("orgid", "jobid").alias("district_FLAG2"),
        prefix_match("oplocdistrict", "jobid").alias("district_FLAG3"),
        sum_skip_null(list(co.HEADCOUNTS)).alias("person_SUM"),
        null_count(list(co.HEADCOUNTS)).alias("person_NULL_SUM"),
        floor_days(start, end).alias("opfrom_TIME"),
        to_latest.alias("opfrom_TONOW"),
    )
    coded = encode.counts_collapse_codes(
        derived, co.COUNTED, stored_order(), co.FIRST_APPEARANCE_CODED, min_count=min_count
    )
    return coded.drop("_file", "_row").withColumn("oplocdistrict", F.col("oplocdistrict").cast("long"))


def six_table_features(t: Tables, as_of: str = ch.NEWS_AS_OF) -> DataFrame:
    spine = entity_roles(t("entprise_info"), t("entprise_evaluate"))
    company = company_matrix(t("base_info", stored_order=True))
    return attach(spine.join(company, "id", "left"), child_blocks(t, as_of))


def multi_table_features(spark: SparkSession, root: str) -> DataFrame:
    """Six-table feature matrix of labelled and to-be-scored companies."""
    return six_table_features(Tables(spark, root))


ENCODED_RAW = (
    "empnum", "parnum", "exenum", "regcap", "reccap", "adbusign", "townsign", "regtype", "compform", "venind", "congro",
)


def encoded_matrix(t: Tables, folds: DataFrame | None = None) -> DataFrame:
    """Annual-report statistics, first-report state cross, industry crosses with
    their codes and counts, category counts, target codes, sorted label codes
    and date parts of every company, with label and role ('train', 'test' or 'none').

    A labelled company's target codes come from the labels outside its own fold
    (``folds``: ``id`` and ``fold``, by default five stratified folds), so no
    label reaches its own company's features.
    """
    base = t("base_info")
    labels = t("entprise_info")
    folds = folds if folds is not None else stratified_folds(labels)
    roles = co.label_roles(base, labels, t("entprise_evaluate"))
    crosses = co.crosses(base)
    cross_names = [f"cross_{c}_industryphy" for c in co.CROSSED]
    cross_counts = encode.value_counts(crosses, cross_names)
    cross_codes = encode.sorted_codes(crosses, cross_names).select("id", *cross_names)
    categories = co.target_encoding_input(base, labels).join(folds.select("id", "fold"), "id", "left")
    te = encode.target_encode(categories, co.TARGET_ENCODED, label="label", fold="fold", whole=False).select(
        "id", *[f"te_{c}" for c in co.TARGET_ENCODED]
    )
    counts = encode.value_counts(categories, co.TARGET_ENCODED)
    codes = co.sorted_label_codes(base)
    start, end = parse_datetime("opfrom"), parse_datetime("opto")
    canon = co.opform_canonical()
    rows = base.select(
        "id",
        *ENCODED_RAW,
        char_length("dom").alias("dom_len"),
        char_length("oploc").alias("oploc_len"),
        char_length("opscope").alias("opscope_len"),
        char_length("opform").alias("opform_len"),
        F.year(start).alias("opfrom_year"), F.month(start).alias("opfrom_month"),
        F.year(end).alias("opto_year"), F.month(end).alias("opto_month"),
        (F.year(end) - F.year(start)).alias("date_gap"),
        co.opform_code(canon).cast("int").alias("opform_code"),
    )
    reports = t("annual_report_info", stored_order=True)
    annual = ch.report_stats_block(reports)
    state_cross = ch.state_cross_block(reports)
    return attach(roles, [rows, codes, te, counts, cross_counts, cross_codes, annual, state_cross])


def encoded_features(spark: SparkSession, root: str) -> DataFrame:
    """Annual-report, cross, count, target and label-code features of every company.

    The rows of each role are written to a folder of their own below the checkpoint folder.
    """
    return stored(encoded_matrix(Tables(spark, root)), "encoded-features", by="role")


def write_split(features: DataFrame, out: str, role: str = "role") -> dict[str, str]:
    """Write the 'train' and 'test' rows as two tables below ``out``."""
    paths = {}
    for part in ("train", "test"):
        path = f"{out.rstrip('/')}/{part}.parquet"
        features.where(F.col(role) == part).write.mode("overwrite").parquet(path)
        paths[part] = path
    return paths
