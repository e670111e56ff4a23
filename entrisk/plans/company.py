"""Features of the company table itself: row derivations and category encodings.

Row derivations are projections (one pass, no shuffle). Encodings are fitted as
small mapping tables and joined back; see ``entrisk.operators.encode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrisk.functions.dates import floor_days, parse_datetime
from entrisk.functions.numeric import (
    exact_bucket,
    log1p_or_null,
    null_count,
    safe_divide,
    sum_skip_null,
)
from entrisk.functions.text import (
    MISSING_TEXT,
    before_marker,
    char_length,
    cross,
    item_count,
    keyword_rank,
    prefix_match,
)
from entrisk.operators import encode
from entrisk.operators.folds import stratified_folds
from entrisk.sources.tables import read_table, stored_order

# Short operating-form codes and the long forms they stand for.
OPFORM_LONG = {
    "01": "01-以个人财产出资",
    "02": "02-以家庭共有财产作为个人出资",
}


def _base(spark: SparkSession, root: str, stored: bool = False) -> DataFrame:
    return read_table(spark, root, "base_info", stored_order=stored)


# ---------------------------------------------------------------- labels


def label_roles(base: DataFrame, labels: DataFrame, evaluate: DataFrame) -> DataFrame:
    """Every company with its label (NULL if unlabelled) and role:
    'train' if labelled, 'test' if to be scored, otherwise 'none'."""
    to_score = evaluate.select("id", F.lit(True).alias("_eval")).dropDuplicates(["id"])
    joined = base.select("id").join(labels.select("id", "label"), "id", "left").join(to_score, "id", "left")
    role = (
        F.when(F.col("label").isNotNull(), "train")
        .when(F.col("_eval").isNotNull(), "test")
        .otherwise("none")
    )
    return joined.select("id", F.col("label").cast("int"), role.alias("role"))


def labeled_split(spark: SparkSession, root: str) -> DataFrame:
    """Every company with its label and its role: training, scoring or neither."""
    return label_roles(
        _base(spark, root),
        read_table(spark, root, "entprise_info"),
        read_table(spark, root, "entprise_evaluate"),
    )


LABELED_SPLIT_SQL = """
SELECT b.id, CAST(i.label AS INTEGER) AS label,
       CASE WHEN i.label IS NOT NULL THEN 'train'
            WHEN b.id IN (SELECT id FROM entprise_evaluate) THEN 'test'
            ELSE 'none' END AS role
FROM base_info b LEFT JOIN entprise_info i ON b.id = i.id
"""


# ---------------------------------------------------------------- row derivations


def opform_canonical(c="opform"):
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for short, long in OPFORM_LONG.items():
        out = F.when(col == short, F.lit(long)).otherwise(out)
    return out


def opform_code(canon):
    """'10' -> 1, the long '01' form -> 2, NULL -> 3, anything else -> 4."""
    return (
        F.when(canon.isNull(), 3)
        .when(canon == "10", 1)
        .when(canon == OPFORM_LONG["01"], 2)
        .otherwise(4)
    )


def opform_recode(spark: SparkSession, root: str) -> DataFrame:
    """Canonical operating-form text and its four-way code for every company."""
    canon = opform_canonical()
    return _base(spark, root).select(
        "id", canon.alias("opform_canon"), opform_code(canon).cast("int").alias("opform_code")
    )


OPFORM_RECODE_SQL = """
WITH c AS (
  SELECT id, CASE WHEN opform = '01' THEN '01-以个人财产出资'
                  WHEN opform = '02' THEN '02-以家庭共有财产作为个人出资'
                  ELSE opform END AS opform_canon
  FROM base_info)
SELECT id, opform_canon,
       CAST(CASE WHEN opform_canon IS NULL THEN 3 WHEN opform_canon = '10' THEN 1
                 WHEN opform_canon = '01-以个人财产出资' THEN 2 ELSE 4 END AS INTEGER) AS opform_code
FROM c
"""


def district_prefix_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether organisation, place-of-business and job codes share a district prefix."""
    return _base(spark, root).select(
        "id",
        prefix_match("orgid", "oplocdistrict").alias("district_FLAG1"),
        prefix_match("orgid", "jobid").alias("district_FLAG2"),
        prefix_match("oplocdistrict", "jobid").alias("district_FLAG3"),
    )


DISTRICT_PREFIX_FLAGS_SQL = """
SELECT id,
  CAST(left(coalesce(orgid, ''), 6) = left(coalesce(oplocdistrict, ''), 6) AS INTEGER) AS district_FLAG1,
  CAST(left(coalesce(orgid, ''), 6) = left(coalesce(jobid, ''), 6) AS INTEGER) AS district_FLAG2,
  CAST(left(coalesce(oplocdistrict, ''), 6) = left(coalesce(jobid, ''), 6) AS INTEGER) AS district_FLAG3
FROM base_info
"""

HEADCOUNTS = ("empnum", "parnum", "exenum")


def headcount_features(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the three headcounts (NULL as 0) and how many of them are missing."""
    return _base(spark, root).select(
        "id",
        sum_skip_null(list(HEADCOUNTS)).alias("person_SUM"),
        null_count(list(HEADCOUNTS)).alias("person_NULL_SUM"),
    )


HEADCOUNT_FEATURES_SQL = """
SELECT id, coalesce(empnum, 0) + coalesce(parnum, 0) + coalesce(exenum, 0) AS person_SUM,
       CAST((empnum IS NULL)::INT + (parnum IS NULL)::INT + (exenum IS NULL)::INT AS INTEGER) AS person_NULL_SUM
FROM base_info
"""


def text_lengths(base: DataFrame) -> DataFrame:
    return base.select(
        "id",
        char_length("dom", MISSING_TEXT).alias("dom_len"),
        char_length("oploc", MISSING_TEXT).alias("oploc_len"),
        char_length("opscope", MISSING_TEXT).alias("opscope_len"),
        char_length("opform").alias("opform_len"),
    )


def text_length_features(spark: SparkSession, root: str) -> DataFrame:
    """Character lengths of address, place of business, scope and operating form."""
    return text_lengths(_base(spark, root))


TEXT_LENGTH_FEATURES_SQL = """
SELECT id, CAST(length(coalesce(dom, '暂无')) AS INTEGER) AS dom_len,
       CAST(length(coalesce(oploc, '暂无')) AS INTEGER) AS oploc_len,
       CAST(length(coalesce(opscope, '暂无')) AS INTEGER) AS opscope_len,
       CAST(length(opform) AS INTEGER) AS opform_len
FROM base_info
"""


def opscope_item_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of items in each business scope, split on the enumeration comma."""
    return _base(spark, root).select("id", item_count("opscope").alias("opscope_COUNT"))


OPSCOPE_ITEM_COUNT_SQL = """
SELECT id, CAST(length(opscope) - length(replace(opscope, '、', '')) + 1 AS INTEGER) AS opscope_COUNT
FROM base_info
"""


def latest_start(base: DataFrame):
    """The latest parsed ``opfrom`` of the table as text, which no time zone of the calling process can shift."""
    return base.agg(F.max(parse_datetime("opfrom")).cast("string").alias("m")).first()["m"]


def operating_days(base: DataFrame) -> DataFrame:
    start, end = parse_datetime("opfrom"), parse_datetime("opto")
    latest = latest_start(base)
    to_latest = floor_days(start, F.lit(latest).cast("timestamp_ntz")) if latest is not None else F.lit(None).cast("long")
    return base.select("id", floor_days(start, end).alias("opfrom_TIME"), to_latest.alias("opfrom_TONOW"))


def operating_period_days(spark: SparkSession, root: str) -> DataFrame:
    """Length of the operating period in days, and days to the table's latest start."""
    return operating_days(_base(spark, root))


_TS = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}( \d{{2}}:\d{{2}}:\d{{2}})?')
     THEN try_cast({c} AS TIMESTAMP) END"""

OPERATING_PERIOD_DAYS_SQL = f"""
WITH t AS (SELECT id, {_TS.format(c="opfrom")} AS s, {_TS.format(c="opto")} AS e FROM base_info),
m AS (SELECT max(s) AS latest FROM t)
SELECT id,
  CAST(floor((epoch_us(e) - epoch_us(s)) / 86400000000.0) AS BIGINT) AS opfrom_TIME,
  CAST(floor((epoch_us(latest) - epoch_us(s)) / 86400000000.0) AS BIGINT) AS opfrom_TONOW
FROM t, m
"""


def date_parts(base: DataFrame) -> DataFrame:
    start, end = parse_datetime("opfrom"), parse_datetime("opto")
    return base.select(
        "id",
        F.year(start).alias("opfrom_year"),
        F.month(start).alias("opfrom_month"),
        F.year(end).alias("opto_year"),
        F.month(end).alias("opto_month"),
        (F.year(end) - F.year(start)).alias("date_gap"),
    )


def operating_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year and month of the operating period's ends and their gap in calendar years."""
    return date_parts(_base(spark, root))


OPERATING_DATE_PARTS_SQL = f"""
WITH t AS (SELECT id, {_TS.format(c="opfrom")} AS s, {_TS.format(c="opto")} AS e FROM base_info)
SELECT id, CAST(year(s) AS INTEGER) AS opfrom_year, CAST(month(s) AS INTEGER) AS opfrom_month,
       CAST(year(e) AS INTEGER) AS opto_year, CAST(month(e) AS INTEGER) AS opto_month,
       CAST(year(e) - year(s) AS INTEGER) AS date_gap
FROM t
"""


def bucket_exact_values(spark: SparkSession, root: str) -> DataFrame:
    """Operating span in years and paid-in capital, bucketed by a few exact values."""
    base = _base(spark, root)
    gap = F.year(parse_datetime("opto")) - F.year(parse_datetime("opfrom"))
    return base.select(
        "id",
        exact_bucket(gap, [(30, 1), (40, 2), (50, 3)], 4).cast("int").alias("date_gap_bucket"),
        exact_bucket("reccap", [(0.0, 1), (1000.0, 2)], 3).cast("int").alias("reccap_bucket"),
    )


BUCKET_EXACT_VALUES_SQL = f"""
WITH t AS (SELECT id, reccap, year({_TS.format(c="opto")}) - year({_TS.format(c="opfrom")}) AS g FROM base_info)
SELECT id,
  CAST(CASE WHEN g = 30 THEN 1 WHEN g = 40 THEN 2 WHEN g = 50 THEN 3 ELSE 4 END AS INTEGER) AS date_gap_bucket,
  CAST(CASE WHEN reccap = 0 THEN 1 WHEN reccap = 1000 THEN 2 ELSE 3 END AS INTEGER) AS reccap_bucket
FROM t
"""


def keyword_class(spark: SparkSession, root: str) -> DataFrame:
    """Class of each business scope by the first finance keyword it contains."""
    return _base(spark, root).select("id", keyword_rank("opscope").cast("int").alias("opscope_word"))


KEYWORD_CLASS_SQL = """
SELECT id, CAST(CASE WHEN contains(opscope, '投资') THEN 1 WHEN contains(opscope, '咨询') THEN 2
                     WHEN contains(opscope, '融资') THEN 3 ELSE 4 END AS INTEGER) AS opscope_word
FROM base_info
"""


def strip_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Each business scope cut at the fixed legal phrase."""
    return _base(spark, root).select("id", before_marker("opscope").alias("opscope_main"))


STRIP_BOILERPLATE_SQL = """
SELECT id, CASE WHEN strpos(opscope, '（依法须经批准的项目，经相关部门批准后方可开展经营活动）') > 0
                THEN left(opscope, strpos(opscope, '（依法须经批准的项目，经相关部门批准后方可开展经营活动）') - 1)
                ELSE opscope END AS opscope_main
FROM base_info
"""


def log1p_features(spark: SparkSession, root: str) -> DataFrame:
    """ln(1 + x) of headcount, registered capital and executives."""
    return _base(spark, root).select(
        "id",
        log1p_or_null("empnum").alias("empnum_log"),
        log1p_or_null("regcap").alias("regcap_log"),
        log1p_or_null("exenum").alias("exenum_log"),
    )


LOG1P_FEATURES_SQL = """
SELECT id, CASE WHEN empnum > -1 THEN ln(1 + empnum) END AS empnum_log,
       CASE WHEN regcap > -1 THEN ln(1 + regcap) END AS regcap_log,
       CASE WHEN exenum > -1 THEN ln(1 + exenum) END AS exenum_log
FROM base_info
"""

PAIR_MEASURES = ("empnum", "parnum", "exenum", "regcap", "reccap")


def _pairs():
    return [(a, b) for i, a in enumerate(PAIR_MEASURES) for b in PAIR_MEASURES[i + 1:]]


def pairwise_features(spark: SparkSession, root: str) -> DataFrame:
    """Sum and quotient of each unordered pair of five measures (quotient named Mul)."""
    cols = []
    for a, b in _pairs():
        cols += [(F.col(a) + F.col(b)).alias(f"{a}_add_{b}"), safe_divide(a, b).alias(f"{a}_Mul_{b}")]
    return _base(spark, root).select("id", *cols)


PAIRWISE_FEATURES_SQL = "SELECT id, " + ", ".join(
    f"{a} + {b} AS {a}_add_{b}, CASE WHEN {b} <> 0 THEN {a} / {b} END AS {a}_Mul_{b}" for a, b in _pairs()
) + " FROM base_info"

RATIOS = {
    "reg_rec": ("regcap", "reccap"),
    "rec_reg": ("reccap", "regcap"),
    "emp_exe": ("empnum", "exenum"),
    "par_exe": ("parnum", "exenum"),
}


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Named capital and staffing ratios; NULL for a NULL operand or zero divisor."""
    return _base(spark, root).select(
        "id", *[safe_divide(a, b).alias(name) for name, (a, b) in RATIOS.items()]
    )


RATIO_FEATURES_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN {b} <> 0 THEN {a} / {b} END AS {name}" for name, (a, b) in RATIOS.items()
) + " FROM base_info"


# ---------------------------------------------------------------- category encodings

COUNTED = (
    "oplocdistrict", "industryphy", "industryco", "enttype", "enttypeitem",
    "enttypeminu", "enttypegb", "dom", "oploc", "opform", "opscope_len", "oploc_len",
)
FIRST_APPEARANCE_CODED = ("industryphy", "dom", "oploc", "opform")


def with_lengths(base: DataFrame) -> DataFrame:
    """Adds dom/oploc/opscope lengths with NULL text counted as the placeholder."""
    return base.withColumns(
        {
            "opscope_len": char_length("opscope", MISSING_TEXT),
            "oploc_len": char_length("oploc", MISSING_TEXT),
            "dom_len": char_length("dom", MISSING_TEXT),
        }
    )


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """For twelve categories, how many companies share each company's value."""
    base = with_lengths(_base(spark, root)).select("id", *COUNTED)
    return encode.value_counts(base, COUNTED)


CATEGORY_COUNTS_SQL = (
    "WITH b AS (SELECT *, length(coalesce(opscope, '暂无')) AS opscope_len, "
    "length(coalesce(oploc, '暂无')) AS oploc_len FROM base_info)\nSELECT id, "
    + ", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN count(*) OVER (PARTITION BY {c}) END AS {c}_COUNT" for c in COUNTED
    )
    + " FROM b"
)


def collapsed_codes(base: DataFrame, min_count: int = 10) -> DataFrame:
    """Rare values collapsed to the sentinel, four text columns coded by first
    appearance in stored order. Needs ``_file`` and ``_row``."""
    staged = with_lengths(base).select("id", "_file", "_row", *COUNTED)
    coded = encode.counts_collapse_codes(staged, COUNTED, stored_order(), FIRST_APPEARANCE_CODED, min_count=min_count, whole=False)
    out = [F.col("oplocdistrict")] + [F.col(c).cast("long").alias(c) for c in COUNTED[1:]]
    return coded.select("id", *out)


def rare_collapse_factorize(spark: SparkSession, root: str) -> DataFrame:
    """Rare category values collapsed to -1, then four text columns coded by first appearance."""
    return collapsed_codes(_base(spark, root, stored=True))


def _rare_sql() -> str:
    text_cols = {"oplocdistrict", "industryphy", "dom", "oploc", "opform"}
    collapsed = []
    for c in COUNTED:
        sentinel = "'-1'" if c in text_cols else "-1"
        collapsed.append(f"CASE WHEN count(*) OVER (PARTITION BY {c}) < 10 AND {c} IS NOT NULL THEN {sentinel} ELSE {c} END AS {c}")
    codes = []
    for c in FIRST_APPEARANCE_CODED:
        codes.append(
            f"{c}_codes AS (SELECT v, row_number() OVER (ORDER BY first_rn) - 1 AS code FROM "
            f"(SELECT {c} AS v, min(rn) AS first_rn FROM r WHERE {c} IS NOT NULL GROUP BY {c}))"
        )
    select = []
    for c in COUNTED:
        if c in FIRST_APPEARANCE_CODED:
            select.append(f"CAST(coalesce((SELECT code FROM {c}_codes WHERE v = r.{c}), -1) AS BIGINT) AS {c}")
        elif c == "oplocdistrict":
            select.append(c)
        else:
            select.append(f"CAST({c} AS BIGINT) AS {c}")
    return (
        "WITH b AS (SELECT *, row_number() OVER () AS rn, length(coalesce(opscope, '暂无')) AS opscope_len, "
        "length(coalesce(oploc, '暂无')) AS oploc_len FROM base_info),\n"
        "r AS (SELECT id, rn, " + ", ".join(collapsed) + " FROM b),\n"
        + ",\n".join(codes)
        + "\nSELECT id, " + ", ".join(select) + " FROM r"
    )


RARE_COLLAPSE_FACTORIZE_SQL = _rare_sql()

LABEL_ENCODED = (
    "oplocdistrict", "industryphy", "industryco", "dom", "enttype", "enttypeitem", "state",
    "orgid", "jobid", "opform", "enttypeminu", "protype", "oploc", "enttypegb",
)


def sorted_label_codes(base: DataFrame) -> DataFrame:
    """Fourteen columns coded by the sorted order of their distinct values
    (opform NULL read as '0'; NULL sorts last)."""
    staged = base.select("id", *LABEL_ENCODED).withColumn("opform", F.coalesce("opform", F.lit("0")))
    coded = encode.sorted_codes(staged, LABEL_ENCODED)
    return coded.select("id", *[F.col(c).cast("int").alias(c) for c in LABEL_ENCODED])


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen company columns coded by the sorted order of their values."""
    return sorted_label_codes(_base(spark, root))


def _label_encode_sql() -> str:
    parts = []
    for c in LABEL_ENCODED:
        v = "coalesce(opform, '0')" if c == "opform" else c
        parts.append(f"CAST(dense_rank() OVER (ORDER BY {v} ASC NULLS LAST) - 1 AS INTEGER) AS {c}")
    return "SELECT id, " + ", ".join(parts) + " FROM base_info"


LABEL_ENCODE_SQL = _label_encode_sql()

CROSSED = (
    "oplocdistrict", "enttype", "state", "adbusign", "townsign",
    "regtype", "opform", "enttypegb", "dom_len", "oploc_len",
)


def crosses(base: DataFrame, sep: str = "") -> DataFrame:
    """Each of ten columns crossed with the industry letter as text
    (canonical opform; lengths NULL for NULL text)."""
    staged = base.withColumns(
        {
            "opform": opform_canonical(),
            "dom_len": char_length("dom"),
            "oploc_len": char_length("oploc"),
        }
    )
    return staged.select(
        "id", *[cross(c, "industryphy", sep=sep).alias(f"cross_{c}_industryphy") for c in CROSSED]
    )


def cross_features(spark: SparkSession, root: str) -> DataFrame:
    """Ten company columns crossed with the industry letter as concatenated text."""
    return crosses(_base(spark, root))


def _cross_sql_terms() -> dict[str, str]:
    canon = (
        "CASE WHEN opform = '01' THEN '01-以个人财产出资' "
        "WHEN opform = '02' THEN '02-以家庭共有财产作为个人出资' ELSE opform END"
    )
    expr = {c: f"CAST({c} AS VARCHAR)" for c in CROSSED}
    expr["opform"] = canon
    expr["dom_len"] = "CAST(length(dom) AS VARCHAR)"
    expr["oploc_len"] = "CAST(length(oploc) AS VARCHAR)"
    return {
        c: f"coalesce({e}, 'nan') || coalesce(industryphy, 'nan')" for c, e in expr.items()
    }


CROSS_FEATURES_SQL = "SELECT id, " + ", ".join(
    f"{e} AS cross_{c}_industryphy" for c, e in _cross_sql_terms().items()
) + " FROM base_info"


def cross_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    crossed = crosses(_base(spark, root))
    names = [f"cross_{c}_industryphy" for c in CROSSED]
    counted = encode.distinct_encode(crossed, names, key="id", whole=False)
    return counted.select("id", *[f"{n}_unique" for n in names])


def distinct_encode(spark: SparkSession, root: str) -> DataFrame:
    """For each industry cross, distinct companies sharing a company's cross value."""
    return cross_distinct_counts(spark, root)


DISTINCT_ENCODE_SQL = (
    "WITH c AS (SELECT id, "
    + ", ".join(f"{e} AS x{i}" for i, e in enumerate(_cross_sql_terms().values()))
    + " FROM base_info),\n"
    + ",\n".join(f"d{i} AS (SELECT x{i} AS v, count(DISTINCT id) AS n FROM c GROUP BY x{i})" for i in range(len(CROSSED)))
    + "\nSELECT c.id, "
    + ", ".join(f"d{i}.n AS cross_{c}_industryphy_unique" for i, c in enumerate(CROSSED))
    + " FROM c "
    + " ".join(f"LEFT JOIN d{i} ON d{i}.v = c.x{i}" for i in range(len(CROSSED)))
)

TARGET_ENCODED = (
    "oplocdistrict", "industryphy", "enttype", "state", "adbusign", "townsign",
    "regtype", "opform", "enttypegb", "dom_len", "oploc_len",
)


def target_encoding_input(base: DataFrame, labels: DataFrame) -> DataFrame:
    staged = base.withColumns(
        {
            "opform": opform_canonical(),
            "dom_len": char_length("dom"),
            "oploc_len": char_length("oploc"),
        }
    ).select("id", *TARGET_ENCODED)
    return staged.join(labels.select("id", "label"), "id", "left")


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Eleven categories replaced by a sigmoid-smoothed label mean over all labelled companies."""
    staged = target_encoding_input(_base(spark, root), read_table(spark, root, "entprise_info"))
    encoded = encode.target_encode(staged, TARGET_ENCODED, label="label", whole=False)
    return encoded.select("id", *[f"te_{c}" for c in TARGET_ENCODED])


def out_of_fold_target_encode(
    spark: SparkSession, root: str, k: int = 5, seed: int = 2020
) -> DataFrame:
    """Smoothed label means where a labelled company's value comes only from other folds."""
    labels = read_table(spark, root, "entprise_info")
    folds = stratified_folds(labels, k=k, seed=seed).select("id", "fold")
    staged = target_encoding_input(_base(spark, root), labels).join(folds, "id", "left")
    encoded = encode.target_encode(staged, TARGET_ENCODED, label="label", fold="fold", whole=False)
    return encoded.join(folds, "id", "left").select("id", *[f"te_{c}" for c in TARGET_ENCODED], "fold")


def _target_encode_sql() -> str:
    canon = (
        "CASE WHEN opform = '01' THEN '01-以个人财产出资' "
        "WHEN opform = '02' THEN '02-以家庭共有财产作为个人出资' ELSE opform END"
    )
    exprs = {c: c for c in TARGET_ENCODED}
    exprs.update({"opform": canon, "dom_len": "length(dom)", "oploc_len": "length(oploc)"})
    cols = ", ".join(f"{e} AS {c}" for c, e in exprs.items())
    stats, sel, joins = [], [], []
    for i, c in enumerate(TARGET_ENCODED):
        stats.append(
            f"s{i} AS (SELECT {c} AS v, count(*) AS n, avg(label) AS m FROM t WHERE label IS NOT NULL GROUP BY {c})"
        )
        w = f"(1 / (1 + exp(-(s{i}.n - 1))))"
        sel.append(
            f"CASE WHEN s{i}.n > 1 THEN {w} * s{i}.m + (1 - {w}) * p.prior ELSE p.prior END AS te_{c}"
        )
        joins.append(f"LEFT JOIN s{i} ON s{i}.v IS NOT DISTINCT FROM t.{c}")
    return (
        f"WITH t AS (SELECT b.id, {cols}, e.label FROM base_info b LEFT JOIN entprise_info e ON b.id = e.id),\n"
        "p AS (SELECT avg(label) AS prior FROM entprise_info),\n"
        + ",\n".join(stats)
        + "\nSELECT t.id, " + ", ".join(sel) + "\nFROM t CROSS JOIN p\n" + "\n".join(joins)
    )


TARGET_ENCODE_SQL = _target_encode_sql()

MISSING_RATE_FIELDS = (
    "enttypeitem", "empnum", "compform", "venind", "enttypeminu", "reccap", "opform_len", "date_gap",
)


def missing_rates(base: DataFrame) -> DataFrame:
    """Per industry, companies missing each field and their share, on each company."""
    staged = base.select(
        "id",
        "industryphy",
        *MISSING_RATE_FIELDS[:6],
        char_length("opform").alias("opform_len"),
        (F.year(parse_datetime("opto")) - F.year(parse_datetime("opfrom"))).alias("date_gap"),
    )
    aggs = [F.count(F.lit(1)).alias("_size")]
    for c in MISSING_RATE_FIELDS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_m_{c}"))
    per_industry = staged.groupBy(F.col("industryphy").alias("_ind")).agg(*aggs)
    cols = []
    for c in MISSING_RATE_FIELDS:
        missing = F.nullif(F.col(f"_m_{c}"), F.lit(0))
        cols += [
            missing.cast("long").alias(f"{c}_industryphy_count"),
            (missing / F.col("_size")).alias(f"{c}_industryphy_rate"),
        ]
    joined = staged.select("id", "industryphy").join(
        per_industry, F.col("industryphy").eqNullSafe(F.col("_ind")), "left"
    )
    return joined.select("id", *cols)


def group_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per industry, missing counts and shares of eight fields, copied to each company."""
    return missing_rates(_base(spark, root))


def _missing_rate_sql() -> str:
    parts = []
    for c in MISSING_RATE_FIELDS:
        cnt = f"nullif(count_if({c} IS NULL) OVER (PARTITION BY industryphy), 0)"
        parts.append(f"CAST({cnt} AS BIGINT) AS {c}_industryphy_count")
        parts.append(f"{cnt} / count(*) OVER (PARTITION BY industryphy) AS {c}_industryphy_rate")
    return (
        f"WITH t AS (SELECT id, industryphy, enttypeitem, empnum, compform, venind, enttypeminu, reccap, "
        f"length(opform) AS opform_len, year({_TS.format(c='opto')}) - year({_TS.format(c='opfrom')}) AS date_gap "
        f"FROM base_info)\nSELECT id, " + ", ".join(parts) + " FROM t"
    )


GROUP_MISSING_RATE_SQL = _missing_rate_sql()
