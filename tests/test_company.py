"""Company-table derivations and encodings against their DuckDB statements."""

from __future__ import annotations

import pytest

from entrisk.plans import company as co
from entrisk.plans import profile as pr
from tests.compare import assert_frames_equal

CASES = [
    (co.labeled_split, co.LABELED_SPLIT_SQL, ["id"]),
    (co.opform_recode, co.OPFORM_RECODE_SQL, ["id"]),
    (co.district_prefix_flags, co.DISTRICT_PREFIX_FLAGS_SQL, ["id"]),
    (co.headcount_features, co.HEADCOUNT_FEATURES_SQL, ["id"]),
    (co.text_length_features, co.TEXT_LENGTH_FEATURES_SQL, ["id"]),
    (co.opscope_item_count, co.OPSCOPE_ITEM_COUNT_SQL, ["id"]),
    (co.operating_period_days, co.OPERATING_PERIOD_DAYS_SQL, ["id"]),
    (co.operating_date_parts, co.OPERATING_DATE_PARTS_SQL, ["id"]),
    (co.bucket_exact_values, co.BUCKET_EXACT_VALUES_SQL, ["id"]),
    (co.keyword_class, co.KEYWORD_CLASS_SQL, ["id"]),
    (co.strip_boilerplate, co.STRIP_BOILERPLATE_SQL, ["id"]),
    (co.log1p_features, co.LOG1P_FEATURES_SQL, ["id"]),
    (co.pairwise_features, co.PAIRWISE_FEATURES_SQL, ["id"]),
    (co.ratio_features, co.RATIO_FEATURES_SQL, ["id"]),
    (co.category_counts, co.CATEGORY_COUNTS_SQL, ["id"]),
    (co.rare_collapse_factorize, co.RARE_COLLAPSE_FACTORIZE_SQL, ["id"]),
    (co.label_encode, co.LABEL_ENCODE_SQL, ["id"]),
    (co.cross_features, co.CROSS_FEATURES_SQL, ["id"]),
    (co.distinct_encode, co.DISTINCT_ENCODE_SQL, ["id"]),
    (co.target_encode, co.TARGET_ENCODE_SQL, ["id"]),
    (co.group_missing_rate, co.GROUP_MISSING_RATE_SQL, ["id"]),
    (pr.null_profile, pr.NULL_PROFILE_SQL, ["table_name", "column_name"]),
    (pr.drop_sparse_columns, pr.DROP_SPARSE_COLUMNS_SQL, ["table_name", "column_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, root, job, sql, key):
    got = job(spark, root).toPandas()
    want = duck.execute(sql).df()
    assert_frames_equal(got, want, key, rel=1e-9, abs_=1e-9)


def test_write_without_sparse_columns(spark, root, scratch_dir):
    sparse = pr.drop_sparse_columns(spark, root)
    pr.write_without_sparse(spark, root, scratch_dir, sparse)
    dropped = {t: [r["column_name"] for r in sparse.collect() if r["table_name"] == t] for t in pr.PROFILED_TABLES}
    assert "ptbusscope" in dropped["base_info"]
    back = spark.read.parquet(f"{scratch_dir}/base_info.parquet")
    assert not set(dropped["base_info"]) & set(back.columns)
    assert back.count() == spark.read.parquet(f"{root}/base_info.parquet").count()


def test_days_to_latest_start_ignore_the_process_time_zone(spark, root, monkeypatch):
    import time

    from entrisk.plans import company

    expected = {tuple(r) for r in company.operating_period_days(spark, root).collect()}
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    try:
        got = {tuple(r) for r in company.operating_period_days(spark, root).collect()}
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == expected and min(r[2] for r in got if r[2] is not None) == 0
