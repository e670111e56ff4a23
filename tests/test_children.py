"""Child-table blocks against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from entrisk.plans import children as ch
from tests.compare import assert_frames_equal

CASES = [
    (ch.news_features, ch.NEWS_FEATURES_SQL, ["id"], 1e-9),
    (ch.tax_features, ch.TAX_FEATURES_SQL, ["id"], 1e-9),
    (ch.change_features, ch.CHANGE_FEATURES_SQL, ["id"], 1e-9),
    (ch.annual_report_extremes, ch.ANNUAL_REPORT_EXTREMES_SQL, ["id"], 1e-9),
    (ch.annual_report_stats, ch.ANNUAL_REPORT_STATS_SQL, ["id"], 1e-7),
    (ch.group_skew, ch.GROUP_SKEW_SQL, ["id"], 1e-5),
    (ch.annual_funds_pivot, ch.ANNUAL_FUNDS_PIVOT_SQL, ["id"], 1e-9),
    (ch.last_report_values, ch.LAST_REPORT_VALUES_SQL, ["id"], 1e-9),
    (ch.annual_state_cross, ch.ANNUAL_STATE_CROSS_SQL, ["id"], 1e-9),
    (ch.other_info_features, ch.OTHER_INFO_FEATURES_SQL, ["id"], 1e-9),
    (ch.tax_day_of_month_gap, ch.TAX_DAY_OF_MONTH_GAP_SQL, None, 1e-9),
]


@pytest.mark.parametrize("job,sql,key,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, root, job, sql, key, rel):
    got = job(spark, root).toPandas()
    want = duck.execute(sql).df()
    assert_frames_equal(got, want, key, rel=rel, abs_=1e-6)


def test_approx_change_diversity_within_bounds(spark, root):
    exact = ch.change_features(spark, root).toPandas().set_index("id").sort_index()
    approx = ch.approx_change_diversity(spark, root).toPandas().set_index("id").sort_index()
    assert list(exact.index) == list(approx.index)
    assert (exact["changeinfo_bgxmdm_COUNT"] == approx["changeinfo_bgxmdm_COUNT"]).all()
    for c in [c for c in exact.columns if c.endswith("_NUNIQUE")]:
        e, a = exact[c], approx[c]
        small = e < 20
        assert ((a - e).abs()[small] <= 1).all(), c
        assert (((a - e).abs() / e.clip(lower=1))[~small] <= 0.05).all(), c
        assert ((a >= 1) == (e >= 1)).all(), c


def test_sketched_counts_are_right_for_few_values_and_stay_small(spark):
    rows = [("a", 1, "", None, 20200101), ("a", 1, "x", None, 20200101), ("a", None, None, None, 20200101), ("b", 2, "", None, 7)]
    change = spark.createDataFrame(rows, "id string, bgxmdm long, bgq string, bgh string, bgrq long")
    got = {r["id"]: tuple(r)[1:] for r in ch.change_block_approx(change).collect()}
    assert got == {"a": (2, 1, 2, 0, 1), "b": (1, 1, 1, 0, 1)}
    plan = ch.change_block_approx(change)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan


def test_companies_with_many_changes_count_alike(spark):
    rows = [(f"c{i % 5 * (i % 3)}", i % 4 or None, str(i % 7), None if i % 2 else "", 20200101000000 + i % 3 * 10**10) for i in range(200)]
    change = spark.createDataFrame(rows + [(None, None, None, "x", None)] * 3, "id string, bgxmdm long, bgq string, bgh string, bgrq long")
    want = {}
    for key in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == key]
        kinds = [{x for x in (r[k] for r in mine) if x is not None} for k in (1, 2, 3, 4)]
        want[key] = (sum(r[1] is not None for r in mine), *map(len, kinds))
    want[None] = (0, 0, 0, 1, 0)
    for many in (0, 20, 1000):
        assert {r["id"]: tuple(r)[1:] for r in ch.change_block(change, many).collect()} == want
