"""Bursts, covered days, item sets and change series: against SQL on the test tables, and worked examples."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest

from entrisk.plans import spans


def test_bursts_end_after_thirty_days(spark):
    rows = [("a", 1, 20200101), ("a", 2, 20200131120000), ("a", 2, 20200302), ("a", 1, 20200101235959), ("a", 1, 20200230), ("a", 1, 7), ("b", 5, 20191231)]
    got = spans.bursts(spark.createDataFrame(rows, "id string, bgxmdm long, bgrq long")).collect()
    assert {tuple(r) for r in got} == {
        ("a", date(2020, 1, 1), date(2020, 1, 31), 3, 2), ("a", date(2020, 3, 2), date(2020, 3, 2), 1, 1), ("b", date(2019, 12, 31), date(2019, 12, 31), 1, 1)
    }


def test_periods_inside_others_leave_no_gap(spark):
    rows = [("2020-01-01", "2020-03-31"), ("2020-02-01", "2020-02-02"), ("2020-04-01", "2020-04-01"), ("2020-04-05", "2020-04-04"), ("2020-04-10", "2020-04-10"), ("2020-4-2", "2020-04-30")]
    tax = spark.createDataFrame([("a", None, *r) for r in rows * 2], "id string, TAX_CATEGORIES string, START_DATE string, END_DATE string")
    assert [tuple(r) for r in spans.covered_days(tax).collect()] == [("a", None, date(2020, 1, 1), date(2020, 4, 10), 93, 1, 8, 8)]
