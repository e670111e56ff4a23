"""Plan checks: feature jobs stay inside the JVM and read only what they use."""

from __future__ import annotations

import contextlib
import io

import pytest

from entrisk.operators import encode
from entrisk.plans import children, company, features, reports
from entrisk.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def encoded_matrix(spark, root):
    return features.encoded_matrix(Tables(spark, root))


@pytest.mark.parametrize(
    "job",
    [features.multi_table_features, encoded_matrix, company.target_encode, company.category_counts],
    ids=lambda j: j.__name__,
)
def test_no_python_in_feature_plans(spark, root, job):
    plan = plan_text(job(spark, root))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scan_reads_only_used_columns_and_pushes_filters(spark, root):
    plan = plan_text(children.tax_features(spark, root))
    assert "ReadSchema: struct<id:string,TAX_CATEGORIES:string,TAX_ITEMS:string,TAXATION_BASIS:double,TAX_AMOUNT:double>" in plan
    f1 = plan_text(reports.binary_f1(spark, root))
    assert "EqualTo(split,train)" in f1


@pytest.mark.parametrize(
    "job",
    [company.category_counts, company.target_encode, company.out_of_fold_target_encode, company.distinct_encode,
     company.rare_collapse_factorize],
    ids=lambda j: j.__name__,
)
def test_encoders_scan_the_company_table_once_after_the_fit(spark, root, job):
    plan = plan_text(job(spark, root))
    assert len([line for line in plan.splitlines() if line.startswith("Location") and "base_info" in line]) == 1


def test_child_blocks_aggregate_before_the_shuffle(spark, root):
    for job in (children.change_features, children.tax_features, children.news_features):
        plan = plan_text(job(spark, root))
        assert "partial_count" in plan, job.__name__


def test_change_values_meet_before_a_task_gathers_them(spark, root):
    tree = plan_text(children.change_features(spark, root)).split("(1) Scan")[0]
    assert "Aggregate" in tree and "Aggregate" not in tree[tree.rindex("Exchange"):]


def test_a_change_is_sent_as_one_row(spark, root):
    tree = plan_text(children.change_features(spark, root)).split("(1) Scan")[0]
    assert tree[: tree.index("Generate")].count("Exchange") == 1  # rows per field first appear where a company's changes have met


def test_sorted_codes_gather_values_from_partitions_of_bounded_size(spark, monkeypatch):
    seen, rank = [], encode.global_rank
    monkeypatch.setattr(encode, "global_rank", lambda df, *rest, **more: seen.append(plan_text(df)) or rank(df, *rest, **more))
    table = spark.createDataFrame([("a", "x"), ("b", None), ("c", "w")], "id string, code string")
    assert {r.id: r.code for r in encode.sorted_codes(table, ["code"]).collect()} == {"a": 1, "b": 2, "c": 0}
    assert "REBALANCE" in seen[0]


def test_columns_with_few_values_are_looked_up_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(encode, "FEW_VALUES", 3)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the mapping were large
    try:
        table = spark.createDataFrame([(str(i), i % 2, i if i else None) for i in range(20)], "id string, few int, many int")
        counts = encode.value_counts(table, ["few", "many"])
        plan = plan_text(counts)
        assert {r.id: (r.few_COUNT, r.many_COUNT) for r in counts.collect()} == {str(i): (10, 1 if i else None) for i in range(20)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
