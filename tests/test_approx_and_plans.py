"""Approximate results within their error bounds, and the shape of the physical plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from tests.conftest import folder


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request):
    return folder(request.param)


def _rank_ok(values_sorted: list[float], got: float, target_rank: int, slack: float) -> bool:
    """Some 1-based rank occupied by ``got`` lies within ``slack`` of ``target_rank``."""
    ranks = [i + 1 for i, v in enumerate(values_sorted) if v == got]
    return any(abs(r - target_rank) <= slack for r in ranks)


def test_distinct_students_within_ten_percent(spark, root):
    exact = {
        r["school_id"]: r["n"]
        for r in jobs.responses(spark, root).groupBy("school_id").agg(F.count_distinct("Id").alias("n")).collect()
    }
    got = {r["school_id"]: r["students_estimate"] for r in jobs.approx_distinct_students_per_school(spark, root).collect()}
    assert set(got) == set(exact)
    for school, n in exact.items():
        assert abs(got[school] - n) <= 0.1 * n


def test_hours_quantiles_within_rank_error(spark, root):
    hours = sorted(r[0] for r in jobs.silver_rows(spark, root).where(F.col("Weekly_Study_Hours").isNotNull()).select("Weekly_Study_Hours").collect())
    n = len(hours)
    row = jobs.approx_hours_quantiles(spark, root).first()
    for name, p in [("p10", 10), ("p25", 25), ("p50", 50), ("p75", 75), ("p90", 90)]:
        assert _rank_ok(hours, row[name], math.ceil(p * n / 100), 0.01 * n), name


def test_grade_median_per_school_within_rank_error(spark, root):
    silver = jobs.silver_rows(spark, root).where(F.col("Grade_Numeric").isNotNull())
    grades = {}
    for r in silver.select("school_id", "Grade_Numeric").collect():
        grades.setdefault(r[0], []).append(r[1])
    out = jobs.approx_grade_median_per_school(spark, root).collect()
    assert {r["school_id"] for r in out} == set(grades)
    for r in out:
        vals = sorted(grades[r["school_id"]])
        assert r["graded_rows"] == len(vals)
        assert _rank_ok(vals, r["median_grade"], math.ceil(len(vals) / 2), 0.01 * len(vals))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analysis_reads_few_columns_with_pushed_filters(spark):
    plan = _plan(jobs.hours_by_scholarship(spark, folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(Id), Not(In(Id, [5113,5127]))]" in plan
    assert "ReadSchema: struct<Id:bigint,Scholarship:string,Weekly_Study_Hours:double>" in plan


@pytest.mark.parametrize(
    "name",
    ["hours_by_scholarship", "grade_by_factor", "category_value_counts", "redelivery_diff", "bronze_ingest_csv",
     "csv_malformed_lines", "high_performer_classifier", "school_term_scorecard", "dedupe_responses"],
)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, folder("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_unpivot_reads_the_table_once(spark):
    """The totals branch reuses the counting shuffle instead of rescanning the table."""
    df = jobs.category_value_counts(spark, folder("sf0.001"))
    df.collect()
    assert "ReusedExchange" in _plan(df)
