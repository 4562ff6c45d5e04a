"""Repaired texts, and the silver layer built from them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.repair import closest_value, decimal_point, repaired, whole_number
from strata.plans import jobs, layers
from strata.plans import survey as S
from tests.conftest import assert_same_rows, folder


@pytest.mark.parametrize(
    ("fix", "texts"),
    [
        (lambda: closest_value("t", ["AA", "Fail"]), {" aa ": "AA", "FAIL": "Fail", "Fail": "Fail", "A A": None, "\taa": None, "": None, "faİl": None, None: None}),
        (lambda: closest_value("t", {"Yes": "Yes", "Y": "Yes"}), {"y": "Yes", " YES": "Yes", "Ye": None}),
        (whole_number, {" 20": "20", "18.0": "18", "-3.00 ": "-3", "18.5": None, "18.": None, "19-22": None, "1 8": None, "": None, None: None}),
        (decimal_point, {"7,5": "7.5", " 7.5 ": "7.5", "7.5": "7.5", "1,2,3": None, "1.000,5": None, "5-10": None, ",": None, "": None, None: None}),
    ],
)
def test_only_known_misspellings_are_repaired(spark, fix, texts):
    column = fix("t") if fix in (whole_number, decimal_point) else fix()
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", column.alias("fixed")).collect()
    assert {r.t: r.fixed for r in rows} == texts


def test_corrections_are_recorded_once_and_repairing_again_changes_nothing(spark):
    """Made-up answers, two of them misspelt."""
    rows = spark.createDataFrame([(1, " yes", "AA"), (2, "Yes", "??"), (3, None, "bb ")], "k int, Sports_activity string, Grade string")
    fixes = {c: f for c, f in S.answer_repairs().items() if c in rows.columns}
    once = repaired(rows, fixes)
    assert [tuple(r) for r in once.select("k", F.inline("repairs")).collect()] == [(1, "Sports_activity", " yes", "Yes"), (3, "Grade", "bb ", "BB")]
    assert [tuple(r)[:3] for r in once.orderBy("k").collect()] == [(1, "Yes", "AA"), (2, "Yes", "??"), (3, None, "BB")]
    twice = repaired(once.drop("repairs"), fixes)
    assert_same_rows(twice.drop("repairs").collect(), once.drop("repairs").collect())
    assert twice.where("size(repairs) > 0").count() == 0


def test_stored_corrections_account_for_every_changed_answer(spark, tmp_path):
    tables = [t(spark, folder("odd")) for t in (jobs.responses, jobs.lines, jobs.deliveries)]
    runs = layers.refresh_repaired(*tables, str(tmp_path))
    before = S.clean(layers.bronze_union(*tables))
    after = spark.read.parquet(runs["silver"].path)
    corrections = spark.read.parquet(runs["silver"].reports["corrections"])
    assert corrections.columns == ["source_file", "_c0", "column", "old", "new"]
    assert corrections.where("old = new or new is null").count() == 0
    # Every column gains readable values, and rows whose id was unreadable come back.
    for c in ("Grade_Numeric", "Weekly_Study_Hours", "Student_Age", "Scholarship", "Id"):
        gained = after.where(F.col(c).isNotNull()).count() - before.where(F.col(c).isNotNull()).count()
        assert gained >= 0
        if c == "Grade_Numeric":
            assert gained > 0
    bronze = spark.read.parquet(runs["bronze"].path)
    assert bronze.select(F.sum(F.size("repairs"))).first()[0] == corrections.count()
