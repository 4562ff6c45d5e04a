"""The dashboard cube, the results known at each month's end, and the account of delivered rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import cube, gold_history, jobs
from strata.plans import deliveries as D
from strata.plans import reference_sql as R
from tests.conftest import assert_same_rows, duck, folder


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_cube_equals_plain_grouping_and_estimates_students(spark, name):
    found = jobs.dashboard_cube(spark, folder(name)).collect()
    expected = duck(folder(name)).execute(R.DASHBOARD_CUBE_SQL).fetchall()
    at = 1 + len(cube.DIMENSIONS) + 1
    assert_same_rows([r[:at] + r[at + 1 :] for r in map(tuple, found)], [r[:at] + r[at + 1 :] for r in expected])
    students = {r[:7]: r[at] for r in expected}
    assert all(abs(r.students - students[tuple(r)[:7]]) <= 0.1 * students[tuple(r)[:7]] for r in found)
    assert len({r.split_by for r in found}) == 64


def test_a_reader_of_one_split_opens_only_its_folder(spark, tmp_path):
    path = str(tmp_path / "cube")
    silver = D.silver_current(jobs.responses(spark, folder("sf0.001")), jobs.deliveries(spark, folder("sf0.001")))
    cube.write_cube(silver, path)
    for split in ("", "school_id,term"):
        one = cube.read_cube(spark, path).where(F.col("split_by") == split)
        folders = {r[0].rsplit("/", 2)[-2] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}
        plan = one._jdf.queryExecution().executedPlan().toString()
        assert len(folders) == 64 and "PartitionFilters: [(coalesce(split_by" in plan
        assert one.agg(F.sum("rows")).first()[0] == silver.count()
    cube.write_cube(silver.limit(0), path)
    assert cube.read_cube(spark, path).count() == 0


def test_months_in_which_a_file_counts(spark):
    """A newer version that arrives first, one that arrives in the same month, and a tie."""

    def day(month: int, at: int = 5):
        return dt.datetime(2024, month, at)

    rows = [
        (1, 1, "2023-fall", 1, day(1)), (2, 1, "2023-fall", 2, day(4)),
        (3, 2, "2023-fall", 1, day(3)), (4, 2, "2023-fall", 2, day(2)),
        (5, 3, "2023-fall", 1, day(2)), (6, 3, "2023-fall", 2, day(2, 28)),
        (7, 4, "2023-fall", 1, day(1)), (8, 4, "2023-fall", 1, day(3)),
    ]
    deliveries = spark.createDataFrame(rows, "delivery_id long, school_id long, term string, version int, delivered_at timestamp")
    found = {r.delivery_id: (r.since.month, r.until and r.until.month) for r in gold_history.counting_months(deliveries).collect()}
    assert found == {1: (1, 4), 2: (4, None), 4: (2, None), 6: (2, None), 7: (1, 3), 8: (3, None)}


def test_later_deliveries_leave_earlier_months_as_they_were(spark):
    responses, lines, deliveries = (t(spark, folder("odd")) for t in (jobs.responses, jobs.lines, jobs.deliveries))
    every = gold_history.gold_results_history(responses, lines, deliveries)
    early = gold_history.gold_results_history(responses, lines, deliveries.where("delivered_at < '2024-06-01'"))
    known = early.collect()
    last = max(r.month for r in known)
    assert_same_rows(known, every.where(F.col("month") <= F.lit(last)).collect())
    assert gold_history.gold_results_history(responses, lines, deliveries.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_ledger_adds_up(spark, name):
    ledger = jobs.delivery_ledger(spark, folder(name))
    assert ledger.where("received != unlisted + repeated + superseded + excluded + current").count() == 0
    typed = ledger.join(jobs.deliveries(spark, folder(name)).where("landing = 'typed'"), "file_name", "left_semi")
    assert typed.agg(F.sum("current")).first()[0] == jobs.silver_current(spark, folder(name)).count()


def test_ledger_of_unlisted_files_and_files_without_rows(spark):
    responses, lines, deliveries = (t(spark, folder("odd")) for t in (jobs.responses, jobs.lines, jobs.deliveries))
    header = spark.createDataFrame([("empty.csv", 1, "header"), ("empty.csv", 2, "  ")], "file_name string, line_no long, line string")
    found = D.delivery_ledger(responses, deliveries.where("delivery_id % 2 = 0"), lines.unionByName(header))
    unlisted = deliveries.where("delivery_id % 2 = 1").select("file_name")
    assert found.join(unlisted, "file_name", "left_semi").where("received != unlisted").count() == 0
    assert found.join(unlisted, "file_name", "left_anti").where("unlisted != 0").count() == 0
    assert [tuple(r) for r in found.where("file_name = 'empty.csv'").collect()] == [("empty.csv", 0, 0, 0, 0, 0, 0)]
