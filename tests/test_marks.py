"""Only rows that may have a copy or a counterpart are brought together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import history
from strata.operators.marks import distinct_rows, marked, maybe_repeated, row_hash
from strata.plans import jobs
from tests.conftest import assert_same_rows, folder


def test_repeated_keys_are_marked_and_nearly_all_others_are_not(spark):
    rows = spark.range(20_000).select((F.col("id") % 19_990).alias("a"), F.lit(None).cast("string").alias("b"))
    split = maybe_repeated(rows, ["a", "b"])
    assert split.where("a < 10 and _marked").count() == 20
    assert split.where("a >= 10 and _marked").count() < 20


def test_hash_tells_nulls_apart(spark):
    rows = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert rows.select(row_hash(["a", "b"])).distinct().count() == 2


def test_every_place_of_the_bitmap_is_found(spark):
    rows = spark.range(5_000)
    wanted = rows.where("id % 2 = 0").select(row_hash(["id"]).alias("hash"))
    assert marked(rows, ["id"], wanted).where("id % 2 = 0 and not _marked").isEmpty()


def test_distinct_rows_keep_one_of_each(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (1, "x"), (None, None)], "a int, b string")
    assert_same_rows(distinct_rows(rows).collect(), [(1, None), (1, "x"), (None, None)])


def test_rows_stored_once_are_not_grouped_with_copies(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 4, "b"), (2, 9, "c")], "k int, at int, v string")
    found = history.earliest_copy(rows, ["k"], "at")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "getbit" in plan
    assert_same_rows(found.collect(), [(1, 4, "b"), (2, 9, "c")])


@pytest.mark.parametrize(
    "name", ["duplicate_student_ids", "duplicate_responses", "school_term_counts", "school_term_scorecard", "school_term_scorecard_current", "silver_current"]
)
def test_searches_for_copies_group_hashes_first(spark, name):
    found = getattr(jobs, name)(spark, folder("sf0.001"))
    assert "getbit" in found._jdf.queryExecution().optimizedPlan().toString()
