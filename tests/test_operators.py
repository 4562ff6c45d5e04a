"""Operators on small tables built here, including odd rows."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from strata.functions import band, one_decimal_label, parse_percent, previous_term, term_index
from strata.operators import cleaning, history, measures, quality, reporting
from strata.plans import analyses as A
from strata.plans import survey as S
from tests.conftest import assert_same_rows


def test_hours_by_scholarship_tiers(spark):
    rows = [(0.0, 40), (0.25, 3), (0.25, 4), (0.25, None), (0.5, 12), (0.75, 7), (0.75, 8), (1.0, 2), (1.5, 90), (None, 6)]
    df = spark.createDataFrame(rows, "Scholarship double, Weekly_Study_Hours bigint")
    out = A.hours_by_scholarship(df).collect()
    assert [tuple(r) for r in out] == [(0.25, 3.5), (0.5, 12.0), (0.75, 7.5), (1.0, 2.0)]


def test_any_scholarship_skips_null_hours(spark):
    rows = [(0.1, 2), (0.1, 6), (0.5, None), (0.5, 9), (1.5, 1), (0.0, 30), (None, 11)]
    df = spark.createDataFrame(rows, "Scholarship double, Weekly_Study_Hours bigint")
    out = {r[0]: r[1] for r in A.hours_by_any_scholarship(df).collect()}
    assert out == {0.1: 4.0, 0.5: 9.0, 1.5: 1.0}


def test_hours_by_grade_and_correlations(spark):
    """Hours that are twice the grade, then one idle student who breaks the line."""
    rows = [(2 * g, g) for g in (1, 2, 3, 5)] + [(0, 8), (None, 4), (6, None)]
    df = spark.createDataFrame(rows, "Weekly_Study_Hours bigint, Grade_Numeric bigint")
    assert [tuple(r) for r in A.hours_by_grade(df).collect()] == [(1, 2.0), (2, 4.0), (3, 6.0), (5, 10.0)]
    (pairs, corr), = A.hours_grade_correlation(df).collect()
    assert pairs == 4 and math.isclose(corr, 1.0, abs_tol=1e-9)
    (pairs, corr), = A.hours_grade_correlation_unfiltered(df).collect()
    xs, ys = [2, 4, 6, 10, 0], [1, 2, 3, 5, 8]
    assert pairs == 5 and math.isclose(corr, statistics.correlation(xs, ys), abs_tol=1e-9)


def test_correlation_guards(spark):
    schema = "x double, y double"
    none = spark.createDataFrame([(1.0, None), (None, 2.0)], schema)
    one = spark.createDataFrame([(1.0, 2.0)], schema)
    flat = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], schema)
    for df in (none, one, flat):
        assert measures.pearson_corr(df, "x", "y").first()["correlation"] is None


def test_project_work_and_sports(spark):
    df = spark.createDataFrame([("No", 1), ("No", 2), ("No", 6), ("Yes", 4), ("Yes", None)], "Project_work string, Grade_Numeric bigint")
    assert [tuple(r) for r in A.grade_by_project_work(df).collect()] == [("No", 3.0), ("Yes", 4.0)]
    answers = {"Yes": [8, 7, 4, 0, None], "No": [3, 1], " yes": [5], None: [None]}
    sports = spark.createDataFrame([(a, g) for a, grades in answers.items() for g in grades], "Sports_activity string, Grade_Numeric bigint")
    got = A.sports_high_performance(sports).collect()
    assert_same_rows(got, [("Yes", 5, 2, 40.0), ("No", 2, 0, 0.0), (" yes", 1, 1, 100.0), (None, 1, 0, 0.0)])


def test_rate_rounds_half_up(spark):
    df = spark.createDataFrame([("a", 5), ("a", 4), ("a", None)], "k string, g int")
    (row,) = measures.conditional_rate(df, "k", F.col("g") >= 5).collect()
    assert (row["rows"], row["hits"], row["rate"]) == (3, 1, 33.33)
    grades = spark.createDataFrame([(1,)] * 199 + [(2,)], "g int").withColumn("k", F.lit("x"))
    (row,) = measures.group_mean_rounded(grades, "k", "g", "m").collect()
    assert row["m"] == 1.01


def test_grade_points_exact_match(spark):
    df = spark.createDataFrame([("AA",), ("Fail",), ("aa",), ("XX",), (" BB",), (None,)], "Grade string")
    assert [r[0] for r in df.select(S.grade_points("Grade")).collect()] == [8, 0, None, None, None, None]


def test_parse_percent(spark):
    vals = ["None", "50%", "50", "150%", "abc", "", None, " 50%", "10%", "n/a", "12.5%", " None"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_percent("s")).collect()]
    assert got == [0.0, 0.5, 0.5, 1.5, None, None, None, 0.5, 0.1, None, 0.125, None]


def test_age_band_puts_null_above(spark):
    df = spark.createDataFrame([(17,), (18,), (22,), (23,), (None,), (99,), (-1,)], "a int")
    got = [r[0] for r in df.select(band("a", S.AGE_BANDS, S.AGE_DEFAULT)).collect()]
    assert got == ["Below 18", "18-22", "18-22", "Above 22", "Above 22", "Above 22", "Below 18"]


def test_age_band_order_is_label_text(spark):
    df = spark.createDataFrame([(17, 4), (19, 6), (30, 2), (None, 8)], "Student_Age int, Grade_Numeric int")
    assert [tuple(r) for r in A.grade_by_age_band(df).collect()] == [("18-22", 6.0), ("Above 22", 5.0), ("Below 18", 4.0)]


def test_exclude_keys_drops_null_ids(spark):
    df = spark.createDataFrame([(5112,), (5113,), (5127,), (None,)], "Id bigint")
    assert [r[0] for r in cleaning.exclude_keys(df, "Id", S.EXCLUDED_IDS).collect()] == [5112]


def test_null_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "a string, b double")
    assert tuple(quality.null_profile(df).first()) == (0, 0)


def test_group_mean_keeps_all_null_group(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 2.0)], "k string, v double")
    assert_same_rows(measures.group_mean(df, "k", "v", "m").collect(), [("a", None), ("b", 2.0)])


def test_table_diff_counts_multiplicity(spark):
    actual = spark.createDataFrame([(1,), (1,), (None,)], "v int")
    expected = spark.createDataFrame([(1,), (None,)], "v int")
    assert [tuple(r) for r in quality.table_diff(actual, expected).collect()] == [("extra", 1)]


def test_one_decimal_label_ties_to_even(spark):
    df = spark.createDataFrame([(12.25,), (4.96,), (0.05,), (None,), (10.0,)], "y double")
    got = [r[0] for r in df.select(one_decimal_label("y")).collect()]
    assert got == [f"{12.25:.1f}", f"{4.96:.1f}", f"{0.05:.1f}", None, "10.0"]


def test_series_positions(spark):
    df = spark.createDataFrame([("Yes", 2.0), (None, 1.0), ("No", 3.0)], "k string, v double")
    got = reporting.series(df, [F.col("k").asc_nulls_first()], "k", "v").collect()
    assert [tuple(r) for r in got] == [(1, None, 1.0), (2, "No", 3.0), (3, "Yes", 2.0)]


def test_terms(spark):
    df = spark.createDataFrame([("2024-spring",), ("2024-fall",), ("2021-fall",)], "t string")
    got = df.select(term_index("t"), previous_term("t")).collect()
    assert [tuple(r) for r in got] == [(4048, "2023-fall"), (4049, "2024-spring"), (4043, "2021-spring")]


def test_earliest_copy_collapses_a_hot_key(spark):
    rows = [("d", "0", 10 + i, "x") for i in range(500)] + [("d", "1", 3, "y"), ("d", "1", 1, "z")]
    df = spark.createDataFrame(rows, "delivery_id string, _c0 string, loaded_at int, v string").repartition(8)
    got = history.earliest_copy(df, ["delivery_id", "_c0"], "loaded_at").collect()
    assert_same_rows(got, [("d", "0", 10, "x"), ("d", "1", 1, "z")])


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert_same_rows(history.upsert(target, source, ["k"]).collect(), [(1, "a"), (2, "B"), (3, "C")])


def test_histogram_clamps_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (2.5,), (29.9,), (30.0,), (168.0,), (None,)], "Weekly_Study_Hours double")
    got = {r["bin"]: r["rows"] for r in A.study_hours_histogram(df).collect()}
    assert len(got) == 12 and got[1] == 2 and got[2] == 1 and got[12] == 3 and got[5] == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_mode(spark, ansi):
    df = spark.createDataFrame([("abc", 1.0, "AA"), ("50%", 2.0, "BB"), ("None", 2.0, "BB")], "Scholarship string, h double, Grade string")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = [tuple(r) for r in df.select(parse_percent("Scholarship"), S.grade_points("Grade")).collect()]
        corr = measures.pearson_corr(df.withColumn("g", F.lit(1.0)), "h", "g").first()["correlation"]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [(None, 8), (0.5, 6), (0.0, 6)]
    assert corr is None


def test_histogram_survives_absurd_values_under_ansi(spark):
    df = spark.createDataFrame([(1e300,), (-1e300,), (5.0,)], "Weekly_Study_Hours double")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        got = {r["bin"]: r["rows"] for r in A.study_hours_histogram(df).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got[1] == 1 and got[12] == 1 and got[3] == 1


def test_bounded_broadcast_only_under_the_bound(spark):
    from strata.operators.joins import bounded_broadcast

    small = spark.range(10)
    big = spark.range(1000)
    facts = spark.range(5000).withColumnRenamed("id", "k")
    hinted = facts.join(bounded_broadcast(small, max_rows=100), facts.k == F.col("id"))
    plain = facts.join(bounded_broadcast(big, max_rows=100), facts.k == F.col("id"))
    assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain_plan = facts.join(bounded_broadcast(big, max_rows=100), facts.k == F.col("id"))
        assert "BroadcastHashJoin" not in plain_plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plain.count() == 1000 and hinted.count() == 10


def test_one_pass_summary_equals_each_analysis(spark):
    import os

    from strata.plans import jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    silver = jobs.silver_rows(spark, root)
    results = A.results_from_summary(A.summary_pass(silver))
    singles = {
        "hours_by_scholarship": A.hours_by_scholarship,
        "hours_by_grade": A.hours_by_grade,
        "grade_by_project_work": A.grade_by_project_work,
        "sports_high_performance": A.sports_high_performance,
        "grade_by_age_band": A.grade_by_age_band,
        "hours_grade_correlation": A.hours_grade_correlation,
        "hours_by_any_scholarship": A.hours_by_any_scholarship,
        "hours_grade_correlation_unfiltered": A.hours_grade_correlation_unfiltered,
    }
    for name, fn in singles.items():
        one = fn(silver)
        assert results[name].columns == one.columns, name
        ordered = name in ("hours_by_scholarship", "hours_by_grade", "grade_by_project_work", "grade_by_age_band")
        assert_same_rows(results[name].collect(), one.collect(), ordered=ordered)


def test_flag_encoding_is_exact(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("yes",), (None,), (" Yes",)], "Sports_activity string")
    got = [r[0] for r in cleaning.encode_ordinal(df, "Sports_activity", S.YES_NO, "n").select("n").collect()]
    assert got == [1, 0, None, None, None]


def test_group_counts_add_up_to_the_rows(spark):
    import os

    from strata.plans import jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    silver = jobs.silver_rows(spark, root)
    n = silver.count()
    assert A.sports_high_performance(silver).agg(F.sum("student_count")).first()[0] == n
    assert A.grade_by_factor(silver).groupBy("factor").agg(F.sum("student_count").alias("s")).where(f"s != {n}").count() == 0
    assert A.attendance_grade_crosstab(silver).agg(F.sum("rows")).first()[0] == n
    assert A.grade_by_age_band_per_term(silver).agg(F.sum("rows")).first()[0] == n
    hours = silver.where(F.col("Weekly_Study_Hours").isNotNull()).count()
    assert A.study_hours_histogram(silver).agg(F.sum("rows")).first()[0] == hours
    assert A.scholarship_tier_counts(silver).agg(F.sum("rows")).first()[0] == n


def test_failing_checks_say_what_they_found(spark):
    df = spark.createDataFrame([(1, "a"), (7, "b"), (7, "c")], "Id int, name string")
    assert quality.check_columns(df, ["Id"], "t", exact=False).first()["passed"]
    for names, exact in ((["Id"], True), (["Id", "age"], False)):
        row = quality.check_columns(df, names, "t", exact=exact).first()
        assert not row["passed"] and row["observed"] == "Id,name"
    row = quality.check_report(df, [quality.forbidden_value_check("Id", [7, 9])]).first()
    assert not row["passed"] and row["observed"] == "2"


def test_table_diff_finds_both_sides(spark):
    ours = spark.createDataFrame([(1,), (1,), (None,)], "a int")
    theirs = spark.createDataFrame([(1,), (2,), (None,), (None,)], "a int")
    assert_same_rows(quality.table_diff(ours, theirs).collect(), [("extra", 1), ("missing", 2), ("missing", None)])
