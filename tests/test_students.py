"""Regression against a plain solver, and analyses that follow students between terms."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.regression import least_squares
from strata.plans import jobs, models, students
from strata.plans import survey as S
from tests.conftest import assert_same_rows, folder


def fitted(spark, rows, names):
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in ["y", *names]))
    return least_squares(df, F.col("y"), {n: F.col(n) for n in names})


def test_least_squares_equals_a_plain_solver(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(1000, 3, 60), rng.integers(0, 2, 60), rng.normal(0, 0.01, 60)])
    y = 4 - 0.5 * x[:, 0] + 2 * x[:, 1] + 30 * x[:, 2] + rng.normal(0, 1, 60)
    rows = [(float(a), *map(float, b)) for a, b in zip(y, x)]
    fit = fitted(spark, [*rows, (1.0, None, 1.0, 1.0), (None, 1.0, 1.0, 1.0)], ["a", "b", "c"])
    full = np.column_stack([np.ones(60), x])
    effects, (residual,), *_ = np.linalg.lstsq(full, y, rcond=None)
    errors = np.sqrt(residual / 56 * np.diag(np.linalg.inv(full.T @ full)))
    assert fit.rows == 60
    assert np.allclose(list(fit.effects.values()), effects, rtol=1e-6) and np.allclose(list(fit.errors.values()), errors, rtol=1e-6)


@pytest.mark.parametrize(
    "rows",
    [[], [(1.0, 2.0, 3.0)] * 5, [(float(k), float(k), 2.0 * k + 1) for k in range(9)], [(float(k), 7.3, float(k * k)) for k in range(9)], [(1.0, 0.0, 1.0), (2.0, 1.0, 0.0)]],
)
def test_factors_that_follow_from_others_have_no_effect(spark, rows):
    fit = fitted(spark, rows, ["a", "b"])
    assert fit.rows == len(rows) and set(fit.effects.values()) == set(fit.errors.values()) == {None}


def test_as_many_rows_as_coefficients_have_no_errors(spark):
    fit = fitted(spark, [(1.0, 0.0, 0.0), (3.0, 1.0, 0.0), (6.0, 0.0, 1.0)], ["a", "b"])
    assert np.allclose(list(fit.effects.values()), [1, 2, 5]) and set(fit.errors.values()) == {None}


def test_adjusted_effects_of_made_up_students(spark):
    """Grades made from hours, project work and attendance: each effect is found, the others are none."""
    rng, rows = random.Random(4), []
    for k in range(300):
        hours, project, attendance = rng.choice([0.0, 2.5, 5.0]), rng.choice(["Yes", "No"]), rng.choice(["Never", "Sometimes", "Always"])
        grade = int(hours / 2.5) + 2 * (project == "Yes") + ["Never", "Sometimes", "Always"].index(attendance)
        flags = [rng.choice(["Yes", "No"]) for _ in range(3)]
        rows.append((k, rng.choice([16, 20, 25, None]), rng.choice([0.0, 0.5]), flags[0], flags[1], hours, attendance, flags[2], project, grade))
    rows += [(900, 20, 0.5, "yes", "No", 5.0, "Always", "No", "Yes", 0), (901, 20, 0.5, "Yes", "No", 5.0, "Always", "No", "Yes", None)]
    columns = "Id int, Student_Age int, Scholarship double, Additional_Work string, Sports_activity string, Weekly_Study_Hours double, Attendance string, Listening_in_Class string, Project_work string, Grade_Numeric int"
    found = {r.factor: r for r in students.adjusted_grade_effects(spark.createDataFrame(rows, columns)).collect()}
    assert len(found) == 10 and {r.rows for r in found.values()} == {300}
    expected = {"Weekly_Study_Hours": 0.4, "Project_work": 2.0, "Attendance": 1.0}
    for name, r in found.items():
        assert abs(r.effect - expected.get(name, 0)) < 1e-6 and r.std_error < 1e-6


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_habit_changes_equal_a_plain_count(spark, name):
    root, changes, by_student = folder(name), defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in jobs.silver_current(spark, root).collect():
        by_student[r.Id][r.term].append(r)
    for terms in by_student.values():
        single = [rows[0] for term, rows in sorted(terms.items(), key=lambda t: (t[0][:4], t[0][5:] == "fall")) if len(rows) == 1 and rows[0].Grade_Numeric is not None]
        for then, now in zip(single, single[1:]):
            for factor in S.SILVER_FACTORS:
                changes[factor, then[factor], now[factor]].append(now.Grade_Numeric - then.Grade_Numeric)
    found = jobs.grade_change_by_habit_change(spark, root)
    assert_same_rows(found.collect(), [(*key, len(v), sum(v) / len(v)) for key, v in changes.items()])
    assert found.groupBy("factor").agg(F.sum("comparisons").alias("n")).select("n").distinct().count() == 1


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_forecast_beats_the_mean_and_ignores_the_newest_term(spark, name):
    silver = jobs.silver_rows(spark, folder(name))
    found = students.next_term_grade_forecast(silver).toPandas().set_index("Id").sort_index()
    (newest,) = set(found.term)
    earlier = silver.where(F.col("term") != newest)
    mean = earlier.groupBy("Id", "term").agg(F.avg("Grade_Numeric").alias("g")).agg(F.avg("g")).first()[0]
    graded = found[found.actual.notna()]
    assert found.predicted.notna().all() and len(graded) > 0
    assert ((graded.predicted - graded.actual) ** 2).mean() ** 0.5 <= 0.9 * ((mean - graded.actual) ** 2).mean() ** 0.5
    both = silver.where(F.col("term") == newest).select("Id").intersect(earlier.select("Id"))
    assert both.count() == len(found)
    other = silver.withColumns(
        {c: F.when(F.col("term") == newest, F.lit(v).cast(silver.schema[c].dataType)).otherwise(F.col(c)) for c, v in (("Grade_Numeric", 1), ("Weekly_Study_Hours", 99.0), ("Attendance", None))}
    )
    changed = students.next_term_grade_forecast(other).toPandas().set_index("Id").sort_index()
    assert np.allclose(changed.predicted, found.predicted) and (changed.actual == 1).all()


def test_forecast_without_earlier_terms_to_learn_from(spark):
    silver = jobs.silver_rows(spark, folder("sf0.001"))
    assert students.next_term_grade_forecast(silver.where("term = '2024-fall'")).count() == 0
    assert students.next_term_grade_forecast(silver.limit(0)).count() == 0
    two = students.next_term_grade_forecast(silver.where("term in ('2024-fall', '2025-spring')"))
    assert two.count() > 0 and two.where("predicted is null").count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_imputed_hours_of_held_out_students(spark, name):
    silver = jobs.silver_rows(spark, folder(name))
    found = models.hours_imputation_accuracy(silver)
    expected = silver.where("Id % 2 != 0 and Weekly_Study_Hours is not null")
    keys = ["delivery_id", "loaded_at", "Id", "term"]
    assert_same_rows(found.select(*keys, "actual").collect(), expected.select(*keys, "Weekly_Study_Hours").collect())
    report = models.hours_imputation_report(silver).first()
    assert report.rows == expected.count() and report.mean_absolute_error <= 0.9 * report.error_of_the_mean
    # Other hours of the held-out students change no imputed value.
    hidden = silver.withColumn("Weekly_Study_Hours", F.when(F.col("Id") % 2 != 0, F.col("Weekly_Study_Hours") * 0 + 40).otherwise(F.col("Weekly_Study_Hours")))
    assert_same_rows(models.hours_imputation_accuracy(hidden).select(*keys, "imputed").collect(), found.select(*keys, "imputed").collect(), tol=1e-6)
