"""Analyses that follow students or hold their other answers equal."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.codes import code_map
from strata.functions.terms import term_index
from strata.operators.models import FeatureSpec, feature_frame, feature_names, fit_on, linear_score, numeric_means, with_features
from strata.operators.regression import least_squares
from strata.plans import survey as S

GRADE = "Grade_Numeric"
HOURS = "Weekly_Study_Hours"


def adjusted_grade_effects(silver: DataFrame) -> DataFrame:
    """How much each factor goes with a higher or lower grade when all others are held equal.

    Least squares of the grade on scholarship, hours, the yes/no answers (1
    and 0), attendance (0 to 2) and the outer age bands against the middle one.
    Answers that aren't coded exactly so are missing, and rows that miss one
    are left out. Effects are NULL where a factor follows from the others, and
    standard errors also where there are no more rows than coefficients.
    """
    factors = {"Scholarship": F.col("Scholarship"), HOURS: F.col(HOURS)}
    factors |= {c: code_map(c, S.YES_NO) for c in ("Additional_Work", "Sports_activity", "Listening_in_Class", "Project_work")}
    factors["Attendance"] = code_map("Attendance", S.ATTENDANCE_CODES)
    factors |= {label: (S.age_band() == label).cast("int") for label in ("Below 18", "Above 22")}
    fit = least_squares(silver, F.col(GRADE), factors)
    rows = [(name, fit.effects[name], fit.errors[name], fit.rows) for name in fit.effects]
    return silver.sparkSession.createDataFrame(rows, "factor string, effect double, std_error double, rows bigint")


def term_pairs(silver: DataFrame, columns: list[str]) -> DataFrame:
    """Each student's row of a term as ``now``, beside that of their latest earlier term as ``then``.

    A student's term counts if it has exactly one row, and that a grade. Both
    structs hold ``columns`` and the grade.
    """
    single = silver.groupBy("Id", "term").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(GRADE, *columns)).alias("now"))
    single = single.where((F.col("n") == 1) & F.col(f"now.{GRADE}").isNotNull())
    before = F.lag("now").over(Window.partitionBy("Id").orderBy(term_index("term")))
    return single.select("term", "now", before.alias("then")).where("then is not null")


def grade_change_by_habit_change(silver: DataFrame) -> DataFrame:
    """Does a student's grade move when they take up or drop a habit between terms?

    Each student's term is compared with the latest earlier one (see
    ``term_pairs``): per factor, answer then and answer now, the number of
    comparisons and the mean change of grade. Unchanged answers are the yardstick.
    """
    pairs = term_pairs(silver, S.SILVER_FACTORS)
    each = ", ".join(f"'{f}', then.`{f}`, now.`{f}`" for f in S.SILVER_FACTORS)
    change = (F.col(f"now.{GRADE}") - F.col(f"then.{GRADE}")).alias("change")
    long = pairs.select(F.expr(f"stack({len(S.SILVER_FACTORS)}, {each}) AS (factor, previous_answer, answer)"), change)
    return long.groupBy("factor", "previous_answer", "answer").agg(F.count(F.lit(1)).alias("comparisons"), F.avg("change").alias("mean_grade_change"))


def school_value_added(silver: DataFrame) -> DataFrame:
    """How far a school's grades lie above or below what its students' earlier grades lead one to expect.

    A grade is expected to be the mean of all students, at any school, who had
    the same earlier grade and are graded in the same term; the gain is what
    lies above it. Students are counted by school, term and both grades first,
    so everything after that works on at most 81 rows per school and term. The
    standard error is NULL for a single comparison.
    """
    pairs = term_pairs(silver, ["school_id"])
    seen = [F.col("now.school_id").alias("school_id"), "term", F.col(f"then.{GRADE}").alias("earlier"), F.col(f"now.{GRADE}").alias("grade")]
    cells = pairs.groupBy(*seen).agg(F.count(F.lit(1)).alias("n"))
    expected = cells.groupBy("term", "earlier").agg((F.sum(F.col("grade") * F.col("n")) / F.sum("n")).alias("expected"))
    gains = cells.join(expected, ["term", "earlier"]).withColumn("gain", F.col("grade") - F.col("expected"))
    # Deviations from the school's own mean, not a difference of large sums, so that equal gains have no spread.
    school = Window.partitionBy("school_id")
    gains = gains.withColumn("mean", F.sum(F.col("gain") * F.col("n")).over(school) / F.sum("n").over(school))
    n = F.sum("n")
    spread = F.sum(F.col("n") * F.pow(F.col("gain") - F.col("mean"), F.lit(2)))
    return gains.groupBy("school_id").agg(
        n.alias("comparisons"),
        (F.sum(F.col("grade") * F.col("n")) / n).alias("mean_grade"),
        F.first("mean").alias("value_added"),
        F.when(n > 1, F.sqrt(spread / F.nullif(n - 1, F.lit(0)) / n)).alias("std_error"),
    )


#: What is known of a student before a term: the grades so far, and the latest earlier answers.
HISTORY = FeatureSpec(
    numeric=["mean_grade", "last_grade", "hours", "Scholarship"],
    categorical={"Attendance": list(S.ATTENDANCE_CODES), "Listening_in_Class": list(S.YES_NO), "Project_work": list(S.YES_NO)},
)


def next_term_grade_forecast(silver: DataFrame) -> DataFrame:
    """Forecast each student's grade in the newest term from their earlier terms.

    A linear model of a term's grade on the student's history before that term
    is fitted on the terms before the newest one, then applied to the history
    before the newest. Nothing of the newest term enters a prediction. Students
    without a graded earlier term get the model's answer for missing grades,
    and all get 0 where no earlier term has a history to learn from.
    """
    latest = F.struct("Scholarship", "Attendance", "Listening_in_Class", "Project_work")
    terms = silver.groupBy("Id", "term").agg(F.avg(GRADE).alias("grade"), F.avg(HOURS).alias("hours"), F.min(latest).alias("answers"))
    terms = terms.withColumn("at", term_index("term"))
    newest = silver.agg(F.max(term_index("term"))).first()[0]
    by_term = Window.partitionBy("Id").orderBy("at")
    earlier = by_term.rowsBetween(Window.unboundedPreceding, -1)
    history = terms.select(
        "Id",
        "term",
        "at",
        "grade",
        F.lag("at").over(by_term).alias("before"),
        F.avg("grade").over(earlier).alias("mean_grade"),
        F.last("grade", ignorenulls=True).over(earlier).alias("last_grade"),
        F.avg("hours").over(earlier).alias("hours"),
        F.lag("answers").over(by_term).alias("answers"),
    ).where("before is not null")
    history = history.select("Id", "term", "at", F.col("grade").alias("actual"), "mean_grade", "last_grade", "hours", "answers.*")
    past = history.where((F.col("at") < F.lit(newest)) & F.col("actual").isNotNull())
    now = history.where(F.col("at") == F.lit(newest))
    past = past.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        means = numeric_means(past, HISTORY.numeric)
        model = None
        if not past.isEmpty():
            model = fit_on(with_features(past, HISTORY, means, ["actual"]), LinearRegression(regParam=1e-3, labelCol="actual"))
    finally:
        past.unpersist()
    scored = feature_frame(now, HISTORY, means, ["Id", "term", "actual"])
    if model is None:
        return scored.select("Id", "term", "actual", F.lit(0.0).alias("predicted"))
    return scored.select("Id", "term", "actual", linear_score(feature_names(scored), model.coefficients.toArray(), model.intercept).alias("predicted"))
