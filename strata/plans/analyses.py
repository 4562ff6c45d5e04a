"""Analyses of the silver survey rows.

Each function takes the silver DataFrame (see ``survey.clean``) and returns a
lazy result. Grouped results are small, so sorting or numbering them after the
aggregation costs nothing at any input size; the scan-side work is one pass
with partial aggregation before a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import pearson, pearson_of_sums, rate_percent
from strata.functions.terms import previous_term, term_index
from strata.operators import cleaning, measures, reporting
from strata.operators.marks import distinct_rows
from strata.plans import survey as S

HOURS = "Weekly_Study_Hours"
GRADE = "Grade_Numeric"


def hours_by_scholarship(silver: DataFrame) -> DataFrame:
    """Mean weekly study hours for each standard scholarship tier, by tier."""
    tiers = cleaning.filter_in(silver, "Scholarship", S.STANDARD_TIERS)
    return reporting.sort_by_key(measures.group_mean(tiers, "Scholarship", HOURS, "average_study_hours"), "Scholarship")


def hours_by_any_scholarship(silver: DataFrame) -> DataFrame:
    """Mean weekly study hours for every non-zero scholarship, off-tier values included."""
    some = cleaning.filter_not_equal(silver, "Scholarship", 0.0)
    return measures.group_mean(some, "Scholarship", HOURS, "avg_study_hours")


def studying_pairs(silver: DataFrame) -> DataFrame:
    """Rows of students who report studying (hours above 0) and have a numeric grade."""
    return cleaning.filter_valid_pairs(silver, HOURS, GRADE)


def hours_by_grade(silver: DataFrame) -> DataFrame:
    """Mean study hours per numeric grade among students who report studying."""
    means = measures.group_mean(studying_pairs(silver), GRADE, HOURS, "avg_study_hours")
    return reporting.sort_by_key(means, GRADE)


def hours_grade_correlation(silver: DataFrame) -> DataFrame:
    """Pairs and Pearson correlation of hours and grade among students who study."""
    return measures.pearson_corr(studying_pairs(silver), HOURS, GRADE)


def hours_grade_correlation_unfiltered(silver: DataFrame) -> DataFrame:
    """Pairs and Pearson correlation over every complete (hours, grade) pair."""
    return measures.pearson_corr(silver, HOURS, GRADE)


def grade_by_project_work(silver: DataFrame) -> DataFrame:
    """Mean numeric grade per project-work answer as stored, NULL first."""
    return reporting.sort_by_key(measures.group_mean(silver, "Project_work", GRADE, "avg_grade"), "Project_work")


def sports_high_performance(silver: DataFrame, key=("Sports_activity",)) -> DataFrame:
    """Students, high performers and their rounded percentage per sports answer."""
    return measures.conditional_rate(
        silver,
        list(key),
        S.is_high_performer(GRADE),
        count_out="student_count",
        hit_out="high_performers",
        rate_out="high_performance_rate",
    )


def grade_by_age_band(silver: DataFrame) -> DataFrame:
    """Mean numeric grade per age band to two decimals, ordered by label text."""
    banded = silver.withColumn("Student_Age_Group", S.age_band("Student_Age"))
    means = measures.group_mean_rounded(banded, "Student_Age_Group", GRADE, "avg_grade", 2)
    return reporting.sort_by_key(means, "Student_Age_Group")


def grade_by_age_band_per_term(silver: DataFrame) -> DataFrame:
    """Rows and mean grade (two decimals, half up) per term and age band."""
    banded = silver.withColumn("Student_Age_Group", S.age_band("Student_Age"))
    return banded.groupBy("term", "Student_Age_Group").agg(
        F.count(F.lit(1)).alias("rows"), F.round(F.avg(GRADE), 2).alias("avg_grade")
    )


def series_scholarship(silver: DataFrame) -> DataFrame:
    """Bar series of mean hours per scholarship tier, labelled to one decimal."""
    return reporting.series(
        hours_by_scholarship(silver), [F.col("Scholarship").asc()], "Scholarship", "average_study_hours", with_label=True
    )


def series_study_time(silver: DataFrame) -> DataFrame:
    """Line series of mean hours per numeric grade, labelled to one decimal."""
    return reporting.series(hours_by_grade(silver), [F.col(GRADE).asc()], GRADE, "avg_study_hours", with_label=True)


def series_project_work(silver: DataFrame) -> DataFrame:
    """Bar series of mean grade per project-work answer (NULL first), unlabelled."""
    return reporting.series(
        grade_by_project_work(silver), [F.col("Project_work").asc_nulls_first()], "Project_work", "avg_grade"
    )


def series_sports(silver: DataFrame) -> DataFrame:
    """Bar series of the high-performance rate per sports answer (NULL first), unlabelled."""
    return reporting.series(
        sports_high_performance(silver),
        [F.col("Sports_activity").asc_nulls_first()],
        "Sports_activity",
        "high_performance_rate",
    )


def complete_rows(silver: DataFrame) -> DataFrame:
    """Silver rows with age, scholarship, hours and grade all present."""
    return cleaning.drop_null_rows(silver, ["Student_Age", "Scholarship", HOURS, GRADE])


def scholarship_tier_counts(silver: DataFrame) -> DataFrame:
    """Rows and distinct students per parsed scholarship value, off-tier and unreadable (NULL) ones included."""
    return silver.groupBy("Scholarship").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Id").alias("students")
    )


def grade_by_scholarship(silver: DataFrame) -> DataFrame:
    """Rows and mean numeric grade per parsed scholarship value."""
    return silver.groupBy("Scholarship").agg(F.count(F.lit(1)).alias("rows"), F.avg(GRADE).alias("avg_grade"))


def study_hours_distribution(silver: DataFrame) -> DataFrame:
    """n, mean, median, min and max of the stored hours."""
    return measures.distribution_summary(silver, HOURS).select(
        "n", "mean", "median", F.col(f"min_{HOURS}").alias("min_hours"), F.col(f"max_{HOURS}").alias("max_hours")
    )


def study_hours_histogram(silver: DataFrame) -> DataFrame:
    """Twelve 2.5-hour bins from 0; negatives go to bin 1 and 30 or more to bin 12."""
    return measures.fixed_histogram(silver, HOURS, 2.5, 12)


def hours_percentiles_by_grade(silver: DataFrame) -> DataFrame:
    """Exact quartiles of study hours (linear interpolation) per numeric grade."""
    rows = silver.where(F.col(GRADE).isNotNull())
    return measures.exact_percentiles(rows, GRADE, HOURS, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def hours_by_scholarship_per_school(silver: DataFrame) -> DataFrame:
    """Rows and mean study hours per school, term and standard scholarship tier."""
    tiers = cleaning.filter_in(silver, "Scholarship", S.STANDARD_TIERS)
    return tiers.groupBy("school_id", "term", "Scholarship").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(HOURS).alias("average_study_hours")
    )


def sports_high_performance_per_school(silver: DataFrame) -> DataFrame:
    """Students, high performers and their rounded rate per school and sports answer."""
    return sports_high_performance(silver, key=("school_id", "Sports_activity"))


def grade_distribution_per_school(silver: DataFrame) -> DataFrame:
    """Share of each grade value as sent, per school and term.

    The per-school-term totals are summed from the grouped counts and joined
    back on the keys, so however many distinct grade texts a school sends,
    they never have to meet in one task.
    """
    keys = ["school_id", "term"]
    counts = silver.groupBy(*keys, "Grade").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy(*keys).agg(F.sum("rows").alias("_total"))
    return counts.join(totals, keys).select(*keys, "Grade", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def _studying_only(col: str):
    """``col`` on rows with hours above 0 and a grade, else NULL (for pair statistics)."""
    ok = (F.col(HOURS) > 0) & F.col(GRADE).isNotNull()
    return F.when(ok, F.col(col))


def school_term_scorecard(silver: DataFrame) -> DataFrame:
    """One row per school and term: rows, students, mean grade, high-performance
    rate, mean hours and the hours-grade correlation among students who study.

    Students are counted apart from the figures, so that the sums behind these
    are kept per school and term and not per student."""
    group = ["school_id", "term"]
    students = distinct_rows(silver.select(*group, "Id").dropna(subset=["Id"])).groupBy(*group).agg(F.count(F.lit(1)).alias("students"))
    figures = silver.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(GRADE).alias("mean_grade"),
        rate_percent(F.count_if(F.coalesce(S.is_high_performer(GRADE), F.lit(False))), F.count(F.lit(1))).alias(
            "high_performance_rate"
        ),
        F.avg(HOURS).alias("mean_hours"),
        pearson(_studying_only(HOURS), _studying_only(GRADE)).alias("correlation"),
    )
    s = students.select(F.col("school_id").alias("_school"), F.col("term").alias("_term"), "students")
    same = F.col("school_id").eqNullSafe(F.col("_school")) & F.col("term").eqNullSafe(F.col("_term"))
    names = ["mean_grade", "high_performance_rate", "mean_hours", "correlation"]
    return figures.join(s, same, "left").select(*group, "rows", F.coalesce("students", F.lit(0)).alias("students"), *names)


def correlation_per_school(silver: DataFrame) -> DataFrame:
    """Pairs and hours-grade correlation per school among students who study."""
    return measures.pearson_corr(studying_pairs(silver), HOURS, GRADE, key="school_id")


def grade_by_factor(silver: DataFrame, factors=tuple(S.SILVER_FACTORS)) -> DataFrame:
    """Grades across the answers of every factor, in one long table.

    Each row is unpivoted into one (factor, answer) row per factor and
    aggregated in the same stage, so the table is scanned once.
    """
    pairs = ", ".join(f"'{f}', `{f}`" for f in factors)
    long = silver.select(F.expr(f"stack({len(factors)}, {pairs}) AS (factor, answer)"), GRADE)
    hits = F.count_if(F.coalesce(S.is_high_performer(GRADE), F.lit(False)))
    return long.groupBy("factor", "answer").agg(
        F.count(F.lit(1)).alias("student_count"),
        hits.alias("high_performers"),
        rate_percent(hits, F.count(F.lit(1))).alias("high_performance_rate"),
        F.avg(GRADE).alias("avg_grade"),
    )


def attendance_grade_crosstab(silver: DataFrame) -> DataFrame:
    """Attendance answers against grades 0 to 8 and NULL, one column per grade."""
    counts = [F.count_if(F.col(GRADE) == g).alias(f"g{g}") for g in range(9)]
    return silver.groupBy("Attendance").agg(
        *counts, F.count_if(F.col(GRADE).isNull()).alias("g_null"), F.count(F.lit(1)).alias("rows")
    )


def top_schools_by_high_performance(silver: DataFrame, n: int = 10, min_rows: int = 100) -> DataFrame:
    """The n schools with the highest unrounded high-performer share, ties by smaller id."""
    rates = measures.conditional_rate(
        silver,
        "school_id",
        S.is_high_performer(GRADE),
        count_out="student_count",
        hit_out="high_performers",
        rate_out="high_performance_rate",
        scale=None,
    ).where(F.col("student_count") >= min_rows)
    order = [F.col("high_performance_rate").desc(), F.col("school_id").asc()]
    ranked = reporting.preview_rows(rates, order, n, position="rank")
    return ranked.select("rank", "school_id", "student_count", "high_performers", "high_performance_rate")


def term_over_term_grade_change(silver: DataFrame) -> DataFrame:
    """Each school's mean grade per term against the calendar term just before."""
    per_term = silver.groupBy("school_id", "term").agg(F.avg(GRADE).alias("mean_grade"))
    prev = per_term.select(
        F.col("school_id").alias("_s"), F.col("term").alias("_t"), F.col("mean_grade").alias("previous_mean_grade")
    )
    cur = per_term.withColumn("previous_term", previous_term("term"))
    joined = cur.join(
        prev, (cur["school_id"] == prev["_s"]) & (cur["previous_term"] == prev["_t"]), "left"
    )
    return joined.select(
        "school_id",
        "term",
        "mean_grade",
        "previous_term",
        "previous_mean_grade",
        (F.col("mean_grade") - F.col("previous_mean_grade")).alias("change"),
    )


def student_grade_change(silver: DataFrame) -> DataFrame:
    """Each student's term grade against their previous graded term.

    Rows are first reduced to one per student and term, so the window over a
    student holds at most one row per term.
    """
    per_term = (
        silver.groupBy("Id", "term")
        .agg(F.avg(GRADE).alias("term_grade"))
        .where(F.col("term_grade").isNotNull())
        .withColumn("_ti", term_index("term"))
    )
    w = Window.partitionBy("Id").orderBy("_ti")
    return (
        per_term.select(
            "Id",
            "term",
            F.lag("term").over(w).alias("previous_term"),
            "term_grade",
            F.lag("term_grade").over(w).alias("previous_grade"),
        )
        .where(F.col("previous_term").isNotNull())
        .withColumn("change", F.col("term_grade") - F.col("previous_grade"))
    )


def approx_grade_median_per_school(silver: DataFrame) -> DataFrame:
    """Graded rows and an approximate median grade per school (quantile sketch, rank error at most n / 10000)."""
    graded = silver.where(F.col(GRADE).isNotNull())
    return graded.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("graded_rows"),
        F.percentile_approx(F.col(GRADE), 0.5, 10000).cast("int").alias("median_grade"),
    )


def approx_hours_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate deciles and quartiles of study hours (quantile sketch, rank error at most n / 10000)."""
    return measures.approx_percentiles(silver, HOURS, [0.1, 0.25, 0.5, 0.75, 0.9], ["p10", "p25", "p50", "p75", "p90"])


def scholarship_hours_test(silver: DataFrame) -> DataFrame:
    """Do scholarship holders study a different number of hours? Welch's t-test.

    Two groups of silver rows with hours: scholarship above 0 ('scholarship')
    and exactly 0 ('none'); rows with an unreadable scholarship are left out.
    One row: each group's size, mean and sample variance, the difference of
    means (scholarship minus none), Welch's t statistic and its degrees of
    freedom. Each group is one partial aggregate, so the test is one pass.
    """
    rows = silver.where(F.col(HOURS).isNotNull() & F.col("Scholarship").isNotNull())
    side = F.when(F.col("Scholarship") > 0, F.lit(1)).when(F.col("Scholarship") == 0, F.lit(0))
    g = rows.where(side.isNotNull()).agg(
        *[
            agg
            for k, name in ((1, "scholarship"), (0, "none"))
            for agg in (
                F.count_if(side == k).alias(f"n_{name}"),
                F.avg(F.when(side == k, F.col(HOURS))).alias(f"mean_{name}"),
                F.var_samp(F.when(side == k, F.col(HOURS))).alias(f"var_{name}"),
            )
        ]
    )
    se2_s = F.col("var_scholarship") / F.col("n_scholarship")
    se2_n = F.col("var_none") / F.col("n_none")
    se2 = se2_s + se2_n
    df = F.pow(se2, 2) / (F.pow(se2_s, 2) / (F.col("n_scholarship") - 1) + F.pow(se2_n, 2) / (F.col("n_none") - 1))
    diff = F.col("mean_scholarship") - F.col("mean_none")
    ok = (F.col("n_scholarship") >= 2) & (F.col("n_none") >= 2) & (se2 > 0)
    return g.select(
        "n_scholarship",
        "mean_scholarship",
        "var_scholarship",
        "n_none",
        "mean_none",
        "var_none",
        diff.alias("mean_difference"),
        F.when(ok, diff / F.sqrt(se2)).alias("t_statistic"),
        F.when(ok, df).alias("degrees_of_freedom"),
    )


# Grouping keys of the one-pass summary, in grouping_id bit order (first key = highest bit).
SUMMARY_KEYS = ["Scholarship", GRADE, "Project_work", "Sports_activity", "Student_Age_Group"]


def _set_id(key: str | None) -> int:
    """grouping_id of the grouping set holding only ``key`` (None: the grand total)."""
    n = len(SUMMARY_KEYS)
    full = (1 << n) - 1
    if key is None:
        return full
    return full - (1 << (n - 1 - SUMMARY_KEYS.index(key)))


def summary_pass(silver: DataFrame) -> DataFrame:
    """Every measure behind the published results, in one scan.

    The rows are first reduced to counts and sums per combination of all
    keys; these few rows, not the silver rows, are then added up per
    scholarship value, grade, project-work answer, sports answer, age band
    and for the grand total. The result is small (one row per group) and
    worth caching when several results are taken from it.
    """
    hours, grade = F.col(HOURS).cast("double"), F.col(GRADE).cast("double")
    pair = hours.isNotNull() & grade.isNotNull()
    pairs = {"all": pair, "studying": pair & (hours > 0)}
    sums = {
        "rows": F.count(F.lit(1)),
        "high": F.count_if(F.coalesce(S.is_high_performer(GRADE), F.lit(False))),
        "n_hours": F.count(hours),
        "hours": F.sum(hours),
        "n_grade": F.count(grade),
        "grade": F.sum(grade),
    }
    for name, of in pairs.items():
        sums[f"pairs_{name}"] = F.count_if(of)
        for part, value in {"x": hours, "y": grade, "xx": hours * hours, "yy": grade * grade, "xy": hours * grade}.items():
            sums[f"{part}_{name}"] = F.sum(F.when(of, value))
    combined = silver.withColumn("Student_Age_Group", S.age_band("Student_Age")).groupBy(*SUMMARY_KEYS).agg(*[v.alias(k) for k, v in sums.items()])
    groups = combined.groupingSets([[k] for k in SUMMARY_KEYS] + [[]], *SUMMARY_KEYS).agg(
        F.grouping_id().alias("_set"), *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in sums]
    )

    def correlation(name: str) -> Column:
        return pearson_of_sums(*[F.col(f"{part}_{name}") for part in ("pairs", "x", "y", "xx", "yy", "xy")])

    return groups.select(
        *SUMMARY_KEYS,
        "_set",
        "rows",
        "high",
        F.try_divide("hours", "n_hours").alias("avg_hours"),
        F.try_divide("x_studying", "pairs_studying").alias("avg_hours_studying"),
        F.try_divide("grade", "n_grade").alias("avg_grade"),
        "pairs_studying",
        correlation("studying").alias("corr_studying"),
        "pairs_all",
        correlation("all").alias("corr_all"),
    )


def summary_members(name: str):
    """The rows of ``summary_pass`` that make up the result ``name``."""

    def of(key: str | None):
        return F.col("_set") == F.lit(_set_id(key))

    return {
        "hours_by_scholarship": of("Scholarship") & F.col("Scholarship").isin(S.STANDARD_TIERS),
        "hours_by_grade": of(GRADE) & F.col(GRADE).isNotNull() & (F.col("pairs_studying") > 0),
        "grade_by_project_work": of("Project_work"),
        "sports_high_performance": of("Sports_activity"),
        "grade_by_age_band": of("Student_Age_Group"),
        "hours_grade_correlation": of(None),
        "hours_by_any_scholarship": of("Scholarship") & (F.col("Scholarship") != 0),
        "hours_grade_correlation_unfiltered": of(None),
    }[name]


def results_from_summary(summary: DataFrame) -> dict[str, DataFrame]:
    """The published analyses, each a filter and projection of ``summary_pass``."""

    def of(name: str) -> DataFrame:
        return summary.where(summary_members(name))

    return {
        "hours_by_scholarship": reporting.sort_by_key(
            of("hours_by_scholarship").select("Scholarship", F.col("avg_hours").alias("average_study_hours")),
            "Scholarship",
        ),
        "hours_by_grade": reporting.sort_by_key(
            of("hours_by_grade").select(GRADE, F.col("avg_hours_studying").alias("avg_study_hours")),
            GRADE,
        ),
        "grade_by_project_work": reporting.sort_by_key(
            of("grade_by_project_work").select("Project_work", "avg_grade"), "Project_work"
        ),
        "sports_high_performance": of("sports_high_performance").select(
            "Sports_activity",
            F.col("rows").alias("student_count"),
            F.col("high").alias("high_performers"),
            rate_percent("high", "rows").alias("high_performance_rate"),
        ),
        "grade_by_age_band": reporting.sort_by_key(
            of("grade_by_age_band").select("Student_Age_Group", F.round("avg_grade", 2).alias("avg_grade")),
            "Student_Age_Group",
        ),
        "hours_grade_correlation": of("hours_grade_correlation").select(
            F.col("pairs_studying").alias("pairs"), F.col("corr_studying").alias("correlation")
        ),
        "hours_by_any_scholarship": of("hours_by_any_scholarship").select(
            "Scholarship", F.col("avg_hours").alias("avg_study_hours")
        ),
        "hours_grade_correlation_unfiltered": of("hours_grade_correlation_unfiltered").select(
            F.col("pairs_all").alias("pairs"), F.col("corr_all").alias("correlation")
        ),
    }
