"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The tables are ``survey_responses`` (typed rows as loaded),
``survey_csv_lines`` (CSV exports as text lines) and ``survey_deliveries``
(one row per delivered file), each stored as ``<root>/<name>.parquet``.
Jobs that write layers put them in a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans import analyses as A
from strata.plans import deliveries as D
from strata.plans import layers as L
from strata.plans import cube, gold_history, models, students
from strata.plans import survey as S
from strata.sources.tables import read_table, work_dir

RESPONSES = "survey_responses"
LINES = "survey_csv_lines"
DELIVERIES = "survey_deliveries"


def responses(spark: SparkSession, root: str) -> DataFrame:
    """The typed survey rows as loaded."""
    return read_table(spark, root, RESPONSES)


def lines(spark: SparkSession, root: str) -> DataFrame:
    """The CSV exports as text lines."""
    return read_table(spark, root, LINES)


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered file."""
    return read_table(spark, root, DELIVERIES)


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """The silver rows computed from the typed rows (lazily; nothing is written)."""
    return S.clean(responses(spark, root))


def current_answers(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Current silver rows with the given survey columns and school and term; only these are shuffled to find the copies."""
    rows = responses(spark, root).select(*D.LINE_KEY, "loaded_at", "school_id", "term", *columns)
    return D.silver_current(rows, deliveries(spark, root))


# --------------------------------------------------------- the five questions


def hours_by_scholarship(spark, root):
    """Does a scholarship affect study time: mean hours per standard tier, by tier."""
    return A.hours_by_scholarship(silver_rows(spark, root))


def hours_by_grade(spark, root):
    """Study time against grade: mean hours per numeric grade among students who study."""
    return A.hours_by_grade(silver_rows(spark, root))


def grade_by_project_work(spark, root):
    """Effect of project work: mean grade per project-work answer, NULL first."""
    return A.grade_by_project_work(silver_rows(spark, root))


def sports_high_performance(spark, root):
    """Influence of sports: students, high performers and their rounded rate per answer."""
    return A.sports_high_performance(silver_rows(spark, root))


def grade_by_age_band(spark, root):
    """Impact of age: mean grade per age band to two decimals, by label."""
    return A.grade_by_age_band(silver_rows(spark, root))


def hours_by_any_scholarship(spark, root):
    """Mean hours for every non-zero scholarship, off-tier values included."""
    return A.hours_by_any_scholarship(silver_rows(spark, root))


def hours_grade_correlation(spark, root):
    """Pairs and Pearson correlation of hours and grade among students who study."""
    return A.hours_grade_correlation(silver_rows(spark, root))


def hours_grade_correlation_unfiltered(spark, root):
    """Pairs and Pearson correlation of hours and grade over every complete pair."""
    return A.hours_grade_correlation_unfiltered(silver_rows(spark, root))


def series_scholarship(spark, root):
    """Chart series of mean hours by scholarship tier, with one-decimal labels."""
    return A.series_scholarship(silver_rows(spark, root))


def series_study_time(spark, root):
    """Chart series of mean hours by grade, with one-decimal labels."""
    return A.series_study_time(silver_rows(spark, root))


def series_project_work(spark, root):
    """Chart series of mean grade by project-work answer."""
    return A.series_project_work(silver_rows(spark, root))


def series_sports(spark, root):
    """Chart series of the high-performance rate by sports answer."""
    return A.series_sports(silver_rows(spark, root))


# --------------------------------------------------------- more silver analyses


def complete_rows(spark, root):
    """Silver rows complete in age, scholarship, hours and grade."""
    return A.complete_rows(silver_rows(spark, root))


def scholarship_tier_counts(spark, root):
    """Rows and distinct students per parsed scholarship value."""
    return A.scholarship_tier_counts(silver_rows(spark, root))


def grade_by_scholarship(spark, root):
    """Rows and mean grade per parsed scholarship value."""
    return A.grade_by_scholarship(silver_rows(spark, root))


def study_hours_distribution(spark, root):
    """Count, mean, exact median and range of study hours."""
    return A.study_hours_distribution(silver_rows(spark, root))


def study_hours_histogram(spark, root):
    """Twelve 2.5-hour bins of study hours, outliers clamped into the end bins."""
    return A.study_hours_histogram(silver_rows(spark, root))


def hours_percentiles_by_grade(spark, root):
    """Exact quartiles of study hours per grade."""
    return A.hours_percentiles_by_grade(silver_rows(spark, root))


def hours_by_scholarship_per_school(spark, root):
    """Mean hours per school, term and scholarship tier."""
    return A.hours_by_scholarship_per_school(silver_rows(spark, root))


def grade_by_age_band_per_term(spark, root):
    """Mean grade per term and age band."""
    return A.grade_by_age_band_per_term(silver_rows(spark, root))


def sports_high_performance_per_school(spark, root):
    """Sports against high performance for every school."""
    return A.sports_high_performance_per_school(silver_rows(spark, root))


def grade_distribution_per_school(spark, root):
    """Share of each grade as sent, per school and term."""
    return A.grade_distribution_per_school(silver_rows(spark, root))


def school_term_scorecard(spark, root):
    """One scorecard row per school and term."""
    return A.school_term_scorecard(silver_rows(spark, root))


def correlation_per_school(spark, root):
    """Hours-grade correlation per school among students who study."""
    return A.correlation_per_school(silver_rows(spark, root))


def grade_by_factor(spark, root):
    """Grades across the answers of every factor kept in silver, in one long table."""
    return A.grade_by_factor(silver_rows(spark, root))


def attendance_grade_crosstab(spark, root):
    """Attendance answers against grades 0 to 8 and NULL."""
    return A.attendance_grade_crosstab(silver_rows(spark, root))


def top_schools_by_high_performance(spark, root):
    """The ten schools with the highest high-performer share among schools with 100 or more rows."""
    return A.top_schools_by_high_performance(silver_rows(spark, root))


def term_over_term_grade_change(spark, root):
    """Each school's mean grade per term against the calendar term before."""
    return A.term_over_term_grade_change(silver_rows(spark, root))


def student_grade_change(spark, root):
    """Each student's term grade against their previous graded term."""
    return A.student_grade_change(silver_rows(spark, root))


def scholarship_hours_test(spark, root):
    """Welch's t-test of study hours, scholarship holders against students without one."""
    return A.scholarship_hours_test(silver_rows(spark, root))


def school_term_scorecard_current(spark, root):
    """The school-term scorecard over current versions only (no repeated loads or superseded files)."""
    return A.school_term_scorecard(current_answers(spark, root, ["Id", "Grade", "Weekly_Study_Hours"]))


def approx_grade_median_per_school(spark, root):
    """Approximate median grade per school."""
    return A.approx_grade_median_per_school(silver_rows(spark, root))


def approx_hours_quantiles(spark, root):
    """Approximate deciles and quartiles of study hours."""
    return A.approx_hours_quantiles(silver_rows(spark, root))


# --------------------------------------------------------- learned views


def high_performer_classifier(spark, root):
    """Chance that a held-out (odd-id) student is a high performer, from a model trained on even ids."""
    return models.high_performer_classifier(silver_rows(spark, root))


def grade_regression(spark, root):
    """Predicted grade of held-out (odd-id) students, from a model trained on even ids."""
    return models.grade_regression(silver_rows(spark, root))


def student_profile_clusters(spark, root):
    """Four student profiles (k-means on standardised hours, grade, scholarship, age): sizes and centres."""
    return models.student_profile_clusters(silver_rows(spark, root))


def hours_imputation(spark, root):
    """Silver rows with missing study hours filled from the other answers, flagged."""
    return models.hours_imputation(silver_rows(spark, root))


def hours_imputation_accuracy(spark, root):
    """Imputed against known study hours of held-out (odd-id) students; the errors' means are stored beside."""
    silver = silver_rows(spark, root)
    models.hours_imputation_report(silver).write.parquet(f"{work_dir(spark)}/reports/hours_imputation")
    return models.hours_imputation_accuracy(silver)


def hours_imputation_report(spark, root):
    """Mean absolute error of imputed study hours beside that of the mean hours."""
    return models.hours_imputation_report(silver_rows(spark, root))


def next_term_grade_forecast(spark, root):
    """Each student's grade in the newest term, forecast from their earlier terms."""
    return students.next_term_grade_forecast(silver_rows(spark, root))


def adjusted_grade_effects(spark, root):
    """How much each factor goes with a higher or lower grade, all others held equal."""
    answers = ["Id", "Student_Age", "Scholarship", "Weekly_Study_Hours", "Grade", *S.SILVER_FACTORS]
    return students.adjusted_grade_effects(current_answers(spark, root, answers))


def grade_change_by_habit_change(spark, root):
    """Change of grade between terms, by the answer then and now of every factor."""
    return students.grade_change_by_habit_change(current_answers(spark, root, ["Id", "Grade", *S.SILVER_FACTORS]))


def school_value_added(spark, root):
    """How far each school's grades lie above or below what its students' earlier grades lead one to expect."""
    return students.school_value_added(current_answers(spark, root, ["Id", "Grade"]))


# --------------------------------------------------------- stored rows and deliveries


def encode_survey_answers(spark, root):
    """Integer codes of the categorical answers of every row silver keeps, for modelling."""
    return D.encode_survey_answers(responses(spark, root))


def bronze_null_profile(spark, root):
    """NULLs per column of the typed rows before cleaning."""
    return D.bronze_null_profile(responses(spark, root))


def delivery_null_profile(spark, root):
    """NULL counts per survey column for every delivery."""
    return D.delivery_null_profile(responses(spark, root))


def silver_filter_audit(spark, root):
    """Rows before and after the silver id exclusion."""
    return D.silver_filter_audit(responses(spark, root))


def category_value_counts(spark, root):
    """Every stored value of each text column, with rows and share."""
    return D.category_value_counts(responses(spark, root))


def unmapped_value_counts(spark, root):
    """Stored values that cleaning cannot map, per coded column, so senders know what to fix."""
    return D.unmapped_value_counts(responses(spark, root))


def unparsed_values_quarantine(spark, root):
    """Kept rows whose grade or scholarship cannot be converted, one row per failing column."""
    return D.unparsed_values_quarantine(responses(spark, root))


def duplicate_responses(spark, root):
    """Rows stored more than once with every column equal, with their copy counts."""
    return D.duplicate_responses(responses(spark, root))


def duplicate_student_ids(spark, root):
    """Student ids on two or more lines of one delivered file."""
    return D.duplicate_student_ids(responses(spark, root))


def school_term_counts(spark, root):
    """Stored rows, lines, deliveries and students per school and term."""
    return D.school_term_counts(responses(spark, root))


def approx_distinct_students_per_school(spark, root):
    """Estimated distinct students per school (HyperLogLog), cheap to refresh."""
    return D.approx_distinct_students_per_school(responses(spark, root))


def preview_first_rows(spark, root):
    """The first twenty stored rows in load order, numbered."""
    return D.preview_first_rows(responses(spark, root))


def dedupe_responses(spark, root):
    """One row per line of each delivered file: the earliest-loaded copy."""
    return D.dedupe_responses(responses(spark, root))


def latest_delivery_rows(spark, root):
    """Current typed rows: newest version per school and term, one copy per line."""
    return D.latest_delivery_rows(responses(spark, root), deliveries(spark, root))


def silver_current(spark, root):
    """Silver rows built from the current typed rows only."""
    return D.silver_current(responses(spark, root), deliveries(spark, root))


def late_deliveries(spark, root):
    """Files delivered 120 days or more after their term closed."""
    return D.late_deliveries(deliveries(spark, root))


def redelivery_diff(spark, root):
    """Rows each re-delivery removed from or added to the version it replaces."""
    return D.redelivery_diff(responses(spark, root), deliveries(spark, root))


def delivery_row_count_check(spark, root):
    """Each delivered file's stated row count against the rows found for it."""
    return D.delivery_row_count_check(responses(spark, root), deliveries(spark, root), lines(spark, root))


def delivery_ledger(spark, root):
    """Every delivered row counted once per file: current, or why it doesn't count."""
    return D.delivery_ledger(responses(spark, root), deliveries(spark, root), lines(spark, root))


# --------------------------------------------------------- CSV exports


def csv_scan_raw(spark, root):
    """The CSV exports as text cells, before any typing."""
    return L.csv_scan_raw(lines(spark, root))


def csv_header_check(spark, root):
    """Each CSV file's header line against the expected survey header."""
    return L.csv_header_check(lines(spark, root))


def csv_malformed_lines(spark, root):
    """CSV lines that do not fit the 16-cell layout or hold unreadable numbers, with the reason."""
    return L.csv_malformed_lines(lines(spark, root))


def bronze_ingest_csv(spark, root):
    """Write the bronze layer from the CSV exports and return it as stored."""
    out = work_dir(spark)
    run = L.ingest_csv(lines(spark, root), deliveries(spark, root), f"{out}/bronze", f"{out}/reports")
    return spark.read.parquet(run.path).select(*L.BRONZE_COLUMNS)


def merge_csv_into_history(spark, root):
    """Deduplicated typed history, stored by school and term, with the CSV rows merged in."""
    out = work_dir(spark)
    history = f"{out}/history"
    initial = D.dedupe_responses(responses(spark, root)).select(*L.BRONZE_COLUMNS)
    initial.hint("rebalance", "school_id", "term").write.mode("errorifexists").partitionBy("school_id", "term").parquet(history)
    source = L.bronze_from_csv(lines(spark, root), deliveries(spark, root), keep_line_no=True)
    L.merge_into_history(history, source)
    return L.read_partitioned(spark, history, initial.schema)


def bronze_partition_replace(spark, root):
    """Typed rows stored by school and term, each partition holding its last applied delivery."""
    out = f"{work_dir(spark)}/bronze_by_school_term"
    rows = responses(spark, root)
    L.apply_deliveries(rows, deliveries(spark, root), out)
    return L.read_partitioned(spark, out, rows.select(*L.BRONZE_COLUMNS).schema)


# --------------------------------------------------------- layers


def silver_clean(spark, root):
    """Write the silver layer (with its NULL profile and filter audit) and return it as stored."""
    out = work_dir(spark)
    run = L.build_silver(responses(spark, root), f"{out}/silver", f"{out}/reports")
    return spark.read.parquet(run.path).select(*S.SILVER_COLUMNS)


def gold_publish(spark, root):
    """Publish the gold layer from the silver rows and return its detail table as stored."""
    out = work_dir(spark)
    run = L.publish_gold(silver_rows(spark, root), f"{out}/gold")
    return spark.read.parquet(run.path).select(*S.SILVER_COLUMNS)


def layered_refresh(spark, root):
    """Bronze, silver and gold over typed history plus CSV exports; returns the silver layer."""
    out = work_dir(spark)
    runs = L.refresh_layers(responses(spark, root), lines(spark, root), deliveries(spark, root), out)
    cols = [c for c in S.SILVER_COLUMNS if c != "loaded_at"]
    return spark.read.parquet(runs["silver"].path).select(*cols)


def silver_repaired(spark, root):
    """Silver over typed history plus CSV exports, from repaired answers; every correction is stored."""
    runs = L.refresh_repaired(responses(spark, root), lines(spark, root), deliveries(spark, root), work_dir(spark))
    return spark.read.parquet(runs["silver"].path).select(*[c for c in S.SILVER_COLUMNS if c != "loaded_at"])


def dashboard_cube(spark, root):
    """Write the key figures for every choice of school, term and answers, and return them as stored."""
    out = f"{work_dir(spark)}/gold/dashboard_cube"
    cube.write_cube(current_answers(spark, root, gold_history.MEASURES), out)
    return cube.read_cube(spark, out)


def gold_results_history(spark, root):
    """The gold results as known at the end of each month."""
    return gold_history.gold_results_history(responses(spark, root), lines(spark, root), deliveries(spark, root))


def layer_manifest(spark, root):
    """Files of a freshly written silver layer with their sizes and row counts."""
    out = f"{work_dir(spark)}/silver"
    silver_rows(spark, root).write.mode("errorifexists").parquet(out)
    return L.manifest_of(spark, out)


# --------------------------------------------------------- quality reports


def silver_quality_report(spark, root):
    """The silver layer's structural and value checks as rows."""
    silver = silver_rows(spark, root)
    structure = quality.check_columns(silver, S.SILVER_COLUMNS, "silver", exact=True)
    values = quality.check_report(
        silver,
        [
            quality.row_count_check("silver", 1),
            quality.not_null_check("Id"),
            quality.forbidden_value_check("Id", S.EXCLUDED_IDS),
            quality.not_null_check("Grade_Numeric"),
        ],
    )
    return structure.unionByName(values)


def gold_quality_report(spark, root):
    """Checks on the published results, as conditional counts over one pass of the silver rows."""
    summary = A.summary_pass(silver_rows(spark, root))
    member = A.summary_members

    def count(name: str, extra=None):
        cond = member(name) if extra is None else member(name) & extra
        return F.count_if(F.coalesce(cond, F.lit(False)))

    checks = [
        quality.Check("row_count", "hours_by_scholarship", count("hours_by_scholarship"), lambda n: (n >= 1) & (n <= 4)),
        quality.Check("row_count", "hours_by_grade", count("hours_by_grade"), lambda n: n > 0),
        quality.Check(
            "not_null", "hours_by_grade.Grade_Numeric", count("hours_by_grade", F.col("Grade_Numeric").isNull()), lambda n: n == 0
        ),
        quality.Check(
            "forbidden_value",
            "hours_by_any_scholarship.Scholarship",
            count("hours_by_any_scholarship", F.col("Scholarship") == 0),
            lambda n: n == 0,
        ),
        quality.Check(
            "not_null",
            "hours_by_any_scholarship.avg_study_hours",
            count("hours_by_any_scholarship", F.col("avg_hours").isNull()),
            lambda n: n == 0,
        ),
        quality.Check(
            "not_null",
            "hours_grade_correlation_unfiltered.correlation",
            count("hours_grade_correlation_unfiltered", F.col("corr_all").isNull()),
            lambda n: n == 0,
        ),
    ]
    return quality.check_report(summary, checks)
