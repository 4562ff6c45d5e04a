"""Each generic operator applied to the survey tables as a runnable job.

These show the building blocks on real columns, one operator per job, so a
caller can run, inspect and time each one. Every job reads the given tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleaning, measures, quality, reporting
from strata.plans import analyses as A
from strata.plans import deliveries as D
from strata.plans import jobs
from strata.plans import survey as S
from strata.sources import csv_lines
from strata.sources.layers import parquet_overwrite
from strata.sources.tables import read_table, work_dir


# ---------------------------------------------------------------- sources and sinks


def csv_scan_typed(spark: SparkSession, root: str) -> DataFrame:
    """CSV exports read under the fixed 16-column schema; cells that do not fit become NULL."""
    return csv_lines.typed_rows(jobs.lines(spark, root), S.SURVEY_FIELDS, keep=("line_no",)).select(
        *S.SURVEY_COLUMNS, F.col("file_name").alias("source_file"), "line_no"
    )


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The typed survey rows as stored."""
    return read_table(spark, root, jobs.RESPONSES)


def parquet_overwrite_twice(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver rows to a layer twice; the second write replaces the first whole."""
    path = f"{work_dir(spark)}/silver"
    silver = jobs.silver_rows(spark, root)
    parquet_overwrite(silver, path)
    parquet_overwrite(silver, path)
    return spark.read.parquet(path).select(*S.SILVER_COLUMNS)


SPORTS_RATE_SPARK_SQL = """
SELECT Sports_activity,
       COUNT(*) AS student_count,
       COUNT_IF(Grade_Numeric >= 5) AS high_performers,
       ROUND(COUNT_IF(Grade_Numeric >= 5) * 100.0 / COUNT(*), 2) AS high_performance_rate
FROM {silver}
GROUP BY Sports_activity
"""


def sql_over_view(spark: SparkSession, root: str) -> DataFrame:
    """The sports question written in Spark SQL over the silver rows (no view is left behind)."""
    out = spark.sql(SPORTS_RATE_SPARK_SQL, silver=jobs.silver_rows(spark, root))
    return out.withColumn("high_performance_rate", F.col("high_performance_rate").cast("double"))


# ---------------------------------------------------------------- projections and filters


def encode_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Grade points added beside the stored grade of every typed row."""
    rows = jobs.responses(spark, root).select("delivery_id", "_c0", "loaded_at", "Grade")
    return cleaning.encode_ordinal(rows, "Grade", S.GRADE_POINTS, "Grade_Numeric")


def encode_flag(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with the sports answer coded 1/0 (else NULL)."""
    return cleaning.encode_ordinal(jobs.silver_rows(spark, root), "Sports_activity", S.YES_NO, "Sports_activity_numeric")


def parse_percent(spark: SparkSession, root: str) -> DataFrame:
    """Each stored scholarship text beside its parsed fraction."""
    rows = jobs.responses(spark, root).select(
        "delivery_id", "_c0", "loaded_at", "Scholarship", F.col("Scholarship").alias("Scholarship_fraction")
    )
    return cleaning.parse_percent(rows, "Scholarship_fraction", S.NO_SCHOLARSHIP)


def bucketize(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with their age band."""
    return cleaning.bucketize(jobs.silver_rows(spark, root), "Student_Age", S.AGE_BANDS, S.AGE_DEFAULT, "Student_Age_Group")


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows without the six columns silver drops."""
    return cleaning.drop_columns(jobs.responses(spark, root), S.DROPPED_COLUMNS)


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """Project-work answer and grade points of the silver rows."""
    return cleaning.select_columns(jobs.silver_rows(spark, root), ["Project_work", "Grade_Numeric"])


def exclude_keys(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows without the listed or missing student ids."""
    return cleaning.exclude_keys(jobs.responses(spark, root), "Id", S.EXCLUDED_IDS)


def filter_in(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows in the four standard scholarship tiers."""
    return cleaning.filter_in(jobs.silver_rows(spark, root), "Scholarship", S.STANDARD_TIERS)


def filter_valid_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with hours above 0 and a grade."""
    return cleaning.filter_valid_pairs(jobs.silver_rows(spark, root), "Weekly_Study_Hours", "Grade_Numeric")


def filter_not_equal(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with a non-zero scholarship."""
    return cleaning.filter_not_equal(jobs.silver_rows(spark, root), "Scholarship", 0.0)


def filter_equal(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with no scholarship."""
    return cleaning.filter_equal(jobs.silver_rows(spark, root), "Scholarship", 0.0)


def filter_null(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows without a numeric grade."""
    return cleaning.filter_null(jobs.silver_rows(spark, root), "Grade_Numeric")


def encode_flags_bulk(spark: SparkSession, root: str) -> DataFrame:
    """Yes/no answers encoded in place (1, 0, else NULL) on the typed rows."""
    cols = ["Additional_Work", "Reading", "Notes", "Listening_in_Class", "Project_work"]
    return cleaning.encode_in_place(jobs.responses(spark, root), {c: S.YES_NO for c in cols})


def encode_binary_category(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows with gender coded in place (Male 1, Female 0, else NULL)."""
    return cleaning.encode_in_place(jobs.responses(spark, root), {"Gender": S.GENDER_CODES})


def encode_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows with attendance coded in place (Never 0, Sometimes 1, Always 2)."""
    return cleaning.encode_in_place(jobs.responses(spark, root), {"Attendance": S.ATTENDANCE_CODES})


def drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows complete in age, scholarship, hours and grade."""
    return cleaning.drop_null_rows(jobs.silver_rows(spark, root), ["Student_Age", "Scholarship", "Weekly_Study_Hours", "Grade_Numeric"])


# ---------------------------------------------------------------- aggregates


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of silver rows."""
    return measures.row_count(jobs.silver_rows(spark, root))


def group_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean numeric grade per attendance answer."""
    return measures.group_mean(jobs.silver_rows(spark, root), "Attendance", "Grade_Numeric", "avg_grade")


def group_mean_rounded(spark: SparkSession, root: str) -> DataFrame:
    """Mean numeric grade per term, to two decimals."""
    return measures.group_mean_rounded(jobs.silver_rows(spark, root), "term", "Grade_Numeric", "avg_grade", 2)


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per school."""
    return measures.group_count(jobs.silver_rows(spark, root), "school_id")


def conditional_count(spark: SparkSession, root: str) -> DataFrame:
    """High performers per school."""
    return measures.conditional_count(
        jobs.silver_rows(spark, root), "school_id", S.is_high_performer(), "high_performers"
    )


def conditional_rate(spark: SparkSession, root: str) -> DataFrame:
    """Students, high performers and their percentage per listening-in-class answer."""
    return measures.conditional_rate(
        jobs.silver_rows(spark, root),
        "Listening_in_Class",
        S.is_high_performer(),
        count_out="student_count",
        hit_out="high_performers",
        rate_out="high_performance_rate",
    )


def pearson_corr_expr(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of hours and grade written as a SQL expression over all silver rows."""
    expr = (
        "regr_sxy(Grade_Numeric, Weekly_Study_Hours) / "
        "nullif(sqrt(regr_sxx(Grade_Numeric, Weekly_Study_Hours) * regr_syy(Grade_Numeric, Weekly_Study_Hours)), 0)"
    )
    return measures.pearson_corr_expr(jobs.silver_rows(spark, root).select("Weekly_Study_Hours", "Grade_Numeric"), expr)


def distribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median and range of study hours."""
    return A.study_hours_distribution(jobs.silver_rows(spark, root))


# ---------------------------------------------------------------- ordering


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours per non-zero scholarship, sorted by scholarship (NULL first)."""
    return reporting.sort_by_key(A.hours_by_any_scholarship(jobs.silver_rows(spark, root)), "Scholarship")


def transform_chain(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows -> silver rules -> mean hours per grade, composed with DataFrame.transform."""
    return jobs.responses(spark, root).transform(S.clean).transform(A.hours_by_grade)


# ---------------------------------------------------------------- checks


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """The silver column-name check as a report row."""
    return quality.check_columns(jobs.silver_rows(spark, root), S.SILVER_COLUMNS, "silver", exact=True)


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The silver row-count check as a report row."""
    return quality.check_report(jobs.silver_rows(spark, root), [quality.row_count_check("silver", 1)])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL checks on the silver id and grade points as report rows."""
    silver = jobs.silver_rows(spark, root)
    return quality.check_report(silver, [quality.not_null_check("Id"), quality.not_null_check("Grade_Numeric")])


def check_forbidden_value(spark: SparkSession, root: str) -> DataFrame:
    """The excluded-id check on the silver rows as a report row."""
    return quality.check_report(jobs.silver_rows(spark, root), [quality.forbidden_value_check("Id", S.EXCLUDED_IDS)])


def table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows against their deduplicated form: the extra rows are the copies removed."""
    rows = jobs.responses(spark, root)
    return quality.table_diff(rows, D.dedupe_responses(rows))


def find_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(delivery_id, _c0) line keys stored more than once, with their counts."""
    return quality.find_duplicates(jobs.responses(spark, root), ["delivery_id", "_c0"])
