"""Generated survey tables: every query that reads only the typed rows agrees with
its SQL statement, whatever the values and however the rows are partitioned.

The rows are made up for the test: random mixes of clean, misspelt, padded and
missing answers, repeated rows and a few hot keys.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import jobs
from strata.plans import reference_sql as R
from tests.conftest import assert_same_rows

YES_NO = st.sampled_from(["Yes", "No", "yes", " No", "Y", "", None])
ROW = st.fixed_dictionaries(
    {
        "_c0": st.integers(0, 30).map(str),
        "Id": st.one_of(st.none(), st.sampled_from([5113, 5127]), st.integers(5000, 5040)),
        "Student_Age": st.one_of(st.none(), st.integers(-1, 30), st.just(99)),
        "Gender": st.sampled_from(["Male", "Female", "female", "M", None]),
        "High_School_Type": st.sampled_from(["State", "Private", "Other", None]),
        "Scholarship": st.sampled_from(["None", "25%", "50%", "75%", "100%", "10%", "50", "150%", " 50%", "n/a", "", "?", None]),
        "Additional_Work": YES_NO,
        "Sports_activity": YES_NO,
        "Transportation": st.sampled_from(["Bus", "Car, shared", 'The "late" train', "Fähre", None]),
        "Weekly_Study_Hours": st.one_of(st.none(), st.sampled_from([0.0, -1.0, 2.5, 5.0, 7.5, 12.5, 3.3, 168.0])),
        "Attendance": st.sampled_from(["Always", "Sometimes", "Never", "always", "?", None]),
        "Reading": YES_NO,
        "Notes": YES_NO,
        "Listening_in_Class": YES_NO,
        "Project_work": YES_NO,
        "Grade": st.sampled_from(["AA", "BA", "BB", "CB", "CC", "DB", "DC", "DD", "Fail", "aa", " BB", "XX", "", None]),
        "delivery_id": st.integers(1, 4),
        "school_id": st.sampled_from([10, 10, 10, 11, 12]),
        "term": st.sampled_from(["2023-spring", "2023-fall", "2024-spring"]),
        "loaded_at": st.integers(0, 5).map(lambda h: dt.datetime(2024, 1, 1, h, tzinfo=dt.timezone.utc)),
    }
)

SCHEMA = pa.schema(
    [
        ("_c0", pa.string()), ("Id", pa.int64()), ("Student_Age", pa.int32()), ("Gender", pa.string()),
        ("High_School_Type", pa.string()), ("Scholarship", pa.string()), ("Additional_Work", pa.string()),
        ("Sports_activity", pa.string()), ("Transportation", pa.string()), ("Weekly_Study_Hours", pa.float64()),
        ("Attendance", pa.string()), ("Reading", pa.string()), ("Notes", pa.string()),
        ("Listening_in_Class", pa.string()), ("Project_work", pa.string()), ("Grade", pa.string()),
        ("delivery_id", pa.int64()), ("school_id", pa.int64()), ("term", pa.string()), ("source_file", pa.string()),
        ("loaded_at", pa.timestamp("us", tz="UTC")),
    ]
)

CASES = [
    (jobs.hours_by_scholarship, R.HOURS_BY_SCHOLARSHIP_SQL),
    (jobs.hours_by_grade, R.HOURS_BY_GRADE_SQL),
    (jobs.grade_by_project_work, R.GRADE_BY_PROJECT_WORK_SQL),
    (jobs.sports_high_performance, R.SPORTS_HIGH_PERFORMANCE_SQL),
    (jobs.grade_by_age_band, R.GRADE_BY_AGE_BAND_SQL),
    (jobs.hours_grade_correlation, R.HOURS_GRADE_CORRELATION_SQL),
    (jobs.grade_by_factor, R.GRADE_BY_FACTOR_SQL),
    (jobs.school_term_scorecard, R.SCHOOL_TERM_SCORECARD_SQL),
    (jobs.category_value_counts, R.CATEGORY_VALUE_COUNTS_SQL),
    (jobs.unmapped_value_counts, R.UNMAPPED_VALUE_COUNTS_SQL),
    (jobs.dedupe_responses, R.DEDUPE_RESPONSES_SQL),
    (jobs.duplicate_responses, R.DUPLICATE_RESPONSES_SQL),
    (jobs.student_grade_change, R.STUDENT_GRADE_CHANGE_SQL),
    (jobs.hours_percentiles_by_grade, R.HOURS_PERCENTILES_BY_GRADE_SQL),
    (jobs.study_hours_histogram, R.STUDY_HOURS_HISTOGRAM_SQL),
    (jobs.complete_rows, R.COMPLETE_ROWS_SQL),
    (jobs.encode_survey_answers, R.ENCODE_SURVEY_ANSWERS_SQL),
    (jobs.unparsed_values_quarantine, R.UNPARSED_VALUES_QUARANTINE_SQL),
    (jobs.scholarship_tier_counts, R.SCHOLARSHIP_TIER_COUNTS_SQL),
    (jobs.bronze_null_profile, R.BRONZE_NULL_PROFILE_SQL),
    (jobs.grade_distribution_per_school, R.GRADE_DISTRIBUTION_PER_SCHOOL_SQL),
    (jobs.term_over_term_grade_change, R.TERM_OVER_TERM_GRADE_CHANGE_SQL),
    (jobs.scholarship_hours_test, R.SCHOLARSHIP_HOURS_TEST_SQL),
]


def _write(rows: list[dict]) -> str:
    root = tempfile.mkdtemp(prefix="strata-prop-")
    for r in rows:
        r["source_file"] = f"f{r['delivery_id']}"
    table = pa.Table.from_pylist(rows, schema=SCHEMA)
    pq.write_table(table, os.path.join(root, "survey_responses.parquet"))
    return root


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=st.lists(ROW, min_size=1, max_size=60), copies=st.integers(0, 20))
def test_generated_tables_match_sql(spark, rows, copies):
    # Repeat the first row many times: a hot group of identical copies.
    rows = rows + [dict(rows[0]) for _ in range(copies)]
    # Rows equal in (delivery_id, _c0, loaded_at) are copies of one stored row.
    first: dict = {}
    rows = [dict(first.setdefault((r["delivery_id"], r["_c0"], r["loaded_at"]), r)) for r in rows]
    root = _write(rows)
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW survey_responses AS SELECT * FROM read_parquet('{root}/survey_responses.parquet')")
    spark.conf.set("spark.sql.shuffle.partitions", str(1 + len(rows) % 7))
    try:
        for job, sql in CASES:
            df = job(spark, root)
            cur = con.execute(sql)
            assert df.columns == [d[0] for d in cur.description]
            assert_same_rows(df.collect(), cur.fetchall())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
