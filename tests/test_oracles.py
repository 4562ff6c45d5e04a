"""Each query against independently written DuckDB SQL on the same tables.

Runs on the small copy with nulls, repeated rows and repeated keys, and on the
smallest regular scale.
"""

from __future__ import annotations

import pytest

from strata.plans import jobs, operator_jobs
from strata.plans import reference_sql as R
from tests.conftest import assert_same_rows, duck, folder

CASES = {
    "hours_by_scholarship": (jobs.hours_by_scholarship, R.HOURS_BY_SCHOLARSHIP_SQL),
    "hours_by_grade": (jobs.hours_by_grade, R.HOURS_BY_GRADE_SQL),
    "grade_by_project_work": (jobs.grade_by_project_work, R.GRADE_BY_PROJECT_WORK_SQL),
    "sports_high_performance": (jobs.sports_high_performance, R.SPORTS_HIGH_PERFORMANCE_SQL),
    "grade_by_age_band": (jobs.grade_by_age_band, R.GRADE_BY_AGE_BAND_SQL),
    "hours_by_any_scholarship": (jobs.hours_by_any_scholarship, R.HOURS_BY_ANY_SCHOLARSHIP_SQL),
    "hours_grade_correlation": (jobs.hours_grade_correlation, R.HOURS_GRADE_CORRELATION_SQL),
    "hours_grade_correlation_unfiltered": (
        jobs.hours_grade_correlation_unfiltered,
        R.HOURS_GRADE_CORRELATION_UNFILTERED_SQL,
    ),
    "series_scholarship": (jobs.series_scholarship, R.SERIES_SCHOLARSHIP_SQL),
    "series_study_time": (jobs.series_study_time, R.SERIES_STUDY_TIME_SQL),
    "series_project_work": (jobs.series_project_work, R.SERIES_PROJECT_WORK_SQL),
    "series_sports": (jobs.series_sports, R.SERIES_SPORTS_SQL),
    "complete_rows": (jobs.complete_rows, R.COMPLETE_ROWS_SQL),
    "scholarship_tier_counts": (jobs.scholarship_tier_counts, R.SCHOLARSHIP_TIER_COUNTS_SQL),
    "grade_by_scholarship": (jobs.grade_by_scholarship, R.GRADE_BY_SCHOLARSHIP_SQL),
    "study_hours_distribution": (jobs.study_hours_distribution, R.STUDY_HOURS_DISTRIBUTION_SQL),
    "study_hours_histogram": (jobs.study_hours_histogram, R.STUDY_HOURS_HISTOGRAM_SQL),
    "hours_percentiles_by_grade": (jobs.hours_percentiles_by_grade, R.HOURS_PERCENTILES_BY_GRADE_SQL),
    "hours_by_scholarship_per_school": (jobs.hours_by_scholarship_per_school, R.HOURS_BY_SCHOLARSHIP_PER_SCHOOL_SQL),
    "grade_by_age_band_per_term": (jobs.grade_by_age_band_per_term, R.GRADE_BY_AGE_BAND_PER_TERM_SQL),
    "sports_high_performance_per_school": (
        jobs.sports_high_performance_per_school,
        R.SPORTS_HIGH_PERFORMANCE_PER_SCHOOL_SQL,
    ),
    "grade_distribution_per_school": (jobs.grade_distribution_per_school, R.GRADE_DISTRIBUTION_PER_SCHOOL_SQL),
    "school_term_scorecard": (jobs.school_term_scorecard, R.SCHOOL_TERM_SCORECARD_SQL),
    "correlation_per_school": (jobs.correlation_per_school, R.CORRELATION_PER_SCHOOL_SQL),
    "grade_by_factor": (jobs.grade_by_factor, R.GRADE_BY_FACTOR_SQL),
    "attendance_grade_crosstab": (jobs.attendance_grade_crosstab, R.ATTENDANCE_GRADE_CROSSTAB_SQL),
    "top_schools_by_high_performance": (jobs.top_schools_by_high_performance, R.TOP_SCHOOLS_BY_HIGH_PERFORMANCE_SQL),
    "term_over_term_grade_change": (jobs.term_over_term_grade_change, R.TERM_OVER_TERM_GRADE_CHANGE_SQL),
    "student_grade_change": (jobs.student_grade_change, R.STUDENT_GRADE_CHANGE_SQL),
    "encode_survey_answers": (jobs.encode_survey_answers, R.ENCODE_SURVEY_ANSWERS_SQL),
    "bronze_null_profile": (jobs.bronze_null_profile, R.BRONZE_NULL_PROFILE_SQL),
    "delivery_null_profile": (jobs.delivery_null_profile, R.DELIVERY_NULL_PROFILE_SQL),
    "silver_filter_audit": (jobs.silver_filter_audit, R.SILVER_FILTER_AUDIT_SQL),
    "category_value_counts": (jobs.category_value_counts, R.CATEGORY_VALUE_COUNTS_SQL),
    "unmapped_value_counts": (jobs.unmapped_value_counts, R.UNMAPPED_VALUE_COUNTS_SQL),
    "unparsed_values_quarantine": (jobs.unparsed_values_quarantine, R.UNPARSED_VALUES_QUARANTINE_SQL),
    "duplicate_responses": (jobs.duplicate_responses, R.DUPLICATE_RESPONSES_SQL),
    "duplicate_student_ids": (jobs.duplicate_student_ids, R.DUPLICATE_STUDENT_IDS_SQL),
    "school_term_counts": (jobs.school_term_counts, R.SCHOOL_TERM_COUNTS_SQL),
    "preview_first_rows": (jobs.preview_first_rows, R.PREVIEW_FIRST_ROWS_SQL),
    "dedupe_responses": (jobs.dedupe_responses, R.DEDUPE_RESPONSES_SQL),
    "latest_delivery_rows": (jobs.latest_delivery_rows, R.LATEST_DELIVERY_ROWS_SQL),
    "silver_current": (jobs.silver_current, R.SILVER_CURRENT_SQL),
    "late_deliveries": (jobs.late_deliveries, R.LATE_DELIVERIES_SQL),
    "redelivery_diff": (jobs.redelivery_diff, R.REDELIVERY_DIFF_SQL),
    "delivery_row_count_check": (jobs.delivery_row_count_check, R.DELIVERY_ROW_COUNT_CHECK_SQL),
    "csv_header_check": (jobs.csv_header_check, R.CSV_HEADER_CHECK_SQL),
    "silver_clean": (jobs.silver_clean, R.SILVER_CLEAN_SQL),
    "gold_publish": (jobs.gold_publish, R.GOLD_PUBLISH_SQL),
    "bronze_partition_replace": (jobs.bronze_partition_replace, R.BRONZE_PARTITION_REPLACE_SQL),
    "silver_quality_report": (jobs.silver_quality_report, R.SILVER_QUALITY_REPORT_SQL),
    "gold_quality_report": (jobs.gold_quality_report, R.GOLD_QUALITY_REPORT_SQL),
    "csv_scan_raw": (jobs.csv_scan_raw, R.CSV_SCAN_RAW_SQL),
    "csv_scan_typed": (operator_jobs.csv_scan_typed, R.CSV_SCAN_TYPED_SQL),
    "bronze_ingest_csv": (jobs.bronze_ingest_csv, R.BRONZE_INGEST_CSV_SQL),
    "csv_malformed_lines": (jobs.csv_malformed_lines, R.CSV_MALFORMED_LINES_SQL),
    "merge_csv_into_history": (jobs.merge_csv_into_history, R.MERGE_CSV_INTO_HISTORY_SQL),
    "layered_refresh": (jobs.layered_refresh, R.LAYERED_REFRESH_SQL),
    "parquet_scan": (operator_jobs.parquet_scan, R.PARQUET_SCAN_SQL),
    "sql_over_view": (operator_jobs.sql_over_view, R.SQL_OVER_VIEW_SQL),
    "encode_ordinal": (operator_jobs.encode_ordinal, R.ENCODE_ORDINAL_SQL),
    "encode_flag": (operator_jobs.encode_flag, R.ENCODE_FLAG_SQL),
    "parse_percent": (operator_jobs.parse_percent, R.PARSE_PERCENT_SQL),
    "bucketize": (operator_jobs.bucketize, R.BUCKETIZE_SQL),
    "drop_columns": (operator_jobs.drop_columns, R.DROP_COLUMNS_SQL),
    "select_columns": (operator_jobs.select_columns, R.SELECT_COLUMNS_SQL),
    "exclude_keys": (operator_jobs.exclude_keys, R.EXCLUDE_KEYS_SQL),
    "filter_in": (operator_jobs.filter_in, R.FILTER_IN_SQL),
    "filter_valid_pairs": (operator_jobs.filter_valid_pairs, R.FILTER_VALID_PAIRS_SQL),
    "filter_not_equal": (operator_jobs.filter_not_equal, R.FILTER_NOT_EQUAL_SQL),
    "filter_equal": (operator_jobs.filter_equal, R.FILTER_EQUAL_SQL),
    "filter_null": (operator_jobs.filter_null, R.FILTER_NULL_SQL),
    "encode_flags_bulk": (operator_jobs.encode_flags_bulk, R.ENCODE_FLAGS_BULK_SQL),
    "encode_binary_category": (operator_jobs.encode_binary_category, R.ENCODE_BINARY_CATEGORY_SQL),
    "encode_attendance": (operator_jobs.encode_attendance, R.ENCODE_ATTENDANCE_SQL),
    "row_count": (operator_jobs.row_count, R.ROW_COUNT_SQL),
    "group_mean": (operator_jobs.group_mean, R.GROUP_MEAN_SQL),
    "group_mean_rounded": (operator_jobs.group_mean_rounded, R.GROUP_MEAN_ROUNDED_SQL),
    "group_count": (operator_jobs.group_count, R.GROUP_COUNT_SQL),
    "conditional_count": (operator_jobs.conditional_count, R.CONDITIONAL_COUNT_SQL),
    "conditional_rate": (operator_jobs.conditional_rate, R.CONDITIONAL_RATE_SQL),
    "pearson_corr_expr": (operator_jobs.pearson_corr_expr, R.PEARSON_CORR_EXPR_SQL),
    "sort_by_key": (operator_jobs.sort_by_key, R.SORT_BY_KEY_SQL),
    "transform_chain": (operator_jobs.transform_chain, R.TRANSFORM_CHAIN_SQL),
    "check_columns": (operator_jobs.check_columns, R.CHECK_COLUMNS_SQL),
    "check_row_count": (operator_jobs.check_row_count, R.CHECK_ROW_COUNT_SQL),
    "check_not_null": (operator_jobs.check_not_null, R.CHECK_NOT_NULL_SQL),
    "check_forbidden_value": (operator_jobs.check_forbidden_value, R.CHECK_FORBIDDEN_VALUE_SQL),
    "table_diff": (operator_jobs.table_diff, R.TABLE_DIFF_SQL),
    "find_duplicates": (operator_jobs.find_duplicates, R.FIND_DUPLICATES_SQL),
    "parquet_overwrite": (operator_jobs.parquet_overwrite_twice, R.PARQUET_OVERWRITE_SQL),
    "scholarship_hours_test": (jobs.scholarship_hours_test, R.SCHOLARSHIP_HOURS_TEST_SQL),
    "school_term_scorecard_current": (jobs.school_term_scorecard_current, R.SCHOOL_TERM_SCORECARD_CURRENT_SQL),
    "delivery_ledger": (jobs.delivery_ledger, R.DELIVERY_LEDGER_SQL),
    "school_value_added": (jobs.school_value_added, R.SCHOOL_VALUE_ADDED_SQL),
    "silver_repaired": (jobs.silver_repaired, R.SILVER_REPAIRED_SQL),
    "gold_results_history": (jobs.gold_results_history, R.GOLD_RESULTS_HISTORY_SQL),
}

# Results whose row order is part of the contract.
ORDERED = {"hours_by_scholarship", "hours_by_grade", "grade_by_project_work", "grade_by_age_band", "sort_by_key"}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data(request):
    root = folder(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, data, name):
    root, con = data
    job, sql = CASES[name]
    df = job(spark, root)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
