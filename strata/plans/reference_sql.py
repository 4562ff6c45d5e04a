"""DuckDB SQL stating what each query returns, used by the tests as an oracle.

The SQL runs over views named after the tables (survey_responses,
survey_csv_lines, survey_deliveries). It is written from the rules the jobs
implement, independently of the Spark plans. Two DuckDB habits are worked
around: rounding to two decimals is written as integer arithmetic on the
exact sums (ties round up), and correlations are written with regression sums
so that a constant variable gives NULL.
"""

# Silver rows: the cleaning rules over the typed rows.
SILVER_ROWS_SQL = r"""
SELECT Id, Student_Age,
       CASE WHEN Scholarship = 'None' THEN 0.0
            WHEN regexp_full_match(replace(Scholarship, '%', ''), ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
            THEN CAST(trim(replace(Scholarship, '%', '')) AS DOUBLE) / 100.0 END AS Scholarship,
       Additional_Work, Sports_activity, Weekly_Study_Hours, Attendance, Listening_in_Class,
       Project_work, Grade,
       CAST(CASE Grade WHEN 'AA' THEN 8 WHEN 'BA' THEN 7 WHEN 'BB' THEN 6 WHEN 'CB' THEN 5
                 WHEN 'CC' THEN 4 WHEN 'DB' THEN 3 WHEN 'DC' THEN 2 WHEN 'DD' THEN 1
                 WHEN 'Fail' THEN 0 END AS INTEGER) AS Grade_Numeric,
       delivery_id, school_id, term, source_file, loaded_at
FROM survey_responses
WHERE Id IS NOT NULL AND Id NOT IN (5113, 5127)
"""


def _on_silver(body: str) -> str:
    if body.startswith("WITH "):
        return f"WITH silver AS ({SILVER_ROWS_SQL}),\n{body[len('WITH '):]}"
    return f"WITH silver AS ({SILVER_ROWS_SQL})\n{body}"


# Two-decimal rounding, ties up, of 100 * h / n and of s / n for integer h, s, n >= 0.
def _rate2(h: str, n: str) -> str:
    return f"CAST(((({h}) * 20000 + ({n})) // (2 * ({n}))) AS DOUBLE) / 100.0"


def _mean2(s: str, n: str) -> str:
    return f"CAST((({s}) * 200 + ({n})) // (2 * ({n})) AS DOUBLE) / 100.0"


def _corr(x: str, y: str) -> str:
    return (
        f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"
    )


SILVER_CLEAN_SQL = _on_silver("SELECT * FROM silver")

HOURS_BY_SCHOLARSHIP_SQL = _on_silver(
    """SELECT Scholarship, avg(Weekly_Study_Hours) AS average_study_hours
FROM silver WHERE Scholarship IN (0.25, 0.5, 0.75, 1.0)
GROUP BY Scholarship ORDER BY Scholarship"""
)

HOURS_BY_GRADE_SQL = _on_silver(
    """SELECT Grade_Numeric, avg(Weekly_Study_Hours) AS avg_study_hours
FROM silver WHERE Weekly_Study_Hours > 0 AND Grade_Numeric IS NOT NULL
GROUP BY Grade_Numeric ORDER BY Grade_Numeric"""
)

GRADE_BY_PROJECT_WORK_SQL = _on_silver(
    """SELECT Project_work, avg(Grade_Numeric) AS avg_grade
FROM silver GROUP BY Project_work ORDER BY Project_work NULLS FIRST"""
)

SPORTS_HIGH_PERFORMANCE_SQL = _on_silver(
    f"""SELECT Sports_activity, CAST(count(*) AS BIGINT) AS student_count,
       CAST(count(*) FILTER (WHERE Grade_Numeric >= 5) AS BIGINT) AS high_performers,
       {_rate2("count(*) FILTER (WHERE Grade_Numeric >= 5)", "count(*)")} AS high_performance_rate
FROM silver GROUP BY Sports_activity"""
)

AGE_BAND = """CASE WHEN Student_Age < 18 THEN 'Below 18'
            WHEN Student_Age BETWEEN 18 AND 22 THEN '18-22' ELSE 'Above 22' END"""

GRADE_BY_AGE_BAND_SQL = _on_silver(
    f"""SELECT Student_Age_Group,
       CASE WHEN count(Grade_Numeric) > 0 THEN {_mean2("sum(Grade_Numeric)", "count(Grade_Numeric)")} END AS avg_grade
FROM (SELECT *, {AGE_BAND} AS Student_Age_Group FROM silver)
GROUP BY Student_Age_Group ORDER BY Student_Age_Group"""
)

HOURS_BY_ANY_SCHOLARSHIP_SQL = _on_silver(
    """SELECT Scholarship, avg(Weekly_Study_Hours) AS avg_study_hours
FROM silver WHERE Scholarship <> 0 GROUP BY Scholarship"""
)

HOURS_GRADE_CORRELATION_SQL = _on_silver(
    f"""SELECT CAST(count(*) AS BIGINT) AS pairs, {_corr("Weekly_Study_Hours", "Grade_Numeric")} AS correlation
FROM silver WHERE Weekly_Study_Hours > 0 AND Grade_Numeric IS NOT NULL"""
)

HOURS_GRADE_CORRELATION_UNFILTERED_SQL = _on_silver(
    f"""SELECT CAST(count(*) AS BIGINT) AS pairs, {_corr("Weekly_Study_Hours", "Grade_Numeric")} AS correlation
FROM silver WHERE Weekly_Study_Hours IS NOT NULL AND Grade_Numeric IS NOT NULL"""
)

SERIES_SCHOLARSHIP_SQL = f"""WITH g AS ({HOURS_BY_SCHOLARSHIP_SQL})
SELECT CAST(row_number() OVER (ORDER BY Scholarship) AS INTEGER) AS position,
       Scholarship AS x, average_study_hours AS y, printf('%.1f', average_study_hours) AS label
FROM g"""

SERIES_STUDY_TIME_SQL = f"""WITH g AS ({HOURS_BY_GRADE_SQL})
SELECT CAST(row_number() OVER (ORDER BY Grade_Numeric) AS INTEGER) AS position,
       Grade_Numeric AS x, avg_study_hours AS y, printf('%.1f', avg_study_hours) AS label
FROM g"""

SERIES_PROJECT_WORK_SQL = f"""WITH g AS ({GRADE_BY_PROJECT_WORK_SQL})
SELECT CAST(row_number() OVER (ORDER BY Project_work NULLS FIRST) AS INTEGER) AS position,
       Project_work AS x, avg_grade AS y FROM g"""

SERIES_SPORTS_SQL = f"""WITH g AS ({SPORTS_HIGH_PERFORMANCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY Sports_activity COLLATE "C" NULLS FIRST) AS INTEGER) AS position,
       Sports_activity AS x, high_performance_rate AS y FROM g"""

COMPLETE_ROWS_SQL = _on_silver(
    """SELECT * FROM silver WHERE Student_Age IS NOT NULL AND Scholarship IS NOT NULL
AND Weekly_Study_Hours IS NOT NULL AND Grade_Numeric IS NOT NULL"""
)

SCHOLARSHIP_TIER_COUNTS_SQL = _on_silver(
    """SELECT Scholarship, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT Id) AS BIGINT) AS students
FROM silver GROUP BY Scholarship"""
)

GRADE_BY_SCHOLARSHIP_SQL = _on_silver(
    """SELECT Scholarship, CAST(count(*) AS BIGINT) AS rows, avg(Grade_Numeric) AS avg_grade
FROM silver GROUP BY Scholarship"""
)

STUDY_HOURS_DISTRIBUTION_SQL = _on_silver(
    """SELECT CAST(count(Weekly_Study_Hours) AS BIGINT) AS n, avg(Weekly_Study_Hours) AS mean,
       CAST(median(Weekly_Study_Hours) AS DOUBLE) AS median,
       min(Weekly_Study_Hours) AS min_hours, max(Weekly_Study_Hours) AS max_hours
FROM silver"""
)

STUDY_HOURS_HISTOGRAM_SQL = _on_silver(
    """SELECT CAST(b.bin AS INTEGER) AS bin, 2.5 * (b.bin - 1) AS lower, 2.5 * b.bin AS upper,
       CAST(count(s.h) AS BIGINT) AS rows
FROM range(1, 13) AS b(bin)
LEFT JOIN (SELECT Weekly_Study_Hours AS h,
                  CASE WHEN Weekly_Study_Hours < 0 THEN 1
                       WHEN Weekly_Study_Hours >= 30 THEN 12
                       ELSE CAST(floor(Weekly_Study_Hours / 2.5) AS BIGINT) + 1 END AS bin
           FROM silver WHERE Weekly_Study_Hours IS NOT NULL) s ON s.bin = b.bin
GROUP BY b.bin"""
)

HOURS_PERCENTILES_BY_GRADE_SQL = _on_silver(
    """SELECT Grade_Numeric, CAST(count(*) AS BIGINT) AS rows,
       quantile_cont(Weekly_Study_Hours, 0.25) AS p25,
       quantile_cont(Weekly_Study_Hours, 0.5) AS p50,
       quantile_cont(Weekly_Study_Hours, 0.75) AS p75
FROM silver WHERE Grade_Numeric IS NOT NULL AND Weekly_Study_Hours IS NOT NULL
GROUP BY Grade_Numeric"""
)

HOURS_BY_SCHOLARSHIP_PER_SCHOOL_SQL = _on_silver(
    """SELECT school_id, term, Scholarship, CAST(count(*) AS BIGINT) AS rows,
       avg(Weekly_Study_Hours) AS average_study_hours
FROM silver WHERE Scholarship IN (0.25, 0.5, 0.75, 1.0)
GROUP BY school_id, term, Scholarship"""
)

GRADE_BY_AGE_BAND_PER_TERM_SQL = _on_silver(
    f"""SELECT term, Student_Age_Group, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN count(Grade_Numeric) > 0 THEN {_mean2("sum(Grade_Numeric)", "count(Grade_Numeric)")} END AS avg_grade
FROM (SELECT *, {AGE_BAND} AS Student_Age_Group FROM silver)
GROUP BY term, Student_Age_Group"""
)

SPORTS_HIGH_PERFORMANCE_PER_SCHOOL_SQL = _on_silver(
    f"""SELECT school_id, Sports_activity, CAST(count(*) AS BIGINT) AS student_count,
       CAST(count(*) FILTER (WHERE Grade_Numeric >= 5) AS BIGINT) AS high_performers,
       {_rate2("count(*) FILTER (WHERE Grade_Numeric >= 5)", "count(*)")} AS high_performance_rate
FROM silver GROUP BY school_id, Sports_activity"""
)

GRADE_DISTRIBUTION_PER_SCHOOL_SQL = _on_silver(
    """SELECT g.school_id, g.term, g.Grade, g.rows, CAST(g.rows AS DOUBLE) / t.total AS share
FROM (SELECT school_id, term, Grade, CAST(count(*) AS BIGINT) AS rows FROM silver GROUP BY ALL) g
JOIN (SELECT school_id, term, count(*) AS total FROM silver GROUP BY ALL) t
  ON g.school_id = t.school_id AND g.term = t.term"""
)

SCHOOL_TERM_SCORECARD_SQL = _on_silver(
    f"""SELECT school_id, term, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT Id) AS BIGINT) AS students,
       avg(Grade_Numeric) AS mean_grade,
       {_rate2("count(*) FILTER (WHERE Grade_Numeric >= 5)", "count(*)")} AS high_performance_rate,
       avg(Weekly_Study_Hours) AS mean_hours,
       regr_sxy(g, h) / nullif(sqrt(regr_sxx(g, h) * regr_syy(g, h)), 0) AS correlation
FROM (SELECT *, CASE WHEN Weekly_Study_Hours > 0 AND Grade_Numeric IS NOT NULL THEN Weekly_Study_Hours END AS h,
             CASE WHEN Weekly_Study_Hours > 0 THEN Grade_Numeric END AS g FROM silver)
GROUP BY school_id, term"""
)

CORRELATION_PER_SCHOOL_SQL = _on_silver(
    f"""SELECT school_id, CAST(count(*) AS BIGINT) AS pairs, {_corr("Weekly_Study_Hours", "Grade_Numeric")} AS correlation
FROM silver WHERE Weekly_Study_Hours > 0 AND Grade_Numeric IS NOT NULL GROUP BY school_id"""
)

GRADE_BY_FACTOR_SQL = _on_silver(
    f"""SELECT factor, answer, CAST(count(*) AS BIGINT) AS student_count,
       CAST(count(*) FILTER (WHERE Grade_Numeric >= 5) AS BIGINT) AS high_performers,
       {_rate2("count(*) FILTER (WHERE Grade_Numeric >= 5)", "count(*)")} AS high_performance_rate,
       avg(Grade_Numeric) AS avg_grade
FROM (SELECT 'Additional_Work' AS factor, Additional_Work AS answer, Grade_Numeric FROM silver
      UNION ALL SELECT 'Sports_activity', Sports_activity, Grade_Numeric FROM silver
      UNION ALL SELECT 'Attendance', Attendance, Grade_Numeric FROM silver
      UNION ALL SELECT 'Listening_in_Class', Listening_in_Class, Grade_Numeric FROM silver
      UNION ALL SELECT 'Project_work', Project_work, Grade_Numeric FROM silver)
GROUP BY factor, answer"""
)

ATTENDANCE_GRADE_CROSSTAB_SQL = _on_silver(
    "SELECT Attendance, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE Grade_Numeric = {g}) AS BIGINT) AS g{g}" for g in range(9))
    + ", CAST(count(*) FILTER (WHERE Grade_Numeric IS NULL) AS BIGINT) AS g_null, CAST(count(*) AS BIGINT) AS rows"
    + "\nFROM silver GROUP BY Attendance"
)

TOP_SCHOOLS_BY_HIGH_PERFORMANCE_SQL = _on_silver(
    """SELECT CAST(row_number() OVER (ORDER BY high_performance_rate DESC, school_id) AS INTEGER) AS rank,
       school_id, student_count, high_performers, high_performance_rate
FROM (SELECT school_id, CAST(count(*) AS BIGINT) AS student_count,
             CAST(count(*) FILTER (WHERE Grade_Numeric >= 5) AS BIGINT) AS high_performers,
             100.0 * count(*) FILTER (WHERE Grade_Numeric >= 5) / count(*) AS high_performance_rate
      FROM silver GROUP BY school_id HAVING count(*) >= 100)
ORDER BY rank LIMIT 10"""
)

_TERM_INDEX = "(CAST(split_part({t}, '-', 1) AS INTEGER) * 2 + CASE split_part({t}, '-', 2) WHEN 'fall' THEN 1 ELSE 0 END)"

TERM_OVER_TERM_GRADE_CHANGE_SQL = _on_silver(
    f"""WITH m AS (SELECT school_id, term, avg(Grade_Numeric) AS mean_grade,
                  {_TERM_INDEX.format(t="term")} AS ti FROM silver GROUP BY school_id, term),
     p AS (SELECT *, CASE WHEN ti % 2 = 1 THEN CAST(ti // 2 AS VARCHAR) || '-spring'
                          ELSE CAST(ti // 2 - 1 AS VARCHAR) || '-fall' END AS previous_term FROM m)
SELECT p.school_id, p.term, p.mean_grade, p.previous_term, q.mean_grade AS previous_mean_grade,
       p.mean_grade - q.mean_grade AS change
FROM p LEFT JOIN m q ON q.school_id = p.school_id AND q.term = p.previous_term"""
)

STUDENT_GRADE_CHANGE_SQL = _on_silver(
    f"""WITH t AS (SELECT Id, term, avg(Grade_Numeric) AS term_grade, {_TERM_INDEX.format(t="term")} AS ti
           FROM silver GROUP BY Id, term HAVING avg(Grade_Numeric) IS NOT NULL),
     l AS (SELECT Id, term, term_grade,
                  lag(term) OVER (PARTITION BY Id ORDER BY ti) AS previous_term,
                  lag(term_grade) OVER (PARTITION BY Id ORDER BY ti) AS previous_grade FROM t)
SELECT Id, term, previous_term, term_grade, previous_grade, term_grade - previous_grade AS change
FROM l WHERE previous_term IS NOT NULL"""
)

# ------------------------------------------------------------- stored rows

_CLEAN_FLAG = "(Id IS NOT NULL AND Id NOT IN (5113, 5127))"

ENCODE_SURVEY_ANSWERS_SQL = f"""SELECT delivery_id, _c0, loaded_at, Id,
  CAST(CASE Gender WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END AS INTEGER) AS Gender_code,
  CAST(CASE Attendance WHEN 'Never' THEN 0 WHEN 'Sometimes' THEN 1 WHEN 'Always' THEN 2 END AS INTEGER) AS Attendance_code,
""" + ",\n".join(
    f"  CAST(CASE {c} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS {c}_code"
    for c in ["Additional_Work", "Sports_activity", "Reading", "Notes", "Listening_in_Class", "Project_work"]
) + f"\nFROM survey_responses WHERE {_CLEAN_FLAG}"

_ALL_COLUMNS = [
    "_c0", "Id", "Student_Age", "Gender", "High_School_Type", "Scholarship", "Additional_Work",
    "Sports_activity", "Transportation", "Weekly_Study_Hours", "Attendance", "Reading", "Notes",
    "Listening_in_Class", "Project_work", "Grade", "delivery_id", "school_id", "term", "source_file", "loaded_at",
]

BRONZE_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in _ALL_COLUMNS
) + " FROM survey_responses"

_ANSWERS = _ALL_COLUMNS[1:16]

DELIVERY_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT delivery_id, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
       count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share
FROM survey_responses GROUP BY delivery_id"""
    for c in _ANSWERS
)

SILVER_FILTER_AUDIT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS rows_before,
  CAST(count(*) FILTER (WHERE {_CLEAN_FLAG}) AS BIGINT) AS rows_after,
  CAST(count(*) - count(*) FILTER (WHERE {_CLEAN_FLAG}) AS BIGINT) AS excluded
FROM survey_responses"""

_TEXT_COLUMNS = [
    "Gender", "High_School_Type", "Scholarship", "Additional_Work", "Sports_activity", "Transportation",
    "Attendance", "Reading", "Notes", "Listening_in_Class", "Project_work", "Grade",
]

CATEGORY_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows,
       count(*) / (SELECT count(*) FROM survey_responses) AS share
FROM survey_responses GROUP BY {c}"""
    for c in _TEXT_COLUMNS
)

_SCHOLARSHIP_OK = r"(Scholarship = 'None' OR regexp_full_match(replace(Scholarship, '%', ''), ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *'))"
_ACCEPT = {
    "Grade": "Grade IN ('AA', 'BA', 'BB', 'CB', 'CC', 'DB', 'DC', 'DD', 'Fail')",
    "Gender": "Gender IN ('Male', 'Female')",
    "Attendance": "Attendance IN ('Never', 'Sometimes', 'Always')",
    **{c: f"{c} IN ('Yes', 'No')" for c in ["Additional_Work", "Sports_activity", "Reading", "Notes", "Listening_in_Class", "Project_work"]},
    "Scholarship": _SCHOLARSHIP_OK,
}

UNMAPPED_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS raw_value, CAST(count(*) AS BIGINT) AS rows
FROM survey_responses WHERE {c} IS NOT NULL AND NOT ({ok}) GROUP BY {c}"""
    for c, ok in _ACCEPT.items()
)

UNPARSED_VALUES_QUARANTINE_SQL = f"""SELECT delivery_id, _c0, loaded_at, 'Grade' AS column_name, Grade AS raw_value
FROM survey_responses WHERE {_CLEAN_FLAG} AND Grade IS NOT NULL AND NOT ({_ACCEPT["Grade"]})
UNION ALL
SELECT delivery_id, _c0, loaded_at, 'Scholarship', Scholarship
FROM survey_responses WHERE {_CLEAN_FLAG} AND Scholarship IS NOT NULL AND NOT {_SCHOLARSHIP_OK}"""

DUPLICATE_RESPONSES_SQL = (
    "SELECT delivery_id, _c0, loaded_at, CAST(count(*) AS BIGINT) AS copies FROM survey_responses GROUP BY "
    + ", ".join(_ALL_COLUMNS)
    + " HAVING count(*) > 1"
)

DUPLICATE_STUDENT_IDS_SQL = """SELECT delivery_id, Id, CAST(count(DISTINCT _c0) AS BIGINT) AS lines
FROM survey_responses WHERE Id IS NOT NULL GROUP BY delivery_id, Id HAVING count(DISTINCT _c0) >= 2"""

SCHOOL_TERM_COUNTS_SQL = """SELECT school_id, term, CAST(count(*) AS BIGINT) AS stored_rows,
  CAST(count(DISTINCT (delivery_id, _c0)) AS BIGINT) AS lines,
  CAST(count(DISTINCT delivery_id) AS BIGINT) AS deliveries,
  CAST(count(DISTINCT Id) AS BIGINT) AS students
FROM survey_responses GROUP BY school_id, term"""

PREVIEW_FIRST_ROWS_SQL = """SELECT CAST(row_number() OVER (ORDER BY loaded_at, delivery_id, TRY_CAST(_c0 AS BIGINT)) AS INTEGER) AS position, *
FROM (SELECT * FROM survey_responses ORDER BY loaded_at, delivery_id, TRY_CAST(_c0 AS BIGINT) LIMIT 20)"""

DEDUPE_RESPONSES_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id, _c0 ORDER BY loaded_at) AS rn FROM survey_responses)
WHERE rn = 1"""

LATEST_DELIVERY_ROWS_SQL = f"""SELECT d.* FROM ({DEDUPE_RESPONSES_SQL}) d
WHERE d.delivery_id IN (
  SELECT delivery_id FROM survey_deliveries s
  WHERE version = (SELECT max(version) FROM survey_deliveries t WHERE t.school_id = s.school_id AND t.term = s.term))"""

SILVER_CURRENT_SQL = "WITH silver AS (" + SILVER_ROWS_SQL.replace(
    "FROM survey_responses", f"FROM ({LATEST_DELIVERY_ROWS_SQL})"
) + ")\nSELECT * FROM silver"

LATE_DELIVERIES_SQL = """WITH c AS (
  SELECT *, epoch_us(delivered_at) - epoch_us(CAST(CASE split_part(term, '-', 2)
      WHEN 'spring' THEN make_date(CAST(split_part(term, '-', 1) AS INTEGER), 7, 1)
      ELSE make_date(CAST(split_part(term, '-', 1) AS INTEGER) + 1, 2, 1) END AS TIMESTAMP)) AS late_us
  FROM survey_deliveries)
SELECT delivery_id, school_id, term, version, delivered_at,
       CAST(floor(late_us / 86400000000) AS INTEGER) AS days_late
FROM c WHERE late_us >= 120 * CAST(86400000000 AS BIGINT)"""

_ANSWER_LIST = ", ".join(_ANSWERS)

REDELIVERY_DIFF_SQL = f"""WITH d AS ({DEDUPE_RESPONSES_SQL}),
present AS (SELECT DISTINCT delivery_id FROM survey_responses),
v AS (SELECT * FROM survey_deliveries WHERE delivery_id IN (SELECT delivery_id FROM present)),
pairs AS (SELECT n.delivery_id AS new_id, o.delivery_id AS old_id FROM v n JOIN v o
          ON n.school_id = o.school_id AND n.term = o.term AND n.version = o.version + 1),
newer AS (SELECT p.new_id, p.old_id, {_ANSWER_LIST}, count(*) AS c FROM d JOIN pairs p ON d.delivery_id = p.new_id
          GROUP BY ALL),
older AS (SELECT p.new_id, p.old_id, {_ANSWER_LIST}, count(*) AS c FROM d JOIN pairs p ON d.delivery_id = p.old_id
          GROUP BY ALL),
net AS (SELECT coalesce(n.new_id, o.new_id) AS new_id, coalesce(n.old_id, o.old_id) AS old_id,
               {", ".join(f"coalesce(n.{c}, o.{c}) AS {c}" for c in _ANSWERS)},
               coalesce(n.c, 0) - coalesce(o.c, 0) AS k
        FROM newer n FULL JOIN older o ON n.new_id = o.new_id AND n.old_id = o.old_id AND
             {" AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in _ANSWERS)})
SELECT new_id AS delivery_id, old_id AS previous_delivery_id,
       CASE WHEN k > 0 THEN 'extra' ELSE 'missing' END AS side, {_ANSWER_LIST}
FROM net, range(CAST(abs(k) AS BIGINT)) r WHERE k <> 0"""

DELIVERY_ROW_COUNT_CHECK_SQL = """WITH typed AS (SELECT delivery_id, count(DISTINCT _c0) AS n FROM survey_responses GROUP BY delivery_id),
text AS (SELECT file_name, count(*) AS n FROM survey_csv_lines
         WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *') GROUP BY file_name)
SELECT d.delivery_id, d.landing, d.declared_rows,
       CAST(CASE d.landing WHEN 'typed' THEN coalesce(t.n, 0) WHEN 'text' THEN coalesce(x.n, 0) ELSE 0 END AS BIGINT) AS found_rows,
       coalesce(d.declared_rows = CASE d.landing WHEN 'typed' THEN coalesce(t.n, 0) WHEN 'text' THEN coalesce(x.n, 0) ELSE 0 END, false) AS passed
FROM survey_deliveries d LEFT JOIN typed t ON t.delivery_id = d.delivery_id LEFT JOIN text x ON x.file_name = d.file_name"""

CSV_HEADER_CHECK_SQL = """SELECT f.file_name, h.line AS header,
  coalesce(h.line = ',Id,Student_Age,Gender,High_School_Type,Scholarship,Additional_Work,Sports_activity,Transportation,Weekly_Study_Hours,Attendance,Reading,Notes,Listening_in_Class,Project_work,Grade', false) AS passed
FROM (SELECT DISTINCT file_name FROM survey_csv_lines) f
LEFT JOIN survey_csv_lines h ON h.file_name = f.file_name AND h.line_no = 1"""

_BRONZE_COLUMNS = ", ".join(_ALL_COLUMNS[:-1])

BRONZE_PARTITION_REPLACE_SQL = f"""WITH present AS (SELECT DISTINCT delivery_id FROM survey_responses),
last AS (SELECT arg_max(delivery_id, (delivered_at, version, delivery_id)) AS delivery_id
         FROM survey_deliveries WHERE delivery_id IN (SELECT delivery_id FROM present) GROUP BY school_id, term)
SELECT {_BRONZE_COLUMNS} FROM ({DEDUPE_RESPONSES_SQL}) WHERE delivery_id IN (SELECT delivery_id FROM last)"""

GOLD_PUBLISH_SQL = SILVER_CLEAN_SQL

SILVER_QUALITY_REPORT_SQL = _on_silver(
    """SELECT 'columns' AS "check", 'silver' AS subject,
  'Additional_Work,Attendance,Grade,Grade_Numeric,Id,Listening_in_Class,Project_work,Scholarship,Sports_activity,Student_Age,Weekly_Study_Hours,delivery_id,loaded_at,school_id,source_file,term' AS observed,
  true AS passed
UNION ALL SELECT 'row_count', 'silver', CAST(count(*) AS VARCHAR), count(*) > 0 FROM silver
UNION ALL SELECT 'not_null', 'Id', CAST(count(*) FILTER (WHERE Id IS NULL) AS VARCHAR), count(*) FILTER (WHERE Id IS NULL) = 0 FROM silver
UNION ALL SELECT 'forbidden_value', 'Id', CAST(count(*) FILTER (WHERE Id IN (5113, 5127)) AS VARCHAR),
                 count(*) FILTER (WHERE Id IN (5113, 5127)) = 0 FROM silver
UNION ALL SELECT 'not_null', 'Grade_Numeric', CAST(count(*) FILTER (WHERE Grade_Numeric IS NULL) AS VARCHAR),
                 count(*) FILTER (WHERE Grade_Numeric IS NULL) = 0 FROM silver"""
)

GOLD_QUALITY_REPORT_SQL = f"""WITH g1 AS ({HOURS_BY_SCHOLARSHIP_SQL}), g2 AS ({HOURS_BY_GRADE_SQL}),
g6 AS ({HOURS_BY_ANY_SCHOLARSHIP_SQL}), a10 AS ({HOURS_GRADE_CORRELATION_UNFILTERED_SQL})
SELECT 'row_count' AS "check", 'hours_by_scholarship' AS subject, CAST(count(*) AS VARCHAR) AS observed,
       count(*) BETWEEN 1 AND 4 AS passed FROM g1
UNION ALL SELECT 'row_count', 'hours_by_grade', CAST(count(*) AS VARCHAR), count(*) > 0 FROM g2
UNION ALL SELECT 'not_null', 'hours_by_grade.Grade_Numeric', CAST(count(*) FILTER (WHERE Grade_Numeric IS NULL) AS VARCHAR),
                 count(*) FILTER (WHERE Grade_Numeric IS NULL) = 0 FROM g2
UNION ALL SELECT 'forbidden_value', 'hours_by_any_scholarship.Scholarship', CAST(count(*) FILTER (WHERE Scholarship = 0) AS VARCHAR),
                 count(*) FILTER (WHERE Scholarship = 0) = 0 FROM g6
UNION ALL SELECT 'not_null', 'hours_by_any_scholarship.avg_study_hours', CAST(count(*) FILTER (WHERE avg_study_hours IS NULL) AS VARCHAR),
                 count(*) FILTER (WHERE avg_study_hours IS NULL) = 0 FROM g6
UNION ALL SELECT 'not_null', 'hours_grade_correlation_unfiltered.correlation', CAST(count(*) FILTER (WHERE correlation IS NULL) AS VARCHAR),
                 count(*) FILTER (WHERE correlation IS NULL) = 0 FROM a10"""

# ------------------------------------------------------------- CSV text

# Cells of a line: after a leading comma is added, each cell is a comma followed
# by either a quoted run (escaped quotes allowed) or anything up to the next comma.
_CELLS = r"""regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)"""


def _cell(i: int) -> str:
    """SQL text of cell i (0-based) of ``cells``: unquoted, unescaped, '' as NULL."""
    raw = f"cells[{i + 1}]"
    unq = (
        f"CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
        f"THEN replace({raw}[2:length({raw}) - 1], '\\\"', '\"') ELSE {raw} END"
    )
    return f"nullif({unq}, '')"


_SURVEY = [
    "_c0", "Id", "Student_Age", "Gender", "High_School_Type", "Scholarship", "Additional_Work", "Sports_activity",
    "Transportation", "Weekly_Study_Hours", "Attendance", "Reading", "Notes", "Listening_in_Class", "Project_work",
    "Grade",
]

_DATA_LINES = f"""SELECT file_name, line_no, line, {_CELLS} AS cells FROM survey_csv_lines
WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *')"""

_RAW_CELLS = ", ".join(f"{_cell(i)} AS {n}" for i, n in enumerate(_SURVEY))

CSV_SCAN_RAW_SQL = f"""SELECT {_RAW_CELLS}, file_name AS source_file FROM ({_DATA_LINES})"""

_NUMBER = r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *'"


def _typed(name: str) -> str:
    if name == "Id":
        return f"CASE WHEN regexp_full_match(Id, '[+-]?[0-9]+') THEN TRY_CAST(Id AS BIGINT) END AS Id"
    if name == "Student_Age":
        return "CASE WHEN regexp_full_match(Student_Age, '[+-]?[0-9]+') THEN TRY_CAST(Student_Age AS INTEGER) END AS Student_Age"
    if name == "Weekly_Study_Hours":
        return f"CASE WHEN regexp_full_match(Weekly_Study_Hours, {_NUMBER}) THEN CAST(trim(Weekly_Study_Hours) AS DOUBLE) END AS Weekly_Study_Hours"
    return name


_TYPED = ", ".join(_typed(n) for n in _SURVEY)

CSV_SCAN_TYPED_SQL = f"""SELECT {_TYPED}, source_file, line_no
FROM (SELECT {_RAW_CELLS}, file_name AS source_file, line_no FROM ({_DATA_LINES}))"""

BRONZE_INGEST_CSV_SQL = f"""SELECT {", ".join(_SURVEY)}, d.delivery_id, d.school_id, d.term, t.source_file
FROM ({CSV_SCAN_TYPED_SQL}) t LEFT JOIN survey_deliveries d ON d.file_name = t.source_file"""

BRONZE_LINES_SQL = f"""SELECT {", ".join(_SURVEY)}, d.delivery_id, d.school_id, d.term, t.source_file, t.line_no
FROM ({CSV_SCAN_TYPED_SQL}) t LEFT JOIN survey_deliveries d ON d.file_name = t.source_file"""

CSV_MALFORMED_LINES_SQL = f"""SELECT file_name, line_no, reason, line FROM (
  SELECT file_name, line_no, line,
    CASE WHEN len(cells) <> 16 THEN 'cells'
         WHEN r_id IS NOT NULL AND NOT (regexp_full_match(r_id, '[+-]?[0-9]+') AND TRY_CAST(r_id AS BIGINT) IS NOT NULL) THEN 'Id'
         WHEN r_age IS NOT NULL AND NOT (regexp_full_match(r_age, '[+-]?[0-9]+') AND TRY_CAST(r_age AS INTEGER) IS NOT NULL) THEN 'Student_Age'
         WHEN r_h IS NOT NULL AND NOT regexp_full_match(r_h, {_NUMBER}) THEN 'Weekly_Study_Hours' END AS reason
  FROM (SELECT *, {_cell(1)} AS r_id, {_cell(2)} AS r_age, {_cell(9)} AS r_h FROM ({_DATA_LINES})))
WHERE reason IS NOT NULL"""

_BRONZE_COLS = ", ".join([*_SURVEY, "delivery_id", "school_id", "term", "source_file"])

MERGE_CSV_INTO_HISTORY_SQL = f"""WITH src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, delivery_id, _c0 ORDER BY line_no DESC) AS rn
    FROM ({BRONZE_LINES_SQL})) WHERE rn = 1),
hist AS (SELECT {_BRONZE_COLS} FROM ({DEDUPE_RESPONSES_SQL}))
SELECT {_BRONZE_COLS} FROM hist h
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.delivery_id = h.delivery_id AND s._c0 = h._c0)
UNION ALL SELECT {_BRONZE_COLS} FROM src"""

_SILVER_NO_LOAD = SILVER_ROWS_SQL.replace(", loaded_at\nFROM survey_responses", f"\nFROM (SELECT {_BRONZE_COLS} FROM survey_responses UNION ALL SELECT {_BRONZE_COLS} FROM ({BRONZE_INGEST_CSV_SQL}))")

LAYERED_REFRESH_SQL = f"WITH silver AS ({_SILVER_NO_LOAD})\nSELECT * FROM silver"

# ------------------------------------------------------------- single operators on the survey tables

_GRADE_CASE = """CAST(CASE Grade WHEN 'AA' THEN 8 WHEN 'BA' THEN 7 WHEN 'BB' THEN 6 WHEN 'CB' THEN 5
                 WHEN 'CC' THEN 4 WHEN 'DB' THEN 3 WHEN 'DC' THEN 2 WHEN 'DD' THEN 1
                 WHEN 'Fail' THEN 0 END AS INTEGER)"""

PARQUET_SCAN_SQL = "SELECT * FROM survey_responses"

PARQUET_OVERWRITE_SQL = SILVER_CLEAN_SQL

SQL_OVER_VIEW_SQL = SPORTS_HIGH_PERFORMANCE_SQL

ENCODE_ORDINAL_SQL = f"SELECT delivery_id, _c0, loaded_at, Grade, {_GRADE_CASE} AS Grade_Numeric FROM survey_responses"

ENCODE_FLAG_SQL = _on_silver(
    "SELECT *, CAST(CASE Sports_activity WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS Sports_activity_numeric FROM silver"
)

PARSE_PERCENT_SQL = r"""SELECT delivery_id, _c0, loaded_at, Scholarship,
       CASE WHEN Scholarship = 'None' THEN 0.0
            WHEN regexp_full_match(replace(Scholarship, '%', ''), ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
            THEN CAST(trim(replace(Scholarship, '%', '')) AS DOUBLE) / 100.0 END AS Scholarship_fraction
FROM survey_responses"""

BUCKETIZE_SQL = _on_silver(f"SELECT *, {AGE_BAND} AS Student_Age_Group FROM silver")

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (_c0, Transportation, Reading, Notes, High_School_Type, Gender) FROM survey_responses"

SELECT_COLUMNS_SQL = _on_silver("SELECT Project_work, Grade_Numeric FROM silver")

EXCLUDE_KEYS_SQL = f"SELECT * FROM survey_responses WHERE {_CLEAN_FLAG}"

FILTER_IN_SQL = _on_silver("SELECT * FROM silver WHERE Scholarship IN (0.25, 0.5, 0.75, 1.0)")

FILTER_VALID_PAIRS_SQL = _on_silver("SELECT * FROM silver WHERE Weekly_Study_Hours > 0 AND Grade_Numeric IS NOT NULL")

FILTER_NOT_EQUAL_SQL = _on_silver("SELECT * FROM silver WHERE Scholarship <> 0")

FILTER_EQUAL_SQL = _on_silver("SELECT * FROM silver WHERE Scholarship = 0")

FILTER_NULL_SQL = _on_silver("SELECT * FROM silver WHERE Grade_Numeric IS NULL")


def _yes_no(c: str) -> str:
    return f"CAST(CASE {c} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS {c}"


ENCODE_FLAGS_BULK_SQL = (
    "SELECT * REPLACE ("
    + ", ".join(_yes_no(c) for c in ["Additional_Work", "Reading", "Notes", "Listening_in_Class", "Project_work"])
    + ") FROM survey_responses"
)

ENCODE_BINARY_CATEGORY_SQL = (
    "SELECT * REPLACE (CAST(CASE Gender WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END AS INTEGER) AS Gender) FROM survey_responses"
)

ENCODE_ATTENDANCE_SQL = (
    "SELECT * REPLACE (CAST(CASE Attendance WHEN 'Never' THEN 0 WHEN 'Sometimes' THEN 1 WHEN 'Always' THEN 2 END AS INTEGER)"
    " AS Attendance) FROM survey_responses"
)

ROW_COUNT_SQL = _on_silver("SELECT CAST(count(*) AS BIGINT) AS rows FROM silver")

GROUP_MEAN_SQL = _on_silver("SELECT Attendance, avg(Grade_Numeric) AS avg_grade FROM silver GROUP BY Attendance")

GROUP_MEAN_ROUNDED_SQL = _on_silver(
    f"""SELECT term, CASE WHEN count(Grade_Numeric) > 0 THEN {_mean2("sum(Grade_Numeric)", "count(Grade_Numeric)")} END AS avg_grade
FROM silver GROUP BY term"""
)

GROUP_COUNT_SQL = _on_silver("SELECT school_id, CAST(count(*) AS BIGINT) AS rows FROM silver GROUP BY school_id")

CONDITIONAL_COUNT_SQL = _on_silver(
    "SELECT school_id, CAST(count(*) FILTER (WHERE Grade_Numeric >= 5) AS BIGINT) AS high_performers FROM silver GROUP BY school_id"
)

CONDITIONAL_RATE_SQL = _on_silver(
    f"""SELECT Listening_in_Class, CAST(count(*) AS BIGINT) AS student_count,
       CAST(count(*) FILTER (WHERE Grade_Numeric >= 5) AS BIGINT) AS high_performers,
       {_rate2("count(*) FILTER (WHERE Grade_Numeric >= 5)", "count(*)")} AS high_performance_rate
FROM silver GROUP BY Listening_in_Class"""
)

PEARSON_CORR_EXPR_SQL = _on_silver(f"SELECT {_corr('Weekly_Study_Hours', 'Grade_Numeric')} AS correlation FROM silver")

SORT_BY_KEY_SQL = HOURS_BY_ANY_SCHOLARSHIP_SQL + " ORDER BY Scholarship NULLS FIRST"

TRANSFORM_CHAIN_SQL = HOURS_BY_GRADE_SQL

CHECK_COLUMNS_SQL = """SELECT 'columns' AS "check", 'silver' AS subject,
  'Additional_Work,Attendance,Grade,Grade_Numeric,Id,Listening_in_Class,Project_work,Scholarship,Sports_activity,Student_Age,Weekly_Study_Hours,delivery_id,loaded_at,school_id,source_file,term' AS observed,
  true AS passed"""

CHECK_ROW_COUNT_SQL = _on_silver(
    """SELECT 'row_count' AS "check", 'silver' AS subject, CAST(count(*) AS VARCHAR) AS observed, count(*) >= 1 AS passed FROM silver"""
)

CHECK_NOT_NULL_SQL = _on_silver(
    """SELECT 'not_null' AS "check", 'Id' AS subject, CAST(count(*) FILTER (WHERE Id IS NULL) AS VARCHAR) AS observed,
       count(*) FILTER (WHERE Id IS NULL) = 0 AS passed FROM silver
UNION ALL SELECT 'not_null', 'Grade_Numeric', CAST(count(*) FILTER (WHERE Grade_Numeric IS NULL) AS VARCHAR),
       count(*) FILTER (WHERE Grade_Numeric IS NULL) = 0 FROM silver"""
)

CHECK_FORBIDDEN_VALUE_SQL = _on_silver(
    """SELECT 'forbidden_value' AS "check", 'Id' AS subject, CAST(count(*) FILTER (WHERE Id IN (5113, 5127)) AS VARCHAR) AS observed,
       count(*) FILTER (WHERE Id IN (5113, 5127)) = 0 AS passed FROM silver"""
)

TABLE_DIFF_SQL = f"""SELECT 'extra' AS side, * FROM (SELECT * FROM survey_responses EXCEPT ALL SELECT * FROM ({DEDUPE_RESPONSES_SQL}))
UNION ALL
SELECT 'missing' AS side, * FROM (SELECT * FROM ({DEDUPE_RESPONSES_SQL}) EXCEPT ALL SELECT * FROM survey_responses)"""

FIND_DUPLICATES_SQL = """SELECT delivery_id, _c0, CAST(count(*) AS BIGINT) AS copies FROM survey_responses
GROUP BY delivery_id, _c0 HAVING count(*) > 1"""


# ------------------------------------------------------------- further analyses

SCHOLARSHIP_HOURS_TEST_SQL = _on_silver(
    """WITH g AS (
  SELECT count(*) FILTER (WHERE Scholarship > 0) AS n_s, avg(h) FILTER (WHERE Scholarship > 0) AS m_s,
         var_samp(h) FILTER (WHERE Scholarship > 0) AS v_s,
         count(*) FILTER (WHERE Scholarship = 0) AS n_n, avg(h) FILTER (WHERE Scholarship = 0) AS m_n,
         var_samp(h) FILTER (WHERE Scholarship = 0) AS v_n
  FROM (SELECT Scholarship, Weekly_Study_Hours AS h FROM silver
        WHERE Weekly_Study_Hours IS NOT NULL AND Scholarship IS NOT NULL))
SELECT CAST(n_s AS BIGINT) AS n_scholarship, m_s AS mean_scholarship, v_s AS var_scholarship,
       CAST(n_n AS BIGINT) AS n_none, m_n AS mean_none, v_n AS var_none,
       m_s - m_n AS mean_difference,
       CASE WHEN n_s >= 2 AND n_n >= 2 AND v_s / n_s + v_n / n_n > 0
            THEN (m_s - m_n) / sqrt(v_s / n_s + v_n / n_n) END AS t_statistic,
       CASE WHEN n_s >= 2 AND n_n >= 2 AND v_s / n_s + v_n / n_n > 0
            THEN pow(v_s / n_s + v_n / n_n, 2) / (pow(v_s / n_s, 2) / (n_s - 1) + pow(v_n / n_n, 2) / (n_n - 1)) END
            AS degrees_of_freedom
FROM g"""
)

SCHOOL_TERM_SCORECARD_CURRENT_SQL = SCHOOL_TERM_SCORECARD_SQL.replace(
    SILVER_ROWS_SQL, SILVER_ROWS_SQL.replace("FROM survey_responses", f"FROM ({LATEST_DELIVERY_ROWS_SQL})")
)


# ------------------------------------------------------------- deliveries, versions and students over time

DELIVERY_LEDGER_SQL = f"""WITH every AS (
  SELECT source_file AS file_name, Id, row_number() OVER (PARTITION BY delivery_id, _c0 ORDER BY loaded_at) AS copy FROM survey_responses
  UNION ALL SELECT source_file, Id, 1 FROM ({CSV_SCAN_TYPED_SQL})),
files AS (SELECT file_name FROM survey_deliveries UNION SELECT file_name FROM survey_csv_lines UNION SELECT file_name FROM every),
why AS (
  SELECT e.file_name, CASE
    WHEN NOT EXISTS (SELECT 1 FROM survey_deliveries d WHERE d.file_name = e.file_name) THEN 'unlisted'
    WHEN copy > 1 THEN 'repeated'
    WHEN e.file_name IN (SELECT d.file_name FROM survey_deliveries d JOIN survey_deliveries n
                         ON n.school_id = d.school_id AND n.term = d.term AND n.version > d.version) THEN 'superseded'
    WHEN Id IS NULL OR Id IN (5113, 5127) THEN 'excluded' ELSE 'current' END AS reason
  FROM every e)
SELECT f.file_name, count(reason) AS received,
       {", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS {r}" for r in ["unlisted", "repeated", "superseded", "excluded", "current"])}
FROM files f LEFT JOIN why w ON w.file_name = f.file_name GROUP BY f.file_name"""

SCHOOL_VALUE_ADDED_SQL = f"""WITH single AS (
  SELECT Id, term, any_value(school_id) AS school_id, any_value(Grade_Numeric) AS grade FROM ({SILVER_CURRENT_SQL})
  GROUP BY Id, term HAVING count(*) = 1 AND count(Grade_Numeric) = 1),
pairs AS (
  SELECT *, lag(grade) OVER (PARTITION BY Id ORDER BY left(term, 4), CASE WHEN term LIKE '%fall' THEN 1 ELSE 0 END) AS earlier FROM single),
gains AS (
  SELECT school_id, grade, grade - avg(grade) OVER (PARTITION BY term, earlier) AS gain FROM pairs WHERE earlier IS NOT NULL)
SELECT school_id, count(*) AS comparisons, avg(grade) AS mean_grade, avg(gain) AS value_added,
       stddev_samp(gain) / sqrt(count(*)) AS std_error
FROM gains GROUP BY school_id"""

_CUBE = ["school_id", "term", "Scholarship", "Sports_activity", "Project_work", "Student_Age_Group"]

# Exact numbers of students; the query estimates them.
DASHBOARD_CUBE_SQL = f"""SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _CUBE)}) AS split_by, {", ".join(_CUBE)},
       count(*) AS rows, count(DISTINCT Id) AS students, avg(Weekly_Study_Hours) AS mean_hours, avg(Grade_Numeric) AS mean_grade,
       {_rate2("count(*) FILTER (WHERE Grade_Numeric >= 5)", "count(*)")} AS high_performance_rate
FROM (SELECT *, {AGE_BAND} AS Student_Age_Group FROM ({SILVER_CURRENT_SQL})) GROUP BY CUBE ({", ".join(_CUBE)})"""


def _repaired(c: str, values: list[str], more: str = "") -> str:
    text = f"translate(trim({c}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"CASE {text} " + " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values) + f" {more} ELSE {c} END AS {c}"


_REPAIRED_TEXTS = ", ".join(
    [
        _repaired("Grade", ["AA", "BA", "BB", "CB", "CC", "DB", "DC", "DD", "Fail"]),
        _repaired("Attendance", ["Never", "Sometimes", "Always"]),
        _repaired("Scholarship", ["None"]),
        *[_repaired(c, ["Yes", "No"], "WHEN 'y' THEN 'Yes' WHEN 'n' THEN 'No'") for c in ["Additional_Work", "Sports_activity", "Listening_in_Class", "Project_work"]],
    ]
)
_REPAIRED_NUMBERS = ", ".join(
    [
        *[f"CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+([.]0+)? *') THEN split_part(trim({c}), '.', 1) ELSE {c} END AS {c}" for c in ["Id", "Student_Age"]],
        "replace(Weekly_Study_Hours, ',', '.') AS Weekly_Study_Hours",
    ]
)

SILVER_REPAIRED_SQL = LAYERED_REFRESH_SQL.replace("FROM survey_responses", f"FROM (SELECT * REPLACE ({_REPAIRED_TEXTS}) FROM survey_responses)").replace(
    f"SELECT {_RAW_CELLS}, file_name AS source_file, line_no FROM ({_DATA_LINES})",
    f"SELECT * REPLACE ({_REPAIRED_TEXTS}, {_REPAIRED_NUMBERS}) FROM (SELECT {_RAW_CELLS}, file_name AS source_file, line_no FROM ({_DATA_LINES}))",
)

_KNOWN_ROWS = SILVER_ROWS_SQL.replace("source_file, loaded_at", "month").replace("FROM survey_responses", "FROM known")

GOLD_RESULTS_HISTORY_SQL = f"""WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(delivered_at)), date_trunc('month', max(delivered_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM survey_deliveries),
counting AS (
  SELECT month, delivery_id FROM months m JOIN survey_deliveries d ON d.delivered_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, school_id, term ORDER BY version DESC, delivery_id DESC) = 1),
stored AS (SELECT {_BRONZE_COLS} FROM ({DEDUPE_RESPONSES_SQL}) UNION ALL SELECT {_BRONZE_COLS} FROM ({BRONZE_INGEST_CSV_SQL})),
known AS (SELECT s.*, c.month FROM stored s JOIN counting c ON c.delivery_id = s.delivery_id),
silver AS ({_KNOWN_ROWS})
SELECT month, 'hours_by_scholarship' AS analysis, CAST(Scholarship AS VARCHAR) AS answer, avg(Weekly_Study_Hours) AS value
FROM silver WHERE Scholarship IN (0.25, 0.5, 0.75, 1.0) GROUP BY month, Scholarship
UNION ALL SELECT month, 'hours_by_grade', CAST(Grade_Numeric AS VARCHAR), avg(Weekly_Study_Hours)
FROM silver WHERE Weekly_Study_Hours > 0 AND Grade_Numeric IS NOT NULL GROUP BY month, Grade_Numeric
UNION ALL SELECT month, 'grade_by_project_work', Project_work, avg(Grade_Numeric) FROM silver GROUP BY month, Project_work
UNION ALL SELECT month, 'sports_high_performance', Sports_activity, {_rate2("count(*) FILTER (WHERE Grade_Numeric >= 5)", "count(*)")}
FROM silver GROUP BY month, Sports_activity
UNION ALL SELECT month, 'grade_by_age_band', {AGE_BAND} AS band,
       CASE WHEN count(Grade_Numeric) > 0 THEN {_mean2("sum(Grade_Numeric)", "count(Grade_Numeric)")} END FROM silver GROUP BY month, band
UNION ALL SELECT m.month, 'hours_grade_correlation', NULL, {_corr("Weekly_Study_Hours", "Grade_Numeric")}
FROM months m LEFT JOIN (SELECT * FROM silver WHERE Weekly_Study_Hours > 0 AND Grade_Numeric IS NOT NULL) s ON s.month = m.month GROUP BY m.month"""


# ------------------------------------------------------------- timestamps as UTC wall time

_UTC_SOURCES = {
    "survey_responses": "(SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM survey_responses)",
    "survey_deliveries": "(SELECT * REPLACE (timezone('UTC', delivered_at) AS delivered_at) FROM survey_deliveries)",
}


def with_utc_timestamps(sql: str) -> str:
    """``sql`` reading the stored instants as plain UTC timestamps.

    Spark returns timestamps as UTC wall-clock values without a zone; reading
    the tables through these projections makes DuckDB return the same.
    """
    import re

    def swap(m: re.Match) -> str:
        return f"{m.group(1)} {_UTC_SOURCES[m.group(2)]}"

    return re.sub(r"\b(FROM|JOIN)\s+(survey_responses|survey_deliveries)\b", swap, sql)


for _name, _value in list(globals().items()):
    if _name.endswith("_SQL") and isinstance(_value, str):
        globals()[_name] = with_utc_timestamps(_value)
