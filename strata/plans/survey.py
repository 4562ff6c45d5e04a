"""Student survey data: schema, code tables, thresholds and the silver rules.

Survey exports carry 16 columns bound by position; loaded rows add the
delivery details. The silver layer encodes grades, drops six columns that the
analyses do not use, removes rows of listed and missing student ids and turns
scholarship percentages into fractions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.bands import band
from strata.functions.codes import code_map
from strata.functions.numbers import parse_percent
from strata.operators.repair import closest_value, decimal_point, whole_number

# The 16 survey columns in file order, with their bronze types.
SURVEY_FIELDS = [
    ("_c0", "string"),
    ("Id", "bigint"),
    ("Student_Age", "int"),
    ("Gender", "string"),
    ("High_School_Type", "string"),
    ("Scholarship", "string"),
    ("Additional_Work", "string"),
    ("Sports_activity", "string"),
    ("Transportation", "string"),
    ("Weekly_Study_Hours", "double"),
    ("Attendance", "string"),
    ("Reading", "string"),
    ("Notes", "string"),
    ("Listening_in_Class", "string"),
    ("Project_work", "string"),
    ("Grade", "string"),
]
SURVEY_COLUMNS = [n for n, _ in SURVEY_FIELDS]
# The survey columns without the row index.
ANSWER_COLUMNS = SURVEY_COLUMNS[1:]
# Delivery details that loaded rows carry after the survey columns.
DELIVERY_COLUMNS = ["delivery_id", "school_id", "term", "source_file"]
# The header line a clean export starts with (the row-index name is blank).
EXPECTED_HEADER = "," + ",".join(SURVEY_COLUMNS[1:])

# Letter grades and their points.
GRADE_POINTS = {"AA": 8, "BA": 7, "BB": 6, "CB": 5, "CC": 4, "DB": 3, "DC": 2, "DD": 1, "Fail": 0}
# Yes/no answers.
YES_NO = {"Yes": 1, "No": 0}
# Gender answers.
GENDER_CODES = {"Male": 1, "Female": 0}
# Attendance answers, from least to most.
ATTENDANCE_CODES = {"Never": 0, "Sometimes": 1, "Always": 2}
# Yes/no survey columns.
YES_NO_COLUMNS = ["Additional_Work", "Sports_activity", "Reading", "Notes", "Listening_in_Class", "Project_work"]
# Text columns whose values are free or coded categories.
TEXT_COLUMNS = [
    "Gender",
    "High_School_Type",
    "Scholarship",
    "Additional_Work",
    "Sports_activity",
    "Transportation",
    "Attendance",
    "Reading",
    "Notes",
    "Listening_in_Class",
    "Project_work",
    "Grade",
]

# Student ids removed in silver.
EXCLUDED_IDS = (5113, 5127)
# Columns silver drops.
DROPPED_COLUMNS = ["_c0", "Transportation", "Reading", "Notes", "High_School_Type", "Gender"]
# The text that means "no scholarship".
NO_SCHOLARSHIP = "None"
# The four standard scholarship tiers, as fractions.
STANDARD_TIERS = [0.25, 0.5, 0.75, 1.0]
# Grade points from which a student counts as a high performer (CB or better).
HIGH_PERFORMER_MIN = 5
# Age bands: (label, lowest age, first age above the band); other ages and NULL get AGE_DEFAULT.
AGE_BANDS = [("Below 18", None, 18), ("18-22", 18, 23)]
AGE_DEFAULT = "Above 22"
# Factors kept in silver whose answers are compared.
SILVER_FACTORS = ["Additional_Work", "Sports_activity", "Attendance", "Listening_in_Class", "Project_work"]

# Silver columns, in order: Grade_Numeric follows Grade.
SILVER_COLUMNS = [
    "Id",
    "Student_Age",
    "Scholarship",
    "Additional_Work",
    "Sports_activity",
    "Weekly_Study_Hours",
    "Attendance",
    "Listening_in_Class",
    "Project_work",
    "Grade",
    "Grade_Numeric",
    "delivery_id",
    "school_id",
    "term",
    "source_file",
    "loaded_at",
]


def keep_student(id_col: str = "Id"):
    """The silver row filter: Id present and not one of the excluded ids."""
    return F.col(id_col).isNotNull() & ~F.col(id_col).isin(list(EXCLUDED_IDS))


def grade_points(col: str = "Grade"):
    return code_map(col, GRADE_POINTS).cast("int")


def is_high_performer(col: str = "Grade_Numeric"):
    return F.col(col) >= F.lit(HIGH_PERFORMER_MIN)


def age_band(col: str = "Student_Age"):
    return band(col, AGE_BANDS, AGE_DEFAULT)


def answer_repairs() -> dict[str, Column]:
    """Repaired texts of the answers that silver keeps: accepted values in other case or between spaces, Y and N."""
    fixes = {"Grade": closest_value("Grade", list(GRADE_POINTS)), "Attendance": closest_value("Attendance", list(ATTENDANCE_CODES))}
    yes_no = {**{v: v for v in YES_NO}, "Y": "Yes", "N": "No"}
    fixes |= {c: closest_value(c, yes_no) for c in SILVER_FACTORS if c in YES_NO_COLUMNS}
    return fixes | {"Scholarship": closest_value("Scholarship", [NO_SCHOLARSHIP])}


def number_repairs() -> dict[str, Column]:
    """Repaired texts of the number cells of CSV lines, which typed rows no longer have."""
    return {"Id": whole_number("Id"), "Student_Age": whole_number("Student_Age"), "Weekly_Study_Hours": decimal_point("Weekly_Study_Hours")}


def clean(rows: DataFrame) -> DataFrame:
    """Silver rules over typed survey rows.

    Keeps rows with a present, non-excluded Id; drops the six unused columns;
    adds Grade_Numeric right after Grade; replaces Scholarship by its
    fraction. Every other column keeps its value; repeated rows stay. Columns
    the input lacks (such as loaded_at) are simply absent from the output.
    """
    out = []
    for c in rows.columns:
        if c in DROPPED_COLUMNS:
            continue
        if c == "Scholarship":
            out.append(parse_percent(F.col(c), NO_SCHOLARSHIP).alias(c))
        else:
            out.append(F.col(c))
        if c == "Grade":
            out.append(grade_points("Grade").alias("Grade_Numeric"))
    return rows.where(keep_student()).select(*out)
