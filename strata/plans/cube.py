"""One gold table with the key figures for every choice of school, term and answers.

Dashboards ask for one way of splitting the rows at a time. The table holds
all of them, each in a folder of its own, so that a reader of one split opens
no other's files.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import rate_percent
from strata.plans import survey as S
from strata.sources.layers import parquet_overwrite

DIMENSIONS = ["school_id", "term", "Scholarship", "Sports_activity", "Project_work", "Student_Age_Group"]
#: Sketches of 2**12 registers: a standard error of 1.6%, and exact counts for small groups.
SKETCH_SIZE = 12


#: What is kept per combination of answers; combinations can be added up.
SUMS = ["rows", "hours", "with_hours", "grades", "with_grade", "high"]


def _added() -> list[Column]:
    """The sums and the sketch of the students of several combinations taken together."""
    return [*[F.sum(c).alias(c) for c in SUMS], F.hll_union_agg("students").alias("students")]


def _without(dimensions: list[str]) -> Column:
    """Every choice of ``dimensions`` as a struct in which those not chosen are NULL; ``chosen`` names the others."""
    choices = [set(c) for n in range(len(dimensions) + 1) for c in combinations(dimensions, n)]
    null = {d: F.when(F.lit(False), F.col(d)) for d in dimensions}
    one = [
        F.struct(F.lit(",".join(d for d in dimensions if d in c)).alias("chosen"), *[(F.col(d) if d in c else null[d]).alias(d) for d in dimensions])
        for c in choices
    ]
    return F.explode(F.array(*one)).alias("choice")


def dashboard_cube(silver: DataFrame) -> DataFrame:
    """Rows, students, mean hours, mean grade and high-performance rate for all 64 subsets of the dimensions.

    ``split_by`` names a row's dimensions, '' for the total; the others are
    NULL, as are missing answers. Detail rows are reduced to
    sums and a sketch of the students per combination; only these are copied
    for the subsets. The combinations of a school are brought together first,
    so that their copies are added up where they are made. What is split by
    school is then added up to what isn't. Students are estimated, a mean without values is NULL.
    """
    hours, grade = F.col("Weekly_Study_Hours"), F.col("Grade_Numeric")
    finest = (
        silver.withColumn("Student_Age_Group", S.age_band())
        .groupBy(*DIMENSIONS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_agg("Id", SKETCH_SIZE).alias("students"),
            F.sum(hours).alias("hours"),
            F.count(hours).alias("with_hours"),
            F.sum(grade).alias("grades"),
            F.count(grade).alias("with_grade"),
            F.count_if(S.is_high_performer()).alias("high"),
        )
    )
    school, others = DIMENSIONS[0], DIMENSIONS[1:]
    each = finest.repartition(school).select(school, _without(others), *SUMS, "students").select(school, "choice.*", *SUMS, "students")
    by_school = each.groupBy(school, "chosen", *others).agg(*_added())
    all_schools = by_school.groupBy("chosen", *others).agg(*_added())
    named = by_school.withColumn("split_by", F.concat_ws(",", F.lit(school), F.nullif("chosen", F.lit(""))))
    both = named.unionByName(all_schools.withColumnRenamed("chosen", "split_by"), allowMissingColumns=True)
    return both.select(
        "split_by",
        *DIMENSIONS,
        "rows",
        F.hll_sketch_estimate("students").alias("students"),
        (F.col("hours") / F.nullif("with_hours", F.lit(0))).alias("mean_hours"),
        (F.col("grades") / F.nullif("with_grade", F.lit(0))).alias("mean_grade"),
        rate_percent(F.col("high"), F.col("rows")).alias("high_performance_rate"),
    )


def write_cube(silver: DataFrame, path: str) -> None:
    """Store the cube of ``silver`` at ``path``, one folder per ``split_by``, replacing it whole."""
    parquet_overwrite(dashboard_cube(silver), path, partition_by=["split_by"])


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """The stored cube; a filter on ``split_by`` opens only that split's files."""
    types = "bigint, string, double, string, string, string, bigint, bigint, double, double, double".split(", ")
    names = [*DIMENSIONS, "rows", "students", "mean_hours", "mean_grade", "high_performance_rate"]
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, types))
    stored = spark.read.schema(f"{schema}, split_by string").parquet(path)
    # An empty text can't name a folder: Spark stores it as it stores NULL.
    return stored.select(F.coalesce("split_by", F.lit("")).alias("split_by"), *names)
