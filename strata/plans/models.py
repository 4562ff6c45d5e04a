"""Learned views of the survey: who performs well, predicted grades, profiles
and filled-in study hours.

Rows are the silver rows; students with an even Id train a model and students
with an odd Id are scored, so every score is on students the model never saw.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.models import (
    FeatureSpec,
    counted,
    feature_frame,
    feature_names,
    fit_on,
    linear_score,
    logistic_probability,
    numeric_means,
    standardized,
    with_features,
)
from strata.plans import survey as S

GRADE = "Grade_Numeric"
HOURS = "Weekly_Study_Hours"

# Survey answers the models may use: never the grade itself or identifiers.
ANSWER_FEATURES = FeatureSpec(
    numeric=["Student_Age", "Scholarship", HOURS],
    categorical={
        "Additional_Work": ["Yes", "No"],
        "Sports_activity": ["Yes", "No"],
        "Listening_in_Class": ["Yes", "No"],
        "Project_work": ["Yes", "No"],
        "Attendance": ["Never", "Sometimes", "Always"],
    },
    binned={HOURS: (2.5, 13)},
)

SCORED_KEYS = ["delivery_id", "loaded_at", "Id", "term"]


def _split(silver: DataFrame):
    graded = silver.where(F.col(GRADE).isNotNull())
    train = graded.where(F.col("Id") % 2 == 0)
    test = graded.where(F.col("Id") % 2 != 0)
    return train, test


def high_performer_classifier(silver: DataFrame) -> DataFrame:
    """Probability that a held-out student is a high performer (grade CB or better)."""
    train, test = _split(silver)
    means = numeric_means(train, ANSWER_FEATURES.numeric)
    label = S.is_high_performer(GRADE).cast("double")
    answers = counted(train.select(label.alias("label"), *ANSWER_FEATURES.numeric, *ANSWER_FEATURES.categorical))
    train_f = with_features(answers, ANSWER_FEATURES, means, ["label", "weight"])
    model = fit_on(train_f, LogisticRegression(maxIter=100, regParam=1e-4, labelCol="label", weightCol="weight"))
    test_f = feature_frame(test, ANSWER_FEATURES, means, [*SCORED_KEYS, GRADE])
    prob = logistic_probability(feature_names(test_f), model.coefficients.toArray(), model.intercept)
    return test_f.select(
        *SCORED_KEYS,
        (F.col(GRADE) >= S.HIGH_PERFORMER_MIN).alias("label"),
        prob.alias("probability"),
    )


def grade_regression(silver: DataFrame) -> DataFrame:
    """Predicted numeric grade of held-out students."""
    train, test = _split(silver)
    means = numeric_means(train, ANSWER_FEATURES.numeric)
    train_f = with_features(train.withColumn("label", F.col(GRADE).cast("double")), ANSWER_FEATURES, means, ["label"])
    model = fit_on(train_f, LinearRegression(maxIter=100, regParam=1e-4, featuresCol="features", labelCol="label"))
    test_f = feature_frame(test, ANSWER_FEATURES, means, [*SCORED_KEYS, GRADE])
    pred = linear_score(feature_names(test_f), model.coefficients.toArray(), model.intercept)
    return test_f.select(*SCORED_KEYS, F.col(GRADE).alias("actual"), pred.alias("predicted"))


PROFILE_COLUMNS = [HOURS, GRADE, "Scholarship", "Student_Age"]
PROFILE_NAMES = ["hours_z", "grade_z", "scholarship_z", "age_z"]


def student_profile_clusters(silver: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Four student profiles by standardised hours, grade, scholarship and age.

    k-means runs to convergence; each row is then assigned to its nearest
    centre (ties to the smaller cluster number) and the profile reports how
    many rows it holds and where its centre lies.
    """
    rows = silver.dropna(subset=PROFILE_COLUMNS)
    z, _ = standardized(rows, PROFILE_COLUMNS)
    zcols = [f"{c}_z" for c in PROFILE_COLUMNS]
    vec = VectorAssembler(inputCols=zcols, outputCol="features").transform(counted(z.select(*zcols)))
    model = fit_on(vec, KMeans(k=k, seed=seed, maxIter=300, tol=1e-9, weightCol="weight"))
    centres = model.clusterCenters()
    # Nearest centre by squared distance, first (smallest) cluster number on ties.
    dist = [
        sum((F.col(c) - F.lit(float(centre[i]))) ** 2 for i, c in enumerate(zcols)) for centre in centres
    ]
    best = F.lit(0)
    best_d = dist[0]
    for j in range(1, len(dist)):
        better = dist[j] < best_d
        best = F.when(better, F.lit(j)).otherwise(best)
        best_d = F.when(better, dist[j]).otherwise(best_d)
    counts = z.select(best.alias("cluster")).groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"))
    spark = silver.sparkSession
    frame = spark.createDataFrame(
        [(j, *[float(v) for v in centres[j]]) for j in range(len(centres))],
        "cluster int, " + ", ".join(f"{n} double" for n in PROFILE_NAMES),
    )
    return frame.join(counts, "cluster", "left").select(
        "cluster", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), *PROFILE_NAMES
    )


IMPUTE_FEATURES = FeatureSpec(
    numeric=["Student_Age", "Scholarship"],
    categorical={
        GRADE: list(range(9)),
        "Additional_Work": ["Yes", "No"],
        "Sports_activity": ["Yes", "No"],
        "Listening_in_Class": ["Yes", "No"],
        "Project_work": ["Yes", "No"],
        "Attendance": ["Never", "Sometimes", "Always"],
    },
)


@dataclass
class HoursModel:
    """Study hours as a linear function of a student's other answers."""

    means: Mapping[str, float]
    coefficients: Sequence[float]
    intercept: float

    def imputed(self, rows: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, Column]:
        """``rows`` with the features beside the columns ``keep``, and the expression of their hours, never below 0."""
        scored = feature_frame(rows, IMPUTE_FEATURES, self.means, keep)
        return scored, F.greatest(linear_score(feature_names(scored), self.coefficients, self.intercept), F.lit(0.0))


def learn_hours(rows: DataFrame, valid_hours: tuple[float, float] = (0, 60)) -> HoursModel:
    """Fit study hours on grade, attendance, the yes/no answers, age and scholarship.

    Only rows that report hours within ``valid_hours`` count (both ends
    included); sentinels and impossible values would bend the fit. Without any,
    the hours are 0.
    """
    known = rows.where(F.col(HOURS).between(*valid_hours))
    means = numeric_means(known, IMPUTE_FEATURES.numeric)
    if known.isEmpty():
        return HoursModel(means, [], 0.0)
    train = with_features(known.withColumn("label", F.col(HOURS)), IMPUTE_FEATURES, means, ["label"])
    model = fit_on(train, LinearRegression(maxIter=100, regParam=1e-4, featuresCol="features", labelCol="label"))
    return HoursModel(means, model.coefficients.toArray().tolist(), model.intercept)


def hours_imputation(silver: DataFrame, valid_hours: tuple[float, float] = (0, 60)) -> DataFrame:
    """Silver rows with missing study hours filled by ``learn_hours``; ``hours_imputed`` marks the filled rows."""
    scored, fill = learn_hours(silver, valid_hours).imputed(silver, silver.columns)
    return scored.select(
        *[F.coalesce(F.col(HOURS), fill).alias(HOURS) if c == HOURS else F.col(c) for c in silver.columns],
        F.col(HOURS).isNull().alias("hours_imputed"),
    )


def hours_imputation_accuracy(silver: DataFrame) -> DataFrame:
    """Imputed against known study hours of students with an odd id, learned from those with an even id alone.

    One row per held-out row with known hours, however odd the value: the
    imputation never sees them. ``error`` is imputed minus actual.
    """
    held_out = silver.where((F.col("Id") % 2 != 0) & F.col(HOURS).isNotNull())
    scored, fill = learn_hours(silver.where(F.col("Id") % 2 == 0)).imputed(held_out, [*SCORED_KEYS, HOURS])
    scored = scored.select(*SCORED_KEYS, F.col(HOURS).alias("actual"), fill.alias("imputed"))
    return scored.withColumn("error", F.col("imputed") - F.col("actual"))


def hours_imputation_report(silver: DataFrame) -> DataFrame:
    """Rows scored by ``hours_imputation_accuracy``, their mean absolute error, and that of the training rows' mean hours."""
    mean = silver.where((F.col("Id") % 2 == 0)).agg(F.avg(HOURS)).first()[0]
    return hours_imputation_accuracy(silver).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs("error")).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("actual") - F.lit(mean))).alias("error_of_the_mean"),
    )
