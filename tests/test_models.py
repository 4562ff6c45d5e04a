"""Learned views checked by their laws on held-out students and by brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from tests.conftest import folder


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request):
    return folder(request.param)


def _auc(label, score) -> float:
    ranks = pd.Series(score).rank().to_numpy()
    pos = np.asarray(label, bool)
    n1, n0 = pos.sum(), (~pos).sum()
    return float((ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0))


def test_classifier_scores_held_out_students(spark, root):
    df = jobs.high_performer_classifier(spark, root)
    assert df.columns == ["delivery_id", "loaded_at", "Id", "term", "label", "probability"]
    pdf = df.toPandas()
    silver = jobs.silver_rows(spark, root)
    held_out = silver.where(F.col("Grade_Numeric").isNotNull() & (F.col("Id") % 2 != 0)).count()
    assert len(pdf) == held_out
    assert (pdf.Id % 2 != 0).all()
    assert pdf.probability.between(0, 1).all()
    assert _auc(pdf.label, pdf.probability) >= 0.75


def test_regression_beats_the_training_mean(spark, root):
    pdf = jobs.grade_regression(spark, root).toPandas()
    silver = jobs.silver_rows(spark, root)
    mean = silver.where(F.col("Grade_Numeric").isNotNull() & (F.col("Id") % 2 == 0)).agg(F.avg("Grade_Numeric")).first()[0]
    rmse = np.sqrt(((pdf.predicted - pdf.actual) ** 2).mean())
    base = np.sqrt(((mean - pdf.actual) ** 2).mean())
    assert rmse <= 0.9 * base


def test_profiles_are_a_local_optimum(spark, root):
    out = jobs.student_profile_clusters(spark, root).toPandas().sort_values("cluster")
    assert list(out.cluster) == [0, 1, 2, 3]
    cols = ["Weekly_Study_Hours", "Grade_Numeric", "Scholarship", "Student_Age"]
    rows = jobs.silver_rows(spark, root).dropna(subset=cols).select(*cols).toPandas().to_numpy(float)
    z = (rows - rows.mean(axis=0)) / rows.std(axis=0)
    centres = out[["hours_z", "grade_z", "scholarship_z", "age_z"]].to_numpy()
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    assert out.rows.sum() == len(z)
    for j in range(4):
        assert out.rows.iloc[j] == (nearest == j).sum()
        assert np.allclose(z[nearest == j].mean(axis=0), centres[j], atol=1e-3)


def test_imputation_fills_only_missing_hours(spark, root):
    silver = jobs.silver_rows(spark, root)
    out = jobs.hours_imputation(spark, root)
    assert out.columns == silver.columns + ["hours_imputed"]
    assert out.count() == silver.count()
    assert out.where(F.col("Weekly_Study_Hours").isNull()).count() == 0
    assert out.where("hours_imputed").count() == silver.where(F.col("Weekly_Study_Hours").isNull()).count()
    kept = out.where(~F.col("hours_imputed")).select(*silver.columns)
    assert kept.exceptAll(silver.where(F.col("Weekly_Study_Hours").isNotNull())).count() == 0


def test_imputation_beats_the_mean_on_hidden_hours(spark, root):
    from strata.plans import models

    silver = jobs.silver_rows(spark, root)
    known = F.col("Weekly_Study_Hours").between(0, 60)
    # Hide the hours of every third row whose hours are known, then fill them back.
    hide = known & (F.xxhash64("delivery_id", "Id", "loaded_at") % 3 == 0)
    masked = (
        silver.withColumn("_truth", F.col("Weekly_Study_Hours"))
        .withColumn("_hidden", hide)
        .withColumn("Weekly_Study_Hours", F.when(F.col("_hidden"), F.lit(None).cast("double")).otherwise(F.col("_truth")))
    )
    # Extra input columns pass through the imputation untouched, so the truth rides along.
    filled = models.hours_imputation(masked)
    pdf = filled.where("_hidden").select("Weekly_Study_Hours", "_truth").toPandas()
    mean = masked.where(~F.col("_hidden") & known).agg(F.avg("Weekly_Study_Hours")).first()[0]
    rmse = np.sqrt(((pdf.Weekly_Study_Hours - pdf._truth) ** 2).mean())
    base = np.sqrt(((mean - pdf._truth) ** 2).mean())
    assert len(pdf) > 0 and rmse < 0.9 * base
