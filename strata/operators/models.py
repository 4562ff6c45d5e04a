"""Feature building and model fitting on Spark MLlib.

Features are plain Spark expressions: numeric columns filled with their
training mean plus a "was missing" indicator, and categorical columns as one
indicator per listed level (anything else, NULL included, sets none). Fitting
is MLlib's distributed optimisation; only model coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class FeatureSpec:
    """Numeric columns, categorical columns with their levels, and numeric bins."""

    numeric: Sequence[str] = ()
    categorical: Mapping[str, Sequence[object]] = field(default_factory=dict)
    # column -> (width, bins): one indicator per fixed-width bin from 0, clamped at both ends
    binned: Mapping[str, tuple[float, int]] = field(default_factory=dict)


def numeric_means(train: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Training means of numeric columns (0.0 for a column with no values)."""
    if not cols:
        return {}
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: (row[c] if row[c] is not None else 0.0) for c in cols}


def feature_columns(spec: FeatureSpec, means: Mapping[str, float]) -> list:
    """The feature expressions, in a fixed order."""
    cols = []
    for c in spec.numeric:
        x = F.col(c).cast("double")
        cols.append(F.coalesce(x, F.lit(float(means[c]))).alias(f"f_{c}"))
        cols.append(x.isNull().cast("double").alias(f"f_{c}_missing"))
    for c, levels in spec.categorical.items():
        for i, level in enumerate(levels):
            cols.append(F.coalesce(F.col(c) == F.lit(level), F.lit(False)).cast("double").alias(f"f_{c}_{i}"))
    for c, (width, bins) in spec.binned.items():
        idx = F.least(F.greatest(F.floor(F.col(c) / F.lit(width)), F.lit(0)), F.lit(bins - 1))
        for b in range(bins):
            cols.append(F.coalesce(idx == F.lit(b), F.lit(False)).cast("double").alias(f"f_{c}_bin{b}"))
    return cols


def feature_frame(df: DataFrame, spec: FeatureSpec, means: Mapping[str, float], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus one ``f_*`` column per feature."""
    return df.select(*[F.col(k) for k in keep], *feature_columns(spec, means))


def feature_names(frame: DataFrame) -> list[str]:
    return [c for c in frame.columns if c.startswith("f_")]


def with_features(df: DataFrame, spec: FeatureSpec, means: Mapping[str, float], keep: Sequence[str], out: str = "features") -> DataFrame:
    """``keep`` columns plus the features assembled into one vector, for fitting."""
    wide = feature_frame(df, spec, means, keep)
    return VectorAssembler(inputCols=feature_names(wide), outputCol=out, handleInvalid="keep").transform(wide).select(*keep, out)


def linear_score(names: Sequence[str], coefficients, intercept: float):
    """intercept + sum(w_i * f_i) as a Spark expression over the feature columns.

    Scoring with the fitted coefficients keeps prediction inside generated
    code: no vectors and no user-defined functions.
    """
    total = F.lit(float(intercept))
    for name, w in zip(names, list(coefficients)):
        if w != 0.0:
            total = total + F.col(name) * F.lit(float(w))
    return total


def logistic_probability(names: Sequence[str], coefficients, intercept: float):
    """1 / (1 + exp(-score)): the fitted chance of the positive class."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(names, coefficients, intercept)))


def counted(rows: DataFrame) -> DataFrame:
    """The distinct rows and how often each occurs, as ``weight``.

    A fit weighted by it has the same objective as one over all rows, and
    passes over far fewer of them.
    """
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_on(train: DataFrame, estimator):
    """Fit with the training features kept in memory (spilling to disk) for the iterations."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


def standardized(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Each column minus its mean, divided by its population standard deviation."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
    out = df
    for c in cols:
        mean, sd = stats[c]
        scale = sd if sd else 1.0
        out = out.withColumn(f"{c}{suffix}", (F.col(c).cast("double") - F.lit(mean)) / F.lit(scale))
    return out, stats
