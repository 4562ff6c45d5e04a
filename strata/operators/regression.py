"""Ordinary least squares from one aggregation of cross products."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A factor that the ones before it explain but for this share of its variance counts as determined by them.
COLLINEAR = 1e-10


@dataclass
class Fit:
    """Coefficients and standard errors by factor, ``intercept`` first; None where they aren't determined."""

    rows: int
    effects: dict[str, float | None]
    errors: dict[str, float | None]


def least_squares(df: DataFrame, target: Column, factors: Mapping[str, Column]) -> Fit:
    """Regress ``target`` on an intercept and ``factors`` over the rows where none of them is NULL.

    Each task sums the products of all pairs of columns, so the shuffle and
    the driver hold a few dozen numbers whatever the number of rows. Standard
    errors are the classical ones, with the residual variance over the rows
    beyond the number of coefficients.
    """
    names = ["intercept", *factors]
    columns = {"_y": target, **{f"_x{k}": c for k, c in enumerate(factors.values())}}
    rows = df.select(*[c.cast("double").alias(n) for n, c in columns.items()]).dropna()
    vectors = [F.lit(1.0), *[F.col(n) for n in list(columns)[1:]], F.col("_y")]
    pairs = [(i, j) for j in range(len(vectors)) for i in range(j + 1)]
    sums = rows.agg(*[F.coalesce(F.sum(vectors[i] * vectors[j]), F.lit(0.0)) for i, j in pairs]).first()
    products = np.zeros((len(vectors), len(vectors)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    count, size = int(products[0, 0]), len(names)
    inverse = _inverse(products[:size, :size])
    if inverse is None:
        return Fit(count, dict.fromkeys(names), dict.fromkeys(names))
    effects = inverse @ products[:size, -1]
    if count <= size:
        return Fit(count, dict(zip(names, effects.tolist())), dict.fromkeys(names))
    residual = max(0.0, products[-1, -1] - 2 * effects @ products[:size, -1] + effects @ products[:size, :size] @ effects)
    errors = np.sqrt(residual / (count - size) * np.maximum(np.diag(inverse), 0))
    return Fit(count, dict(zip(names, effects.tolist())), dict(zip(names, errors.tolist())))


def _inverse(products: np.ndarray) -> np.ndarray | None:
    """Inverse of the factors' products, taken around their means; None if a factor follows from the others."""
    count, sums = products[0, 0], products[0, 1:]
    if not count:
        return None
    means = sums / count
    centred = products[1:, 1:] - np.outer(sums, means)
    spread = np.sqrt(np.maximum(np.diag(centred), 0))
    if (spread**2 <= COLLINEAR * np.maximum(np.diag(products)[1:], 1e-300)).any():
        return None
    alike = centred / np.outer(spread, spread)
    if np.linalg.eigvalsh(alike)[0] <= COLLINEAR:
        return None
    inner = np.linalg.inv(alike) / np.outer(spread, spread)
    return np.block([[np.array([[1 / count + means @ inner @ means]]), -(means @ inner)[None, :]], [-(inner @ means)[:, None], inner]])
