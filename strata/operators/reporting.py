"""Sorted results, repeatable previews and chart-ready series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import one_decimal_label


def sort_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Ascending sort with NULL first (Spark's default for ascending order)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def preview_rows(df: DataFrame, order: Sequence[Column], n: int = 20, position: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a top-k (each task keeps its n best), so
    the whole table is never sorted; only those n rows meet in one task to be
    numbered.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(position), *[F.col(c) for c in df.columns])


def series(
    df: DataFrame,
    order: Sequence[Column],
    x: str,
    y: str,
    with_label: bool = False,
) -> DataFrame:
    """A chart series ``(position, x, y[, label])`` from an aggregated result.

    The input is already grouped (a handful of rows), so numbering it with a
    global window is cheap.
    """
    w = Window.orderBy(*order)
    cols = [
        F.row_number().over(w).cast("int").alias("position"),
        F.col(x).alias("x"),
        F.col(y).alias("y"),
    ]
    if with_label:
        cols.append(one_decimal_label(F.col(y)).alias("label"))
    return df.select(*cols)
