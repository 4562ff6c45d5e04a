"""Grouped means, counts, rates, correlation and distribution summaries.

All aggregates here are algebraic or bounded-buffer, so Spark computes them
with a partial (map-side) aggregate before the shuffle: a key holding a third
of all rows still sends one small buffer per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import pearson, rate_percent


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def row_count(df: DataFrame, out: str = "rows") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def group_mean(df: DataFrame, key: str | Sequence[str], measure: str, out: str) -> DataFrame:
    """Mean of ``measure`` per key; NULL measures are skipped, a NULL key is a group."""
    return df.groupBy(*_keys(key)).agg(F.avg(measure).alias(out))


def group_mean_rounded(df: DataFrame, key: str | Sequence[str], measure: str, out: str, scale: int = 2) -> DataFrame:
    """Mean of ``measure`` per key, rounded half up to ``scale`` decimals."""
    return df.groupBy(*_keys(key)).agg(F.round(F.avg(measure), scale).alias(out))


def group_count(df: DataFrame, key: str | Sequence[str], out: str = "rows") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(out))


def conditional_count(df: DataFrame, key: str | Sequence[str], predicate: Column, out: str) -> DataFrame:
    """Rows per key for which ``predicate`` holds (NULL counts as false)."""
    return df.groupBy(*_keys(key)).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(out))


def conditional_rate(
    df: DataFrame,
    key: str | Sequence[str],
    predicate: Column,
    count_out: str = "rows",
    hit_out: str = "hits",
    rate_out: str = "rate",
    scale: int | None = 2,
) -> DataFrame:
    """Rows, rows meeting ``predicate`` and 100 * hits / rows per key.

    A NULL predicate counts in the denominator only. The rate is a double,
    rounded half up to ``scale`` decimals (``None`` keeps it unrounded).
    """
    hits = F.count_if(F.coalesce(predicate, F.lit(False)))
    return (
        df.groupBy(*_keys(key))
        .agg(F.count(F.lit(1)).alias(count_out), hits.alias(hit_out))
        .withColumn(rate_out, rate_percent(hit_out, count_out, scale))
    )


def pearson_corr(df: DataFrame, x: str, y: str, key: str | Sequence[str] | None = None) -> DataFrame:
    """Pairs and Pearson correlation of complete (x, y) pairs, overall or per key.

    Fewer than two pairs or a constant variable give NULL.
    """
    complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    aggs = [F.count_if(complete).alias("pairs"), pearson(x, y).alias("correlation")]
    if key is None:
        return df.agg(*aggs)
    return df.groupBy(*_keys(key)).agg(*aggs)


def pearson_corr_expr(df: DataFrame, expr: str) -> DataFrame:
    """A correlation written as a SQL expression, over the rows as given."""
    return df.selectExpr(f"{expr} AS correlation")


def distribution_summary(df: DataFrame, col: str) -> DataFrame:
    """n, mean, exact median, min and max of the non-NULL values.

    Spark's median keeps a value-to-count map per partial aggregate, so its
    memory follows the number of distinct values, not of rows.
    """
    return df.agg(
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.median(col).cast("double").alias("median"),
        F.min(col).cast("double").alias(f"min_{col}"),
        F.max(col).cast("double").alias(f"max_{col}"),
    )


def fixed_histogram(df: DataFrame, col: str, width: float, bins: int, bin_col: str = "bin") -> DataFrame:
    """Counts of values in ``bins`` fixed-width bins from 0; outliers clamp to the end bins.

    Every bin appears, empty ones with 0: the bin list is a ``range`` of
    ``bins`` rows joined to the counts, which are aggregated first.
    """
    spark = df.sparkSession
    value = F.col(col)
    # Clamp before the arithmetic so that no value, however large, can overflow.
    clamped = (
        F.when(value < F.lit(0.0), F.lit(1))
        .when(value >= F.lit(width * bins), F.lit(bins))
        .otherwise(F.floor(value / F.lit(width)).cast("int") + F.lit(1))
    )
    counts = df.where(F.col(col).isNotNull()).groupBy(clamped.alias(bin_col)).agg(F.count(F.lit(1)).alias("rows"))
    frame = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias(bin_col),
        ((F.col("id") - 1) * F.lit(width)).cast("double").alias("lower"),
        (F.col("id") * F.lit(width)).cast("double").alias("upper"),
    )
    return (
        frame.join(counts, bin_col, "left")
        .select(bin_col, "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    )


def exact_percentiles(
    df: DataFrame, key: str | Sequence[str] | None, col: str, levels: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact percentiles with linear interpolation at position p * (n - 1)."""
    aggs = [F.count(col).alias("rows")]
    aggs += [F.percentile(F.col(col), F.lit(p)).cast("double").alias(n) for p, n in zip(levels, names)]
    if key is None:
        return df.where(F.col(col).isNotNull()).agg(*aggs)
    return df.where(F.col(col).isNotNull()).groupBy(*_keys(key)).agg(*aggs)


def approx_percentiles(
    df: DataFrame, col: str, levels: Sequence[float], names: Sequence[str], accuracy: int = 10000, key=None
) -> DataFrame:
    """Approximate percentiles; rank error at most n / accuracy.

    percentile_approx keeps a bounded quantile sketch per partial aggregate.
    """
    sketch = F.percentile_approx(F.col(col), list(levels), accuracy)
    base = df.where(F.col(col).isNotNull())
    if key is None:
        out = base.agg(sketch.alias("_q"))
    else:
        out = base.groupBy(*_keys(key)).agg(sketch.alias("_q"))
    cols = [] if key is None else _keys(key)
    return out.select(*cols, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
