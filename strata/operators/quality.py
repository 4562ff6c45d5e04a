"""Data-quality profiles, audits and checks that report instead of stopping.

Checks return rows ``(check, subject, observed, passed)``. The counts behind
several checks on one table come from a single aggregation pass; the report is
then unpivoted from that one row, so nothing but a handful of numbers ever
reaches the Spark driver, and only when a caller wants to block on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.marks import marked, maybe_repeated, row_hash


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: for each column, the number of rows where it is NULL (bigint).

    NaN, empty strings and texts such as 'None' are values, not NULL. An empty
    table gives one row of zeros.
    """
    names = list(cols) if cols is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in names])


def null_profile_long(df: DataFrame, key: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key and column: rows, NULL count and NULL share, in long form."""
    keys = [key] if isinstance(key, str) else list(key)
    wide = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return wide.select(
        *keys, "rows", F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, nulls)")
    ).select(
        *keys,
        "column_name",
        "rows",
        F.col("nulls").cast("long").alias("nulls"),
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def filter_audit(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: rows before a filter, rows it keeps, rows it removes."""
    kept = F.count_if(F.coalesce(predicate, F.lit(False)))
    return (
        df.agg(F.count(F.lit(1)).alias("rows_before"), kept.alias("rows_after"))
        .withColumn("excluded", F.col("rows_before") - F.col("rows_after"))
    )


@dataclass(frozen=True)
class Check:
    """One check: ``observed`` is an aggregate Column; ``passed`` tests its value."""

    check: str
    subject: str
    observed: Column
    passed: Callable[[Column], Column]


def row_count_check(subject: str, min_rows: int = 1, max_rows: int | None = None) -> Check:
    """Row count between ``min_rows`` and ``max_rows`` (open above when None)."""
    def ok(n: Column) -> Column:
        test = n >= F.lit(min_rows)
        return test if max_rows is None else test & (n <= F.lit(max_rows))

    return Check("row_count", subject, F.count(F.lit(1)), ok)


def not_null_check(col: str, subject: str | None = None) -> Check:
    """No NULL in ``col``."""
    return Check("not_null", subject or col, F.count_if(F.col(col).isNull()), lambda n: n == 0)


def forbidden_value_check(col: str, values: Iterable, subject: str | None = None) -> Check:
    """No row holds one of ``values`` in ``col``."""
    hit = F.coalesce(F.col(col).isin(list(values)), F.lit(False))
    return Check("forbidden_value", subject or col, F.count_if(hit), lambda n: n == 0)


def check_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate value checks on ``df`` in one aggregation and report them as rows.

    The one-row aggregate is unpivoted with ``stack`` in the same plan, so
    the table is scanned once however many checks there are.
    """
    if not checks:
        raise ValueError("no checks given")
    one = df.agg(*[c.observed.cast("long").alias(f"_c{i}") for i, c in enumerate(checks)])
    flagged = one.select(
        *[F.col(f"_c{i}") for i in range(len(checks))],
        *[c.passed(F.col(f"_c{i}")).alias(f"_p{i}") for i, c in enumerate(checks)],
    )
    parts = ", ".join(
        f"{_sql_text(c.check)}, {_sql_text(c.subject)}, CAST(_c{i} AS STRING), _p{i}" for i, c in enumerate(checks)
    )
    return flagged.select(F.expr(f"stack({len(checks)}, {parts}) AS (check, subject, observed, passed)"))


def _sql_text(text: str) -> str:
    """A SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def check_columns(df: DataFrame, names: Sequence[str], subject: str, exact: bool = True) -> DataFrame:
    """Column names against an expected set; order and types are ignored.

    Observed is the sorted names joined by commas. With ``exact`` the sets
    must be equal, otherwise the expected names must all be present.
    """
    spark = df.sparkSession
    actual = sorted(df.columns)
    ok = set(actual) == set(names) if exact else set(names) <= set(actual)
    return spark.createDataFrame(
        [("columns", subject, ",".join(actual), ok)],
        "check string, subject string, observed string, passed boolean",
    )


def failed_checks(report: DataFrame) -> list[tuple[str, str, str]]:
    """Collect the failing rows of a (small) check report, for blocking writes."""
    return [(r["check"], r["subject"], r["observed"]) for r in report.where(~F.col("passed")).collect()]


def table_diff(actual: DataFrame, expected: DataFrame, side_col: str = "side") -> DataFrame:
    """Rows of ``actual`` missing from ``expected`` ('extra') and the reverse ('missing').

    Multiplicity counts and NULL equals NULL; row order is ignored. Rows are
    tagged +1 (actual) and -1 (expected) and summed, first by two hashes of
    the row, 96 bits in all. Only rows whose hashes don't cancel out are then summed by all their
    columns, and each non-zero surplus is replicated back to its multiplicity.
    """
    cols = expected.columns
    tagged = actual.select(*cols, F.lit(1).alias("_w")).unionByName(expected.select(*cols, F.lit(-1).alias("_w")))
    hashed = tagged.select(row_hash(cols).alias("hash"), F.hash(*cols).alias("second"), "_w")
    uneven = hashed.groupBy("hash", "second").agg(F.sum("_w").alias("_net")).where(F.col("_net") != 0)
    candidates = marked(tagged, cols, uneven).where("_marked")
    net = candidates.groupBy(*cols).agg(F.sum("_w").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, F.lit("extra")).otherwise(F.lit("missing")).alias(side_col),
        *cols,
        F.explode(F.sequence(F.lit(1), F.abs(F.col("_net")).cast("int"))).alias("_k"),
    ).drop("_k")


def find_duplicates(df: DataFrame, keys: Sequence[str] | None = None, out: str = "copies") -> DataFrame:
    """Keys (or whole rows) that occur more than once, with their counts.

    Only keys that may occur again are counted, so no task holds all the others.
    """
    cols = list(keys) if keys is not None else df.columns
    return maybe_repeated(df.select(*cols), cols).where("_marked").groupBy(*cols).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)
