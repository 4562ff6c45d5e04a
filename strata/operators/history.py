"""Copies, repeated loads, versions and upserts of delivered rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.marks import maybe_repeated


def earliest_copy(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    Rows whose key is stored once stay where they are; only those that may
    have copies are grouped. ``min_by`` is an ordinary aggregate, so each task keeps one candidate
    per key before the shuffle. A key stored a million times costs a million
    comparisons spread over the map tasks, not a million-row sort in one task.
    Rows that tie on ``order_col`` must be identical for the result to be
    determined.
    """
    return _one_per_key(df, keys, order_col, F.min_by)


def _one_per_key(df: DataFrame, keys: Sequence[str], order_col: str, choose: Callable[..., Column]) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = choose(F.struct(*[F.col(c) for c in rest]), F.col(order_col)).alias("_best")
    split = maybe_repeated(df, keys)
    alone = ~F.col("_marked") & F.col(order_col).isNotNull()
    copies = split.where(~alone).groupBy(*keys).agg(best).select(*[F.col(c) for c in keys], "_best.*")
    return split.where(alone).select(*df.columns).unionByName(copies.select(*df.columns))


def latest_version_keys(
    versions: DataFrame, group: Sequence[str], version_col: str, id_col: str
) -> DataFrame:
    """Ids of the rows holding the highest version within each group."""
    group = list(group)
    top = versions.groupBy(*group).agg(F.max(version_col).alias("_top"))
    return (
        versions.join(top, group)
        .where(F.col(version_col) == F.col("_top"))
        .select(id_col)
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent from ``source``, plus every source row.

    ``source`` must hold one row per key. NULL keys never match.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col``; see ``earliest_copy``."""
    return _one_per_key(df, keys, order_col, F.max_by)
