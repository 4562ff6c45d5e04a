"""Row filters, projections and in-place encoders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.bands import band
from strata.functions.codes import code_map
from strata.functions.numbers import parse_percent as percent_expr


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*list(cols))


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*cols)


def exclude_keys(df: DataFrame, key: str, values: Iterable) -> DataFrame:
    """Drop rows whose key is in ``values``, and rows whose key is NULL.

    ``NOT key IN (...)`` is NULL for a NULL key, so those rows go too; the
    explicit IS NOT NULL states it and reaches the Parquet scan as a filter.
    """
    return df.where(F.col(key).isNotNull() & ~F.col(key).isin(list(values)))


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose value is one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def filter_valid_pairs(df: DataFrame, positive: str, required: str) -> DataFrame:
    """Keep rows where ``positive`` is above zero and ``required`` is present."""
    return df.where((F.col(positive) > 0) & F.col(required).isNotNull())


def filter_not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose value differs from ``value``; NULL rows go."""
    return df.where(F.col(col) != F.lit(value))


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose value equals ``value``."""
    return df.where(F.col(col) == F.lit(value))


def filter_null(df: DataFrame, col: str) -> DataFrame:
    """Keep rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows holding NULL in any of ``cols``; other columns may be NULL."""
    return df.dropna(how="any", subset=list(cols))


def encode_ordinal(df: DataFrame, col: str, mapping: Mapping[str, int], out: str) -> DataFrame:
    """Add ``out`` holding the code of ``col`` (exact match, else NULL), keeping ``col``."""
    return df.withColumn(out, code_map(col, mapping).cast("int"))


def encode_in_place(df: DataFrame, mapping_by_col: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Replace several columns by their codes in one projection."""
    return df.withColumns({c: code_map(c, m).cast("int") for c, m in mapping_by_col.items()})


def parse_percent(df: DataFrame, col: str, zero_token: str = "None") -> DataFrame:
    """Replace a percentage text column by its fraction (see functions.parse_percent)."""
    return df.withColumn(col, percent_expr(col, zero_token))


def bucketize(df: DataFrame, col: str, bands, default: str, out: str, null_label: str | None = None) -> DataFrame:
    """Add ``out`` labelling ``col`` with the first band holding it (see functions.band)."""
    return df.withColumn(out, band(col, bands, default, null_label))
