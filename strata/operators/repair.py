"""Repairing texts that are misspelt in known ways, with a record of every correction."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import is_decimal_text

#: One correction: the column, its text as delivered and as repaired.
REPAIRS = "array<struct<column: string, old: string, new: string>>"


def _lower(text: Column) -> Column:
    """The text with A-Z in lower case; letters outside ASCII stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def closest_value(c: str, values: Mapping[str, str] | list[str]) -> Column:
    """The accepted value that a text equals but for surrounding spaces and the case of A-Z, else NULL.

    ``values`` lists the accepted values, or maps spellings to them.
    """
    spellings = values if isinstance(values, Mapping) else {v: v for v in values}
    known = F.create_map(*[F.lit(text) for k, v in spellings.items() for text in (k.lower(), v)])
    return F.try_element_at(known, _lower(F.trim(F.col(c))))


def whole_number(c: str) -> Column:
    """The integer in a text with surrounding spaces or a decimal part of zeros (' 20', '18.0'), else NULL."""
    return F.nullif(F.regexp_extract(c, r"^ *([+-]?[0-9]+)(\.0+)? *\z", 1), F.lit(""))


def decimal_point(c: str) -> Column:
    """A number with a decimal comma or surrounding spaces, written with a point and without them, else NULL."""
    point = F.translate(F.trim(F.col(c)), ",", ".")
    return F.when(is_decimal_text(point), point)


def repaired(rows: DataFrame, fixes: Mapping[str, Column], record: str = "repairs") -> DataFrame:
    """``rows`` with texts replaced by their repaired form, and the corrections made in ``record``.

    ``fixes`` gives each column's repaired text, NULL where there is nothing to
    repair; such texts stay. Texts that a repair leaves as they were are no corrections.
    """
    changes = [
        F.when(fix != F.col(c), F.struct(F.lit(c).alias("column"), F.col(c).alias("old"), fix.alias("new"))) for c, fix in fixes.items()
    ]
    made = F.filter(F.array(*changes), lambda change: change.isNotNull()).cast(REPAIRS)
    new = {c: F.coalesce(fix, F.col(c)) for c, fix in fixes.items()}
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in rows.columns], made.alias(record))
