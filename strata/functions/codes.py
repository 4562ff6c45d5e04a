"""Exact-match category encoders.

A mapping such as {"Yes": 1, "No": 0} becomes one CASE expression. Matching is
exact: case and surrounding spaces count, and any other value or NULL gives
NULL. CASE keeps the work in generated code and never raises, whatever the
ANSI setting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_map(c: str | Column, mapping: Mapping[str, object]) -> Column:
    """Map each exact text value to its code; anything else gives NULL."""
    src = _col(c)
    items = list(mapping.items())
    if not items:
        return F.lit(None)
    expr = F.when(src == F.lit(items[0][0]), F.lit(items[0][1]))
    for key, value in items[1:]:
        expr = expr.when(src == F.lit(key), F.lit(value))
    return expr


def in_codes(c: str | Column, values) -> Column:
    """True when the value is one of ``values`` (exact match), NULL for NULL."""
    return _col(c).isin(list(values))
