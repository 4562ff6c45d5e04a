"""Banding a numeric column into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(
    c: str | Column,
    bands: Sequence[tuple[str, float | None, float | None]],
    default: str,
    null_label: str | None = None,
) -> Column:
    """Label each value with the first band that holds it.

    ``bands`` lists ``(label, low, high)`` with inclusive ``low`` and
    exclusive ``high``; ``None`` leaves a side open. Values in no band get
    ``default``; so does NULL unless ``null_label`` is given.
    """
    src = F.col(c) if isinstance(c, str) else c
    expr = None
    if null_label is not None:
        expr = F.when(src.isNull(), F.lit(null_label))
    for label, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (src >= F.lit(low))
        if high is not None:
            cond = cond & (src < F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
