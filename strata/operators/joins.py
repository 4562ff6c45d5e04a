"""Joins against small lookup tables, broadcast only under a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup rows a broadcast may hold: one row per delivered file is about 120
# bytes, so the bound keeps a broadcast side near 60 MB.
MAX_BROADCAST_ROWS = 500_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The bound is counted, not estimated: at most ``max_rows + 1`` rows are
    read to decide. Beyond the bound the join stays a shuffle join, where
    adaptive execution can still split skewed partitions.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
