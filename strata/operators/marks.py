"""Bringing together only the rows whose keys may occur again.

Few stored rows have a copy or a counterpart, yet finding these by grouping
moves and sorts every wide row. Here only a 64-bit hash per row is grouped. The
hashes of interest become marks in a bitmap of fixed size, which every task
gets; rows without a mark stay where they are. Hashes may share a mark, so
marked rows are candidates: callers settle them by their full keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the bitmap: 32 MB of bits when all of it is in use. With one hash for every 20 marks, 5% of the other rows are candidates.
MARKS = 2**28
#: 64-bit words in one row of the stored bitmap.
WORDS = 16


def row_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of the columns' values and of which are NULL."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def marked(rows: DataFrame, columns: Sequence[str], hashes: DataFrame, out: str = "_marked") -> DataFrame:
    """``rows`` with ``out``: false only if the hash of their ``columns`` isn't in the column ``hash`` of ``hashes``."""
    place = F.pmod("hash", F.lit(MARKS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))
    word = F.floor(F.col("at") / 64) % WORDS
    bitmap = (
        hashes.select(place.alias("at"))
        .groupBy(F.floor(F.col("at") / (64 * WORDS)).alias("_part"))
        .agg(F.array(*[F.coalesce(F.bit_or(F.when(word == w, bit)), F.lit(0).cast("long")) for w in range(WORDS)]).alias("_words"))
    )
    at = F.col("_at")
    found = F.getbit(F.get("_words", (F.floor(at / 64) % WORDS).cast("int")), (at % 64).cast("int")) == 1
    placed = rows.withColumn("_at", F.pmod(row_hash(columns), F.lit(MARKS))).withColumn("_part", F.floor(at / (64 * WORDS)))
    return placed.join(F.broadcast(bitmap), "_part", "left").select(*rows.columns, F.coalesce(found, F.lit(False)).alias(out))


def maybe_repeated(rows: DataFrame, columns: Sequence[str], out: str = "_marked") -> DataFrame:
    """``rows`` with ``out``: false only if no other row has the same ``columns``."""
    hashes = rows.select(row_hash(columns).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    return marked(rows, columns, hashes.where("n > 1"), out)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """The distinct rows, NULL equal to NULL."""
    split = maybe_repeated(rows, rows.columns)
    return split.where("not _marked").drop("_marked").unionByName(split.where("_marked").drop("_marked").distinct())
