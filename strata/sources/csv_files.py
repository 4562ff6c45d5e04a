"""CSV files on disk, read as the numbered lines that they hold.

Spark splits large files and reads the parts in any order, and its CSV reader
takes the first line that isn't blank for the header. Here a file's physical
lines are numbered first, so files follow exactly the rules of CSV text held
in a table (see ``csv_lines``), blank first lines included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.sources import csv_lines
from strata.sources.layers import real_path
from strata.sources.tables import work_dir


def _decoded(text: Column) -> Column:
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _name_below(spark: SparkSession, path: str) -> Column:
    """A file's path below ``path``, or its own name if it is ``path``; below a folder ``file_name=<name>``, that name."""
    root = real_path(spark, path)
    below = F.regexp_extract(_decoded(F.col("_metadata.file_path")), rf"\Q{root.toUri().getPath()}\E/(.*)\z", 1)
    named = F.regexp_extract(below, r"^file_name=([^/]*)/", 1)
    return F.when(named != "", _decoded(named)).when(below != "", below).otherwise(F.lit(root.getName()))


def file_lines(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` of every line of the file, or of all files in the folder, at ``path``.

    Lines end with a line feed, or a carriage return and a line feed, and are
    numbered from 1 in each file, however Spark splits it. ``file_name`` is the
    file's path below ``path``; where Spark wrote the files partitioned by
    ``file_name``, it is that value. The lines are stored under ``folder``
    (by default a fresh one below the checkpoint folder) with their place in
    the part of the file that a task read; the parts' sizes give the numbers.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    placed = text.select(
        _name_below(spark, path).alias("file_name"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"),
        F.regexp_replace("value", "\r\\z", "").alias("line"),
    )
    stored = folder or f"{work_dir(spark)}/lines"
    placed.write.parquet(stored)
    placed = spark.read.schema(placed.schema).parquet(stored)
    parts = placed.groupBy("file", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(W.partitionBy("file").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    shift = parts.select("file", "part", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return placed.join(bounded_broadcast(shift), ["file", "part"]).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def typed_files(
    spark: SparkSession, path: str, fields: Sequence[tuple[str, str]], folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """``file_name``, ``line_no`` and the cells of every data line at ``path`` under a fixed positional schema."""
    return csv_lines.typed_rows(file_lines(spark, path, folder), fields, options=options)


def raw_files(
    spark: SparkSession, path: str, names: Sequence[str], folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Every data line at ``path`` as text cells named ``names``, and ``source_file``."""
    return csv_lines.raw_rows(file_lines(spark, path, folder), names, options=options)
