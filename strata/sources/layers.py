"""Writing Parquet layers safely, and listing what a write produced."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as Hadoop sees it: absolute, decoded, without ``..``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store, store.makeQualified(found)


def real_path(spark: SparkSession, path: str):
    """The path as Hadoop sees it, with links followed where it is on the driver's own disk."""
    found = _located(spark, path)[1]
    if found.toUri().getScheme() != "file":
        return found
    return _located(spark, spark._jvm.java.io.File(found.toUri().getPath()).getCanonicalPath())[1]


def _same_or_inside(inner, outer) -> bool:
    """Whether one qualified path equals another or lies below it."""
    while inner is not None:
        if inner.equals(outer):
            return True
        inner = inner.getParent()
    return False


def input_roots(df: DataFrame) -> list[str]:
    """Folders and files that the plan of ``df`` was told to read, also where its rows are cached."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(k).toString() for k in range(paths.size())]
    return roots


def reads_from(df: DataFrame, path: str) -> bool:
    """True when a folder that ``df`` reads equals ``path``, holds it or lies in it."""
    return any(overlap(df.sparkSession, root, path) for root in input_roots(df))


def overlap(spark: SparkSession, one: str, other: str) -> bool:
    """Whether two paths are the same folder or one lies in the other, however they are written."""
    a, b = real_path(spark, one), real_path(spark, other)
    return _same_or_inside(a, b) or _same_or_inside(b, a)


def refuse_self_overwrite(df: DataFrame, path: str) -> None:
    """Overwriting a folder that the plan still reads would delete its own input."""
    if reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: it is also an input of the data being written")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    store, found = _located(spark, path)
    store.delete(found, True)


def parquet_overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None, check: Callable[[DataFrame], None] | None = None
) -> str | None:
    """Replace the layer at ``path`` with ``df``, refusing a path that is also an input.

    The new layer is written beside the old one and takes its place when it is
    complete and ``check``, which gets it as stored, raises nothing. Whatever
    fails, the old layer stays or is put back. The replaced
    layer stays beside it as ``_<name>.old-<id>``, hidden from Spark's
    readers, until its owner removes it; its path is returned.
    """
    refuse_self_overwrite(df, path)
    spark = df.sparkSession
    store, target = _located(spark, path)
    run = uuid.uuid4().hex[:12]
    beside = f"{target.getParent()}/_{target.getName()}"
    staged, replaced = f"{beside}.new-{run}", None
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    try:
        rows.write.partitionBy(*(partition_by or [])).parquet(staged)
        if check is not None:
            check(spark.read.schema(df.schema).parquet(staged))
        if store.exists(target):
            _renamed(store, target, _located(spark, f"{beside}.old-{run}")[1])
            replaced = f"{beside}.old-{run}"
        _renamed(store, _located(spark, staged)[1], target)
    except Exception:
        if replaced is not None:
            _renamed(store, _located(spark, replaced)[1], target)
        remove_own(spark, staged)
        raise
    spark.catalog.refreshByPath(path)
    return replaced


def _renamed(store, old, new) -> None:
    if not store.rename(old, new):
        raise OSError(f"could not rename {old} to {new}")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for; others stay.

    Dynamic partition overwrite: writing the same rows again leaves the table
    unchanged. The rebalance hint lets adaptive execution split the rows of a
    hot partition (a school sending a tenth of all rows) over several tasks
    and files, and merge small ones, instead of sending each partition to
    one task.
    """
    refuse_self_overwrite(df, path)
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def layer_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of a layer that holds rows: file, bytes, rows.

    Reads only Parquet's file metadata columns, so no data column is decoded.
    """
    df = spark.read.parquet(path)
    return (
        df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
        .groupBy("file", "bytes")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("file", F.col("bytes").cast("long").alias("bytes"), "rows")
    )
