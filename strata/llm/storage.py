"""Intermediate tables in the run's shared folder."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back.

    Cuts the lineage: a lost executor costs the tasks it ran, never a repeat
    of the steps before. An empty table keeps its schema.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_uri(folder: str) -> str:
    """A folder as Arrow names it: Spark also writes ``s3a://`` and ``s3n://`` for ``s3://``, and ``dbfs:/`` for the mount ``/dbfs/``."""
    return re.sub(r"^dbfs:/+", "/dbfs/", re.sub(r"^s3[an]://", "s3://", folder))


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path there."""
    return fs.FileSystem.from_uri(arrow_uri(folder))
