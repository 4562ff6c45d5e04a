"""Named Parquet tables under a root folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(root, name))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored layer."""
    return spark.read.parquet(path)


def work_dir(spark: SparkSession) -> str:
    """Path of a fresh folder for this run under the session's checkpoint folder.

    Clusters name a shared folder in ``spark.checkpoint.dir``; every run gets
    its own subfolder there, so nothing is removed or overwritten by later
    runs; the first write creates it. Only a local-mode session without that setting gets a temporary
    folder, set as its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            context = spark.sparkContext
        except Exception as err:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's layers") from err
        base = context.getCheckpointDir()
        if not base:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's layers")
            import tempfile

            base = tempfile.mkdtemp(prefix="strata-")
            context.setCheckpointDir(base)
    return f"{base.rstrip('/')}/strata-{uuid.uuid4().hex[:12]}"
