"""Streaming bronze ingest, silver cleaning and running aggregates.

Every job takes the landing folder, an output path and a checkpoint folder.
By default a run processes everything that has landed and stops
(``availableNow``), the pattern for scheduled incremental runs; pass another
trigger to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions.numbers import rate_percent
from strata.plans import layers as L
from strata.plans import survey as S
from strata.sources import csv_lines
from strata.sources.layers import parquet_overwrite, remove_own

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def landed(spark: SparkSession, path: str, schema: str | StructType, files_per_trigger: int) -> DataFrame:
    """New Parquet files under ``path`` (any depth), oldest first, a few per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def started(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def ingest_csv_stream(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the rows of newly landed CSV files to the bronze table.

    Landed files hold CSV lines (``file_name, line_no, line``), which are
    parsed by exactly the batch ingest rules. With one file per micro-batch
    they are taken in landing order. The Parquet file sink commits each batch
    once, so earlier rows are never rewritten and a restart neither loses nor
    repeats a file. Rows are stored with their ``file_name``; read them with
    ``ingested_rows``, which adds the delivery details known by then.
    """
    lines = landed(spark, landing, LINES_SCHEMA, files_per_trigger)
    typed = csv_lines.typed_rows(lines, S.SURVEY_FIELDS)
    writer = typed.writeStream.format("parquet").option("path", bronze_path).outputMode("append")
    return started(writer, checkpoint, trigger)


def ingested_rows(spark: SparkSession, bronze_path: str, deliveries: DataFrame) -> DataFrame:
    """The rows that ``ingest_csv_stream`` has stored, with delivery details.

    Details are joined on reading, so a delivery that is recorded after its
    file was ingested, or after the stream started, still reaches its rows.
    """
    return L.with_delivery(spark.read.parquet(bronze_path), deliveries).select(*L.BRONZE_COLUMNS)


def clean_stream(
    spark: SparkSession,
    landing: str,
    schema: str | StructType,
    silver_path: str,
    checkpoint: str,
    files_per_trigger: int = 8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Clean newly loaded survey rows by the silver rules and append them to silver."""
    rows = landed(spark, landing, schema, files_per_trigger)
    writer = S.clean(rows).writeStream.format("parquet").option("path", silver_path).outputMode("append")
    return started(writer, checkpoint, trigger)


def replaced_each_time(path: str) -> Callable[[DataFrame], None]:
    """A function that replaces the result at ``path`` whole, so that readers always find a complete one.

    Of the results that it replaces it removes those it wrote itself.
    """
    written = False

    def replace(result: DataFrame) -> None:
        nonlocal written
        replaced = parquet_overwrite(result, path)
        if written and replaced is not None:
            remove_own(result.sparkSession, replaced)
        written = True

    return replace


def _each_batch(path: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    replace = replaced_each_time(path)
    return lambda batch, _: replace(finish(batch))


def sports_by_term_stream(
    spark: SparkSession,
    landing: str,
    schema: str | StructType,
    out_path: str,
    checkpoint: str,
    files_per_trigger: int = 8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running students and high performers per term and sports answer.

    Counts live in the checkpoint's state store; every micro-batch rewrites
    the (small) result table with the rates, so late rows of an old term
    update that term's figures.
    """
    silver = S.clean(landed(spark, landing, schema, files_per_trigger))
    hits = F.count_if(F.coalesce(S.is_high_performer("Grade_Numeric"), F.lit(False)))
    counts = silver.groupBy("term", "Sports_activity").agg(
        F.count(F.lit(1)).alias("student_count"), hits.alias("high_performers")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.withColumn("high_performance_rate", rate_percent("high_performers", "student_count"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(_each_batch(out_path, finish))
    return started(writer, checkpoint, trigger)


def delivery_audit_stream(
    spark: SparkSession,
    landing: str,
    schema: str | StructType,
    out_path: str,
    checkpoint: str,
    files_per_trigger: int = 8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running audit per delivery: rows, loads, distinct lines, first and last load.

    State is kept per delivery and range of 32,768 line numbers: the numbers
    seen are a bitmap of 4 KB, so repeated loads of a line take no more room.
    Line names that are not plain numbers are kept as a set. Every micro-batch
    sums the ranges and rewrites the result, one row per delivery.
    """
    rows = landed(spark, landing, schema, files_per_trigger).select("delivery_id", "loaded_at", "_c0")
    number = F.col("_c0").try_cast("bigint")
    number = F.when(number.cast("string") == F.col("_c0"), number)
    seen = (
        rows.select("delivery_id", "loaded_at", "_c0", number.alias("number"))
        .groupBy("delivery_id", F.bitmap_bucket_number("number").alias("range"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.collect_set("loaded_at").alias("loads"),
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("numbers"),
            F.collect_set(F.when(F.col("number").isNull(), F.col("_c0"))).alias("names"),
        )
    )

    def finish(batch: DataFrame) -> DataFrame:
        loads = F.array_distinct(F.flatten(F.collect_list("loads")))
        return batch.groupBy("delivery_id").agg(
            F.sum("rows").alias("rows"),
            F.size(loads).cast("long").alias("loads"),
            F.sum(F.bitmap_count("numbers") + F.size("names")).alias("lines"),
            F.array_min(loads).alias("first_loaded_at"),
            F.array_max(loads).alias("last_loaded_at"),
        )

    writer = seen.writeStream.outputMode("complete").foreachBatch(_each_batch(out_path, finish))
    return started(writer, checkpoint, trigger)
