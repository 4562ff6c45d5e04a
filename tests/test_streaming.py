"""Streaming jobs stopped midway, restarted and fed late, against their batch equivalents."""

from __future__ import annotations

import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.sources.tables import read_table, work_dir
from strata.streaming import incremental as inc
from tests.conftest import assert_same_rows, folder

ROOT = folder("odd")


def test_restart_without_new_files_adds_nothing(spark):
    out = work_dir(spark)
    landing, sink, ck = f"{out}/landing", f"{out}/silver", f"{out}/checkpoint"
    rows = read_table(spark, ROOT, "survey_responses")
    rows.write.parquet(f"{landing}/all")
    inc.clean_stream(spark, landing, rows.schema, sink, ck).awaitTermination()
    first = spark.read.parquet(sink).count()
    inc.clean_stream(spark, landing, rows.schema, sink, ck).awaitTermination()
    assert spark.read.parquet(sink).count() == first == jobs.silver_rows(spark, ROOT).count()


def test_ingest_stopped_midway_resumes_without_loss_or_repeats(spark):
    out = work_dir(spark)
    landing, bronze, ck = f"{out}/landing", f"{out}/bronze", f"{out}/checkpoint"
    deliveries = read_table(spark, ROOT, "survey_deliveries")
    read_table(spark, ROOT, "survey_csv_lines").repartition(8).write.parquet(landing)
    # Run continuously, one file per micro-batch, and stop after a few batches.
    q = inc.ingest_csv_stream(spark, landing, bronze, ck, files_per_trigger=1, trigger={"processingTime": "0 seconds"})
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 3):
        time.sleep(0.2)
    q.stop()
    partial = spark.read.parquet(bronze).count()
    inc.ingest_csv_stream(spark, landing, bronze, ck, files_per_trigger=1).awaitTermination()
    final = inc.ingested_rows(spark, bronze, deliveries)
    expected = jobs.bronze_ingest_csv(spark, ROOT)
    assert 0 < partial < expected.count()
    assert_same_rows(final.collect(), expected.collect())


def test_audit_state_survives_a_midway_stop(spark):
    out = work_dir(spark)
    landing, sink, ck = f"{out}/landing", f"{out}/audit", f"{out}/checkpoint"
    rows = read_table(spark, ROOT, "survey_responses")
    # A line name that is no plain number, one that only looks like a line's, and none at all.
    named = rows.limit(3).withColumn("_c0", F.element_at(F.array(F.lit("x"), F.lit("007"), F.lit(None)), F.row_number().over(Window.orderBy("Id"))))
    rows = rows.unionByName(named)
    rows.repartition(8).write.parquet(landing)
    rows = spark.read.parquet(landing)
    q = inc.delivery_audit_stream(spark, landing, rows.schema, sink, ck, files_per_trigger=2, trigger={"processingTime": "0 seconds"})
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 2):
        time.sleep(0.2)
    q.stop()
    inc.delivery_audit_stream(spark, landing, rows.schema, sink, ck, files_per_trigger=2).awaitTermination()
    got = spark.read.parquet(sink).select("delivery_id", "rows", "loads", "lines", "first_loaded_at", "last_loaded_at")
    expected = rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loaded_at").alias("loads"),
        F.count_distinct("_c0").alias("lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    assert_same_rows(got.collect(), expected.collect())


def test_delivery_recorded_after_the_stream_started_reaches_its_rows(spark):
    out = work_dir(spark)
    landing, bronze = f"{out}/landing", f"{out}/bronze"
    lines, deliveries = read_table(spark, ROOT, "survey_csv_lines"), read_table(spark, ROOT, "survey_deliveries")
    late = lines.join(deliveries, "file_name", "left_semi").agg(F.max("file_name")).first()[0]
    before = deliveries.where(F.col("file_name") != late)
    lines.where(F.col("file_name") != late).write.parquet(landing)
    q = inc.ingest_csv_stream(spark, landing, bronze, f"{out}/checkpoint", trigger={"processingTime": "0 seconds"})
    q.processAllAvailable()
    assert inc.ingested_rows(spark, bronze, before).where(F.col("source_file") == late).isEmpty()
    lines.where(F.col("file_name") == late).write.mode("append").parquet(landing)
    q.processAllAvailable()
    q.stop()
    assert_same_rows(inc.ingested_rows(spark, bronze, deliveries).collect(), jobs.bronze_ingest_csv(spark, ROOT).collect())
