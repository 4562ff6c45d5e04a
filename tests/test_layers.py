"""Layer writes: refusals, blocking checks, reruns, partition replacement and merges."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.plans import layers as L
from strata.plans import survey as S
from strata.sources.layers import parquet_overwrite
from tests.conftest import assert_same_rows, folder

ROOT = folder("sf0.001")


def fresh() -> str:
    return tempfile.mkdtemp(prefix="strata-layer-")


def test_refuses_to_overwrite_its_own_input(spark):
    path = os.path.join(fresh(), "silver")
    jobs.silver_rows(spark, ROOT).write.parquet(path)
    again = spark.read.parquet(path).where(F.col("Id") > 0)
    with pytest.raises(ValueError):
        parquet_overwrite(again, path)
    assert spark.read.parquet(path).count() == jobs.silver_rows(spark, ROOT).count()


def test_failed_check_keeps_previous_gold(spark):
    out = os.path.join(fresh(), "gold")
    silver = jobs.silver_rows(spark, ROOT)
    L.publish_gold(silver, out)
    before = spark.read.parquet(f"{out}/detail").count()
    empty = silver.where(F.lit(False))
    with pytest.raises(L.CheckFailed):
        L.publish_gold(empty, out)
    assert spark.read.parquet(f"{out}/detail").count() == before
    for name in L.GOLD_RESULTS:
        assert spark.read.parquet(f"{out}/{name}").count() > 0


def test_gold_results_match_their_analyses(spark):
    out = os.path.join(fresh(), "gold")
    silver = jobs.silver_rows(spark, ROOT)
    L.publish_gold(silver, out)
    for name, fn in L.GOLD_RESULTS.items():
        assert_same_rows(spark.read.parquet(f"{out}/{name}").collect(), fn(silver).collect())


def test_layered_refresh_reruns_identically(spark):
    root = fresh()
    args = (jobs.responses(spark, ROOT), jobs.lines(spark, ROOT), jobs.deliveries(spark, ROOT), root)
    L.refresh_layers(*args)
    first = {layer: spark.read.parquet(f"{root}/{layer}").collect() for layer in ("bronze", "silver", "gold/detail")}
    L.refresh_layers(*args)
    for layer, rows in first.items():
        assert_same_rows(spark.read.parquet(f"{root}/{layer}").collect(), rows)
    silver = spark.read.parquet(f"{root}/silver")
    bronze = spark.read.parquet(f"{root}/bronze")
    assert silver.count() == bronze.where(S.keep_student()).count()
    typed = jobs.responses(spark, ROOT).count()
    csv = jobs.bronze_ingest_csv(spark, ROOT).count()
    assert bronze.count() == typed + csv


def test_silver_reports_profile_and_audit(spark):
    root = fresh()
    run = L.build_silver(jobs.responses(spark, ROOT), f"{root}/silver", f"{root}/reports")
    audit = spark.read.parquet(run.reports["filter_audit"]).first()
    expected = jobs.silver_filter_audit(spark, ROOT).first()
    assert tuple(audit) == tuple(expected)
    assert tuple(spark.read.parquet(run.reports["null_profile"]).first()) == tuple(jobs.bronze_null_profile(spark, ROOT).first())


def test_partition_replace_is_idempotent(spark):
    path = os.path.join(fresh(), "by_school_term")
    rows, deliveries = jobs.responses(spark, ROOT), jobs.deliveries(spark, ROOT)
    L.apply_deliveries(rows, deliveries, path)
    first = L.read_partitioned(spark, path).collect()
    L.apply_deliveries(rows, deliveries, path)
    assert_same_rows(L.read_partitioned(spark, path).collect(), first)
    parts = spark.read.parquet(path).select("school_id", "term", "delivery_id").distinct()
    assert parts.groupBy("school_id", "term").count().where("count > 1").count() == 0


def test_partition_replace_touches_only_written_partitions(spark):
    path = os.path.join(fresh(), "by_school_term")
    rows, deliveries = jobs.responses(spark, ROOT), jobs.deliveries(spark, ROOT)
    L.apply_deliveries(rows, deliveries, path)
    before = L.read_partitioned(spark, path)
    one = before.select("school_id", "term").distinct().orderBy("school_id", "term").first()
    subset = rows.where((F.col("school_id") == one["school_id"]) & (F.col("term") == one["term"]))
    untouched = before.where((F.col("school_id") != one["school_id"]) | (F.col("term") != one["term"])).collect()
    L.apply_deliveries(subset, deliveries, path)
    after = L.read_partitioned(spark, path)
    assert_same_rows(after.where((F.col("school_id") != one["school_id"]) | (F.col("term") != one["term"])).collect(), untouched)


def test_partition_replace_searches_copies_once(spark, monkeypatch):
    plans = []

    def keep_plan(rows, path, partition_by):
        rows.collect()
        plans.append(rows._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(L, "replace_partitions", keep_plan)
    root = fresh()
    path = os.path.join(root, "by_school_term")
    line = {"_c0": F.expr("string(id div 2)"), "delivery_id": F.col("id") % 2, "school_id": F.lit(1), "term": F.lit("2024-fall")}
    columns = [line.get(c, F.lit(None).cast(t)).alias(c) for c, t in [*S.SURVEY_FIELDS, *[(c, "string") for c in S.DELIVERY_COLUMNS]]]
    spark.range(40).select(*columns, F.current_timestamp().alias("loaded_at")).write.parquet(f"{root}/rows")
    files = spark.range(2).selectExpr("id delivery_id", "1 school_id", "'2024-fall' term", "int(id) version", "current_timestamp() delivered_at")
    L.apply_deliveries(spark.read.parquet(f"{root}/rows"), files, path)
    final = plans[0].split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") > 0
    assert os.listdir(f"{path}_staging") == []


def test_merge_twice_changes_nothing(spark):
    history = os.path.join(fresh(), "history")
    from strata.plans import deliveries as D

    D.dedupe_responses(jobs.responses(spark, ROOT)).select(*L.BRONZE_COLUMNS).write.partitionBy("school_id", "term").parquet(history)
    source = L.bronze_from_csv(jobs.lines(spark, ROOT), jobs.deliveries(spark, ROOT), keep_line_no=True)
    L.merge_into_history(history, source)
    once = L.read_partitioned(spark, history).collect()
    L.merge_into_history(history, source)
    assert_same_rows(L.read_partitioned(spark, history).collect(), once)


def test_merge_last_line_wins(spark):
    history = os.path.join(fresh(), "history")
    cols = L.BRONZE_COLUMNS
    base = {c: None for c in cols}
    old = {**base, "_c0": "0", "Id": 1, "Grade": "AA", "delivery_id": 7, "school_id": 1, "term": "2024-fall", "source_file": "f"}
    other = {**old, "_c0": "1", "Grade": "BB"}
    schema = jobs.bronze_ingest_csv(spark, ROOT).schema
    spark.createDataFrame([tuple(old[c] for c in cols), tuple(other[c] for c in cols)], schema).write.partitionBy(
        "school_id", "term"
    ).parquet(history)
    from pyspark.sql.types import LongType, StructType

    src_schema = StructType(list(schema.fields)).add("line_no", LongType())
    new1 = {**old, "Grade": "CC"}
    new2 = {**old, "Grade": "DD"}
    insert = {**old, "_c0": "2", "Grade": "Fail"}
    source = spark.createDataFrame(
        [(*[new1[c] for c in cols], 5), (*[new2[c] for c in cols], 9), (*[insert[c] for c in cols], 3)], src_schema
    )
    L.merge_into_history(history, source)
    got = {(r["_c0"], r["Grade"]) for r in L.read_partitioned(spark, history).collect()}
    assert got == {("0", "DD"), ("1", "BB"), ("2", "Fail")}


def test_layer_manifest_laws(spark):
    df = jobs.layer_manifest(spark, ROOT)
    rows = df.collect()
    assert sum(r["rows"] for r in rows) == jobs.silver_rows(spark, ROOT).count()
    assert all(r["rows"] > 0 and r["bytes"] > 0 for r in rows)
    assert len({r["file"] for r in rows}) == len(rows)


def test_merge_keeps_lines_of_files_without_a_delivery(spark):
    history = os.path.join(fresh(), "history")
    cols = L.BRONZE_COLUMNS
    schema = jobs.bronze_ingest_csv(spark, ROOT).schema
    base = {c: None for c in cols}
    known = {**base, "_c0": "0", "Id": 1, "delivery_id": 7, "school_id": 1, "term": "2024-fall", "source_file": "a"}
    spark.createDataFrame([tuple(known[c] for c in cols)], schema).write.partitionBy("school_id", "term").parquet(history)
    from pyspark.sql.types import LongType, StructType

    src_schema = StructType(list(schema.fields)).add("line_no", LongType())
    # Two made-up files that no delivery lists, holding the same line index.
    x = {**base, "_c0": "0", "Id": 2, "source_file": "x"}
    y = {**base, "_c0": "0", "Id": 3, "source_file": "y"}
    source = spark.createDataFrame([(*[x[c] for c in cols], 2), (*[y[c] for c in cols], 2)], src_schema)
    L.merge_into_history(history, source)
    got = sorted(r["Id"] for r in L.read_partitioned(spark, history).collect())
    assert got == [1, 2, 3]


def test_empty_silver_is_refused_and_previous_layer_kept(spark):
    root = fresh()
    rows = jobs.responses(spark, ROOT)
    L.build_silver(rows, f"{root}/silver")
    before = spark.read.parquet(f"{root}/silver").count()
    only_excluded = rows.where(F.col("Id").isin(5113, 5127) | F.col("Id").isNull())
    with pytest.raises(L.CheckFailed):
        L.build_silver(only_excluded, f"{root}/silver")
    assert spark.read.parquet(f"{root}/silver").count() == before


def test_ingest_reports_rows_per_file_from_the_stored_layer(spark):
    root = fresh()
    lines, deliveries = jobs.lines(spark, ROOT), jobs.deliveries(spark, ROOT)
    run = L.ingest_csv(lines, deliveries, f"{root}/bronze", f"{root}/reports")
    from_layer = spark.read.parquet(run.reports["rows_per_file"]).collect()
    direct = L.rows_per_file(lines, deliveries).collect()
    assert_same_rows(from_layer, direct)
    assert spark.read.parquet(run.reports["malformed_lines"]).count() == jobs.csv_malformed_lines(spark, ROOT).count()


@pytest.mark.parametrize("name", ["plain", "with space"])
@pytest.mark.parametrize("form", ["absolute", "relative", "dotted", "cached", "parent"])
def test_own_input_is_refused_however_it_is_written(spark, name, form):
    base = fresh()
    path = os.path.join(base, name)
    spark.range(5).write.parquet(path)
    rows = spark.read.parquet(path).where("id > 1")
    target = {"relative": os.path.relpath(path), "dotted": f"{base}/other/../{name}", "parent": base}.get(form, path)
    if form == "cached":
        rows = rows.persist()
        rows.count()
    with pytest.raises(ValueError):
        parquet_overwrite(rows, target)
    assert spark.read.parquet(path).count() == 5


def test_failed_write_keeps_the_old_layer(spark):
    path = os.path.join(fresh(), "layer")
    parquet_overwrite(spark.range(5), path)
    broken = spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stop"))).otherwise(F.col("id").cast("string")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        parquet_overwrite(broken, path)
    assert spark.read.parquet(path).count() == 5
    assert os.listdir(os.path.dirname(path)) == ["layer"]
    parquet_overwrite(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7


def test_second_merge_leaves_the_files_untouched(spark):
    history = os.path.join(fresh(), "history")
    from strata.plans import deliveries as D

    rows = D.dedupe_responses(jobs.responses(spark, ROOT)).select(*L.BRONZE_COLUMNS)
    rows.write.partitionBy("school_id", "term").parquet(history)
    source = L.bronze_from_csv(jobs.lines(spark, ROOT), jobs.deliveries(spark, ROOT), keep_line_no=True)
    L.merge_into_history(history, source)
    files = {os.path.join(d, f) for d, _, names in os.walk(history) for f in names if f.endswith(".parquet")}
    L.merge_into_history(history, source)
    assert files == {os.path.join(d, f) for d, _, names in os.walk(history) for f in names if f.endswith(".parquet")}
