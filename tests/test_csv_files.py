"""CSV files on disk: the same rows as their lines in a table, and three layers in chosen folders."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from strata.plans import jobs
from strata.plans import layers as L
from strata.plans import survey as S
from strata.sources import csv_files, csv_lines
from strata.sources import layers as stored_layers
from tests.conftest import assert_same_rows, folder

ROOT = folder("sf0.001")
# A made-up data line: student 5001, aged 20, then answers.
LINE = ",".join(["0", "5001", "20"] + ["x"] * 6 + ["2.5"] + ["x"] * 5 + ["AA"])


def exported(path):
    """The stored lines as files below ``path``, named as they were delivered."""
    by_file: dict = {}
    for r in sorted(pq.read_table(f"{ROOT}/survey_csv_lines.parquet").to_pylist(), key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, texts in by_file.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_text("\n".join(texts) + "\n", encoding="utf-8")
    return str(path)


def layers_of(path):
    return [str(path / "lake" / name) for name in ("bronze", "silver", "gold")]


def test_lines_keep_their_numbers_in_split_files(spark, tmp_path):
    source = exported(tmp_path / "csv files")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = csv_files.file_lines(spark, source)
        parts = found.rdd.getNumPartitions()
        assert_same_rows(found.collect(), jobs.lines(spark, ROOT).select("file_name", "line_no", "line").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert parts > 1


@pytest.mark.parametrize("first", ["", "   ", "\t", "any,header", LINE])
def test_only_the_first_physical_line_is_the_header(spark, tmp_path, first):
    """Blank lines and lines of tabs are made up for the test; so is the Windows line break."""
    lines = [first, LINE, "", "\t\t", LINE + "\r", "  ", LINE]
    path = tmp_path / "one.csv"
    path.write_bytes("\n".join(lines).encode())
    table = spark.createDataFrame([("one.csv", k, line.rstrip("\r")) for k, line in enumerate(lines, 1)], "file_name string, line_no bigint, line string")
    for source in (str(path), str(tmp_path)):
        typed = csv_files.typed_files(spark, source, S.SURVEY_FIELDS)
        assert_same_rows(typed.collect(), csv_lines.typed_rows(table, S.SURVEY_FIELDS).collect())
        raw = csv_files.raw_files(spark, source, S.SURVEY_COLUMNS)
        assert raw.columns == [*S.SURVEY_COLUMNS, "source_file"]
        assert_same_rows(raw.collect(), csv_lines.raw_rows(table, S.SURVEY_COLUMNS).collect())
    assert typed.count() == 4


def test_files_reach_three_chosen_folders(spark, tmp_path):
    source, folders = exported(tmp_path / "exports"), layers_of(tmp_path)
    before = {p: p.read_bytes() for p in (tmp_path / "exports").rglob("*.csv")}
    bronze = jobs.bronze_ingest_csv(spark, ROOT).select(*S.SURVEY_COLUMNS, "source_file")
    for _ in range(2):
        runs = L.files_to_layers(spark, source, *folders)
        assert_same_rows(spark.read.parquet(folders[0]).collect(), bronze.collect())
        silver = S.clean(bronze)
        assert_same_rows(spark.read.parquet(folders[1]).collect(), silver.collect())
        assert_same_rows(spark.read.parquet(runs["gold"].path).collect(), silver.collect())
        for name, analysis in L.GOLD_RESULTS.items():
            assert_same_rows(spark.read.parquet(f"{folders[2]}/{name}").collect(), analysis(silver).collect())
    assert {p: p.read_bytes() for p in before} == before


def test_files_with_delivery_details(spark, tmp_path):
    source, deliveries = exported(tmp_path / "exports"), jobs.deliveries(spark, ROOT)
    runs = L.refresh_from_files(spark, source, str(tmp_path / "lake"), deliveries)
    assert_same_rows(spark.read.parquet(runs["bronze"].path).collect(), jobs.bronze_ingest_csv(spark, ROOT).collect())


def test_folders_that_overlap_are_refused(spark, tmp_path):
    source, (bronze, silver, gold) = exported(tmp_path / "exports"), layers_of(tmp_path)
    os.symlink(source, tmp_path / "link")
    for bad in (source, f"{source}/", f"{source}/below", f"file:{tmp_path}/other/../exports", str(tmp_path), str(tmp_path / "link"), silver):
        with pytest.raises(ValueError):
            L.files_to_layers(spark, source, bad, silver, gold)
    assert not os.path.exists(silver)


def test_files_without_rows_leave_the_layers(spark, tmp_path):
    folders = layers_of(tmp_path)
    L.files_to_layers(spark, exported(tmp_path / "exports"), *folders)
    before = spark.read.parquet(folders[0]).count()
    empty = tmp_path / "empty.csv"
    empty.write_text("header alone\n")
    with pytest.raises(L.CheckFailed):
        L.files_to_layers(spark, str(empty), *folders)
    assert spark.read.parquet(folders[0]).count() == before


def test_old_layer_is_put_back_when_the_new_one_cannot_take_its_place(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "layer")
    stored_layers.parquet_overwrite(spark.range(3), path)
    rename = stored_layers._renamed

    def failing(store, old, new):
        if ".new-" in old.toString():
            raise OSError("made up for the test")
        rename(store, old, new)

    monkeypatch.setattr(stored_layers, "_renamed", failing)
    with pytest.raises(OSError):
        stored_layers.parquet_overwrite(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    assert [p.name for p in tmp_path.iterdir()] == ["layer"]
