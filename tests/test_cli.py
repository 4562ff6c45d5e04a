"""The command-line runner."""

from __future__ import annotations

from strata.__main__ import available, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "hours_by_scholarship" in names and "csv_scan_typed" in names
    assert "silver_rows" not in names


def test_every_listed_job_takes_a_session_and_a_folder():
    import inspect

    for name, fn in available().items():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "root"], name


def test_out_on_a_source_table_is_refused(spark, tmp_path):
    import shutil

    import pytest

    from tests.conftest import folder

    tables = tmp_path / "tables"
    shutil.copytree(folder("sf0.001"), tables)
    table = f"{tables}/survey_responses.parquet"
    before = spark.read.parquet(table).count()
    with pytest.raises(ValueError):
        main(["exclude_keys", str(tables), "--out", table])
    assert spark.read.parquet(table).count() == before
