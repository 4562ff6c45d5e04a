"""CSV-line queries against a plain-Python reading of the same lines."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import jobs
from tests import csv_plain as ref
from tests.conftest import assert_same_rows, folder


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    root = folder(request.param)
    lines = pq.read_table(f"{root}/survey_csv_lines.parquet").to_pylist()
    deliveries = {d["file_name"]: d for d in pq.read_table(f"{root}/survey_deliveries.parquet").to_pylist()}
    return root, lines, deliveries


def test_csv_scan_raw(spark, tables):
    root, lines, _ = tables
    expected = [(*ref.raw_row(r["line"]), r["file_name"]) for r in lines if ref.is_data_line(r["line_no"], r["line"])]
    df = jobs.csv_scan_raw(spark, root)
    assert df.columns == [n for n, _ in ref.FIELDS] + ["source_file"]
    assert_same_rows(df.collect(), expected)


def test_bronze_ingest_csv(spark, tables):
    root, lines, deliveries = tables
    expected = []
    for r in lines:
        if ref.is_data_line(r["line_no"], r["line"]):
            d = deliveries.get(r["file_name"], {})
            expected.append(
                (*ref.typed_row(r["line"]), d.get("delivery_id"), d.get("school_id"), d.get("term"), r["file_name"])
            )
    df = jobs.bronze_ingest_csv(spark, root)
    assert df.columns[:16] == [n for n, _ in ref.FIELDS]
    assert df.columns[16:] == ["delivery_id", "school_id", "term", "source_file"]
    assert_same_rows(df.collect(), expected)


def test_csv_malformed_lines(spark, tables):
    root, lines, _ = tables
    expected = []
    for r in lines:
        if ref.is_data_line(r["line_no"], r["line"]):
            reason = ref.malformed_reason(r["line"])
            if reason:
                expected.append((r["file_name"], r["line_no"], reason, r["line"]))
    df = jobs.csv_malformed_lines(spark, root)
    assert df.columns == ["file_name", "line_no", "reason", "line"]
    assert_same_rows(df.collect(), expected)


def test_cells_of_awkward_lines(spark):
    from pyspark.sql import functions as F

    from strata.sources.csv_lines import fits_layout, split_cells

    samples = [
        'a,"b, c",d',
        'x,"The \\"late\\" train",z',
        "1,2",
        "1,,3,",
        '1,"",3',
        ' 20,18.0,x',
        '"only \\"quoted\\""',
        'a,"' + "long text " * 3000 + '",b',
    ]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = df.select(fits_layout(F.col("line"), list("abcd")).alias("fits"), split_cells(F.col("line"), list("abcd")).alias("r")).collect()
    for s, row in zip(samples, got):
        want = ref.cells(s)
        assert row["fits"] == (len(want) == 4), s[:40]
        padded = (want + ["", "", "", ""])[:4]
        assert [row["r"][k] for k in "abcd"] == [v if v != "" else None for v in padded], s[:40]


# Made-up cell texts for the test: plain words, spaces, Unicode, commas and quotes.
_PLAIN = st.text(alphabet=st.sampled_from(list("abcXYZ019 .-%?é√ß")), max_size=8)
_QUOTED = st.text(alphabet=st.sampled_from(list('ab ,"1é')), max_size=10)


def _render(kind: str, text: str) -> str:
    if kind == "plain":
        return text
    return '"' + text.replace('"', '\\"') + '"'


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    cells=st.lists(
        st.one_of(st.tuples(st.just("plain"), _PLAIN), st.tuples(st.just("quoted"), _QUOTED)), min_size=1, max_size=20
    )
)
def test_generated_lines_split_into_their_cells(spark, cells):
    from pyspark.sql import functions as F

    from strata.sources.csv_lines import fits_layout, split_cells

    line = ",".join(_render(k, t) for k, t in cells)
    names = [f"c{i}" for i in range(16)]
    row = (
        spark.createDataFrame([(line,)], "line string")
        .select(fits_layout(F.col("line"), names).alias("fits"), split_cells(F.col("line"), names).alias("r"))
        .first()
    )
    if line.strip(" "):  # blank lines yield no row
        assert row["fits"] == (len(cells) == 16)
    want = [t for _, t in cells][:16]
    want += [""] * (16 - len(want))
    assert [row["r"][n] for n in names] == [v if v != "" else None for v in want]
    assert ref.cells(line) == [t for _, t in cells]


def test_other_delimiters_through_options(spark):
    from pyspark.sql import functions as F

    from strata.sources.csv_lines import split_cells

    df = spark.createDataFrame([('a;"b;c";d',)], "line string")
    row = df.select(split_cells(F.col("line"), ["x", "y", "z"], {"sep": ";"}).alias("r")).first()["r"]
    assert (row["x"], row["y"], row["z"]) == ("a", "b;c", "d")


def test_lines_the_parser_cannot_fit_are_reported(spark):
    """Made-up lines: an unclosed quote swallows cells although the commas are right."""
    full = ",".join(["0", "5001", "20"] + ["x"] * 13)
    unclosed = ",".join(["0", "5001", "20"] + ["x"] * 5 + ['"x'] + ["x"] * 7)
    after_quote = ",".join(["0", "5001", "20", '"x"y'] + ["x"] * 12)
    number = full.replace("5001", "5001\r")
    rows = [("f", i + 2, line) for i, line in enumerate([full.replace(",x,x,x,x,x,x,x,", ",x,x,x,x,x,1,x,", 1), unclosed, after_quote, number, "\r", "  "])]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    from strata.plans import layers as L

    found = {r["line_no"]: r["reason"] for r in L.csv_malformed_lines(lines).collect()}
    assert found[3] == "cells"
    assert found[5] == "Id"
    assert found[6] == "cells"
    assert 7 not in found
    stored = L.csv_scan_raw(lines)
    assert stored.count() == 5
