"""Web archives against a plain reading of the pages, large pages included."""

from __future__ import annotations

import hashlib

import pytest

from strata.llm import jobs, warc_bundles
from strata.llm.storage import arrow_uri
from strata.sources.tables import read_table, work_dir
from tests.conftest import assert_same_rows, folder


def test_archived_pages_equal_a_plain_comparison(spark):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, folder("sf0.001"), "pages").collect()}
    last = {}
    for page, payload in pages.items():
        last[payload] = max(page, last.get(payload, page))
    expected = []
    for page, payload in pages.items():
        again = len(payload) >= 1000 and last[payload] != page
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", last[payload] if again else None))
    found = jobs.page_archives(spark, folder("sf0.001")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert_same_rows(found.collect(), expected)


def test_records_are_handed_on_by_size(spark, monkeypatch):
    monkeypatch.setattr(warc_bundles, "BATCH_BYTES", 2_000_000)
    pages = spark.range(12).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id % 7 AS string), 900000) AS html").coalesce(1)
    out = work_dir(spark)
    index = warc_bundles.write_bundles(warc_bundles.planned_records(pages, out), out, "2026-01-01T00:00:00Z")
    monkeypatch.setattr(warc_bundles, "TASK_BYTES", 3_000_000)
    assert warc_bundles.read_records(index, out).rdd.getNumPartitions() == 3
    found = {r.record_id: (r.payload_bytes, r.refers_to, r.payload and bytes(r.payload[:1])) for r in warc_bundles.read_records(index, out).collect()}
    assert found == {k: (900000, k + 7, None) if k < 5 else (900000, None, str(k % 7).encode()) for k in range(12)}


@pytest.mark.parametrize(
    ("folder", "uri"), [("s3a://b/x", "s3://b/x"), ("s3n://b/x", "s3://b/x"), ("dbfs:/lake/x", "/dbfs/lake/x"), ("file:/x", "file:/x"), ("/x/s3a://y", "/x/s3a://y")]
)
def test_folders_as_arrow_names_them(folder, uri):
    assert arrow_uri(folder) == uri
