"""Generated delivery histories: version, re-delivery and lateness queries agree with SQL.

Everything here is made up for the test: schools re-deliver terms up to three
times, some versions have no stored rows, loads repeat, lines change between
versions, and CSV files hold headers, blank lines and data lines.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from strata.plans import jobs
from strata.plans import reference_sql as R
from tests.conftest import assert_same_rows
from tests.test_properties import SCHEMA as RESPONSES_SCHEMA

UTC = dt.timezone.utc
DELIVERIES_SCHEMA = pa.schema(
    [
        ("delivery_id", pa.int64()), ("file_name", pa.string()), ("school_id", pa.int64()), ("term", pa.string()),
        ("version", pa.int32()), ("delivered_at", pa.timestamp("us", tz="UTC")), ("declared_rows", pa.int64()),
        ("landing", pa.string()), ("note", pa.string()),
    ]
)
LINES_SCHEMA = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])

FILE = st.fixed_dictionaries(
    {
        "versions": st.integers(1, 3),
        "landing": st.lists(st.sampled_from(["typed", "typed", "text"]), min_size=3, max_size=3),
        "days": st.lists(st.integers(0, 900), min_size=3, max_size=3),
        "declared": st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=3, max_size=3),
        "stored": st.lists(st.booleans(), min_size=3, max_size=3),
        "lines": st.lists(
            st.tuples(st.integers(0, 5), st.sampled_from(["AA", "BB", "CC", "Fail", "xx", None]), st.integers(0, 2)),
            max_size=8,
        ),
    }
)


def _tables(plans):
    deliveries, responses, lines = [], [], []
    next_id = 100
    for k, plan in enumerate(plans):
        school, term = 10 + k % 3, ["2023-spring", "2023-fall", "2024-spring"][k % 3]
        for v in range(plan["versions"]):
            next_id += 1
            name = f"landing/s{school}/{term}/v{v + 1}_{next_id}.csv"
            landing = plan["landing"][v]
            deliveries.append(
                {
                    "delivery_id": next_id, "file_name": name, "school_id": school, "term": term, "version": v + 1,
                    "delivered_at": dt.datetime(2023, 3, 1, tzinfo=UTC) + dt.timedelta(days=plan["days"][v]),
                    "declared_rows": plan["declared"][v], "landing": landing, "note": None,
                }
            )
            if landing == "text":
                lines.append({"file_name": name, "line_no": 1, "line": ",Id,Grade"})
                for i, (c0, grade, _) in enumerate(plan["lines"]):
                    lines.append({"file_name": name, "line_no": i + 2, "line": f"{c0},{5000 + c0},{grade or ''}"})
                lines.append({"file_name": name, "line_no": len(plan["lines"]) + 2, "line": "   "})
            elif plan["stored"][v]:
                for c0, grade, load in plan["lines"]:
                    grade = grade if v == 0 or c0 % 2 else "DD"
                    for copy in range(load + 1):
                        responses.append(
                            {c.name: None for c in RESPONSES_SCHEMA}
                            | {
                                "_c0": str(c0), "Id": 5000 + c0, "Grade": grade, "delivery_id": next_id,
                                "school_id": school, "term": term, "source_file": name,
                                "loaded_at": dt.datetime(2024, 1, 1, copy, tzinfo=UTC),
                            }
                        )
    # Rows equal in (delivery_id, _c0, loaded_at) are copies of one stored row.
    first: dict = {}
    responses = [dict(first.setdefault((r["delivery_id"], r["_c0"], r["loaded_at"]), r)) for r in responses]
    return deliveries, responses, lines


@settings(max_examples=10, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(plans=st.lists(FILE, min_size=1, max_size=5))
def test_generated_histories_match_sql(spark, plans):
    deliveries, responses, lines = _tables(plans)
    root = tempfile.mkdtemp(prefix="strata-hist-")
    pq.write_table(pa.Table.from_pylist(deliveries, schema=DELIVERIES_SCHEMA), os.path.join(root, "survey_deliveries.parquet"))
    pq.write_table(pa.Table.from_pylist(responses, schema=RESPONSES_SCHEMA), os.path.join(root, "survey_responses.parquet"))
    pq.write_table(pa.Table.from_pylist(lines, schema=LINES_SCHEMA), os.path.join(root, "survey_csv_lines.parquet"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("survey_deliveries", "survey_responses", "survey_csv_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cases = [
        (jobs.latest_delivery_rows, R.LATEST_DELIVERY_ROWS_SQL),
        (jobs.silver_current, R.SILVER_CURRENT_SQL),
        (jobs.redelivery_diff, R.REDELIVERY_DIFF_SQL),
        (jobs.late_deliveries, R.LATE_DELIVERIES_SQL),
        (jobs.delivery_row_count_check, R.DELIVERY_ROW_COUNT_CHECK_SQL),
        (jobs.bronze_partition_replace, R.BRONZE_PARTITION_REPLACE_SQL),
        (jobs.dedupe_responses, R.DEDUPE_RESPONSES_SQL),
    ]
    for job, sql in cases:
        df = job(spark, root)
        cur = con.execute(sql)
        assert df.columns == [d[0] for d in cur.description], job.__name__
        assert_same_rows(df.collect(), cur.fetchall())
