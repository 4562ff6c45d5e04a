"""Gold results kept current by files in any order, against the batch analyses of the files that count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.plans import analyses as A
from strata.plans import survey as S
from strata.streaming.live_gold import FILE, live_gold_stream
from tests.conftest import assert_same_rows

SCHEMA = ", ".join(f"{n} {t}" for n, t in [("school_id", "bigint"), ("term", "string"), ("version", "int"), ("delivery_id", "bigint"), *S.SURVEY_FIELDS])


def made_up_files():
    """Two schools and terms with up to three versions; the last version of one has no rows, one file's rows are dirty."""
    rng, files, delivery = random.Random(2), [], 0
    for school in (1, 2):
        for term in ("2024-fall", "2025-spring"):
            for version in (1, 2, 3)[: rng.randrange(1, 4)]:
                delivery += 1
                details = (school, term, version, delivery)
                rows = [
                    (str(k), rng.choice([5113, None, 6000 + k]), rng.choice([17, 20, 30, None]), "Male", "State", rng.choice(["None", "25%", "50%", "x"]), "Yes",
                     rng.choice(["Yes", "No", " yes", None]), "Bus", rng.choice([None, 0.0, 2.5, 7.5, 12.5]), "Always", "No", "No", "Yes", rng.choice(["Yes", None]), rng.choice(["AA", "CB", "DD", "??"]))
                    for k in range(rng.randrange(5, 30))
                ]
                files.append([(*details, *row) for row in rows])
    files.append([(1, "2024-fall", 9, 99, *[None] * 16)])
    return files


def batch_answers(spark, files):
    newest = {}
    for rows in files:
        newest[rows[0][:2]] = max(newest.get(rows[0][:2], rows), rows, key=lambda r: r[0][2:4])
    silver = S.clean(spark.createDataFrame([r for rows in newest.values() for r in rows], SCHEMA))
    found = []
    for name, value in (("hours_by_scholarship", "average_study_hours"), ("hours_by_grade", "avg_study_hours"), ("grade_by_project_work", "avg_grade"),
                        ("sports_high_performance", "high_performance_rate"), ("grade_by_age_band", "avg_grade"), ("hours_grade_correlation", "correlation")):
        result = getattr(A, name)(silver)
        answer = F.lit(None).cast("string") if value == "correlation" else F.col(result.columns[0]).cast("string")
        found += result.select(F.lit(name), answer, F.col(value)).collect()
    return found


@pytest.mark.parametrize("seed", [0, 1])
def test_any_order_of_arrival_with_restarts_gives_the_batch_results(spark, tmp_path, seed):
    files = made_up_files()
    random.Random(seed).shuffle(files)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "gold")
    for k in range(0, len(files), 4):
        for rows in files[k : k + 4]:
            spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(landing)
        live_gold_stream(spark, landing, SCHEMA, str(tmp_path / "sums"), out, str(tmp_path / "checkpoint"), files_per_trigger=3).awaitTermination()
        assert_same_rows(spark.read.parquet(out).collect(), batch_answers(spark, files[: k + 4]))
    stored = spark.read.parquet(str(tmp_path / "sums"))
    assert stored.select(*FILE).distinct().count() == len(files)
