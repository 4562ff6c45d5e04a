"""Gold results kept current while school files arrive.

A school may send a term again; the newest version then replaces the earlier
one. Each arrived file is read once and leaves the sums behind the results, a
few rows per answer. The results are put together from the sums of the
versions that count, so a replaced file is withdrawn without reading any file
again, and files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions.numbers import pearson_of_sums
from strata.operators.joins import bounded_broadcast
from strata.plans import survey as S
from strata.streaming.incremental import landed, replaced_each_time, started

GRADE, HOURS = "Grade_Numeric", "Weekly_Study_Hours"
#: What identifies a delivered file and its version.
FILE = ["school_id", "term", "version", "delivery_id"]


def _entries() -> list[tuple[str, Column, Column, Column]]:
    """Each result's name, the rows it counts, their answer as text, and the figure whose mean it reports."""
    studying = (F.col(HOURS) > 0) & F.col(GRADE).isNotNull()
    high = F.when(S.is_high_performer(), F.lit(100.0)).otherwise(F.lit(0.0))
    every, none = F.lit(True), F.lit(None).cast("string")
    return [
        ("hours_by_scholarship", F.col("Scholarship").isin(S.STANDARD_TIERS), F.col("Scholarship").cast("string"), F.col(HOURS)),
        ("hours_by_grade", studying, F.col(GRADE).cast("string"), F.col(HOURS)),
        ("grade_by_project_work", every, F.col("Project_work"), F.col(GRADE).cast("double")),
        ("sports_high_performance", every, F.col("Sports_activity"), high),
        ("grade_by_age_band", every, S.age_band(), F.col(GRADE).cast("double")),
        ("hours_grade_correlation", studying, none, F.col(HOURS)),
    ]


def answer_sums(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of the figures behind every result, per ``keys``, ``analysis`` and ``answer``; sums of disjoint rows can be added."""
    entries = [
        F.when(rows, F.struct(F.lit(name).alias("analysis"), answer.alias("answer"), figure.alias("x"), F.col(GRADE).cast("double").alias("y")))
        for name, rows, answer, figure in _entries()
    ]
    each = silver.select(*keys, F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
    x, y = F.col("x"), F.col("y")
    sums = {"n": F.count(x), "x": F.sum(x), "y": F.sum(y), "xx": F.sum(x * x), "yy": F.sum(y * y), "xy": F.sum(x * y)}
    return each.groupBy(*keys, "analysis", "answer").agg(*[s.alias(n) for n, s in sums.items()])


def answer_value() -> Column:
    """A result's value from the sums behind it: its mean, rounded as published, or its correlation."""
    n = F.nullif(F.col("n"), F.lit(0))
    mean = F.col("x") / n
    correlation = pearson_of_sums(*[F.col(c) for c in ("n", "x", "y", "xx", "yy", "xy")])
    rounded = F.col("analysis").isin("sports_high_performance", "grade_by_age_band")
    return F.when(F.col("analysis") == "hours_grade_correlation", correlation).when(rounded, F.round(mean, 2)).otherwise(mean)


def counting_answers(files: DataFrame) -> DataFrame:
    """``(analysis, answer, value)`` of the files that count: each school and term's highest version, ties by the larger delivery.

    ``files`` has each file's details with its sums; a file without rows has
    NULL for these, and replaces older versions all the same. Means are rounded as in the
    published results. Fewer than two pairs, or a constant variable, have no correlation.
    """
    newest = files.groupBy("school_id", "term").agg(F.max(F.struct("version", "delivery_id")).alias("top"))
    counting = files.join(bounded_broadcast(newest.select("top.delivery_id")), "delivery_id", "left_semi").where("analysis is not null")
    sums = counting.groupBy("analysis", "answer").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])
    found = sums.select("analysis", "answer", answer_value().alias("value"))
    missing = sums.agg(F.count_if(F.col("analysis") == "hours_grade_correlation").alias("n")).where("n = 0")
    none = F.lit(None)
    return found.unionByName(missing.select(F.lit("hours_grade_correlation").alias("analysis"), none.cast("string").alias("answer"), none.cast("double").alias("value")))


def live_gold_stream(
    spark: SparkSession,
    landing: str,
    schema: str | StructType,
    sums: str,
    out: str,
    checkpoint: str,
    files_per_trigger: int = 64,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the gold results at ``out`` current with the files that land.

    Every landed row has its file's ``school_id``, ``term``, ``version`` and
    ``delivery_id`` beside the survey columns; a file without rows lands as one
    row whose survey columns are NULL. A delivered file may land in several
    parts. Each micro-batch stores its sums in a folder of its own under
    ``sums``, which a repeated batch writes again, so a stop at any time
    neither loses a file nor counts one twice.
    """
    rows = landed(spark, landing, schema, files_per_trigger)
    replace = replaced_each_time(out)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        silver = S.clean(batch)
        new = batch.select(*FILE).distinct().join(answer_sums(silver, ["delivery_id"]), "delivery_id", "left")
        new.write.mode("overwrite").parquet(f"{sums}/batch={batch_id}")
        stored = spark.read.schema(new.schema).parquet(sums)
        replace(counting_answers(stored))

    return started(rows.writeStream.foreachBatch(refresh), checkpoint, trigger)
