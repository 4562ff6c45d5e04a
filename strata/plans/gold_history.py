"""The gold results as they were known at the end of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.plans import deliveries as D
from strata.plans import layers as L
from strata.plans import survey as S
from strata.streaming.live_gold import answer_sums, answer_value

#: Columns that the results are computed from.
MEASURES = ["Id", "Student_Age", "Scholarship", "Sports_activity", "Weekly_Study_Hours", "Project_work", "Grade"]
SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def _month(instant: str) -> Column:
    """First day of an instant's month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(instant) / F.lit(D.MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def counting_months(deliveries: DataFrame) -> DataFrame:
    """``delivery_id`` with the months at whose end it counts: from ``since`` until before ``until``.

    A file counts from the month of its arrival until a newer version of its
    school and term has arrived (ties: the larger delivery), for good if none
    does (``until`` is NULL). Files that never count are left out.
    """
    newer = Window.partitionBy("school_id", "term").orderBy(F.desc("version"), F.desc("delivery_id")).rowsBetween(Window.unboundedPreceding, -1)
    files = deliveries.select("delivery_id", "school_id", "term", "version", _month("delivered_at").alias("since"))
    files = files.withColumn("until", F.min("since").over(newer))
    return files.where("until is null or since < until").select("delivery_id", "since", "until")


def gold_results_history(responses: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``(month, analysis, answer, value)``: the published results from the files delivered by each month's end.

    Every month from the first to the latest delivery has its results, also one
    without deliveries; the correlation is NULL where it is undefined. Rows are
    read once and summed over all files that count during the same months.
    Only these sums, whose number depends on the months and not on the rows,
    are then repeated for each month.
    """
    step = F.expr("INTERVAL 1 MONTH")
    months = deliveries.agg(F.min(_month("delivered_at")).alias("first"), F.max(_month("delivered_at")).alias("last")).first()
    last = F.lit(months["last"]).cast("date")
    typed = D.dedupe_responses(responses.select(*D.LINE_KEY, "loaded_at", *MEASURES)).select("delivery_id", *MEASURES)
    text = L.bronze_from_csv(lines, deliveries).select("delivery_id", *MEASURES)
    rows = typed.unionByName(text).join(bounded_broadcast(counting_months(deliveries)), "delivery_id")
    sums = answer_sums(S.clean(rows), ["since", "until"])
    counted = F.sequence("since", F.coalesce(F.add_months("until", -1), last), step)
    monthly = sums.select(F.explode(counted).alias("month"), "analysis", "answer", *SUMS)
    # The correlation has a row every month, also one without any pair.
    spine = deliveries.sparkSession.range(1).select(F.explode(F.sequence(F.lit(months["first"]).cast("date"), last, step)).alias("month"))
    none = [F.lit(0).cast(monthly.schema[c].dataType).alias(c) for c in SUMS]
    monthly = monthly.unionByName(spine.select("month", F.lit("hours_grade_correlation").alias("analysis"), F.lit(None).cast("string").alias("answer"), *none))
    totals = monthly.groupBy("month", "analysis", "answer").agg(*[F.sum(c).alias(c) for c in SUMS])
    return totals.select("month", "analysis", "answer", answer_value().alias("value"))
