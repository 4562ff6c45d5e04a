"""Analyses of stored survey rows and delivered files, before cleaning.

Rows may be stored twice (a repeated load after a stop, or an exact copy),
and a school may re-deliver a term with corrections. These functions separate
copies from distinct lines, pick current versions and compare versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.codes import code_map
from strata.functions.numbers import percent_is_readable
from strata.functions.terms import term_close_date
from strata.operators import history, quality, reporting
from strata.operators.joins import bounded_broadcast
from strata.operators.marks import distinct_rows, maybe_repeated
from strata.plans import survey as S
from strata.sources import csv_lines

LINE_KEY = ["delivery_id", "_c0"]


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per (delivery_id, _c0): the earliest-loaded stored copy."""
    return history.earliest_copy(responses, LINE_KEY, "loaded_at")


def latest_delivery_ids(deliveries: DataFrame) -> DataFrame:
    """delivery_id of the highest version of each school and term."""
    return history.latest_version_keys(deliveries, ["school_id", "term"], "version", "delivery_id")


def latest_delivery_rows(responses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deduplicated rows of the newest delivered version of each school and term."""
    latest = bounded_broadcast(latest_delivery_ids(deliveries))
    current = responses.join(latest, "delivery_id", "left_semi").select(*responses.columns)
    return dedupe_responses(current)


def silver_current(responses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Silver rules applied to the current rows only: newest version per school and term, one copy per line."""
    return S.clean(latest_delivery_rows(responses, deliveries))


def encode_survey_answers(responses: DataFrame) -> DataFrame:
    """Integer codes of the categorical answers of every row silver keeps."""
    codes = [
        code_map("Gender", S.GENDER_CODES).cast("int").alias("Gender_code"),
        code_map("Attendance", S.ATTENDANCE_CODES).cast("int").alias("Attendance_code"),
    ]
    for c in ["Additional_Work", "Sports_activity", "Reading", "Notes", "Listening_in_Class", "Project_work"]:
        codes.append(code_map(c, S.YES_NO).cast("int").alias(f"{c}_code"))
    return responses.where(S.keep_student()).select("delivery_id", "_c0", "loaded_at", "Id", *codes)


def bronze_null_profile(responses: DataFrame) -> DataFrame:
    """NULLs per column of the typed rows before cleaning, in one row."""
    return quality.null_profile(responses)


def delivery_null_profile(responses: DataFrame) -> DataFrame:
    """Rows, NULLs and NULL share per delivery and survey column, to spot senders with missing answers."""
    return quality.null_profile_long(responses, "delivery_id", S.ANSWER_COLUMNS)


def silver_filter_audit(responses: DataFrame) -> DataFrame:
    """Rows before and after the silver id exclusion, and how many it removed."""
    return quality.filter_audit(responses, S.keep_student())


def category_value_counts(responses: DataFrame) -> DataFrame:
    """Every stored value of each text column with its row count and share.

    Columns are unpivoted and counted in one pass. Each column's counts add
    up to the table's row count, so the denominators come from a second
    aggregate of those counts (one row per column) joined back on the column
    name: free-text columns with millions of distinct values never meet in
    one task.
    """
    cols = S.TEXT_COLUMNS
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = responses.select(F.expr(f"stack({len(cols)}, {pairs}) AS (column_name, value)"))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("_total"))
    return counts.join(totals, "column_name").select(
        "column_name", "value", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def _accepted(col: str):
    """Whether a coded column's value is one the cleaning rules can map."""
    if col == "Grade":
        return F.col(col).isin(list(S.GRADE_POINTS))
    if col == "Gender":
        return F.col(col).isin(list(S.GENDER_CODES))
    if col == "Attendance":
        return F.col(col).isin(list(S.ATTENDANCE_CODES))
    if col == "Scholarship":
        return percent_is_readable(F.col(col), S.NO_SCHOLARSHIP)
    return F.col(col).isin(list(S.YES_NO))


CODED_COLUMNS = ["Grade", "Gender", "Attendance", *S.YES_NO_COLUMNS, "Scholarship"]


def unmapped_value_counts(responses: DataFrame) -> DataFrame:
    """Stored values of coded columns that cleaning cannot map, with row counts."""
    parts = [x for c in CODED_COLUMNS for x in (F.lit(c), F.col(c), _accepted(c))]
    long = responses.select(F.stack(F.lit(len(CODED_COLUMNS)), *parts).alias("column_name", "raw_value", "ok"))
    return (
        long.where(F.col("raw_value").isNotNull() & ~F.col("ok"))
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unparsed_values_quarantine(responses: DataFrame) -> DataFrame:
    """Kept rows whose Grade or Scholarship cleaning cannot convert, one row per failing column."""
    grade_bad = F.col("Grade").isNotNull() & ~_accepted("Grade")
    sch_bad = F.col("Scholarship").isNotNull() & ~_accepted("Scholarship")
    kept = responses.where(S.keep_student() & (grade_bad | sch_bad)).select(
        "delivery_id",
        "_c0",
        "loaded_at",
        F.explode(
            F.array(
                F.when(grade_bad, F.struct(F.lit("Grade").alias("column_name"), F.col("Grade").alias("raw_value"))),
                F.when(
                    sch_bad, F.struct(F.lit("Scholarship").alias("column_name"), F.col("Scholarship").alias("raw_value"))
                ),
            )
        ).alias("_f"),
    )
    return kept.where(F.col("_f").isNotNull()).select("delivery_id", "_c0", "loaded_at", "_f.column_name", "_f.raw_value")


def duplicate_responses(responses: DataFrame) -> DataFrame:
    """Rows stored more than once, with their copies.

    Rows of one delivery, line and load time are copies of each other in every
    column, so only these three are read (NULL equal to NULL).
    """
    return quality.find_duplicates(responses, ["delivery_id", "_c0", "loaded_at"], out="copies")


def duplicate_student_ids(responses: DataFrame) -> DataFrame:
    """Student ids on two or more distinct lines of one delivered file.

    Most ids stand on one line and are left out first. Of the others, distinct
    (delivery, id, line) triples are formed, so repeated loads of a line
    collapse before counting.
    """
    listed = responses.where(F.col("Id").isNotNull()).select("delivery_id", "Id", "_c0")
    lines = maybe_repeated(listed, ["delivery_id", "Id"]).where("_marked").select(*listed.columns).distinct()
    return (
        lines.groupBy("delivery_id", "Id").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= 2)
    )


def school_term_counts(responses: DataFrame) -> DataFrame:
    """Stored rows, distinct lines, deliveries and students per school and term.

    Lines and students are made distinct one after the other, not in one
    grouping that would hold every row once for each of them.
    """
    group = ["school_id", "term"]
    one = F.count(F.lit(1))
    stored = responses.groupBy(*group).agg(one.alias("stored_rows"), F.count_distinct("delivery_id").alias("deliveries"))
    lines = distinct_rows(responses.select(*group, *LINE_KEY).dropna(subset=LINE_KEY)).groupBy(*group).agg(one.alias("lines"))
    students = distinct_rows(responses.select(*group, "Id").dropna(subset=["Id"])).groupBy(*group).agg(one.alias("students"))
    every = stored.unionByName(lines, allowMissingColumns=True).unionByName(students, allowMissingColumns=True)
    names = ["stored_rows", "lines", "deliveries", "students"]
    return every.groupBy(*group).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])


def approx_distinct_students_per_school(responses: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per school; a fixed-size sketch per group.

    At 2% relative standard error (4,096 registers, about 3 KB per sketch), a
    10% miss is six standard errors away: about two in a billion per school.
    """
    return responses.groupBy("school_id").agg(
        F.approx_count_distinct("Id", rsd).cast("double").alias("students_estimate")
    )


def preview_first_rows(responses: DataFrame, n: int = 20) -> DataFrame:
    """The first n stored rows in load order, numbered from 1."""
    order = [F.col("loaded_at").asc(), F.col("delivery_id").asc(), F.col("_c0").try_cast("bigint").asc()]
    return reporting.preview_rows(responses, order, n)


MICROS_PER_DAY = 86_400_000_000


def late_deliveries(deliveries: DataFrame, min_days: int = 120) -> DataFrame:
    """Deliveries that arrived at least ``min_days`` after their term closed.

    A term closes at 00:00 UTC on 1 July (spring) or 1 February of the next
    year (fall). Arithmetic is on UTC microseconds, so the session time zone
    does not matter.
    """
    close_micros = F.unix_date(term_close_date("term")).cast("long") * F.lit(MICROS_PER_DAY)
    late_micros = F.unix_micros("delivered_at") - close_micros
    return deliveries.where(late_micros >= F.lit(min_days * MICROS_PER_DAY)).select(
        "delivery_id",
        "school_id",
        "term",
        "version",
        "delivered_at",
        F.floor(late_micros / F.lit(MICROS_PER_DAY)).cast("int").alias("days_late"),
    )


def redelivery_diff(responses: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows a re-delivery removed ('missing') or added ('extra') against the version before.

    Pairs (version v and version v-1 of a school and term) come from the
    small deliveries table. Each stored row is tagged with every pair its
    delivery belongs to: +1 where it is the newer version, -1 where it is
    the older. Copies are collapsed to one row per line, one grouped sum per
    (pair, row) gives both multiset differences, and each surplus is
    replicated back to its multiplicity. A pair counts only when both of its
    deliveries have stored rows; that is read off the same tagged rows, so
    the big table is scanned once.
    """
    d = deliveries.select("delivery_id", "school_id", "term", "version")
    newer, older = d.alias("n"), d.alias("o")
    pairs = newer.join(
        older,
        (F.col("n.school_id") == F.col("o.school_id"))
        & (F.col("n.term") == F.col("o.term"))
        & (F.col("n.version") == F.col("o.version") + 1),
    ).select(F.col("n.delivery_id").alias("pair_new"), F.col("o.delivery_id").alias("pair_old"))
    roles = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("pair_new").alias("delivery_id"), "pair_new", "pair_old", F.lit(1).alias("_w")),
                F.struct(F.col("pair_old").alias("delivery_id"), "pair_new", "pair_old", F.lit(-1).alias("_w")),
            )
        ).alias("_role")
    ).select("_role.*")
    cols = S.ANSWER_COLUMNS
    tagged = responses.select("delivery_id", "_c0", "loaded_at", *cols).join(bounded_broadcast(roles), "delivery_id")
    lines = history.earliest_copy(tagged, ["pair_new", "pair_old", "_w", "delivery_id", "_c0"], "loaded_at")
    net = lines.groupBy("pair_new", "pair_old", *cols).agg(
        F.sum("_w").alias("_net"),
        F.max(F.col("_w") > 0).alias("_has_new"),
        F.max(F.col("_w") < 0).alias("_has_old"),
    )
    # Both sides of a pair have rows exactly when some group of the pair saw each sign.
    both = net.groupBy("pair_new", "pair_old").agg(
        (F.max("_has_new") & F.max("_has_old")).alias("_both")
    ).where("_both")
    surplus = net.where(F.col("_net") != 0).join(both, ["pair_new", "pair_old"], "left_semi").select(
        "*",
        F.when(F.col("_net") > 0, F.lit("extra")).otherwise(F.lit("missing")).alias("side"),
        F.explode(F.sequence(F.lit(1), F.abs(F.col("_net")).cast("int"))).alias("_k"),
    )
    return surplus.select(
        F.col("pair_new").alias("delivery_id"), F.col("pair_old").alias("previous_delivery_id"), "side", *cols
    )


def delivery_row_count_check(responses: DataFrame, deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Stated rows of each delivered file against the rows found for it."""
    typed_found = responses.groupBy("delivery_id").agg(F.count_distinct("_c0").alias("_typed"))
    text_found = csv_lines.data_line_counts(lines).withColumnRenamed("rows", "_text")
    joined = deliveries.join(typed_found, "delivery_id", "left").join(text_found, "file_name", "left")
    found = (
        F.when(F.col("landing") == "typed", F.coalesce(F.col("_typed"), F.lit(0)))
        .when(F.col("landing") == "text", F.coalesce(F.col("_text"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
    )
    return joined.select(
        "delivery_id",
        "landing",
        "declared_rows",
        found.alias("found_rows"),
    ).withColumn(
        "passed", F.coalesce(F.col("declared_rows") == F.col("found_rows"), F.lit(False))
    )


def delivery_ledger(responses: DataFrame, deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivered row, counted once per file: current, or why it doesn't count.

    A row is unlisted if ``deliveries`` doesn't list its file, repeated if it is
    a further copy or load of a line, superseded if a newer version of the
    school and term is listed, excluded if silver drops its student id, and
    current otherwise; the first that applies counts. Whether a file is listed or superseded holds
    for all of its rows, so per-file counts of rows, distinct lines and dropped ids suffice.
    """
    dropped = F.count_if(~S.keep_student()).alias("dropped")
    stored = responses.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("received"))
    typed = history.earliest_copy(responses.select(*LINE_KEY, "loaded_at", "source_file", "Id"), LINE_KEY, "loaded_at")
    typed = typed.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("kept"), dropped)
    text = csv_lines.typed_rows(lines, S.SURVEY_FIELDS).groupBy("file_name").agg(F.count(F.lit(1)).alias("kept"), dropped)
    # A file may hold a header only; it is listed all the same.
    names = lines.select("file_name").distinct()

    newest = deliveries.groupBy("school_id", "term").agg(F.max("version").alias("newest"))
    listed = deliveries.join(newest, ["school_id", "term"]).groupBy("file_name").agg(F.min(F.col("version") < F.col("newest")).alias("old"))
    parts = [
        listed.select("file_name", "old"),
        stored,
        typed,
        text.withColumn("received", F.col("kept")),
        names,
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("received", "kept", "dropped")]
    files = every.groupBy("file_name").agg(F.max("old").alias("old"), *sums)
    old, none = F.col("old"), F.lit(0).cast("long")
    return files.select(
        "file_name",
        "received",
        F.when(old.isNull(), F.col("received")).otherwise(none).alias("unlisted"),
        F.when(old.isNotNull(), F.col("received") - F.col("kept")).otherwise(none).alias("repeated"),
        F.when(old, F.col("kept")).otherwise(none).alias("superseded"),
        F.when(~old, F.col("dropped")).otherwise(none).alias("excluded"),
        F.when(~old, F.col("kept") - F.col("dropped")).otherwise(none).alias("current"),
    )
