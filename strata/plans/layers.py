"""Bronze, silver and gold layer jobs.

Each job checks what it is about to write before writing it, so a failed
check leaves the previous layer in place, and refuses to overwrite a folder it
reads from. Audits that only describe the data (NULL profiles, row counts
before and after a filter) ride along with the write through
``DataFrame.observe`` instead of costing another scan; they are stored as
small report tables beside the layer.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.operators.history import last_per_key, upsert
from strata.operators.joins import bounded_broadcast
from strata.operators.repair import repaired
from strata.plans import analyses as A
from strata.plans import deliveries as D
from strata.plans import survey as S
from strata.sources import csv_files, csv_lines
from strata.sources.layers import layer_manifest, overlap, parquet_overwrite, remove_own, replace_partitions

BRONZE_COLUMNS = [*S.SURVEY_COLUMNS, *S.DELIVERY_COLUMNS]

# Result tables of the gold layer: name -> analysis of the silver rows.
GOLD_RESULTS = {
    "hours_by_scholarship": A.hours_by_scholarship,
    "hours_by_grade": A.hours_by_grade,
    "grade_by_project_work": A.grade_by_project_work,
    "sports_high_performance": A.sports_high_performance,
    "grade_by_age_band": A.grade_by_age_band,
    "hours_grade_correlation": A.hours_grade_correlation,
}


class CheckFailed(RuntimeError):
    """A blocking check failed; nothing was written."""


@dataclass
class LayerRun:
    path: str
    reports: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, int] = field(default_factory=dict)


def _block_on(report: DataFrame) -> None:
    failed = quality.failed_checks(report)
    if failed:
        raise CheckFailed(f"blocking checks failed: {failed}")


# ---------------------------------------------------------------- bronze


def csv_scan_raw(lines: DataFrame) -> DataFrame:
    """The CSV exports as text cells bound by position, plus source_file."""
    return csv_lines.raw_rows(lines, S.SURVEY_COLUMNS)


def csv_header_check(lines: DataFrame) -> DataFrame:
    """Per file: the header line and whether it is the expected survey header."""
    return csv_lines.header_check(lines, S.EXPECTED_HEADER)


def csv_malformed_lines(lines: DataFrame) -> DataFrame:
    """CSV lines that do not fit the survey layout, with the first reason that applies."""
    return csv_lines.malformed_lines(lines, S.SURVEY_FIELDS, ["Id", "Student_Age", "Weekly_Study_Hours"])


def bronze_from_csv(lines: DataFrame, deliveries: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """Typed survey rows from CSV lines, with each file's delivery details.

    The deliveries (one row per file) are broadcast when a count proves them
    small; otherwise both sides shuffle on the file name.
    """
    out = with_delivery(csv_lines.typed_rows(lines, S.SURVEY_FIELDS, keep=("line_no",)), deliveries)
    cols = [*BRONZE_COLUMNS, "line_no"] if keep_line_no else BRONZE_COLUMNS
    return out.select(*cols)


def with_delivery(typed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Typed rows with the delivery details of their ``file_name``, which becomes ``source_file``."""
    details = bounded_broadcast(deliveries.select("file_name", "delivery_id", "school_id", "term"))
    return typed.join(details, "file_name", "left").withColumnRenamed("file_name", "source_file")


def bronze_from_files(spark: SparkSession, path: str, deliveries: DataFrame | None = None) -> DataFrame:
    """Typed survey rows from the CSV file or folder at ``path``.

    Delivery details are found by the file's path below ``path``; without
    ``deliveries`` they are NULL.
    """
    if deliveries is None:
        deliveries = spark.createDataFrame([], "file_name string, delivery_id bigint, school_id bigint, term string")
    return with_delivery(csv_files.typed_files(spark, path, S.SURVEY_FIELDS), deliveries).select(*BRONZE_COLUMNS)


def rows_per_file(lines: DataFrame, deliveries: DataFrame, bronze: DataFrame | None = None) -> DataFrame:
    """Data rows found in each CSV file against the rows its sender declared.

    With ``bronze`` (the stored rows of these lines, one per data line) the
    counts come from its ``source_file`` column, so the wide line text is not
    read a second time; otherwise the data lines are counted directly.
    """
    if bronze is None:
        found = csv_lines.data_line_counts(lines)
    else:
        found = bronze.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    files = lines.select("file_name").distinct()
    per_file = files.join(found, "file_name", "left").select(
        "file_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("data_rows")
    )
    return per_file.join(deliveries.select("file_name", "delivery_id", "declared_rows"), "file_name", "left").withColumn(
        "passed", F.coalesce(F.col("declared_rows") == F.col("data_rows"), F.lit(False))
    )


def ingest_csv(lines: DataFrame, deliveries: DataFrame, out: str, reports: str) -> LayerRun:
    """Load CSV exports into the bronze layer at ``out``, replacing it whole.

    Blocking: the 16 survey columns must all be present. Reports: data rows
    per file against the declared rows, and the malformed lines.
    """
    bronze = bronze_from_csv(lines, deliveries)
    _block_on(quality.check_columns(bronze, S.SURVEY_COLUMNS, "bronze", exact=False))
    parquet_overwrite(bronze, out)
    run = LayerRun(out)
    stored = bronze.sparkSession.read.parquet(out)
    outputs = (
        ("rows_per_file", rows_per_file(lines, deliveries, stored)),
        ("malformed_lines", csv_malformed_lines(lines)),
    )
    for name, df in outputs:
        path = f"{reports}/{name}"
        parquet_overwrite(df, path)
        run.reports[name] = path
    return run


# ---------------------------------------------------------------- silver


def build_silver(bronze: DataFrame, out: str, reports: str | None = None) -> LayerRun:
    """Clean ``bronze`` into the silver layer at ``out``.

    The NULL profile of the input and the row counts before and after the id
    exclusion are observed during the write itself, so the input is read once.
    Before the new layer takes the old one's place it must have exactly the
    silver columns, at least one row, and no missing or excluded id (one
    aggregation that reads only the stored Id).
    """
    spark = bronze.sparkSession
    obs = Observation("silver_input")
    metrics = [F.count(F.lit(1)).alias("rows_before"), F.count_if(S.keep_student()).alias("rows_after")]
    metrics += [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in bronze.columns]
    observed = bronze.observe(obs, *metrics)
    silver = S.clean(observed)
    expected = [c for c in S.SILVER_COLUMNS if c in silver.columns]
    _block_on(quality.check_columns(silver, expected, "silver", exact=True))
    checks = [quality.row_count_check("silver", 1), quality.not_null_check("Id"), quality.forbidden_value_check("Id", S.EXCLUDED_IDS)]
    parquet_overwrite(silver, out, check=lambda stored: _block_on(quality.check_report(stored, checks)))
    values = obs.get
    run = LayerRun(out, metrics={k: int(v) for k, v in values.items()})
    if reports is not None:
        profile = spark.createDataFrame(
            [tuple(values[f"null:{c}"] for c in bronze.columns)], ", ".join(f"`{c}` bigint" for c in bronze.columns)
        )
        audit = spark.createDataFrame(
            [(values["rows_before"], values["rows_after"], values["rows_before"] - values["rows_after"])],
            "rows_before bigint, rows_after bigint, excluded bigint",
        )
        for name, df in (("null_profile", profile), ("filter_audit", audit)):
            path = f"{reports}/{name}"
            parquet_overwrite(df, path)
            run.reports[name] = path
    return run


# ---------------------------------------------------------------- gold


def gold_checks(silver: DataFrame, summary: DataFrame) -> DataFrame:
    """Checks that block the gold write: shape of the detail and of the results.

    The value checks are conditional counts over the one-pass summary, in a
    single aggregation: the silver row count is the sum of the sports groups'
    rows, since every silver row falls in exactly one sports group.
    """
    cols = quality.check_columns(silver, [c for c in S.SILVER_COLUMNS if c in silver.columns], "silver", exact=True)
    member = A.summary_members

    def count(name: str, extra=None):
        cond = member(name) if extra is None else member(name) & extra
        return F.count_if(F.coalesce(cond, F.lit(False)))

    values = quality.check_report(
        summary,
        [
            quality.Check(
                "row_count",
                "silver",
                F.coalesce(F.sum(F.when(member("sports_high_performance"), F.col("rows"))), F.lit(0)),
                lambda n: n >= 1,
            ),
            quality.Check("row_count", "hours_by_scholarship", count("hours_by_scholarship"), lambda n: (n >= 1) & (n <= 4)),
            quality.Check("row_count", "hours_by_grade", count("hours_by_grade"), lambda n: n >= 1),
            quality.Check(
                "not_null",
                "hours_by_grade.Grade_Numeric",
                count("hours_by_grade", F.col("Grade_Numeric").isNull()),
                lambda n: n == 0,
            ),
        ],
    )
    return cols.unionByName(values)


def publish_gold(silver: DataFrame, out: str) -> LayerRun:
    """Store the silver detail rows and the six analyses under ``out``.

    Layout: ``out/detail`` and one folder per result. All six results come
    from one pass over the silver rows (see
    ``analyses.summary_pass``), cached because it is a few rows per group;
    the checks and the writes reuse it. Every check runs before the first
    write, so a failure leaves the previous gold layer whole.
    """
    summary = A.summary_pass(silver).cache()
    summary.count()
    every = A.results_from_summary(summary)
    results = {name: every[name] for name in GOLD_RESULTS}
    try:
        _block_on(gold_checks(silver, summary))
        parquet_overwrite(silver, f"{out}/detail")
        run = LayerRun(f"{out}/detail")
        for name, df in results.items():
            path = f"{out}/{name}"
            parquet_overwrite(df.coalesce(1), path)
            run.reports[name] = path
    finally:
        summary.unpersist()
    return run


# ---------------------------------------------------------------- all layers


def bronze_union(responses: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Typed history (without loaded_at) and CSV rows, matched by column name."""
    typed = responses.select(*BRONZE_COLUMNS)
    return typed.unionByName(bronze_from_csv(lines, deliveries))


def refresh_layers(responses: DataFrame, lines: DataFrame, deliveries: DataFrame, root: str) -> dict[str, LayerRun]:
    """Bronze, silver and gold in order under ``root``; each layer reads the one before.

    A failed check stops the run and leaves that layer and the ones after it
    as they were. Running again on the same input gives the same layers.
    """
    return build_layers(bronze_union(responses, lines, deliveries), root)


def repaired_bronze(responses: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The rows of ``bronze_union`` from repaired texts, each with its corrections in ``repairs``.

    CSV cells are repaired before they are typed, so their numbers count too.
    """
    typed = repaired(responses.select(*BRONZE_COLUMNS), S.answer_repairs())
    cells = repaired(csv_lines.raw_rows(lines, S.SURVEY_COLUMNS, out_file="file_name"), S.answer_repairs() | S.number_repairs())
    text = cells.select("file_name", *[csv_lines.typed_cell(F.col(n), t).alias(n) for n, t in S.SURVEY_FIELDS], "repairs")
    return typed.unionByName(with_delivery(text, deliveries))


def refresh_repaired(responses: DataFrame, lines: DataFrame, deliveries: DataFrame, root: str) -> dict[str, LayerRun]:
    """Bronze and silver under ``root`` from repaired answers, and every correction made.

    Misspelt answers and numbers then count instead of being lost. The silver
    run's report ``corrections`` has one row per corrected text: file, row
    index, column, old and new text. They are taken from the stored bronze
    rows, so the lines are parsed once.
    """
    spark = responses.sparkSession
    parquet_overwrite(repaired_bronze(responses, lines, deliveries), f"{root}/bronze")
    bronze = spark.read.parquet(f"{root}/bronze")
    silver = build_silver(bronze.select(*BRONZE_COLUMNS), f"{root}/silver", f"{root}/reports/silver")
    silver.reports["corrections"] = f"{root}/reports/corrections"
    parquet_overwrite(bronze.select("source_file", "_c0", F.inline("repairs")), silver.reports["corrections"])
    return {"bronze": LayerRun(f"{root}/bronze"), "silver": silver}


def refresh_from_files(spark: SparkSession, path: str, root: str, deliveries: DataFrame | None = None) -> dict[str, LayerRun]:
    """Bronze, silver and gold under ``root`` from the CSV file or folder at ``path``."""
    return build_layers(bronze_from_files(spark, path, deliveries), root)


def files_to_layers(spark: SparkSession, source: str, bronze: str, silver: str, gold: str) -> dict[str, LayerRun]:
    """Bronze, silver and gold, each in a folder of its own, from the CSV file or folder at ``source``.

    Bronze has the survey columns and ``source_file``; no deliveries are
    needed. Gold's detail rows are in ``<gold>/detail``, its results beside
    them. Each layer is built from the stored one before and replaces the old
    one when complete. A folder that is, holds or lies in the source or
    another layer is refused before anything is written.
    """
    folders = [source, bronze, silver, gold]
    for k, one in enumerate(folders):
        for other in folders[:k]:
            if overlap(spark, one, other):
                raise ValueError(f"refusing to write to {one}: it overlaps with {other}")
    names = [*S.SURVEY_COLUMNS, "source_file"]
    rows = csv_files.typed_files(spark, source, S.SURVEY_FIELDS).withColumnRenamed("file_name", "source_file").select(*names)
    _block_on(quality.check_columns(rows, names, "bronze", exact=True))
    parquet_overwrite(rows, bronze, check=lambda stored: _block_on(quality.check_report(stored, [quality.row_count_check("bronze", 1)])))
    runs = {"bronze": LayerRun(bronze)}
    runs["silver"] = build_silver(spark.read.parquet(bronze), silver)
    runs["gold"] = publish_gold(spark.read.parquet(silver), gold)
    return runs


def build_layers(bronze: DataFrame, root: str) -> dict[str, LayerRun]:
    """Store ``bronze`` under ``root``, then build silver and gold from it."""
    spark = bronze.sparkSession
    runs: dict[str, LayerRun] = {}
    _block_on(quality.check_columns(bronze, S.SURVEY_COLUMNS, "bronze", exact=False))
    parquet_overwrite(bronze, f"{root}/bronze")
    runs["bronze"] = LayerRun(f"{root}/bronze")
    runs["silver"] = build_silver(spark.read.parquet(f"{root}/bronze"), f"{root}/silver", f"{root}/reports/silver")
    runs["gold"] = publish_gold(spark.read.parquet(f"{root}/silver"), f"{root}/gold")
    return runs


# ---------------------------------------------------------------- history


def apply_deliveries(responses: DataFrame, deliveries: DataFrame, path: str) -> None:
    """Apply delivered files to a table partitioned by school and term.

    Deliveries apply in order of delivered_at, then version, then
    delivery_id; each replaces its (school_id, term) partition whole with its
    rows, one per line (the earliest-loaded copy). Only the last delivery per
    partition can survive, so it alone is written; dynamic partition
    overwrite replaces just the partitions written, and applying the same
    deliveries again leaves the table unchanged. The deliveries to write, one
    per partition, are found once and stored in a staging folder that is
    removed at the end: unlike cached rows, these let Spark use one search for
    copies for all rows.
    """
    spark = responses.sparkSession
    staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex[:12]}"
    present = responses.select("delivery_id").distinct()
    order = F.struct("delivered_at", "version", "delivery_id")
    last = (
        deliveries.join(present, "delivery_id", "left_semi")
        .groupBy("school_id", "term")
        .agg(F.max_by("delivery_id", order).alias("delivery_id"))
        .select("delivery_id")
    )
    try:
        last.write.parquet(staging)
        applied = bounded_broadcast(spark.read.schema(last.schema).parquet(staging))
        rows = D.dedupe_responses(responses.join(applied, "delivery_id", "left_semi")).select(*BRONZE_COLUMNS)
        replace_partitions(rows, path, ["school_id", "term"])
    finally:
        remove_own(spark, staging)


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A school-and-term partitioned table read back with the bronze columns in order.

    With ``schema`` (the written rows' schema) a table that received no rows,
    and so holds no data files, reads as an empty table.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*BRONZE_COLUMNS)


def merge_into_history(history_path: str, source: DataFrame) -> None:
    """Upsert ``source`` rows into the history table at ``history_path``.

    Key (delivery_id, _c0); where a file holds a key on several lines the
    largest line_no wins. Lines of different files never collapse into one,
    even when a file has no delivery row (a NULL key, which never matches and
    is inserted with its partition). Only the (school_id, term) partitions for
    which the source holds a row that the history lacks are rewritten, each as
    its untouched rows plus the new ones; merging the same source again
    writes nothing. The source is parsed once, into a staging folder that is
    removed at the end.
    """
    spark = source.sparkSession
    staging = f"{history_path.rstrip('/')}_staging/{uuid.uuid4().hex[:12]}"
    partition = ["school_id", "term"]
    try:
        parsed = last_per_key(source, ["source_file", "delivery_id", "_c0"], "line_no").select(*BRONZE_COLUMNS)
        parsed.write.parquet(f"{staging}/source")
        src = spark.read.schema(parsed.schema).parquet(f"{staging}/source")
        target = spark.read.schema(src.schema).parquet(history_path).select(*BRONZE_COLUMNS)
        near = _of_partitions(target, src.select(*partition).distinct())
        src.subtract(near).select(*partition).distinct().write.parquet(f"{staging}/changed")
        changed = spark.read.schema(src.select(*partition).schema).parquet(f"{staging}/changed")
        if changed.isEmpty():
            return
        merged = upsert(_of_partitions(target, changed), _of_partitions(src, changed), ["delivery_id", "_c0"])
        # The merged partitions are staged first: the write replaces folders that
        # the merge itself reads.
        merged.write.parquet(f"{staging}/merged")
        staged = spark.read.schema(merged.schema).parquet(f"{staging}/merged")
        replace_partitions(staged.select(*BRONZE_COLUMNS), history_path, partition)
    finally:
        remove_own(spark, staging)


def _of_partitions(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Rows whose school and term are among ``partitions``, NULL equal to NULL."""
    p = bounded_broadcast(partitions.select(F.col("school_id").alias("_school"), F.col("term").alias("_term")))
    same = rows["school_id"].eqNullSafe(p["_school"]) & rows["term"].eqNullSafe(p["_term"])
    return rows.join(p, same, "left_semi")


def manifest_of(spark: SparkSession, path: str) -> DataFrame:
    """Files of the layer at ``path`` with their bytes and rows."""
    return layer_manifest(spark, path)
