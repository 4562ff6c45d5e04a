"""CSV files held as text lines: ``(file_name, line_no, line)`` rows.

Each file's lines in ``line_no`` order form one CSV file: comma delimiter,
double-quote quoting and a backslash that escapes a quote inside quotes. Line
1 is the header and yields no row whatever it holds; lines that are empty or
hold only spaces yield no row; every other line yields one row whose cells
bind by position. Parsing is Spark's own CSV parser applied per line
(``from_csv``), so lines parse in parallel with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import DECIMAL_TEXT, PLAIN_INTEGER

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}

# Extra field in which the parser keeps a line that doesn't have the expected cells.
_UNFIT = "_unfit"


def is_blank(line: Column) -> Column:
    """True for a line that is empty or holds only spaces."""
    return line.rlike(r"^ *\z")


def data_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line", header_line: int = 1) -> DataFrame:
    """Lines that yield a row: not the header position and not blank."""
    return lines.where((F.col(line_no) != F.lit(header_line)) & ~is_blank(F.col(line)))


def split_cells(line: Column, names: Sequence[str], options: Mapping[str, str] | None = None) -> Column:
    """A struct of string cells bound by position to ``names``.

    Missing cells are NULL and extra cells are ignored; escaped quotes are
    unescaped. Empty cells, quoted or not, are NULL. ``options`` are Spark
    CSV options (delimiter, quote, escape, ...) over the defaults above.
    """
    parsed = _parsed(line, names, options)
    return _cells(parsed, names)


def _parsed(line: Column, names: Sequence[str], options: Mapping[str, str] | None) -> Column:
    schema = ", ".join(f"`{n}` STRING" for n in [*names, _UNFIT])
    return F.from_csv(line, schema, {**CSV_OPTIONS, "columnNameOfCorruptRecord": _UNFIT, **(options or {})})


def _cells(parsed: Column, names: Sequence[str]) -> Column:
    return F.struct(*[F.nullif(parsed[n], F.lit("")).alias(n) for n in names])


def fits_layout(line: Column, names: Sequence[str], options: Mapping[str, str] | None = None) -> Column:
    """Whether the parser finds exactly one cell per name in the line."""
    return _parsed(line, names, options)[_UNFIT].isNull()


def parsed_once(
    lines: DataFrame,
    names: Sequence[str],
    keep: Sequence[str],
    with_fit: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """``keep`` columns plus ``_r``, the line's cells, parsed exactly once per line.

    The parse sits in a generator (one-element ``inline``), a boundary that
    Catalyst does not push filters or inline expressions through. Without it,
    a later filter on a cell would be rewritten into one fresh ``from_csv``
    call per cell it mentions.
    """
    fields = [split_cells(F.col("line"), names, options).alias("_r")]
    if with_fit:
        fields.append(fits_layout(F.col("line"), names, options).alias("_fits"))
    return data_lines(lines).select(*[F.col(k) for k in keep], F.inline(F.array(F.struct(*fields))))


def raw_rows(
    lines: DataFrame,
    names: Sequence[str],
    file_col: str = "file_name",
    out_file: str = "source_file",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every data line as one row of string cells, plus the file it came from."""
    rows = parsed_once(lines, names, [file_col], options=options)
    return rows.select(*[F.col(f"_r.`{n}`").alias(n) for n in names], F.col(file_col).alias(out_file))


def typed_cell(cell: Column, type_name: str) -> Column:
    """Convert a string cell; text that does not fit the type becomes NULL.

    Integers must be plain signed integers in range (no spaces or decimal
    point); doubles must read as a decimal number; strings stay as written.
    """
    if type_name in ("int", "bigint", "smallint", "tinyint"):
        return F.when(cell.rlike(PLAIN_INTEGER), cell.try_cast(type_name))
    if type_name == "double":
        return F.when(cell.rlike(DECIMAL_TEXT), F.trim(cell).try_cast("double"))
    return cell


def typed_rows(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]],
    file_col: str = "file_name",
    keep: Sequence[str] = ("line_no",),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Data lines parsed under a fixed positional schema ``[(name, type), ...]``."""
    names = [n for n, _ in fields]
    rows = parsed_once(lines, names, [file_col, *keep], options=options)
    return rows.select(
        F.col(file_col),
        *[F.col(k) for k in keep],
        *[typed_cell(F.col(f"_r.`{n}`"), t).alias(n) for n, t in fields],
    )


def malformed_lines(lines: DataFrame, fields: Sequence[tuple[str, str]], checked: Sequence[str]) -> DataFrame:
    """Data lines that do not fit the layout, with the first reason that applies.

    'cells' when the parser does not find exactly len(fields) cells; then, in
    the order of ``checked``, the name of a typed cell that is non-empty but
    would become NULL.
    """
    names = [n for n, _ in fields]
    types = dict(fields)
    base = parsed_once(lines, names, ["file_name", "line_no", "line"], with_fit=True)
    reason = F.when(~F.col("_fits"), F.lit("cells"))
    for name in checked:
        raw = F.col(f"_r.`{name}`")
        reason = reason.when(raw.isNotNull() & typed_cell(raw, types[name]).isNull(), F.lit(name))
    return base.select("file_name", "line_no", reason.alias("reason"), "line").where(F.col("reason").isNotNull())


def header_check(lines: DataFrame, expected: str, header_line: int = 1) -> DataFrame:
    """Per file: the header line's text (NULL if absent) and whether it equals ``expected``."""
    files = lines.select("file_name").distinct()
    headers = lines.where(F.col("line_no") == F.lit(header_line)).select("file_name", F.col("line").alias("header"))
    return files.join(headers, "file_name", "left").select(
        "file_name", "header", F.coalesce(F.col("header") == F.lit(expected), F.lit(False)).alias("passed")
    )


def data_line_counts(lines: DataFrame) -> DataFrame:
    """Per file: the number of lines that yield a row."""
    return data_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
