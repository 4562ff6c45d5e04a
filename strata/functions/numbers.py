"""Numeric parsing, rounding, rates, correlation and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), with optional surrounding spaces.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
# A plain signed integer: no spaces, no decimal point, no exponent.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: str | Column) -> Column:
    """True when the text reads as a decimal number (spaces around allowed)."""
    return _col(c).rlike(DECIMAL_TEXT)


def is_plain_integer(c: str | Column) -> Column:
    return _col(c).rlike(PLAIN_INTEGER)


def decimal_or_null(c: str | Column) -> Column:
    """Text to double when it reads as a decimal number, else NULL."""
    src = _col(c)
    return F.when(is_decimal_text(src), F.trim(src).try_cast("double"))


def parse_percent(c: str | Column, zero_token: str = "None") -> Column:
    """Percentage text to a fraction.

    ``zero_token`` gives 0.0; otherwise every ``%`` is removed and text that
    reads as a decimal number is divided by 100, so ``50%`` and ``50`` both
    give 0.5. Anything else, the empty string and NULL give NULL. There is no
    range check: ``150%`` gives 1.5.
    """
    src = _col(c)
    stripped = F.replace(src, F.lit("%"), F.lit(""))
    return F.when(src == F.lit(zero_token), F.lit(0.0)).otherwise(decimal_or_null(stripped) / F.lit(100.0))


def percent_is_readable(c: str | Column, zero_token: str = "None") -> Column:
    """True when ``parse_percent`` can convert the text."""
    src = _col(c)
    return (src == F.lit(zero_token)) | is_decimal_text(F.replace(src, F.lit("%"), F.lit("")))


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals, ties away from zero.

    Spark rounds the shortest decimal form of the double, so 1.005 gives 1.01.
    """
    return F.round(_col(c), scale)


def rate_percent(part: str | Column, whole: str | Column, scale: int | None = 2) -> Column:
    """100 * part / whole as a double, optionally rounded half up."""
    value = _col(part) * F.lit(100.0) / F.nullif(_col(whole), F.lit(0))
    return value if scale is None else F.round(value, scale)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over the complete (x, y) pairs.

    Written with the regression sums so that fewer than two pairs, or a
    constant variable, give NULL instead of NaN or a division error.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    return sxy / F.nullif(F.sqrt(sxx * syy), F.lit(0.0))


def pearson_of_sums(n: Column, x: Column, y: Column, xx: Column, yy: Column, xy: Column) -> Column:
    """Pearson correlation from the number of pairs and their sums, squares and products, which can be added up beforehand.

    Fewer than two pairs, or a variable that is constant up to rounding, give NULL.
    """
    n = F.nullif(n, F.lit(0))
    sxx, syy = xx - x * x / n, yy - y * y / n
    vary = (sxx > 1e-12 * xx) & (syy > 1e-12 * yy)
    return F.when(vary, (xy - x * y / n) / F.sqrt(sxx * syy))


def one_decimal_label(c: str | Column) -> Column:
    """The value written with exactly one decimal.

    Rounds the exact binary value to nearest, ties to even (12.25 -> "12.2",
    4.96 -> "5.0"), the way Python's ``f"{y:.1f}"`` does. NULL stays NULL.
    """
    return F.call_function("format_number", _col(c).cast("double"), F.lit("0.0"))
