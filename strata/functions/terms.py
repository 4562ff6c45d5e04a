"""School terms written as 'YYYY-spring' or 'YYYY-fall'.

Terms order by year, and within a year spring comes before fall. The index
year * 2 + (1 for fall) makes that order numeric, so the term just before is
index - 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def term_year(c: str | Column) -> Column:
    """The year of a term, NULL for text of another shape."""
    return F.regexp_extract(_col(c), r"^([0-9]{4})-(spring|fall)$", 1).try_cast("int")


def term_season(c: str | Column) -> Column:
    """'spring' or 'fall', empty for text of another shape."""
    return F.regexp_extract(_col(c), r"^([0-9]{4})-(spring|fall)$", 2)


def term_index(c: str | Column) -> Column:
    """year * 2 + 0 for spring, + 1 for fall; NULL for text of another shape."""
    season = term_season(c)
    offset = F.when(season == "spring", F.lit(0)).when(season == "fall", F.lit(1))
    return term_year(c) * F.lit(2) + offset


def term_from_index(c: str | Column) -> Column:
    """The term text of a term index."""
    idx = _col(c)
    year = F.floor(idx / F.lit(2)).cast("int")
    season = F.when(idx % F.lit(2) == 0, F.lit("spring")).otherwise(F.lit("fall"))
    return F.concat(year.cast("string"), F.lit("-"), season)


def previous_term(c: str | Column) -> Column:
    """The calendar term just before: fall follows spring of the same year."""
    return term_from_index(term_index(c) - F.lit(1))


def term_close_date(c: str | Column) -> Column:
    """Closing date of a term: 1 July for spring, 1 February of the next year for fall."""
    year, season = term_year(c), term_season(c)
    return F.when(season == "spring", F.make_date(year, F.lit(7), F.lit(1))).when(
        season == "fall", F.make_date(year + F.lit(1), F.lit(2), F.lit(1))
    )
