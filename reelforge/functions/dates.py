"""Release dates from free text by four fixed forms, the leftmost match winning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions import patterns as P


def extract_date(text: Column) -> Column:
    """The leftmost date-like token, case-sensitive; earlier forms win at equal starts."""
    return F.regexp_substr(text, F.lit(P.FLAGS + "|".join(P.DATE_FORMS)))


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in P.MONTH_NAMES]), name)


def _valid_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or null when it does not exist (February 31, month 13, year 0)."""
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = year.isNotNull() & month.isNotNull() & day.isNotNull() & (year >= 1)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def parse_date_token(token: Column) -> Column:
    """Date from a token of :func:`extract_date`.

    'Month dd, yyyy' and 'yyyy?mm?dd' give that date, 'Month yyyy' the first
    of the month and a bare year January 1.
    """
    words = F.split(token, r"(?U)\s")
    year_tail = F.substring(token, -4, 4).try_cast("int")
    month_day_year = token.rlike(P.FLAGS + "^" + P.DATE_MONTH_DAY_YEAR + "$")
    numeric = token.rlike(P.FLAGS + "^" + P.DATE_NUMERIC + "$")
    month_year = token.rlike(P.FLAGS + "^" + P.DATE_MONTH_YEAR + "$")
    year_only = token.rlike(P.FLAGS + "^" + P.DATE_YEAR + "$")
    return (
        F.when(
            month_day_year,
            _valid_date(year_tail, _month_number(words[0]), F.substring(words[1], 1, 2).try_cast("int")),
        )
        .when(
            numeric,
            _valid_date(
                F.substring(token, 1, 4).try_cast("int"),
                F.substring(token, 6, 2).try_cast("int"),
                F.substring(token, 9, 2).try_cast("int"),
            ),
        )
        .when(month_year, _valid_date(year_tail, _month_number(words[0]), F.lit(1)))
        .when(year_only, _valid_date(year_tail, F.lit(1), F.lit(1)))
    )


def parse_release_date(text: Column) -> Column:
    """Release date text to a date; no match, an impossible date or null give null."""
    return parse_date_token(extract_date(text))
