"""Parse free-text money ('$21.4 million', '$3,000,000', ...) into dollars.

Only '$' amounts parse.  The steps are column expressions so they run inside
whole-stage code generation over entire tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions import patterns as P


def collapse_range(text: Column) -> Column:
    """Reduce a range such as '$10–12 million' to its upper bound ('$12 million').

    The span from the first '$' to the last dash not followed by a lowercase
    letter becomes '$', so a trailing '(1990–91)' also swallows the amount.
    """
    return F.regexp_replace(text, F.lit(P.FLAGS + P.MONEY_RANGE), F.lit("\\$"))


def strip_citations(text: Column) -> Column:
    """Remove footnote marks such as '[3]' and the white space after them."""
    return F.regexp_replace(text, F.lit(P.FLAGS + P.CITATION), F.lit(""))


def extract_money(text: Column) -> Column:
    """The leftmost money token of either form, ignoring case; null when none."""
    pattern = P.FLAGS_NOCASE + P.MONEY_SCALED + "|" + P.MONEY_GROUPED
    return F.regexp_substr(text, F.lit(pattern))


def parse_money(text: Column) -> Column:
    """Dollars from the leftmost money token of ``text`` (ignoring case).

    A scaled token ('$21.4 million', '$4 millon', '$1.5 billion') is its
    number times 10^6 or 10^9.  A grouped token ('$3,000,000') drops '$',
    white space and commas and reads the rest as a decimal, so '$1.234' is
    1.234 and '$1.234.567' is null.  No token gives null.  The text is
    scanned with one pattern whose groups hold the pieces, so the input is
    referenced only a few times.
    """
    scaled_number = F.regexp_extract(text, P.MONEY_PARTS, 1)
    scale = F.regexp_extract(text, P.MONEY_PARTS, 2)
    grouped_number = F.regexp_extract(text, P.MONEY_PARTS, 3)
    factor = F.when(F.lower(scale) == "b", F.lit(1e9)).otherwise(F.lit(1e6))
    grouped_plain = F.regexp_replace(grouped_number, ",", "")
    return F.when(scaled_number != "", scaled_number.try_cast("double") * factor).when(
        grouped_plain.rlike(r"^[0-9]+(\.[0-9]+)?$"), grouped_plain.try_cast("double")
    )


def parse_box_office(text: Column) -> Column:
    """Box office text to dollars: range step, leftmost token, parse."""
    return parse_money(collapse_range(text))


def parse_budget(text: Column) -> Column:
    """Budget text to dollars: as box office, with citations removed after the range step."""
    return parse_money(strip_citations(collapse_range(text)))
