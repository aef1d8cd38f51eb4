"""Column expressions: infobox value forms, money, dates, running times and strict casts."""

from reelforge.functions.casts import epoch_to_timestamp, to_decimal, to_integer, to_iso_date
from reelforge.functions.dates import extract_date, parse_date_token, parse_release_date
from reelforge.functions.durations import parse_running_time
from reelforge.functions.money import (
    collapse_range,
    extract_money,
    parse_box_office,
    parse_budget,
    parse_money,
    strip_citations,
)
from reelforge.functions.values import (
    as_string_list,
    is_present_value,
    list_items,
    scalar_text,
    value_kind,
    value_text,
)

__all__ = [
    "as_string_list",
    "collapse_range",
    "epoch_to_timestamp",
    "extract_date",
    "extract_money",
    "is_present_value",
    "list_items",
    "parse_box_office",
    "parse_budget",
    "parse_date_token",
    "parse_money",
    "parse_release_date",
    "parse_running_time",
    "scalar_text",
    "strip_citations",
    "to_decimal",
    "to_integer",
    "to_iso_date",
    "value_kind",
    "value_text",
]
