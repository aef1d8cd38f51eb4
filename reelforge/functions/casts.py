"""Strict per-value casts for text columns: a bad value becomes null, never the column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM = r"(?U)^\s+|\s+$"
_INTEGER = r"(?U)^\s*[+-]?[0-9]+\s*$"
_DECIMAL = r"(?U)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_EPOCH_NTZ = "1970-01-01 00:00:00"


def to_integer(text: Column) -> Column:
    """An optional sign and digits, white space around allowed, as a 64-bit integer; else null."""
    trimmed = F.regexp_replace(text, _TRIM, "")
    return F.when(text.rlike(_INTEGER), trimmed.try_cast("bigint"))


def to_decimal(text: Column) -> Column:
    """A finite decimal in plain or exponent notation as a double; 'NaN', 'Infinity' and other text are null."""
    value = F.regexp_replace(text, _TRIM, "").try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(text.rlike(_DECIMAL) & finite, value)


def to_iso_date(text: Column) -> Column:
    """'YYYY-MM-DD' naming a real calendar date (year 1 or later); else null."""
    value = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(_ISO_DATE) & (F.year(value) >= 1), value)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as the UTC wall-clock time, a TIMESTAMP_NTZ independent of the session time zone."""
    return F.timestamp_add("SECOND", seconds, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
