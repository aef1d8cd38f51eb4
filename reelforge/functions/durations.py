"""Running times from free text: '1 hour 30 minutes', '102 min', '1h 30m'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions import patterns as P


def duration_groups(text: Column) -> tuple[Column, Column, Column]:
    """Hours, minutes-after-hours and minutes of the leftmost match, 0 when unmatched."""

    def group(i: int) -> Column:
        raw = F.nullif(F.regexp_extract(text, P.FLAGS + P.DURATION, i), F.lit(""))
        return F.coalesce(raw.try_cast("double"), F.lit(0.0))

    return group(1), group(2), group(3)


def parse_running_time(text: Column) -> Column:
    """Minutes: the minutes-only number when it is not 0, else hours × 60 + minutes.

    Present text with no match gives 0; null text gives null.  Matching is
    case-sensitive, so '102 Minutes' gives 0.
    """
    hours, minutes, only_minutes = duration_groups(text)
    return F.when(text.isNull(), F.lit(None).cast("double")).when(only_minutes != 0, only_minutes).otherwise(
        hours * 60 + minutes
    )
