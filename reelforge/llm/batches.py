"""How many whole texts a Python worker gets at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS = "1000"


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, with the session set to hand at most 1,000 rows to Python at once.

    Spark's default of 10,000 rows suits numbers.  As many whole texts, several
    times over while they are converted, would take most of a small executor.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS)
    return texts
