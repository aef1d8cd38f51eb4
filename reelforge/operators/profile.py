"""Generic table profiling: per-column null counts, sparse-column pruning and pattern coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Rows and non-null values per column, in one aggregate (a schema-sized result)."""
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    return int(row["__rows"]), {c: int(row[c]) for c in df.columns}


def drop_sparse_columns(df: DataFrame, keep_share: float = 0.1, required: list[str] | None = None) -> DataFrame:
    """Keep the columns whose non-null share is above ``keep_share`` (nulls under 90% by default).

    A column exactly at the line is dropped.  ``required`` columns that fall
    below it are kept as typed nulls, so later steps can rely on them.
    """
    rows, counts = non_null_counts(df)
    required = set(required or [])
    cols = []
    for field in df.schema.fields:
        alive = counts[field.name] > rows * keep_share
        if alive:
            cols.append(F.col(f"`{field.name}`"))
        elif field.name in required:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def pattern_coverage(df: DataFrame, column: str, patterns: dict[str, str]) -> DataFrame:
    """One row: the non-null values of ``column`` and how many match each named pattern."""
    text = F.col(column)
    kept = df.filter(text.isNotNull())
    return kept.agg(
        F.count(F.lit(1)).alias("values"), *[F.count_if(text.rlike(p)).alias(name) for name, p in patterns.items()]
    )
