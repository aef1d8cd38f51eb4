"""Reports over the reconciled movies table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Credit and origin roles, in report order.
CREDIT_ROLES = [
    "director", "starring", "writers", "producers", "composers", "cinematography", "editors",
    "distributor", "country", "based_on",
]
# The roles that people have; the others name companies, countries and works.
PERSON_ROLES = CREDIT_ROLES[:7]


def constant_columns(movies: DataFrame) -> DataFrame:
    """Per column: distinct values (null counts as one value, lists by content) and whether just one."""
    cols = movies.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__d"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"{c}__null"))
    wide = movies.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col(f"{c}__d") + F.coalesce(F.col(f"{c}__null"), F.lit(0))).cast("bigint").alias("distinct_values"),
                    F.col("__n").alias("n"),
                )
                for c in cols
            ]
        )
    )
    out = wide.select(rows.alias("r")).select("r.*")
    return out.select("column_name", "distinct_values", ((F.col("n") > 0) & (F.col("distinct_values") == 1)).alias("constant"))


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct value of ``column``, null being one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def film_credits(movies: DataFrame) -> DataFrame:
    """One row per movie, role and list entry: position from 1 and the trimmed name."""
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("names")) for r in CREDIT_ROLES])
    per_role = movies.select("imdb_id", "kaggle_id", F.explode(roles).alias("r"))
    entries = per_role.select(
        "imdb_id", "kaggle_id", F.col("r.role").alias("role"), F.posexplode(F.col("r.names")).alias("pos", "raw")
    )
    named = entries.select(
        "imdb_id",
        "kaggle_id",
        "role",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.regexp_replace("raw", r"(?U)^\s+|\s+$", "").alias("name"),
    )
    return named.filter(F.col("name").isNotNull() & (F.col("name") != ""))


def credit_person_counts(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (role, name): distinct films credited and the mean vote over distinct (film, vote) pairs."""
    credited = credits.select("role", "name", "kaggle_id").distinct()
    votes = movies.filter(F.col("kaggle_id").isNotNull()).select("kaggle_id", "vote_average").distinct()
    joined = credited.join(votes, on="kaggle_id", how="left")
    return joined.groupBy("role", "name").agg(
        F.count_distinct("kaggle_id").alias("films"), F.avg("vote_average").alias("avg_vote")
    )


def movies_by_release_year(movies: DataFrame) -> DataFrame:
    has_budget = F.col("budget").isNotNull() & (F.col("budget") != 0)
    has_revenue = F.col("revenue").isNotNull() & (F.col("revenue") != 0)
    return movies.groupBy(F.year("release_date").cast("int").alias("release_year")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.count_if(has_budget).alias("with_budget"),
        F.sum(F.when(has_budget, F.col("budget"))).alias("total_budget"),
        F.avg(F.when(has_budget, F.col("budget"))).alias("avg_budget"),
        F.count_if(has_revenue).alias("with_revenue"),
        F.sum(F.when(has_revenue, F.col("revenue"))).alias("total_revenue"),
        F.avg(F.when(has_revenue, F.col("revenue"))).alias("avg_revenue"),
    )
