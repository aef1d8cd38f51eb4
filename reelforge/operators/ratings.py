"""Aggregates over the ratings table ``(user_id, movie_id, rating, rated_epoch)``.

Ratings are the large, skewed input (one film can hold a tenth of all
rows).  Every aggregate here is a hash aggregate with map-side partial
aggregation, so a hot film or user is reduced inside each task before the
shuffle; distinct counts shuffle on (group, value) first, which spreads a hot
group over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelforge.functions import epoch_to_timestamp
from reelforge.operators.catalog import entity_names

# The half-step rating scale 0.5, 1.0, ..., 5.0.
RATING_SCALE = [i / 2 for i in range(1, 11)]
# Valid rating times: 1996-01-01 00:00:00 to 2026-12-31 23:59:59 UTC, as epoch seconds.
FIRST_VALID_EPOCH = 820454400
LAST_VALID_EPOCH = 1798761599


def scale_column_name(value: float, prefix: str = "rating_") -> str:
    """'rating_' plus the value with one decimal, the point written as '_' (rating_0_5)."""
    return prefix + f"{value:.1f}".replace(".", "_")


# Rows that one task groups, and films whose sketches one task holds.
ROWS_PER_TASK = 500_000
FILMS_PER_TASK = 4_000


def _deal(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Rows by key over as many tasks as their number asks for.

    Keys that hardly repeat are not reduced before a shuffle; grouping them there
    would only fill the memory of the tasks that read the table.
    """
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def with_rated_at(ratings: DataFrame) -> DataFrame:
    """Ratings as loaded: epoch seconds become a UTC TIMESTAMP_NTZ ``rated_at``."""
    return ratings.select("user_id", "movie_id", "rating", epoch_to_timestamp(F.col("rated_epoch")).alias("rated_at"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows with a user per (film, rating value); null films and ratings are left out."""
    kept = ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return kept.groupBy("movie_id", "rating").agg(F.count("user_id").alias("count"))


def histogram_columns(scale=RATING_SCALE, null_when_unseen: bool = True) -> list[Column]:
    """One count per scale value, as conditional aggregates (a single shuffle, no pivot pass)."""
    cols = []
    for v in scale:
        at_v = F.col("rating") == F.lit(v)
        counted = F.count_if(at_v & F.col("user_id").isNotNull())
        if null_when_unseen:
            counted = F.when(F.count_if(at_v) > 0, counted)
        cols.append(counted.alias(scale_column_name(v)))
    return cols


def rating_histogram(ratings: DataFrame, scale=RATING_SCALE) -> DataFrame:
    """One row per rated film, one column per scale value; a value the film never got is null."""
    kept = ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return kept.groupBy("movie_id").agg(*histogram_columns(scale, null_when_unseen=True))


def zero_filled_histogram(ratings: DataFrame, scale=RATING_SCALE) -> DataFrame:
    """Per film, on-scale ratings with a user at each scale value (0 when none)."""
    on_scale = ratings.filter(
        F.col("movie_id").isNotNull() & F.col("user_id").isNotNull() & F.col("rating").isin(*scale)
    )
    return on_scale.groupBy("movie_id").agg(*histogram_columns(scale, null_when_unseen=False))


def movies_with_ratings(movies: DataFrame, ratings: DataFrame, scale=RATING_SCALE) -> DataFrame:
    """Every movies row with a zero-filled count of its ratings at each scale value.

    Ratings are reduced to one row per film before the join, so the join is
    film-sized on both sides.
    """
    hist = zero_filled_histogram(ratings, scale).withColumnRenamed("movie_id", "_movie_id")
    joined = movies.join(hist, movies["kaggle_id"] == hist["_movie_id"], "left")
    names = [scale_column_name(v) for v in scale]
    return joined.select(*movies.columns, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    kept = ratings.filter(F.col("movie_id").isNotNull())
    return kept.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("rating").alias("rated"),
        F.count_distinct("user_id").alias("users"),
        F.avg("rating").alias("mean_rating"),
        epoch_to_timestamp(F.min("rated_epoch")).alias("first_rated"),
        epoch_to_timestamp(F.max("rated_epoch")).alias("last_rated"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct films, mean, first and last time, and distinct days.

    Ratings are dealt out by user and film, and by user and day, so that a user with very
    many ratings is shared by many tasks; their counts are added up per user.
    """
    tasks = math.ceil(ratings.count() / ROWS_PER_TASK)
    films = _deal(ratings, tasks, "user_id", "movie_id").groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"),
        F.min("rated_epoch").alias("first"), F.max("rated_epoch").alias("last"))
    days = ratings.select("user_id", F.to_date(epoch_to_timestamp(F.col("rated_epoch"))).alias("day"))
    days = _deal(days, tasks, "user_id", "day").groupBy("user_id", "day").agg(F.lit(0).cast("bigint").alias("n"))
    return films.unionByName(days, allowMissingColumns=True).groupBy("user_id").agg(
        F.sum("n").alias("ratings"),
        F.count("movie_id").alias("films"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating"),
        epoch_to_timestamp(F.min("first")).alias("first_rated"),
        epoch_to_timestamp(F.max("last")).alias("last_rated"),
        F.count("day").alias("active_days"),
    )


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date(epoch_to_timestamp(F.col("rated_epoch"))), "month")
    return ratings.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("films"),
        F.avg("rating").alias("mean_rating"),
    )


def repeat_ratings(ratings: DataFrame) -> DataFrame:
    """Users who rated one film more than once: how often and how the rating changed.

    At equal times the largest non-null rating decides the first and last
    rating.  Every step is a hash aggregation on numeric keys: rows are
    reduced to distinct (rating, time) pairs, then to one row per time (so
    ``min_by``/``max_by`` over time are exact), then per (user, film); the
    distinct ratings come from the same first step and are joined on the
    pair key.
    """
    kept = ratings.filter(F.col("movie_id").isNotNull())
    pairs = kept.groupBy("user_id", "movie_id", "rated_epoch", "rating").agg(F.count(F.lit(1)).alias("c"))
    per_time = pairs.groupBy("user_id", "movie_id", "rated_epoch").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("pairs"), F.max("rating").alias("best")
    )
    per_film = per_time.groupBy("user_id", "movie_id").agg(
        F.sum("rows").alias("times"),
        F.sum("pairs").alias("pairs"),
        F.min_by("best", "rated_epoch").alias("first_rating"),
        F.max_by("best", "rated_epoch").alias("last_rating"),
    ).filter(F.col("times") >= 2)
    distinct = (
        pairs.filter(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id", "rating").agg(F.lit(1).alias("_one"))
        .groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("distinct_ratings"))
    )
    joined = per_film.join(distinct, on=["user_id", "movie_id"], how="left")
    return joined.select(
        "user_id",
        "movie_id",
        F.col("times").cast("bigint").alias("times"),
        F.coalesce(F.col("distinct_ratings"), F.lit(0)).cast("bigint").alias("distinct_ratings"),
        "first_rating",
        "last_rating",
        (F.col("times") - F.col("pairs")).cast("bigint").alias("exact_repeats"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Current rating per (user, film) of non-null rows: latest time, ties to the larger rating.

    Returns ``user_id, movie_id, rating, rated_epoch, versions``.
    """
    kept = ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return merge_latest(
        kept.select("user_id", "movie_id", "rating", "rated_epoch", F.lit(1).cast("bigint").alias("versions"))
    )


def merge_latest(versions: DataFrame) -> DataFrame:
    """Merge rows of ``(user_id, movie_id, rating, rated_epoch, versions)`` by key.

    The merge keeps the row with the largest (rated_epoch, rating) and sums
    ``versions``; it is associative and commutative, so merging batches in
    any order or split gives the same table.  Rows are first reduced to one
    per (key, time) with the largest rating, which makes the time unique per
    key, so the second step is an exact ``max_by`` -- both are hash
    aggregations with partial aggregation before each shuffle.
    """
    per_time = versions.groupBy("user_id", "movie_id", "rated_epoch").agg(
        F.max("rating").alias("rating"), F.sum("versions").alias("versions")
    )
    grouped = per_time.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "rated_epoch").alias("rating"),
        F.max("rated_epoch").alias("rated_epoch"),
        F.sum("versions").alias("versions"),
    )
    return grouped.select(
        "user_id", "movie_id", "rating", "rated_epoch", F.col("versions").cast("bigint").alias("versions")
    )


def rating_value_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value with shares and cumulative shares.

    The window runs over the aggregated values (one row per distinct
    rating), not over ratings.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy())
    shares = counts.withColumn("share", F.col("ratings") / total)
    running = Window.orderBy(F.col("rating").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    non_null_share = F.when(F.col("rating").isNotNull(), F.col("share")).otherwise(F.lit(0.0))
    return shares.select(
        "rating",
        "ratings",
        "share",
        F.when(F.col("rating").isNotNull(), F.sum(non_null_share).over(running)).alias("cumulative_share"),
    )


def validation_reasons(ratings: DataFrame, scale=RATING_SCALE) -> DataFrame:
    """Each distinct row with ``copies`` and its ``reasons`` (in fixed order), repeats aside.

    Rows are grouped on all four columns first (null equal to null), so a
    heavily repeated row is reduced before the shuffle.
    """
    grouped = ratings.groupBy("user_id", "movie_id", "rating", "rated_epoch").agg(F.count(F.lit(1)).alias("copies"))
    checks = [
        ("null_movie", F.col("movie_id").isNull()),
        ("null_rating", F.col("rating").isNull()),
        ("off_scale", F.col("rating").isNotNull() & ~F.col("rating").isin(*scale)),
        (
            "time_range",
            (F.col("rated_epoch") < F.lit(FIRST_VALID_EPOCH)) | (F.col("rated_epoch") > F.lit(LAST_VALID_EPOCH)),
        ),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return grouped.withColumn("reasons", reasons)


def validated_rows(ratings: DataFrame, scale=RATING_SCALE) -> DataFrame:
    """Every input row with ``reasons`` and ``status`` ('valid' or 'quarantined').

    Of k equal rows, k - 1 carry 'repeat'.
    """
    tagged = validation_reasons(ratings, scale)
    cols = ["user_id", "movie_id", "rating", "rated_epoch"]
    first = tagged.select(*cols, "reasons")
    repeats = expand_copies(
        tagged.filter(F.col("copies") > 1).select(
            *cols, F.array_append("reasons", F.lit("repeat")).alias("reasons"), (F.col("copies") - 1).alias("_n")
        ),
        "_n",
    )
    rows = first.unionByName(repeats)
    status = F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantined"))
    return rows.withColumn("status", status)


# Copies produced from one row at a time when a count is turned back into rows.
COPY_CHUNK = 10_000


def expand_copies(df: DataFrame, count: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Each row repeated ``count`` times (the column is dropped).

    A count is first split into chunks of at most ``chunk`` copies; the
    chunk rows are spread over the shuffle partitions and only then
    expanded, so a row repeated billions of times neither builds one huge
    array nor lands in a single task.
    """
    n = F.col(count).cast("bigint")
    chunks = df.select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(chunk)).cast("bigint"))).alias("_chunk")
    )
    sized = chunks.withColumn("_size", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * F.lit(chunk)))
    spread = sized.repartition("_chunk", *[c for c in df.columns if c != count])
    expanded = spread.select("*", F.explode(F.array_repeat(F.lit(1), F.col("_size").cast("int"))).alias("_copy"))
    return expanded.drop(count, "_chunk", "_size", "_copy")


def split_validated(ratings: DataFrame, scale=RATING_SCALE) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reasons).  Of k equal rows, k - 1 carry 'repeat'."""
    rows = validated_rows(ratings, scale)
    cols = ["user_id", "movie_id", "rating", "rated_epoch"]
    valid = rows.filter(F.col("status") == "valid").select(*cols)
    quarantined = rows.filter(F.col("status") == "quarantined").select(*cols, "reasons")
    return valid, quarantined


def orphan_ratings(ratings: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Per film id with no catalog row: its ratings and distinct raters.

    Ratings are reduced per film first, so the anti-join is film-sized.
    """
    per_film = ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users")
    )
    ids = catalog_ids.filter(F.col("id").isNotNull()).select(F.col("id").alias("movie_id"))
    return per_film.join(ids, on="movie_id", how="left_anti")


def top_rated(stats: DataFrame, titles: DataFrame, min_ratings: int = 50, k: int = 100) -> DataFrame:
    """The k best films by mean rating among those with at least ``min_ratings`` ratings.

    The top k is taken before titles are attached (k rows, so the title
    lookup is a bounded broadcast); the title is the smallest non-null
    catalog title of the film.
    """
    order = [F.col("mean_rating").desc(), F.col("rated").desc(), F.col("movie_id").asc()]
    top = stats.filter(F.col("rated") >= min_ratings).orderBy(*order).limit(k)
    top = top.select("movie_id", "mean_rating", "rated")
    wanted = titles.join(F.broadcast(top.select(F.col("movie_id").alias("id"))), on="id", how="left_semi")
    best_title = wanted.groupBy("id").agg(F.min("title").alias("title"))
    named = top.join(best_title, top["movie_id"] == best_title["id"], "left")
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return named.select(rank.alias("rank"), "movie_id", "title", "mean_rating", "rated")


def heavy_hitters(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Films holding at least ``share`` of all ratings, with their counts.

    Counting per film is one partially aggregated shuffle whose output is
    one row per film; the exact count is within any approximation bound.
    """
    kept = ratings.filter(F.col("movie_id").isNotNull())
    per_film = kept.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    total = kept.agg(F.count(F.lit(1)).alias("_total"))
    # A global count is one row; its broadcast is bounded.
    joined = per_film.crossJoin(F.broadcast(total))
    return joined.filter(F.col("n") >= F.col("_total") * F.lit(share)).select(
        "movie_id", F.col("n").cast("double").alias("ratings_estimate")
    )


def approx_distinct_raters(ratings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per film (standard error ``relative_error``).

    A sketch takes about 13 KB, so a task must not hold those of all films.  The few
    films with a thousandth of all ratings or more are sketched where their ratings lie;
    the others are dealt out by film first.
    """
    kept = ratings.filter(F.col("movie_id").isNotNull()).select("movie_id", "user_id")
    films = kept.agg(F.approx_count_distinct("movie_id")).first()[0]
    # At most a thousand films.
    large = F.broadcast(heavy_hitters(kept, share=0.001).select("movie_id"))
    rest = _deal(kept.join(large, "movie_id", "left_anti"), math.ceil(films / FILMS_PER_TASK), "movie_id")
    estimate = F.approx_count_distinct("user_id", rsd=relative_error).cast("double").alias("raters_estimate")
    return kept.join(large, "movie_id", "left_semi").groupBy("movie_id").agg(estimate).unionByName(
        rest.groupBy("movie_id").agg(estimate))


def approx_median_rating(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per film: the number of ratings and a median whose rank error is at most n / accuracy."""
    kept = ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return kept.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
    )


def genre_rating_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog genre: films, rated films, ratings, distinct raters and mean rating.

    ``catalog`` is the typed catalog (``id``, ``genres``).  Ratings are counted per film,
    and raters per genre.  For the latter, ratings are dealt out by user, so that a task
    holds a few users' genres and not its share of all ratings.
    """
    film_genres = (
        catalog.filter(F.col("id").isNotNull())
        .select(F.col("id").alias("movie_id"), F.explode(entity_names(F.col("genres"))).alias("genre"))
        .distinct()
    )
    films = film_genres.groupBy("genre").agg(F.count(F.lit(1)).alias("films"))
    kept = ratings.filter(F.col("movie_id").isNotNull())
    per_film = kept.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total"))
    stats = per_film.join(film_genres, on="movie_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("rated_films"),
        F.sum("n").alias("ratings"),
        F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating"),
    )
    # The films are hashed, so that ratings pass the join without being sorted or kept.
    genres_of = film_genres.groupBy("movie_id").agg(F.collect_list("genre").alias("genres")).hint("shuffle_hash")
    seen = kept.select("movie_id", "user_id").dropna().join(genres_of, on="movie_id").select("user_id", "genres")
    tasks = math.ceil(ratings.count() / ROWS_PER_TASK)
    raters = _deal(seen, tasks, "user_id").select("user_id", F.explode("genres").alias("genre")).distinct()
    stats = stats.join(raters.groupBy("genre").agg(F.count(F.lit(1)).alias("raters")), on="genre", how="left")
    out = films.join(stats, on="genre", how="left")
    return out.select(
        "genre",
        "films",
        F.coalesce("rated_films", F.lit(0)).alias("rated_films"),
        F.coalesce("ratings", F.lit(0)).alias("ratings"),
        F.coalesce("raters", F.lit(0)).alias("raters"),
        "mean_rating",
    )


def rating_versions(ratings: DataFrame) -> DataFrame:
    """Non-null ratings as one-version rows, the input of :func:`merge_latest`."""
    kept = ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return kept.select("user_id", "movie_id", "rating", "rated_epoch", F.lit(1).cast("bigint").alias("versions"))
