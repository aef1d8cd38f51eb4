"""Jobs over the ratings table.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.functions import epoch_to_timestamp, to_integer
from reelforge.operators import history
from reelforge.operators import catalog as C
from reelforge.operators import ratings as RT
from reelforge.operators.loads import LatestRatingsTable
from reelforge.operators.sinks import read_status_partition, replace_folder
from reelforge.plans.inputs import RATINGS, raw_catalog, raw_ratings, source_tag, table_file
from reelforge.plans.movies import build_movies
from reelforge.session import table_path


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.rating_counts(raw_ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.rating_histogram(raw_ratings(spark, data_dir))


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with a zero-filled rating histogram; replaces the table ``movies_with_ratings``."""
    result = RT.movies_with_ratings(build_movies(spark, data_dir), raw_ratings(spark, data_dir))
    return replace_folder(spark, result, table_path(spark, "movies_with_ratings"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.movie_rating_stats(raw_ratings(spark, data_dir))


def movies_with_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = build_movies(spark, data_dir)
    stats = RT.movie_rating_stats(raw_ratings(spark, data_dir)).select(
        F.col("movie_id").alias("_movie_id"), "ratings", "users", "mean_rating"
    )
    joined = movies.join(stats, movies["kaggle_id"] == stats["_movie_id"], "left")
    return joined.select(
        "imdb_id", "kaggle_id", "title", "release_date",
        F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("ratings"),
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
        "mean_rating",
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.user_activity(raw_ratings(spark, data_dir))


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.monthly_rating_volume(raw_ratings(spark, data_dir))


def repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.repeat_ratings(raw_ratings(spark, data_dir))


def latest_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per user and film, kept in a table that new input files are merged into.

    All files that the table does not hold yet are one batch, merged by
    (user_id, movie_id); the merge is order-free, so the result is the same
    for any order or split of the files.
    """
    table = LatestRatingsTable(spark, table_path(spark, f"latest_user_ratings_{source_tag(data_dir)}"))
    table.merge_files(table_file(data_dir, RATINGS))
    latest = table.read()
    return latest.select(
        "user_id", "movie_id", "rating", epoch_to_timestamp(F.col("rated_epoch")).alias("rated_at"), "versions"
    )


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.rating_value_distribution(raw_ratings(spark, data_dir))


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined ratings in one pass; return the quarantine with reasons.

    Both sets go to one table partitioned by ``status`` ('valid' rows carry
    an empty reason list), so the grouping runs once.
    """
    path = table_path(spark, "ratings_validated")
    RT.validated_rows(raw_ratings(spark, data_dir)).write.mode("overwrite").partitionBy("status").parquet(path)
    return read_status_partition(
        spark, path, "quarantined",
        "user_id bigint, movie_id bigint, rating double, rated_epoch bigint, reasons array<string>",
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = raw_catalog(spark, data_dir).select(to_integer(F.col("id")).alias("id"))
    return RT.orphan_ratings(raw_ratings(spark, data_dir), ids)


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = RT.movie_rating_stats(raw_ratings(spark, data_dir))
    titles = C.clean_catalog(raw_catalog(spark, data_dir)).select("id", "title")
    return RT.top_rated(stats, titles, min_ratings=50, k=100)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.approx_distinct_raters(raw_ratings(spark, data_dir))


def approx_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.approx_median_rating(raw_ratings(spark, data_dir))


def approx_heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.heavy_hitters(raw_ratings(spark, data_dir), share=0.01)


def ratings_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with what was known about its film and its rater just before it."""
    return history.ratings_with_history(raw_ratings(spark, data_dir))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's mean rating per UTC year and its change from the year before."""
    rated = raw_ratings(spark, data_dir).filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    year = F.year(F.timestamp_seconds("rated_epoch")).alias("rating_year")
    yearly = rated.groupBy("movie_id", year).agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    # Only the calendar year just before counts: a range of one year, not the previous row.
    before = Window.partitionBy("movie_id").orderBy("rating_year").rangeBetween(-1, -1)
    return yearly.withColumn("change", F.col("mean_rating") - F.max("mean_rating").over(before))


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the raw tables.

_TS = "make_timestamp(CAST(rated_epoch AS BIGINT) * 1000000)"

RATING_COUNTS_SQL = """
SELECT movie_id, rating, CAST(count(user_id) AS BIGINT) AS count
FROM film_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id, rating
"""

RATING_HISTOGRAM_SQL = (
    "SELECT movie_id, "
    + ", ".join(
        f"CASE WHEN count_if(rating = {v}) > 0 THEN CAST(count_if(rating = {v} AND user_id IS NOT NULL) AS BIGINT) END"
        f" AS {RT.scale_column_name(v)}"
        for v in RT.RATING_SCALE
    )
    + " FROM film_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id"
)

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, CAST(count(*) AS BIGINT) AS ratings, CAST(count(rating) AS BIGINT) AS rated,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, avg(rating) AS mean_rating,
       min({_TS}) AS first_rated, max({_TS}) AS last_rated
FROM film_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS ratings, CAST(count(DISTINCT movie_id) AS BIGINT) AS films,
       avg(rating) AS mean_rating, min({_TS}) AS first_rated, max({_TS}) AS last_rated,
       CAST(count(DISTINCT CAST({_TS} AS DATE)) AS BIGINT) AS active_days
FROM film_ratings GROUP BY user_id
"""

MONTHLY_RATING_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', {_TS}) AS DATE) AS month, CAST(count(*) AS BIGINT) AS ratings,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT movie_id) AS BIGINT) AS films,
       avg(rating) AS mean_rating
FROM film_ratings GROUP BY 1
"""

LATEST_USER_RATINGS_SQL = """
WITH ranked AS (
  SELECT user_id, movie_id, rating, rated_epoch,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS versions
  FROM film_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
SELECT user_id, movie_id, rating, make_timestamp(CAST(rated_epoch AS BIGINT) * 1000000) AS rated_at,
       CAST(versions AS BIGINT) AS versions
FROM ranked WHERE rn = 1
"""

RATING_VALUE_DISTRIBUTION_SQL = """
WITH c AS (SELECT rating, count(*) AS ratings FROM film_ratings GROUP BY rating),
     s AS (SELECT rating, ratings, ratings / sum(ratings) OVER () AS share FROM c)
SELECT rating, CAST(ratings AS BIGINT) AS ratings, share,
       CASE WHEN rating IS NOT NULL THEN
         sum(CASE WHEN rating IS NOT NULL THEN share ELSE 0 END)
           OVER (ORDER BY rating ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END
         AS cumulative_share
FROM s
"""

_CATALOG_ID = (
    "CASE WHEN regexp_full_match(id, '\\s*[+-]?[0-9]+\\s*') "
    "THEN TRY_CAST(regexp_replace(id, '^\\s+|\\s+$', '', 'g') AS BIGINT) END"
)

ORPHAN_RATINGS_SQL = f"""
WITH ids AS (SELECT DISTINCT {_CATALOG_ID} AS id FROM film_catalog)
SELECT movie_id, CAST(count(*) AS BIGINT) AS ratings, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM film_ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)
GROUP BY movie_id
"""

_SCALE_LIST = ", ".join(str(v) for v in RT.RATING_SCALE)

VALIDATE_RATINGS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_epoch) AS copy FROM film_ratings)
SELECT user_id, movie_id, rating, rated_epoch, reasons FROM (
  SELECT user_id, movie_id, rating, rated_epoch,
    list_filter([
      CASE WHEN movie_id IS NULL THEN 'null_movie' END,
      CASE WHEN rating IS NULL THEN 'null_rating' END,
      CASE WHEN rating IS NOT NULL AND rating NOT IN ({_SCALE_LIST}) THEN 'off_scale' END,
      CASE WHEN rated_epoch < {RT.FIRST_VALID_EPOCH} OR rated_epoch > {RT.LAST_VALID_EPOCH} THEN 'time_range' END,
      CASE WHEN copy > 1 THEN 'repeat' END], lambda x: x IS NOT NULL) AS reasons
  FROM numbered)
WHERE len(reasons) > 0
"""

TOP_RATED_MOVIES_SQL = f"""
WITH stats AS (
  SELECT movie_id, avg(rating) AS mean_rating, CAST(count(rating) AS BIGINT) AS rated
  FROM film_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY mean_rating DESC, rated DESC, movie_id ASC) AS INTEGER) AS rank
  FROM stats WHERE rated >= 50),
titles AS (
  SELECT {_CATALOG_ID} AS id, min(title) AS title FROM film_catalog WHERE adult = 'False' GROUP BY 1)
SELECT rank, movie_id, title, mean_rating, rated
FROM top LEFT JOIN titles ON titles.id = top.movie_id
WHERE rank <= 100
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre of the kept catalog rows: films, rated films, ratings, raters and mean rating."""
    catalog = C.clean_catalog(raw_catalog(spark, data_dir)).select("id", "genres")
    return RT.genre_rating_stats(raw_ratings(spark, data_dir), catalog)

REPEAT_RATINGS_SQL = """
SELECT user_id, movie_id, CAST(count(*) AS BIGINT) AS times,
       CAST(count(DISTINCT rating) AS BIGINT) AS distinct_ratings,
       first(rating ORDER BY rated_epoch ASC, rating DESC NULLS LAST) AS first_rating,
       first(rating ORDER BY rated_epoch DESC, rating DESC NULLS LAST) AS last_rating,
       CAST(count(*) - count(DISTINCT {'r': rating, 'e': rated_epoch}) AS BIGINT) AS exact_repeats
FROM film_ratings WHERE movie_id IS NOT NULL
GROUP BY user_id, movie_id HAVING count(*) >= 2
"""

APPROX_HEAVY_HITTER_MOVIES_SQL = """
WITH kept AS (SELECT movie_id FROM film_ratings WHERE movie_id IS NOT NULL),
     counts AS (SELECT movie_id, count(*) AS n FROM kept GROUP BY movie_id)
SELECT movie_id, CAST(n AS DOUBLE) AS ratings_estimate FROM counts
WHERE n >= 0.01 * (SELECT count(*) FROM kept)
"""

GENRE_RATING_STATS_SQL = f"""
WITH film_genres AS (
  SELECT DISTINCT id AS movie_id, genre FROM (
    SELECT {_CATALOG_ID} AS id,
           unnest(list_concat(regexp_extract_all(genres, '''name'': ''([^'']*)''', 1),
                              regexp_extract_all(genres, '''name'': "([^"]*)"', 1))) AS genre
    FROM film_catalog WHERE adult = 'False')
  WHERE id IS NOT NULL),
films AS (SELECT genre, count(*) AS films FROM film_genres GROUP BY genre),
stats AS (
  SELECT g.genre, count(DISTINCT r.movie_id) AS rated_films, count(*) AS ratings,
         count(DISTINCT r.user_id) AS raters, avg(r.rating) AS mean_rating
  FROM film_ratings r JOIN film_genres g ON r.movie_id = g.movie_id GROUP BY g.genre)
SELECT f.genre, CAST(f.films AS BIGINT) AS films, CAST(coalesce(s.rated_films, 0) AS BIGINT) AS rated_films,
       CAST(coalesce(s.ratings, 0) AS BIGINT) AS ratings, CAST(coalesce(s.raters, 0) AS BIGINT) AS raters,
       s.mean_rating
FROM films f LEFT JOIN stats s ON f.genre = s.genre
"""

RATINGS_WITH_HISTORY_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(CAST(rated_epoch AS BIGINT) * 1000000) AS rated_at,
       count(*) OVER film AS film_count, avg(rating) OVER film AS film_mean,
       count(*) OVER rater AS user_count, avg(rating) OVER rater AS user_mean, avg(rating) OVER everyone AS overall_mean
FROM film_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
WINDOW film AS (PARTITION BY movie_id ORDER BY rated_epoch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       rater AS (PARTITION BY user_id ORDER BY rated_epoch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       everyone AS (ORDER BY rated_epoch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RATING_DRIFT_SQL = """
WITH yearly AS (
  SELECT movie_id, CAST(year(make_timestamp(rated_epoch * 1000000)) AS INTEGER) AS rating_year,
         count(*) AS ratings, avg(rating) AS mean_rating
  FROM film_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2)
SELECT y.*, y.mean_rating - b.mean_rating AS change
FROM yearly y LEFT JOIN yearly b ON b.movie_id = y.movie_id AND b.rating_year = y.rating_year - 1
"""
