"""Jobs against their DuckDB reference SQL on the sample tables, including the odd copy."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from reelforge.plans import catalog, loads, ratings, streams, wiki

CASES = [
    ("rating_counts", ratings.rating_counts, ratings.RATING_COUNTS_SQL),
    ("rating_histogram", ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    ("ratings_with_history", ratings.ratings_with_history, ratings.RATINGS_WITH_HISTORY_SQL),
    ("rating_drift", ratings.rating_drift, ratings.RATING_DRIFT_SQL),
    ("movie_rating_stats", ratings.movie_rating_stats, ratings.MOVIE_RATING_STATS_SQL),
    ("user_activity", ratings.user_activity, ratings.USER_ACTIVITY_SQL),
    ("monthly_rating_volume", ratings.monthly_rating_volume, ratings.MONTHLY_RATING_VOLUME_SQL),
    ("latest_user_ratings", ratings.latest_user_ratings, ratings.LATEST_USER_RATINGS_SQL),
    ("rating_value_distribution", ratings.rating_value_distribution, ratings.RATING_VALUE_DISTRIBUTION_SQL),
    ("orphan_ratings", ratings.orphan_ratings, ratings.ORPHAN_RATINGS_SQL),
    ("validate_ratings", ratings.validate_ratings, ratings.VALIDATE_RATINGS_SQL),
    ("top_rated_movies", ratings.top_rated_movies, ratings.TOP_RATED_MOVIES_SQL),
    ("adult_flag_violations", catalog.adult_flag_violations, catalog.ADULT_FLAG_VIOLATIONS_SQL),
    ("clean_catalog", catalog.clean_catalog, catalog.CLEAN_CATALOG_SQL),
    ("catalog_cast_failures", catalog.catalog_cast_failures, catalog.CATALOG_CAST_FAILURES_SQL),
    ("catalog_null_profile", catalog.catalog_null_profile, catalog.CATALOG_NULL_PROFILE_SQL),
    ("catalog_duplicate_ids", catalog.catalog_duplicate_ids, catalog.CATALOG_DUPLICATE_IDS_SQL),
    ("quarantine_catalog_rows", catalog.quarantine_catalog_rows, catalog.QUARANTINE_CATALOG_ROWS_SQL),
    ("filter_film_records", wiki.filter_film_records, wiki.FILTER_FILM_RECORDS_SQL),
    ("extract_imdb_id", wiki.extract_imdb_id, wiki.EXTRACT_IMDB_ID_SQL),
    ("dedupe_wiki_first", wiki.dedupe_wiki_first, wiki.DEDUPE_WIKI_FIRST_SQL),
    ("repeat_ratings", ratings.repeat_ratings, ratings.REPEAT_RATINGS_SQL),
    ("genre_rating_stats", ratings.genre_rating_stats, ratings.GENRE_RATING_STATS_SQL),
    ("approx_heavy_hitter_movies", ratings.approx_heavy_hitter_movies, ratings.APPROX_HEAVY_HITTER_MOVIES_SQL),
    ("load_ratings", loads.load_ratings, loads.LOADED_RATINGS_SQL),
    ("resume_ratings_load", loads.resume_ratings_load, loads.LOADED_RATINGS_SQL),
    ("stream_ratings_load", streams.stream_ratings_load, loads.LOADED_RATINGS_SQL),
    ("export_ratings_by_year", loads.export_ratings_by_year, loads.RATINGS_BY_YEAR_SQL),
    ("stream_rating_histogram", streams.stream_rating_histogram, ratings.RATING_COUNTS_SQL),
    ("stream_daily_rating_counts", streams.stream_daily_rating_counts, streams.DAILY_RATING_COUNTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["film_ratings", "film_catalog", "infobox_records"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    path = os.path.join(data_root, folder)
    df = job(spark, path)
    cols, want = _duck(path, sql)
    assert df.columns == cols
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want)
    assert got == want
