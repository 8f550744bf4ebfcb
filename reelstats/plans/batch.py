"""Batch jobs over a folder of tables.

Each job takes a Spark session and the folder holding ``movies.parquet``,
``ratings.parquet`` and the other tables, reads what it needs with the
declared schemas and returns the result as a lazy DataFrame. Parameters take
the defaults of the standard report: the year 2020 in UTC, user 255, ten
results, at least six ratings.
"""

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import approx, audience, changes, enrich, genres, manipulation, profile, profiles, quality, rankings
from reelstats.sources import tables


def _mr(spark: SparkSession, data_dir: str):
    return tables.scan_movies(spark, data_dir), tables.scan_ratings(spark, data_dir)


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_movies(spark, data_dir)


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_ratings(spark, data_dir)


def non_null_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.non_null_ratings(tables.scan_ratings(spark, data_dir))


def movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.movie_count(tables.scan_movies(spark, data_dir))


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_count(tables.scan_ratings(spark, data_dir))


def rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_range(tables.scan_ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_histogram(tables.scan_ratings(spark, data_dir))


def rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_frequency(tables.scan_ratings(spark, data_dir))


def rating_frequency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_frequency_by_year(tables.scan_ratings(spark, data_dir))


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_rating_activity(tables.scan_ratings(spark, data_dir))


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_ratings(tables.scan_ratings(spark, data_dir))


def sampled_rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sampled_rating_frequency(tables.scan_ratings(spark, data_dir))


def with_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.with_liked(tables.scan_ratings(spark, data_dir))


def ratings_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.ratings_in_period(tables.scan_ratings(spark, data_dir))


def user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_ratings(tables.scan_ratings(spark, data_dir), 255)


def batch_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.batch_user_lookup(tables.scan_ratings(spark, data_dir), profiles.user_id_range(spark, 1, 1000))


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_ratings(*_mr(spark, data_dir))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.explode_genres(genres.genre_ratings(*_mr(spark, data_dir)))


def require_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.require_non_null(genres.genre_ratings(*_mr(spark, data_dir)))


def genre_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_avg_rating(*_mr(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.top_genres(*_mr(spark, data_dir))


def top_genres_by_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.top_genres_by_liked(*_mr(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_vocabulary(tables.scan_movies(spark, data_dir))


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_pair_counts(tables.scan_movies(spark, data_dir))


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_year_trend(*_mr(spark, data_dir))


def user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.user_genre_preferences(*_mr(spark, data_dir))


def approx_genre_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.approx_genre_quartiles(*_mr(spark, data_dir))


def movie_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.movie_avg_rating(*_mr(spark, data_dir))


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_movies(*_mr(spark, data_dir))


def top_movies_min5(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_movies(*_mr(spark, data_dir), k=10, min_ratings=5)


def best_movie_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.best_movie_in_period(*_mr(spark, data_dir))


def most_rated_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.most_rated_in_period(*_mr(spark, data_dir))


def best_movie_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.best_movie_per_year(*_mr(spark, data_dir))


def most_rated_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.most_rated_per_year(*_mr(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_movies_per_genre(*_mr(spark, data_dir))


def top_movies_damped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_movies_damped_mean(*_mr(spark, data_dir))


def top_movies_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    movies, ratings = _mr(spark, data_dir)
    return rankings.top_movies(movies, quality.latest_ratings(ratings))


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_ratings(tables.scan_ratings(spark, data_dir))


def latest_rating_per_user_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_rating_per_user_movie(tables.scan_ratings(spark, data_dir))


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rating_revisions(tables.scan_ratings(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    movies, ratings = _mr(spark, data_dir)
    return quality.orphan_ratings(ratings, movies)


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unrated_movies(*_mr(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_titles(tables.scan_movies(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_activity_profile(tables.scan_ratings(spark, data_dir))


def movie_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    movies, ratings = _mr(spark, data_dir)
    return profiles.movie_rating_profile(ratings, movies)


def release_year_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.release_year_avg_rating(*_mr(spark, data_dir))


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.merge_rating_feed(tables.scan_ratings(spark, data_dir), tables.scan_rating_feed(spark, data_dir))


def ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.ratings_as_of(tables.scan_ratings(spark, data_dir), tables.scan_rating_feed(spark, data_dir))


def upsert_movie_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.upsert_movie_updates(tables.scan_movies(spark, data_dir), tables.scan_movie_updates(spark, data_dir))


def movie_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.movie_catalog_history(tables.scan_movies(spark, data_dir), tables.scan_movie_updates(spark, data_dir))


def approx_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_user_count(tables.scan_ratings(spark, data_dir))


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_raters_per_movie(tables.scan_ratings(spark, data_dir))


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_rating_per_movie(tables.scan_ratings(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_most_rated_movies(tables.scan_ratings(spark, data_dir))


def rating_frequency_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_frequency_wide(tables.scan_ratings(spark, data_dir))


def movie_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.movie_rating_trend(tables.scan_ratings(spark, data_dir))


def user_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_session_counts(tables.scan_ratings(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.user_retention_cohorts(tables.scan_ratings(spark, data_dir))


def movie_rating_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return manipulation.movie_rating_surges(tables.scan_ratings(spark, data_dir))
