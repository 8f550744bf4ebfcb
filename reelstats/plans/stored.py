"""Jobs that write tables under the shared folder and return what they wrote.

Targets live under ``<spark.checkpoint.dir>/reelstats/<job>/<input key>``; a rerun with
the same inputs replaces them with the same rows. Returning the table read
back also cuts the lineage of later steps at the written table.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import adjusted, catalogue, changes, facts, layout, manipulation, profiles, quality, report, sharing
from reelstats.sources import dump, tables
from reelstats.workspace import exists, fingerprint, job_dir, source_key, total_bytes


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def persist_liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with ``liked`` stored as a new table."""
    target = job_dir(spark, "liked_ratings", source_key(data_dir))
    return layout.persist_liked(tables.scan_ratings(spark, data_dir), target)


def clustered_ratings_path(spark: SparkSession, data_dir: str) -> str:
    """Where the copy of the ratings as they are now belongs; changed ratings get another folder."""
    version = fingerprint(spark, tables.table_path(data_dir, "ratings"))
    return job_dir(spark, "ratings_by_user", source_key(data_dir), version)


def cluster_ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rewritten range-clustered by user into files of about 32 MB (at least 8)."""
    files = max(8, layout.files_for(total_bytes(spark, tables.table_path(data_dir, "ratings"))))
    return layout.cluster_by_user(tables.scan_ratings(spark, data_dir), clustered_ratings_path(spark, data_dir), files)


def user_ratings_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """User 255's ratings read from the user-clustered copy (written first if missing or outdated)."""
    path = clustered_ratings_path(spark, data_dir)
    if not exists(spark, os.path.join(path, "_SUCCESS")):
        cluster_ratings_by_user(spark, data_dir)
    return layout.user_ratings_clustered(spark, path, 255)


def ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report table, written as Parquet and read back."""
    movies, ratings = tables.scan_movies(spark, data_dir), tables.scan_ratings(spark, data_dir)
    target = job_dir(spark, "report", source_key(data_dir))
    return report.write_report(report.report_table(movies, ratings), target)


def ingest_rating_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows parsed from the raw exports; bad rows go to a quarantine table."""
    base = job_dir(spark, "rating_dump", source_key(data_dir))
    return dump.ingest_rating_dump(
        tables.scan_rating_dump(spark, data_dir), os.path.join(base, "typed"), os.path.join(base, "quarantine")
    )


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings tagged with the first broken rule; clean and quarantined rows stored apart."""
    tagged = quality.validate_ratings(tables.scan_ratings(spark, data_dir), tables.scan_movies(spark, data_dir))
    base = job_dir(spark, "validated_ratings", source_key(data_dir))
    stored = _write(tagged, os.path.join(base, "tagged"))
    quality.split_by_reason(stored, os.path.join(base, "clean"), os.path.join(base, "quarantine"))
    return stored


def validate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows tagged with the first broken rule; clean and quarantined rows stored apart."""
    tagged = quality.validate_movies(tables.scan_movies(spark, data_dir))
    base = job_dir(spark, "validated_movies", source_key(data_dir))
    stored = _write(tagged, os.path.join(base, "tagged"))
    quality.split_by_reason(stored, os.path.join(base, "clean"), os.path.join(base, "quarantine"))
    return stored


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged current-ratings table, stored."""
    merged = changes.merge_rating_feed(tables.scan_ratings(spark, data_dir), tables.scan_rating_feed(spark, data_dir))
    return _write(merged, job_dir(spark, "current_ratings", source_key(data_dir)))


def upsert_movie_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue after all edits, stored."""
    current = changes.upsert_movie_updates(
        tables.scan_movies(spark, data_dir), tables.scan_movie_updates(spark, data_dir)
    )
    return _write(current, job_dir(spark, "current_movies", source_key(data_dir)))


def movie_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue version with validity intervals, stored."""
    history = changes.movie_catalog_history(
        tables.scan_movies(spark, data_dir), tables.scan_movie_updates(spark, data_dir)
    )
    return _write(history, job_dir(spark, "movie_history", source_key(data_dir)))


def rating_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with the title and genre that each movie had when it was rated, stored."""
    facted = facts.rating_fact_table(merge_rating_feed(spark, data_dir), movie_catalog_history(spark, data_dir))
    return _write(facted, job_dir(spark, "rating_facts", source_key(data_dir)))


def ratings_change_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the current ratings during 2024, stored for other systems to load."""
    changed = changes.ratings_change_export(tables.scan_ratings(spark, data_dir), tables.scan_rating_feed(spark, data_dir))
    return _write(changed, job_dir(spark, "rating_changes", source_key(data_dir)))


def pseudonymised_ratings(spark: SparkSession, data_dir: str, key: bytes) -> DataFrame:
    """Ratings to be shared, with codes for users that only the holder of ``key`` can trace, stored."""
    shared = sharing.pseudonymised_ratings(tables.scan_ratings(spark, data_dir), key)
    return _write(shared, job_dir(spark, "shared_ratings", source_key(data_dir)))


def erase_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, feed and raw exports stored without users 1 to 1000, and how many rows went."""
    named = {
        "ratings": tables.scan_ratings(spark, data_dir),
        "rating_feed": tables.scan_rating_feed(spark, data_dir),
        "rating_dump": tables.scan_rating_dump(spark, data_dir),
    }
    return sharing.erase_user_data(named, profiles.user_id_range(spark, 1, 1000), job_dir(spark, "erased", source_key(data_dir)))


def tidy_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue with names, release years and genre lists, stored."""
    tidy = catalogue.tidy_catalogue(upsert_movie_updates(spark, data_dir))
    return _write(tidy, job_dir(spark, "tidy_catalogue", source_key(data_dir)))


def movie_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table behind the movie pages, from the snapshot, the exports, the feed and the current catalogue, stored."""
    base = job_dir(spark, "movie_pages", source_key(data_dir))
    ratings = tables.scan_ratings(spark, data_dir)
    snapshot = ratings.unionByName(ingest_rating_dump(spark, data_dir).select(*ratings.columns))
    current = _write(changes.merge_rating_feed(snapshot, tables.scan_rating_feed(spark, data_dir)), os.path.join(base, "ratings"))
    pages = catalogue.movie_page_table(upsert_movie_updates(spark, data_dir), current, os.path.join(base, "unranked"))
    return _write(pages, os.path.join(base, "pages"))


def rater_adjusted_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie scores that allow for how generous their raters are."""
    folder = job_dir(spark, "adjusted_scores", source_key(data_dir))
    return adjusted.rater_adjusted_movie_scores(tables.scan_ratings(spark, data_dir), tables.scan_movies(spark, data_dir), folder)


def lockstep_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who keep giving the same movies the same score within a day."""
    return manipulation.lockstep_user_pairs(tables.scan_ratings(spark, data_dir), job_dir(spark, "lockstep", source_key(data_dir)))
