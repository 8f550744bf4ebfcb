"""The full analysis gathered into one long table of (section, position, label, value).

Sections:
  1.1 distinct movies, 1.2 distinct users, 1.3 histogram counts per bin,
  1.4 percentage per rating value, 2.1 rows per liked value (0, 1, NULL),
  2.2 top genres by mean, 3.1 top movies by rounded mean,
  3.2 best movie of a period (2020 in UTC by default).
Positions count from 0 within a section, in the section's order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import liked
from reelstats.operators import genres, profile, rankings

RATINGS_REPORT_SQL = f"""
SELECT '1.1' AS section, 0 AS position, 'movies' AS label, count(DISTINCT movie_id)::DOUBLE AS value FROM movies
UNION ALL
SELECT '1.2', 0, 'users', count(DISTINCT user_id)::DOUBLE FROM ratings
UNION ALL
SELECT '1.3', bin, bin::VARCHAR, n::DOUBLE FROM ({profile.RATING_HISTOGRAM_SQL})
UNION ALL
SELECT '1.4', (row_number() OVER (ORDER BY rating) - 1)::INT, rating::VARCHAR, pct FROM ({profile.RATING_FREQUENCY_SQL})
UNION ALL
SELECT '2.1', (row_number() OVER (ORDER BY liked NULLS LAST) - 1)::INT, liked::VARCHAR, n::DOUBLE FROM (
  SELECT CASE WHEN rating BETWEEN 0 AND 6 THEN 0 WHEN rating BETWEEN 7 AND 10 THEN 1 END AS liked, count(*) AS n
  FROM ratings GROUP BY 1)
UNION ALL
SELECT '2.2', rank, genre, avg_rating FROM ({genres.TOP_GENRES_SQL})
UNION ALL
SELECT '3.1', (row_number() OVER (ORDER BY avg_rating DESC, movie_id) - 1)::INT, title, avg_rating
FROM ({rankings.TOP_MOVIES_SQL})
UNION ALL
SELECT '3.2', 0, title, avg_rating FROM ({rankings.BEST_MOVIE_IN_PERIOD_SQL})
"""


def _section(df: DataFrame, name: str, label, value, order) -> DataFrame:
    # Each section holds a handful of rows (at most a few dozen), so numbering
    # them in one window partition is cheap.
    w = Window.orderBy(*order)
    return df.select(
        F.lit(name).alias("section"),
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def report_table(
    movies: DataFrame,
    ratings: DataFrame,
    start: int = rankings.PERIOD_2020_UTC[0],
    end: int = rankings.PERIOD_2020_UTC[1],
) -> DataFrame:
    """All report sections as one DataFrame."""
    liked_counts = ratings.groupBy(liked(F.col("rating")).alias("liked")).agg(F.count(F.lit(1)).alias("n"))
    parts = [
        _section(profile.movie_count(movies), "1.1", F.lit("movies"), F.col("n_movies"), [F.lit(1)]),
        _section(profile.user_count(ratings), "1.2", F.lit("users"), F.col("n_users"), [F.lit(1)]),
        _section(profile.rating_histogram(ratings), "1.3", F.col("bin"), F.col("n"), [F.col("bin")]),
        _section(profile.rating_frequency(ratings), "1.4", F.col("rating"), F.col("pct"), [F.col("rating")]),
        _section(liked_counts, "2.1", F.col("liked"), F.col("n"), [F.col("liked").asc_nulls_last()]),
        _section(genres.top_genres(movies, ratings), "2.2", F.col("genre"), F.col("avg_rating"), [F.col("rank")]),
        _section(
            rankings.top_movies(movies, ratings), "3.1", F.col("title"), F.col("avg_rating"),
            [F.col("avg_rating").desc(), F.col("movie_id")],
        ),
        _section(
            rankings.best_movie_in_period(movies, ratings, start, end), "3.2", F.col("title"),
            F.col("avg_rating"), [F.col("movie_id")],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(report: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Write the report to ``target`` (replacing an earlier run) and read it back."""
    report.coalesce(1).write.mode("overwrite").format(fmt).option("header", "true").save(target)
    reader = report.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").schema(report.schema)
    return reader.load(target)
