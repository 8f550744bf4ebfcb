"""Movie means and rankings: best movies overall, per period, per year and per genre.

Ratings are reduced to one (sum, count) row per movie with a map-side partial
aggregate *before* they meet the catalogue, which Catalyst does not do by
itself. The join then pairs two tables of catalogue size, both already
hash-partitioned on ``movie_id``, and a hot movie never becomes a hot join
key. A movie id repeated in the catalogue multiplies its counts, exactly as
joining the raw rows would.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import genre_tokens, ratio_half_up, utc_year, valid_unix_seconds
from reelstats.operators.topk import top_k, top_k_per_group

PERIOD_2020_UTC = (1577836800, 1609459199)

_PAIRS_CTE = """
pairs AS (
  SELECT r.movie_id, r.rating{extra}
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL{where}),
titles AS (SELECT movie_id, min(title) AS title FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id),
figures AS (
  SELECT p.movie_id{extra_cols}, t.title,
         (floor((200 * sum(p.rating) + count(*)) / (2 * count(*))) / 100)::DOUBLE AS avg_rating,
         count(*)::BIGINT AS n_ratings
  FROM pairs p JOIN titles t ON t.movie_id = p.movie_id
  GROUP BY p.movie_id{extra_cols}, t.title)"""

_YEAR_EXPR = "year(make_timestamp(r.rating_timestamp * 1000000))::INT"
_IN_2020 = " AND r.rating_timestamp BETWEEN 1577836800 AND 1609459199"
_VALID_TS = " AND r.rating_timestamp BETWEEN 0 AND 253402300799"


def _pairs(where: str = "", by_year: bool = False) -> str:
    return _PAIRS_CTE.format(
        extra=f", {_YEAR_EXPR} AS year" if by_year else "",
        where=where + (_VALID_TS if by_year else ""),
        extra_cols=", p.year" if by_year else "",
    )


MOVIE_AVG_RATING_SQL = f"WITH {_pairs()}\nSELECT movie_id, title, avg_rating, n_ratings FROM figures WHERE n_ratings >= 6"

TOP_MOVIES_SQL = (
    f"WITH {_pairs()}\nSELECT movie_id, title, avg_rating, n_ratings FROM figures WHERE n_ratings >= 6\n"
    "ORDER BY avg_rating DESC, movie_id LIMIT 10"
)

TOP_MOVIES_MIN5_SQL = TOP_MOVIES_SQL.replace("n_ratings >= 6", "n_ratings >= 5")

BEST_MOVIE_IN_PERIOD_SQL = (
    f"WITH {_pairs(_IN_2020)}\nSELECT movie_id, title, avg_rating, n_ratings FROM figures WHERE n_ratings >= 6\n"
    "ORDER BY avg_rating DESC, movie_id LIMIT 1"
)

MOST_RATED_IN_PERIOD_SQL = (
    f"WITH {_pairs(_IN_2020)}\nSELECT movie_id, title, avg_rating, n_ratings FROM figures\n"
    "ORDER BY n_ratings DESC, movie_id LIMIT 1"
)

BEST_MOVIE_PER_YEAR_SQL = f"""WITH {_pairs(by_year=True)},
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY avg_rating DESC, movie_id) AS rn
           FROM figures WHERE n_ratings >= 6)
SELECT year, movie_id, title, avg_rating, n_ratings FROM ranked WHERE rn = 1"""

MOST_RATED_PER_YEAR_SQL = f"""WITH {_pairs(by_year=True)},
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_ratings DESC, movie_id) AS rn
           FROM figures)
SELECT year, movie_id, title, avg_rating, n_ratings FROM ranked WHERE rn = 1"""

TOP_MOVIES_DAMPED_MEAN_SQL = f"""WITH {_pairs()},
sums AS (SELECT movie_id, sum(rating) AS s, count(*) AS n FROM pairs GROUP BY movie_id),
c AS (SELECT sum(rating)::DOUBLE / count(*) AS c FROM pairs)
SELECT f.movie_id, f.title, ((s.s + 6 * c.c) / (s.n + 6))::DOUBLE AS score, f.avg_rating, f.n_ratings
FROM figures f JOIN sums s ON s.movie_id = f.movie_id CROSS JOIN c
ORDER BY score DESC, f.movie_id LIMIT 10"""

TOP_MOVIES_PER_GENRE_SQL = f"""WITH {_pairs()},
tokens AS (SELECT DISTINCT movie_id, unnest(string_split(genre, '|')) AS genre
           FROM movies WHERE movie_id IS NOT NULL AND genre IS NOT NULL),
ranked AS (SELECT t.genre, f.*, row_number() OVER (PARTITION BY t.genre ORDER BY f.avg_rating DESC, f.movie_id) - 1 AS rank
           FROM figures f JOIN tokens t ON t.movie_id = f.movie_id WHERE f.n_ratings >= 6)
SELECT genre, rank::INT AS rank, movie_id, title, avg_rating, n_ratings FROM ranked WHERE rank < 10"""

TOP_MOVIES_CURRENT_RATINGS_SQL = """WITH cur AS (
  SELECT user_id, movie_id, arg_max(rating, (rating_timestamp, rating)) AS rating FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rating_timestamp IS NOT NULL
  GROUP BY user_id, movie_id),""" + TOP_MOVIES_SQL[len("WITH"):].replace("FROM ratings r JOIN", "FROM cur r JOIN")


def rated_movie_sums(ratings: DataFrame, keys: tuple = ()) -> DataFrame:
    """(keys..., movie_id, s, n): sum and count of present ratings per movie."""
    return (
        ratings.where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy(*keys, "movie_id")
        .agg(F.sum("rating").cast("long").alias("s"), F.count(F.lit(1)).alias("n"))
    )


def catalog_copies(movies: DataFrame) -> DataFrame:
    """(movie_id, copies): catalogue rows per non-NULL id (a hash aggregate)."""
    return movies.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("copies"))


def catalog_titles(movies: DataFrame) -> DataFrame:
    """(movie_id, title): the smallest non-NULL title of every id, NULL if none."""
    return movies.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.min("title").alias("title"))


def catalog_entries(movies: DataFrame) -> DataFrame:
    """(movie_id, copies, title): catalogue rows per id and the smallest non-NULL title."""
    return (
        movies.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("title").alias("title"))
    )


def movie_pair_sums(movies: DataFrame, ratings: DataFrame, keys: tuple = (), with_title: bool = True) -> DataFrame:
    """(keys..., movie_id, [title,] s, n) over pairs of a present rating and a catalogue row.

    Without titles the catalogue side is a hash aggregate of row counts; the
    smallest title needs a sort-based aggregate, so rankings add titles only
    to the rows they keep (``with_titles``).
    """
    sums = rated_movie_sums(ratings, keys)
    catalogue = catalog_entries(movies) if with_title else catalog_copies(movies)
    return sums.join(catalogue, "movie_id").select(
        *keys,
        "movie_id",
        *(["title"] if with_title else []),
        (F.col("s") * F.col("copies")).alias("s"),
        (F.col("n") * F.col("copies")).alias("n"),
    )


def with_titles(kept: DataFrame, movies: DataFrame, columns: list) -> DataFrame:
    """Add ``title`` to a small set of ranked rows, reading titles only for their ids."""
    ids = kept.select("movie_id").distinct()
    titles = catalog_titles(movies.join(ids, "movie_id", "left_semi"))
    return kept.join(titles, "movie_id", "left").select(*columns)


_FIGURE_COLUMNS = ["movie_id", "title", "avg_rating", "n_ratings"]


def _figures(pair_sums: DataFrame, keys: tuple, min_ratings: int) -> DataFrame:
    title = ["title"] if "title" in pair_sums.columns else []
    return pair_sums.where(F.col("n") >= min_ratings).select(
        *keys,
        "movie_id",
        *title,
        ratio_half_up(F.col("s"), F.col("n")).alias("avg_rating"),
        F.col("n").alias("n_ratings"),
    )


def movie_avg_rating(movies: DataFrame, ratings: DataFrame, min_ratings: int = 6) -> DataFrame:
    """Per movie with at least ``min_ratings`` pairs: mean rounded half-up to 2 decimals."""
    return _figures(movie_pair_sums(movies, ratings), (), min_ratings)


def _untitled_figures(movies: DataFrame, ratings: DataFrame, min_ratings: int, keys: tuple = ()) -> DataFrame:
    return _figures(movie_pair_sums(movies, ratings, keys, with_title=False), keys, min_ratings)


def _best():
    return [F.col("avg_rating").desc(), F.col("movie_id").asc()]


def _most():
    return [F.col("n_ratings").desc(), F.col("movie_id").asc()]


def top_movies(movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 6) -> DataFrame:
    """The ``k`` movies with the best rounded mean, ties by ascending id."""
    best = top_k(_untitled_figures(movies, ratings, min_ratings), _best(), k)
    return top_k(with_titles(best, movies, _FIGURE_COLUMNS), _best(), k)


def ratings_between(ratings: DataFrame, start: int, end: int) -> DataFrame:
    """Ratings whose Unix-seconds time lies in [start, end]; pushed into the scan."""
    return ratings.where(F.col("rating_timestamp").between(start, end))


def best_movie_in_period(
    movies: DataFrame,
    ratings: DataFrame,
    start: int = PERIOD_2020_UTC[0],
    end: int = PERIOD_2020_UTC[1],
    min_ratings: int = 6,
) -> DataFrame:
    """Best rounded mean among ratings given in [start, end], minimum applied in the period."""
    return top_movies(movies, ratings_between(ratings, start, end), k=1, min_ratings=min_ratings)


def most_rated_in_period(
    movies: DataFrame,
    ratings: DataFrame,
    start: int = PERIOD_2020_UTC[0],
    end: int = PERIOD_2020_UTC[1],
) -> DataFrame:
    """The movie with the most rating pairs in [start, end], ties by ascending id."""
    figures = _untitled_figures(movies, ratings_between(ratings, start, end), 1)
    return with_titles(top_k(figures, _most(), 1), movies, _FIGURE_COLUMNS)


def _yearly_figures(movies: DataFrame, ratings: DataFrame, min_ratings: int) -> DataFrame:
    ts = F.col("rating_timestamp")
    dated = ratings.where(valid_unix_seconds(ts)).withColumn("year", utc_year(ts))
    return _untitled_figures(movies, dated, min_ratings, ("year",))


def best_movie_per_year(movies: DataFrame, ratings: DataFrame, min_ratings: int = 6) -> DataFrame:
    """Per UTC year, the movie with the best rounded mean among that year's ratings."""
    figures = _yearly_figures(movies, ratings, min_ratings)
    best = top_k_per_group(figures, ["year"], _best(), 1, salt_key="movie_id").drop("rank")
    return with_titles(best, movies, ["year"] + _FIGURE_COLUMNS)


def most_rated_per_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per UTC year, the movie with the most rating pairs in that year."""
    figures = _yearly_figures(movies, ratings, 1)
    best = top_k_per_group(figures, ["year"], _most(), 1, salt_key="movie_id").drop("rank")
    return with_titles(best, movies, ["year"] + _FIGURE_COLUMNS)


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre): each distinct token of any of the id's genre strings."""
    return (
        movies.where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull())
        .select("movie_id", F.explode(genre_tokens(F.col("genre"))).alias("genre"))
        .distinct()
    )


def top_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 6
) -> DataFrame:
    """Per genre token, its ``k`` movies with the best rounded mean (ranked 0..k-1)."""
    figures = _untitled_figures(movies, ratings, min_ratings)
    tagged = figures.join(movie_genres(movies), "movie_id")
    ranked = top_k_per_group(tagged, ["genre"], _best(), k, salt_key="movie_id")
    return with_titles(ranked, movies, ["genre", "rank"] + _FIGURE_COLUMNS)


def top_movies_damped_mean(movies: DataFrame, ratings: DataFrame, k: int = 10, m: int = 6) -> DataFrame:
    """Movies ranked by (sum + m*C) / (n + m), C being the mean over all pairs."""
    pair_sums = movie_pair_sums(movies, ratings, with_title=False)
    overall = pair_sums.agg((F.sum("s") / F.sum("n")).alias("c")).scalar()
    scored = pair_sums.select(
        "movie_id",
        ((F.col("s") + F.lit(m) * overall) / (F.col("n") + F.lit(m))).alias("score"),
        ratio_half_up(F.col("s"), F.col("n")).alias("avg_rating"),
        F.col("n").alias("n_ratings"),
    )
    order = [F.col("score").desc(), F.col("movie_id").asc()]
    best = top_k(scored, order, k)
    columns = ["movie_id", "title", "score", "avg_rating", "n_ratings"]
    return top_k(with_titles(best, movies, columns), order, k)
