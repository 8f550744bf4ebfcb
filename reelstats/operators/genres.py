"""Genre analytics: pairing ratings with genre strings, splitting and ranking genres.

A genre string holds genres joined by '|'. Tokens are kept exactly as
written: no trimming, case folding or de-duplication, and empty pieces are
the genre ''. Every rating counts once per token of its movie's string.

Aggregates per genre pre-reduce the ratings per movie (sum and count) before the
catalogue join and the token explode, so the explode runs once per catalogue
row instead of once per rating and the hot movie is one row, not millions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import genre_tokens, liked, utc_year, valid_unix_seconds
from reelstats.operators.topk import top_k

_GR_SQL = """SELECT m.genre, r.rating FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE m.genre IS NOT NULL AND r.rating IS NOT NULL"""

GENRE_RATINGS_SQL = _GR_SQL

EXPLODE_GENRES_SQL = f"SELECT unnest(string_split(genre, '|')) AS genre, rating FROM ({_GR_SQL})"

REQUIRE_NON_NULL_SQL = _GR_SQL

GENRE_AVG_RATING_SQL = f"""SELECT genre, avg(rating)::DOUBLE AS avg_rating, count(*)::BIGINT AS n_ratings
FROM ({EXPLODE_GENRES_SQL}) GROUP BY genre"""

TOP_GENRES_SQL = f"""SELECT (row_number() OVER (ORDER BY avg_rating DESC, genre) - 1)::INT AS rank, *
FROM ({GENRE_AVG_RATING_SQL}) ORDER BY avg_rating DESC, genre LIMIT 10"""

TOP_GENRES_BY_LIKED_SQL = f"""WITH o AS (
  SELECT genre, CASE WHEN rating BETWEEN 0 AND 6 THEN 0 WHEN rating BETWEEN 7 AND 10 THEN 1 END AS liked
  FROM ({EXPLODE_GENRES_SQL})),
g AS (SELECT genre, avg(liked)::DOUBLE AS liked_share, count(liked)::BIGINT AS n_ratings
      FROM o GROUP BY genre HAVING count(liked) > 0)
SELECT (row_number() OVER (ORDER BY liked_share DESC, genre) - 1)::INT AS rank, genre, liked_share, n_ratings
FROM g ORDER BY liked_share DESC, genre LIMIT 10"""

GENRE_VOCABULARY_SQL = """WITH t AS (
  SELECT DISTINCT rid, movie_id, unnest(string_split(genre, '|')) AS genre
  FROM (SELECT row_number() OVER () AS rid, * FROM movies WHERE genre IS NOT NULL))
SELECT genre, count(DISTINCT movie_id)::BIGINT AS n_movies, count(*)::BIGINT AS n_rows
FROM t GROUP BY genre"""

GENRE_PAIR_COUNTS_SQL = """WITH t AS (
  SELECT DISTINCT movie_id, unnest(string_split(genre, '|')) AS genre
  FROM movies WHERE movie_id IS NOT NULL AND genre IS NOT NULL),
s AS (SELECT * FROM t WHERE genre <> '')
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*)::BIGINT AS n_movies
FROM s a JOIN s b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2"""

GENRE_YEAR_TREND_SQL = """WITH o AS (
  SELECT unnest(string_split(m.genre, '|')) AS genre,
         year(make_timestamp(r.rating_timestamp * 1000000))::INT AS year, r.rating
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE m.genre IS NOT NULL AND r.rating IS NOT NULL
    AND r.rating_timestamp BETWEEN 0 AND 253402300799)
SELECT genre, year, avg(rating)::DOUBLE AS avg_rating, count(*)::BIGINT AS n_ratings FROM o GROUP BY 1, 2"""

USER_GENRE_PREFERENCES_SQL = """WITH o AS (
  SELECT r.user_id, unnest(string_split(m.genre, '|')) AS genre, r.rating
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE m.genre IS NOT NULL AND r.rating IS NOT NULL AND r.user_id IS NOT NULL)
SELECT user_id, genre, count(*)::BIGINT AS n_ratings, avg(rating)::DOUBLE AS avg_rating,
       avg(CASE WHEN rating BETWEEN 0 AND 6 THEN 0 WHEN rating BETWEEN 7 AND 10 THEN 1 END)::DOUBLE AS liked_share
FROM o GROUP BY 1, 2"""

APPROX_GENRE_QUARTILES_SQL = f"""WITH x AS (
  SELECT genre, rating, row_number() OVER (PARTITION BY genre ORDER BY rating) AS pos,
         count(*) OVER (PARTITION BY genre) AS n
  FROM ({EXPLODE_GENRES_SQL}))
SELECT genre, max(CASE WHEN pos = ceil(0.25 * n) THEN rating END)::INT AS q1,
  max(CASE WHEN pos = ceil(0.5 * n) THEN rating END)::INT AS q2,
  max(CASE WHEN pos = ceil(0.75 * n) THEN rating END)::INT AS q3, max(n)::BIGINT AS n_ratings
FROM x GROUP BY genre"""


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull() & F.col("movie_id").isNotNull())


def _genre_rows(movies: DataFrame) -> DataFrame:
    """Catalogue rows that carry a genre string (one row per stored row)."""
    return movies.where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull()).select("movie_id", "genre")


def genre_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(genre, rating): each present rating paired with each catalogue row of its movie.

    The genre string is kept whole. This is a row-level equi-join on
    ``movie_id``; adaptive execution splits the partition of a hot movie.
    """
    return (
        _rated(ratings)
        .select("movie_id", "rating")
        .join(_genre_rows(movies), "movie_id")
        .select("genre", "rating")
    )


def explode_genres(pairs: DataFrame) -> DataFrame:
    """One (genre, rating) row per '|'-separated token of each row's genre string."""
    return pairs.select(F.explode(genre_tokens(F.col("genre"))).alias("genre"), "rating")


def require_non_null(df: DataFrame, columns: tuple = ("genre", "rating")) -> DataFrame:
    """Pass ``df`` through unchanged, failing the job if a checked column holds a NULL.

    The check is a filter condition, which the optimizer never prunes, so it
    runs over every row even when no later step reads the checked columns.
    """
    check = None
    for name in columns:
        fail = F.raise_error(F.lit(f"NULL found in column {name}"))
        check = F.when(F.col(name).isNull(), fail) if check is None else check.when(F.col(name).isNull(), fail)
    return df.where(check.otherwise(F.lit(True)))


def _movie_sums(ratings: DataFrame, keys: tuple = ()) -> DataFrame:
    lk = liked(F.col("rating"))
    return (
        _rated(ratings)
        .groupBy(*keys, "movie_id")
        .agg(
            F.sum("rating").cast("long").alias("s"),
            F.count(F.lit(1)).alias("n"),
            F.sum(lk).cast("long").alias("liked_s"),
            F.count(lk).alias("liked_n"),
        )
    )


def _token_sums(movies: DataFrame, ratings: DataFrame, keys: tuple = ()) -> DataFrame:
    """(keys..., genre, s, n, liked_s, liked_n): one row per (movie row, token) occurrence."""
    return _movie_sums(ratings, keys).join(_genre_rows(movies), "movie_id").select(
        *keys,
        F.explode(genre_tokens(F.col("genre"))).alias("genre"),
        "s",
        "n",
        "liked_s",
        "liked_n",
    )


def genre_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per token: occurrences and the unrounded mean rating over them."""
    return (
        _token_sums(movies, ratings)
        .groupBy("genre")
        .agg((F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings"))
    )


def top_genres(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` genres with the best unrounded mean, ranked from 0, ties by genre."""
    ranked = top_k(
        genre_avg_rating(movies, ratings),
        [F.col("avg_rating").desc(), F.col("genre").asc()],
        k,
        rank_col="rank",
    )
    return ranked.select("rank", "genre", "avg_rating", "n_ratings")


def top_genres_by_liked(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` genres with the greatest share of liked ratings, ranked from 0."""
    shares = (
        _token_sums(movies, ratings)
        .groupBy("genre")
        .agg(F.sum("liked_s").alias("liked_s"), F.sum("liked_n").alias("n_ratings"))
        .where(F.col("n_ratings") > 0)
        .select("genre", (F.col("liked_s") / F.col("n_ratings")).alias("liked_share"), "n_ratings")
    )
    ranked = top_k(shares, [F.col("liked_share").desc(), F.col("genre").asc()], k, rank_col="rank")
    return ranked.select("rank", "genre", "liked_share", "n_ratings")


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """Every token in the catalogue with distinct movie ids and rows carrying it."""
    rows = movies.where(F.col("genre").isNotNull()).select(
        "movie_id", F.explode(F.array_distinct(genre_tokens(F.col("genre")))).alias("genre")
    )
    return rows.groupBy("genre").agg(
        F.count_distinct("movie_id").alias("n_movies"), F.count(F.lit(1)).alias("n_rows")
    )


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Per unordered pair of different non-empty tokens, the movie ids carrying both.

    Each movie contributes the pairs of its own small token set; no pair is
    formed across movies.
    """
    sets = (
        movies.where(F.col("movie_id").isNotNull() & F.col("genre").isNotNull())
        .select("movie_id", F.explode(genre_tokens(F.col("genre"))).alias("genre"))
        .where(F.col("genre") != "")
        .groupBy("movie_id")
        .agg(F.array_sort(F.collect_set("genre")).alias("g"))
    )
    idx = F.sequence(F.lit(1), F.size("g"))
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice(F.col("g"), i + 1, F.size("g")),
                lambda b: F.struct(F.element_at(F.col("g"), i).alias("a"), b.alias("b")),
            ),
        )
    )
    return (
        sets.where(F.size("g") >= 2)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def genre_year_trend(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (token, UTC year of the rating): occurrences and unrounded mean rating."""
    ts = F.col("rating_timestamp")
    dated = ratings.where(valid_unix_seconds(ts)).withColumn("year", utc_year(ts))
    return (
        _token_sums(movies, dated, ("year",))
        .groupBy("genre", "year")
        .agg((F.sum("s") / F.sum("n")).alias("avg_rating"), F.sum("n").alias("n_ratings"))
    )


# Ratings whose users and genres one task counts. It keeps a row in memory for each pair of them.
RATINGS_PER_TASK = 500_000


def user_genre_preferences(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (user, token): occurrences, unrounded mean rating and liked share.

    Few users rate a movie twice, so ratings are not added up per movie first.
    Pairs of users and genres are nearly as many as ratings. They are spread over
    tasks before they are counted, in parts whose size does not grow with the table.
    """
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, ratings.count() // RATINGS_PER_TASK + 1)
    occurrences = (
        _rated(ratings)
        .where(F.col("user_id").isNotNull())
        .join(_genre_rows(movies).hint("shuffle_hash"), "movie_id")
        .select("user_id", F.explode(genre_tokens(F.col("genre"))).alias("genre"), "rating")
    )
    return (
        occurrences.repartition(tasks, "user_id", "genre")
        .groupBy("user_id", "genre")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.avg(liked(F.col("rating"))).alias("liked_share"),
        )
    )


def approx_genre_quartiles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per token, quartiles of the rating over its occurrences and their count.

    Ratings take few distinct values, so occurrences are reduced to counts per
    (genre, rating) and the quartiles are read off the cumulative counts: the
    value at sorted positions ceil(0.25 n), ceil(0.5 n) and ceil(0.75 n). This
    is exact, well inside the allowed rank error, and needs no per-row sort.
    """
    per_value = (
        _rated(ratings)
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("c"))
        .join(_genre_rows(movies), "movie_id")
        .select(F.explode(genre_tokens(F.col("genre"))).alias("genre"), "rating", "c")
        .groupBy("genre", "rating")
        .agg(F.sum("c").alias("c"))
    )
    # A genre has one row per distinct rating value, so these windows are tiny.
    w = Window.partitionBy("genre").orderBy("rating")
    cum = per_value.select(
        "genre",
        "rating",
        F.sum("c").over(w).alias("upto"),
        F.sum("c").over(Window.partitionBy("genre")).alias("n"),
    )

    def quantile(p_num: int, p_den: int):
        pos = F.ceil(F.col("n") * p_num / p_den)
        return F.min(F.when(F.col("upto") >= pos, F.col("rating")))

    return cum.groupBy("genre").agg(
        quantile(1, 4).cast("int").alias("q1"),
        quantile(1, 2).cast("int").alias("q2"),
        quantile(3, 4).cast("int").alias("q3"),
        F.first("n").cast("long").alias("n_ratings"),
    )
