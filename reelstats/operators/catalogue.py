"""The catalogue as readers see it: tidy titles and genres, and the table behind the movie pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import genre_tokens, ratio_half_up, strip_white_space
from reelstats.functions.columns import LIKED_HIGH, LIKED_LOW, LIKED_SPLIT, WHITE_SPACE
from reelstats.operators import changes
from reelstats.operators.topk import number_in_order
from reelstats.sources.dump import INGEST_RATING_DUMP_SQL

# White space as SQL text for trim(): the characters with Unicode's White_Space property.
_SPACES_SQL = " || ".join(f"chr({c})" for c in (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))

TIDY_CATALOGUE_SQL = rf"""WITH c AS ({changes.UPSERT_MOVIE_UPDATES_SQL}),
t AS (SELECT movie_id, trim(title, {_SPACES_SQL}) AS title, genre FROM c),
p AS (SELECT DISTINCT ON (movie_id, piece) movie_id, piece, pos FROM (
  SELECT movie_id, trim(unnest(string_split(genre, '|')), {_SPACES_SQL}) AS piece,
         unnest(range(len(string_split(genre, '|')))) AS pos FROM c)
  WHERE piece <> '' ORDER BY movie_id, piece, pos),
best AS (SELECT DISTINCT ON (fold) fold, piece FROM (
  SELECT lower(piece) AS fold, piece, count(*) AS n FROM p GROUP BY ALL) ORDER BY fold, n DESC, piece),
g AS (SELECT movie_id, list(piece ORDER BY pos) AS genres FROM (
  SELECT p.movie_id, best.piece, min(p.pos) AS pos FROM p JOIN best ON best.fold = lower(p.piece) GROUP BY ALL) GROUP BY movie_id)
SELECT t.movie_id,
  CASE WHEN regexp_matches(title, '\([0-9]{{4}}\)$') THEN rtrim(title[:-7], {_SPACES_SQL}) ELSE title END AS name,
  CASE WHEN regexp_matches(title, '\([0-9]{{4}}\)$') THEN title[-5:-2]::INT END AS release_year,
  CASE WHEN genre IS NOT NULL THEN coalesce(g.genres, []) END AS genres
FROM t LEFT JOIN g ON g.movie_id = t.movie_id"""

_YEAR = r"\(([0-9]{4})\)\z"


def tidy_catalogue(movies: DataFrame) -> DataFrame:
    """Name, release year and genres of each movie, with one spelling per genre.

    ``movies`` has one row per movie_id. A genre is spelled as in most movies
    wherever it occurs, whatever its case there (ties go to the first spelling in
    code-point order), and a movie's genres keep the order of first appearance.
    """
    title = strip_white_space(F.col("title"))
    pieces = F.filter(F.array_distinct(F.transform(genre_tokens(F.col("genre")), strip_white_space)), lambda p: p != "")
    read = movies.select(
        "movie_id",
        F.regexp_replace(title, f"{WHITE_SPACE}*{_YEAR}", "").alias("name"),
        F.regexp_extract(title, _YEAR, 1).try_cast("int").alias("release_year"),
        pieces.alias("pieces"),
    )
    spelled = read.select("movie_id", F.posexplode("pieces").alias("pos", "spelling")).withColumn("fold", F.lower("spelling"))
    usual = (
        spelled.groupBy("fold", "spelling").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("fold").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("first"))
        .select("fold", F.col("first.spelling").alias("usual"))
    )
    genres = spelled.join(usual, "fold").groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("pos", "usual"))).alias("found"))
    none = F.when(F.col("pieces").isNotNull(), F.array().cast("array<string>"))
    return read.join(genres, "movie_id", "left").select(
        "movie_id", "name", "release_year", F.coalesce(F.array_distinct(F.col("found.usual")), none).alias("genres")
    )


_EVERY_RATING_SQL = f"""SELECT user_id, movie_id, rating, rating_timestamp FROM ratings
  UNION ALL SELECT user_id, movie_id, rating, rating_timestamp FROM ({INGEST_RATING_DUMP_SQL})"""

MOVIE_PAGE_TABLE_SQL = f"""WITH every_rating AS ({_EVERY_RATING_SQL}),
current_ratings AS ({changes.MERGE_RATING_FEED_SQL.replace("FROM ratings", "FROM every_rating")}),
current_movies AS ({changes.UPSERT_MOVIE_UPDATES_SQL}),
r AS (
  SELECT movie_id, count(*) AS n, sum(rating) AS s, count(*) FILTER (rating >= 7) AS liked
  FROM current_ratings WHERE rating BETWEEN 0 AND 10 GROUP BY movie_id),
p AS (
  SELECT c.movie_id, c.title, c.genre, coalesce(r.n, 0)::BIGINT AS n_ratings, r.liked / r.n AS liked_share,
    CASE WHEN r.n >= 6 THEN ((200 * r.s + r.n) // (2 * r.n)) / 100.0::DOUBLE END AS avg_rating
  FROM current_movies c LEFT JOIN r ON r.movie_id = c.movie_id)
SELECT *, CASE WHEN avg_rating IS NOT NULL THEN row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movie_id) - 1 END::INT AS chart_rank
FROM p"""


def movie_page_table(movies: DataFrame, ratings: DataFrame, path: str, min_ratings: int = 6) -> DataFrame:
    """Every movie with its volume, liked share, rounded mean and place in the chart, from 0.

    ``movies`` and ``ratings`` are current: one row per movie, and one per user
    and movie. Ratings outside 0 to 10 don't count. Movies with fewer than
    ``min_ratings`` ratings have no mean and no place. The unranked table is stored at ``path``.
    """
    liked = F.col("rating").between(LIKED_SPLIT, LIKED_HIGH)
    sums = ratings.where(F.col("rating").between(LIKED_LOW, LIKED_HIGH)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count(F.when(liked, 1)).alias("liked")
    )
    pages = movies.join(sums, "movie_id", "left").select(
        "movie_id",
        "title",
        "genre",
        F.coalesce("n", F.lit(0)).alias("n_ratings"),
        (F.col("liked") / F.col("n")).alias("liked_share"),
        F.when(F.col("n") >= min_ratings, ratio_half_up(F.col("s"), F.col("n"))).alias("avg_rating"),
    )
    placed = number_in_order(pages, [F.col("avg_rating").desc_nulls_last(), F.col("movie_id").asc()], path, "_place")
    return placed.select(*pages.columns, F.when(F.col("avg_rating").isNotNull(), F.col("_place")).cast("int").alias("chart_rank"))
