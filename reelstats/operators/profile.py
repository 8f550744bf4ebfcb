"""Distribution of the ratings: counts, range, histogram, frequency tables and trends.

The distribution queries reduce the ratings to one row per distinct rating
value (a partial, map-side aggregate) before any further work, so the
shuffle carries a handful of rows per task whatever the table size; the
monthly views reduce to one row per month, or per movie and month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import (
    floor_div,
    month_start_utc,
    ratio_half_up,
    utc_year,
    valid_unix_seconds,
)

NON_NULL_RATINGS_SQL = "SELECT rating FROM ratings WHERE rating IS NOT NULL"

MOVIE_COUNT_SQL = "SELECT count(DISTINCT movie_id)::BIGINT AS n_movies FROM movies"

USER_COUNT_SQL = "SELECT count(DISTINCT user_id)::BIGINT AS n_users FROM ratings"

RATING_RANGE_SQL = """
SELECT min(rating)::INT AS min_rating, max(rating)::INT AS max_rating
FROM ratings HAVING count(rating) > 0
"""

RATING_HISTOGRAM_SQL = """
WITH r AS (SELECT rating FROM ratings WHERE rating IS NOT NULL),
b AS (SELECT CASE WHEN min(rating) = max(rating) THEN min(rating) - 0.5 ELSE min(rating) END AS lo,
             CASE WHEN min(rating) = max(rating) THEN max(rating) + 0.5 ELSE max(rating) END AS hi,
             min(rating) AS ilo, max(rating) AS ihi
      FROM r HAVING count(*) > 0),
bins AS (SELECT range::INT AS bin FROM range(10)),
binned AS (
  SELECT CASE WHEN b.ilo = b.ihi THEN 5
              ELSE least(fdiv(10 * (r.rating - b.ilo), b.ihi - b.ilo), 9) END::INT AS bin,
         count(*) AS n
  FROM r, b GROUP BY 1)
SELECT bins.bin, (b.lo + bins.bin * (b.hi - b.lo) / 10)::DOUBLE AS bin_lo,
       (b.lo + (bins.bin + 1) * (b.hi - b.lo) / 10)::DOUBLE AS bin_hi,
       coalesce(binned.n, 0)::BIGINT AS n
FROM b, bins LEFT JOIN binned ON binned.bin = bins.bin
ORDER BY bins.bin
"""

RATING_FREQUENCY_SQL = """
WITH r AS (SELECT rating FROM ratings WHERE rating IS NOT NULL),
t AS (SELECT count(*) AS total, min(rating) AS lo, max(rating) AS hi FROM r HAVING count(*) > 0),
c AS (SELECT rating, count(*) AS n FROM r GROUP BY rating),
v AS (SELECT range::INT AS rating FROM t, range(t.lo, t.hi + 1))
SELECT v.rating, coalesce(c.n, 0)::BIGINT AS n,
       (floor((20000 * coalesce(c.n, 0) + t.total) / (2 * t.total)) / 100)::DOUBLE AS pct
FROM v CROSS JOIN t LEFT JOIN c ON c.rating = v.rating
ORDER BY v.rating
"""

RATING_FREQUENCY_BY_YEAR_SQL = """
WITH r AS (
  SELECT year(make_timestamp(rating_timestamp * 1000000))::INT AS year, rating FROM ratings
  WHERE rating IS NOT NULL AND rating_timestamp BETWEEN 0 AND 253402300799),
t AS (SELECT year, count(*) AS total, min(rating) AS lo, max(rating) AS hi FROM r GROUP BY year),
c AS (SELECT year, rating, count(*) AS n FROM r GROUP BY year, rating),
v AS (SELECT t.year, range::INT AS rating FROM t, range(t.lo, t.hi + 1))
SELECT v.year, v.rating, coalesce(c.n, 0)::BIGINT AS n,
       (floor((20000 * coalesce(c.n, 0) + t.total) / (2 * t.total)) / 100)::DOUBLE AS pct
FROM v JOIN t ON t.year = v.year LEFT JOIN c ON c.year = v.year AND c.rating = v.rating
"""

MONTHLY_RATING_ACTIVITY_SQL = """
SELECT date_trunc('month', make_timestamp(rating_timestamp * 1000000))::DATE AS month,
       count(*)::BIGINT AS n_rows, count(rating)::BIGINT AS n_rated,
       count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT movie_id)::BIGINT AS n_movies,
       avg(rating)::DOUBLE AS avg_rating
FROM ratings WHERE rating_timestamp BETWEEN 0 AND 253402300799
GROUP BY 1
"""

MOVIE_RATING_TREND_SQL = """WITH m AS (
  SELECT movie_id, date_trunc('month', make_timestamp(rating_timestamp * 1000000))::DATE AS month,
         count(*) AS n, sum(rating) AS s
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rating_timestamp BETWEEN 0 AND 253402300799
  GROUP BY 1, 2)
SELECT movie_id, month, n::BIGINT AS n_ratings, (s::DOUBLE / n) AS avg_rating,
  (sum(n) OVER w)::BIGINT AS cum_ratings, (sum(s) OVER w)::DOUBLE / sum(n) OVER w AS cum_avg_rating
FROM m WINDOW w AS (PARTITION BY movie_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def non_null_ratings(ratings: DataFrame) -> DataFrame:
    """Every present rating value, repeats and out-of-range values kept."""
    return ratings.where(F.col("rating").isNotNull()).select("rating")


def movie_count(movies: DataFrame) -> DataFrame:
    """Distinct non-NULL movie ids in the catalogue, rated or not."""
    return movies.agg(F.count_distinct("movie_id").cast("long").alias("n_movies"))


def user_count(ratings: DataFrame) -> DataFrame:
    """Distinct non-NULL user ids in the ratings, whatever their ratings."""
    return ratings.agg(F.count_distinct("user_id").cast("long").alias("n_users"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """(rating, n) over non-NULL ratings: a few rows, built with a map-side partial count."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rating_range(ratings: DataFrame) -> DataFrame:
    """Smallest and largest present rating; no rows when none is present."""
    return (
        rating_counts(ratings)
        .agg(
            F.min("rating").cast("int").alias("min_rating"),
            F.max("rating").cast("int").alias("max_rating"),
        )
        .where(F.col("min_rating").isNotNull())
    )


def _value_summary(counts: DataFrame, keys: list) -> DataFrame:
    """Fold (keys..., rating, n) into one row per key group holding all its counts.

    Each group holds one entry per distinct rating value, so the arrays stay
    small (about a dozen entries on a 0 to 10 scale).
    """
    return counts.groupBy(*keys).agg(
        F.min("rating").alias("lo"),
        F.max("rating").alias("hi"),
        F.sum("n").alias("total"),
        F.collect_list(F.struct("rating", "n")).alias("counts"),
    )


def _count_where(counts, predicate):
    matched = F.filter(counts, predicate)
    return F.aggregate(matched, F.lit(0).cast("long"), lambda acc, x: acc + x["n"])


def rating_histogram(ratings: DataFrame, bins: int = 10) -> DataFrame:
    """Counts of present ratings in ``bins`` equal-width bins over the observed range.

    Bins are numbered from 0 and empty ones are kept; the maximum falls in the
    last bin, so on a 0 to 10 scale ratings 9 and 10 share bin 9. When every
    rating is equal the range is widened by 0.5 on each side.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    summary = _value_summary(rating_counts(ratings), [])
    same = F.col("lo") == F.col("hi")
    lo = F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo").cast("double"))
    hi = F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi").cast("double"))
    span = F.col("hi").cast("long") - F.col("lo").cast("long")

    def bin_of(x):
        off = x["rating"].cast("long") - F.col("lo").cast("long")
        exact = floor_div(off * bins, span)
        return F.when(same, F.lit(bins // 2)).otherwise(F.least(exact, F.lit(bins - 1)))

    return (
        summary.where(F.col("total") > 0)
        .select(
            lo.alias("blo"),
            hi.alias("bhi"),
            "counts",
            "lo",
            "hi",
            F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        )
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("blo") + F.col("bin") * (F.col("bhi") - F.col("blo")) / bins).alias("bin_lo"),
            (F.col("blo") + (F.col("bin") + 1) * (F.col("bhi") - F.col("blo")) / bins).alias("bin_hi"),
            _count_where(F.col("counts"), lambda x: bin_of(x) == F.col("bin")).alias("n"),
        )
    )


def _frequency_rows(summary: DataFrame, keys: list) -> DataFrame:
    return (
        summary.where(F.col("total") > 0)
        .select(*keys, "counts", "total", F.explode(F.sequence("lo", "hi")).alias("rating"))
        .select(
            *keys,
            F.col("rating").cast("int").alias("rating"),
            _count_where(F.col("counts"), lambda x: x["rating"] == F.col("rating")).alias("n"),
            "total",
        )
        .select(*keys, "rating", "n", ratio_half_up(F.col("n") * 100, F.col("total")).alias("pct"))
    )


def rating_frequency(ratings: DataFrame) -> DataFrame:
    """Share in percent (half-up, 2 decimals) of every integer from min to max rating.

    Values that never occur get n = 0; no rows when no rating is present.
    """
    return _frequency_rows(_value_summary(rating_counts(ratings), []), [])


def rating_frequency_wide(ratings: DataFrame) -> DataFrame:
    """The frequency table as one row with a ``prop_<value>`` column per rating value.

    The column set depends on the data, so the observed range is read first.
    """
    freq = rating_frequency(ratings)
    rng = rating_range(ratings).first()
    if rng is None:
        return freq.limit(0).select()
    values = list(range(rng["min_rating"], rng["max_rating"] + 1))
    wide = freq.groupBy().pivot("rating", values).agg(F.first("pct"))
    return wide.select(*[F.col(f"`{v}`").alias(f"prop_{v}") for v in values])


def rating_frequency_by_year(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar year, the frequency table of that year's ratings."""
    ts = F.col("rating_timestamp")
    counts = (
        ratings.where(F.col("rating").isNotNull() & valid_unix_seconds(ts))
        .groupBy(utc_year(ts).alias("year"), "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _frequency_rows(_value_summary(counts, ["year"]), ["year"])


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: rows, rated rows, distinct users and movies, mean score."""
    ts = F.col("rating_timestamp")
    return (
        ratings.where(valid_unix_seconds(ts))
        .groupBy(month_start_utc(ts).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("rating").alias("n_rated"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def preview_ratings(ratings: DataFrame, n: int = 10) -> DataFrame:
    """A handful of rating values (any ``n`` rows) to eyeball the data."""
    return ratings.select("rating").limit(n)


def sampled_rating_frequency(ratings: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rating percentages estimated from a Bernoulli sample of the rows of a stored table.

    Each row is kept with probability ``fraction``, by a hash of its place in
    its file and the seed, so the sample does not depend on how files are split.
    """
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    sample = ratings.where(F.pmod(place, F.lit(1_000_000)) < F.lit(fraction * 1_000_000)).select("rating")
    counts = rating_counts(sample)
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(
        F.col("rating").cast("int").alias("rating"),
        (F.col("n") * 100.0 / total).alias("pct_est"),
    )


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC month: ratings and mean that month, and running totals to date.

    Rows reduce to one per (movie, month) before the window, so a movie's
    window holds one row per month it was rated, however popular it is.
    """
    ts = F.col("rating_timestamp")
    monthly = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & valid_unix_seconds(ts))
        .groupBy("movie_id", month_start_utc(ts).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("long").alias("s"))
    )
    to_date = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "movie_id",
        "month",
        F.col("n").alias("n_ratings"),
        (F.col("s") / F.col("n")).alias("avg_rating"),
        F.sum("n").over(to_date).alias("cum_ratings"),
        (F.sum("s").over(to_date) / F.sum("n").over(to_date)).alias("cum_avg_rating"),
    )
