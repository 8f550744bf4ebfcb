"""Declared schemas of the tables the library reads."""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rating_timestamp", T.LongType()),
])

RATING_FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rating_timestamp", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

MOVIE_UPDATES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

RATING_DUMP = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("row_num", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("rated_at", T.StringType()),
])

BY_NAME = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "rating_feed": RATING_FEED,
    "movie_updates": MOVIE_UPDATES,
    "rating_dump": RATING_DUMP,
}

RATING_COLUMNS = [f.name for f in RATINGS.fields]
