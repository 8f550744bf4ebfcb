"""reelstats: movie-rating analytics on Spark DataFrames.

Every public operator takes and returns Spark DataFrames and is built from
built-in Spark SQL expressions, so Catalyst can push filters into the Parquet
scans, prune columns and pick join strategies from table sizes.
"""

__version__ = "0.1.0"
