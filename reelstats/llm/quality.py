"""Text quality: fixed rules, and how much more a text resembles trusted text than the whole corpus.

Each text is split into words and signs. Single ones and neighbouring pairs are
hashed into buckets. A bucket weighs the log of its share in trusted documents
over its share in the whole corpus, and a text's score is the mean weight of its
buckets. Everything runs as built-in Spark SQL functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 16
TRUSTED_DOCUMENTS = 20_000
LEAST_SCORE = -0.5
SMOOTHING = 1.0


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words for the column ``text``.

    Words are parted by ASCII white space. ``n_repeat_words`` counts the words
    that lie in any run of three words found at least twice in the text.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda column, letters: F.translate(column, letters, "")
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, SPACE) != "")
    runs = F.expr(
        "CASE WHEN n_words >= 3 THEN transform(sequence(0, n_words - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2]))"
        " ELSE array() END"
    )
    ordered = F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    )
    repeated = F.expr(
        "array_sort(transform(filter(ordered, (r, i) -> r.run = get(ordered, i - 1).run OR r.run = get(ordered, i + 1).run), r -> r.at))"
    )
    covered = F.expr("aggregate(repeated, struct(0L AS n, -3 AS last), (a, at) -> struct(a.n + least(3, at - a.last) AS n, at AS last), a -> a.n)")
    return (
        docs.withColumn("words", F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != ""))
        .withColumn("n_words", F.size("words"))
        .withColumn("runs", runs)
        .withColumn("ordered", ordered)
        .withColumn("repeated", repeated)
        .withColumns({
            "n_words": F.col("n_words").cast("long"),
            "word_chars": F.length(without(text, SPACE)).cast("long"),
            "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        })
        .drop("words", "runs", "ordered", "repeated")
    )


def _grams(docs: DataFrame, *keep: str) -> DataFrame:
    """One row for each word or sign, with the bucket of the word and that of the pair it begins."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"), F.lit(0))
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS // 2)).cast("int")
    return (
        docs.select(*keep, tokens.alias("tokens"))
        .select(*keep, F.explode(F.arrays_zip(F.col("tokens").alias("a"), F.slice("tokens", 2, F.greatest(F.size("tokens"), F.lit(1))).alias("b"))).alias("t"))
        .select(*keep, bucket("t.a").alias("one"), (bucket("t.a", "t.b") + BUCKETS // 2).alias("two"))
    )


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The log-likelihood ratio of every bucket: bucket, weight. ``trusted`` has the doc_id of trusted documents.

    At most TRUSTED_DOCUMENTS of them are used, chosen by a hash of the id; the
    corpus counts cover every document.
    """
    some = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    marked = docs.join(F.broadcast(some.withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = tables.store(
        _grams(marked, "trusted")
        .select("trusted", F.explode(F.array("one", "two")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("trusted").alias("target"), F.count("*").alias("raw")),
        "quality-buckets",
    )
    targets, raws = counts.agg(F.coalesce(F.sum("target"), F.lit(0)), F.coalesce(F.sum("raw"), F.lit(0))).first()
    share = lambda n, total: (F.col(n) + SMOOTHING) / (total + SMOOTHING * BUCKETS)
    return counts.select("bucket", F.log(share("target", targets) / share("raw", raws)).alias("weight"))


def likeness(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The mean bucket weight of each text that has any: doc_id, likeness. ``weights`` has at most BUCKETS rows."""
    weigh = lambda name: F.broadcast(weights.select(F.col("bucket").alias(name), F.col("weight").alias(f"weight_{name}")))
    return (
        _grams(docs, "doc_id")
        .join(weigh("one"), "one")
        .join(weigh("two"), "two")
        .groupBy("doc_id")
        .agg((F.avg(F.col("weight_one") + F.col("weight_two")) / 2).alias("likeness"))
    )


def failed_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or more than half of the words lie in repeated runs."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is good enough to keep."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    trusted = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1")
    weights = bucket_weights(docs, trusted)
    failed = failed_rules(F.col("n_words"), F.col("n_repeat_words"))
    return (
        text_statistics(docs)
        .drop("text")
        .join(likeness(docs, weights), "doc_id", "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & (F.coalesce("likeness", F.lit(0.0)) >= LEAST_SCORE)).alias("kept"),
            "likeness",
        )
    )
