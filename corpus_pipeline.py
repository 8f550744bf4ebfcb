"""From raw documents to training windows, in stages that are stored one after the other.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the
documents table and ``folder`` holds the tables a stage needs besides. All but
the last return such documents again, with any further columns as they were.

Null and empty texts pass all filters, and give a window's end mark each. Rows
that share an id stand or fall together. An empty table gives an empty one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import line_chunks, packing, phrase_index, set_join, tables, toxicity


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` less the ids in ``gone``. A document without an id stays."""
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labels, finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    worded = docs.filter(F.col("text").rlike(r"\S"))
    return _without(docs, toxicity.score(worded, model).filter(F.col("score") >= toxicity.TOXIC_AT))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut blocks of lines that occurred before, and drop documents of which nothing is left."""
    removed = max(docs.columns, key=len) + "_cut"
    cut = line_chunks.without_spans(docs, line_chunks.repeated_chunks(docs), removed)
    length = {"n_chars": F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")}
    cut = cut.withColumns(length if "n_chars" in docs.columns else {})
    return cut.filter((F.col(removed) == 0) | (F.trim("text") != "")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, set_join.near_duplicates(docs).filter("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, phrase_index.find_leaks(docs, items).filter("n_hit > 0"))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into training windows."""
    return packing.pack(docs, packing.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``: the pieces of each document in the training windows."""
    docs = tables.documents(spark, folder)
    for name, stage in STAGES:
        docs = tables.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
