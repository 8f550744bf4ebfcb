"""Removal of repeated blocks of lines.

Each pair of consecutive lines is looked up among all pairs before it, so that a
block of two lines or more is found wherever it stands and whatever surrounds it.
All but the first copy are removed. Single lines stay, and so does the first
occurrence of every line. Empty lines are passed over.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables, words

SPANS = "array<struct<start long, end long>>"
_LINE_BYTES = np.arange(256) != 0x0A


def find_pairs(docs: DataFrame) -> DataFrame:
    """Pairs of consecutive lines of the column ``text``: doc_id, digest, start, end (in bytes), again.

    ``again`` tells that the same text has the pair further up, without a line in common.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in words.text_blocks(batches):
            lines = words.find_words(texts, _LINE_BYTES)
            spelled = words.spell(texts, lines, np.arange(len(lines.start)))
            digests, again = [], []
            for low, high in zip(lines.first[:-1].tolist(), lines.first[1:].tolist(), strict=True):
                seen: dict[bytes, int] = {}
                for i in range(low, high - 1):
                    digest = blake2b(spelled[i] + b"\n" + spelled[i + 1], digest_size=16).digest()
                    digests.append(digest)
                    again.append(seen.setdefault(digest, i) < i - 1)
            opens = np.flatnonzero(lines.row[1:] == lines.row[:-1])
            row = lines.row[opens]
            yield pa.record_batch({
                "doc_id": texts.rows["doc_id"].take(pa.array(row)),
                "digest": pa.array(digests, pa.binary()),
                "start": lines.start[opens] - texts.offsets[row],
                "end": lines.end[opens + 1] - texts.offsets[row],
                "again": pa.array(again, pa.bool_()),
            })

    return docs.select("doc_id", "text").mapInArrow(paired, "doc_id long, digest binary, start long, end long, again boolean")


def _joined(pairs: DataFrame) -> DataFrame:
    """Overlapping spans of each row made one."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = []
            for spans in batch["spans"].to_pylist():
                joined.append([])
                for span in spans:
                    if joined[-1] and span["start"] < joined[-1][-1]["end"]:
                        joined[-1][-1]["end"] = span["end"]
                    else:
                        joined[-1].append(span)
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(joined, batch["spans"].type)})

    return pairs.mapInArrow(join, f"doc_id long, spans {SPANS}")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Blocks of lines that occurred before, in a smaller doc_id or earlier in the same text: doc_id, spans (in bytes).

    Documents without any, among them null and empty ones, have no row, nor do
    documents without an id.
    """
    pairs = tables.store(find_pairs(docs.filter("doc_id IS NOT NULL")), "line-pairs")
    first = pairs.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    elsewhere = pairs.filter("NOT again").join(first, "digest").filter("doc_id > first_id")
    spans = (
        elsewhere.select("doc_id", "start", "end").unionByName(pairs.filter("again").select("doc_id", "start", "end"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    return _joined(spans)


def without_spans(docs: DataFrame, spans: DataFrame, count: str = "n_removed_chunks") -> DataFrame:
    """``docs`` with the byte spans cut out of ``text``, and how many there were in a new column called ``count``.

    A span goes with the line break behind it, or at the end of the text with the
    one before it. All other empty lines stay, and so do texts without spans.
    """
    kept = F.expr(
        "concat_ws('', transform(sequence(0, size(_spans)), i -> CAST(substring(CAST(text AS BINARY),"
        " CAST(coalesce(get(_spans, i - 1).end + 1, 0) AS INT) + 1,"
        " CAST(greatest(0, coalesce(get(_spans, i).start, octet_length(text)) - coalesce(get(_spans, i - 1).end + 1, 0)) AS INT)) AS STRING)))"
    )
    to_end = F.expr("element_at(_spans, -1).end = octet_length(text)")
    cut = F.when(to_end, F.regexp_replace(kept, r"\n\z", "")).otherwise(kept)
    return docs.join(spans.select("doc_id", F.col("spans").alias("_spans")), "doc_id", "left").select(
        *(F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut).alias("text") if c == "text" else c for c in docs.columns if c != count),
        F.coalesce(F.size("_spans"), F.lit(0)).alias(count),
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that occurred before."""
    docs = tables.documents(spark, folder)
    return without_spans(docs, repeated_chunks(docs)).select("doc_id", "text", "n_removed_chunks")
