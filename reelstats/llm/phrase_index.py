"""Positional inverted index over documents, and exact phrase and proximity search in it.

The index is a table of segments. A segment covers a few thousand whole
documents and holds, for each distinct word, the sorted positions at which it
stands. A phrase is found by taking the positions of its rarest word and keeping
those that, shifted by the distance in the phrase, are also in the lists of the
next rarest words. Documents are indexed once, in parallel and without a
shuffle; every later search reads only the index.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables, words

WINDOW = 10
QUERY_WORDS = 1_000_000
#: Places of rarest words that are looked at together.
PLACES_AT_ONCE = 1 << 16
#: Rows of the index in a file, so that a task doesn't load many of them together.
SEGMENTS_A_FILE = 8

SEGMENTS = "doc_ids array<long>, first array<int>, terms binary, term_first binary, positions binary"


def build_index(docs: DataFrame) -> DataFrame:
    """Index the words of ``docs`` (doc_id, text), A-Z in lower case. Null and empty texts have no words."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in words.text_blocks(batches):
            found = words.find_words(words.lower_ascii(texts), words.ALPHANUMERIC)
            order = np.argsort(found.key, kind="stable")
            keys = found.key[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
            yield pa.record_batch({
                "doc_ids": pa.array([texts.rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "first": pa.array([found.first.astype(np.int32)], pa.list_(pa.int32())),
                "terms": [keys[first].tobytes()],
                "term_first": [np.append(first, len(keys)).astype(np.int32).tobytes()],
                "positions": [order.astype(np.int32).tobytes()],
            })

    return docs.select("doc_id", "text").mapInArrow(index, SEGMENTS)


class Phrases(NamedTuple):
    """Windows of equally many words, one in each row of ``keys``, and the item that each comes from."""

    items: np.ndarray
    keys: np.ndarray


def phrases(items: list[tuple[int | None, str | None]], window: int = WINDOW) -> list[Phrases]:
    """All runs of ``window`` words of each item (id, text); a shorter item is one run, an empty one none."""
    batch = pa.record_batch({"text": pa.array([text for _, text in items], pa.string())})
    by_length: dict[int, list] = {}
    row = 0
    for texts in words.text_blocks(iter([batch])):
        found = words.find_words(words.lower_ascii(texts), words.ALPHANUMERIC)
        for low, high in zip(found.first[:-1], found.first[1:], strict=True):
            length = int(min(window, high - low))
            if length:
                runs = np.lib.stride_tricks.sliding_window_view(found.key[low:high], length)
                by_length.setdefault(length, []).append((np.full(len(runs), row), runs))
            row += 1
    return [Phrases(*map(np.concatenate, zip(*parts, strict=True))) for parts in by_length.values()]


class Segment:
    """One row of the index, ready to search."""

    def __init__(self, row: pa.RecordBatch):
        read = lambda name, kind: np.frombuffer(row[name][0].as_buffer(), kind)
        self.terms = read("terms", np.uint64)
        self.term_first = read("term_first", np.int32).astype(np.int64)
        positions = read("positions", np.int32)
        self.doc_ids = row["doc_ids"].flatten()
        self.first = row["first"].flatten().to_numpy().astype(np.int64)
        self.span = len(positions) + 1
        #: Positions of all terms in one sorted array: term number times span, plus position.
        self.places = np.repeat(np.arange(len(self.terms)) * self.span, np.diff(self.term_first)) + positions

    def candidates(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Windows whose words all occur: their rows, words from the rarest on, and each place of the rarest.

        They come in portions with a bounded number of places, or one window that has more.
        """
        if not len(self.terms):
            return
        term = np.minimum(np.searchsorted(self.terms, keys), len(self.terms) - 1)
        rows = np.flatnonzero((self.terms[term] == keys).all(1))
        counts = np.diff(self.term_first)[term[rows]]
        order = np.argsort(counts, axis=1, kind="stable")
        term = np.take_along_axis(term[rows], order, 1)
        times = np.take_along_axis(counts, order, 1)[:, 0]
        ends = np.cumsum(times)
        low = 0
        while low < len(rows):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] - times[low] + PLACES_AT_ONCE, "right")))
            part = slice(low, high)
            of = np.repeat(np.arange(low, high), times[part])
            yield rows[of], term[of], order[of], words.gather(self.places, self.term_first[term[part, 0]], times[part]) % self.span
            low = high

    def has(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term stands anywhere from position ``low`` to ``high``."""
        at = np.searchsorted(self.places, term * self.span + low)
        return (at < len(self.places)) & (self.places[np.minimum(at, len(self.places) - 1)] <= term * self.span + high)

    def find(self, keys: np.ndarray, near: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Matching rows of ``keys`` and where: the start of the phrase, or the place of its rarest word."""
        length = keys.shape[1]
        for row, term, order, at in self.candidates(keys):
            doc = np.searchsorted(self.first, at, "right") - 1
            low, high = self.first[doc], self.first[doc + 1] - 1
            if near is None:
                at = at - order[:, 0]
                keep = (at >= low) & (at + length - 1 <= high)
            else:
                low, high = np.maximum(low, at - near), np.minimum(high, at + near)
                keep = np.ones(len(at), bool)
            for i in range(1, length):
                row, term, order, at, low, high = (x[keep] for x in (row, term, order, at, low, high))
                keep = self.has(term[:, i], at + order[:, i], at + order[:, i]) if near is None else self.has(term[:, i], low, high)
            yield row[keep], at[keep]


def search(index: DataFrame, queries: list[Phrases], near: int | None = None) -> DataFrame:
    """Documents with matches: doc_id, items (numbers of the items found), hits (positions of matched words).

    By default the words of a phrase must follow each other. With ``near``,
    every word must stand within so many words of the phrase's rarest word, in
    any order; the hit is then that rarest word.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment = Segment(batch.slice(i, 1))
                items, hits, owners = ([np.empty(0, np.int64)] for _ in range(3))
                for query in queries:
                    for found, at in segment.find(query.keys, near):
                        items.append(query.items[found])
                        owners.append(at)
                        hits.append(np.unique(at[:, None] + np.arange(query.keys.shape[1] if near is None else 1)))
                at, item, hit = np.concatenate(owners), np.concatenate(items), np.unique(np.concatenate(hits))
                doc = np.searchsorted(segment.first, at, "right") - 1
                hit_doc = np.searchsorted(segment.first, hit, "right") - 1
                docs = np.unique(doc)
                yield pa.record_batch({
                    "doc_id": segment.doc_ids.take(pa.array(docs)),
                    "items": pa.array([np.unique(item[doc == d]) for d in docs], pa.list_(pa.int64())),
                    "hits": pa.array([hit[hit_doc == d] - segment.first[d] for d in docs], pa.list_(pa.int64())),
                })

    return index.mapInArrow(searched, "doc_id long, items array<long>, hits array<long>")


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, str | None]]]:
    """The items in blocks of a bounded number of words, so that each block may travel to every task."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        block.append((item_id, text))
        size += len((text or "").split())
        if size >= QUERY_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, near: int | None = None) -> DataFrame:
    """Which items stand in each document: doc_id, n_words, n_hit, item_ids.

    ``docs`` has doc_id and text, ``items`` item_id and text. ``n_hit`` counts
    the document's words that lie in any matched window. Items that share an id
    count once, and an item without an id adds hits but no id. Rows without
    words have zero hits and an empty list.
    """
    index = tables.store(build_index(docs), "phrase-index", SEGMENTS_A_FILE)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_ids array<long>, hits array<long>")
    for block in item_blocks(items):
        known = docs.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], "n long, item_id long")
        part = tables.store(search(index, phrases(block, window), near), "phrases-found")
        named = part.select("doc_id", F.explode("items").alias("n")).join(known, "n").groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids"))
        found = found.unionByName(part.join(named, "doc_id").select("doc_id", "item_ids", "hits"))
    found = found.groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
    )
    sizes = index.select(
        F.explode(F.arrays_zip("doc_ids", F.expr("transform(doc_ids, (d, i) -> first[i + 1] - first[i])").alias("n"))).alias("doc")
    ).select(F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n").cast("long").alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it repeats test items, and which items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return find_leaks(tables.documents(spark, folder), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
