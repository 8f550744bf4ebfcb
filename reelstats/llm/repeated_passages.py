"""Removal of passages that an earlier document already has, exact to the word.

A window is a fixed number of consecutive words. Its minimiser is the smallest
hash among the shorter runs of words in it. Equal windows have equal
minimisers, and neighbouring windows mostly share one, so each stretch of
windows with one minimiser travels as one packed string of word keys to the
minimiser's bucket. There the windows are sorted, which puts equal ones side by
side. Stretches whose minimiser stands in one document only never travel. A
minimiser with very many windows, such as a common phrase, would not fit into one
task: its windows are grouped by their own keys instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables, words

WINDOW = 50
RUN = 10
CROWDED = 200_000
"""Windows of one minimiser, at most, that are sorted in one task."""
SPAN = "struct<start long, end long>"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def stretches(found: words.Words, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows of one text that share a minimiser: minimiser, row, first word and number of windows."""
    if len(found.key) < window:
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3)
    least = sliding_minimum(words.window_keys(found.key, run), window - run + 1)
    row = found.row[: len(least)]
    inside = np.arange(len(least)) + window <= found.first[row + 1]
    fresh = np.ones(len(least), bool)
    fresh[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    start = np.flatnonzero(fresh & inside)
    closed = np.append(np.flatnonzero(fresh | ~inside), len(least))
    count = closed[np.searchsorted(closed, start, "right")] - start
    return least[start], row[start], start, count


def _minimisers(docs: DataFrame, window: int, run: int) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in words.text_blocks(batches):
            least, row, _, _ = stretches(words.find_words(texts), window, run)
            pairs = np.unique(np.stack([row.astype(np.uint64), least]), axis=1) if len(row) else np.empty((2, 0), np.uint64)
            ids = texts.rows["doc_id"].take(pa.array(pairs[0].astype(np.int64)))
            yield pa.record_batch({"doc_id": ids, "minimiser": words.signed(np.ascontiguousarray(pairs[1]))})

    return docs.select("doc_id", "text").mapInArrow(listed, "doc_id long, minimiser long")


def _packed(docs: DataFrame, window: int, run: int) -> DataFrame:
    """The stretches whose minimiser is in the row's list ``shared``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in words.text_blocks(batches):
            found = words.find_words(texts)
            least, row, start, count = stretches(found, window, run)
            shared = texts.rows["shared"]
            sent = np.zeros(len(least), bool)
            bounds = np.searchsorted(row, np.arange(len(shared) + 1))
            for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                sent[low:high] = np.isin(words.signed(least[low:high]), shared[i].values.to_numpy())
            least, row, start, count = (x[sent] for x in (least, row, start, count))
            content = [found.key[a : a + n + window - 1].tobytes() for a, n in zip(start, count, strict=True)]
            yield pa.record_batch({
                "minimiser": words.signed(least),
                "doc_id": texts.rows["doc_id"].take(pa.array(row)),
                "start": start - found.first[row],
                "windows": count,
                "content": pa.array(content, pa.binary()),
            })

    return docs.mapInArrow(pack, "minimiser long, doc_id long, start long, windows long, content binary")


def _sorted_windows(strings: DataFrame, window: int) -> DataFrame:
    """For each distinct string, the windows that another string with a smaller ``first`` has too.

    ``strings`` has minimiser, content and first, the smallest document with
    that content. Rows of one minimiser must follow each other.
    """

    def judge(contents: list[bytes], first: list[int]) -> list[np.ndarray]:
        keys = [words.window_keys(np.frombuffer(c, np.uint64), window) for c in contents]
        size = [len(k) for k in keys]
        key, doc = np.concatenate(keys), np.repeat(np.array(first), size)
        order = np.lexsort((doc, key))
        opens = np.concatenate([[True], key[order][1:] != key[order][:-1]])
        least = np.empty(len(key), np.int64)
        least[order] = doc[order][np.flatnonzero(opens)][np.cumsum(opens) - 1]
        return [np.flatnonzero(x) for x in np.split(least < doc, np.cumsum(size)[:-1])]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def close() -> pa.RecordBatch:
            keys, contents, first = zip(*held, strict=True)
            seen = judge(contents, first) if len(held) > 1 else [np.empty(0, np.int64)]
            return pa.record_batch({
                "minimiser": pa.array(keys, pa.int64()), "content": pa.array(contents, pa.binary()),
                "first": pa.array(first, pa.int64()), "seen": pa.array(seen, pa.list_(pa.int64())),
            })

        done: list[pa.RecordBatch] = []
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("minimiser", "content", "first")), strict=True):
                if held and held[0][0] != row[0]:
                    done.append(close())
                    held = []
                held.append(row)
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if held:
            yield close()

    return strings.select("minimiser", "content", "first").mapInArrow(judged, "minimiser long, content binary, first long, seen array<long>")


def _grouped_windows(strings: DataFrame, window: int) -> DataFrame:
    """The same as _sorted_windows, for any number of strings with one minimiser."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                keys = [words.window_keys(np.frombuffer(c.as_buffer(), np.uint64), window) for c in part["content"]]
                size = np.array([len(k) for k in keys])
                row = pa.array(np.repeat(np.arange(len(keys)), size))
                yield pa.record_batch({
                    **{name: part[name].take(row) for name in ("minimiser", "digest", "size", "first")},
                    "key": words.signed(np.concatenate(keys)),
                    "at": np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size),
                })

    named = strings.select("minimiser", F.xxhash64("content").alias("digest"), F.octet_length("content").alias("size"), "first", "content")
    windows = named.mapInArrow(expand, "minimiser long, digest long, size int, first long, key long, at long")
    least = windows.groupBy("minimiser", "key").agg(F.min("first").alias("least"))
    return (
        windows.join(least, ["minimiser", "key"])
        .groupBy("minimiser", "digest", "size", "first")
        .agg(F.collect_list(F.when(F.col("least") < F.col("first"), F.col("at"))).alias("seen"))
    )


def repeated_passages(docs: DataFrame, window: int = WINDOW, run: int = RUN, crowded: int = CROWDED) -> DataFrame:
    """Word positions covered by windows that a document with a smaller doc_id has too: doc_id, spans.

    Words are parted by ASCII white space and compared as they are. Spans may
    overlap. Documents without such windows, among them null, empty and short
    ones, have no row. Repeats within one document don't count, nor do rows that
    share an id. Rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    minimisers = tables.store(_minimisers(docs, window, run), "minimisers")
    shared = minimisers.groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("minimiser")
    lists = minimisers.join(shared, "minimiser").groupBy("doc_id").agg(F.collect_set("minimiser").alias("shared"))
    packed = tables.store(_packed(docs.join(lists, "doc_id"), window, run).withColumn("digest", F.xxhash64("content")), "packed-windows")
    # Stored, so that Spark knows whether it is small enough to send to every task.
    common = packed.groupBy("minimiser").agg(F.sum("windows").alias("n")).filter(F.col("n") > crowded).select("minimiser")
    common = tables.store(common, "crowded-minimisers")
    strings = lambda how: packed.join(common, "minimiser", how).groupBy("minimiser", "content").agg(F.min("doc_id").alias("first"))
    judged = _sorted_windows(strings("left_anti").repartition("minimiser").sortWithinPartitions("minimiser"), window)
    judged = judged.select("minimiser", F.xxhash64("content").alias("digest"), F.octet_length("content").alias("size"), "first", "seen")
    judged = judged.unionByName(_grouped_windows(strings("left_semi"), window))
    places = packed.select("minimiser", "digest", F.octet_length("content").alias("size"), "doc_id", "start", "windows")
    whole = F.array(F.struct(F.col("start"), (F.col("start") + F.col("windows") + window - 1).alias("end")))
    single = F.transform("seen", lambda at: F.struct((F.col("start") + at).alias("start"), (F.col("start") + at + window).alias("end")))
    return (
        places.join(judged, ["minimiser", "digest", "size"])
        .select("doc_id", F.when(F.col("doc_id") > F.col("first"), whole).otherwise(single).cast(f"array<{SPAN}>").alias("spans"))
        .filter(F.size("spans") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The words that stay, joined by single spaces: doc_id, n_words, n_removed, kept."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in words.text_blocks(batches):
            raw, spans = texts.data.tobytes(), texts.rows["spans"].to_pylist()
            out = []
            for i, (low, high) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)):
                found = raw[low:high].split()
                kept = found
                if spans[i]:
                    change = np.zeros(len(found) + 1, np.int64)
                    np.add.at(change, [s["start"] for s in spans[i]], 1)
                    np.add.at(change, [s["end"] for s in spans[i]], -1)
                    kept = [found[j] for j in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                out.append((len(found), len(found) - len(kept), b" ".join(kept).decode()))
            count, removed, kept = zip(*out, strict=True)
            yield pa.record_batch({"doc_id": texts.rows["doc_id"], "n_words": count, "n_removed": removed, "kept": pa.array(kept, pa.string())})

    return (
        docs.select("doc_id", "text").join(passages.select("doc_id", "spans"), "doc_id", "left")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words repeat earlier documents, and a digest of the words that stay."""
    docs = tables.documents(spark, folder)
    kept = without_passages(docs, repeated_passages(docs))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
