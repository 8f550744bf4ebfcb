"""Phrases whose words keep company: frequent runs of words that rarely occur apart.

Every run of up to four words gets a fingerprint from prefix sums of a polynomial
in the keys of its words, so that a run of any length costs two look-ups. Most
runs of a corpus are rare, and a first pass finds out which fingerprints can be
frequent at all: it counts them in hashed buckets. A second pass keeps the
occurrences in buckets that reached the threshold, compares those that share a
fingerprint word by word, and only then spells phrases out to count them.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables, words
from reelstats.operators.topk import top_k_per_group

#: Most words of a phrase, and how often it has to occur.
LONGEST, LEAST = 4, 30
#: A phrase gives way to a longer one around it that has at least this percentage of its occurrences.
COVERED = 80
#: Language of documents that name none.
UNKNOWN = "und"

#: Bytes that end a phrase, and those that end a word.
BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
IN_WORD = ~(BREAKS | np.isin(np.arange(256), [0x09, 0x20]))

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Words looked at together, and fingerprints that a task holds before it sends them on.
WORDS_AT_ONCE, HELD = 1 << 20, 1 << 24
#: Buckets counted together; they travel as one row.
PART = 1 << 16
#: The buckets number a power of two between these. The larger one bounds what is broadcast to 128 MB.
FEWEST_BITS, MOST_BITS = 16, 30


class Run(NamedTuple):
    """Words in order, from one or more texts."""

    row: np.ndarray
    """The text of each word."""
    key: np.ndarray
    room: np.ndarray
    """How many words follow each one before the next break, itself included."""
    spelled: pa.Array
    """The words themselves, each distinct one once: a dictionary array."""
    starts: int
    """Phrases start at this many of the words. The rest only continue them."""

    def fingerprints(self, size: int, salt: np.ndarray, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start, and their fingerprints. ``salt`` tells texts of different languages apart."""
        sums = np.zeros(len(self.key) + 1, np.uint64)
        np.cumsum(self.key * words.powers(_BASE, len(self.key))[: len(self.key)], out=sums[1:])
        at = np.flatnonzero(self.room[: self.starts] >= size)
        value = (sums[at + size] - sums[at]) * words.powers(_INVERSE, len(self.key))[at]
        return at, words.mix(value + salt[self.row[at]] * np.uint64(size)) & np.uint64((1 << 64) - (1 << (64 - width)))


def runs(texts: words.Texts, spell: bool) -> Iterator[Run]:
    """The words of a block of texts with A-Z in lower case, a bounded number at a time."""
    texts = words.lower_ascii(texts)
    found = words.find_words(texts, IN_WORD)
    count = len(found.key)
    breaks = np.cumsum(BREAKS[texts.data], dtype=np.int32)[found.start] if count else np.empty(0, np.int32)
    row = found.row
    first = np.flatnonzero(np.concatenate([[True], (breaks[1:] != breaks[:-1]) | (row[1:] != row[:-1])])) if count else np.empty(0, np.int64)
    length = np.diff(np.append(first, count))
    room = np.minimum(np.repeat(first + length, length) - np.arange(count), LONGEST).astype(np.int8)
    for low in range(0, count, WORDS_AT_ONCE):
        part = slice(low, min(count, low + WORDS_AT_ONCE + LONGEST - 1))
        spelled = None
        if spell:
            start, end = found.start[part], found.end[part]
            data = texts.data[start[0] : end[-1]]
            offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[IN_WORD[data]])]
            spelled = pa.Array.from_buffers(pa.large_binary(), len(start), buffers).dictionary_encode()
        yield Run(row[part], found.key[part], room[part], spelled, min(count - low, WORDS_AT_ONCE))


def _languages(texts: words.Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The languages of a block, the number of each text's language, and a hash of it."""
    lang = texts.rows["lang"].fill_null(UNKNOWN).dictionary_encode()
    hashes = np.array([zlib.crc32(x.encode()) for x in lang.dictionary.to_pylist()], np.uint64)
    code = lang.indices.to_numpy()
    return lang.dictionary, code, words.mix(hashes + np.uint64(1))[code]


def _packed(buckets: list[np.ndarray], least: int) -> pa.RecordBatch:
    """Numbers of buckets in order, without more than ``least`` of the same: a row for each part that has any."""
    bucket = np.concatenate(buckets)
    bucket.sort()
    bucket = np.concatenate([bucket[:least], bucket[least:][bucket[least:] != bucket[:-least]]])
    part = bucket // PART
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    offsets = (np.append(first, len(part)) * 2).astype(np.int32)
    inside = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer((bucket % PART).astype(np.uint16))])
    return pa.record_batch({"part": part[first].astype(np.int32), "buckets": inside})


def frequent_buckets(docs: DataFrame, bits: int, least: int = LEAST, width: int = 64) -> np.ndarray:
    """A bit for each of 2^``bits`` buckets, set if at least ``least`` runs of words fall into it."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for texts in words.text_blocks(batches):
            salt = _languages(texts)[2]
            for run in runs(texts, spell=False):
                found = (run.fingerprints(k, salt, width)[1] for k in range(1, LONGEST + 1))
                held += [(x >> np.uint64(64 - bits)).astype(np.uint32) for x in found]
                size += sum(map(len, held[-LONGEST:]))
                if size >= HELD:
                    yield _packed(held, least)
                    held, size = [], 0
        if size:
            yield _packed(held, least)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, buckets in zip(batch["part"].to_pylist(), batch["buckets"], strict=True):
                more = np.bincount(np.frombuffer(buckets.as_buffer(), np.uint16), minlength=PART)
                counts[part] = np.minimum(counts.get(part, 0) + more, least).astype(np.min_scalar_type(least))
        for part, count in counts.items():
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "full": [np.packbits(count >= least).tobytes()]})

    parts = docs.select("text", "lang").mapInArrow(hashed, "part int, buckets binary").repartition("part").mapInArrow(merged, "part int, full binary")
    full = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts.toLocalIterator():
        full[row["part"] * PART // 8 :][: PART // 8] = np.frombuffer(row["full"], np.uint8)
    return full


def _distinct(run: Run, at: np.ndarray, fingerprint: np.ndarray, size: int, language: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One occurrence of each distinct phrase of ``size`` words that starts at ``at``, and how many there are.

    Occurrences with the same fingerprint are compared with the first of them by
    language and words. Those that differ are gone through again.
    """
    word = run.spelled.indices.to_numpy()
    order = np.argsort(fingerprint, kind="stable")
    at, fingerprint = at[order], fingerprint[order]
    while len(at):
        first = np.flatnonzero(np.concatenate([[True], fingerprint[1:] != fingerprint[:-1]]))
        shown = np.repeat(at[first], np.diff(np.append(first, len(at))))
        same = language[run.row[at]] == language[run.row[shown]]
        for k in range(size):
            same &= word[at + k] == word[shown + k]
        yield at[first], np.add.reduceat(same, first, dtype=np.int64)
        at, fingerprint = at[~same], fingerprint[~same]


def count_phrases(docs: DataFrame, full: np.ndarray, least: int = LEAST, width: int = 64) -> DataFrame:
    """Phrases that occur at least ``least`` times in a language: lang, phrase, size, f, doc_id (the smallest that has it).

    The row of size 0 has the number of all words of the language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(full)
    bits = (len(full) * 8).bit_length() - 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = shared.value
        for texts in words.text_blocks(batches):
            names, language, salt = _languages(texts)
            doc_ids = texts.rows["doc_id"]
            for run in runs(texts, spell=True):
                total = np.bincount(language[run.row[: run.starts]], minlength=len(names))
                yield pa.record_batch({
                    "lang": names, "phrase": [""] * len(names), "size": np.zeros(len(names), np.int32), "f": total.astype(np.int64),
                    "doc_id": pa.nulls(len(names), pa.int64()),
                })
                spelled = run.spelled.dictionary.cast(pa.large_string())
                for size in range(1, LONGEST + 1):
                    at, fingerprint = run.fingerprints(size, salt, width)
                    bucket = (fingerprint >> np.uint64(64 - bits)).astype(np.int64)
                    kept = (full[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8)) & 1 != 0
                    for shown, count in _distinct(run, at[kept], fingerprint[kept], size, language):
                        parts = [spelled.take(run.spelled.indices.take(pa.array(shown + k))) for k in range(size)]
                        yield pa.record_batch({
                            "lang": names.take(pa.array(language[run.row[shown]])),
                            "phrase": pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                            "size": np.full(len(shown), size, np.int32),
                            "f": count,
                            "doc_id": doc_ids.take(pa.array(run.row[shown])),
                        })

    found = docs.select("doc_id", "text", "lang").mapInArrow(counted, "lang string, phrase string, size int, f long, doc_id long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"), F.min("doc_id").alias("doc_id")).filter(
        (F.col("f") >= least) | (F.col("size") == 0)
    )


def score_phrases(counts: DataFrame) -> DataFrame:
    """How firmly the phrases of two words or more hold together: lang, phrase, a, l, r, score, doc_id.

    A phrase is cut in two where that gives the lowest score, the first such place
    if there are several: ``a`` counts the phrase, ``l`` and ``r`` its parts, and the
    score is 2,000,000 a / (l + r), rounded down. A million means that neither part
    occurs without the other. Phrases that mostly occur within a longer one are left out.
    """
    split = F.split("phrase", " ")
    several = counts.filter("size >= 2").select("lang", "phrase", "size", F.col("f").alias("a"), "doc_id", split.alias("w"))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "doc_id", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    known = lambda text, f: counts.filter("size > 0").select("lang", F.col("phrase").alias(text), F.col("f").alias(f))
    score = F.expr("CAST(CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r) AS LONG)")
    scored = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "doc_id").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "explode(flatten(transform(sequence(2, size - 1), m ->"
        " transform(sequence(1, size - m + 1), i -> array_join(slice(w, i, m), ' ')))))"
    )
    around = several.filter("size >= 3").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return lowest.join(around, ["lang", "phrase"], "left").filter(F.expr(f"longer IS NULL OR 100 * longer < {COVERED} * a")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "doc_id"
    )


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Count the phrases of ``docs`` (doc_id, text, lang) as ``count_phrases`` does, in two passes over the texts.

    Null texts are empty, and texts without a language share one. Repeated rows
    count each time. There are about as many buckets as there are sixteenths of
    the bytes of text, so that few of them fill up by chance. From some 20 GB of
    text on the buckets fill, and the second pass sends more phrases on that turn
    out to be rare; the result is the same.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(FEWEST_BITS, (size // 16).bit_length()))
    return tables.store(count_phrases(docs, frequent_buckets(docs, bits, least), least), "phrase-counts")


def mine_phrases(spark: SparkSession, folder: str, most: int = 2000) -> DataFrame:
    """The phrases of the documents that hold together best, ranked from 1 in each language."""
    counts = frequent_phrases(tables.documents(spark, folder))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    best = top_k_per_group(score_phrases(counts), ["lang"], order, most, salt_key="phrase")
    totals = counts.filter("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select(
        "lang", (F.col("rank") + 1).cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "doc_id"
    )
