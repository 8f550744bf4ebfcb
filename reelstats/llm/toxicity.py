"""Toxicity classifier on subword embeddings.

A word is the mean of vectors for itself and its character n-grams, a text the
mean over its words, and a linear softmax on that mean gives the probability of
each class. Vectors and softmax are trained together. A misspelled word shares
most n-grams with the word it stands for, and so most of its vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm import tables, words

TOXIC_AT = 0.3


@dataclass(frozen=True)
class Settings:
    toxic: int = 1500
    clean: int = 2500
    """Labelled documents of either class, at most, that the model is fitted to."""
    characters: int = 20_000_000
    """The sample of a class ends with the text that brings it to this length, so that it fits into one task."""
    buckets: int = 1 << 17
    sizes: tuple[int, ...] = (3, 4, 5)
    """Lengths of the n-grams in bytes. A word's edges count as a byte each."""
    dimensions: int = 4
    epochs: int = 10
    batch: int = 128
    rate: float = 0.1
    blank_words: int = 20
    """Words without a vector that every text's mean includes, so that a few odd words alone decide little."""
    decay: float = 0.02
    """Pull of the vectors towards zero."""
    least_texts: int = 3
    """Buckets that fewer texts of the sample use stay at zero."""


def subwords(spelled: list[bytes], settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words laid end to end, and the word that each belongs to."""
    data = np.frombuffer(b" " + b" ".join(spelled) + b" ", np.uint8)
    length = np.array([len(w) for w in spelled], np.int64)
    start = np.cumsum(length + 1) - length - 1
    value = words.mix((np.arange(256) + 1).astype(np.uint64))[data]
    owner = np.repeat(np.arange(len(spelled)), length + 1)
    stop = (start + length + 2)[owner]
    buckets, owners = [], []
    for size in settings.sizes:
        keys = words.window_keys(value, size)
        inside = np.flatnonzero(np.arange(len(keys)) + size <= stop[: len(keys)])
        buckets.append(keys[inside] + np.uint64(size))
        owners.append(owner[inside])
    texts = words.Texts(None, data, np.array([0, len(data)]))
    buckets.append(words.find_words(texts).key)
    owners.append(np.arange(len(spelled)))
    return (np.concatenate(buckets) % np.uint64(settings.buckets)).astype(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class Model:
    """``weights`` is each bucket's vector times the softmax's weights: its part in the score of the toxic class."""

    weights: np.ndarray
    bias: float
    settings: Settings

    def of_words(self, spelled: list[bytes]) -> np.ndarray:
        bucket, owner = subwords(spelled, self.settings)
        return np.bincount(owner, self.weights[bucket], len(spelled)) / np.bincount(owner, minlength=len(spelled))


def _features(texts: words.Texts, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its buckets and their shares in its mean."""
    texts = words.lower_ascii(texts)
    found = words.find_words(texts, words.ALPHANUMERIC)
    for low, high in zip(found.first[:-1], found.first[1:], strict=True):
        if low == high:
            yield np.empty(0, np.int32), np.empty(0, np.float32)
            continue
        bucket, owner = subwords(words.spell(texts, found, np.arange(low, high)), settings)
        share = 1 / np.bincount(owner)[owner] / (high - low + settings.blank_words)
        bucket, back = np.unique(bucket, return_inverse=True)
        yield bucket.astype(np.int32), np.bincount(back, share).astype(np.float32)


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weights: np.ndarray, settings: Settings) -> Model:
    """Train by gradient descent with adaptive steps. ``weights`` tells how many documents a text stands for."""
    random = np.random.default_rng(1)
    used = np.bincount(np.concatenate([b for b, _ in features]), minlength=settings.buckets) >= settings.least_texts
    number = (np.cumsum(used) - 1).astype(np.int32)
    features = [(number[b[used[b]]], s[used[b]]) for b, s in features]
    vectors = random.normal(0, 0.1, (int(used.sum()), settings.dimensions))
    linear, bias = random.normal(0, 1, (settings.dimensions, 2)), np.zeros(2)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, linear, bias)]
    step = 0
    for epoch in range(settings.epochs):
        order = random.permutation(len(features))
        for low in range(0, len(order), settings.batch):
            chosen = order[low : low + settings.batch]
            bucket = np.concatenate([features[i][0] for i in chosen])
            share = np.concatenate([features[i][1] for i in chosen]) * SCALE
            text = np.repeat(np.arange(len(chosen)), [len(features[i][0]) for i in chosen])
            mean = np.stack([np.bincount(text, share * vectors[bucket, k], len(chosen)) for k in range(settings.dimensions)], 1)
            logits = mean @ linear + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - np.eye(2)[labels[chosen]]) * weights[chosen, None] / weights[chosen].sum()
            back = error @ linear.T
            slopes = (
                np.stack([np.bincount(bucket, share * back[text, k], len(vectors)) for k in range(settings.dimensions)], 1),
                mean.T @ error,
                error.sum(0),
            )
            step += 1
            rate = settings.rate * (1 - epoch / settings.epochs)
            for x, slope, (first, second) in zip((vectors, linear, bias), slopes, state, strict=True):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                x *= 1 - rate * settings.decay
                x -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    total = np.zeros(settings.buckets)
    total[used] = vectors @ (linear[:, 1] - linear[:, 0]) * SCALE
    return Model(total, float(bias[1] - bias[0]), settings)


#: Toxic words are a small part of a text, so the mean is scaled up before the softmax.
SCALE = 30.0


def sample(marked: DataFrame, settings: Settings) -> DataFrame:
    """A bounded sample of each class of ``marked`` (doc_id, toxic, size), in an order that has nothing to do with the texts."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    some = [
        marked.filter(F.col("toxic") == kind).orderBy(*order).limit(most)
        for kind, most in enumerate((settings.clean, settings.toxic))
    ]
    before = Window.partitionBy("toxic").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("size").over(before), F.lit(0))
    return some[0].unionByName(some[1]).withColumn("before", total).filter(F.col("before") < settings.characters).select("doc_id", "toxic")


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit the model to a sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Long texts are as likely to be in the sample as others, and used whole. One
    task trains on the sample, and only the weights come to the driver. Without
    labelled texts of both classes, every text gets the class that there is, or 0.
    """
    marked = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    marked = tables.store(marked.join(docs.filter("text IS NOT NULL").select("doc_id", F.length("text").alias("size")), "doc_id"), "labelled-texts")
    sizes = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(settings.buckets), 30.0 if 1 in sizes else -30.0, settings)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in words.text_blocks(batches):
            bucket, share = zip(*_features(texts, settings), strict=True)
            yield pa.record_batch({
                "doc_id": texts.rows["doc_id"], "toxic": texts.rows["toxic"],
                "bucket": pa.array(bucket, pa.list_(pa.int32())), "share": pa.array(share, pa.list_(pa.float32())),
            })

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, marks = [], []
        for batch in batches:
            marks += batch["toxic"].to_pylist()
            ends = np.cumsum(batch["bucket"].value_lengths().to_numpy())[:-1]
            features += zip(*(np.split(batch[name].flatten().to_numpy(), ends) for name in ("bucket", "share")), strict=True)
        if marks:
            marks = np.array(marks)
            stands_for = np.array([sizes[0], sizes[1]]) / np.bincount(marks, minlength=2)
            model = fit(features, marks, stands_for[marks], settings)
            yield pa.record_batch({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample(marked, settings)), "doc_id").select("doc_id", "toxic", "text")
    found = chosen.mapInArrow(extract, "doc_id long, toxic int, bucket array<int>, share array<float>")
    row = found.repartition(1).sortWithinPartitions("doc_id", "toxic").mapInArrow(fitted, "weights binary, bias double").first()
    return Model(np.frombuffer(row["weights"]), row["bias"], settings)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The probability that each text is toxic: doc_id, score. An empty or null text gets that of no words at all."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.Known(1)
        for texts in words.text_blocks(batches):
            texts = words.lower_ascii(texts)
            found = words.find_words(texts, words.ALPHANUMERIC)
            keys, first, back = np.unique(found.key, return_index=True, return_inverse=True)
            new = known.new(keys)
            if new.any():
                known.add(keys[new], model.of_words(words.spell(texts, found, first[new]))[:, None])
            rows = len(texts.offsets) - 1
            total = np.bincount(found.row, known.of(keys)[back, 0], rows) / (found.counts + model.settings.blank_words)
            yield pa.record_batch({"doc_id": texts.rows["doc_id"], "score": 1 / (1 + np.exp(-np.clip(total + model.bias, -50, 50)))})

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the documents are held out of the training."""
    held_out = tables.id_remainder(F.col("doc_id"), 4) == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = tables.documents(spark, folder)
    return score(docs, train(docs, labels.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted")
    )
