"""Class-based bigram language model: words grouped into classes by exchange clustering.

A text's probability is the product, over its words and one end mark, of the
chance of the word's class after the previous class and of the word within its
class. Every word of the training texts is counted and gets a class of its own
choice. The most frequent words are exchanged between classes until these settle,
together with groups of words that share their last three bytes. Every other word
then joins the class whose neighbours are most like its own. An unseen word has
the class of its ending.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables, words

END_KEY = np.int64(0x5E4DE4D5E4DE4D)
ENDINGS = 2048


@dataclass(frozen=True)
class Settings:
    """Sizes that bound the model, whatever the size of the corpus."""

    clustered_words: int = 4096
    """Most frequent words, which shape the classes that all others join."""
    counted_words: int = 131_072
    """Most frequent words whose counts and classes travel to every task; those of the others are joined."""
    context_words: int = 64
    """Most frequent units that the clustered words are told apart by."""
    classes: int = 64
    sweeps: int = 20
    prior: float = 20.0
    """Weight of the overall class frequencies in the class transitions."""


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words, sorted by key. Units are what gets a class: 0 the end mark, then words, then endings."""

    keys: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    clustered: int
    end_count: int

    def units_of(self, texts: words.Texts, found: words.Words) -> tuple[np.ndarray, np.ndarray]:
        """The unit of each word, and its place among the frequent words or -1."""
        keys = words.signed(found.key)
        place = np.searchsorted(self.keys, keys)
        place[place == len(self.keys)] = 0
        place = np.where(self.keys[place] == keys, place, -1) if len(self.keys) else np.full(len(keys), -1)
        units = self.units[place] if len(self.keys) else np.full(len(keys), -1)
        return np.where((place >= 0) & (units >= 0), units, 1 + self.clustered + endings(texts, found)), place


def endings(texts: words.Texts, found: words.Words) -> np.ndarray:
    """A number below ENDINGS for the last three bytes of each word."""
    value = np.zeros(len(found.end), np.uint64)
    for back in (1, 2, 3):
        byte = texts.data[np.maximum(found.end - back, found.start)]
        value = value * np.uint64(257) + np.where(found.end - back >= found.start, byte, 0).astype(np.uint64)
    return (words.mix(value) % np.uint64(ENDINGS)).astype(np.int64)


def with_ends(units: np.ndarray, found: words.Words) -> np.ndarray:
    """The units of all texts of a block in order, an end mark (unit 0) behind each text."""
    return np.insert(units, found.first[1:], 0)


def _total(keys: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kept, first, back = np.unique(keys, return_index=True, return_inverse=True)
    return kept, first, np.bincount(back, *more, minlength=len(kept)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """Count each word (A-Z in lower case) of the column ``text``, and the end marks: word, ending, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3

        def batch(keys, ends, n):
            return pa.record_batch({"word": keys, "ending": ends, "n": n})

        texts_seen = 0
        for texts in words.text_blocks(batches):
            texts = words.lower_ascii(texts)
            found = words.find_words(texts)
            keys, first, n = _total(words.signed(found.key))
            kept = [np.concatenate(x) for x in zip(kept, (keys, endings(texts, found)[first], n), strict=True)]
            texts_seen += len(texts.offsets) - 1
            if len(kept[0]) > 1_000_000:
                keys, first, n = _total(kept[0], kept[2])
                kept = [keys, kept[1][first], n]
                if len(keys) > 500_000:
                    yield batch(*kept)
                    kept = [np.empty(0, np.int64)] * 3
        keys, first, n = _total(kept[0], kept[2])
        yield batch(keys, kept[1][first], n)
        yield batch(np.array([END_KEY]), np.array([-1]), np.array([texts_seen]))

    return (
        docs.select("text")
        .mapInArrow(count, "word long, ending long, n long")
        .groupBy("word", "ending")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )


def frequent_words(counts: DataFrame, settings: Settings) -> Vocabulary:
    top = (
        counts.filter(F.col("word") != F.lit(int(END_KEY)))
        .orderBy(F.desc("n"), "word")
        .limit(settings.counted_words)
        .select("word", "n")
        .toArrow()
    )
    end = counts.filter(F.col("word") == F.lit(int(END_KEY))).agg(F.sum("n")).first()[0]
    keys, n = top["word"].to_numpy(), top["n"].to_numpy()
    clustered = min(settings.clustered_words, len(keys))
    units = np.where(np.arange(len(keys)) < clustered, np.arange(len(keys)) + 1, -1)
    order = np.argsort(keys)
    return Vocabulary(keys[order], n[order], units[order], clustered, end or 0)


def count_pairs(docs: DataFrame, vocabulary: Vocabulary, of_first: np.ndarray, of_second: np.ndarray) -> np.ndarray:
    """Count neighbouring units as a matrix of the groups that the two arrays give them; -1 leaves a unit out."""
    shape = (int(of_first.max()) + 1, int(of_second.max()) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[0] * shape[1], np.int64)
        for texts in words.text_blocks(batches):
            texts = words.lower_ascii(texts)
            found = words.find_words(texts)
            units = with_ends(vocabulary.units_of(texts, found)[0], found)
            first, second = of_first[np.concatenate([[0], units[:-1]])], of_second[units]
            cells = (first * shape[1] + second)[(first >= 0) & (second >= 0)]
            if len(cells):
                total += np.bincount(cells, minlength=len(total))
        cells = np.flatnonzero(total)
        for low in range(0, len(cells), 100_000):
            part = cells[low : low + 100_000]
            yield pa.record_batch({"cell": part, "n": total[part]})

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(shape[0] * shape[1])
    matrix[found["cell"].to_numpy()] = found["n"].to_numpy()
    return matrix.reshape(shape)


def _likeness(near: np.ndarray, classes: np.ndarray, settings: Settings) -> np.ndarray:
    """Log chance of each neighbour's class (column) beside a class (row); ``near`` counts them for each unit."""
    overall = near.sum(0) + 1
    chance = np.eye(settings.classes)[classes].T @ near + settings.prior * overall / overall.sum()
    return np.log(chance / chance.sum(1, keepdims=True))


def _gain(near: list[np.ndarray], likeness: list[np.ndarray]) -> np.ndarray:
    """How well each row of neighbours, those before and those after, suits each class. Class 0 is the end mark's."""
    gain = sum(side @ like.T for side, like in zip(near, likeness, strict=True))
    gain[:, 0] = -np.inf
    return gain


def exchange(
    before: np.ndarray, after: np.ndarray, contexts: np.ndarray, counts: np.ndarray, settings: Settings
) -> np.ndarray:
    """Move units between classes while that raises the likelihood of their neighbours' classes.

    ``before`` and ``after`` count, for each unit, the context units on either
    side. Half of the units move at a time, so that two units can't swap places
    for ever. The end mark keeps class 0 to itself.
    """
    rank = np.argsort(np.argsort(-counts, kind="stable"), kind="stable")
    classes = 1 + rank % (settings.classes - 1)
    classes[0] = 0
    for sweep in range(2 * settings.sweeps):
        of_context = np.eye(settings.classes)[classes[contexts]]
        near = [before @ of_context, after @ of_context]
        gain = _gain(near, [_likeness(side, classes, settings) for side in near])
        moved = np.where(np.arange(len(classes)) % 2 == sweep % 2, gain.argmax(1), classes)
        moved = np.where(gain[np.arange(len(classes)), moved] > gain[np.arange(len(classes)), classes], moved, classes)
        moved[0] = 0
        if sweep % 2 and (moved == classes).all():
            break
        classes = moved
    return classes


def choose_classes(
    docs: DataFrame, vocabulary: Vocabulary, classes: np.ndarray, likeness: list[np.ndarray], settings: Settings
) -> DataFrame:
    """Every word outside the clustered ones, with the class that suits all its neighbours best: word, n, class.

    Neighbours count by their class in ``classes``, those outside the clustered
    words by that of their ending. No such word is frequent enough to burden the
    task that adds up its neighbours.
    """
    size = settings.classes

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in words.text_blocks(batches):
            texts = words.lower_ascii(texts)
            found = words.find_words(texts)
            units = vocabulary.units_of(texts, found)[0]
            around = np.concatenate([[0], classes[with_ends(units, found)]])
            other = np.flatnonzero(units > vocabulary.clustered)
            at = other + found.row[other]
            near = around[at] * size + around[at + 2]
            yield pa.record_batch({"word": words.signed(found.key[other]), "near": near.astype(np.int32)})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["near"]
            near, n = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            sides = [
                np.bincount(row * size + side, n, len(lists) * size).reshape(-1, size) for side in (near // size, near % size)
            ]
            yield pa.record_batch({
                "word": batch["word"],
                "n": sides[0].sum(1).astype(np.int64),
                "class": _gain(sides, likeness).argmax(1).astype(np.int32),
            })

    return (
        docs.select("text").mapInArrow(neighbours, "word long, near int")
        .repartition("word")
        .groupBy("word", "near").agg(F.count("*").alias("n"))
        .groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("near"))
        .mapInArrow(choose, "word long, n long, class int")
    )


@dataclass(frozen=True)
class Model:
    vocabulary: Vocabulary
    classes: np.ndarray
    """Class of each unit: the end mark, the words of the vocabulary by key, and the endings."""
    step: np.ndarray
    """log10 chance of a class (column) after a class (row), less log10 of the occurrences in that class."""
    tokens: int
    distinct: int


def train(docs: DataFrame, counts: DataFrame, settings: Settings = Settings()) -> tuple[Model, DataFrame]:
    """Fit the model to the column ``text``; ``counts`` is what count_words gives for the same rows.

    Also returns the words outside the most frequent ones with their counts and classes: word, n, class.
    """
    vocabulary = frequent_words(counts, settings)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    single = 1 + vocabulary.clustered
    units = np.zeros(single + ENDINGS)
    units[0] = vocabulary.end_count
    own = vocabulary.units >= 0
    units[vocabulary.units[own]] = vocabulary.counts[own]
    apart = docs.sparkSession.createDataFrame([(int(k),) for k in vocabulary.keys[own]], "word long")
    rare = (
        counts.filter("ending >= 0").join(apart, "word", "left_anti").groupBy("ending").agg(F.sum("n").alias("n")).toPandas()
    )
    units[single + rare["ending"].to_numpy(np.int64)] = rare["n"]

    contexts = np.sort(np.argsort(-units, kind="stable")[: settings.context_words])
    context = np.full(len(units), -1)
    context[contexts] = np.arange(len(contexts))
    every = np.arange(len(units))
    after = count_pairs(docs, vocabulary, every, context)
    before = count_pairs(docs, vocabulary, context, every).T
    classes = exchange(before, after, contexts, units, settings)

    def count_steps(vocabulary: Vocabulary, classes: np.ndarray) -> np.ndarray:
        pairs = count_pairs(docs, vocabulary, classes, classes)
        return np.pad(pairs, [(0, settings.classes - n) for n in pairs.shape])

    steps = count_steps(vocabulary, classes)
    each = np.arange(settings.classes)
    likeness = [_likeness(side, each, settings) for side in (steps.T, steps)]
    chosen = tables.store(choose_classes(docs, vocabulary, classes, likeness, settings), "word-classes")

    # From here on every word of the vocabulary is a unit.
    frequent = docs.sparkSession.createDataFrame(pa.table({"word": vocabulary.keys[~own]}))
    found = chosen.join(F.broadcast(frequent), "word").select("word", "class").toArrow()
    of_word = np.zeros(len(vocabulary.keys), np.int64)
    of_word[own] = classes[vocabulary.units[own]]
    of_word[np.searchsorted(vocabulary.keys, found["word"].to_numpy())] = found["class"].to_numpy()
    of_ending = classes[single:]
    vocabulary = replace(vocabulary, units=1 + np.arange(len(of_word)), clustered=len(of_word))
    classes = np.concatenate([[0], of_word, of_ending])

    members = np.bincount(of_ending, minlength=settings.classes) * 0.5
    members[0] += vocabulary.end_count + 0.5
    members += np.bincount(of_word[own], vocabulary.counts[own] + 0.5, settings.classes)
    for number, n in chosen.groupBy("class").agg(F.sum(F.col("n") + 0.5)).collect():
        members[number] += n
    members = np.maximum(members, 1e-9)  # a class may have become empty
    chance = count_steps(vocabulary, classes) + settings.prior * members / members.sum()
    step = np.log10(chance / chance.sum(1, keepdims=True)) - np.log10(members)
    return Model(vocabulary, classes, step, int(tokens), int(distinct)), chosen


def score(docs: DataFrame, chosen: DataFrame, model: Model) -> DataFrame:
    """Score every text: doc_id, n_tokens, n_known, base_score, score.

    ``chosen`` and ``model`` are what train gives. ``base_score`` is the log10
    probability under single-word frequencies, ``score`` that of the class model.
    A null text is empty and has the end mark only. Every row counts on its own,
    repeated ids included.
    """
    vocabulary = model.vocabulary
    size = len(model.step)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.log10(vocabulary.counts + 0.5)
        for texts in words.text_blocks(batches):
            texts = words.lower_ascii(texts)
            found = words.find_words(texts)
            units, place = vocabulary.units_of(texts, found)
            rows = len(texts.offsets) - 1
            frequent = place >= 0
            own = np.where(frequent, weight[place], 0) if len(weight) else np.zeros(len(place))
            classes = model.classes[with_ends(units, found)]
            steps = np.concatenate([[0], classes[:-1]]) * size + classes
            joined = np.insert(~frequent, found.first[1:], False)
            of_row = np.repeat(np.arange(rows), found.counts + 1)
            rest = np.concatenate([[0], np.cumsum(~frequent)])[found.first]
            rare = pa.StructArray.from_arrays([words.signed(found.key[~frequent]), steps[joined].astype(np.int32)], ["word", "step"])
            yield pa.record_batch({
                "doc_id": texts.rows["doc_id"],
                "n_tokens": found.counts + 1,
                "known": np.bincount(found.row, frequent, rows).astype(np.int64) + (vocabulary.end_count > 0),
                "words": np.bincount(found.row, own, rows) + np.log10(vocabulary.end_count + 0.5),
                "steps": np.bincount(of_row, np.where(joined, 0, model.step.ravel()[steps]), rows),
                "rare": pa.ListArray.from_arrays(rest.astype(np.int32), rare),
            })

    schema = "doc_id long, n_tokens long, known long, words double, steps double, rare array<struct<word long, step int>>"
    numbered = docs.select("doc_id", "text").mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id())
    seen = tables.store(numbered, "brown-scores")
    # A constant that Spark works out once; a word that training lacks keeps the class of its ending.
    chances = F.split(F.lit(",".join(map(repr, model.step.ravel().tolist()))), ",").cast("array<double>")
    step = F.coalesce(F.col("step") - F.col("step") % size + F.col("class"), F.col("step"))
    rare = (
        seen.select("row", F.inline("rare"))
        .join(chosen, "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_words"),
            F.sum(F.get(chances, step)).alias("rare_steps"),
        )
    )
    share = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    of_words = F.col("words") + F.coalesce("rare_words", F.lit(0.0))
    return seen.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (of_words - F.col("n_tokens") * share).alias("base_score"),
        (of_words + F.col("steps") + F.coalesce("rare_steps", F.lit(0.0))).alias("score"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learned from four fifths of them.

    One fifth, chosen by the id, is held out of the training, so that its
    scores show how well the model foresees new text.
    """
    docs = tables.documents(spark, folder)
    learned = docs.filter(tables.id_remainder(F.col("doc_id"), 5) != 1)
    counts = tables.store(count_words(learned), "word-counts")
    model, chosen = train(learned, counts)
    return score(docs, chosen, model).select(
        "doc_id",
        (tables.id_remainder(F.col("doc_id"), 5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).alias("train_tokens"),
        "base_score",
        "score",
        (F.col("score") / F.col("n_tokens") * -float(np.log2(10))).alias("bits_per_token"),
    )
