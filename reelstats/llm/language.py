"""Language identification by the chance of a text over all ways to cut its words into pieces.

The pieces are those of a public subword vocabulary. Each language has its own
piece probabilities, counted in labelled texts. The probability of a word is the
sum over all segmentations into pieces, found with the forward algorithm; words
are independent, so a text's log probability is the sum over its words.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables, words

VOCABULARY_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
SAMPLE = 2000
"""Labelled documents a language, at most, that the probabilities are counted in."""
UNSEEN = 0.01
"""Share of the probability that all pieces get alike, seen in a language or not, and so do bytes that are no piece."""
CELLS = 1 << 19
"""Letters of words that are looked at together."""
WORD_START = "▁"

_byte = np.arange(256)
_LETTERS = ((_byte >= 0x61) & (_byte <= 0x7A)) | (_byte >= 0x80)
_VALUE = words.mix((_byte + 1).astype(np.uint64))


def clean(word: bytes) -> bytes:
    """The letters of a word in lower case, a space before them; empty if it has none."""
    if word.isascii():
        return b" " + word
    letters = "".join(c for c in word.decode() if c.isalpha()).lower()
    return b" " + letters.encode() if letters else b""


def following(key: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Keys of byte strings with one more byte in front."""
    return (key + value) * np.uint64(0x9E3779B97F4A7C15)


def piece_key(piece: bytes) -> int:
    key = np.zeros(1, np.uint64)
    for byte in reversed(piece):
        key = following(key, _VALUE[byte])
    return int(words.mix(key)[0])


@dataclass(frozen=True)
class Model:
    languages: list[str]
    keys: np.ndarray
    """Keys of the pieces, sorted."""
    chances: np.ndarray
    """The probability of each piece (row) in each language (column); the last row is for other single bytes."""

    longest: int
    """Bytes of the longest piece."""

    def word_scores(self, cleaned: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language, summed over its segmentations."""
        scores = np.zeros((len(cleaned), len(self.languages)))
        order = sorted((i for i, w in enumerate(cleaned) if w), key=lambda i: -len(cleaned[i]))
        low = 0
        while low < len(order):
            some = order[low : low + max(1, CELLS // len(cleaned[order[low]]))]
            scores[some] = self._forward([cleaned[i] for i in some])
            low += len(some)
        return scores

    def _pieces(self, letters: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """All places where pieces stand in words, by their end and then by word: end, word, bytes and number of the piece."""
        found = []
        key, value = np.zeros(letters.shape, np.uint64), _VALUE[letters]
        for size in range(1, min(self.longest, letters.shape[1]) + 1):
            key = following(key[:, size > 1 :], value[:, : letters.shape[1] - size + 1])
            mixed = words.mix(key)
            at = np.searchsorted(self.keys, mixed)
            at[at == len(self.keys)] = 0
            hit = self.keys[at] == mixed
            if size == 1:
                at[~hit] = len(self.keys)
                hit[:] = True
            word, start = np.nonzero(hit & (np.arange(size, letters.shape[1] + 1) <= length[:, None]))
            found.append((start + size, word, np.full(len(word), size), at[word, start]))
        found = [np.concatenate(x) for x in zip(*found, strict=True)]
        order = np.argsort(found[0] * len(letters) + found[1], kind="stable")
        return tuple(x[order] for x in found)

    def _forward(self, ordered: list[bytes]) -> np.ndarray:
        """The same for words that are ordered from the longest on, none of them empty."""
        length = np.array([len(w) for w in ordered])
        letters = np.frombuffer(b"".join(w.ljust(length[0], b"\0") for w in ordered), np.uint8).reshape(len(ordered), length[0])
        ends, word, size, piece = self._pieces(letters, length)
        # Sums up to each of the last places only, as no piece reaches further back. So that they don't vanish in
        # long words, each byte is weighed up by a constant, and the sums are scaled now and then.
        boost, ring = 64.0, self.longest + 1
        sums = np.zeros((ring, len(ordered), len(self.languages)))
        sums[0] = 1
        scale = -np.log(boost) * length[:, None] * np.ones(len(self.languages))
        total = np.zeros_like(scale)
        weight = boost ** np.arange(ring)
        # Each word has a piece of one byte at every place, so its pieces there are never none.
        first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (ends[1:] != ends[:-1])]))
        part_of, first_of = (np.searchsorted(x, np.arange(1, length[0] + 2)) for x in (ends, ends[first]))
        for end in range(1, length[0] + 1):
            low, high = part_of[end - 1 : end + 1]
            term = sums[(end - size[low:high]) % ring, word[low:high]] * self.chances[piece[low:high]] * weight[size[low:high], None]
            now = np.add.reduceat(term, first[first_of[end - 1] : first_of[end]] - low)
            n = len(now)
            sums[end % ring, :n] = now
            if end == length[n - 1]:
                ended = slice(np.searchsorted(-length, -end), n)
                total[ended] = np.log(now[ended]) + scale[ended]
            if end % 16 == 0:
                sums[:, :n] /= now
                scale[:n] += np.log(now)
        return total


def train(docs: DataFrame, vocabulary: str, sample: int = SAMPLE) -> Model:
    """Count pieces by language in at most ``sample`` documents (doc_id, text, lang) of each language."""
    from sentencepiece import SentencePieceProcessor

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_file=vocabulary)
        for texts in words.text_blocks(batches):
            langs = np.array(texts.rows["lang"].to_pylist(), object)
            found = words.find_words(words.lower_ascii(texts), _LETTERS)
            for lang in set(langs):
                own = np.flatnonzero((langs == lang)[found.row])
                keys, first, times = np.unique(found.key[own], return_index=True, return_counts=True)
                cleaned = [clean(w).decode().strip() for w in words.spell(words.lower_ascii(texts), found, own[first])]
                ids = processor.encode(cleaned, num_threads=1)
                total = np.bincount([i for x in ids for i in x], np.repeat(times, [len(x) for x in ids]), processor.vocab_size())
                pieces = np.flatnonzero(total)
                yield pa.record_batch({"lang": pa.array([lang] * len(pieces), pa.string()), "piece": pieces, "n": total[pieces].astype(np.int64)})

    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, sample / n))), F.col("lang")) if sizes else F.lit(0)
    some = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    counted = some.select("text", "lang").mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()

    processor = SentencePieceProcessor(model_file=vocabulary)
    languages = sorted(sizes)
    counts = np.zeros((processor.vocab_size(), len(languages)))
    np.add.at(counts, (counted["piece"].to_numpy(np.int64), np.searchsorted(languages, counted["lang"].to_numpy(str)) if languages else []), counted["n"])
    spelled = [processor.id_to_piece(i).replace(WORD_START, " ").encode() for i in range(processor.vocab_size())]
    usable = [
        i for i, piece in enumerate(spelled)
        if piece and not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))
    ]
    alike = UNSEEN / (len(usable) + 256)
    chances = (1 - UNSEEN) * counts[usable] / np.maximum(counts[usable].sum(0), 1) + alike
    keys = np.array([piece_key(spelled[i]) for i in usable], np.uint64)
    order = np.argsort(keys)
    longest = max(len(spelled[i]) for i in usable)
    return Model(languages, keys[order], np.vstack([chances[order], np.full(len(languages), alike)]), longest)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The likeliest language of each text and its posterior probability: doc_id, lang_pred, score.

    A text that is null or has no letter gets the language "und" and score 0,
    as does every text if the model knows no language.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = len(model.languages)
        known = words.Known(languages + 1)
        names = np.array([*model.languages, UNKNOWN], object)
        for texts in words.text_blocks(batches):
            texts = words.lower_ascii(texts)
            found = words.find_words(texts, _LETTERS)
            keys, first, back = np.unique(found.key, return_index=True, return_inverse=True)
            new = known.new(keys)
            cleaned = [clean(w) for w in words.spell(texts, found, first[new])]
            known.add(keys[new], np.column_stack([model.word_scores(cleaned), [bool(w) for w in cleaned]]))
            values = known.of(keys)[back]
            rows = len(texts.offsets) - 1
            total = np.stack([np.bincount(found.row, values[:, i], rows) for i in range(languages + 1)], axis=1).astype(float)
            likely = np.exp(total[:, :-1] - total[:, :-1].max(1, initial=-np.inf, keepdims=True)) if languages else total[:, :0]
            some = (total[:, -1] > 0) & (languages > 0)
            best = np.where(some, likely.argmax(1), languages) if languages else np.full(rows, 0)
            score = np.where(some, 1 / np.maximum(likely.sum(1), 1), 0.0)
            yield pa.record_batch({"doc_id": texts.rows["doc_id"], "lang_pred": pa.array(names[best], pa.string()), "score": score})

    return docs.select("doc_id", "text").mapInArrow(identified, "doc_id long, lang_pred string, score double")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is held out of the training."""
    docs = tables.documents(spark, folder)
    held_out = tables.id_remainder(F.col("doc_id"), 4) == 2
    model = train(docs.filter(~held_out), vocabulary_path())
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
