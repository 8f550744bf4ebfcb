"""Packing tokenized documents into training windows of several lengths.

Every document becomes token ids and an end id. Parts that fill the longest
window on their own are cut off first. What is left of a document goes to the
tier of the shortest window that holds it. Each tier is packed from the longest
down: a window opens with one document of its tier, its gap takes the longest
documents of the same or shorter tiers that fit, and a cut piece fills the last
tokens. Windows are powers of two and full, so nothing is padded.

Windows of one length are grouped into steps that hold equally many tokens: a
step has twice as many windows of half the length.
"""

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables, words

WINDOWS = (2048, 1024, 512, 256)
STEP_TOKENS = 64 * 2048
END_ID = 1
VOCABULARY_FILE = "word_bpe_49k.json"
CACHED_PIECES = 2_000_000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window int, step_id long"
)

_byte = np.arange(256)
#: 0 white space, 1 letters, 2 other ASCII.
_KIND = np.where(
    ~words.NOT_SPACE, 0, np.where(((_byte | 32) >= 0x61) & ((_byte | 32) <= 0x7A) & (_byte < 128) | (_byte >= 128), 1, 2)
).astype(np.uint8)
#: Bytes that can change how their neighbours are split: apostrophes and all letters but Latin-1 ones.
_ODD = (_byte == 0x27) | ((_byte >= 0xC0) & (_byte != 0xC3))


class WordTokenizer:
    """Token ids of whole texts, each distinct piece of text being tokenized once.

    The tokenizer never joins letters with ASCII punctuation or digits, nor
    anything across white space, so the ids of a text are those of its pieces.
    Words with bytes for which that could fail stay whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.known = words.Known(2, CACHED_PIECES)
        self.ids = np.empty(1 << 16, np.uint32)
        self.used = 0

    def pieces(self, texts: words.Texts) -> words.Words:
        kinds = _KIND[texts.data]
        odd = _ODD[texts.data]
        odd[:-1] |= (texts.data[:-1] == 0xC3) & ((texts.data[1:] == 0x97) | (texts.data[1:] == 0xB7))
        if odd.any():
            found = words.find_words(texts)
            held = np.concatenate([[0], np.cumsum(odd)])
            whole = held[found.end] > held[found.start]
            start, length = found.start[whole], (found.end - found.start)[whole]
            kinds[words.gather(np.arange(len(kinds)), start, length)] = 3
        return words.find_runs(texts, kinds)

    def learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        encoded = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        length = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(pieces)) if len(ids) else np.zeros(len(pieces), np.int64)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(len(self.ids) + len(ids), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.known.add(keys, np.stack([self.used + np.cumsum(length) - length, length], axis=1))
        self.used += len(ids)

    def encode(self, texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block laid end to end, and where each text begins."""
        texts = words.lower_ascii(texts)
        found = self.pieces(texts)
        keys, first, back = np.unique(found.key, return_index=True, return_inverse=True)
        if len(self.known.keys) + len(keys) > CACHED_PIECES:
            self.clear()
        new = self.known.new(keys)
        if new.any():
            self.learn(keys[new], [piece.decode() for piece in words.spell(texts, found, first[new])])
        place, length = self.known.of(keys).astype(np.int64)[back].T
        ends = np.concatenate([[0], np.cumsum(length)])[found.first]
        return words.gather(self.ids, place, length) if len(place) else np.empty(0, np.uint32), ends


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer a process, so that later tasks find the pieces known."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


class Packer:
    """Fills windows from the documents of one partition. A piece is (doc_id, ids of the document, start, end)."""

    def __init__(self, partition: int, windows: tuple[int, ...], step_tokens: int):
        self.windows, self.step_tokens = sorted(windows, reverse=True), step_tokens
        self.base = partition << 33
        self.sequences = 0
        self.filled = dict.fromkeys(self.windows, 0)
        self.steps: dict[int, int] = {}
        self.opened = 0
        self.waiting: list[tuple[int, int]] = []
        self.pieces: dict[int, tuple] = {}
        self.count = self.tokens = 0
        self.out: list[tuple] = []

    def wait(self, piece: tuple) -> None:
        """Keep a piece shorter than the longest window, by length."""
        if piece[3] > piece[2]:
            self.count += 1
            self.tokens += piece[3] - piece[2]
            self.pieces[self.count] = piece
            insort(self.waiting, (piece[3] - piece[2], self.count))

    def take(self, most: int) -> tuple | None:
        """The longest waiting piece of at most so many tokens."""
        at = bisect_right(self.waiting, (most, self.count + 1)) - 1
        if at < 0:
            return None
        length, key = self.waiting.pop(at)
        self.tokens -= length
        return self.pieces.pop(key)

    def emit(self, pieces: list[tuple], window: int) -> None:
        room = max(1, self.step_tokens // window)
        filled = self.filled.get(window, 0)
        if filled % room == 0:
            self.steps[window] = self.base + self.opened
            self.opened += 1
        self.filled[window] = filled + 1
        offset = 0
        for doc_id, ids, start, end in pieces:
            part = ids[start:end]
            self.out.append((doc_id, start, end - start, part.tobytes(), len(ids), self.base + self.sequences, offset, window, self.steps[window]))
            offset += end - start
        self.sequences += 1

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        longest = self.windows[0]
        whole = len(ids) // longest * longest
        for start in range(0, whole, longest):
            self.emit([(doc_id, ids, start, start + longest)], longest)
        self.wait((doc_id, ids, whole, len(ids)))

    def fill(self, window: int) -> None:
        """Fill one window from the waiting pieces, which hold enough tokens for it."""
        pieces, gap = [], window
        while gap:
            piece = self.take(gap)
            if piece is None:
                doc_id, ids, start, end = self.take(self.windows[0])
                self.wait((doc_id, ids, start + gap, end))
                piece = (doc_id, ids, start, start + gap)
            pieces.append(piece)
            gap -= piece[3] - piece[2]
        self.emit(pieces, window)

    def flush(self, last: bool) -> list[tuple]:
        """Pack tier by tier. Until the last call, keep some short pieces back for later gaps."""
        for window in self.windows:
            while self.tokens >= window and self.waiting[-1][0] > window // 2:
                self.fill(window)
        size = self.windows[0]
        while last and self.tokens:
            while size > self.tokens:
                size //= 2
            self.fill(size)
        out, self.out = self.out, []
        return out


def pack(docs: DataFrame, vocabulary: str, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text): one row for each piece of a document.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, ``start`` the document's tokens before it, ``offset`` its place in
    the window ``sequence_id``. Each partition is packed on its own; its last
    tokens go to shorter windows, down to a single token. A null or empty text
    has the end id only. Repeated rows are packed as often as they occur, and a
    null doc_id stays null. ``windows`` are powers of two.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        packer = Packer(TaskContext.get().partitionId(), windows, step_tokens)
        names = [part.split()[0] for part in PIECES.split(",")]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

        def batch(last: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.flush(last), strict=True)) or [()] * len(names)
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for texts in words.text_blocks(batches):
            ids, first = encoder.encode(texts)
            ids = np.insert(ids, first[1:], np.uint32(END_ID)).astype("<u4")
            first = first + np.arange(len(first))
            for doc_id, low, high in zip(texts.rows["doc_id"].to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                packer.add(doc_id, ids[low:high])
            yield batch(False)
        yield batch(True)

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training windows, with a checksum of its token ids."""
    pieces = pack(tables.documents(spark, folder), vocabulary_path())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
