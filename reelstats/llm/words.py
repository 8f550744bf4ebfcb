"""Words of Arrow text columns as numpy arrays, found without a Python loop over rows.

Texts are handled as UTF-8 bytes. A word is a run of bytes that are not
separators, and is identified by a 64-bit key of its bytes, so that counting,
joining and comparing words needs eight bytes each however long they are.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
PIECE_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)

_byte = np.arange(256)
#: Bytes of words parted by ASCII white space.
NOT_SPACE = ~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D)))
#: Bytes of words made of ASCII digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = ((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte >= 0x61) & (_byte <= 0x7A)) | (_byte >= 0x80)
_LOWER = np.where((_byte >= 0x41) & (_byte <= 0x5A), _byte + 32, _byte).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that similar values get unrelated keys."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix((_byte + 1).astype(np.uint64) * np.uint64(_STEP))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to count - 1, modulo 2^64."""
    if base not in _powers or len(_powers[base]) < count:
        steps = np.full(max(count, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


class Texts(NamedTuple):
    """Consecutive rows of a record batch: their bytes laid end to end, and where each row begins."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in order: byte positions, keys, and for each row the index of its first word."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[Texts]:
    """Split batches so that each part holds a few megabytes of text, or one longer row. Null is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        _, places, content = texts.buffers()
        offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.empty(0, np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, "right")) - 1)
            yield Texts(batch.slice(low, high - low), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            low = high


def lower_ascii(texts: Texts) -> Texts:
    """The same texts with A-Z in lower case; other letters stay."""
    return texts._replace(data=_LOWER[texts.data])


def _pieces(kinds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut long data behind separators, so that working memory stays small and no word is split."""
    low = 0
    while low < len(kinds):
        high = low
        while True:
            before, high = high, min(len(kinds), high + PIECE_BYTES)
            gaps = np.flatnonzero(kinds[before:high] == 0)
            if high == len(kinds) or len(gaps):
                break
        if high < len(kinds):
            high = before + int(gaps[-1]) + 1
        yield low, high
        low = high


def find_runs(texts: Texts, kinds: np.ndarray) -> Words:
    """Runs of bytes of one kind; kind 0 is a separator. Runs never reach across rows."""
    starts, ends, keys = [], [], []
    for low, high in _pieces(kinds):
        part, kind = texts.data[low:high], kinds[low:high]
        change = np.ones(len(part) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        change[texts.offsets[np.searchsorted(texts.offsets, low, "right") : np.searchsorted(texts.offsets, high)] - low] = True
        inside = kind != 0
        start, end = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside) + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * powers(_STEP, len(part))[: len(part)], out=sums[1:])
        keys.append(mix((sums[end] - sums[start]) * powers(_STEP_INVERSE, len(part) + 1)[start]))
        starts.append(start + low)
        ends.append(end + low)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    start = join(starts, np.int64)
    return Words(start, join(ends, np.int64), join(keys, np.uint64), np.searchsorted(start, texts.offsets))


def find_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """All words of a block of texts, a word being a run of the bytes that ``word_bytes`` marks."""
    return find_runs(texts, word_bytes[texts.data].view(np.uint8))


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``start``, laid end to end."""
    before = np.cumsum(length) - length
    return values[np.repeat(start - before, length) + np.arange(int(length.sum()))]


def window_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """A key for each run of ``length`` consecutive words, by the word it starts at."""
    count = len(keys) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(count, np.uint64)
    for i in range(length):
        sums += keys[i : i + count] * np.uint64(pow(_STEP, i + 1, 1 << 64))
    return mix(sums)


def signed(keys: np.ndarray) -> np.ndarray:
    """Keys as the 64-bit signed integers that Spark stores."""
    return keys.view(np.int64)


class Known:
    """Values of keys met before, so that each distinct word is worked out once. Full, it starts anew."""

    def __init__(self, columns: int, most: int = 2_000_000):
        self.columns, self.most = columns, most
        self.clear()

    def clear(self) -> None:
        self.keys, self.values = np.empty(0, np.uint64), np.empty((0, self.columns))

    def new(self, keys: np.ndarray) -> np.ndarray:
        """Which of these distinct keys have no value yet."""
        if len(self.keys) + len(keys) > self.most:
            self.clear()
        return ~np.isin(keys, self.keys, assume_unique=True)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        at = np.searchsorted(self.keys, keys)
        self.keys, self.values = np.insert(self.keys, at, keys), np.insert(self.values, at, values, axis=0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.keys, keys)]


def spell(texts: Texts, found: Words, which: np.ndarray) -> list[bytes]:
    """The bytes of the chosen words."""
    raw = texts.data.tobytes()
    return [raw[a:b] for a, b in zip(found.start[which].tolist(), found.end[which].tolist(), strict=True)]
