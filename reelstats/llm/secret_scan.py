"""Finding secrets in text: known formats, and strings too random to be words.

Besides fixed patterns, every long string of the right characters is searched
with a sliding window. The Shannon entropy of the window is kept up to date from
the counts of its characters as one enters and one leaves. Windows above the
limit of their character class are joined to spans, except for parts on the
allow-list.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import tables, words

#: A password or key given by name, an access key id, and a long hexadecimal string.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random_hex", "random_lower", "random_upper", "random_base64")

#: Strings that look random but are no secrets: ids in the usual grouping, numbers, and placeholders.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9_=+/-]+",
    r".*(?i:example|sample|placeholder|changeme|dummy).*",
)


@dataclass(frozen=True)
class CharacterClass:
    kind: str
    pattern: str
    window: int
    least_entropy: float
    """In bits a character; a window of n characters reaches log2(n) at most."""


CLASSES = (
    CharacterClass("random_hex", r"(?<![A-Za-z0-9])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{20,}(?![A-Za-z0-9])", 20, 2.9),
    CharacterClass("random_lower", r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[a-z0-9]{20,}(?![A-Za-z0-9])", 20, 3.4),
    CharacterClass("random_upper", r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[A-Z0-9]{20,}(?![A-Za-z0-9])", 20, 3.3),
    CharacterClass("random_base64", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}", 20, 3.8),
)


def random_spans(text: str, window: int, least: float) -> list[tuple[int, int]]:
    """Stretches of ``text`` covered by windows whose entropy is at least ``least`` bits a character."""
    n = np.arange(window + 2)
    term = n * np.log2(np.maximum(n, 1))
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, letter in enumerate(text, 1):
        n = counts.get(letter, 0)
        counts[letter] = n + 1
        total += term[n + 1] - term[n]
        if end > window:
            gone = text[end - window - 1]
            counts[gone] -= 1
            total += term[counts[gone]] - term[counts[gone] + 1]
        if end >= window and np.log2(window) - total / window >= least:
            if spans and spans[-1][1] >= end - window:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - window, end))
    return spans


def not_allowed(candidate: str, allowed: re.Pattern) -> Iterator[tuple[int, str]]:
    """What is left of a string without its allowed parts, each with its place. "=" parts a name from its value."""
    start = at = 0
    for part in candidate.split("="):
        if allowed.fullmatch(part):
            yield start, candidate[start : max(start, at - 1)]
            start = at + len(part) + 1
        at += len(part) + 1
    yield start, candidate[start:]


def find_secrets(text: str, classes: tuple[CharacterClass, ...] = CLASSES, allowed: re.Pattern = re.compile("|".join(ALLOWED))) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end) in code points, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    for kind in classes:
        for m in re.finditer(kind.pattern, text):
            for at, part in not_allowed(m[0], allowed):
                found += [(kind.kind, m.start() + at + a, m.start() + at + b) for a, b in random_spans(part, kind.window, kind.least_entropy)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _marked(letters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(letters.encode(), np.uint8))


_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Runs without which no pattern can match: bytes, and how many of them at least.
_NEEDED = (
    (_marked(":="), 1),
    (_marked(_DIGITS + _LOWER.upper()), 20),
    (_marked(_DIGITS + "abcdef"), 20),
    (_marked(_DIGITS + _LOWER + _LOWER.upper() + "+/_=-"), 20),
)


def may_hold_secrets(texts: words.Texts) -> np.ndarray:
    """Which rows overlap a run that a secret needs."""
    opened = np.zeros(len(texts.offsets), np.int64)
    for marks, least in _NEEDED:
        edge = np.diff(np.concatenate([[False], marks[texts.data], [False]]).view(np.int8))
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        long = end - start >= least
        np.add.at(opened, np.searchsorted(texts.offsets, start[long], "right") - 1, 1)
        np.add.at(opened, np.searchsorted(texts.offsets, end[long] - 1, "right"), -1)
    return np.cumsum(opened)[:-1] > 0


def scan(docs: DataFrame) -> DataFrame:
    """The secrets in every text: doc_id, spans (kind, start, end). A null or empty text has none."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for texts in words.text_blocks(batches):
            spans: list[list[dict]] = [[] for _ in range(texts.rows.num_rows)]
            column = texts.rows["text"]
            for row in np.flatnonzero(may_hold_secrets(texts)).tolist():
                spans[row] = [dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(column[row].as_py() or "")]
            yield pa.record_batch({"doc_id": texts.rows["doc_id"], "spans": pa.array(spans, kind)})

    return docs.select("doc_id", "text").mapInArrow(scanned, "doc_id long, spans array<struct<kind string, start long, end long>>")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count the secrets of each kind in every document and list where they are."""
    found = scan(tables.documents(spark, folder))
    fixed = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
