"""The columns that each corpus query derives from its operator, recomputed text by text in plain Python."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstats.llm import brown, language, packing, phrase_index, quality, repeated_passages, secret_scan, set_join, toxicity

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(text):
    return sha256(text.encode()).hexdigest()


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}


def result(query, spark, folder):
    found = query(spark, folder).collect()
    rows = {r["doc_id"]: r for r in found}
    assert len(rows) == len(found)
    return rows


def test_language_model(spark, sf001, texts):
    tokens = {i: [*SPACED.findall(lower(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if remainder(i, 5) != 1 for w in ws)
    total = sum(counts.values())
    got = result(brown.score_documents, spark, sf001)
    assert set(got) == set(texts)
    for i, ws in tokens.items():
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (remainder(i, 5) == 1, len(ws), sum(w in counts for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws))
    new = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in new) > sum(r["base_score"] for r in new)


def test_secrets(spark, sf001, texts):
    kinds = (
        ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    got = result(secret_scan.scan_documents, spark, sf001)
    for i, text in texts.items():
        found = [(*m.span(), n, kind) for n, (kind, p, group, least) in enumerate(kinds) for m in p.finditer(text or "") if len(m[group]) >= least]
        found.sort(key=lambda s: (s[0], s[2]))
        assert got[i]["base_sha256"] == digest(",".join(f"{kind}:{a}:{b}" for a, b, _, kind in found))
        assert [got[i][f"n_{k}"] for k, *_ in kinds] == [sum(s[3] == k for s in found) for k, *_ in kinds]


def test_benchmark_items(spark, sf001, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        w = word.findall(lower(item["text"]))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item["item_id"]))
    sizes = {len(w) for w in windows}
    got = result(phrase_index.benchmark_leaks, spark, sf001)
    for i, text in texts.items():
        w, hit, items = word.findall(lower(text)), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (
            len(w), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)
        )


def test_quality(spark, sf001, texts):
    got = result(quality.rate_documents, spark, sf001)
    for i, text in texts.items():
        text = text or ""
        w = SPACED.findall(text)
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r["kept"] and r["base_failed"])
    assert any(r["kept"] for r in got.values())


def test_passages(spark, sf001, texts):
    first = {}
    got = result(repeated_passages.deduplicate_documents, spark, sf001)
    for i in sorted(texts):
        w, gone = SPACED.findall(texts[i] or ""), set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert got[i]["kept_sha256"] == digest(" ".join(x for k, x in enumerate(w) if k not in gone))


def test_near_duplicates(spark, sf001, texts):
    words = {i: SPACED.findall(lower(t)) for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = result(set_join.group_documents, spark, sf001)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_packed_tokens(spark, sf001, texts):
    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    pieces, filled = {}, Counter()
    for r in packing.pack_documents(spark, sf001).orderBy("sequence_id", "offset").collect():
        assert filled[r["sequence_id"]] == r["offset"]
        filled[r["sequence_id"]] += r["length"]
        pieces.setdefault(r["doc_id"], []).append(r)
    assert max(filled.values()) <= 2048 and set(pieces) == set(texts)
    for i, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids[at : at + r["length"]].tobytes()))
            at += r["length"]
        assert at == len(ids)


@pytest.mark.parametrize("query", [language.identify_documents, toxicity.score_documents])
def test_classifiers(spark, sf001, texts, query):
    got = result(query, spark, sf001)
    assert {i: r["held_out"] for i, r in got.items()} == {i: remainder(i, 4) == 2 for i in texts}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    if query is toxicity.score_documents:
        assert all(r["predicted"] == (r["score"] >= 0.3) for r in got.values())
