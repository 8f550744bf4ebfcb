"""Phrase mining against a count of every phrase, on small texts made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from reelstats.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def corpus():
    random = np.random.default_rng(8)
    vocabulary = ["a", "b", "é", "Don't", "new", "York", "times", "x-y", "ß", "the"]
    say = lambda n: " ".join(random.choice(vocabulary, n, p=[0.3] + [0.05] * 4 + [0.1] * 5))
    rows = [(i, say(60) + random.choice([". ", ", ", "\n", "\t", " \x0b"]) + "New  York Times, " * 3 + say(30), ("en", "de", None)[i % 3]) for i in range(40)]
    return rows + [(40, None, "en"), (41, "", "fr"), (42, " .,!", "fr"), (None, "a b a b", "en"), (1, rows[1][1], "de"), (43, "a " * 3000, "en")]


def counted(rows):
    """Occurrences of every phrase of up to four words, by language."""
    found, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(w)
            found.update((lang, tuple(w[i : i + n])) for n in range(1, 5) for i in range(len(w) - n + 1))
    return found, total


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clash") for row in corpus()], SCHEMA).repartition(3)


@pytest.mark.parametrize("bits, width", [(16, 64), (20, 64), (16, 6)])
def test_counts(docs, bits, width):
    """With six-bit fingerprints most phrases collide, and only their words tell them apart."""
    found, total = counted(corpus())
    got = collocations.count_phrases(docs, collocations.frequent_buckets(docs, bits, 30, width), 30, width).collect()
    assert {(r["lang"], tuple(r["phrase"].split(" "))): r["f"] for r in got if r["size"]} == {k: f for k, f in found.items() if f >= 30}
    assert {r["lang"]: r["f"] for r in got if not r["size"] and r["f"]} == {k: n for k, n in total.items() if n}


def test_buckets_leave_out_rare_phrases(docs):
    full = np.unpackbits(collocations.frequent_buckets(docs, 20)).sum()
    assert 0 < full <= sum(f >= 30 for f in counted(corpus())[0].values())


def test_words_in_small_portions(docs, monkeypatch):
    want = sorted(map(tuple, collocations.frequent_phrases(docs).collect()), key=repr)
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 7)
    monkeypatch.setattr(collocations, "HELD", 50)
    got = {}
    batches = docs.toArrow().to_batches()
    for texts in collocations.words.text_blocks(iter(batches)):
        for run in collocations.runs(texts, spell=True):
            assert run.starts <= 7
            for size in range(1, 5):
                at, _ = run.fingerprints(size, np.zeros(len(texts.offsets), np.uint64))
                got[size] = got.get(size, 0) + len(at)
    found, _ = counted(corpus())
    assert got == {n: sum(f for (_, w), f in found.items() if len(w) == n) for n in range(1, 5)}
    assert want


def test_scores(docs):
    found, _ = counted(corpus())
    many = {k: f for k, f in found.items() if f >= 30}
    want = {}
    for (lang, w), a in many.items():
        inside = lambda v: any(v[i : i + len(w)] == w for i in range(len(v) - len(w) + 1))
        if len(w) > 1 and not any(k == lang and len(v) > len(w) and inside(v) and 100 * f >= 80 * a for (k, v), f in many.items()):
            cuts = [(many[lang, w[:k]], many[lang, w[k:]]) for k in range(1, len(w))]
            want[lang, " ".join(w)] = (a, *min(((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts)))[2:], min(2000000 * a // (l + r) for l, r in cuts))
    got = {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["score"]) for r in collocations.score_phrases(collocations.frequent_phrases(docs)).collect()}
    assert got == want


def test_large_counts_are_exact(spark):
    big = 9_000_000_000_000_000
    counts = spark.createDataFrame([("en", "a", 1, big, 1), ("en", "b", 1, big - 1, 1), ("en", "a b", 2, big - 2, 1)], "lang string, phrase string, size int, f long, doc_id long")
    assert [r["score"] for r in collocations.score_phrases(counts).collect()] == [2000000 * (big - 2) // (2 * big - 1)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert collocations.score_phrases(collocations.frequent_phrases(docs)).count() == 0


def test_registered_ranks(spark, data_root):
    got = collocations.mine_phrases(spark, f"{data_root}/sf0.01", most=50).toPandas()
    assert list(got)[:8] == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    for _, rows in got.groupby("lang"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, len(rows) + 1)) and len(rows) <= 50
        keys = [(-s, -a, p.encode()) for s, a, p in zip(rows["score"], rows["a"], rows["phrase"])]
        assert keys == sorted(keys)
