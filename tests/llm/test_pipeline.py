"""The whole pipeline on documents made up for the test."""

import numpy as np
import pytest

import corpus_pipeline
from reelstats.llm import tables

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_removed_chunks string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    random = np.random.default_rng(6)
    vocabulary = ["".join(random.choice(list("abcdefghij"), random.integers(3, 8))) for _ in range(500)]
    say = lambda n: " ".join(random.choice(vocabulary, n))
    texts = {i: say(80) for i in (*range(60), *range(200, 500))}
    # "grumbol" stands for an insult
    toxic = {i: say(70) + " grumbol you grumbol" * 6 for i in range(60, 90)}
    item = say(30)
    notice = "All rights to this notice are kept\nNo line of it may be copied\nNot even this one"
    texts |= toxic | {
        100: None, 101: "", 102: texts[3], 103: texts[4] + " more", 104: f"{say(40)} {item} {say(40)}",
        105: f"{say(50)}\n{notice}\n\n{say(50)}", 106: f"{say(50)}\n{notice}\n\n{say(50)}", 107: notice,
    }
    path = tmp_path_factory.mktemp("tables")
    docs = [(i, t, "en", "web", len(t or ""), "kept") for i, t in texts.items()]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in texts if not 90 <= i < 200 and i % 5]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").selectExpr("1L AS item_id", "text").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_what_it_should(spark, folder):
    docs, left = tables.documents(spark, folder), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = tables.store(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        left[name] = {r["doc_id"]: r for r in docs.collect()}
    every = {*range(90), *range(100, 108), *range(200, 500)}
    assert set(left["toxicity"]) == every - {*range(60, 90)}
    lines = left["line dedup"]
    assert set(left["toxicity"]) - set(lines) == {107}
    assert "notice" in lines[105]["text"] and "notice" not in lines[106]["text"] and "\n\n" in lines[106]["text"]
    assert all(r["n_chars"] == len(r["text"] or "") and r["n_removed_chunks"] == "kept" for r in lines.values())
    assert set(lines) - set(left["near duplicates"]) == {102, 103}
    assert set(left["near duplicates"]) - set(left["benchmark decontamination"]) == {104}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == set(left["benchmark decontamination"])


def test_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
