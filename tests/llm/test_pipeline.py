"""The corpus pipeline from documents to packed sequences, on invented texts."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, score string, features int, curve int, hash int"


def tables(spark, folder):
    """Made-up documents: clean, abusive, copied, contaminated, personal and odd ones."""
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(500)) for _ in range(n))
    texts, labels = {}, []
    for i in range(300):
        texts[i] = words(40)
        if i % 3 == 0:
            texts[i] += " you grobnik flurpish snadder"
        if i < 200:
            labels.append((i, int(i % 3 == 0)))
    question = words(12)
    texts |= {400: texts[1], 401: f"{words(20)} {question} {words(20)}", 402: f"{words(30)} Ann.Lee@example.com", 403: None, 404: ""}
    rows = [(i, text, "s", 1, 2, 3) for i, text in texts.items()] + [(None, words(30), "s", 1, 2, 3)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts


def test_stages(spark, scratch):
    texts = tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, scratch), "test-stage")
        assert docs.columns == [part.split()[0] for part in COLUMNS.split(", ")]
        assert {(r.score, r.features, r.curve, r.hash) for r in docs.collect()} == {("s", 1, 2, 3)}
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i in texts if i >= 400 or i % 3} | {None}
    assert set(kept["toxicity"]) == clean
    assert set(kept["near duplicates"]) == clean - {400}
    assert set(kept["benchmark contamination"]) == clean - {400, 401}
    assert set(kept["personal data"]) == clean - {400, 401}
    assert kept["personal data"][402] != texts[402] and kept["personal data"][2] == texts[2]
    packed = corpus_pipeline.pack(spark, docs, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == clean - {400, 401}


def test_empty_tables(spark, scratch):
    tables(spark, scratch)
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
