"""Ranked documents equal those of a search that scores every document."""

from __future__ import annotations

import math
import random
import re

import pytest

from droidsift.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def score_all(docs, items, k=10):
    split = [(doc_id, terms(text)) for doc_id, text in docs if doc_id is not None]
    n_docs, n_terms = sum(1 for _, t in split if t), sum(len(t) for _, t in split)
    holding = {}
    for _, t in split:
        for term in set(t):
            holding[term] = holding.get(term, 0) + 1
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, t in split:
            long_ = 10 + 90 * len(t) * n_docs // n_terms
            score = 0
            for term in set(terms(text)) & set(t):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                tf = t.count(term)
                score += weight * (10**9 * tf // (1000 * tf + 8 * long_))
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def tables():
    pick = random.Random(11)
    words = [f"w{n}" for n in range(150)] + ["Été", "ÉTÉ", "naïve", "x_y", "don't", "日本", "A", "a"]
    weights = [1 / (n + 1) for n in range(len(words))]

    def text(n):
        return "".join(w + pick.choice([" ", "\n", ", ", "-"]) for w in pick.choices(words, weights, k=n))

    docs = [(n, text(pick.choice([0, 1, 5, 40, 300]))) for n in range(600)]
    # Odd rows: copies (ties), repeated and null ids, null and very long texts.
    docs += [(1000 + n, docs[7][1]) for n in range(30)] + [docs[9]] * 3 + [(None, "w1 w2"), (2000, None), (2001, "w3 " * 100_000)]
    items = [(n, text(pick.choice([1, 3, 20, 90, 400]))) for n in range(25)] + [(90, "nowhere"), (91, None), (92, "..."), (93, "W1")]
    return docs, items


@pytest.mark.parametrize("queries_per_pass", [5000, 10])
def test_equals_scoring_every_document(spark, tables, queries_per_pass):
    docs, items = tables
    doc_table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, rank string").repartition(4)
    item_table = spark.createDataFrame(items + [(None, "w1"), items[0]], "item_id long, text string")
    found = best_documents(doc_table, item_table, queries_per_pass=queries_per_pass)
    assert sorted(tuple(row) for row in found.collect()) == score_all(docs, items)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert best_documents(docs.where("false"), items).collect() == []
    assert best_documents(docs, items.where("false")).collect() == []
    assert best_documents(docs.withColumn("text", docs.text.substr(1, 0)), items).collect() == []
