"""The term automaton against edit distances, and scores on held-out invented texts."""

from __future__ import annotations

import random

import numpy as np

from droidsift.llm.term_automaton import CLOSE, EXACT, NONE, TermAutomaton
from droidsift.llm.toxicity import score_toxicity, train


def distance(a: bytes, b: bytes) -> int:
    """Edits between two words, where swapping neighbours is one edit."""
    rows = [list(range(len(b) + 1))]
    for i in range(1, len(a) + 1):
        row = [i]
        for j in range(1, len(b) + 1):
            best = min(rows[-1][j] + 1, row[-1] + 1, rows[-1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                best = min(best, rows[-2][j - 2] + 1)
            row.append(best)
        rows.append(row)
    return rows[-1][-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(6)
    terms, stems = ["abcab", "bacca", "cab", "aabbcc", "ccabda"], ["ccab", "bbb", "dadcb", "dbadca"]
    automaton = TermAutomaton.build(terms, stems)
    words = ["".join(rng.choices("abcd", k=rng.randrange(9))).encode() for _ in range(4000)]
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    got = automaton.match(np.frombuffer(b"".join(words), np.uint8), starts, ends)
    for word, kind in zip(words, got, strict=True):
        if word.decode() in terms or any(word.decode().startswith(s) for s in stems):
            assert kind == EXACT
        else:
            close = any(len(t) >= 5 and distance(word, t.encode()) <= 1 for t in terms)
            close |= any(len(s) >= 5 and distance(word[:k], s.encode()) <= 1 for s in stems for k in range(len(word) + 1))
            assert kind == (CLOSE if close else NONE), word


def test_held_out_texts(spark):
    """Invented abuse: three made-up insults, one made-up stem, and quotations of them."""
    rng = random.Random(9)
    plain = ["river", "stone", "table", "green", "walk", "seven", "paper", "cloud"]
    abuse = lambda: rng.choice(["grobnik", "flurpish", "snadder", "vokka" + rng.choice(["st", "ren", "la", "mi", "tu", "os"])])
    rows = []
    for i in range(900):
        words = rng.choices(plain, k=rng.randrange(10, 80))
        toxic = i % 5 == 0
        for _ in range(rng.randrange(2, 6) if toxic else 0):
            words.insert(rng.randrange(len(words)), abuse())
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    model = train(docs, docs.where("doc_id < 600").select("doc_id", "toxic"))
    scored = score_toxicity(docs.where("doc_id >= 600"), model, ["doc_id", "toxic"]).collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.98
    odd = spark.createDataFrame([(1, "you are a grobnk and a flurpihs, snadder"), (2, None), (None, ""), (4, "42 !!")], "doc_id long, text string")
    assert [r.predicted for r in score_toxicity(odd, model, ["doc_id"]).collect()] == [1, 0, 0, 0]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(docs, model, ["doc_id"]).collect()] == [0.5]
