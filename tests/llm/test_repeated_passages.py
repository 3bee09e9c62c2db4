"""Passage removal against every window of a small corpus, compared in plain Python."""

from __future__ import annotations

import random
import re

from droidsift.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, width):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_equals_every_window_compared(spark):
    rng = random.Random(11)
    word = lambda: rng.choice(["ab", "cé", "d.", "E", "f g", "h"]) + str(rng.randrange(50))
    run = lambda n: [word() for _ in range(n)]
    shared = [run(n) for n in (19, 20, 21, 45, 300)]
    texts = []
    for _ in range(80):
        parts = [run(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            parts += [rng.choice(shared), run(rng.randrange(30))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += [texts[0], texts[1], texts[2] + " ", None, "", "  ", "x " * 500, "x " * 19, "short text", "short text"]
    rng.shuffle(texts)
    rows = [(i * 7, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, places int").repartition(6)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    assert got == brute_force(rows, 20)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (5, text)], "doc_id long, text string")
    got = sorted(((r.doc_id or -1, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()))
    assert got == [(-1, 25, 0), (-1, 25, 0), (4, 25, 0), (5, 25, 25)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
