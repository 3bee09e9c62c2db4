"""Repetition counts against plain Python on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from droidsift.llm.repetition_rules import repetition_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    longest = 0
    while len(words) > longest and max(Counter(tuple(words[i : i + longest + 1]) for i in range(len(words) - longest)).values()) > 1:
        longest += 1
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        longest,
    )


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "a\na", "x " * 300, "é# " * 9 + "\n" + "é# " * 9, "a b\n a b\na b\n\n\n"]
    for _ in range(60):
        words = [rng.choice(["un", "deux", "é|è", "four", "5*", "six."]) + str(rng.randrange(9)) for _ in range(rng.randrange(5, 120))]
        words += words[: rng.randrange(len(words))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t"]) for w in words))
    docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for row in repetition_rules(docs).collect():
        want = plain_counts(texts[row.doc_id or 0])
        assert tuple(row)[1:7] == want, texts[row.doc_id or 0]
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert row.base_failed == failed
        assert row.kept == (not failed and want[5] <= 100)
    assert repetition_rules(docs.limit(0)).count() == 0
