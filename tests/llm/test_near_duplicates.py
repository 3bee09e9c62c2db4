"""Near duplicates against all pairs of brute-force shingle sets."""

from __future__ import annotations

import random
import re

from droidsift.llm.near_duplicates import near_duplicates


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    sets = {i: shingles(text, width) for i, text in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def made_up_corpus(seed):
    """Invented words: clouds of near copies, a shared passage, exact copies, odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("aeiou") + rng.choice("rstlmn") + str(rng.randrange(30))
    passage = [word() for _ in range(60)]
    texts = []
    for size in (30, 90, 400):
        base = [word() for _ in range(size)]
        for k in range(40):
            texts.append(" ".join(word() if rng.random() < k / 400 else w for w in base))
    for _ in range(60):
        texts.append(" ".join([*passage, *(word() for _ in range(rng.randrange(4, 60)))]))
    texts += [texts[3], texts[3].upper(), texts[50] + " ", None, "", " \n\t", "one", "One", "one two", "é one two three", "x " * 500]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_all_pairs(spark):
    rows = made_up_corpus(3)
    docs = spark.createDataFrame([(i, t, "v") for i, t in rows], "doc_id long, text string, value string").repartition(5)
    for width in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width, 80).collect()}
        assert got == brute_force(rows, width, 80)


def test_links_at_the_limit_are_found(spark):
    """Pairs of made-up texts where one begins the other and has exactly 80% of its shingles."""
    rows = []
    for pair in range(6000):
        part = 18 + pair % 9
        words = [f"w{pair}x{k}" for k in range(5 * part + 4)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[: 4 * part + 4]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert near_duplicates(docs, 5, 80).where("component_id != doc_id - doc_id % 2").count() == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None)], "doc_id long, text string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 2, 1, True), (2, 0, 2, True), (None, 2, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
