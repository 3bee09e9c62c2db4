"""Toxicity scores from abusive terms, their misspellings and their context.

Terms are learned from labelled documents: words, and stems with many endings, that occur
far more often in toxic ones than chance allows. A Levenshtein automaton over the trie of
these terms then finds them, misspelled or not, in every word of every text. Around each
hit a window of words is looked at: terms inside quotation marks are reported speech and
count apart from plain abuse, and several hits close together weigh more than single ones.
A logistic regression on these counts gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.llm.staging import staged
from droidsift.llm.term_automaton import CLOSE, EXACT, NONE, TermAutomaton
from droidsift.llm.words import Texts, find_words, lower_ascii, text_slices

# Labelled documents used for training, at most; which ones depends on their ids only.
TRAINING_ROWS = 20_000
MAX_TERMS = 300
# Terms must be this many times as frequent in toxic documents, beyond doubt by a
# log-likelihood ratio of this size.
MIN_RATIO = 8
MIN_EVIDENCE = 20
STEM_LENGTHS = (4, 5, 6, 7)
STEM_ENDINGS = 5
# Words on either side of a hit that make up its context.
CONTEXT_WORDS = 8
THRESHOLD = 0.7

FEATURES = ["plain", "misspelled", "quoted", "clustered", "share", "any_hit"]

_TRIM = r"^[^\p{L}]+|[^\p{L}]+$"
_QUOTES = np.zeros(256, bool)
_QUOTES[34] = True


def learn_terms(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """(words, stems) that mark toxic texts, from rows of text and toxic.

    The word counts are aggregated in Spark; only the chosen terms come to the driver.
    """
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    if not toxic or not clean:
        return [], []
    words = F.transform(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.regexp_replace(w, _TRIM, ""))
    counts = (
        labelled.select("toxic", F.explode(F.array_distinct(words)).alias("term"))
        .where(F.length("term").between(3, 40))
        .groupBy("term")
        .agg(F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("n"))
    )

    def telling(table: DataFrame) -> DataFrame:
        """Terms with enough evidence; expected counts follow from the terms' totals."""
        other = F.col("n") - F.col("hits")
        share = toxic / (toxic + clean)
        part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
        evidence = 2 * (part(F.col("hits"), F.col("n") * share) + part(other, F.col("n") * (1 - share)))
        ratio = (F.col("hits") / toxic) / ((other + 0.5) / clean)
        return table.withColumn("evidence", evidence).where((ratio >= MIN_RATIO) & (F.col("evidence") >= MIN_EVIDENCE))

    best = lambda table: [row.term for row in telling(table).orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).collect()]
    stems = (
        counts.select(F.explode(F.array(*(F.when(F.length("term") >= n, F.substring("term", 1, n)) for n in STEM_LENGTHS))).alias("stem"), "hits", "n")
        .where("stem is not null")
        .groupBy(F.col("stem").alias("term"))
        .agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"), F.max("hits").alias("top"), F.count(F.lit(1)).alias("endings"))
        .where((F.col("endings") >= STEM_ENDINGS) & (F.col("top") * 2 <= F.col("hits")))
    )
    chosen: list[str] = []
    for stem in sorted(best(stems), key=len):
        if not any(stem.startswith(shorter) for shorter in chosen):
            chosen.append(stem)
    # Words that begin with a stem stay, for their misspelled forms.
    return best(counts), chosen


def _trimmed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds without ASCII punctuation and digits at either end."""
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    count = np.concatenate([[0], np.cumsum(letter)])
    at = np.flatnonzero(letter)
    some = count[ends] > count[starts]
    first = np.where(some, at[np.minimum(count[starts], len(at) - 1)] if len(at) else starts, starts)
    last = np.where(some, at[np.maximum(count[ends] - 1, 0)] + 1 if len(at) else starts, starts)
    return first, last


def hit_features(texts: Texts, automaton: TermAutomaton) -> np.ndarray:
    """One row of FEATURES per text."""
    texts = lower_ascii(texts)
    words = find_words(texts)
    rows = np.zeros((len(texts), len(FEATURES)))
    if not len(words.starts):
        return rows
    kinds = automaton.match(texts.data, *_trimmed(texts.data, words.starts, words.ends))
    at = np.flatnonzero(kinds != NONE)
    text = np.searchsorted(words.first, at, side="right") - 1
    low, high = np.maximum(at - CONTEXT_WORDS, words.first[text]), np.minimum(at + CONTEXT_WORDS + 1, words.first[text + 1])
    marks = np.concatenate([[0], np.cumsum(_quote_marks(texts.data))])
    # A hit is quoted if its context has an odd number of marks before it and one after.
    before = marks[words.starts[at] + 1] - marks[words.starts[low]]
    after = marks[words.ends[high - 1]] - marks[words.starts[at] + 1]
    quoted = (before % 2 == 1) & (after > 0)
    hits = np.concatenate([[0], np.cumsum(kinds != NONE)])
    close = hits[high] - hits[low] > 1
    add = lambda chosen: np.bincount(text[chosen], minlength=len(texts))
    rows[:, 0] = np.log1p(add((kinds[at] == EXACT) & ~quoted))
    rows[:, 1] = np.log1p(add((kinds[at] == CLOSE) & ~quoted))
    rows[:, 2] = np.log1p(add(quoted))
    rows[:, 3] = np.log1p(add(close & ~quoted))
    rows[:, 4] = np.sqrt(add(~quoted) / np.maximum(np.diff(words.first), 1))
    rows[:, 5] = add(~quoted) > 0
    return rows


def _quote_marks(data: np.ndarray) -> np.ndarray:
    """Straight double quotes, and the last byte of curly and angle ones."""
    marks = _QUOTES[data]
    if len(data) > 2:
        marks[2:] |= (data[:-2] == 0xE2) & (data[1:-1] == 0x80) & (data[2:] >= 0x9C) & (data[2:] <= 0x9F)
    if len(data) > 1:
        marks[1:] |= (data[:-1] == 0xC2) & ((data[1:] == 0xAB) | (data[1:] == 0xBB))
    return marks


def _features(docs: DataFrame, automaton: TermAutomaton, keep: list[str]) -> DataFrame:
    """`keep` columns of each row and its feature array."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows = pa.array(list(hit_features(texts, automaton)), pa.list_(pa.float64()))
                kept = batch.select(keep).slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([*kept.columns, rows], [*keep, "features"])

    chosen = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = ", ".join(f"`{name}` {chosen.schema[name].dataType.simpleString()}" for name in keep)
    return chosen.mapInArrow(count, f"{schema}, features array<double>")


def train(docs: DataFrame, labels: DataFrame) -> tuple[TermAutomaton, list[float], float]:
    """Automaton, feature weights and intercept from `docs` with a label in `labels`.

    `labels` has doc_id and toxic (0 or 1); rows without either are ignored. At most
    TRAINING_ROWS labelled documents are used. Without toxic or clean ones every text gets
    the score that the labels' mean gives.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = staged(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text"), "labelled")
    automaton = TermAutomaton.build(*learn_terms(rows))
    features = staged(_features(rows, automaton, ["toxic"]), "toxicity-features")
    counts = dict(features.groupBy("toxic").count().collect())
    if len(counts) < 2:
        share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        return automaton, [0.0] * len(FEATURES), float(np.log(share / (1 - share)))
    model = LogisticRegression(labelCol="toxic", maxIter=40, regParam=0.001).fit(features.withColumn("features", array_to_vector("features")))
    return automaton, model.coefficients.toArray().tolist(), float(model.intercept)


def score_toxicity(docs: DataFrame, model: tuple[TermAutomaton, list[float], float], keep: list[str]) -> DataFrame:
    """`keep` columns of each row of `docs`, with score (0 to 1) and predicted (0 or 1).

    Only `text` is looked at. A null or empty text gets the score of a text without hits.
    """
    automaton, weights, intercept = model
    total = F.lit(intercept)
    for k, weight in enumerate(weights):
        total = total + F.col("features")[k] * weight
    scored = _features(docs, automaton, keep).withColumn("score", 1 / (1 + F.exp(-total))).drop("features")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
