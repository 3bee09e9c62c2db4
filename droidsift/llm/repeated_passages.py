"""Removal of passages that occur earlier in the corpus, by level-wise doubling.

A window is a run of `words` consecutive words of one document. Every word covered by a
window that also starts earlier (in a smaller doc_id, or before it in the same document)
is removed; the first occurrence stays.

Only windows with a part that repeats at half the length can repeat at the full length.
The corpus is therefore compared at half length first, and at full length only around
the survivors. Longer repeats are unions of repeated windows, so the doubling ends there.

At half length a document offers only its anchors: the run with the smallest hash in
every window. Equal windows choose equal anchors, so no repeated window is missed while
one run in six is compared. Exact copies of a text are found beforehand by a digest, as
every window of a copy starts earlier.

Within a task's slice of texts, repeats are settled on the spot, and only one row for
each hash goes on to be compared with other slices. A passage that a large part of the
corpus shares thus brings a row per slice, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droidsift.llm.words import Texts, Words, find_words, hash_runs, hash_spans, mix, runs_inside, text_slices

_PLACES = "key long, known boolean, doc_id long, place int"


def _smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For each start, the index of the smallest of `reach` consecutive values."""
    count = len(values) - reach + 1
    best = np.arange(count)
    low = values[:count].copy()
    for step in range(1, reach):
        other = values[step : step + count]
        best = np.where(other < low, np.arange(count) + step, best)
        low = np.minimum(low, other)
    return best


def _anchors(hashes: np.ndarray, first: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a slice as start words, each one's anchor, and all runs of half length."""
    runs = hash_runs(hashes, words // 2)
    windows = runs_inside(first, words)
    if not len(windows):
        return windows, windows, runs
    return windows, _smallest_in_reach(runs, words - words // 2 + 1)[windows], runs


def _places(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, first_only: bool) -> pa.RecordBatch:
    """Rows for comparing hashes between slices.

    Of equal hashes the row with the smallest (doc_id, place) keeps the hash as its key.
    The others are known repeats and get scattered keys. With `first_only` unset, the
    row that stands for several is a known repeat as well.
    """
    order = np.lexsort((places, ids, hashes))
    hashes, ids, places = hashes[order], ids[order], places[order]
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    known = again.copy()
    if not first_only and len(hashes):
        known[:-1] |= again[1:]
    scattered = mix(hashes + mix(ids.astype(np.uint64)) + places.astype(np.uint64))
    keys = np.where(again, scattered, hashes).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), pa.array(known), pa.array(ids), pa.array(places.astype(np.int32))],
        ["key", "known", "doc_id", "place"],
    )


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple[Texts, Words, np.ndarray, np.ndarray]]:
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for texts in text_slices(batch.column("text")):
        words = find_words(texts)
        of_word = np.repeat(ids[texts.first_row : texts.first_row + len(texts)], np.diff(words.first))
        yield texts, words, hash_spans(texts.data, words.starts, words.ends), of_word


def _within_text(words: Words, at: np.ndarray) -> np.ndarray:
    """Word numbers counted from the start of their own text."""
    return at - words.first[np.searchsorted(words.first, at, side="right") - 1]


def _half_windows(texts: DataFrame, words: int) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, hashes, ids in _hashed(batch):
                _, anchors, runs = _anchors(hashes, found.first, words)
                at = np.unique(anchors)
                yield _places(runs[at], ids[at], _within_text(found, at), first_only=False)

    return texts.select("doc_id", "text").mapInArrow(emit, _PLACES)


def _full_windows(texts: DataFrame, words: int) -> DataFrame:
    """Windows whose anchor is among the document's repeated half windows, `places`."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            survivors = batch.column("places")
            for texts, found, hashes, ids in _hashed(batch):
                windows, anchors, _ = _anchors(hashes, found.first, words)
                repeated = np.zeros(len(hashes) + 1, bool)
                mine = survivors.slice(texts.first_row, len(texts))
                repeated[mine.flatten().to_numpy() + np.repeat(found.first[:-1], mine.value_lengths().to_numpy())] = True
                at = windows[repeated[anchors]]
                yield _places(hash_runs(hashes, words)[at], ids[at], _within_text(found, at), first_only=True)

    return texts.select("doc_id", "text", "places").mapInArrow(emit, _PLACES)


def _by_document(places: DataFrame) -> DataFrame:
    return places.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def _without_repeats(texts: DataFrame, words: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, is_copy, places in zip(*(batch.column(c) for c in ("text", "is_copy", "places")), strict=True):
                # bytes.split() parts at the six white-space characters that end a word.
                parts = text.as_buffer().to_pybytes().split() if text.is_valid else []
                covered = np.zeros(len(parts), bool)
                if is_copy.as_py():
                    covered[:] = len(parts) >= words
                elif places.is_valid:
                    change = np.zeros(len(parts) + 1, np.int64)
                    starts = places.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + words, -1)
                    covered = np.cumsum(change[:-1]) > 0
                totals.append(len(parts))
                removed.append(int(covered.sum()))
                kept.append(b" ".join(compress(parts, ~covered) if removed[-1] else parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return texts.select("doc_id", "text", "is_copy", "places").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def remove_repeated_passages(docs: DataFrame, words: int = 20) -> DataFrame:
    """Per doc_id: n_words, n_removed and the text of the words that stay.

    `docs` needs doc_id and text; other columns are ignored. Kept words are joined by one
    space. A null text has no words. Rows that repeat a doc_id count once. Rows without a
    doc_id have no place in the order: they lose nothing and remove nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id is not null")
    digests = named.select("doc_id", F.sha2("text", 256).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(False).alias("is_copy"))
    texts = (
        named.join(originals, "doc_id", "left")
        .dropDuplicates(["doc_id"])
        .withColumn("is_copy", F.coalesce("is_copy", F.col("text").isNotNull()))
    )
    compared = texts.where(~F.col("is_copy"))

    same = Window.partitionBy("key")
    halves = _half_windows(compared, words).withColumn("n", F.count(F.lit(1)).over(same)).where("known or n > 1")
    candidates = compared.join(_by_document(halves), "doc_id")
    place = F.struct("doc_id", "place")
    repeats = (
        _full_windows(candidates, words)
        .withColumn("first", F.min(F.when(~F.col("known"), place)).over(same))
        .where(F.col("known") | (place != F.col("first")))
    )
    cut = _without_repeats(texts.join(_by_document(repeats), "doc_id", "left"), words)
    unnamed = docs.where("doc_id is null").select("*", F.lit(False).alias("is_copy"), F.lit(None).cast("array<int>").alias("places"))
    return cut.union(_without_repeats(unnamed, words))
