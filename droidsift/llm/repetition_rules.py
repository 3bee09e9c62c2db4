"""Quality rules on repetition inside a text, from a suffix array over its words.

The suffix array of a text orders all its word suffixes; neighbours in that order share
the longest prefixes. An interval of suffixes that share a prefix of some length is a
repeated passage, which cannot be longer without losing an occurrence. The union of these
passages gives the share of the text that is repeated, and the largest common prefix gives
the longest repeat. Both are limited.

The arrays of all texts in a slice are built together with numpy, by prefix doubling: in
each round only suffixes that still tie are sorted again, by the rank of what follows.
Ranks of each round are kept, so common prefixes are read off them afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.llm.words import Texts, Words, find_words, hash_spans, mix, text_slices

# Repeats shorter than this many words are ordinary phrases.
REPEAT_WORDS = 8
# A text fails if repeats cover more than this share of its words, or one is longer.
MAX_REPEATED_SHARE = 0.3
MAX_REPEAT_WORDS = 100
MIN_WORDS = 20
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def longest_repeats(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from it that its text repeats.

    Texts are the stretches first[i]:first[i + 1] of word hashes.
    """
    count = len(hashes)
    if not count:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][text]
    # Equal words get equal ranks only within one text. A rank is the number of suffixes
    # that sort before its group.
    _, group, sizes = np.unique(mix(hashes + mix(text.astype(np.uint64))), return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[group]
    rounds = [rank]
    tied = np.flatnonzero(sizes[group] > 1)
    step = 1
    while len(tied):
        after = tied + step
        follows = np.where(after < end[tied], rank[np.minimum(after, count - 1)] + 1, 0)
        order = np.lexsort((follows, rank[tied]))
        tied, follows, old = tied[order], follows[order], rank[tied][order]
        new_group = np.concatenate([[True], old[1:] != old[:-1]])
        new_part = new_group | np.concatenate([[True], follows[1:] != follows[:-1]])
        at = np.arange(len(tied))
        start = lambda flags: np.maximum.accumulate(np.where(flags, at, 0))
        rank = rank.copy()
        rank[tied] = old + start(new_part) - start(new_group)
        alone = new_part & np.concatenate([new_part[1:], [True]])
        tied = tied[~alone]
        rounds.append(rank)
        step *= 2
    suffixes = np.argsort(rank)
    one, two = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(count - 1, np.int64)
    for level in range(len(rounds) - 1, -1, -1):
        ranks = np.concatenate([rounds[level], [-1]])
        same = ranks[one] == ranks[two]
        for part in (shared, one, two):
            part[same] += 1 << level
    longest = np.zeros(count, np.int64)
    longest[suffixes[:-1]] = shared
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], shared)
    return longest


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text, per text."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.concatenate([starts[1:], [len(texts.data)]])
    ends = ends - (texts.data[ends - 1] == 10)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    lines = mix(hash_spans(texts.data, starts, ends) + mix(text.astype(np.uint64)))
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False
    return np.bincount(text[again], minlength=len(texts))


def count_repetition(texts: Texts) -> dict[str, np.ndarray]:
    """The counts behind the rules for each text of a slice."""
    words = find_words(texts)
    longest = longest_repeats(hash_spans(texts.data, words.starts, words.ends), words.first)
    change = np.zeros(len(longest) + 1, np.int64)
    at = np.flatnonzero(longest >= REPEAT_WORDS)
    np.add.at(change, at, 1)
    np.add.at(change, at + longest[at], -1)
    in_word = np.zeros(len(texts.data) + 1, np.int64)
    in_word[words.starts] += 1
    np.add.at(in_word, words.ends, -1)
    is_char = (texts.data & 0xC0) != 0x80
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, words.text_of_word(), longest)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text((np.cumsum(in_word[:-1]) > 0) & is_char, texts.offsets),
        "n_symbols": _per_text(_IS_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": _repeated_lines(texts, words),
        "n_repeat_words": _per_text(np.cumsum(change[:-1]) > 0, words.first),
        "longest_repeat": top,
    }


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, the counts, base_failed and kept.

    `docs` needs doc_id and text; other columns are ignored. A null text has no words.
    base_failed marks texts under MIN_WORDS words or with over 30% repeated words; kept is
    set for the others if they also stay under the longest repeat allowed. Each row is
    judged by itself, so repeated rows and null ids come back as they are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                counts = count_repetition(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first_row, len(texts)), *(pa.array(counts[c].astype(np.int64)) for c in _COUNTS)],
                    ["doc_id", *_COUNTS],
                )

    counts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    passes = (F.col("n_repeat_words") <= MAX_REPEATED_SHARE * F.col("n_words")) & (F.col("longest_repeat") <= MAX_REPEAT_WORDS)
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & passes)
