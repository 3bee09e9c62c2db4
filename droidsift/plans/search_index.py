"""An inverted index of character n-grams, through which many searches meet many files.

Every stored text is reduced to those three-byte sequences of its lower-cased form that
occur in any search term. A search looks up the rarest sequence of its terms, so it only meets the files that hold it,
and each of these is then tested for all terms. Terms stay in a table throughout: however
many there are, the texts are read once for the index and once for the tests, and Spark
decides by size whether searches are broadcast or both sides are shuffled.

Terms without a usable sequence, such as those of one or two letters, meet all files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droidsift.sources.staging import staged

GRAM = 3
# Stands for any text; every indexed file has it.
ANY = -1


def byte_grams(text: str) -> np.ndarray:
    """Codes of all runs of three bytes of a text, in order."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.int32)
    return data[:-2] << 16 | data[1:-1] << 8 | data[2:] if len(data) >= GRAM else np.zeros(0, np.int32)


def search_grams(terms: list[str], case_sensitive: bool) -> list[int]:
    """Codes that every lower-cased text holding all terms must have; ANY if there are none.

    `terms` come lower-cased unless case matters. Lower-casing may treat a character beyond
    ASCII differently in a text than in a term, so case-sensitive terms use plain ASCII runs.
    """
    if case_sensitive:
        terms = [piece.lower() for term in terms for piece in re.split(r"[^\x00-\x7F]+", term)]
    found = [byte_grams(term) for term in terms]
    return np.unique(np.concatenate(found)).tolist() if any(len(f) for f in found) else [ANY]


def index_texts(files: DataFrame, asked: np.ndarray) -> DataFrame:
    """(file_sha256, gram) for each of the `asked` sequences in each text of `files`.

    `files` has file_sha256 and content_text; rows without text are left out.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_asked = np.zeros(1 << 8 * GRAM, bool)
        is_asked[asked[asked != ANY]] = True
        always = np.array([ANY] if ANY in asked else [], np.int32)
        for batch in batches:
            codes = [byte_grams(text) for text in batch.column("text").to_pylist()]
            grams = [np.concatenate([np.unique(found[is_asked[found]]), always]) for found in codes]
            names = batch.column("file_sha256").take(pa.array(np.repeat(np.arange(len(grams)), [len(g) for g in grams])))
            yield pa.RecordBatch.from_arrays([names, pa.array(np.concatenate([always[:0], *grams]), pa.int32())], ["file_sha256", "gram"])

    texts = files.where(F.col("content_text").isNotNull()).select("file_sha256", F.lower("content_text").alias("text"))
    return texts.mapInArrow(index, "file_sha256 string, gram int")


def _asked_grams(searches: DataFrame) -> DataFrame:
    """(search_id, gram) for every sequence that a search could be looked up by."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [search_grams(t, c) for t, c in zip(batch.column("needles").to_pylist(), batch.column("case_sensitive").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("search_id"), pa.array(grams, pa.list_(pa.int32()))], ["search_id", "grams"])

    asked = searches.select("search_id", "needles", "case_sensitive").mapInArrow(ask, "search_id string, grams array<int>")
    return asked.select("search_id", F.explode("grams").alias("gram"))


def with_search(tasks: DataFrame) -> DataFrame:
    """`tasks` (terms, case_sensitive) with needles, the terms as they are compared, and search_id."""
    lowered = F.transform("terms", lambda t: F.when(F.col("case_sensitive"), t).otherwise(F.lower(t)))
    found = tasks.withColumn("needles", F.array_sort(F.array_distinct(lowered)))
    return found.withColumn("search_id", F.sha2(F.to_json(F.struct("needles", "case_sensitive")), 256))


def matching_files(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Rows of `files` that hold all terms of a search, once per distinct search.

    `files` needs file_sha256 and content_text. `tasks` comes from `with_search`; its
    searches are carried as search_id, needles and case_sensitive.
    """
    searches = staged(tasks.select("search_id", "needles", "case_sensitive").dropDuplicates(["search_id"]), "searches")
    asked = staged(_asked_grams(searches), "grams")
    # There are at most 2^24 sequences of three bytes, however many terms are searched.
    codes = np.array([row.gram for row in asked.select("gram").distinct().toLocalIterator()], np.int32)
    postings = staged(index_texts(files, codes).distinct(), "postings")
    counts = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram"))["gram"].alias("gram")
    looked_up = staged(asked.join(counts, "gram", "left").groupBy("search_id").agg(rarest), "looked-up")
    candidates = staged(postings.join(looked_up, "gram").select("file_sha256", "search_id"), "candidates")
    return files.join(candidates.join(searches, "search_id"), "file_sha256").where(holds_all(F.col("content_text")))


def holds_all(text: Column) -> Column:
    """Whether a text holds every needle of its row's search."""
    compared = F.when(F.col("case_sensitive"), text).otherwise(F.lower(text))
    # The one-element array binds the lower-cased text, so it is made once and not per needle.
    return F.exists(F.array(compared), lambda bound: F.forall("needles", lambda needle: bound.contains(needle)))


def glob_regex(pattern: Column) -> Column:
    """Anchored regex for a shell-style pattern column: `*` any run, `?` one character."""
    escaped = F.regexp_replace(pattern, r"([\\.\[\]{}()+^$|])", r"\\$1")
    wild = F.regexp_replace(F.regexp_replace(escaped, r"\*", ".*"), r"\?", ".")
    return F.concat(F.lit("^"), wild, F.lit("$"))


def selects_app(patterns: Column, app_id: Column) -> Column:
    """Whether any shell-style pattern of a list selects an app."""
    named = F.array_contains(patterns, "*") | F.array_contains(patterns, app_id)
    return F.coalesce(named, F.lit(False)) | F.exists(
        F.filter(patterns, lambda p: p.contains("*") | p.contains("?")), lambda p: F.regexp_like(app_id, glob_regex(p))
    )
