"""The best documents for each query text, by the weights of the terms they share.

Documents are indexed in blocks: per block, the occurrences of every term that a query asks
for. For one query, the bitmaps of its terms are combined into a mask per document that says
which of its terms the document holds, and documents with equal masks form a group. The
largest weight that each term reaches in the block bounds the score of a whole group, so the
groups are scored in descending order of their bounds until no further one can reach the
best scores so far. These carry over from block to block within a task.

Queries are answered in sets of bounded size. A set's terms go to every task, and each task
returns at most `k` documents per query, so neither documents nor postings are ever gathered.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z. They are
compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droidsift.llm.staging import staged
from droidsift.llm.words import Texts, find_words, hash_spans, lower_ascii, text_slices

# Queries answered in one pass over the documents; more take further passes.
QUERIES_PER_PASS = 5000

_BREAKS = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])

_POSTINGS = (
    "n_docs long, n_terms long, doc_ids array<bigint>, lengths array<bigint>, "
    "terms array<int>, rows array<int>, counts array<int>"
)
_FOUND = "query int, doc_id long, score long"


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts in order, and where each text's terms begin."""
    texts = lower_ascii(texts)
    found = find_words(texts, _BREAKS)
    return hash_spans(texts.data, found.starts, found.ends), found.first


def _query_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct term hashes of each query text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                hashes, first = term_hashes(texts)
                sets = [np.unique(hashes[low:high]).view(np.int64) for low, high in zip(first[:-1], first[1:], strict=True)]
                ids = batch.column("item_id").slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], ["item_id", "terms"])

    one_each = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    return one_each.mapInArrow(split, "item_id long, terms array<bigint>").where(F.size("terms") > 0)


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Blocks of documents with their postings for the terms in `vocabulary`, sorted by term and row."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                hashes, first = term_hashes(texts)
                lengths = np.diff(first)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                asked = vocabulary[at] == hashes
                rows = np.repeat(np.arange(len(texts)), lengths)[asked]
                keys, counts = np.unique(at[asked] * len(texts) + rows, return_counts=True)
                ids = batch.column("doc_id").slice(texts.first_row, len(texts)).to_numpy()
                values = [ids, lengths, keys // len(texts), keys % len(texts), counts]
                lists = [pa.array([v], pa.list_(t)) for v, t in zip(values, [pa.int64()] * 2 + [pa.int32()] * 3, strict=True)]
                totals = [pa.array([int(n)], pa.int64()) for n in ((lengths > 0).sum(), lengths.sum())]
                names = ["n_docs", "n_terms", "doc_ids", "lengths", "terms", "rows", "counts"]
                yield pa.RecordBatch.from_arrays(totals + lists, names)

    return docs.select("doc_id", "text").mapInArrow(index, _POSTINGS)


def _document_counts(blocks: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the query set occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    counts = np.zeros(size, np.int64)
    for row in blocks.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.term] = row.n
    return counts


class _Block:
    """One block's postings with their weights, ready to answer queries."""

    def __init__(self, batch: pa.RecordBatch, at: int, weights: np.ndarray, n_docs: int, n_terms: int):
        self.doc_ids, lengths, terms, rows, counts = (
            batch.column(name)[at].values.to_numpy().astype(np.int64) for name in ("doc_ids", "lengths", "terms", "rows", "counts")
        )
        self.rows = rows
        self.keys = terms * len(self.doc_ids) + rows
        long_ = 10 + 90 * lengths * n_docs // n_terms
        self.scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * long_[rows]))
        self.terms, self.first = np.unique(terms, return_index=True)
        self.last = np.append(self.first[1:], len(terms))
        self.most = np.maximum.reduceat(self.scores, self.first) if len(terms) else self.scores

    def mask_groups(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct masks of the documents over the terms at `places`, and each document's mask."""
        masks = np.zeros((len(self.doc_ids), len(places) // 64 + 1), np.uint64)
        for k, place in enumerate(places.tolist()):
            masks[self.rows[self.first[place] : self.last[place]], k // 64] |= np.uint64(1 << k % 64)
        if masks.shape[1] == 1:
            groups, group_of = np.unique(masks[:, 0], return_inverse=True)
            groups = groups[:, None]
        else:
            groups, group_of = np.unique(masks, axis=0, return_inverse=True)
        bits = np.unpackbits(np.ascontiguousarray(groups).view(np.uint8), axis=1, bitorder="little")[:, : len(places)]
        return bits, group_of.ravel()

    def exact_scores(self, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        wanted = self.terms[places][:, None] * len(self.doc_ids) + rows
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.scores[at], 0).sum(0)

    def improve(self, best: list[tuple[int, int]], asked: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (-score, doc_id) of `best` and this block's documents for one query."""
        places = np.searchsorted(self.terms, asked)
        places = places[(places < len(self.terms)) & (self.terms[np.minimum(places, len(self.terms) - 1)] == asked)]
        if not len(places):
            return best
        bits, group_of = self.mask_groups(places)
        bounds = bits.astype(np.int64) @ self.most[places]
        by_bound = np.argsort(-bounds[group_of], kind="stable")
        sorted_bounds = -bounds[group_of][by_bound]
        done, step = 0, 4 * k
        while done < len(by_bound):
            # A group whose bound equals the last score may still win by its doc_ids.
            needed = max(-best[-1][0], 1) if len(best) == k else 1
            end = min(int(np.searchsorted(sorted_bounds, -needed, side="right")), done + step)
            if end <= done:
                break
            rows = by_bound[done:end]
            scores = self.exact_scores(rows, places)
            good = scores >= needed
            best = sorted(best + list(zip((-scores[good]).tolist(), self.doc_ids[rows[good]].tolist(), strict=True)))[:k]
            done, step = end, 2 * step
        return best


def _search(blocks: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for at in range(batch.num_rows):
                block = _Block(batch, at, weights, n_docs, n_terms)
                if len(block.terms):
                    best = [block.improve(found, asked, k) for found, asked in zip(best, queries, strict=True)]
        rows = [(query, doc_id, -score) for query, found in enumerate(best) for score, doc_id in found]
        columns = [pa.array([row[c] for row in rows], t) for c, t in enumerate([pa.int32(), pa.int64(), pa.int64()])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return blocks.drop("n_docs", "n_terms").mapInArrow(search, _FOUND)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """Per item_id, its `k` best documents: item_id, rank (from 1), doc_id, score.

    `docs` needs doc_id and text, `items` item_id and text; other columns are ignored. Equal
    scores rank by doc_id, and documents that share no weighty term with an item are not
    returned. Null and empty texts have no terms. Rows without an id are left out; of rows
    that repeat an item_id the smallest text counts, while rows that repeat a doc_id are
    documents of their own. Without documents or items the result is empty.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark = docs.sparkSession
    results = []
    for part in batched(staged(_query_terms(items), "queries").toLocalIterator(), queries_per_pass):
        queries = [np.array(row.terms, np.int64).view(np.uint64) for row in part]
        vocabulary = np.unique(np.concatenate(queries))
        queries = [np.searchsorted(vocabulary, terms) for terms in queries]
        blocks = staged(_index(docs, vocabulary), "postings")
        n_docs, n_terms = blocks.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        if not n_terms:
            continue
        counts = _document_counts(blocks, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in counts.tolist()], np.int64)
        found = _search(blocks, queries, weights, n_docs, n_terms, k)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        ids = spark.createDataFrame([(n, row.item_id) for n, row in enumerate(part)], "query int, item_id long")
        best = found.withColumn("rank", place).where(F.col("rank") <= k)
        results.append(best.join(ids, "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    whole = results[0]
    for more in results[1:]:
        whole = whole.union(more)
    return whole
