"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its distinct word shingles; two documents are linked when
their sets have a Jaccard similarity of at least `percent` / 100.

1. Documents with equal sets form a class, and only its smallest doc_id goes on.
2. Each set keeps its smallest hashes. A document's retained values go into inverted
   lists, and documents that meet in a list are candidates.
3. Sketches of both sets estimate the similarity of their union; clearly different
   pairs are dropped there.
4. What is left is confirmed on the full sets.

Passages that very many documents share would put all of these into a few lists.
Shingles are therefore counted first in a table of fixed size, and those in crowded
cells sort behind all others. The order is the same for every document, so it changes
the length of the lists and not the result. `retained_count` says how many values keep
the chance of missing a link below one in a billion; for small sets it is the exact
number after which no link can be missed.

Large groups of near copies share lists, too. Each list is first compared with one of
its members only, the one whose shingles are the most common. In a group of near copies
that is the text the others were made from, so this links the group; afterwards only
documents that are still in different components are compared with each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droidsift.llm.staging import staged
from droidsift.llm.words import find_words, hash_runs, hash_spans, lower_ascii, mix, runs_inside, shingle_sets, text_slices
from droidsift.operators.components import connected_components

SKETCH_SIZE = 64
# Cells of the shingle counts. A shingle is common if its cell holds COMMON_BASE more
# than COMMON_TIMES the mean.
CELL_BITS = 20
COMMON_BASE = 16
COMMON_TIMES = 1.5
# ln(1e9): the chance of missing a link stays below one in a billion.
MISS_EXPONENT = 20.7
# Estimates lie within this much of the true similarity, six standard deviations.
ESTIMATE_MARGIN = 0.3

CROWDED = 255
# Hashes are unsigned and Spark's longs are signed. With the top bit flipped, both sort alike.
_TOP_BIT = np.uint64(1 << 63)

# Size of the bitmap that tells whose full sets are needed: 8 MB.
FILTER_BITS = 26

_COUNT_PARTS = 64
_COUNT_SCHEMA = "part int, counts binary"
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, n_common long, set_id binary, commonness double, sketch array<bigint>, retained array<bigint>"
)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def cell_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How full each cell of the shingle counts is over all documents; CROWDED marks common ones.

    The counts have a fixed size whatever the input, so they can be added up per task,
    then per part of the table, and sent to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                texts = lower_ascii(texts)
                words = find_words(texts)
                runs = hash_runs(hash_spans(texts.data, words.starts, words.ends), width)
                total += np.bincount(_cells(runs[runs_inside(words.first, width)]), minlength=len(total))
        yield _parts(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        rows = total.reshape(_COUNT_PARTS, -1)
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows[part] += np.frombuffer(counts, np.uint32)
        yield _parts(total)

    def _parts(total: np.ndarray) -> pa.RecordBatch:
        rows = np.minimum(total, 0xFFFFFFFF).astype(np.uint32).reshape(_COUNT_PARTS, -1)
        used = [k for k in range(_COUNT_PARTS) if rows[k].any()]
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([rows[k].tobytes() for k in used], pa.binary())], ["part", "counts"]
        )

    counts = docs.select("text").mapInArrow(count, _COUNT_SCHEMA).repartition("part").mapInArrow(add, _COUNT_SCHEMA)
    table = np.zeros((_COUNT_PARTS, (1 << CELL_BITS) // _COUNT_PARTS), np.int64)
    for row in counts.toLocalIterator():
        table[row.part] += np.frombuffer(row.counts, np.uint32)
    limit = COMMON_BASE + COMMON_TIMES * table.mean()
    return np.minimum(table.ravel() * CROWDED / limit, CROWDED).astype(np.uint8)


def retained_count(size: int, rare: int, percent: int) -> int:
    """How many of a set's values, rare ones first, must be kept to find its links.

    A similar set lacks at most `most` of the `size` values. Keeping one value more is
    always enough. Among the `rare` values, which are in random order, fewer will do:
    the chance that another set lacks all of them falls with each value kept.
    """
    most = size * (100 - percent) // 100
    if rare > most:
        enough = math.ceil(MISS_EXPONENT / math.log(rare / most)) if most else 1
        # Past the rare values the bound above no longer holds; common values then count.
        if enough > rare:
            enough = most + 1
    else:
        enough = rare + math.ceil(MISS_EXPONENT / math.log(100 / (100 - percent)))
    return min(enough, most + 1)


def sketch_documents(docs: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: set size, a digest and the mean level of the set, its sketch and retained values."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                sizes, common, digests, commonness, sketches, retained = [], [], [], [], [], []
                for values in shingle_sets(lower_ascii(texts), width):
                    found = levels[_cells(values)]
                    late = found == CROWDED
                    commonness.append(float(found.mean()) if len(values) else 0.0)
                    rare = values[~late]
                    keep = retained_count(len(values), len(rare), percent) if len(values) else 0
                    sizes.append(len(values))
                    common.append(int(late.sum()))
                    digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                    sketches.append((values[:SKETCH_SIZE] ^ _TOP_BIT).view(np.int64))
                    retained.append(np.concatenate([rare[:keep], values[late][: max(keep - len(rare), 0)]]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first_row, len(texts)),
                        pa.array(sizes, pa.int64()),
                        pa.array(common, pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(commonness, pa.float64()),
                        pa.array(sketches, pa.list_(pa.int64())),
                        pa.array(retained, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "n_common", "set_id", "commonness", "sketch", "retained"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, _SKETCH_SCHEMA)


def _slots(ids: pa.Array) -> np.ndarray:
    return (mix(ids.to_numpy().view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds a set bit for every id (one column), and for few others."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            marked[_slots(batch.column(0))] = True
        yield _bytes(marked)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros((_COUNT_PARTS, (1 << FILTER_BITS) // _COUNT_PARTS), bool)
        for batch in batches:
            for part, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                marked[part] |= np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        yield _bytes(marked)

    def _bytes(marked: np.ndarray) -> pa.RecordBatch:
        rows = marked.reshape(_COUNT_PARTS, -1)
        used = [k for k in range(_COUNT_PARTS) if rows[k].any()]
        bits = [np.packbits(rows[k]).tobytes() for k in used]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(bits, pa.binary())], ["part", "counts"])

    table = np.zeros((_COUNT_PARTS, (1 << FILTER_BITS) // _COUNT_PARTS // 8), np.uint8)
    for row in ids.mapInArrow(mark, _COUNT_SCHEMA).repartition("part").mapInArrow(unite, _COUNT_SCHEMA).toLocalIterator():
        table[row.part] |= np.frombuffer(row.counts, np.uint8)
    return table.ravel()


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles) of the wanted documents and a few others, without shuffling any text."""
    kept = _id_filter(wanted)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slots(batch.column("doc_id"))
            batch = batch.filter(pa.array((kept[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1))
            for texts in text_slices(batch.column("text")):
                sets = [values.tobytes() for values in shingle_sets(lower_ascii(texts), width)]
                ids = batch.column("doc_id").slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(build, "doc_id long, shingles binary")


def _may_link(one: Column, two: Column, is_common: Column, percent: int) -> Column:
    """Whether two documents that meet in a value's list can be similar enough.

    In the list of a common value, the pair is only of interest if it shares no rare
    shingle: documents that keep common values keep all their rare ones, too, so it would
    also meet in the list of that one. All it can share are then common shingles.
    """
    most = F.least(one["n_shingles"], two["n_shingles"])
    shared = F.when(is_common, F.least(one["n_common"], two["n_common"])).otherwise(most)
    return shared * 100 >= (one["n_shingles"] + two["n_shingles"] - shared) * percent


def _confirm(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough, after the sketches' estimate.

    Full sets are as large as the texts, so only documents of likely pairs get one.
    """

    def both_sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = shared >= F.size(union) * (percent / 100 - ESTIMATE_MARGIN)
    pairs = staged(both_sides(pairs, sketches, "sketch").where(likely).select("a", "b"), "likely")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staged(_full_sets(docs, wanted, width), "sets")

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both_sides(pairs, sets, "shingles").mapInArrow(exact, "a long, b long")


def _labelled(lists: DataFrame, links: DataFrame) -> DataFrame:
    """`lists` with each document's component so far, where a list has several."""
    parts = connected_components(links).withColumnsRenamed({"node": "doc_id"})
    lists = lists.join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    several = lists.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return lists.join(several.where("low < high"), "value")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per doc_id: n_shingles, component_id (smallest linked doc_id) and kept.

    `docs` needs doc_id and text; other columns are ignored. A-Z count as a-z. A null or
    blank text has no shingles and is linked with nothing. Rows that repeat a doc_id
    count once; should their texts differ, a link of any of them counts. A row without doc_id can't be linked; it comes back with a null
    component_id and kept set.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = staged(sketch_documents(docs, width, percent, cell_levels(docs, width)), "sketches")
    named = found.where("doc_id is not null")
    narrow = named.groupBy("doc_id").agg(F.min(F.struct("set_id", "n_shingles")).alias("s")).select("doc_id", "s.*")
    classes = narrow.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))

    first = named.join(classes, (F.col("doc_id") == F.col("first_id")) & (named.set_id == classes.set_id), "left_semi")
    first = first.dropDuplicates(["doc_id"])
    values = F.posexplode("retained").alias("at", "value")
    doc = F.struct("commonness", -F.col("doc_id"), "doc_id", "n_shingles", "n_common").alias("doc")
    postings = first.select("doc_id", "n_shingles", "n_common", doc, values).withColumn(
        "is_common", F.col("at") >= F.col("n_shingles") - F.col("n_common")
    )
    hubs = postings.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("hub")).where("n > 1")
    lists = staged(postings.join(hubs.select("value", "hub"), "value").select("value", "is_common", "doc_id", "doc", "hub"), "lists")
    listed = lists.select("doc_id").distinct()
    sketches = staged(first.select("doc_id", "sketch", "retained").join(listed, "doc_id", "left_semi"), "listed")

    pairs = (
        lists.where((F.col("doc_id") != F.col("hub.doc_id")) & _may_link(F.col("doc"), F.col("hub"), F.col("is_common"), percent))
        .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))
        .distinct()
    )
    links = staged(_confirm(pairs, sketches, docs, width, percent), "links")
    left = staged(_labelled(lists.drop("hub"), links), "open")

    left = left.join(sketches.select("doc_id", "retained"), "doc_id")
    columns = ("doc_id", "doc", "component", "retained")
    one, two = (left.select("value", "is_common", *(F.col(c).alias(f"{c}_{s}") for c in columns)) for s in "ab")
    # Documents may share several lists; the first value both keep, rare ones first, counts.
    first_shared = F.get(F.array_intersect("retained_a", "retained_b"), F.lit(0))
    rest = (
        one.join(two.drop("is_common"), "value")
        .where((F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("component_a") != F.col("component_b")))
        .where(_may_link(F.col("doc_a"), F.col("doc_b"), F.col("is_common"), percent))
        .where(F.col("value") == first_shared)
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
        .distinct()
    )
    links = links.union(staged(_confirm(rest, sketches, docs, width, percent), "links"))

    parts = connected_components(links).withColumnsRenamed({"node": "first_id"})
    classes = classes.join(parts, "first_id", "left").select("set_id", F.coalesce("component", "first_id").alias("component_id"))
    result = (
        narrow.join(classes, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )
    unnamed = found.where("doc_id is null").select(
        "doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept")
    )
    return result.union(unnamed)
