"""Benchmark items that occur inside documents, by MinHash containment search.

An item is found in a document that holds at least `percent` of the item's word shingles.
Items are short and documents long, so the search sketches the items only: in a sketch of
a long document a short passage would vanish. Items are partitioned by size, and each
partition keeps as many of its items' smallest hashes as its sizes need, so that a document
holding the item misses all of them with a chance below one in a billion (or never, for
small items). Documents that hold a kept hash are candidates and are confirmed on the full
shingle sets.

Everything runs as column expressions and equi-joins. Spark broadcasts the item hashes
while they are small and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droidsift.llm.staging import staged

# Kept hashes per item: ln(1e9) / ln(1 / 0.2) for the default of 80%.
MISS_EXPONENT = 20.7


def shingle_hashes(text: Column, *widths: int) -> Column:
    """Hashes of all runs of each number of words, A-Z as a-z; none for null or shorter texts."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def runs(w: Column, width: int) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))
        return F.when(F.size(w) >= width, hashes).otherwise(F.array().cast("array<bigint>"))

    # The one-element array binds the words, so they are split once and not per run.
    found = F.transform(F.array(words), lambda w: F.concat(*(runs(w, width) for width in widths)))
    return F.coalesce(F.get(found, F.lit(0)), F.array().cast("array<bigint>"))


def _sketched_items(items: DataFrame, width: int, percent: int) -> DataFrame:
    """(item_id, shingles, kept): the kept hashes depend on the item's size partition."""
    # The first number of words, from `width` down, that the item has is its shingles' size.
    hashes = F.lit(None).cast("array<bigint>")
    words = F.lit(0)
    for size in range(1, width + 1):
        own = shingle_hashes(F.col("text"), size)
        hashes, words = F.when(F.size(own) > 0, own).otherwise(hashes), F.when(F.size(own) > 0, size).otherwise(words)
    sets = items.select("item_id", F.array_sort(F.array_distinct(hashes)).alias("shingles"), words.alias("width"))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    certain = F.floor(largest * (100 - percent) / 100) + 1
    likely = F.ceil(F.lit(MISS_EXPONENT) / F.log(F.lit(100 / (100 - percent)))) if percent < 100 else F.lit(1)
    kept = F.slice("shingles", 1, F.least(certain, likely).cast("int"))
    return sets.where(F.size("shingles") > 0).select("item_id", "shingles", "width", kept.alias("kept"))


def find_benchmark_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, shared, n_shingles) for every item found in a document.

    `docs` needs doc_id and text, `items` item_id and text; other columns are ignored.
    An item with fewer than `width` words counts as one shingle and is found wherever these
    words follow each other; an item without words is never found. Rows that repeat an id
    count once per pair of ids; rows with a null id are left out.
    """
    sketched = staged(_sketched_items(items.where("item_id is not null"), width, percent), "sketched-items")
    # At most `width` numbers; documents are cut into runs of these sizes only.
    widths = [row.width for row in sketched.select("width").distinct().orderBy("width").collect()] or [width]
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    lists = sketched.select("item_id", F.explode("kept").alias("hash"))
    found = texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), *widths)).alias("hash"))
    # Written out, the candidates have a known size, and as long as they are few, Spark sends
    # them to the texts instead of shuffling the texts.
    candidates = staged(found.join(lists, "hash").groupBy("doc_id").agg(F.collect_set("item_id").alias("items")), "candidates")
    shared = F.size(F.array_intersect("shingles", "doc_shingles"))
    return (
        texts.join(candidates, "doc_id")
        .select("doc_id", shingle_hashes(F.col("text"), *widths).alias("doc_shingles"), "items")
        .select("doc_id", "doc_shingles", F.explode("items").alias("item_id"))
        .join(sketched.select("item_id", "shingles"), "item_id")
        .select("doc_id", "item_id", shared.cast("long").alias("shared"), F.size("shingles").cast("long").alias("n_shingles"))
        .where(F.col("shared") * 100 >= F.col("n_shingles") * percent)
        .distinct()
    )
