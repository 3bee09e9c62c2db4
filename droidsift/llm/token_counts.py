"""Document lengths from flat token files that have no index, by a separator scan.

A file holds nothing but ids, documents end to end, each closed by the end-of-document id.
Tasks read ranges of its bytes, however long the file, and search block after block for that
id. What lies before a block's first separator belongs to a document that began in an
earlier block; a prefix scan over the blocks of a file, which sees three numbers per block,
adds it up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from droidsift.llm.staging import staged
from droidsift.llm.tokens import read_definition, text_encoder
from droidsift.llm.words import text_slices
from droidsift.sources.folders import list_tree, open_root, tasks_for

BLOCK_IDS = 1 << 16
# Blocks that lie together and are read by one task in turn.
RANGE_BLOCKS = 512
# Encoded pieces of text that a task remembers, about 200 bytes each.
REMEMBERED_PIECES = 300_000


def write_flat_files(docs: DataFrame, root: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the token ids of `docs` as flat files below `root`, one per partition.

    Returns which document lies where: stream (the file), document (its number there) and
    doc_id. A task that is run again writes a file of its own, so only files named in the
    result count. Ids take 2 bytes where the vocabulary allows, otherwise 4, little-endian.
    A null text has its end id only, and text that spells the separator stays text.
    """
    definition = read_definition(tokenizer)
    open_root(root)[0].create_dir(open_root(root)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream, number = text_encoder(definition, True, REMEMBERED_PIECES), f"{uuid.uuid4().hex}.ids", 0
        dtype = f"<u{encoder.id_bytes(end_id)}"
        system, base = open_root(root)
        with system.open_output_stream(f"{base}/{stream}", compression=None) as file:
            for batch in batches:
                for texts in text_slices(batch.column("text")):
                    file.write(encoder.encode(texts, end_id)[0].astype(dtype).tobytes())
                    columns = {
                        "stream": pa.array([stream] * len(texts)),
                        "document": pa.array(np.arange(number, number + len(texts))),
                        "doc_id": batch.column("doc_id").slice(texts.first_row, len(texts)),
                    }
                    yield pa.RecordBatch.from_pydict(columns)
                    number += len(texts)
        encoder.forget()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return staged(rows.mapInArrow(write, "stream string, document long, doc_id long"), "flat-files")


def read_flat_files(spark: SparkSession, root: str, id_bytes: int, written: DataFrame | None = None) -> DataFrame:
    """(stream, block, ids) of the raw id files below `root`, of any length.

    `stream` is the path below `root`. With `written`, the result of `write_flat_files`, only
    files that it names are read, not what a lost task left. A file that ends within an id is
    an error.
    """
    files = list_tree(spark, root).where("length > 0").select(F.col("path").alias("stream"), "length")
    if written is not None:
        files = files.join(written.select("stream").distinct(), "stream", "left_semi")
    block_bytes, blocks = BLOCK_IDS * id_bytes, RANGE_BLOCKS
    size = block_bytes * blocks
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % id_bytes:
                    raise ValueError(f"{row['stream']} ends within an id")
                with system.open_input_file(f"{base}/{row['stream']}") as file:
                    for block in range(row["part"] * blocks, min((row["part"] + 1) * blocks, -(-row["length"] // block_bytes))):
                        ids = file.read_at(block_bytes, block * block_bytes)
                        yield pa.RecordBatch.from_pydict({"stream": [row["stream"]], "block": pa.array([block], pa.int64()), "ids": pa.array([ids], pa.binary())})

    parts = files.select("stream", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size))).alias("part"))
    return parts.repartition(tasks_for(total, size), "stream", "part").mapInArrow(read, "stream string, block long, ids binary")


def count_tokens(blocks: DataFrame, end_id: int, id_bytes: int) -> DataFrame:
    """Per document of each stream: stream, document (its number), start, n_tokens, complete.

    `blocks` has stream, block and ids (little-endian). n_tokens counts the separator.
    Ids after a stream's last separator come back as a document with complete unset. An
    empty block or null ids count as no ids.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, sizes = [], []
            for ids in batch.column("ids"):
                found = np.frombuffer(ids.as_buffer(), f"<u{id_bytes}") if ids.is_valid else np.zeros(0, np.uint32)
                ends.append(np.flatnonzero(found == end_id) + 1)
                sizes.append(len(found))
            columns = {
                "stream": batch.column("stream"),
                "block": batch.column("block"),
                "ends": pa.array(ends, pa.list_(pa.int64())),
                "size": pa.array(sizes, pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    scanned = staged(
        blocks.select(F.col("stream").cast("string").alias("stream"), F.col("block").cast("long").alias("block"), "ids").mapInArrow(
            scan, "stream string, block long, ends array<bigint>, size long"
        ),
        "separators",
    )
    earlier = Window.partitionBy("stream").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(column.over(earlier), F.lit(0))
    # One file may hold most of the corpus, so its window sees sums and not the positions.
    sums = scanned.select("stream", "block", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("end"))
    sums = sums.withColumn("before", before(F.sum("size"))).withColumn("last", F.col("before") + F.col("end"))
    # `begin` is the end of the last document that closed in an earlier block.
    sums = sums.select("*", before(F.max("last")).alias("begin"), before(F.sum("n")).alias("number"))
    found = scanned.where(F.size("ends") > 0).select("stream", "block", "ends").join(sums.drop("size"), ["stream", "block"])
    ended = (
        found.select("stream", "before", "begin", "number", "ends", F.posexplode("ends").alias("k", "end"))
        .select(
            "stream",
            (F.col("number") + F.col("k")).alias("document"),
            F.when(F.col("k") == 0, F.col("begin")).otherwise(F.col("before") + F.get("ends", F.col("k") - 1)).alias("start"),
            (F.col("before") + F.col("end")).alias("stop"),
        )
        .select("stream", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"), F.lit(True).alias("complete"))
    )
    whole = sums.groupBy("stream").agg(
        F.sum("n").alias("document"), F.coalesce(F.max("last"), F.lit(0)).alias("start"), F.sum("size").alias("size")
    )
    rest = whole.where("size > start").select(
        "stream", "document", "start", (F.col("size") - F.col("start")).alias("n_tokens"), F.lit(False).alias("complete")
    )
    return ended.union(rest)
