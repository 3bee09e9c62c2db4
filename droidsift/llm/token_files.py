"""Token files: range-coded ids of a corpus in document order, decodable in parallel.

A corpus is a folder with two Parquet tables. `frequencies` holds the frequency table that
all blocks share. `segments` holds runs of whole documents of about SEGMENT_IDS ids, each
with its document ids and lengths, and for every stripe of the segment a checkpoint (the
coder states and the place in the stream) and a checksum. A reader can start at any stripe.

Writing takes one pass that encodes the texts in range-partitioned order, one that counts
the ids, and one that codes them. Only the frequency table, whose size is the vocabulary's,
passes through the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from droidsift.llm.range_coding import LANES, STEPS, FrequencyTable, decode_stripe, encode_stripe
from droidsift.llm.staging import staged
from droidsift.llm.tokens import read_definition, text_encoder
from droidsift.llm.words import text_slices

SEGMENT_IDS = 1 << 20

# `before` counts the ids in earlier segments of the same part.
_PLAIN = "part int, before long, doc_ids array<bigint>, lengths array<bigint>, ids binary"
_CODED = (
    "part int, before long, doc_ids array<bigint>, lengths array<bigint>, "
    "stripe_ids array<bigint>, stripe_ends array<bigint>, checksums array<bigint>, states binary, stream binary"
)
_LISTS = pa.list_(pa.int64())


def _plain_segments(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Ids of the documents in order; a part is a partition of the ordered documents."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(definition), TaskContext.get().partitionId()
        dtype = f"<u{encoder.id_bytes(end_id)}"
        waiting, size, before = [], 0, 0

        def segment() -> pa.RecordBatch:
            doc_ids, lengths, ids = zip(*waiting, strict=True)
            columns = {
                "part": pa.array([part], pa.int32()),
                "before": pa.array([before], pa.int64()),
                "doc_ids": pa.array([[i for some in doc_ids for i in some]], _LISTS),
                "lengths": pa.array([np.concatenate(lengths)], _LISTS),
                "ids": pa.array([b"".join(ids)], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for texts in text_slices(batch.column("text")):
                ids, bounds = encoder.encode(texts, end_id)
                mine = doc_ids[texts.first_row : texts.first_row + len(texts)]
                waiting.append((mine, np.diff(bounds), ids.astype(dtype).tobytes()))
                size += len(ids)
                if size >= SEGMENT_IDS:
                    yield segment()
                    waiting, size, before = [], 0, before + size
        if waiting:
            yield segment()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _PLAIN)


def _count_ids(segments: DataFrame, dtype: str) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                new = np.bincount(np.frombuffer(ids.as_buffer(), dtype), minlength=len(total))
                new[: len(total)] += total
                total = new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    rows = segments.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((row.id for row in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of `docs`, ordered by doc_id, to the new folder `path`.

    `docs` needs doc_id and text; other columns are ignored. A null text has only its end
    id. Repeated doc_ids are kept as documents of their own, and null ones come first.
    """
    definition = read_definition(tokenizer)
    dtype = f"<u{text_encoder(definition).id_bytes(end_id)}"
    plain = staged(_plain_segments(docs, definition, end_id), "token-ids")
    table = FrequencyTable.from_counts(_count_ids(plain, dtype))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = np.frombuffer(batch.column("ids")[row].as_buffer(), dtype).astype(np.uint32)
                stripes = [ids[k : k + LANES * STEPS] for k in range(0, len(ids), LANES * STEPS)]
                states, streams = zip(*(encode_stripe(stripe, table) for stripe in stripes), strict=True)
                columns = {name: batch.column(name).slice(row, 1) for name in ("part", "before", "doc_ids", "lengths")}
                columns |= {
                    "stripe_ids": pa.array([[len(stripe) for stripe in stripes]], _LISTS),
                    "stripe_ends": pa.array([np.cumsum([len(stream) for stream in streams])], _LISTS),
                    "checksums": pa.array([[zlib.crc32(stripe.tobytes()) for stripe in stripes]], _LISTS),
                    "states": pa.array([np.concatenate(states).tobytes()], pa.binary()),
                    "stream": pa.array([np.concatenate(streams).tobytes()], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    used = np.flatnonzero(table.frequency)
    rows = list(zip(used.tolist(), table.frequency[used].tolist(), strict=True))
    docs.sparkSession.createDataFrame(rows, "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    plain.mapInArrow(encode, _CODED).write.parquet(f"{path}/segments")


def _read_frequencies(spark: SparkSession, path: str) -> FrequencyTable:
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    frequency = np.zeros(max((row.id for row in rows), default=0) + 1, np.int64)
    for row in rows:
        frequency[row.id] = row.frequency
    return FrequencyTable(frequency.astype(np.uint64), (np.cumsum(frequency) - frequency).astype(np.uint64))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids before it in the corpus), n_tokens and ids.

    `ids` are little-endian unsigned 32-bit integers. A stripe that does not match its
    checksum raises an error.
    """
    table = _read_frequencies(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of_slots = table.ids_of_slots()
        for batch in batches:
            for row in batch.to_pylist():
                states = np.frombuffer(row["states"], np.uint64).reshape(-1, LANES)
                stream = np.frombuffer(row["stream"], np.uint32)
                begin, stripes = 0, []
                for k, (count, end, checksum) in enumerate(zip(row["stripe_ids"], row["stripe_ends"], row["checksums"], strict=True)):
                    stripes.append(decode_stripe(count, states[k], stream[begin:end], table, ids_of_slots))
                    if zlib.crc32(stripes[-1].tobytes()) != checksum:
                        raise ValueError(f"stripe {k} after {row['before']} ids of part {row['part']} is damaged")
                    begin = end
                ids = np.concatenate(stripes)
                bounds = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
                columns = {
                    "part": pa.array(np.full(len(bounds) - 1, row["part"], np.int32)),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["before"] + bounds[:-1]),
                    "n_tokens": pa.array(np.diff(bounds)),
                    "ids": pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)]
                    ).cast(pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    segments = spark.read.schema(_CODED).parquet(f"{path}/segments")
    sizes = segments.select("part", F.explode("lengths").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    # One row for each partition that was written, whatever the number of documents.
    documents = segments.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids")
