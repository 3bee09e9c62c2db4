"""Packing of documents into training sequences along a space-filling curve.

A document's words are hashed to points in a few dimensions, and the direction in which their
mean lies from the corpus's mean is the document's own point. Its place on the Hilbert curve through that space is one
number, so ordering a corpus by similarity is a range-partitioned sort. The ids are then
laid end to end along the curve and cut every `length` ids, so neighbours share sequences.

Only the end of each partition leaves less than a full sequence. It is cut into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.llm.tokens import read_definition, text_encoder
from droidsift.llm.words import Texts, find_words, hash_spans, lower_ascii, text_slices

DIMENSIONS = 4
# Encoded pieces of text that a task remembers, about 200 bytes each. Sorted rows and open
# sequences need memory as well.
REMEMBERED_PIECES = 300_000
# Bits of each coordinate; the curve's number takes DIMENSIONS times as many.
BITS = 12

_PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def word_sums(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each text's word points, one row of DIMENSIONS numbers, and its word count."""
    texts = lower_ascii(texts)
    words = find_words(texts)
    hashes = hash_spans(texts.data, words.starts, words.ends)
    sums = np.zeros((len(texts), DIMENSIONS))
    for axis in range(DIMENSIONS):
        values = ((hashes >> np.uint64(16 * axis)) & np.uint64(0xFFFF)).astype(np.float64) / 32767.5 - 1
        sums[:, axis] = np.diff(np.concatenate([[0], np.cumsum(values)])[words.first])
    return sums, np.diff(words.first)


def document_points(texts: Texts, centre: np.ndarray) -> np.ndarray:
    """Whole coordinates of the direction in which each text's mean lies from the `centre`.

    Means of long texts lie closer to the centre than those of short ones. Their directions
    don't, so texts are not sorted by length. A text without words has the origin as its mean.
    """
    sums, counts = word_sums(texts)
    away = sums / np.maximum(counts, 1)[:, None] - centre
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    return np.minimum((away + 1) * (1 << BITS - 1), (1 << BITS) - 1).astype(np.int64)


def hilbert_number(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of coordinates on the Hilbert curve, by Skilling's transform."""
    axes = points.T.copy()
    last = len(axes) - 1
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(last + 1):
            upper = (axes[axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(upper, low, swap)
            axes[axis] ^= swap
    for axis in range(1, last + 1):
        axes[axis] ^= axes[axis - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[last] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flip
    number = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(last + 1):
            number = (number << 1) | ((axes[axis] >> level) & 1)
    return number


def corpus_centre(docs: DataFrame) -> np.ndarray:
    """The mean point of all words of all documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(DIMENSIONS), 0
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                sums, counts = word_sums(texts)
                total, count = total + sums.sum(0), count + int(counts.sum())
        yield pa.RecordBatch.from_pydict({"total": pa.array([total], pa.list_(pa.float64())), "count": pa.array([count], pa.int64())})

    sums = docs.select("text").mapInArrow(add, "total array<double>, count long")
    row = sums.agg(*(F.sum(F.col("total")[axis]) for axis in range(DIMENSIONS)), F.sum("count")).first()
    return np.array([value or 0 for value in row[:-1]]) / max(row[-1] or 0, 1)


def _along_curve(docs: DataFrame) -> DataFrame:
    # Rounded, because the order in which tasks' sums arrive changes the last digits.
    centre = corpus_centre(docs).round(9)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows = batch.slice(texts.first_row, len(texts))
                columns = {"curve": pa.array(hilbert_number(document_points(texts, centre))), "doc_id": rows["doc_id"], "text": rows["text"]}
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(place, "curve long, doc_id long, text string")
    return rows.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")


def _pieces(rows: dict[str, np.ndarray], doc_ids: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
    columns = {name: pa.array(values.astype(np.int64)) for name, values in rows.items()}
    columns |= {"doc_id": doc_ids, "ids": pa.array(ids, pa.binary())}
    return pa.RecordBatch.from_pydict({name: columns[name] for name in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")})


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents with their place in sequences of at most `length` ids.

    Per piece: doc_id, start (ids of the document before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens (all ids of the document), sequence_id and offset. Every
    document ends with `end_id`; a null text has only that id. `docs` needs doc_id and
    text; other columns are ignored. Repeated and null doc_ids are packed like others.
    """
    definition = read_definition(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first_sequence = text_encoder(definition, max_pieces=REMEMBERED_PIECES), TaskContext.get().partitionId() << 40
        position = 0
        # Pieces of the sequence that is not full yet: doc_id, start, doc_tokens, ids.
        open_pieces: list[tuple[int | None, int, int, np.ndarray]] = []

        for batch in batches:
            for texts in text_slices(batch.column("text")):
                ids, bounds = encoder.encode(texts, end_id)
                total = len(ids)
                full = np.arange(length - position % length, total, length)
                cuts = np.union1d(bounds, full)
                sizes = np.diff(cuts)
                text = np.searchsorted(bounds, cuts[:-1], side="right") - 1
                at = position + cuts[:-1]
                rows = {
                    "start": cuts[:-1] - bounds[text],
                    "length": sizes,
                    "doc_tokens": np.diff(bounds)[text],
                    "sequence_id": first_sequence + at // length,
                    "offset": at % length,
                }
                doc_ids = batch.column("doc_id").take(pa.array(text + texts.first_row))
                position += total
                closed = int(np.searchsorted(at, position // length * length))
                if closed or not position % length:
                    yield from _closed(open_pieces, position - total, first_sequence, length)
                    open_pieces = []
                parts = [ids[a:b].tobytes() for a, b in zip(cuts[:closed], cuts[1 : closed + 1], strict=True)]
                yield _pieces({name: values[:closed] for name, values in rows.items()}, doc_ids.slice(0, closed), parts)
                for k in range(closed, len(sizes)):
                    open_pieces.append((doc_ids[k].as_py(), int(rows["start"][k]), int(rows["doc_tokens"][k]), ids[cuts[k] : cuts[k + 1]]))
        yield from _powers_of_two(open_pieces, first_sequence + position // length)

    pieces = _along_curve(docs).select("doc_id", "text").mapInArrow(pack, _PIECE)
    return pieces


def _closed(pieces: list[tuple[int | None, int, int, np.ndarray]], position: int, first_sequence: int, length: int) -> Iterator[pa.RecordBatch]:
    """The waiting pieces of a sequence that has become full."""
    if pieces:
        sizes = np.array([len(piece[3]) for piece in pieces])
        yield _rows_of(pieces, np.full(len(pieces), first_sequence + (position - 1) // length), np.cumsum(sizes) - sizes)


def _rows_of(pieces: list[tuple[int | None, int, int, np.ndarray]], sequences: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    doc_ids, starts, doc_tokens, ids = zip(*pieces, strict=True)
    rows = {
        "start": np.array(starts),
        "length": np.array([len(part) for part in ids]),
        "doc_tokens": np.array(doc_tokens),
        "sequence_id": sequences,
        "offset": offsets,
    }
    return _pieces(rows, pa.array(doc_ids, pa.int64()), [part.tobytes() for part in ids])


def _powers_of_two(pieces: list[tuple[int | None, int, int, np.ndarray]], sequence: int) -> Iterator[pa.RecordBatch]:
    """Cut the ids left at the end into sequences that need no padding."""
    left = sum(len(piece[3]) for piece in pieces)
    out, sequences, offsets = [], [], []
    room = filled = 0
    for doc_id, start, doc_tokens, ids in pieces:
        while len(ids):
            if filled == room:
                sequence += bool(room)
                room, filled = 1 << (left.bit_length() - 1), 0
            part = ids[: room - filled]
            out.append((doc_id, start, doc_tokens, part))
            sequences.append(sequence)
            offsets.append(filled)
            filled, left, start, ids = filled + len(part), left - len(part), start + len(part), ids[len(part) :]
    if out:
        yield _rows_of(out, np.array(sequences), np.array(offsets))
