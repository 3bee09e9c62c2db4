"""Packed sequences hold every id once; the curve visits neighbours in turn."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from droidsift.llm import packing, words
from droidsift.llm.tokens import default_tokenizer


def test_curve_steps_to_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        axes = np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij")
        points = np.stack([axis.ravel() for axis in axes], 1)
        order = np.argsort(packing.hilbert_number(points, bits))
        assert sorted(packing.hilbert_number(points, bits)) == list(range(len(points)))
        assert (np.abs(np.diff(points[order], axis=0)).sum(1) == 1).all()


def test_long_texts_spread_like_short_ones(spark):
    """Invented texts of 20 and 2,000 words: neither kind may gather in one part of the curve."""
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(" ".join(rng.choices(vocabulary, k=20 if i % 2 else 2000)),) for i in range(1200)]
    centre = packing.corpus_centre(spark.createDataFrame(rows, "text string"))
    (texts,) = words.text_slices(pa.array([text for (text,) in rows]), 1 << 30)
    order = np.argsort(packing.hilbert_number(packing.document_points(texts, centre)))
    shares = (order % 2 == 0).reshape(8, -1).mean(1)
    assert shares.min() > 0.3 and shares.max() < 0.7


def test_every_id_lies_in_one_piece(spark, monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " "] + [" ".join(rng.choices(["a", "the", "word", "élan", "!"], k=rng.choice([1, 5, 60, 900]))) for _ in range(150)]
    rows = [(i if i != 5 else None, text, 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(4)
    monkeypatch.setattr(words, "SLICE_BYTES", 700)
    plain = Tokenizer.from_file(default_tokenizer())
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, default_tokenizer(), length=64).collect():
        assert row.length * 4 == len(row.ids)
        by_document[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist(), row.doc_tokens))
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for doc_id, text, _ in rows:
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(by_document[doc_id])
        assert [i for _, ids, _ in pieces for i in ids] == want
        assert {n for _, _, n in pieces} == {len(want)}
        assert [start for start, _, _ in pieces] == np.cumsum([0] + [len(ids) for _, ids, _ in pieces])[:-1].tolist()
    for pieces in by_sequence.values():
        pieces.sort()
        size = sum(n for _, n in pieces)
        assert [at for at, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist()
        assert size <= 64 and size & (size - 1) == 0
    assert packing.pack_documents(docs.limit(0), default_tokenizer()).count() == 0
