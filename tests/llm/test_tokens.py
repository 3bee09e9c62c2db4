"""Token ids, range coding, token files and the separator scan, by round trips."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from droidsift.llm import range_coding, token_counts, token_files
from droidsift.llm.tokens import TextEncoder, default_tokenizer, read_definition
from droidsift.llm.words import text_slices


def odd_texts():
    """Invented texts with awkward white space, punctuation, scripts and special tokens."""
    rng = random.Random(4)
    parts = ["the", "Don't", "it's", " ", "  ", "\n", "\n\n", "\t", ".", ",", "...", "é", "…,", " ", "　", " ", "漢字", "x.y", "3,5", "'s", "<|endoftext|>", "!", "emoji 🙂", "\x85", "​", "A,B."]
    return [None, "", " ", "<|endoftext|>"] + ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(400)]


@pytest.mark.parametrize("as_text", [False, True])
def test_pieces_equal_whole_texts(as_text):
    plain = Tokenizer.from_file(default_tokenizer())
    plain.encode_special_tokens = as_text
    encoder = TextEncoder(read_definition(default_tokenizer()), as_text)
    texts = odd_texts()
    for part in text_slices(pa.array(texts), 3000):
        ids, bounds = encoder.encode(part, end_id=7)
        for k in range(len(part)):
            want = plain.encode(texts[part.first_row + k] or "", add_special_tokens=False).ids + [7]
            assert ids[bounds[k] : bounds[k + 1]].tolist() == want


def test_encoder_frees_its_pieces():
    encoder = TextEncoder(read_definition(default_tokenizer()))
    (part,) = text_slices(pa.array(odd_texts()))
    ids, _ = encoder.encode(part)
    used = len(encoder._ids)
    encoder.forget()
    assert used > 100 and not encoder._ids and encoder.encode(part)[0].tolist() == ids.tolist()


@pytest.mark.parametrize("count", [1, 2, 1023, 1024, 1025, 5000, 1 << 20])
def test_range_coding_round_trip(count):
    rng = np.random.default_rng(count)
    ids = np.minimum(rng.geometric(0.01, count), 50_000).astype(np.uint32)
    table = range_coding.FrequencyTable.from_counts(np.bincount(ids, minlength=60_000))
    states, stream = range_coding.encode_stripe(ids, table)
    assert (range_coding.decode_stripe(count, states, stream, table, table.ids_of_slots()) == ids).all()
    if count == 1 << 20:
        share = np.bincount(ids) / count
        bits = -(share[share > 0] * np.log2(share[share > 0])).sum()
        assert stream.nbytes * 8 < count * bits * 1.01


def documents(spark):
    rows = [(3 * i % 1000 if i else None, text, 5) for i, text in enumerate(odd_texts())]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(7)


def test_token_files_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 500)
    rows, docs = documents(spark)
    plain = Tokenizer.from_file(default_tokenizer())
    token_files.write_token_files(docs, f"{scratch}/corpus", default_tokenizer(), end_id=2)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/corpus").collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)


def test_damaged_stripe_is_noticed(spark, scratch):
    _, docs = documents(spark)
    token_files.write_token_files(docs, f"{scratch}/good", default_tokenizer(), end_id=2)
    from pyspark.sql import functions as F

    for name in ("frequencies", "segments"):
        table = spark.read.parquet(f"{scratch}/good/{name}")
        if name == "segments":
            table = table.withColumn("checksums", F.transform("checksums", lambda x: x + 1))
        table.write.parquet(f"{scratch}/bad/{name}")
    with pytest.raises(Exception, match="is damaged"):
        token_files.read_token_files(spark, f"{scratch}/bad").collect()


def test_no_documents(spark, scratch):
    _, docs = documents(spark)
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", default_tokenizer(), end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
    assert token_counts.write_flat_files(docs.limit(0), f"{scratch}/flat", default_tokenizer(), 50256).count() == 0
    assert token_counts.count_tokens(token_counts.read_flat_files(spark, f"{scratch}/flat", 2), 50256, 2).count() == 0


def test_separator_scan_over_blocks(spark):
    rng = random.Random(8)
    rows, want = [], set()
    for stream in "abc":
        ids = [9 if rng.random() < {"a": 0.3, "b": 0.02, "c": 0}[stream] else rng.randrange(8) for _ in range(500)]
        rows += [(stream, k, np.array(ids[k * 16 : k * 16 + 16], "<u2").tobytes()) for k in range(33)]
        start = number = 0
        for at, token in enumerate(ids, 1):
            if token == 9 or at == len(ids):
                want.add((stream, number, start, at - start, token == 9))
                start, number = at, number + 1
    rng.shuffle(rows)
    blocks = spark.createDataFrame(rows + [("d", 0, None)], "stream string, block int, ids binary")
    assert {tuple(r) for r in token_counts.count_tokens(blocks, 9, 2).collect()} == want


def test_flat_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_IDS", 10)
    monkeypatch.setattr(token_counts, "RANGE_BLOCKS", 3)
    ids = np.array([1, 2, 9, 3] * 25 + [9], "<u4")
    with open(f"{scratch}/part.bin", "wb") as file:
        file.write(ids.tobytes())
    blocks = token_counts.read_flat_files(spark, scratch, 4)
    assert b"".join(bytes(r.ids) for r in blocks.orderBy("block").collect()) == ids.tobytes()
    assert token_counts.count_tokens(blocks, 9, 4).count() == 26
    with open(f"{scratch}/cut.bin", "wb") as file:
        file.write(ids.tobytes()[:-1])
    with pytest.raises(Exception, match="ends within an id"):
        token_counts.read_flat_files(spark, scratch, 4).collect()


def test_flat_files_count_every_document(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_IDS", 50)
    monkeypatch.setattr(token_counts, "RANGE_BLOCKS", 4)
    rows, docs = documents(spark)
    names = token_counts.write_flat_files(docs, f"{scratch}/flat", default_tokenizer(), 50256)
    with open(f"{scratch}/flat/lost.ids", "wb") as file:
        file.write(b"abc")
    counts = token_counts.count_tokens(token_counts.read_flat_files(spark, f"{scratch}/flat", 2, names), 50256, 2)
    got = names.join(counts, ["stream", "document"]).collect()
    plain = Tokenizer.from_file(default_tokenizer())
    plain.encode_special_tokens = True
    size = lambda text: len(plain.encode(text or "", add_special_tokens=False).ids) + 1
    assert sorted((r.doc_id or -1, r.n_tokens) for r in got) == sorted((i or -1, size(text)) for i, text, _ in rows)
    assert counts.count() == len(rows) and all(r.complete for r in got)
