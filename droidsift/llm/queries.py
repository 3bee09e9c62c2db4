"""Corpus queries over a folder of tables: one function of (spark, folder) per operation."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droidsift.llm.centroid_clusters import cluster_vectors
from droidsift.llm.chat_format import format_conversations, formatted_text, learned_text, read_turns
from droidsift.llm.contamination import find_benchmark_items
from droidsift.llm.lexical_search import best_documents
from droidsift.llm.licences import recognise_licences
from droidsift.llm.near_duplicates import near_duplicates
from droidsift.llm.packing import pack_documents
from droidsift.llm.pseudonyms import pseudonymise
from droidsift.llm.repeated_passages import remove_repeated_passages
from droidsift.llm.repetition_rules import repetition_rules
from droidsift.llm.token_counts import count_tokens, read_flat_files, write_flat_files
from droidsift.llm.token_files import read_token_files, write_token_files
from droidsift.llm.tokens import default_tokenizer
from droidsift.llm.toxicity import score_toxicity, train
from droidsift.session import checkpoint_dir
from droidsift.sources.tables import table_path

# <|endoftext|> of the byte-level vocabulary.
SEPARATOR_ID = 50256


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as range-coded token files and return what they hold per document."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(_table(spark, root, "documents"), path, default_tokenizer(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts and verdicts per document."""
    return repetition_rules(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count per document, read off flat token files of the corpus by their separators."""
    path = f"{checkpoint_dir(spark)}/flat-tokens-{uuid.uuid4().hex}"
    names = write_flat_files(_table(spark, root, "documents"), path, default_tokenizer(), SEPARATOR_ID)
    counts = count_tokens(read_flat_files(spark, path, id_bytes=2, written=names), SEPARATOR_ID, id_bytes=2)
    return names.join(counts, ["stream", "document"]).select("doc_id", "stream", "start", "n_tokens")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms, from the session setting droidsift.pseudonym.key.

    Where none is set, every call draws a random one, so pseudonyms can't be undone and are
    linked within one run only.
    """
    return spark.conf.get("droidsift.pseudonym.key", None) or secrets.token_hex(32)


def documents_with_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Whole texts with personal data replaced by values of the same format."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(spark))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document."""
    return recognise_licences(_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its shingles."""
    found = find_benchmark_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.withColumn("containment", F.col("shared") / F.col("n_shingles"))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity labels for training; every third document, by its id's checksum, is held out."""
    return _table(spark, root, "labels").where(~_held_out()).select("doc_id", "toxic")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from a model that saw no held-out label."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train(docs, training_labels(spark, root)), ["doc_id"])
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of the corpus in sequences of at most 1024 ids, similar documents together."""
    pieces = pack_documents(_table(spark, root, "documents"), default_tokenizer(), length=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of near-equal documents (four-word shingles, Jaccard 0.8) per document."""
    return near_duplicates(_table(spark, root, "documents"), width=4, percent=80)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document as repeats of earlier 20-word passages."""
    cut = remove_repeated_passages(_table(spark, root, "documents"), words=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def best_documents_per_item(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding: 40 centroids, moved five times."""
    return cluster_vectors(_table(spark, root, "embeddings"), clusters=40, rounds=5)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What the training text of each conversation holds, read back from it."""
    found = format_conversations(turns).select("conv_id", formatted_text(F.col("pieces")).alias("formatted"), learned_text(F.col("pieces")).alias("learned"))
    turns_of = found.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return turns_of.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
