"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder of tables) and returns documents with the same
columns; the last returns packed pieces. An empty table stays empty. `run` writes what a stage returns and reads it
back for the next one, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from droidsift.llm.contamination import find_benchmark_items
from droidsift.llm.near_duplicates import near_duplicates
from droidsift.llm.packing import pack_documents
from droidsift.llm.pseudonyms import pseudonymise
from droidsift.llm.queries import pseudonym_key, training_labels
from droidsift.llm.staging import staged
from droidsift.llm.tokens import default_tokenizer
from droidsift.llm.toxicity import score_toxicity, train
from droidsift.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not predicted to be toxic; a null or empty text is not."""
    model = train(docs, training_labels(spark, root))
    # Neutral names, because documents may have columns called like the scores.
    names = [name if name == "text" else f"kept_{k}" for k, name in enumerate(docs.columns)]
    scored = score_toxicity(docs.toDF(*names), model, names)
    return scored.where("predicted = 0").select(names).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Documents without a doc_id can't be compared and stay.
    """
    kept = staged(near_duplicates(docs).where("kept and doc_id is not null").select("doc_id"), "kept")
    first = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.select(docs.columns).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    found = staged(find_benchmark_items(docs, items).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonymise(docs, pseudonym_key(spark)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under `root`."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
