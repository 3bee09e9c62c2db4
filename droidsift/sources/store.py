"""The stored corpus: a Parquet folder partitioned by `content_mode`.

Writes go through Spark's file commit protocol, so a failed job leaves no partial
files behind. Plain Parquet is not transactional: these functions assume one writer
per corpus folder at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from droidsift.schema import APP_FILES, CORPUS_COLUMNS


class CorpusSchemaError(ValueError):
    """The stored table lacks required corpus columns."""


def validate_corpus(df: DataFrame) -> DataFrame:
    """One row per required column: whether the table has it, and whether all are present.

    Names compare exactly; extra columns are allowed and types are not checked.
    """
    spark = df.sparkSession
    present = set(df.columns)
    flags = [(c, c in present) for c in CORPUS_COLUMNS]
    valid = all(p for _, p in flags)
    return spark.createDataFrame(
        [(c, p, valid) for c, p in flags], "column_name string, present boolean, valid boolean"
    )


def require_corpus_columns(df: DataFrame) -> None:
    missing = [c for c in CORPUS_COLUMNS if c not in set(df.columns)]
    if missing:
        raise CorpusSchemaError(f"stored corpus lacks columns: {', '.join(missing)}")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """A corpus folder written by `write_corpus`, with the declared schema."""
    return spark.read.schema(APP_FILES).parquet(path).select(*CORPUS_COLUMNS)


def write_corpus(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write corpus rows partitioned by `content_mode`, clustered by release and path.

    Range partitioning on (content_mode, apk_sha256, relative_path) keeps each output
    file to a contiguous run of releases while splitting a very large release over
    several tasks, so one hot app cannot land in a single writer.
    """
    (
        rows.select(*CORPUS_COLUMNS)
        .repartitionByRange("content_mode", "apk_sha256", "relative_path")
        .sortWithinPartitions("apk_sha256", "relative_path")
        .write.mode(mode)
        .partitionBy("content_mode")
        .parquet(path)
    )


def new_releases(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Arriving rows whose (app_id, apk_sha256) is not stored yet."""
    arriving_keys = arriving.select("app_id", "apk_sha256").distinct()
    keys = stored.select("app_id", "apk_sha256").join(arriving_keys, ["app_id", "apk_sha256"], "left_semi").distinct()
    return arriving.join(keys, ["app_id", "apk_sha256"], "left_anti")


def merge_corpus(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """The corpus after an idempotent merge: stored rows plus rows of new releases only.

    Refuses a stored table missing any corpus column; extra columns are dropped from the
    result. Merging the result again with the same arrivals adds nothing.
    """
    require_corpus_columns(stored)
    base = stored.select(*CORPUS_COLUMNS)
    return base.unionByName(new_releases(base, arriving.select(*CORPUS_COLUMNS)))


def append_new_releases(spark: SparkSession, corpus_path: str, arriving: DataFrame) -> int:
    """Append arriving rows of releases not stored yet to a corpus folder.

    The stored schema is validated before anything is written. Returns the number of
    rows appended.
    """
    stored = spark.read.parquet(corpus_path)
    require_corpus_columns(stored)
    fresh = new_releases(stored.select("app_id", "apk_sha256"), arriving.select(*CORPUS_COLUMNS))
    n = fresh.count()
    if n:
        write_corpus(fresh, corpus_path, "append")
    return n


def replace_apps(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """The corpus after replacement: every app with arriving rows keeps only those rows.

    Apps without arrivals keep their stored rows unchanged, exact repeats included.
    Both content modes of a replaced app are dropped, so no old blob survives a
    text-only replacement.
    """
    require_corpus_columns(stored)
    arriving = arriving.select(*CORPUS_COLUMNS)
    apps = arriving.select("app_id").distinct()
    kept = stored.select(*CORPUS_COLUMNS).join(apps, "app_id", "left_anti")
    return kept.unionByName(arriving)


def publish_replacement(spark: SparkSession, corpus_path: str, arriving: DataFrame, staging_root: str) -> str:
    """Rewrite a corpus with `replace_apps` and return the folder of the new version.

    The new corpus is written whole to a fresh folder under `staging_root`, never over
    the folder being read, so readers of the old folder see the old apps and readers of
    the new one see the new apps, never a mix. The caller switches readers to the
    returned folder.
    """
    target = f"{staging_root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    write_corpus(replace_apps(read_corpus(spark, corpus_path), arriving), target, "errorifexists")
    return target


def publish_deduplicated(spark: SparkSession, corpus_path: str, staging_root: str) -> str:
    """Rewrite a corpus without exact repeats into a fresh folder and return it."""
    target = f"{staging_root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    corpus = read_corpus(spark, corpus_path)
    write_corpus(corpus.dropDuplicates(["apk_sha256", "relative_path"]), target, "errorifexists")
    return target


# ------------------------------------------------------------- cross-check SQL

VALIDATE_CORPUS_SQL = """
WITH req(column_name) AS (VALUES ('app_id'), ('version_code'), ('version_name'), ('apk_sha256'),
                                 ('relative_path'), ('filename'), ('extension'), ('content_text'),
                                 ('content_blob'), ('content_mode'), ('file_sha256')),
have AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'app_files'),
p AS (SELECT req.column_name, req.column_name IN (SELECT column_name FROM have) AS present FROM req)
SELECT column_name, present, (SELECT bool_and(present) FROM p) AS valid FROM p
"""
