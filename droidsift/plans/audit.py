"""Checks of the stored corpus against what ingest guarantees for every file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droidsift.functions.paths import path_extension, path_filename
from droidsift.plans.ingest import MANIFEST, TEXT_EXTENSIONS
from droidsift.sources.staging import staged


def row_problems() -> Column:
    """Sorted names of what is wrong with a corpus row: content, digest, name, type.

    * content: the stored content isn't that of content_mode, or there is other content too
    * digest: the bytes of a blob don't have the stored digest. Texts may have had their line
      ends changed, so they aren't checked
    * name: filename or extension don't follow from the path
    * type: stored as text under an extension that isn't
    """
    text, blob, mode = F.col("content_text"), F.col("content_blob"), F.col("content_mode")
    whole = ((mode == "text") & text.isNotNull() & blob.isNull()) | ((mode == "blob") & blob.isNotNull() & text.isNull())
    named = F.col("filename").eqNullSafe(path_filename()) & F.col("extension").eqNullSafe(path_extension(path_filename()))
    checks = {
        "content": ~F.coalesce(whole, F.lit(False)),
        "digest": blob.isNotNull() & ~F.sha2("content_blob", 256).eqNullSafe(F.col("file_sha256")),
        "name": ~named,
        "type": (mode == "text") & ~F.coalesce(F.lower("extension").isin(TEXT_EXTENSIONS), F.lit(False)),
    }
    return F.array_compact(F.array(*(F.when(wrong, name) for name, wrong in checks.items())))


def audit_corpus(app_files: DataFrame, quarantine_path: str) -> DataFrame:
    """Per apk_sha256: n_files, n_broken and the sorted distinct problems of rows and package.

    A package may also lack its manifest, or have rows with different app ids or versions
    (identity). Rows with a problem of their own are copied, with their problems, to
    `quarantine_path`; the corpus stays as it is. Contents are read once to check them;
    after that only broken rows are read again.
    """
    identity = F.struct("app_id", "version_code", "version_name")
    checked = app_files.select("apk_sha256", "relative_path", identity.alias("identity"), row_problems().alias("problems"))
    checked = staged(checked, "checked-rows")
    broken = checked.where(F.size("problems") > 0)

    keys = broken.select("apk_sha256", "relative_path").distinct()
    found_again = app_files.join(keys, ["apk_sha256", "relative_path"], "left_semi").withColumn("problems", row_problems())
    found_again.where(F.size("problems") > 0).write.parquet(quarantine_path)

    per_package = checked.groupBy("apk_sha256").agg(
        F.countDistinct("relative_path").alias("n_files"),
        F.countDistinct(F.when(F.size("problems") > 0, F.col("relative_path"))).alias("n_broken"),
        F.min("identity").alias("one"),
        F.max("identity").alias("other"),
        F.bool_or(F.col("relative_path") == MANIFEST).alias("has_manifest"),
        *(F.bool_or(F.array_contains("problems", name)).alias(name) for name in ("content", "digest", "name", "type")),
    )
    problems = [
        F.when(F.col("content"), "content"),
        F.when(F.col("digest"), "digest"),
        F.when(~F.col("one").eqNullSafe(F.col("other")), "identity"),
        F.when(~F.col("has_manifest"), "manifest"),
        F.when(F.col("name"), "name"),
        F.when(F.col("type"), "type"),
    ]
    return per_package.select("apk_sha256", "n_files", "n_broken", F.array_compact(F.array(*problems)).alias("problems"))


# ------------------------------------------------------------- cross-check SQL

CORPUS_AUDIT_SQL = """
WITH f AS (SELECT DISTINCT * FROM app_files),
r AS (SELECT *,
        NOT coalesce((content_mode = 'text' AND content_text IS NOT NULL AND content_blob IS NULL)
                  OR (content_mode = 'blob' AND content_blob IS NOT NULL AND content_text IS NULL), false) AS content,
        coalesce(content_blob IS NOT NULL AND sha256(content_blob) <> file_sha256, false) AS digest,
        filename <> string_split(relative_path, '/')[-1]
          OR extension <> string_split(string_split(relative_path, '/')[-1], '.')[-1] AS name,
        content_mode = 'text' AND lower(extension) NOT IN ('smali', 'json', 'xml', 'txt', 'log', 'html', 'htm', 'js', 'css',
                                                          'yaml', 'yml', 'csv') AS type
      FROM f),
p AS (SELECT apk_sha256, count(DISTINCT relative_path) AS n_files,
             count(DISTINCT CASE WHEN content OR digest OR name OR type THEN relative_path END) AS n_broken,
             count(DISTINCT (app_id, version_code, version_name)) > 1 AS identity,
             NOT bool_or(relative_path = '/AndroidManifest.xml') AS manifest,
             bool_or(content) AS content, bool_or(digest) AS digest, bool_or(name) AS name, bool_or(type) AS type
      FROM r GROUP BY apk_sha256)
SELECT apk_sha256, n_files, n_broken,
       list_filter([CASE WHEN content THEN 'content' END, CASE WHEN digest THEN 'digest' END,
                    CASE WHEN identity THEN 'identity' END, CASE WHEN manifest THEN 'manifest' END,
                    CASE WHEN name THEN 'name' END, CASE WHEN type THEN 'type' END], lambda x: x IS NOT NULL) AS problems
FROM p
"""
