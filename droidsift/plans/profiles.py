"""Corpus profiles: per-release and per-extension counts, classes, developers, sharing.

Where a count is over distinct files, rows are first reduced to one per
(apk_sha256, relative_path) with a partial aggregation, so exact repeats of an
append never inflate sizes and the second aggregation runs on far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.functions.paths import CLASS_NAME_SQL, DEVELOPER_SQL, SEGMENTS_SQL, class_name, inferred_developer
from droidsift.operators.aggregates import group_by_release, sorted_set
from droidsift.operators.filters import filter_extension, filter_smali
from droidsift.operators.lines import explode_lines as _explode_lines
from droidsift.schema import EMPTY_FILE_SHA256, RELEASE_KEY


def stored_bytes() -> F.Column:
    """Byte length of the stored content: blob bytes or UTF-8 bytes of the text."""
    return F.coalesce(F.length("content_blob"), F.octet_length("content_text"), F.lit(0)).cast("long")


def distinct_files(app_files: DataFrame, *extra: str) -> DataFrame:
    """One row per (apk_sha256, relative_path); stored repeats are equal in every column."""
    cols = list(dict.fromkeys(RELEASE_KEY + ["relative_path", *extra]))
    return app_files.select(*cols).dropDuplicates(["apk_sha256", "relative_path"])


def explode_lines(app_files: DataFrame) -> DataFrame:
    """Every line of every stored text file, with the release key and path."""
    text = app_files.where(F.col("content_mode") == "text").select(*RELEASE_KEY, "relative_path", "content_text")
    return _explode_lines(text).select(
        *RELEASE_KEY, "relative_path", F.col("line_no").cast("int").alias("line_no"), "line"
    )


def file_classes(app_files: DataFrame) -> DataFrame:
    """Per distinct smali file (text or blob): dotted class name and inferred developer."""
    files = filter_extension(app_files, ["smali"]).select("apk_sha256", "relative_path").distinct()
    return files.select(
        "apk_sha256",
        "relative_path",
        class_name().alias("class_name"),
        inferred_developer().alias("developer"),
    )


def release_file_counts(app_files: DataFrame) -> DataFrame:
    """Per release: stored rows, distinct files split by mode, stored bytes, repeat flag."""
    per_file = app_files.groupBy(*RELEASE_KEY, "relative_path").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("content_mode").alias("content_mode"),
        F.max(stored_bytes()).alias("bytes"),
    )
    return (
        group_by_release(
            per_file,
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_files"),
            F.count(F.when(F.col("content_mode") == "text", 1)).alias("n_text_files"),
            F.count(F.when(F.col("content_mode") == "blob", 1)).alias("n_blob_files"),
            F.sum("bytes").alias("stored_bytes"),
        )
        .withColumn("n_rows", F.col("n_rows").cast("long"))
        .withColumn("stored_bytes", F.col("stored_bytes").cast("long"))
        .withColumn("duplicated", F.col("n_rows") > F.col("n_files"))
    )


def release_class_sets(app_files: DataFrame) -> DataFrame:
    """Per release with code: the sorted distinct class names and their number."""
    code = filter_smali(app_files).select(*RELEASE_KEY, class_name().alias("class_name"))
    return group_by_release(code, sorted_set("class_name", "classes")).withColumn(
        "n_classes", F.size("classes").cast("int")
    )


def release_developers(app_files: DataFrame) -> DataFrame:
    """Per release with code: sorted distinct inferred developers (possibly none)."""
    code = filter_smali(app_files).select(*RELEASE_KEY, inferred_developer().alias("developer"))
    return group_by_release(code, sorted_set("developer", "inferred_developers")).withColumn(
        "developer_count", F.size("inferred_developers").cast("int")
    )


def extension_profile(app_files: DataFrame) -> DataFrame:
    """Per lower-cased extension: files, split by mode, releases, apps and stored bytes."""
    # Sizes replace the contents before repeats are removed, so no content is shuffled.
    files = distinct_files(app_files.withColumn("bytes", stored_bytes()), "extension", "content_mode", "bytes")
    return (
        files.select(
            F.lower("extension").alias("extension"),
            "content_mode",
            "apk_sha256",
            "app_id",
            "bytes",
        )
        .groupBy("extension")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count(F.when(F.col("content_mode") == "text", 1)).alias("n_text_files"),
            F.count(F.when(F.col("content_mode") == "blob", 1)).alias("n_blob_files"),
            F.countDistinct("apk_sha256").alias("n_releases"),
            F.countDistinct("app_id").alias("n_apps"),
            F.sum("bytes").cast("long").alias("stored_bytes"),
        )
    )


def releases(app_files: DataFrame) -> DataFrame:
    """Distinct release keys of the corpus."""
    return app_files.select(*RELEASE_KEY).distinct()


def latest_release_per_app(app_files: DataFrame) -> DataFrame:
    """Releases carrying their app's largest version code, with the app's release count."""
    rel = releases(app_files)
    per_app = rel.groupBy("app_id").agg(
        F.max("version_code").alias("_max_code"), F.countDistinct("apk_sha256").alias("n_releases")
    )
    return (
        rel.join(per_app, "app_id")
        .where(F.col("version_code") == F.col("_max_code"))
        .select(*RELEASE_KEY, "n_releases")
    )


def version_conflicts(app_files: DataFrame) -> DataFrame:
    """App versions stored under two or more package digests."""
    return (
        releases(app_files)
        .groupBy("app_id", "version_code")
        .agg(sorted_set("apk_sha256", "digests"), sorted_set("version_name", "version_names"))
        .withColumn("n_digests", F.size("digests").cast("int"))
        .where(F.col("n_digests") >= 2)
        .select("app_id", "version_code", "digests", "n_digests", "version_names")
    )


def shared_files(app_files: DataFrame, min_apps: int = 5) -> DataFrame:
    """Non-empty file contents found in at least `min_apps` distinct apps."""
    files = (
        app_files.where(F.col("file_sha256") != EMPTY_FILE_SHA256)
        .select("app_id", "apk_sha256", "relative_path", "file_sha256")
        .dropDuplicates(["apk_sha256", "relative_path"])
    )
    return (
        files.groupBy("file_sha256")
        .agg(
            F.countDistinct("app_id").alias("n_apps"),
            F.countDistinct("apk_sha256").alias("n_releases"),
            F.countDistinct("relative_path").alias("n_paths"),
            F.min("relative_path").alias("first_path"),
        )
        .where(F.col("n_apps") >= min_apps)
    )


def developer_apps(app_files: DataFrame) -> DataFrame:
    """Per inferred developer: apps, releases and files carrying its code."""
    files = (
        filter_extension(app_files, ["smali"])
        .select("app_id", "apk_sha256", "relative_path")
        .dropDuplicates(["apk_sha256", "relative_path"])
        .withColumn("developer", inferred_developer())
        .where(F.col("developer").isNotNull())
    )
    return files.groupBy("developer").agg(
        F.countDistinct("app_id").alias("n_apps"),
        F.countDistinct("apk_sha256").alias("n_releases"),
        F.count(F.lit(1)).alias("n_files"),
    )


def dedupe_corpus(app_files: DataFrame) -> DataFrame:
    """The corpus with exact repeats removed: one row per (apk_sha256, relative_path)."""
    return app_files.dropDuplicates(["apk_sha256", "relative_path"])


# ------------------------------------------------------------- cross-check SQL
# DuckDB statements over the tables registered as views, used by the tests.

_KEY = "app_id, version_name, version_code, apk_sha256"
_BYTES_SQL = "coalesce(octet_length(content_blob), octet_length(encode(content_text)), 0)"
_DISTINCT_FILES_SQL = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY apk_sha256, relative_path) AS _r "
    "FROM app_files) WHERE _r = 1)"
)

EXPLODE_LINES_SQL = f"""
WITH t AS (SELECT {_KEY}, relative_path, string_split(content_text, chr(10)) AS ls FROM app_files
           WHERE content_mode = 'text')
SELECT {_KEY}, relative_path, CAST(unnest(generate_series(0, len(ls) - 1)) AS INTEGER) AS line_no, unnest(ls) AS line
FROM t
"""

FILE_CLASSES_SQL = f"""
WITH f AS (SELECT DISTINCT apk_sha256, relative_path FROM app_files WHERE lower(extension) = 'smali'),
s AS (SELECT *, {SEGMENTS_SQL} AS segs FROM f)
SELECT apk_sha256, relative_path, {CLASS_NAME_SQL} AS class_name, {DEVELOPER_SQL} AS developer FROM s
"""

RELEASE_FILE_COUNTS_SQL = f"""
WITH per AS (SELECT {_KEY}, relative_path, count(*) AS copies, max(content_mode) AS content_mode,
                    max({_BYTES_SQL}) AS bytes
             FROM app_files GROUP BY ALL)
SELECT {_KEY}, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_files,
       count(*) FILTER (WHERE content_mode = 'text') AS n_text_files,
       count(*) FILTER (WHERE content_mode = 'blob') AS n_blob_files,
       CAST(sum(bytes) AS BIGINT) AS stored_bytes, sum(copies) > count(*) AS duplicated
FROM per GROUP BY ALL
"""

RELEASE_CLASS_SETS_SQL = f"""
WITH s AS (SELECT {_KEY}, {SEGMENTS_SQL} AS segs FROM app_files
           WHERE content_mode = 'text' AND lower(extension) = 'smali'),
c AS (SELECT {_KEY}, {CLASS_NAME_SQL} AS class_name FROM s)
SELECT {_KEY}, list_sort(list_distinct(list(class_name))) AS classes,
       CAST(len(list_distinct(list(class_name))) AS INTEGER) AS n_classes
FROM c GROUP BY ALL
"""

RELEASE_DEVELOPERS_SQL = f"""
WITH d AS (SELECT {_KEY}, {DEVELOPER_SQL} AS developer FROM app_files
           WHERE content_mode = 'text' AND lower(extension) = 'smali')
SELECT {_KEY}, list_sort(list_distinct(list(developer))) AS inferred_developers,
       CAST(len(list_distinct(list(developer))) AS INTEGER) AS developer_count
FROM d GROUP BY ALL
"""

EXTENSION_PROFILE_SQL = f"""
SELECT lower(extension) AS extension, count(*) AS n_files,
       count(*) FILTER (WHERE content_mode = 'text') AS n_text_files,
       count(*) FILTER (WHERE content_mode = 'blob') AS n_blob_files,
       count(DISTINCT apk_sha256) AS n_releases, count(DISTINCT app_id) AS n_apps,
       CAST(sum({_BYTES_SQL}) AS BIGINT) AS stored_bytes
FROM {_DISTINCT_FILES_SQL} GROUP BY 1
"""

LATEST_RELEASE_PER_APP_SQL = f"""
WITH r AS (SELECT DISTINCT {_KEY} FROM app_files),
a AS (SELECT app_id, max(version_code) AS m, count(DISTINCT apk_sha256) AS n_releases FROM r GROUP BY app_id)
SELECT r.app_id, r.version_name, r.version_code, r.apk_sha256, a.n_releases
FROM r JOIN a ON r.app_id = a.app_id WHERE r.version_code = a.m
"""

VERSION_CONFLICTS_SQL = f"""
WITH r AS (SELECT DISTINCT {_KEY} FROM app_files)
SELECT app_id, version_code, list_sort(list_distinct(list(apk_sha256))) AS digests,
       CAST(count(DISTINCT apk_sha256) AS INTEGER) AS n_digests,
       list_sort(list_distinct(list(version_name))) AS version_names
FROM r GROUP BY app_id, version_code HAVING count(DISTINCT apk_sha256) >= 2
"""

SHARED_FILES_SQL = f"""
SELECT file_sha256, count(DISTINCT app_id) AS n_apps, count(DISTINCT apk_sha256) AS n_releases,
       count(DISTINCT relative_path) AS n_paths, min(relative_path) AS first_path
FROM {_DISTINCT_FILES_SQL}
WHERE octet_length(content_blob) > 0 OR length(content_text) > 0
GROUP BY file_sha256 HAVING count(DISTINCT app_id) >= 5
"""

DEVELOPER_APPS_SQL = f"""
WITH f AS (SELECT DISTINCT app_id, apk_sha256, relative_path FROM app_files WHERE lower(extension) = 'smali'),
d AS (SELECT *, {DEVELOPER_SQL} AS developer FROM f)
SELECT developer, count(DISTINCT app_id) AS n_apps, count(DISTINCT apk_sha256) AS n_releases,
       count(*) AS n_files
FROM d WHERE developer IS NOT NULL GROUP BY developer
"""

DEDUPE_CORPUS_SQL = f"SELECT * EXCLUDE (_r) FROM {_DISTINCT_FILES_SQL}"
