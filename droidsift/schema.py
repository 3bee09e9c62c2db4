"""Explicit schemas of every table the engine reads or writes.

Reading with a declared schema keeps plans stable across files and lets Spark skip
schema inference on large folders.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The release key; every per-release result groups by it in this order.
RELEASE_KEY = ["app_id", "version_name", "version_code", "apk_sha256"]

# The eleven columns a stored corpus must carry.
CORPUS_COLUMNS = [
    "app_id",
    "version_code",
    "version_name",
    "apk_sha256",
    "relative_path",
    "filename",
    "extension",
    "content_text",
    "content_blob",
    "content_mode",
    "file_sha256",
]

APP_FILES = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("version_code", T.LongType()),
        T.StructField("version_name", T.StringType()),
        T.StructField("apk_sha256", T.StringType()),
        T.StructField("relative_path", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("extension", T.StringType()),
        T.StructField("content_text", T.StringType()),
        T.StructField("content_blob", T.BinaryType()),
        T.StructField("content_mode", T.StringType()),
        T.StructField("file_sha256", T.StringType()),
    ]
)

# A file listing, as produced by a recursive listing of a buffer folder.
FILE_LISTING = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SIGNATURE_REPORTS = T.StructType(
    [
        T.StructField("apk_sha256", T.StringType()),
        T.StructField("verify_exit", T.IntegerType()),
        T.StructField("verify_output", T.StringType()),
        T.StructField("cert_exit", T.IntegerType()),
        T.StructField("cert_output", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

WORKER_TASKS = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("arguments", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TRACKER_RULES = T.StructType(
    [
        T.StructField("entry_ord", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("domain_names", T.ArrayType(T.StringType())),
        T.StructField("class_signatures", T.ArrayType(T.StringType())),
        T.StructField("source", T.StringType()),
    ]
)

PERMISSION_LEVELS = T.StructType(
    [
        T.StructField("permission", T.StringType()),
        T.StructField("protection_level", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "app_files": APP_FILES,
    "decoded_files": FILE_LISTING,
    "package_archives": FILE_LISTING,
    "signature_reports": SIGNATURE_REPORTS,
    "worker_tasks": WORKER_TASKS,
    "tracker_rules": TRACKER_RULES,
    "permission_levels": PERMISSION_LEVELS,
}

# One receipt per decoded package handed to ingest.
INGEST_RECEIPT = T.StructType(
    [
        T.StructField("apk_sha256", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("version_code", T.LongType()),
        T.StructField("version_name", T.StringType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("signature_verified", T.BooleanType()),
        T.StructField("signed_by_certificate", T.StringType()),
        T.StructField("archive_name", T.StringType()),
    ]
)

# SHA-256 of no bytes, which tells empty files apart without reading any content.
EMPTY_FILE_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
