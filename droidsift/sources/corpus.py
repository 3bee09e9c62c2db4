"""Corpus scans: choose apps by name pattern and content mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.operators.filters import filter_app_patterns
from droidsift.schema import CORPUS_COLUMNS


def scan_corpus(app_files: DataFrame, patterns=("*",), content_mode: str | None = "text") -> DataFrame:
    """Rows of the apps matching any shell-style pattern, in one content mode or all.

    With a single mode the `content_mode` and `content_blob` columns are dropped, as a
    read of one mode's partition folder would; the mode filter is a partition filter
    on a corpus folder partitioned by `content_mode`.
    """
    df = filter_app_patterns(app_files, patterns)
    if content_mode is None:
        return df.select(*CORPUS_COLUMNS)
    keep = [c for c in CORPUS_COLUMNS if c not in ("content_mode", "content_blob")]
    if content_mode == "blob":
        keep = [c for c in CORPUS_COLUMNS if c not in ("content_mode", "content_text")]
    return df.where(F.col("content_mode") == content_mode).select(*keep)


# ------------------------------------------------------------- cross-check SQL

SCAN_CORPUS_APPS_SQL = """
SELECT app_id, version_code, version_name, apk_sha256, relative_path, filename, extension, content_text, file_sha256
FROM app_files
WHERE content_mode = 'text' AND (app_id GLOB 'com.quillbyte.*' OR app_id GLOB '*.notes')
"""
