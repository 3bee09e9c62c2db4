"""Row filters over the corpus. Each takes and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.functions.text import contains_all, contains_text

MANIFEST_PATH = "/AndroidManifest.xml"


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a caller-supplied SQL predicate is true (null counts as false)."""
    return df.where(F.expr(predicate))


def filter_text(df: DataFrame, terms, case_sensitive: bool = False, column: str = "content_text") -> DataFrame:
    """Rows whose text holds every term as a literal substring."""
    if isinstance(terms, str):
        terms = [terms]
    return df.where(contains_all(column, list(terms), case_sensitive))


def filter_line(df: DataFrame, terms, case_sensitive: bool = False) -> DataFrame:
    return filter_text(df, terms, case_sensitive, column="line")


def filter_extension(df: DataFrame, extensions) -> DataFrame:
    """Rows whose lower-cased extension is in the lowered list; an empty list keeps all."""
    if not extensions:
        return df
    return df.where(F.lower(F.col("extension")).isin([e.lower() for e in extensions]))


def filter_path(df: DataFrame, name: str, case_sensitive: bool = False) -> DataFrame:
    """Rows whose relative path holds `name`."""
    return df.where(contains_text("relative_path", name, case_sensitive))


def filter_package(df: DataFrame, package: str, case_sensitive: bool = False) -> DataFrame:
    """Rows under a code package: dots of `package` become `/`, then a path test."""
    return filter_path(df, package.replace(".", "/"), case_sensitive)


def filter_manifest(df: DataFrame) -> DataFrame:
    """The root manifest of each release; an equality Parquet can push down."""
    return df.where(F.col("relative_path") == MANIFEST_PATH)


def filter_text_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("content_mode") == "text")


def filter_smali(df: DataFrame) -> DataFrame:
    """Text rows of disassembled code."""
    return filter_extension(filter_text_rows(df), ["smali"])


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex for a shell-style pattern (`*` any run, `?` one character)."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"


def filter_app_patterns(df: DataFrame, patterns) -> DataFrame:
    """Rows whose `app_id` wholly matches any shell-style pattern; no patterns, no rows."""
    patterns = list(patterns or [])
    if not patterns:
        return df.where(F.lit(False))
    if "*" in patterns:
        return df
    literal = [p for p in patterns if not any(c in p for c in "*?")]
    wild = [p for p in patterns if p not in literal]
    conds = []
    if literal:
        conds.append(F.col("app_id").isin(literal))
    conds += [F.col("app_id").rlike(glob_to_regex(p)) for p in wild]
    return df.where(reduce(lambda a, b: a | b, conds))


# ------------------------------------------------------------- cross-check SQL

FILTER_SQL_BLOB_SO_SQL = """
SELECT app_id, version_name, version_code, apk_sha256, relative_path, file_sha256,
       CAST(octet_length(content_blob) AS BIGINT) AS blob_bytes
FROM app_files
WHERE content_mode = 'blob' AND lower(extension) = 'so' AND octet_length(content_blob) > 4096
"""
