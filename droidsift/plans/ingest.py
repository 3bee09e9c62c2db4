"""Ingest of decoded package trees into corpus rows, as one distributed job.

Input is a file listing (`file_path`, `modified_at`, `length`, `content`) of a buffer
folder holding one sub-folder per package, named by the package's SHA-256 digest, as
written by a recursive `binaryFile` read or by a listing job. Every file becomes a row;
a package is identified from its manifest, with `apktool.yml` as the fallback for
versions. One bad package never fails the batch: it gets a receipt with a status.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.functions.paths import path_extension, path_filename
from droidsift.plans.signatures import signature_status
from droidsift.schema import CORPUS_COLUMNS

# Extensions stored as text when their bytes are valid UTF-8.
TEXT_EXTENSIONS = ["smali", "json", "xml", "txt", "log", "html", "htm", "js", "css", "yaml", "yml", "csv"]

MANIFEST = "/AndroidManifest.xml"
APKTOOL_META = "/apktool.yml"

# A package folder is the first path segment that is a 64-hex digest.
_PACKAGE_PATH = r"(?s)^(.*?)/([0-9a-f]{64})(/.*)$"

STATUS_NO_MANIFEST = "no_manifest"
STATUS_BAD_MANIFEST = "bad_manifest"
STATUS_BAD_VERSION = "bad_version"
STATUS_DUPLICATE = "duplicate"
STATUS_INGESTED = "ingested"
REJECTED = [STATUS_NO_MANIFEST, STATUS_BAD_MANIFEST, STATUS_BAD_VERSION]


def package_files(listing: DataFrame, buffer_root: str | None = None) -> DataFrame:
    """One row per distinct listed file: apk_sha256, relative_path, length, modified_at, content.

    With `buffer_root`, packages are its direct sub-folders; otherwise a package is the
    first path segment that is a 64-hex digest. Exact repeats of a listing row count once,
    and empty or hidden files are kept.
    """
    if buffer_root is not None:
        pattern = r"(?s)^\Q" + buffer_root.rstrip("/") + r"\E/([^/]+)(/.*)$"
        group_digest, group_path = 1, 2
    else:
        pattern = _PACKAGE_PATH
        group_digest, group_path = 2, 3
    parsed = listing.where(F.col("file_path").rlike(pattern)).select(
        F.regexp_extract("file_path", pattern, group_digest).alias("apk_sha256"),
        F.regexp_extract("file_path", pattern, group_path).alias("relative_path"),
        "file_path",
        "length",
        "modified_at",
        "content",
    )
    # Filters on these keys reach the scan, so the manifests alone are shuffled for them.
    return parsed.dropDuplicates(["apk_sha256", "relative_path"]).drop("file_path")


def _yaml_value(text: F.Column, key: str) -> F.Column:
    """Value of `key` inside the `versionInfo` block of an apktool.yml text."""
    block = F.regexp_extract(text, r"(?m)^versionInfo:[ \t]*\r?\n((?:[ \t]+[^\n]*(?:\n|$))*)", 1)
    raw = F.regexp_extract(block, r"(?m)^[ \t]+" + key + r":[ \t]*([^\r\n]*)", 1)
    has = block.rlike(r"(?m)^[ \t]+" + key + ":")
    t = F.trim(raw)
    unq = F.when(
        t.rlike(r"^'.*'$") | t.rlike(r'^".*"$'), F.substring(t, 2, F.length(t) - 2)
    ).otherwise(t)
    return F.when(has & (t != ""), unq)


def root_attributes(manifest: bytes | None) -> tuple[str | None, str | None, str | None] | None:
    """package, android:versionCode and android:versionName of a manifest's root element.

    None unless the bytes are UTF-8 and well-formed XML with every prefix declared.
    """
    root = []

    def start(name: str, attributes: dict[str, str]) -> None:
        if not root:
            root.append(attributes)

    try:
        text = manifest.decode("utf-8-sig")
        parser = expat.ParserCreate("utf-8", namespace_separator=" ")
        # Names then carry the prefix they were written with: "uri name prefix".
        parser.namespace_prefixes = True
        parser.StartElementHandler = start
        parser.Parse(text.encode(), True)
    except (AttributeError, UnicodeDecodeError, expat.ExpatError):
        return None
    named = {name.split(" ")[-1] + ":" + name.split(" ")[-2] if " " in name else name: value for name, value in root[0].items()}
    return named.get("package"), named.get("android:versionCode"), named.get("android:versionName")


def manifest_roots(files: DataFrame) -> DataFrame:
    """(apk_sha256, readable, package, code, name) of every package's root manifest."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [root_attributes(content) for content in batch.column("content").to_pylist()]
            columns = [pa.array([row[k] if row else None for row in found], pa.string()) for k in range(3)]
            readable = pa.array([row is not None for row in found], pa.bool_())
            names = ["apk_sha256", "readable", "package", "code", "name"]
            yield pa.RecordBatch.from_arrays([batch.column("apk_sha256"), readable, *columns], names)

    manifests = files.where(F.col("relative_path") == MANIFEST).select("apk_sha256", "content")
    return manifests.mapInArrow(parse, "apk_sha256 string, readable boolean, package string, code string, name string")


def package_identity(files: DataFrame) -> DataFrame:
    """Per package: status, app_id, versions and where the versions came from.

    The manifest root gives `package` and, when it has both, `android:versionCode` and
    `android:versionName`; otherwise both versions come from the `versionInfo` block of
    `apktool.yml`, ignoring `!!` lines. Status is `no_manifest`, `bad_manifest`
    (invalid UTF-8, malformed XML or no package), `bad_version` (code not an integer)
    or `ok`.
    """
    pkgs = files.select("apk_sha256").distinct()
    man = manifest_roots(files)
    yml = (
        files.where(F.col("relative_path") == APKTOOL_META)
        .select("apk_sha256", F.col("content").cast("string").alias("_yml"))
        .where(F.is_valid_utf8("_yml"))
        .withColumn("_yml", F.regexp_replace("_yml", r"(?m)^!![^\n]*(\n|$)", ""))
        .select(
            "apk_sha256",
            _yaml_value(F.col("_yml"), "versionCode").alias("_y_code"),
            _yaml_value(F.col("_yml"), "versionName").alias("_y_name"),
        )
    )
    j = pkgs.join(man, "apk_sha256", "left").join(yml, "apk_sha256", "left")
    from_manifest = F.col("code").isNotNull() & F.col("name").isNotNull()
    code_text = F.when(from_manifest, F.col("code")).otherwise(F.col("_y_code"))
    name = F.when(from_manifest, F.col("name")).otherwise(
        F.when(F.col("_y_name") == "~", F.lit(None)).otherwise(F.col("_y_name"))
    )
    code = F.expr("try_cast(trim(_code_text) as bigint)")
    status = (
        F.when(F.col("readable").isNull(), STATUS_NO_MANIFEST)
        .when(~F.col("readable") | F.col("package").isNull(), STATUS_BAD_MANIFEST)
        .when(F.col("_code").isNull(), STATUS_BAD_VERSION)
        .otherwise("ok")
    )
    j = j.withColumn("_code_text", code_text).withColumn("_code", code)
    identified = j.select(
        "apk_sha256",
        status.alias("status"),
        F.col("package").alias("app_id"),
        F.col("_code").alias("version_code"),
        name.alias("version_name"),
        F.when(from_manifest, "manifest").otherwise("apktool").alias("version_source"),
    )
    bad = F.col("status").isin(STATUS_NO_MANIFEST, STATUS_BAD_MANIFEST)
    return identified.select(
        "apk_sha256",
        "status",
        F.when(~bad, F.col("app_id")).alias("app_id"),
        F.when(F.col("status") == "ok", F.col("version_code")).alias("version_code"),
        F.when(~bad, F.col("version_name")).alias("version_name"),
        F.when(~bad, F.col("version_source")).alias("version_source"),
    )


def classify_content(files: DataFrame) -> DataFrame:
    """Adds filename, extension, text-or-blob storage and the digest of the raw bytes.

    A file is text when its lower-cased extension is a text extension and its bytes are
    valid UTF-8; its CRLF and lone CR line ends become LF. Otherwise it is a blob.
    """
    with_names = files.withColumn("filename", path_filename()).withColumn("extension", path_extension())
    as_text = F.col("content").cast("string")
    is_text = F.lower(F.col("extension")).isin(TEXT_EXTENSIONS) & F.is_valid_utf8(as_text)
    return with_names.select(
        "*",
        F.when(is_text, F.regexp_replace(as_text, "\r\n?", "\n")).alias("content_text"),
        F.when(~is_text, F.col("content")).alias("content_blob"),
        F.when(is_text, "text").otherwise("blob").alias("content_mode"),
        F.sha2(F.col("content"), 256).alias("file_sha256"),
    )


def receipts(
    files: DataFrame,
    stored: DataFrame,
    reports: DataFrame | None = None,
    refuse_stored: bool = True,
) -> DataFrame:
    """One receipt per package in `files`.

    `stored` is the corpus (or any table with app_id and apk_sha256) already holding
    releases; a package whose (app_id, apk_sha256) is there is a `duplicate` unless
    `refuse_stored` is false.
    """
    ident = package_identity(files)
    counts = files.groupBy("apk_sha256").agg(F.count(F.lit(1)).alias("file_count"))
    # Only stored keys of the arriving digests matter: the semi-join with the small
    # digest list runs map-side before any de-duplication of stored keys.
    known = (
        stored.select("app_id", "apk_sha256")
        .join(ident.select("apk_sha256"), "apk_sha256", "left_semi")
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    out = ident.join(counts, "apk_sha256").join(known, ["app_id", "apk_sha256"], "left")
    status = F.when(
        (F.col("status") == "ok") & F.col("_stored").isNotNull() & F.lit(refuse_stored), STATUS_DUPLICATE
    ).when(F.col("status") == "ok", STATUS_INGESTED).otherwise(F.col("status"))
    out = out.withColumn("status", status)
    if reports is not None:
        sig = signature_status(reports).select("apk_sha256", "verified", "certificate")
        out = out.join(sig, "apk_sha256", "left")
    else:
        out = out.withColumn("verified", F.lit(None).cast("boolean")).withColumn(
            "certificate", F.lit(None).cast("string")
        )
    return out.select(
        "apk_sha256",
        "status",
        "app_id",
        "version_code",
        "version_name",
        F.col("file_count").cast("long").alias("file_count"),
        F.coalesce(F.col("verified"), F.lit(False)).alias("signature_verified"),
        F.col("certificate").alias("signed_by_certificate"),
        F.when(
            F.col("status") == STATUS_INGESTED,
            F.format_string("%s-%d-%s.apk", F.col("app_id"), F.col("version_code"), F.substring("apk_sha256", 1, 12)),
        ).alias("archive_name"),
    )


def file_rows(files: DataFrame, package_receipts: DataFrame, statuses=(STATUS_INGESTED,)) -> DataFrame:
    """Corpus rows for the files of packages whose receipt status is in `statuses`."""
    ident = package_receipts.where(F.col("status").isin(list(statuses))).select(
        "apk_sha256", "app_id", "version_code", "version_name"
    )
    rows = classify_content(files.join(ident, "apk_sha256"))
    return rows.select(*CORPUS_COLUMNS)


def quarantined_files(files: DataFrame, package_receipts: DataFrame) -> DataFrame:
    """Raw files of packages rejected for a missing or unreadable manifest or version."""
    bad = package_receipts.where(F.col("status").isin(REJECTED)).select("apk_sha256", "status")
    return files.join(bad, "apk_sha256").select("apk_sha256", "relative_path", "status", "length", "content")


def ingest_packages(
    spark,
    listing: DataFrame,
    corpus_path: str,
    receipts_path: str,
    reports: DataFrame | None = None,
    quarantine_path: str | None = None,
    buffer_root: str | None = None,
) -> DataFrame:
    """Ingest every package of a listing into the corpus folder and return the receipts.

    Receipts are written to `receipts_path` before any corpus row, so later reads of the
    corpus cannot turn this batch's packages into duplicates of themselves. File rows of
    ingested packages are appended partitioned by `content_mode`; files of rejected
    packages go to `quarantine_path` when given. A stored corpus missing a required
    column is refused before anything is written.
    """
    from droidsift.sources.store import read_corpus, require_corpus_columns, write_corpus

    files = package_files(listing, buffer_root)
    try:
        stored = spark.read.parquet(corpus_path)
        require_corpus_columns(stored)
        stored = read_corpus(spark, corpus_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        stored = spark.createDataFrame([], "app_id string, apk_sha256 string")
    receipts(files, stored, reports).write.mode("overwrite").parquet(receipts_path)
    written = spark.read.parquet(receipts_path)
    write_corpus(file_rows(files, written), corpus_path, "append")
    if quarantine_path:
        quarantined_files(files, written).write.mode("append").partitionBy("status").parquet(quarantine_path)
    return written
