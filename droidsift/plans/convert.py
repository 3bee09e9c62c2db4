"""Conversion of a real folder of decoded packages into a corpus with one folder per app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droidsift.plans.ingest import APKTOOL_META, MANIFEST, STATUS_INGESTED, file_rows, receipts
from droidsift.sources.app_folders import write_app_folders
from droidsift.sources.folders import list_tree, with_content
from droidsift.sources.staging import staged


def listed_packages(spark: SparkSession, root: str) -> DataFrame:
    """Files of all package folders directly below `root`: apk_sha256, relative_path, path, length.

    A folder's name is the digest of its package. Files next to the folders belong to none.
    """
    first = F.substring_index("path", "/", 1)
    return list_tree(spark, root).where(F.col("path").contains("/")).select(
        first.alias("apk_sha256"), F.expr("substring(path, length(substring_index(path, '/', 1)) + 1)").alias("relative_path"), "path", "length"
    )


def convert_package_folders(spark: SparkSession, root: str, corpus_root: str) -> DataFrame:
    """Convert every decoded package below `root` and return one receipt per package.

    Each file of a package becomes a corpus row in the folder of the package's app below
    `corpus_root`, empty and hidden files too. Packages without a usable manifest or version
    get a receipt that says so and no rows; the others are not held up. Manifests are read
    first, so the files of rejected packages are never opened.
    """
    files = listed_packages(spark, root)
    tells = F.col("relative_path").isin(MANIFEST, APKTOOL_META)
    nothing = F.lit(None).cast("binary")
    known = with_content(files.where(tells), root).union(files.where(~tells).withColumn("content", nothing))
    stored = spark.createDataFrame([], "app_id string, apk_sha256 string")
    found = staged(receipts(known, stored), "receipts")
    good = files.join(found.where(F.col("status") == STATUS_INGESTED), "apk_sha256", "left_semi")
    write_app_folders(file_rows(with_content(good, root), found), corpus_root)
    return found
