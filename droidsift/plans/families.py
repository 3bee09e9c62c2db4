"""App families: connected components of apps linked by signer or by rare shared files.

Links are never expanded into app pairs: each certificate and each rare file links its apps
to the smallest app_id among them, which gives the same components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.operators.components import connected_components
from droidsift.plans.signatures import signature_status
from droidsift.schema import EMPTY_FILE_SHA256

# A file links apps only when it occurs in at most this many distinct apps.
RARE_FILE_MAX_APPS = 3


def family_links(app_files: DataFrame, reports: DataFrame) -> DataFrame:
    """(app_id, group) memberships: shared certificates and rare non-empty files."""
    status = signature_status(reports).where(F.col("certificate").isNotNull())
    by_cert = (
        app_files.select("app_id", "apk_sha256")
        .distinct()
        .join(status.select("apk_sha256", "certificate"), "apk_sha256")
        .select("app_id", F.concat(F.lit("c:"), F.sha2("certificate", 256)).alias("grp"))
    )
    files = (
        app_files.where(F.col("file_sha256") != EMPTY_FILE_SHA256)
        .select("app_id", "file_sha256")
        .distinct()
    )
    rare = files.groupBy("file_sha256").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= RARE_FILE_MAX_APPS)
    by_file = files.join(rare.select("file_sha256"), "file_sha256").select(
        "app_id", F.concat(F.lit("f:"), F.col("file_sha256")).alias("grp")
    )
    return by_cert.unionByName(by_file).distinct()


def connected_families(apps: DataFrame, links: DataFrame) -> DataFrame:
    """Per app: the smallest app_id of its component and the component size."""
    first = links.groupBy("grp").agg(F.min("app_id").alias("first_app"))
    parts = connected_components(links.join(first, "grp").select("app_id", "first_app"))
    labels = apps.join(parts.withColumnRenamed("node", "app_id"), "app_id", "left").select(
        "app_id", F.coalesce("component", "app_id").alias("family")
    )
    sizes = labels.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "family").select("app_id", "family", F.col("family_size").cast("long"))


def app_family_components(app_files: DataFrame, reports: DataFrame) -> DataFrame:
    apps = app_files.select("app_id").distinct()
    return connected_families(apps, family_links(app_files, reports))
