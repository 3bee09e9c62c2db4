"""Package signatures from verifier and certificate-printer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droidsift.operators.aggregates import sorted_set
from droidsift.plans.profiles import releases
from droidsift.schema import RELEASE_KEY

VERIFIED_MARKER = "jar verified."
OWNER_MARKER = "Owner: "


def report_verified() -> F.Column:
    """A report verifies when the verifier exits 0 and prints the exact marker."""
    return (F.col("verify_exit") == 0) & F.col("verify_output").contains(VERIFIED_MARKER)


def report_certificate() -> F.Column:
    """The certificate text when the printer exited 0, else null."""
    return F.when(F.col("cert_exit") == 0, F.col("cert_output"))


def signature_status(reports: DataFrame) -> DataFrame:
    """Per digest, from its latest report(s): verified, certificate and report count.

    Ties at the latest time: verified if any verifies, the smallest certificate.
    The window and the aggregation share one partitioning by digest.
    """
    w = Window.partitionBy("apk_sha256")
    latest = reports.select(
        "apk_sha256",
        "reported_at",
        report_verified().alias("_verified"),
        report_certificate().alias("_certificate"),
        F.max("reported_at").over(w).alias("_latest"),
        F.count(F.lit(1)).over(w).alias("_n"),
    ).where(F.col("reported_at") == F.col("_latest"))
    return latest.groupBy("apk_sha256").agg(
        F.bool_or("_verified").alias("verified"),
        F.min("_certificate").alias("certificate"),
        F.max("_n").cast("long").alias("report_count"),
    )


def unverified_releases(app_files: DataFrame, reports: DataFrame) -> DataFrame:
    """Stored releases with no report or whose latest report does not verify."""
    status = signature_status(reports)
    return (
        releases(app_files)
        .join(status, "apk_sha256", "left")
        .where(F.col("verified").isNull() | ~F.col("verified"))
        .select(*RELEASE_KEY, F.col("verified").isNotNull().alias("has_report"), "certificate")
    )


def certificate_owner(cert="certificate") -> F.Column:
    """Text after the first `Owner: ` up to the end of its line; null when absent."""
    c = F.col(cert)
    return F.when(c.contains(OWNER_MARKER), F.regexp_extract(c, "Owner: ([^\\n]*)", 1))


def signer_groups(app_files: DataFrame, reports: DataFrame) -> DataFrame:
    """Per certificate owner: the apps and releases it signed."""
    status = signature_status(reports).where(F.col("certificate").isNotNull())
    signed = (
        releases(app_files)
        .select("app_id", "apk_sha256")
        .join(status, "apk_sha256")
        .withColumn("owner", certificate_owner())
        .where(F.col("owner").isNotNull())
    )
    return signed.groupBy("owner").agg(
        F.countDistinct("app_id").alias("n_apps"),
        F.countDistinct("apk_sha256").alias("n_releases"),
        sorted_set("app_id", "apps"),
    )


def signer_changes(app_files: DataFrame, reports: DataFrame) -> DataFrame:
    """Per certified release with a certified one before it: whether the certificate changed.

    Another certificate can mean a repackaged or taken-over app. Releases without a
    certificate are passed over, so they never hide a change between their neighbours.
    """
    status = signature_status(reports).where(F.col("certificate").isNotNull()).select("apk_sha256", "certificate")
    certified = app_files.select("app_id", "version_code", "apk_sha256").distinct().join(status, "apk_sha256")
    w = Window.partitionBy("app_id").orderBy("version_code", "apk_sha256")
    before = {f"prev_{c}": F.lag(c).over(w) for c in ("version_code", "apk_sha256", "certificate")}
    return (
        certified.withColumns(before)
        .where(F.col("prev_apk_sha256").isNotNull())
        .select(
            "app_id",
            "version_code",
            "apk_sha256",
            "prev_version_code",
            "prev_apk_sha256",
            (F.col("certificate") != F.col("prev_certificate")).alias("signer_changed"),
            certificate_owner().alias("owner"),
            certificate_owner("prev_certificate").alias("prev_owner"),
        )
    )


# ------------------------------------------------------------- cross-check SQL

SIGNATURE_STATUS_SQL = """
WITH r AS (SELECT apk_sha256, reported_at,
                  verify_exit = 0 AND contains(verify_output, 'jar verified.') AS v,
                  CASE WHEN cert_exit = 0 THEN cert_output END AS c,
                  max(reported_at) OVER (PARTITION BY apk_sha256) AS latest,
                  count(*) OVER (PARTITION BY apk_sha256) AS n
           FROM signature_reports)
SELECT apk_sha256, bool_or(v) AS verified, min(c) AS certificate, max(n) AS report_count
FROM r WHERE reported_at = latest GROUP BY apk_sha256
"""

UNVERIFIED_RELEASES_SQL = f"""
WITH s AS ({SIGNATURE_STATUS_SQL}),
rel AS (SELECT DISTINCT app_id, version_name, version_code, apk_sha256 FROM app_files)
SELECT rel.app_id, rel.version_name, rel.version_code, rel.apk_sha256, s.verified IS NOT NULL AS has_report,
       s.certificate
FROM rel LEFT JOIN s ON rel.apk_sha256 = s.apk_sha256
WHERE s.verified IS NULL OR NOT s.verified
"""

SIGNER_GROUPS_SQL = f"""
WITH s AS ({SIGNATURE_STATUS_SQL}),
rel AS (SELECT DISTINCT app_id, apk_sha256 FROM app_files),
o AS (SELECT rel.app_id, rel.apk_sha256, regexp_extract(s.certificate, 'Owner: ([^\\n]*)', 1) AS owner
      FROM rel JOIN s ON rel.apk_sha256 = s.apk_sha256
      WHERE s.certificate IS NOT NULL AND contains(s.certificate, 'Owner: '))
SELECT owner, count(DISTINCT app_id) AS n_apps, count(DISTINCT apk_sha256) AS n_releases,
       list_sort(list_distinct(list(app_id))) AS apps
FROM o GROUP BY owner
"""

SIGNER_CHANGES_SQL = f"""
WITH s AS ({SIGNATURE_STATUS_SQL}),
rel AS (SELECT DISTINCT app_id, version_code, apk_sha256 FROM app_files),
c AS (SELECT rel.*, certificate AS cert,
             CASE WHEN contains(certificate, 'Owner: ')
                  THEN regexp_extract(certificate, 'Owner: ([^\\n]*)', 1) END AS owner
      FROM rel JOIN s ON rel.apk_sha256 = s.apk_sha256 WHERE certificate IS NOT NULL)
SELECT c.app_id, c.version_code, c.apk_sha256, p.version_code AS prev_version_code, p.apk_sha256 AS prev_apk_sha256,
       c.cert <> p.cert AS signer_changed, c.owner, p.owner AS prev_owner
FROM c JOIN c p ON c.app_id = p.app_id AND (p.version_code, p.apk_sha256) < (c.version_code, c.apk_sha256)
WHERE NOT EXISTS (SELECT 1 FROM c m WHERE m.app_id = c.app_id
                  AND (m.version_code, m.apk_sha256) < (c.version_code, c.apk_sha256)
                  AND (m.version_code, m.apk_sha256) > (p.version_code, p.apk_sha256))
"""
