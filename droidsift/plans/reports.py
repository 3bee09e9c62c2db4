"""Reports built on the hits layers of the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.operators.aggregates import group_by_release, sorted_set
from droidsift.operators.rules import NOT_DETECTED
from droidsift.plans.analyses import (
    PERMISSION_HITS_SQL,
    TRACKER_CLASS_HITS_SQL,
    TRACKER_DOMAIN_HITS_SQL,
    URL_HITS_SQL,
)
from droidsift.plans.profiles import releases
from droidsift.plans.signatures import SIGNATURE_STATUS_SQL, signature_status
from droidsift.schema import RELEASE_KEY

DANGEROUS_LEVEL = "dangerous"


# ---------------------------------------------------------------- permissions


def dangerous_permission_releases(permission_hits: DataFrame) -> DataFrame:
    """Per release: sorted distinct permissions whose level is exactly `dangerous`."""
    hits = permission_hits.where(F.col("protection_level") == DANGEROUS_LEVEL)
    return group_by_release(hits, sorted_set("permission", "dangerous_permissions")).withColumn(
        "n_dangerous", F.size("dangerous_permissions").cast("int")
    )


def unknown_permissions(permission_hits: DataFrame) -> DataFrame:
    """Named permissions missing from the level table, with how widely each is used."""
    hits = permission_hits.where((F.col("protection_level") == "unidentified") & (F.col("permission") != ""))
    return hits.groupBy("permission").agg(
        F.countDistinct("app_id").alias("n_apps"),
        F.countDistinct("apk_sha256").alias("n_releases"),
        F.count(F.lit(1)).alias("n_lines"),
    )


# ----------------------------------------------------------------------- URLs


def domain_prevalence(url_hits: DataFrame) -> DataFrame:
    """Per host: distinct apps, releases and URLs, and all hit lines."""
    return url_hits.groupBy("domain").agg(
        F.countDistinct("app_id").alias("n_apps"),
        F.countDistinct("apk_sha256").alias("n_releases"),
        F.countDistinct("url").alias("n_urls"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def cleartext_urls(url_hits: DataFrame) -> DataFrame:
    """Per release: distinct http and https URLs, the http share and the http hosts."""
    is_http = F.col("url").startswith("http://")
    is_https = F.col("url").startswith("https://")
    out = group_by_release(
        url_hits,
        F.countDistinct(F.when(is_http, F.col("url"))).alias("n_http"),
        F.countDistinct(F.when(is_https, F.col("url"))).alias("n_https"),
        F.array_sort(F.collect_set(F.when(is_http, F.col("domain")))).alias("http_domains"),
    )
    total = F.col("n_http") + F.col("n_https")
    return out.select(
        *RELEASE_KEY,
        "n_http",
        "n_https",
        F.when(total > 0, F.col("n_http") / total).alias("http_share"),
        "http_domains",
    )


# ------------------------------------------------------------------- trackers


def _detected(hits: DataFrame) -> DataFrame:
    return hits.where(F.col("tracker") != NOT_DETECTED)


def combined_tracker_report(class_hits: DataFrame, domain_hits: DataFrame) -> DataFrame:
    """Per release and tracker: found by class name, by domain, or both."""
    by_class = _detected(class_hits).select(*RELEASE_KEY, "tracker", F.lit(True).alias("c"), F.lit(False).alias("d"))
    by_domain = _detected(domain_hits).select(*RELEASE_KEY, "tracker", F.lit(False).alias("c"), F.lit(True).alias("d"))
    return (
        by_class.unionByName(by_domain)
        .groupBy(*RELEASE_KEY, "tracker")
        .agg(F.bool_or("c").alias("by_class"), F.bool_or("d").alias("by_domain"))
    )


def tracker_prevalence(class_hits: DataFrame, app_files: DataFrame) -> DataFrame:
    """Per tracker found by class name: apps, releases, files and the share of all apps."""
    n_apps_total = app_files.select("app_id").distinct().count()
    return (
        _detected(class_hits)
        .groupBy("tracker")
        .agg(
            F.countDistinct("app_id").alias("n_apps"),
            F.countDistinct("apk_sha256").alias("n_releases"),
            F.countDistinct("apk_sha256", "relative_path").alias("n_files"),
        )
        .withColumn("share_of_apps", F.col("n_apps") / F.lit(float(max(n_apps_total, 1))))
    )


def tracker_timeline(class_hits: DataFrame, app_files: DataFrame) -> DataFrame:
    """Per app and tracker: first and last version with its classes, and whether the
    app's newest stored version carries it."""
    newest = app_files.groupBy("app_id").agg(F.max("version_code").alias("_newest"))
    return (
        _detected(class_hits)
        .join(newest, "app_id")
        .groupBy("app_id", "tracker")
        .agg(
            F.min("version_code").alias("first_version_code"),
            F.max("version_code").alias("last_version_code"),
            F.countDistinct("apk_sha256").alias("n_releases"),
            F.bool_or(F.col("version_code") == F.col("_newest")).alias("present_in_latest"),
        )
    )


# -------------------------------------------------------------------- privacy


def release_privacy_report(
    app_files: DataFrame,
    permission_hits: DataFrame,
    class_hits: DataFrame,
    domain_hits: DataFrame,
    url_hits: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    """One record per stored release, with empty lists where nothing was found.

    Findings of all kinds share one narrow layout, so a single aggregation by release
    builds every list, and releases with a null version name need no join on it.
    """
    lists = ["dangerous_permissions", "trackers", "domains", "http_domains"]

    def findings(hits: DataFrame, **values: F.Column) -> DataFrame:
        return hits.select(*RELEASE_KEY, *(values.get(c, F.lit(None).cast("string")).alias(c) for c in lists))

    is_http = F.col("url").startswith("http://")
    dangerous = permission_hits.where(F.col("protection_level") == DANGEROUS_LEVEL)
    found = (
        findings(releases(app_files))
        .union(findings(dangerous, dangerous_permissions=F.col("permission")))
        .union(findings(_detected(class_hits), trackers=F.col("tracker")))
        .union(findings(_detected(domain_hits), trackers=F.col("tracker")))
        .union(findings(url_hits, domains=F.col("domain"), http_domains=F.when(is_http, F.col("domain"))))
    )
    verified = signature_status(reports).select("apk_sha256", "verified")
    return (
        group_by_release(found, *(sorted_set(c) for c in lists))
        .join(verified, "apk_sha256", "left")
        .select(*RELEASE_KEY, *lists, F.coalesce("verified", F.lit(False)).alias("signature_verified"))
    )


# ------------------------------------------------------------- cross-check SQL
# DuckDB statements built on the hits SQL of the analyses, used by the tests.

_KEY = "app_id, version_name, version_code, apk_sha256"

DANGEROUS_PERMISSION_RELEASES_SQL = f"""
WITH h AS ({PERMISSION_HITS_SQL})
SELECT {_KEY}, list_sort(list_distinct(list(permission))) AS dangerous_permissions,
       CAST(count(DISTINCT permission) AS INTEGER) AS n_dangerous
FROM h WHERE protection_level = 'dangerous' GROUP BY ALL
"""

UNKNOWN_PERMISSIONS_SQL = f"""
WITH h AS ({PERMISSION_HITS_SQL})
SELECT permission, count(DISTINCT app_id) AS n_apps, count(DISTINCT apk_sha256) AS n_releases, count(*) AS n_lines
FROM h WHERE protection_level = 'unidentified' AND permission <> '' GROUP BY permission
"""

DOMAIN_PREVALENCE_SQL = f"""
WITH h AS ({URL_HITS_SQL})
SELECT domain, count(DISTINCT app_id) AS n_apps, count(DISTINCT apk_sha256) AS n_releases,
       count(DISTINCT url) AS n_urls, count(*) AS n_lines
FROM h GROUP BY domain
"""

CLEARTEXT_URLS_SQL = f"""
WITH h AS ({URL_HITS_SQL}),
g AS (SELECT {_KEY},
             count(DISTINCT url) FILTER (WHERE starts_with(url, 'http://')) AS n_http,
             count(DISTINCT url) FILTER (WHERE starts_with(url, 'https://')) AS n_https,
             list_sort(list_distinct(list(CASE WHEN starts_with(url, 'http://') THEN domain END))) AS http_domains
      FROM h GROUP BY ALL)
SELECT {_KEY}, n_http, n_https,
       CASE WHEN n_http + n_https > 0 THEN n_http / (n_http + n_https) END AS http_share, http_domains
FROM g
"""

COMBINED_TRACKER_REPORT_SQL = f"""
WITH c AS ({TRACKER_CLASS_HITS_SQL}), d AS ({TRACKER_DOMAIN_HITS_SQL}),
u AS (SELECT {_KEY}, tracker, true AS c, false AS d FROM c
      UNION ALL SELECT {_KEY}, tracker, false, true FROM d)
SELECT {_KEY}, tracker, bool_or(c) AS by_class, bool_or(d) AS by_domain
FROM u WHERE tracker <> '(not detected for None)' GROUP BY ALL
"""

TRACKER_PREVALENCE_SQL = f"""
WITH c AS ({TRACKER_CLASS_HITS_SQL}), n AS (SELECT count(DISTINCT app_id) AS total FROM app_files)
SELECT tracker, count(DISTINCT app_id) AS n_apps, count(DISTINCT apk_sha256) AS n_releases,
       count(DISTINCT (apk_sha256, relative_path)) AS n_files,
       count(DISTINCT app_id) / max(n.total) AS share_of_apps
FROM c, n WHERE tracker <> '(not detected for None)' GROUP BY tracker
"""

TRACKER_TIMELINE_SQL = f"""
WITH c AS ({TRACKER_CLASS_HITS_SQL}),
a AS (SELECT app_id, max(version_code) AS newest FROM app_files GROUP BY app_id)
SELECT c.app_id, tracker, min(version_code) AS first_version_code, max(version_code) AS last_version_code,
       count(DISTINCT apk_sha256) AS n_releases, bool_or(version_code = a.newest) AS present_in_latest
FROM c JOIN a ON c.app_id = a.app_id WHERE tracker <> '(not detected for None)' GROUP BY c.app_id, tracker
"""

RELEASE_PRIVACY_REPORT_SQL = f"""
WITH p AS ({DANGEROUS_PERMISSION_RELEASES_SQL}), t AS ({COMBINED_TRACKER_REPORT_SQL}),
t2 AS (SELECT {_KEY}, list_sort(list_distinct(list(tracker))) AS trackers FROM t GROUP BY ALL),
h AS ({URL_HITS_SQL}), c AS ({CLEARTEXT_URLS_SQL}), s AS ({SIGNATURE_STATUS_SQL}),
d AS (SELECT {_KEY}, list_sort(list_distinct(list(domain))) AS domains FROM h GROUP BY ALL),
r AS (SELECT DISTINCT {_KEY}, coalesce(version_name, chr(0)) AS v FROM app_files)
SELECT r.app_id, r.version_name, r.version_code, r.apk_sha256,
       coalesce(p.dangerous_permissions, []) AS dangerous_permissions, coalesce(t2.trackers, []) AS trackers,
       coalesce(d.domains, []) AS domains, coalesce(c.http_domains, []) AS http_domains,
       coalesce(s.verified, false) AS signature_verified
FROM r
LEFT JOIN p ON (r.app_id, r.v, r.version_code, r.apk_sha256) = (p.app_id, coalesce(p.version_name, chr(0)), p.version_code, p.apk_sha256)
LEFT JOIN t2 ON (r.app_id, r.v, r.version_code, r.apk_sha256) = (t2.app_id, coalesce(t2.version_name, chr(0)), t2.version_code, t2.apk_sha256)
LEFT JOIN d ON (r.app_id, r.v, r.version_code, r.apk_sha256) = (d.app_id, coalesce(d.version_name, chr(0)), d.version_code, d.apk_sha256)
LEFT JOIN c ON (r.app_id, r.v, r.version_code, r.apk_sha256) = (c.app_id, coalesce(c.version_name, chr(0)), c.version_code, c.apk_sha256)
LEFT JOIN s ON r.apk_sha256 = s.apk_sha256
"""
