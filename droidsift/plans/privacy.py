"""A stored privacy report per release that grows with the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from droidsift.plans.analyses import permission_hits, tracker_class_hits, tracker_domain_hits, url_hits
from droidsift.plans.reports import release_privacy_report
from droidsift.sources.staging import staged
from droidsift.sources.store import new_releases

PRIVACY_REPORT = (
    "app_id string, version_name string, version_code bigint, apk_sha256 string, dangerous_permissions array<string>, "
    "trackers array<string>, domains array<string>, http_domains array<string>, signature_verified boolean"
)


def analyse_privacy(
    files: DataFrame, permission_levels: DataFrame, tracker_rules: DataFrame, reports: DataFrame, list_name: str = "main"
) -> DataFrame:
    """One privacy record for every release in `files`, from the files themselves."""
    return release_privacy_report(
        files,
        permission_hits(files, permission_levels),
        tracker_class_hits(files, tracker_rules, list_name),
        tracker_domain_hits(files, tracker_rules, list_name),
        url_hits(files),
        reports,
    )


def refresh_privacy_report(
    spark: SparkSession,
    report_path: str,
    arriving: DataFrame,
    permission_levels: DataFrame,
    tracker_rules: DataFrame,
    reports: DataFrame,
    list_name: str = "main",
) -> DataFrame:
    """Add records for arriving releases to the stored report and return the whole report.

    `arriving` holds corpus rows. Releases that the report has already are left as they are
    and not analysed again, so a repeated run changes nothing, and the cost is that of the
    arrivals. New records appear together, when all of them are written.
    """
    stored = spark.read.schema(PRIVACY_REPORT).parquet(report_path)
    # Only the keys of new releases are kept, so no analysis reads the stored report.
    keys = staged(new_releases(stored, arriving.select("app_id", "apk_sha256").distinct()), "new-releases")
    fresh = arriving.join(keys, ["app_id", "apk_sha256"], "left_semi")
    analyse_privacy(fresh, permission_levels, tracker_rules, reports, list_name).write.mode("append").parquet(report_path)
    return spark.read.schema(PRIVACY_REPORT).parquet(report_path)
