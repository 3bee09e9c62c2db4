"""Ready-to-run jobs over a folder of tables.

Each job takes a `SparkSession` and the folder holding `<table>.parquet` tables, reads
what it needs with explicit schemas and returns a lazy DataFrame. Parameters that the
underlying operators accept (search terms, list names, limits) are fixed here to the
values of the standard report; call the operators directly for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from droidsift.operators.limits import result_envelope as _envelope
from droidsift.plans import analyses
from droidsift.sources.staging import fresh_folder
from droidsift.sources.tables import read_table, table_path

MAIN_LIST = "main"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------------ analyses


def permission_scan(spark: SparkSession, root: str) -> DataFrame:
    return analyses.permission_scan(_t(spark, root, "app_files"), _t(spark, root, "permission_levels"))


def permission_hits(spark: SparkSession, root: str) -> DataFrame:
    return analyses.permission_hits(_t(spark, root, "app_files"), _t(spark, root, "permission_levels"))


def url_extraction(spark: SparkSession, root: str) -> DataFrame:
    return analyses.url_extraction(_t(spark, root, "app_files"))


def url_hits(spark: SparkSession, root: str) -> DataFrame:
    return analyses.url_hits(_t(spark, root, "app_files"))


def tracker_class_scan(spark: SparkSession, root: str) -> DataFrame:
    return analyses.tracker_class_scan(_t(spark, root, "app_files"), _t(spark, root, "tracker_rules"), MAIN_LIST)


def tracker_class_hits(spark: SparkSession, root: str) -> DataFrame:
    return analyses.tracker_class_hits(_t(spark, root, "app_files"), _t(spark, root, "tracker_rules"), MAIN_LIST)


def tracker_domain_scan(spark: SparkSession, root: str) -> DataFrame:
    return analyses.tracker_domain_scan(_t(spark, root, "app_files"), _t(spark, root, "tracker_rules"), MAIN_LIST)


def tracker_domain_hits(spark: SparkSession, root: str) -> DataFrame:
    return analyses.tracker_domain_hits(_t(spark, root, "app_files"), _t(spark, root, "tracker_rules"), MAIN_LIST)


def text_search(spark: SparkSession, root: str) -> DataFrame:
    return analyses.text_search(_t(spark, root, "app_files"), ["endpoint", "analytics_key"])


def text_search_filtered(spark: SparkSession, root: str) -> DataFrame:
    return analyses.text_search(
        _t(spark, root, "app_files"), ["endpoint"], extensions=["JSON"], filename="config", case_sensitive=True
    )


def code_scan(spark: SparkSession, root: str) -> DataFrame:
    return analyses.code_scan(_t(spark, root, "app_files"), ["getDeviceId"])


def code_scan_hits(spark: SparkSession, root: str) -> DataFrame:
    return analyses.code_scan_hits(_t(spark, root, "app_files"), ["getDeviceId"])


def code_scan_package(spark: SparkSession, root: str) -> DataFrame:
    return analyses.code_scan(
        _t(spark, root, "app_files"),
        ["analytics_key"],
        package_name="quillbyte",
        with_inferred_developers=False,
        with_class_name=True,
        case_sensitive=True,
    )


def result_envelope(spark: SparkSession, root: str) -> DataFrame:
    return _envelope(permission_scan(spark, root), 500)


# --------------------------------------------------------------------- tasks


def validate_worker_tasks(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.tasks import validate_worker_tasks as run

    return run(_t(spark, root, "worker_tasks"))


def batch_text_search_tasks(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.tasks import batch_text_search, text_search_tasks

    return batch_text_search(_t(spark, root, "app_files"), text_search_tasks(_t(spark, root, "worker_tasks")))


def code_search_tasks(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.tasks import batch_code_scan, code_search_tasks

    return batch_code_scan(_t(spark, root, "app_files"), code_search_tasks(_t(spark, root, "worker_tasks")))


# ------------------------------------------------------------------ profiles


def explode_lines(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import explode_lines as run

    return run(_t(spark, root, "app_files"))


def file_classes(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import file_classes as run

    return run(_t(spark, root, "app_files"))


def release_file_counts(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import release_file_counts as run

    return run(_t(spark, root, "app_files"))


def release_class_sets(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import release_class_sets as run

    return run(_t(spark, root, "app_files"))


def release_developers(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import release_developers as run

    return run(_t(spark, root, "app_files"))


def extension_profile(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import extension_profile as run

    return run(_t(spark, root, "app_files"))


def latest_release_per_app(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import latest_release_per_app as run

    return run(_t(spark, root, "app_files"))


def version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import version_conflicts as run

    return run(_t(spark, root, "app_files"))


def shared_files(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import shared_files as run

    return run(_t(spark, root, "app_files"))


def developer_apps(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import developer_apps as run

    return run(_t(spark, root, "app_files"))


def dedupe_corpus(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.profiles import dedupe_corpus as run

    return _written_corpus(spark, run(_stored(spark, root)), "corpus")


def filter_sql(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import functions as F

    from droidsift.operators.filters import filter_sql as run
    from droidsift.schema import RELEASE_KEY

    kept = run(
        _t(spark, root, "app_files"),
        "content_mode = 'blob' AND lower(extension) = 'so' AND length(content_blob) > 4096",
    )
    return kept.select(
        *RELEASE_KEY, "relative_path", "file_sha256", F.length("content_blob").cast("long").alias("blob_bytes")
    )


def scan_corpus_apps(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.sources.corpus import scan_corpus

    return scan_corpus(_t(spark, root, "app_files"), ["com.quillbyte.*", "*.notes"], "text")


def validate_corpus(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.sources.store import validate_corpus as run

    return run(spark.read.parquet(f"{root}/app_files.parquet"))


# ------------------------------------------------------------------- reports


def dangerous_permission_releases(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.reports import dangerous_permission_releases as run

    return run(permission_hits(spark, root))


def unknown_permissions(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.reports import unknown_permissions as run

    return run(permission_hits(spark, root))


def domain_prevalence(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.reports import domain_prevalence as run

    return run(url_hits(spark, root))


def cleartext_urls(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.reports import cleartext_urls as run

    return run(url_hits(spark, root))


def combined_tracker_report(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.reports import combined_tracker_report as run

    return run(tracker_class_hits(spark, root), tracker_domain_hits(spark, root))


def tracker_prevalence(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.reports import tracker_prevalence as run

    return run(tracker_class_hits(spark, root), _t(spark, root, "app_files"))


def tracker_timeline(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.reports import tracker_timeline as run

    return run(tracker_class_hits(spark, root), _t(spark, root, "app_files"))


def permission_changes(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.history import permission_changes as run

    return run(_t(spark, root, "app_files"), permission_hits(spark, root))


def new_domains_per_release(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.history import new_domains_per_release as run

    return run(_t(spark, root, "app_files"), url_hits(spark, root))


def release_file_diff(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.history import release_file_diff as run

    return run(_t(spark, root, "app_files"))


# ---------------------------------------------------------------- signatures


def signature_status(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.signatures import signature_status as run

    return run(_t(spark, root, "signature_reports"))


def unverified_releases(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.signatures import unverified_releases as run

    return run(_t(spark, root, "app_files"), _t(spark, root, "signature_reports"))


def signer_groups(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.signatures import signer_groups as run

    return run(_t(spark, root, "app_files"), _t(spark, root, "signature_reports"))


def signer_changes(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.signatures import signer_changes as run

    return run(_t(spark, root, "app_files"), _t(spark, root, "signature_reports"))


def release_privacy_report(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.privacy import analyse_privacy

    return analyse_privacy(_t(spark, root, "app_files"), *privacy_inputs(spark, root))


def privacy_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What privacy reports need besides files: permission levels, tracker rules, signature reports."""
    return tuple(_t(spark, root, name) for name in ("permission_levels", "tracker_rules", "signature_reports"))


# -------------------------------------------------------------------- ingest


# Decoded packages wait here, one folder per package, in the listing table's paths.
BUFFER_ROOT = "file:/data/buffer/decoded"


def _waiting_files(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.ingest import package_files

    return package_files(_t(spark, root, "decoded_files"), BUFFER_ROOT)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """The stored corpus, refused if its files lack a required column."""
    from droidsift.sources.store import require_corpus_columns

    require_corpus_columns(spark.read.parquet(table_path(root, "app_files")))
    return _t(spark, root, "app_files")


def _written_corpus(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Corpus rows after writing them to a fresh folder, partitioned by content_mode."""
    from droidsift.sources.store import read_corpus, write_corpus

    path = fresh_folder(spark, name)
    write_corpus(rows, path, "errorifexists")
    return read_corpus(spark, path)


def _written(spark: SparkSession, rows: DataFrame, name: str, *partitions: str) -> DataFrame:
    path = fresh_folder(spark, name)
    rows.write.partitionBy(*partitions).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def _receipts(spark: SparkSession, root: str, with_reports: bool = False) -> DataFrame:
    """Receipts of the waiting packages, written once and read by what follows."""
    from droidsift.plans.ingest import receipts

    reports = _t(spark, root, "signature_reports") if with_reports else None
    return _written(spark, receipts(_waiting_files(spark, root), _stored(spark, root), reports), "receipts")


def scan_package_trees(spark: SparkSession, root: str) -> DataFrame:
    return _waiting_files(spark, root).select("apk_sha256", "relative_path", "length", "modified_at", "content")


def package_identity(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.ingest import package_identity as run

    return run(_waiting_files(spark, root))


def ingest_decoded_packages(spark: SparkSession, root: str) -> DataFrame:
    """Store the files of the waiting packages in a fresh corpus folder and return receipts."""
    from droidsift.plans.ingest import file_rows

    rec = _receipts(spark, root, with_reports=True)
    _written_corpus(spark, file_rows(_waiting_files(spark, root), rec), "corpus")
    return rec


def ingest_file_rows(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.ingest import file_rows

    return _written_corpus(spark, file_rows(_waiting_files(spark, root), _receipts(spark, root)), "corpus")


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.ingest import quarantined_files

    return _written(spark, quarantined_files(_waiting_files(spark, root), _receipts(spark, root)), "quarantine", "status")


def arriving_rows(spark: SparkSession, root: str, refuse_stored: bool = True) -> DataFrame:
    """Corpus rows of the waiting packages; with `refuse_stored`, of those not stored yet."""
    from droidsift.plans.ingest import file_rows, receipts

    files = _waiting_files(spark, root)
    rec = _written(spark, receipts(files, _stored(spark, root), refuse_stored=refuse_stored), "receipts")
    return file_rows(files, rec)


# ------------------------------------------------------------------ archives


def unpack_archives(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.sources.archives import unpack_archives as run

    return run(_t(spark, root, "package_archives"))


def archive_receipts(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.sources.archives import archive_receipts as run

    return run(_t(spark, root, "package_archives"))


def archive_member_profile(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.sources.archives import archive_member_profile as run
    from droidsift.sources.archives import listed_members

    return run(listed_members(_t(spark, root, "package_archives")))


# -------------------------------------------------------------------- audits


def corpus_audit(spark: SparkSession, root: str) -> DataFrame:
    """Problems per package; broken rows go to a quarantine folder."""
    from droidsift.plans.audit import audit_corpus

    return audit_corpus(_t(spark, root, "app_files"), fresh_folder(spark, "broken-rows"))


def tracker_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.rule_audit import tracker_rule_audit as run

    return run(_t(spark, root, "app_files"), _t(spark, root, "tracker_rules"), MAIN_LIST)


# -------------------------------------------------------------- approximate


def approx_domain_reach(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.approx import approx_domain_reach as run

    return run(url_hits(spark, root))


def domain_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.approx import domain_heavy_hitters as run

    return run(url_hits(spark, root))


def file_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.approx import file_size_quantiles as run

    return run(_t(spark, root, "app_files"))


def release_similarity(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.approx import release_similarity as run

    return run(_t(spark, root, "app_files"))


def app_family_components(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.families import app_family_components as run

    return run(_t(spark, root, "app_files"), _t(spark, root, "signature_reports"))


def class_rules(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.operators.rules import class_rules as run

    return run(_t(spark, root, "tracker_rules"), MAIN_LIST)


def domain_rules(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.operators.rules import domain_rules as run

    return run(_t(spark, root, "tracker_rules"), MAIN_LIST)


def run_analysis_tasks(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.worker import run_analysis_tasks as run

    return run(
        _t(spark, root, "worker_tasks"),
        _t(spark, root, "app_files"),
        _t(spark, root, "tracker_rules"),
        _t(spark, root, "permission_levels"),
    )


# -------------------------------------------------------------------- models


def permission_level_model(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.models import permission_level_model as run

    return run(permission_hits(spark, root), _t(spark, root, "permission_levels"))


def tracker_code_model(spark: SparkSession, root: str) -> DataFrame:
    from droidsift.plans.models import tracker_code_model as run

    return run(_t(spark, root, "app_files"), tracker_class_hits(spark, root))
