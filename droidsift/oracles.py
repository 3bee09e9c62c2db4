"""Cross-check SQL for DuckDB, stating what jobs return, gathered from the plan modules.

Each statement reads the tables registered as views under their own names.
"""

from __future__ import annotations

from droidsift.plans import analyses as _a
from droidsift.plans import audit as _au
from droidsift.plans import history as _h
from droidsift.plans import profiles as _p
from droidsift.plans import reports as _r
from droidsift.operators import filters as _f
from droidsift.plans import signatures as _s
from droidsift.plans import tasks as _t
from droidsift.sources import corpus as _c
from droidsift.sources import store as _st

ORACLE_SQL: dict[str, str] = {
    "permission_hits": _a.PERMISSION_HITS_SQL,
    "permission_scan": _a.PERMISSION_SCAN_SQL,
    "url_hits": _a.URL_HITS_SQL,
    "url_extraction": _a.URL_EXTRACTION_SQL,
    "class_rules": _a.CLASS_RULES_SQL,
    "domain_rules": _a.DOMAIN_RULES_SQL,
    "tracker_class_hits": _a.TRACKER_CLASS_HITS_SQL,
    "tracker_class_scan": _a.TRACKER_CLASS_SCAN_SQL,
    "tracker_domain_hits": _a.TRACKER_DOMAIN_HITS_SQL,
    "tracker_domain_scan": _a.TRACKER_DOMAIN_SCAN_SQL,
    "text_search": _a.TEXT_SEARCH_SQL,
    "text_search_filtered": _a.TEXT_SEARCH_FILTERED_SQL,
    "code_scan_hits": _a.CODE_SCAN_HITS_SQL,
    "code_scan": _a.CODE_SCAN_SQL,
    "code_scan_package": _a.CODE_SCAN_PACKAGE_SQL,
    "explode_lines": _p.EXPLODE_LINES_SQL,
    "file_classes": _p.FILE_CLASSES_SQL,
    "release_file_counts": _p.RELEASE_FILE_COUNTS_SQL,
    "release_class_sets": _p.RELEASE_CLASS_SETS_SQL,
    "release_developers": _p.RELEASE_DEVELOPERS_SQL,
    "extension_profile": _p.EXTENSION_PROFILE_SQL,
    "latest_release_per_app": _p.LATEST_RELEASE_PER_APP_SQL,
    "version_conflicts": _p.VERSION_CONFLICTS_SQL,
    "shared_files": _p.SHARED_FILES_SQL,
    "developer_apps": _p.DEVELOPER_APPS_SQL,
    "corpus_audit": _au.CORPUS_AUDIT_SQL,
    "dedupe_corpus": _p.DEDUPE_CORPUS_SQL,
    "dangerous_permission_releases": _r.DANGEROUS_PERMISSION_RELEASES_SQL,
    "unknown_permissions": _r.UNKNOWN_PERMISSIONS_SQL,
    "domain_prevalence": _r.DOMAIN_PREVALENCE_SQL,
    "cleartext_urls": _r.CLEARTEXT_URLS_SQL,
    "combined_tracker_report": _r.COMBINED_TRACKER_REPORT_SQL,
    "tracker_prevalence": _r.TRACKER_PREVALENCE_SQL,
    "tracker_timeline": _r.TRACKER_TIMELINE_SQL,
    "signature_status": _s.SIGNATURE_STATUS_SQL,
    "unverified_releases": _s.UNVERIFIED_RELEASES_SQL,
    "signer_groups": _s.SIGNER_GROUPS_SQL,
    "signer_changes": _s.SIGNER_CHANGES_SQL,
    "release_privacy_report": _r.RELEASE_PRIVACY_REPORT_SQL,
    "release_file_diff": _h.RELEASE_FILE_DIFF_SQL,
    "permission_changes": _h.permission_changes_sql(_a.PERMISSION_HITS_SQL),
    "new_domains_per_release": _h.new_domains_sql(_a.URL_HITS_SQL),
    "filter_sql": _f.FILTER_SQL_BLOB_SO_SQL,
    "scan_corpus_apps": _c.SCAN_CORPUS_APPS_SQL,
    "validate_corpus": _st.VALIDATE_CORPUS_SQL,
    "validate_worker_tasks": _t.VALIDATE_WORKER_TASKS_SQL,
}
