"""Signer changes and privacy records, worked out by hand on made-up releases."""

from __future__ import annotations

import datetime

from droidsift.plans import analyses
from droidsift.plans.reports import release_privacy_report
from droidsift.plans.signatures import signer_changes
from tests.rows import corpus, levels, rules

REPORTS = (
    "apk_sha256 string, reported_at timestamp, verify_exit int, verify_output string, cert_exit int, cert_output string"
)


def reports(spark, certificates):
    """One verified report per digest; a null certificate means that printing it failed."""
    at = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(digest, at, 0, "jar verified.", 1 if cert is None else 0, cert) for digest, cert in certificates.items()], REPORTS
    )


def test_signer_changes_pass_over_uncertified_releases(spark):
    files = [("/a.txt", "x"), ("/b.txt", "y")]
    app = corpus(spark, files, "app", 1, digest="d1")
    for version, digest in [(2, "d2"), (3, "d3"), (3, "d4"), (5, "d5")]:
        app = app.union(corpus(spark, files, "app", version, digest=digest))
    app = app.union(corpus(spark, files, "single", 1, digest="e1"))
    found = signer_changes(
        app,
        reports(spark, {"d1": "Owner: A\n1", "d2": None, "d3": "Owner: A\n1", "d4": "Owner: A\n2", "d5": "none", "e1": "Owner: A\n1"}),
    )
    assert sorted(tuple(row) for row in found.collect()) == [
        ("app", 3, "d3", 1, "d1", False, "A", "A"),
        ("app", 3, "d4", 3, "d3", True, "A", "A"),
        ("app", 5, "d5", 3, "d4", True, None, "A"),
    ]


def test_privacy_report_has_every_release(spark):
    manifest = '<uses-permission android:name="android.permission.CAMERA"/>'
    code = '    const-string v0, "http://ads.example.com/x"\n    const-string v1, "https://api.example.com/y"\n'
    busy = [("/AndroidManifest.xml", manifest), ("/smali/com/acme/Net.smali", code), ("/smali/org/metrics/A.smali", "x")]
    files = corpus(spark, busy, "busy", version_name=None, digest="d1")
    files = files.union(files).union(corpus(spark, [("/a.txt", "x")], "clean", digest="d2"))
    found = release_privacy_report(
        files,
        analyses.permission_hits(files, levels(spark)),
        analyses.tracker_class_hits(files, rules(spark)),
        analyses.tracker_domain_hits(files, rules(spark)),
        analyses.url_hits(files),
        reports(spark, {"d1": "Owner: A"}),
    )
    permissions, trackers = ["android.permission.CAMERA"], ["AdKit", "Metrics"]
    assert sorted(tuple(row) for row in found.collect()) == [
        ("busy", None, 1, "d1", permissions, trackers, ["ads.example.com", "api.example.com"], ["ads.example.com"], True),
        ("clean", "1.0", 1, "d2", [], [], [], [], False),
    ]
