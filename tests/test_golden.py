"""Golden cases worked out by hand for paths, literals, manifests, trackers and search."""

from __future__ import annotations

from pyspark.sql import functions as F

from droidsift.functions.paths import class_name, inferred_developer
from droidsift.plans import analyses
from droidsift.operators.limits import result_envelope
from tests.rows import corpus, levels, rules


def test_class_name_and_developer(spark):
    paths = [
        ("/smali/com/acme/Main.smali", "com.acme.Main", "acme"),
        ("/smali_classes2/org/metrics/A$1.smali", "org.metrics.A$1", "metrics"),
        ("/smali/de/shop/A.smali", "de.shop.A", None),
        ("/smali/com/A.smali", "com.A", "A.smali"),
        ("/smali/a/B.SMALI", "a.B.SMALI", None),
        ("/Root.smali", None, None),
    ]
    df = spark.createDataFrame([(p,) for p, _, _ in paths], "relative_path string")
    got = {r[0]: (r[1], r[2]) for r in df.select("relative_path", class_name(), inferred_developer()).collect()}
    for p, cls, dev in paths:
        assert got[p] == (cls, dev), p


def _literal_file(values):
    body = "\n".join(f'    const-string v0, "{v}"' for v in values)
    return ".class public Lcom/acme/Net;\n" + body + "\n"


def test_url_literals(spark):
    values = [
        "https://api.example.com/v1?q=1",
        "see http://a.example.com/x.",
        "http://a.example.com/ http://b.example.com/",
        "http://10.0.0.12/",
        "https://example.com",
        "https://",
        "https://example.com:8443/",
        "https://Example.com/",
        "http://localhost/",
        "http://10.0.0.1/",
    ]
    df = corpus(spark, [("/smali/com/acme/Net.smali", _literal_file(values))])
    hits = analyses.url_hits(df).orderBy("line_no").collect()
    assert [(h.url, h.domain) for h in hits] == [
        ("https://api.example.com/v1?q=1", "api.example.com"),
        ("http://a.example.com/x", "a.example.com"),
        ("http://a.example.com/", "a.example.com"),
        ("http://10.0.0.12/", "10.0.0.12"),
    ]
    assert {h.class_name for h in hits} == {"com.acme.Net"}


def test_const_string_jumbo_counts(spark):
    text = '    const-string/jumbo v1, "https://cdn.example.net/a"\n'
    df = corpus(spark, [("/smali/com/acme/J.smali", text)])
    assert analyses.url_hits(df).count() == 1


def test_manifest_lines(spark):
    manifest = "\n".join(
        [
            '<manifest package="com.acme.app">',
            '<uses-permission android:name="android.permission.CAMERA"/>',
            '<uses-permission android:name="android.permission.CAMERA"/>',
            '<permission android:name="com.acme.OWN"/>',
            '<uses-permission android:name="com.acme.my-perm"/>',
            '<uses-permission-sdk-23 android:name="android.permission.CAMERA"/>',
            '<service android:name="a.B" android:permission="a.C"/>',
            "</manifest>",
        ]
    )
    df = corpus(spark, [("/AndroidManifest.xml", manifest)])
    row = analyses.permission_scan(df, levels(spark)).collect()[0]
    assert row.permissions == ["android.permission.CAMERA", "android.permission.CAMERA", "com.acme.OWN", ""]
    assert row.protection_levels == ["dangerous", "dangerous", "unidentified", "unidentified"]


def test_class_trackers(spark):
    classes = {
        "com.adkit.video.Player": "AdKit",
        "org.metricsplus.A": "Metrics",
        "org.metrics.com.adkit.A": "AdKit",
        "io.foo.A": "(not detected for None)",
        "shaded.com.adkit.A": None,
        "COM.adkit.A": None,
    }
    files = [("/smali/" + c.replace(".", "/") + ".smali", ".class x\n") for c in classes]
    hits = analyses.tracker_class_hits(corpus(spark, files), rules(spark), "main").collect()
    got = {h.class_name: h.tracker for h in hits}
    assert got == {c: t for c, t in classes.items() if t is not None}


def test_domain_trackers(spark):
    values = [
        "https://VIDEO.ADS.example.com/",
        "https://m42.example.net/",
        "https://loud.example.org/",
    ]
    text = _literal_file(values) + '    const-string v0, "ads.example.com"\n'
    hits = analyses.tracker_domain_hits(corpus(spark, [("/smali/com/acme/Net.smali", text)]), rules(spark), "main")
    got = sorted((h.line_no, h.tracker, h.matched_rule) for h in hits.collect())
    assert got == [(1, "AdKit", "ads.example.com"), (2, "Metrics", "m[0-9]+.example.net")]


def test_unknown_list_gives_no_rows(spark):
    files = [("/smali/com/adkit/A.smali", ".class x\n")]
    assert analyses.tracker_class_scan(corpus(spark, files), rules(spark), "nonexistent").count() == 0


def test_search_terms_and_lines(spark):
    text = ".class x\n    alpha here\n    beta there\n"
    df = corpus(spark, [("/smali/com/acme/S.smali", text), ("/assets/n.txt", "ALPHA beta")])
    assert analyses.text_search(df, ["alpha", "beta"]).collect()[0].paths == ["/assets/n.txt", "/smali/com/acme/S.smali"]
    assert analyses.code_scan(df, ["alpha", "beta"]).count() == 0
    assert analyses.text_search(df, ["ALPHA"], case_sensitive=True).collect()[0].paths == ["/assets/n.txt"]
    assert analyses.text_search(df, ["a.*b"]).count() == 0
    empty = analyses.text_search(df, [])
    assert empty.count() == 0 and empty.columns[-1] == "paths"


def test_adding_a_term_never_adds_a_hit(spark):
    text = ".class x\n    alpha beta\n    alpha\n"
    df = corpus(spark, [("/smali/com/acme/S.smali", text)])
    one = analyses.code_scan_hits(df, ["alpha"]).count()
    two = analyses.code_scan_hits(df, ["alpha", "beta"]).count()
    assert two <= one and two == 1


def test_null_class_stays_aligned(spark):
    df = corpus(spark, [("/Root.smali", "    getDeviceId\n"), ("/smali/com/acme/B.smali", "getDeviceId\n")])
    row = analyses.code_scan(df, ["getDeviceId"]).collect()[0]
    assert row.classes == [None, "com.acme.B"]
    assert row.lines == ["    getDeviceId", "getDeviceId"]


def test_envelope_limit(spark):
    manifest = '<uses-permission android:name="android.permission.INTERNET"/>'
    dfs = [corpus(spark, [("/AndroidManifest.xml", manifest)], version_code=v) for v in (1, 2, 3)]
    df = dfs[0].unionByName(dfs[1]).unionByName(dfs[2])
    scan = analyses.permission_scan(df, levels(spark))
    two = result_envelope(scan, 2).collect()[0]
    assert (two.total, two.output_limit) == (2, 2)
    assert result_envelope(scan, 0).collect()[0].total == 3
    assert result_envelope(scan.where(F.lit(False)), 500).collect()[0].records == "[]"


def test_results_survive_repartitioning(spark, sf001):
    from droidsift.sources.tables import read_table

    af = read_table(spark, sf001, "app_files")
    a = analyses.url_extraction(af).collect()
    b = analyses.url_extraction(af.repartition(13)).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
