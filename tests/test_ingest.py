"""Ingest of decoded package trees, the corpus store, signatures and archives."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
import warnings
import zipfile

from droidsift.plans import ingest
from droidsift.plans.signatures import signature_status
from droidsift.schema import CORPUS_COLUMNS, FILE_LISTING, SIGNATURE_REPORTS
from droidsift.sources import archives, store
from tests.rows import corpus, sha

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
ROOT = "file:/buffer/decoded"

MANIFEST_FULL = (
    '<?xml version="1.0" encoding="utf-8"?><manifest xmlns:android="http://x/android" '
    'package="com.acme.full" android:versionCode="12" android:versionName="1.2">\n'
    '<uses-permission android:name="android.permission.INTERNET"/>\n</manifest>\n'
)
MANIFEST_ONE_VERSION = (
    '<manifest xmlns:android="http://x/android" package="com.acme.half" android:versionCode="5">\n</manifest>\n'
)
APKTOOL = "!!brut.androlib.meta.MetaInfo\napkFileName: base.apk\nversionInfo:\n  versionCode: '42'\n  versionName: ~\n"


def listing(spark, packages):
    rows = []
    for digest, files in packages.items():
        for path, data in files:
            rows.append((f"{ROOT}/{digest}{path}", T0, len(data), bytearray(data)))
    rows.append(rows[0])  # a repeated listing row
    return spark.createDataFrame(rows, FILE_LISTING)


def packages():
    full, half, none, bad, dup = (sha(x) for x in ("full", "half", "none", "bad", "dup"))
    return {
        full: [
            ("/AndroidManifest.xml", MANIFEST_FULL.encode()),
            ("/assets/a.JSON", b'{"a": 1}'),
            ("/LICENSE", b"made-up licence text"),
            ("/res/a.xml", b"\xffa"),
            ("/assets/a.txt", b"one\r\ntwo\rthree"),
            ("/assets/empty.js", b""),
            ("/assets/_x.js", b"x"),
            ("/assets/.cfg", b"c"),
        ],
        half: [("/AndroidManifest.xml", MANIFEST_ONE_VERSION.encode()), ("/apktool.yml", APKTOOL.encode())],
        none: [("/apktool.yml", APKTOOL.encode())],
        bad: [("/AndroidManifest.xml", b'<manifest package="com.acme.bad"')],
        dup: [("/AndroidManifest.xml", MANIFEST_FULL.replace("com.acme.full", "com.acme.stored").encode())],
    }


def stored_corpus(spark):
    return corpus(spark, [("/a.txt", "stored")], app_id="com.acme.stored", digest=sha("dup"))


def test_identity_and_receipts(spark):
    files = ingest.package_files(listing(spark, packages()), ROOT)
    rec = {r.apk_sha256: r for r in ingest.receipts(files, stored_corpus(spark)).collect()}
    full, half, none, bad, dup = (sha(x) for x in ("full", "half", "none", "bad", "dup"))
    assert (rec[full].status, rec[full].app_id, rec[full].version_code, rec[full].version_name) == (
        "ingested", "com.acme.full", 12, "1.2")
    assert rec[full].file_count == 8
    assert rec[full].archive_name == f"com.acme.full-12-{full[:12]}.apk"
    assert (rec[half].status, rec[half].version_code, rec[half].version_name) == ("ingested", 42, None)
    assert rec[none].status == "no_manifest" and rec[none].app_id is None
    assert rec[bad].status == "bad_manifest"
    assert rec[dup].status == "duplicate" and rec[dup].archive_name is None
    assert rec[full].signature_verified is False and rec[full].signed_by_certificate is None


def test_file_rows(spark):
    files = ingest.package_files(listing(spark, packages()), ROOT)
    rows = ingest.file_rows(files, ingest.receipts(files, stored_corpus(spark)))
    got = {r.relative_path: r for r in rows.where(f"apk_sha256 = '{sha('full')}'").collect()}
    assert got["/assets/a.JSON"].content_mode == "text" and got["/assets/a.JSON"].extension == "JSON"
    assert got["/LICENSE"].content_mode == "blob" and got["/LICENSE"].extension == "LICENSE"
    assert got["/res/a.xml"].content_mode == "blob"
    assert got["/assets/a.txt"].content_text == "one\ntwo\nthree"
    assert got["/assets/a.txt"].file_sha256 == hashlib.sha256(b"one\r\ntwo\rthree").hexdigest()
    assert {"/assets/empty.js", "/assets/_x.js", "/assets/.cfg"} <= set(got)
    assert rows.columns == CORPUS_COLUMNS


def test_ingest_round_trip_and_reingest(spark, scratch):
    lst = listing(spark, packages())
    corpus_path = os.path.join(scratch, "corpus")
    store.write_corpus(stored_corpus(spark), corpus_path, "overwrite")
    first = ingest.ingest_packages(
        spark, lst, corpus_path, os.path.join(scratch, "r1"), quarantine_path=os.path.join(scratch, "q"), buffer_root=ROOT
    )
    n1 = store.read_corpus(spark, corpus_path).count()
    assert n1 == 1 + 8 + 2
    again = ingest.ingest_packages(spark, lst, corpus_path, os.path.join(scratch, "r2"), buffer_root=ROOT)
    assert store.read_corpus(spark, corpus_path).count() == n1
    assert {r.status for r in again.collect()} <= {"duplicate", "no_manifest", "bad_manifest"}
    parts = sorted(d for d in os.listdir(os.path.join(scratch, "q")) if d.startswith("status="))
    assert parts == ["status=bad_manifest", "status=no_manifest"]
    assert first.count() == 5


def test_replace_removes_both_modes(spark):
    old = corpus(spark, [("/a.txt", "old"), ("/b.png", b"\x89PNG")], app_id="com.acme.x", version_code=1)
    other = corpus(spark, [("/c.txt", "keep")], app_id="com.acme.y")
    new = corpus(spark, [("/a.txt", "new")], app_id="com.acme.x", version_code=2)
    out = store.replace_apps(old.unionByName(other), new).collect()
    assert sorted((r.app_id, r.relative_path, r.content_mode) for r in out) == [
        ("com.acme.x", "/a.txt", "text"),
        ("com.acme.y", "/c.txt", "text"),
    ]


def test_merge_is_idempotent_and_validates(spark):
    base = corpus(spark, [("/a.txt", "a")], app_id="com.acme.x")
    arriving = corpus(spark, [("/b.txt", "b")], app_id="com.acme.z")
    once = store.merge_corpus(base, arriving)
    twice = store.merge_corpus(once, arriving)
    assert once.count() == twice.count() == 2
    try:
        store.merge_corpus(base.drop("file_sha256"), arriving)
    except store.CorpusSchemaError:
        pass
    else:
        raise AssertionError("missing column accepted")
    report = {r.column_name: r for r in store.validate_corpus(base.drop("filename").withColumnRenamed("app_id", "App_Id")).collect()}
    assert report["filename"].present is False and report["app_id"].present is False
    assert report["extension"].present is True and report["extension"].valid is False


def test_signature_status(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    rows = [
        ("a", 0, "jar verified.", 0, "Owner: CN=A", t1),
        ("a", 0, "jar is unsigned.", 1, "keytool error", t2),
        ("b", 0, "  jar verified.   (with warnings)", 0, "Owner: CN=B", t1),
        ("c", 1, "jar verified.", 0, "Owner: CN=C", t1),
        ("d", 0, "jar is unsigned.", 0, "cert-x", t1),
        ("d", 0, "jar verified.", 0, "cert-a", t1),
    ]
    got = {r.apk_sha256: r for r in signature_status(spark.createDataFrame(rows, SIGNATURE_REPORTS)).collect()}
    assert (got["a"].verified, got["a"].certificate, got["a"].report_count) == (False, None, 2)
    assert got["b"].verified is True
    assert got["c"].verified is False
    assert (got["d"].verified, got["d"].certificate) == (True, "cert-a")


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_archives(spark):
    good = _zip([("AndroidManifest.xml", b"\x03\x00"), ("classes.dex", b"dex"), ("classes2.dex", b"d2"),
                 ("META-INF/CERT.RSA", b"r"), ("res/_e.txt", b""), ("assets/", b"")])
    truncated = good[: len(good) // 2]
    rows = [
        ("file:/up/a.apk", T0, len(good), bytearray(good)),
        ("file:/up/a.apk", T0, len(good), bytearray(good)),
        ("file:/up/t.apk", T0, len(truncated), bytearray(truncated)),
        ("file:/up/h.apk", T0, 5, bytearray(b"<html")),
        ("file:/up/e.apk", T0, 0, bytearray(b"")),
    ]
    df = spark.createDataFrame(rows, FILE_LISTING)
    members = archives.unpack_archives(df)
    assert sorted(r.member_path for r in members.collect()) == [
        "/AndroidManifest.xml", "/META-INF/CERT.RSA", "/classes.dex", "/classes2.dex", "/res/_e.txt"]
    rec = {r.archive_path: r for r in archives.archive_receipts(df).collect()}
    assert (rec["file:/up/a.apk"].status, rec["file:/up/a.apk"].member_count, rec["file:/up/a.apk"].has_manifest) == (
        "unpacked", 5, True)
    assert {rec[p].status for p in ("file:/up/t.apk", "file:/up/h.apk", "file:/up/e.apk")} == {"unreadable"}
    prof = archives.archive_member_profile(members).collect()[0]
    assert (prof.n_members, prof.n_dex, prof.has_signature, prof.uncompressed_bytes) == (5, 2, True, 8)


def test_damaged_and_unusual_archives(spark):
    """Made-up archives: damaged data, a cut end, folders, repeated names and stored members."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.simplefilter("ignore")
        archive.writestr("dir/", b"")
        archive.writestr("stored.txt", b"stored text")
        archive.writestr("packed.txt", b"p" * 5000, zipfile.ZIP_DEFLATED)
        archive.writestr("packed.txt", b"second of this name", zipfile.ZIP_DEFLATED)
        archive.writestr("_empty", b"")
    whole = buffer.getvalue()
    damaged = whole.replace(b"stored text", b"stOred text", 1)
    contents = {"whole": whole, "prefixed": b"#!/bin/sh\n" + whole, "damaged": damaged, "cut": whole[:-30], "empty": b"", "page": b"<html>"}
    table = spark.createDataFrame([(k, None, len(v), bytearray(v)) for k, v in contents.items()] * 2, FILE_LISTING)
    found = {}
    for row in archives.unpack_archives(table).collect():
        found.setdefault(row.archive_path, []).append((row.member_path, None if row.content is None else bytes(row.content)))
    members = [("/_empty", b""), ("/packed.txt", b"p" * 5000), ("/packed.txt", b"second of this name"), ("/stored.txt", b"stored text")]
    assert sorted(found["whole"]) == sorted(found["prefixed"]) == members
    assert ("/stored.txt", None) in found["damaged"] and set(found) == {"whole", "prefixed", "damaged"}
    status = {r.archive_path: (r.status, r.member_count, r.has_manifest) for r in archives.archive_receipts(table).collect()}
    assert status["whole"] == ("unpacked", 4, False) and status["cut"] == status["empty"] == status["page"] == ("unreadable", None, None)
    profile = {r.archive_path: (r.n_members, r.uncompressed_bytes) for r in archives.archive_member_profile(archives.listed_members(table)).collect()}
    assert profile["whole"] == (4, sum(len(content) for _, content in members))
