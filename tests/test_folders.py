"""Real folders of packages and apps. Packages and files are made up for the tests."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from droidsift.plans.convert import convert_package_folders
from droidsift.schema import APP_FILES, CORPUS_COLUMNS
from droidsift.sources.app_folders import import_app_folders, read_app_folders, write_app_folders
from droidsift.sources.folders import list_tree, with_content
from droidsift.sources.store import CorpusSchemaError, read_corpus

from tests.rows import corpus, sha

MANIFEST = (
    '<?xml version="1.0" encoding="utf-8"?>\n'
    '<manifest xmlns:android="http://schemas.android.com/apk/res/android" package="{}" '
    'android:versionCode="{}" android:versionName="{}"/>'
)


def write_files(root, files):
    for path, content in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as file:
            file.write(content.encode() if isinstance(content, str) else content)


def test_listing_misses_nothing(spark, scratch):
    files = {"a": "1", "_b/c": "", ".d/_e/.f": "xyz", "g h/ü%20\n+.txt": "four", "deep/" * 12 + "end": b"\x00\xff"}
    write_files(scratch, files)
    os.makedirs(f"{scratch}/empty/folder")
    found = with_content(list_tree(spark, scratch), scratch).collect()
    assert {r.path: bytes(r.content) for r in found} == {k: v.encode() if isinstance(v, str) else v for k, v in files.items()}
    assert all(r.length == len(r.content) for r in found) and len(found) == len(files)
    with pytest.raises(Exception, match="missing"):
        list_tree(spark, f"{scratch}/missing").collect()


def test_packages_become_app_folders(spark, scratch):
    one, two, other, bad, old = (sha(str(n)) for n in range(5))
    source, target = f"{scratch}/in", f"{scratch}/out"
    write_files(
        source,
        {
            f"{one}/AndroidManifest.xml": MANIFEST.format("com.acme", 1, "1.0"),
            f"{one}/_hidden/.empty": "",
            f"{one}/smali/a/B.smali": ".class\r\nline\rend",
            f"{two}/AndroidManifest.xml": MANIFEST.format("com.acme", 2, "2.0"),
            f"{other}/AndroidManifest.xml": '<manifest package="20240101"/>',
            f"{other}/apktool.yml": "!!meta\nversionInfo:\n  versionCode: '7'\n  versionName: ~\n",
            f"{bad}/AndroidManifest.xml": "<manifest package='x'",
            f"{bad}/big.bin": b"\x00" * 1000,
            f"{old}/readme.txt": "no manifest",
            "stray.txt": "beside the packages",
        },
    )
    receipts = convert_package_folders(spark, source, target)
    status = {r.apk_sha256: r.status for r in receipts.collect()}
    assert status == {one: "ingested", two: "ingested", other: "ingested", bad: "bad_manifest", old: "no_manifest"}
    assert sorted(os.listdir(target)) == ["20240101", "com.acme"]
    assert sorted(os.listdir(f"{target}/com.acme")) == ["content_mode=blob", "content_mode=text"]
    rows = {(r.apk_sha256, r.relative_path): r for r in read_app_folders(spark, target).collect()}
    assert len(rows) == 6
    assert rows[one, "/smali/a/B.smali"].content_text == ".class\nline\nend"
    assert bytes(rows[one, "/_hidden/.empty"].content_blob) == b""
    assert rows[other, "/apktool.yml"].app_id == "20240101" and rows[other, "/apktool.yml"].version_code == 7
    # Converting again adds to the folders and replaces nothing.
    convert_package_folders(spark, source, target)
    assert read_app_folders(spark, target).count() == 12


def test_app_names_cannot_leave_the_folder(spark, scratch):
    names = ["..", "../../up", ".hidden", "_hidden", "a b%2F+", "com.acme", "", "ü"]
    rows = corpus(spark, [("/x.txt", "text")])
    for name in names[1:]:
        rows = rows.union(corpus(spark, [("/x.txt", "text")], app_id=name))
    rows = rows.where("app_id != 'com.acme.app'").union(corpus(spark, [("/x.txt", "text")], app_id=names[0]))
    write_app_folders(rows, f"{scratch}/apps")
    assert os.listdir(scratch) == ["apps"] and len(os.listdir(f"{scratch}/apps")) == len(names)
    assert {r.app_id for r in read_app_folders(spark, f"{scratch}/apps").collect()} == set(names)
    assert read_app_folders(spark, f"{scratch}/apps", ["*hidden"]).count() == 2


def write_inferred(folder, rows, drop=()):
    """A data file as another tool writes it: without content_mode, and with types guessed from the values."""
    os.makedirs(folder)
    frame = pd.DataFrame([r.asDict() for r in rows], columns=CORPUS_COLUMNS).drop(columns=["content_mode", *drop])
    frame.to_parquet(f"{folder}/data-0.parquet")


def test_inferred_types_are_reconciled(spark, scratch):
    texts = corpus(spark, [("/a.txt", ""), ("/b.txt", "b")], app_id="1234", version_name=None)
    blobs = corpus(spark, [("/c.bin", b""), ("/d.bin", b"\x00")], app_id="com.acme")
    write_inferred(f"{scratch}/apps/1234/content_mode=text", texts.collect() * 2)
    write_inferred(f"{scratch}/apps/com.acme/content_mode=blob", blobs.collect())
    import_app_folders(spark, f"{scratch}/apps", f"{scratch}/corpus")
    found = read_corpus(spark, f"{scratch}/corpus")
    assert found.schema == APP_FILES
    assert sorted(found.collect(), key=repr) == sorted(texts.collect() * 2 + blobs.collect(), key=repr)
    assert sorted(d for d in os.listdir(f"{scratch}/corpus") if "=" in d) == ["content_mode=blob", "content_mode=text"]


def test_a_folder_without_a_column_is_refused(spark, scratch):
    rows = corpus(spark, [("/a.txt", "x")]).collect()
    write_inferred(f"{scratch}/apps/good/content_mode=text", rows)
    write_inferred(f"{scratch}/apps/poor/content_mode=text", rows, drop=["file_sha256"])
    with pytest.raises(CorpusSchemaError, match="poor: file_sha256"):
        import_app_folders(spark, f"{scratch}/apps", f"{scratch}/corpus")
    assert not os.path.exists(f"{scratch}/corpus")
