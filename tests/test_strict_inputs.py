"""Hand-worked rows for inputs that are almost right, and for plans that must stay narrow.

All manifests, tasks and releases below are made up for these tests.
"""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from droidsift.operators import rules
from droidsift.plans import families, ingest, profiles, tasks
from droidsift.schema import APP_FILES
from droidsift.sources.store import CorpusSchemaError, merge_corpus

ANDROID = 'xmlns:android="http://schemas.android.com/apk/res/android"'


def identity(spark, manifest, yml="versionInfo:\n  versionCode: '7'\n  versionName: '1.0'\n"):
    rows = [("d", "/AndroidManifest.xml", manifest.encode()), ("d", "/apktool.yml", yml.encode())]
    files = spark.createDataFrame(rows, "apk_sha256 string, relative_path string, content binary")
    return ingest.package_identity(files).first()


@pytest.mark.parametrize(
    "manifest, status",
    [
        (f'<manifest {ANDROID} package="a.b"><x android:y="1"/></manifest>\n<!-- end -->', "ok"),
        ('<manifest package="a.b"/>', "ok"),
        ('<manifest package="a.b"></manifest>text', "bad_manifest"),
        ('<manifest package="a.b"></manifest><manifest package="c"></manifest>', "bad_manifest"),
        ('<manifest package="a.b" android:versionCode="1"></manifest>', "bad_manifest"),
        ('<manifest package="a.b"><tools:a/></manifest>', "bad_manifest"),
        ('<manifest package="a.b"/><?end of file?>', "ok"),
        ('<?xml version="1.0"?><!DOCTYPE app><app package="a.b"><manifest/></app>', "ok"),
    ],
)
def test_manifest_must_be_one_element(spark, manifest, status):
    assert identity(spark, manifest).status == status


def test_version_names_are_kept_as_written(spark):
    spaced = f'<manifest {ANDROID} package="a" android:versionCode="3" android:versionName=" 1.0 "></manifest>'
    assert identity(spark, spaced).version_name == " 1.0 "
    name = lambda written: identity(spark, '<manifest package="a"/>', f"versionInfo:\n  versionCode: 1\n  versionName: {written}\n").version_name
    assert [name("''"), name("~"), name("'2'")] == ["", None, "2"]


def test_task_arguments_must_be_one_object(spark):
    texts = ['{"a":"x"}', ' {"a":{"b":[1]}} ', '{"a":"x"} more', '{"a":"x"}}', "{'a':'x'}", '{"a":"x"},{"b":1}', "[1]", "", None, '{"a"', '{"a":NaN}', '{"a":-Infinity}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, arguments string")
    good = rows.where(tasks.parsed_arguments().isNotNull()).select("i").collect()
    assert sorted(r.i for r in good) == [0, 1]


def test_long_rule_lists_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_EXPRESSION", 3)
    known = [rules.Rule(i, f"r{i}x", f"t{i}", False) for i in range(10)]
    lines = spark.createDataFrame([("r9x r4x",), ("r8x",), ("none",)], "line string")
    assert [r.t for r in lines.select(rules.first_match("line", known)["tracker"].alias("t")).collect()] == ["t4", "t8", None]


def test_long_chain_is_one_family(spark):
    apps = spark.range(120).select(F.format_string("app%03d", "id").alias("app_id"))
    links = spark.range(119).select(F.explode(F.array("id", F.col("id") + 1)).alias("n"), F.format_string("g%d", "id").alias("grp"))
    got = families.connected_families(apps, links.select(F.format_string("app%03d", "n").alias("app_id"), "grp"))
    assert [tuple(r) for r in got.select("family", "family_size").distinct().collect()] == [("app000", 120)]


def test_incomplete_corpus_is_refused(spark):
    stored = spark.createDataFrame([], APP_FILES)
    with pytest.raises(CorpusSchemaError):
        merge_corpus(stored.drop("file_sha256"), stored)


def shuffled_columns(frame):
    """Column lists that the plan's exchanges read, from the formatted plan."""
    text = io.StringIO()
    with redirect_stdout(text):
        frame.explain("formatted")
    parts = text.getvalue().split("\n\n")
    return [part for part in parts if ") Exchange" in part.split("\n")[0]]


def test_contents_stay_out_of_shuffles(spark, sf001):
    app_files = spark.read.schema(APP_FILES).parquet(f"{sf001}/app_files.parquet")
    plans = shuffled_columns(profiles.extension_profile(app_files))
    assert plans and not any("content_text" in part or "content_blob" in part for part in plans)
