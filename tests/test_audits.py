"""Audits of the corpus and of the tracker list. All rows are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from droidsift import jobs
from droidsift.operators.rules import REGEX_SIGNS, class_rules, domain_rules
from droidsift.plans.analyses import tracker_class_hits, tracker_domain_hits
from droidsift.plans.audit import CORPUS_AUDIT_SQL, audit_corpus
from droidsift.plans.rule_audit import tracker_rule_audit
from droidsift.sources.tables import read_table

from tests.compare import same_rows
from tests.rows import corpus, rules


def test_every_problem_is_found_and_set_aside(spark, scratch):
    good = corpus(spark, [("/AndroidManifest.xml", "<a/>"), ("/x.bin", b"1"), ("/x.bin", b"1")], digest="good")
    bad = corpus(
        spark, [("/AndroidManifest.xml", "x"), ("/both.txt", "t"), ("/none.txt", "t"), ("/n/ame.txt", "t"), ("/blob.bin", b"1"), ("/code.dex", "t")], digest="bad"
    )
    path = F.col("relative_path")
    bad = (
        bad.withColumn("content_blob", F.when(path == "/both.txt", F.lit(b"t")).otherwise(F.col("content_blob")))
        .withColumn("content_text", F.when(path != "/none.txt", F.col("content_text")))
        .withColumn("filename", F.when(path == "/n/ame.txt", "other.txt").otherwise(F.col("filename")))
        .withColumn("file_sha256", F.when(path == "/blob.bin", "00").otherwise(F.col("file_sha256")))
        .withColumn("version_name", F.when(path != "/blob.bin", F.col("version_name")))
    )
    bare = corpus(spark, [("/x.txt", "x")], digest="bare")
    found = {r.apk_sha256: r for r in audit_corpus(good.union(bad).union(bare), f"{scratch}/broken").collect()}
    assert (found["good"].n_files, found["good"].n_broken, found["good"].problems) == (2, 0, [])
    assert (found["bad"].n_files, found["bad"].n_broken) == (6, 5)
    assert found["bad"].problems == ["content", "digest", "identity", "name", "type"]
    assert found["bare"].problems == ["manifest"]
    aside = {r.relative_path: r.problems for r in spark.read.parquet(f"{scratch}/broken").collect()}
    assert aside == {
        "/both.txt": ["content"],
        "/none.txt": ["content"],
        "/n/ame.txt": ["name"],
        "/blob.bin": ["digest"],
        "/code.dex": ["type"],
    }


def test_audit_equals_its_sql(spark, sf001):
    equal, detail = same_rows(jobs.corpus_audit(spark, sf001), CORPUS_AUDIT_SQL, sf001)
    assert equal, detail


def applies(rule, text):
    """Attribution's test of one rule, written out."""
    low = rule.lower()
    return bool(re.search(low.replace(".", r"\."), text)) if any(s in low for s in REGEX_SIGNS) else low in text


def brute_force(spark, files, trackers):
    expected = {}
    for kind, flat, hits, key, text, matched in (
        ("domain", domain_rules, tracker_domain_hits, ("apk_sha256", "relative_path", "line_no"), "line", "matched_rule"),
        ("class", class_rules, tracker_class_hits, ("apk_sha256", "relative_path"), "class_name", "matched_signature"),
    ):
        once = {tuple(h[k] for k in key): h for h in hits(files, trackers).collect()}.values()
        for r in flat(trackers, "main").collect():
            mine = [h for h in once if applies(r.rule, h[text].lower())]
            decided = [h for h in mine if h[matched] == r.rule]
            status = "used" if decided else "shadowed" if mine else "unused"
            others = sorted({h[matched] for h in mine} - {r.rule})
            expected[kind, r.rule] = (r.rule_ord, r.tracker_name, len(mine), len(decided), others, status)
        assert sum(e[3] for (k, _), e in expected.items() if k == kind) == sum(1 for h in once if h[matched])
    return expected


def audited(frame):
    return {(r.kind, r.rule): tuple(r)[2:] for r in frame.collect()}


def test_rule_audit_equals_testing_every_rule_on_every_hit(spark, sf001):
    lines = '\n'.join(f'const-string v0, "https://{h}/"' for h in ("Video.ads.example.com", "m12.example.net", "loud.example.org", "m1.ads.example.com"))
    made_up = corpus(spark, [("/smali/com/adkit/video/A.smali", lines), ("/smali/org/metrics/B.smali", lines), ("/smali/io/bar/C.smali", "")])
    made_up = made_up.union(made_up)
    found = audited(tracker_rule_audit(made_up, rules(spark)))
    assert found == brute_force(spark, made_up, rules(spark))
    assert {row[-1] for row in found.values()} == {"used", "shadowed", "unused"}
    stored = read_table(spark, sf001, "app_files"), read_table(spark, sf001, "tracker_rules")
    assert audited(tracker_rule_audit(*stored)) == brute_force(spark, *stored)
