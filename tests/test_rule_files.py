"""Rule files in JSON. The catalogue entries are made up for the tests."""

from __future__ import annotations

import json

import pytest

from droidsift.operators.rules import class_rules, domain_rules
from droidsift.plans.analyses import permission_scan, tracker_class_scan, tracker_domain_scan
from droidsift.sources.rule_files import permission_levels_of, read_permission_levels, read_tracker_catalogue, rule_table, trackers_of

from tests.rows import corpus, levels, rules


def save(path, text):
    with open(path, "wb") as file:
        file.write(text if isinstance(text, bytes) else text.encode())
    return path


@pytest.fixture()
def table(spark, scratch):
    entries = [
        {key: row[key] for key in ("source", "class_signatures", "name", "domain_names")} for row in rules(spark).orderBy("entry_ord").collect()
    ]
    entries.append({"name": " spaced ünï  ", "source": "alt", "class_signatures": ["", None, "a\nb"], "extra": {"x": 1}})
    catalogue = read_tracker_catalogue(spark, save(f"{scratch}/t.json", "\ufeff" + json.dumps(entries, indent=3)))
    known = {row.permission: row.protection_level for row in levels(spark).collect()}
    return rule_table(catalogue, read_permission_levels(spark, save(f"{scratch}/p.json", json.dumps(known))))


def test_rules_keep_order_owner_and_text(spark, table):
    rows = table.collect()
    for kind, flat in (("domain", domain_rules), ("class", class_rules)):
        expected = {(r.rule, r.rule_ord, r.tracker_name) for r in flat(rules(spark), "main").collect()}
        assert {(r.rule, r.rule_ord, r.value) for r in rows if r.kind == kind and r.list_name == "main"} == expected
    alt = {(r.kind, r.rule, r.rule_ord, r.value) for r in rows if r.list_name == "alt"}
    assert alt == {("domain", "example.org", 0, "Other"), ("class", "net.other.", 0, "Other"), ("class", "a\nb", 1, " spaced ünï  ")}
    assert {(r.rule, r.value) for r in rows if r.kind == "permission"} == {tuple(r) for r in levels(spark).collect()}


def test_analyses_take_the_loaded_rules(spark, table):
    code = '    const-string v0, "https://video.ads.example.com/x"'
    manifest = '<uses-permission android:name="android.permission.CAMERA"/>'
    files = corpus(spark, [("/smali/com/adkit/video/A.smali", code), ("/AndroidManifest.xml", manifest)])
    for scan in (tracker_class_scan, tracker_domain_scan):
        assert scan(files, trackers_of(table)).collect() == scan(files, rules(spark)).collect() != []
    assert permission_scan(files, permission_levels_of(table)).collect() == permission_scan(files, levels(spark)).collect() != []


GOOD = '{"name": "A", "source": "main", "class_signatures": ["a"]}'


@pytest.mark.parametrize(
    "text",
    ["", " ", f"[{GOOD}", f"[{GOOD},]", f"[{GOOD}] x", f"[{GOOD}][]", GOOD, "[NaN]", "[1]", f"[{GOOD}, {{'name': 1}}]", b"[\xff]",
     '[{"name": "A", "source": "main", "domain_names": "a.b"}]', '[{"name": 5, "source": "main"}]', "[" * 100_000],
)
def test_broken_catalogues_are_refused(spark, scratch, text):
    with pytest.raises(Exception, match="refused"):
        read_tracker_catalogue(spark, save(f"{scratch}/t.json", text)).collect()


def test_broken_levels_are_refused(spark, scratch):
    for n, text in enumerate(["[]", '{"a": 1}', '{"a": "b"', "{'a': 'b'}"]):
        with pytest.raises(Exception, match="refused"):
            read_permission_levels(spark, save(f"{scratch}/{n}.json", text)).collect()
