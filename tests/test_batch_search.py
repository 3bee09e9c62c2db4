"""Batched searches equal a brute-force evaluation of every task."""

from __future__ import annotations

import fnmatch
import json

from droidsift.plans import tasks as tasks_plan
from droidsift.schema import WORKER_TASKS
from tests.rows import corpus

# Made-up releases: mixed case, a Cyrillic word, an empty file and a file repeated
# twice in one release.
FILES = {
    "com.acme.app": [
        ("/smali/com/acme/Net.smali", "const-string v0, \"HTTP://a.example.com/x\"\nToken"),
        ("/assets/conf.json", '{"analytics_key": "k", "greeting": "Привет"}'),
        ("/res/empty.txt", ""),
    ],
    "com.acme.lite": [
        ("/smali/com/acme/Lite.smali", "getDeviceId http"),
        ("/assets/conf.json", '{"analytics_key": "k"}'),
    ],
    "org.other.tool": [
        ("/smali/org/other/Tool.smali", "Token token TOKEN"),
        ("/assets/notes.txt", "привет analytics_key"),
    ],
}


def _corpus(spark):
    df = None
    for app, files in FILES.items():
        part = corpus(spark, files, app_id=app)
        df = part if df is None else df.unionByName(part)
    repeat = corpus(spark, FILES["com.acme.lite"][:1], app_id="com.acme.lite")
    return df.unionByName(repeat)


TASKS = [
    ("t1", ["http"], ["*"], None, None, False, 500),
    ("t2", ["HTTP"], ["com.acme.*"], None, None, True, 500),
    ("t3", ["analytics_key", "Привет"], ["*"], None, None, False, 500),
    ("t4", ["token"], ["org.other.tool", "com.acme.ap?"], ["SMALI"], None, False, 500),
    ("t5", ["analytics_key"], ["*.acme.*"], None, "conf", False, 1),
    ("t6", ["k"], ["nothing.matches"], None, None, False, 0),
    ("t7", ["Token"], ["*"], ["smali"], "/smali/", True, -1),
]


def _task_table(spark):
    rows = []
    for tid, terms, pats, exts, fname, cs, limit in TASKS:
        args = {"search_terms": terms, "app_parquet_basenames": pats, "case_sensitive": cs, "limit": limit}
        if exts is not None:
            args["extensions"] = exts
        if fname is not None:
            args["filename"] = fname
        doc = {"task_name": "task_text_search", "task_arguments": args}
        rows.append((tid, "analyse_apks", json.dumps(doc), 1, None))
    return spark.createDataFrame(rows, WORKER_TASKS)


def _brute_force():
    expected = {}
    for tid, terms, pats, exts, fname, cs, limit in TASKS:
        hits = {}
        for app, files in FILES.items():
            if not any(fnmatch.fnmatchcase(app, p) for p in pats):
                continue
            for path, text in files:
                ext = path.rsplit(".", 1)[-1]
                if exts and ext.lower() not in [e.lower() for e in exts]:
                    continue
                if fname and (fname not in path if cs else fname.lower() not in path.lower()):
                    continue
                body = text if cs else text.lower()
                if all((t if cs else t.lower()) in body for t in terms):
                    hits.setdefault(app, set()).add(path)
        apps = sorted(hits)
        if limit > 0:
            apps = apps[:limit]
        for app in apps:
            expected[(tid, app)] = sorted(hits[app])
    return expected


def _run(spark):
    parsed = tasks_plan.text_search_tasks(_task_table(spark))
    rows = tasks_plan.batch_text_search(_corpus(spark), parsed).collect()
    return {(r.task_id, r.app_id): list(r.paths) for r in rows}


def test_batch_search_matches_brute_force(spark):
    assert _run(spark) == _brute_force()


def test_matches_are_gathered_once_and_not_per_task(spark, capsys):
    found = tasks_plan.batch_text_search(_corpus(spark), tasks_plan.text_search_tasks(_task_table(spark)))
    found.explain()
    assert "collect_set" not in capsys.readouterr().out


# Made-up code-scan tasks: terms of every length, case rules, packages, switches and limits.
SCANS = [
    ("c1", {"search_terms": ["token"]}),
    ("c2", {"search_terms": ["Token"], "case_sensitive": True, "with_class_name": False}),
    ("c3", {"search_terms": ["x", "http"], "package_name": "com.ACME", "with_inferred_developers": False}),
    ("c4", {"search_terms": ["x", "http"], "package_name": "com.ACME", "case_sensitive": True}),
    ("c5", {"search_terms": ["e"], "limit": 1, "app_parquet_basenames": ["*.acme.*", "org.other.tool"]}),
    ("c6", {"search_terms": [""], "limit": 0, "package_name": ""}),
    ("c7", {"search_terms": ["ÄΣ"], "case_sensitive": True}),
    ("c8", {"search_terms": ["äσ"]}),
    ("c9", {"search_terms": ["http", "Token"]}),
]
UNUSABLE = [{"search_terms": []}, {"search_terms": "http"}, {"search_terms": [1]}, {}, None]
CODE = {"com.acme.app": FILES["com.acme.app"] + [("/smali_classes2/B.smali", "ÄΣa äσ\n\nx ÄΣ")], **{k: v for k, v in FILES.items() if k != "com.acme.app"}}


def _scan_lines():
    """Every task's hits by a plain loop over apps, files and lines."""
    expected = {}
    for tid, args in SCANS:
        cs = args.get("case_sensitive", False)
        fold = (lambda t: t) if cs else str.lower
        found = {}
        for app, files in CODE.items():
            if not any(fnmatch.fnmatchcase(app, p) for p in args.get("app_parquet_basenames", ["*"])):
                continue
            for path, text in sorted(files + (files[:1] if app == "com.acme.lite" else [])):
                if path.endswith(".smali") and fold(args.get("package_name", "").replace(".", "/")) in fold(path):
                    hits = [line for line in text.split("\n") if all(fold(t) in fold(line) for t in args["search_terms"])]
                    found.setdefault(app, []).extend((path, line) for line in hits)
        apps = sorted(app for app, hits in found.items() if hits)
        limit = args.get("limit", 500)
        for app in apps[:limit] if limit > 0 else apps:
            names = [path.removesuffix(".smali").split("/", 2)[2].replace("/", ".") for path, _ in found[app]]
            developers = sorted({p.split("/")[3] for p, _ in found[app] if p.count("/") > 3})
            expected[tid, app] = (
                [line for _, line in found[app]],
                developers if args.get("with_inferred_developers", True) else None,
                names if args.get("with_class_name", True) else None,
            )
    return expected


def test_code_scan_tasks_match_a_plain_loop(spark, capsys):
    documents = [(tid, {"task_name": "task_code_scan", "task_arguments": args}) for tid, args in SCANS]
    documents += [(f"bad{n}", {"task_name": "task_code_scan", "task_arguments": args}) for n, args in enumerate(UNUSABLE)]
    rows = [(tid, "analyse_apks", json.dumps(doc), 1, None) for tid, doc in documents] * 2 + [("cut", "analyse_apks", '{"task', 1, None)]
    files = None
    for app, paths in CODE.items():
        part = corpus(spark, paths + (paths[:1] if app == "com.acme.lite" else []), app_id=app)
        files = part if files is None else files.unionByName(part)
    parsed = tasks_plan.code_search_tasks(spark.createDataFrame(rows, WORKER_TASKS))
    found = tasks_plan.batch_code_scan(files, parsed)
    assert {(r.task_id, r.app_id): (r.lines, r.inferred_developers, r.classes) for r in found.collect()} == _scan_lines()
    # Lines are gathered once for each search and not for each task.
    found.explain()
    assert "collect_list" not in capsys.readouterr().out


def test_no_tasks_and_no_files(spark):
    tasks = tasks_plan.text_search_tasks(_task_table(spark))
    assert tasks_plan.batch_text_search(_corpus(spark), tasks.where("false")).collect() == []
    assert tasks_plan.batch_text_search(_corpus(spark).where("false"), tasks).collect() == []
