"""The batched task queue gives every task the document a one-task run gives it."""

from __future__ import annotations

import json

from droidsift import jobs
from droidsift.operators.filters import filter_app_patterns
from droidsift.operators.limits import result_envelope
from droidsift.plans import analyses, worker
from droidsift.plans.worker import analysis_tasks
from droidsift.schema import WORKER_TASKS
from droidsift.sources.tables import read_table
from tests.rows import corpus


def _one_task(spark, root, t):
    af = filter_app_patterns(read_table(spark, root, "app_files"), t.patterns)
    if t.task_name == "task_permission_scan":
        res = analyses.permission_scan(af, read_table(spark, root, "permission_levels"))
    elif t.task_name == "task_url_extraction":
        res = analyses.url_extraction(af)
    elif t.task_name == "task_text_search":
        res = analyses.text_search(af, t.terms, t.extensions, t.filename, t.case_sensitive)
    elif t.task_name == "task_code_scan":
        res = analyses.code_scan(af, t.terms, t.package_name, t.with_dev, t.with_class, t.case_sensitive)
    elif t.task_name == "task_tracker_classname_scan":
        res = analyses.tracker_class_scan(af, read_table(spark, root, "tracker_rules"), t.list_name)
    else:
        res = analyses.tracker_domain_scan(af, read_table(spark, root, "tracker_rules"), t.list_name)
    return result_envelope(res, t.limit).collect()[0]


def test_queue_matches_one_task_runs(spark, sf001):
    docs = {r.task_id: r for r in jobs.run_analysis_tasks(spark, sf001).collect()}
    tasks = analysis_tasks(read_table(spark, sf001, "worker_tasks")).collect()
    checked = 0
    for t in tasks:
        doc = docs[t.task_id]
        if t.task_name not in {
            "task_permission_scan", "task_url_extraction", "task_text_search", "task_code_scan",
            "task_tracker_classname_scan", "task_tracker_domain_scan",
        }:
            assert doc.status == "unknown_task"
            continue
        if doc.output_limit == 0 and doc.records == "[]" and (not t.terms if "search" in t.task_name or "code" in t.task_name else not t.list_name):
            continue
        one = _one_task(spark, sf001, t)
        assert json.loads(doc.records) == json.loads(one.records), (t.task_id, t.task_name)
        assert (doc.total, doc.output_limit) == (one.total, one.output_limit)
        checked += 1
    assert checked > 20


def test_equal_requests_are_run_once(spark, sf001, monkeypatch):
    text = {"task_name": "task_text_search", "task_arguments": {"search_terms": ["token"]}}
    other = {"task_name": "task_text_search", "task_arguments": {"search_terms": ["token"], "limit": 7}}
    rows = [(f"t{n}", "analyse_apks", json.dumps(other if n == 3 else text), n, None) for n in range(4)]
    made = []
    envelopes = worker._envelopes
    monkeypatch.setattr(worker, "_envelopes", lambda found, tasks: made.append(tasks.count()) or envelopes(found, tasks))
    files = corpus(spark, [("/assets/a.txt", "Token")], app_id="com.acme.app")
    rules, levels = (read_table(spark, sf001, name).limit(0) for name in ("tracker_rules", "permission_levels"))
    docs = {r.task_id: r for r in worker.run_analysis_tasks(spark.createDataFrame(rows, WORKER_TASKS), files, rules, levels).collect()}
    assert made == [2] and sorted(docs) == ["t0", "t1", "t2", "t3"]
    assert [docs[t].output_limit for t in sorted(docs)] == [500, 500, 500, 7]
    assert {json.loads(d.records)[0]["paths"][0] for d in docs.values()} == {"/assets/a.txt"}
