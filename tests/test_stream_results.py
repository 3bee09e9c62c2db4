"""The tracker change log reads back as the latest row of each release."""

from __future__ import annotations

import os

from droidsift.streaming.results import read_tracker_results

SCHEMA = "app_id string, version_name string, version_code bigint, apk_sha256 string, trackers array<string>, tracker_list string"


def test_latest_batch_wins_per_release(spark, scratch):
    root = os.path.join(scratch, "trackers")
    batches = {
        0: [("com.acme.app", "1.0", 1, "a" * 64, ["AdKit"], "main"), ("org.other", "2", 2, "b" * 64, ["Metrics"], "main")],
        1: [("com.acme.app", "1.0", 1, "a" * 64, ["AdKit", "Metrics"], "main")],
        2: [],
        3: [("net.third", "1", 1, "c" * 64, ["Other"], "main")],
    }
    for batch_id, rows in batches.items():
        spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(root, f"batch={batch_id}"))
    got = {r.apk_sha256: list(r.trackers) for r in read_tracker_results(spark, root).collect()}
    assert got == {"a" * 64: ["AdKit", "Metrics"], "b" * 64: ["Metrics"], "c" * 64: ["Other"]}
