"""A refreshed privacy report equals one made afresh, and stored releases aren't analysed again."""

from __future__ import annotations

from droidsift import jobs
from droidsift.plans.privacy import PRIVACY_REPORT, analyse_privacy, refresh_privacy_report
from droidsift.schema import APP_FILES
from droidsift.sources.store import merge_corpus
from droidsift.sources.tables import read_table


def rows(frame):
    return sorted(map(repr, frame.collect()))


def test_refresh_equals_a_new_report(spark, sf001, scratch):
    inputs = jobs.privacy_inputs(spark, sf001)
    stored, arriving = read_table(spark, sf001, "app_files"), jobs.ingest_file_rows(spark, sf001)
    path = f"{scratch}/report"
    jobs.release_privacy_report(spark, sf001).write.parquet(path)
    n_stored = spark.read.parquet(path).count()
    first = rows(refresh_privacy_report(spark, path, arriving, *inputs))
    assert first == rows(analyse_privacy(merge_corpus(stored, arriving), *inputs)) and len(first) > n_stored
    assert rows(refresh_privacy_report(spark, path, arriving, *inputs)) == first


def test_stored_records_stay_whatever_their_files_say_now(spark, sf001, scratch):
    path = f"{scratch}/report"
    one = jobs.ingest_file_rows(spark, sf001).limit(1).first()
    kept = (one.app_id, "old", 1, one.apk_sha256, ["kept"], [], [], [], True)
    spark.createDataFrame([kept], PRIVACY_REPORT).write.parquet(path)
    found = refresh_privacy_report(spark, path, spark.createDataFrame([one], APP_FILES), *jobs.privacy_inputs(spark, sf001))
    assert [tuple(r) for r in found.collect()] == [kept]
