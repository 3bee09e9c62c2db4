"""A bucketed corpus changes only what a change touches. Apps are made up for the tests."""

from __future__ import annotations

import os

import pytest

from droidsift.sources.buckets import FOLDERS_PER_BUCKET, BucketedCorpus

from tests.rows import corpus


def release(spark, app, version, *paths):
    return corpus(spark, [(p, "text" if p.endswith(".txt") else b"\x00") for p in paths], app_id=app, version_code=version)


def union(frames):
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


def held(frame):
    return sorted((r.app_id, r.version_code, r.relative_path) for r in frame.collect())


def data_files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(f"{root}/data") for f in fs if f[0] not in "._"}


@pytest.fixture()
def store(spark, scratch):
    store = BucketedCorpus(spark, f"{scratch}/store")
    apps = [release(spark, f"app{n}", 1, "/a.txt", "/b.bin") for n in range(12)]
    store.create(union([*apps, apps[0]]), n_buckets=16)
    return store


def test_replacing_an_app_leaves_other_buckets_alone(spark, store):
    before, files = held(store.read()), data_files(store.root)
    old = store.read()
    assert store.replace_apps(release(spark, "app3", 2, "/only.txt").union(release(spark, "new", 5, "/n.txt"))) == 2
    expected = sorted([row for row in before if row[0] != "app3"] + [("app3", 2, "/only.txt"), ("new", 5, "/n.txt")])
    assert held(store.read()) == expected
    # Readers of the old version still see it whole, and no file was changed or removed.
    assert held(old) == held(store.read(version=1)) == before
    assert files.items() <= data_files(store.root).items()
    one, two = store.manifest(1)["folders"], store.manifest(2)["folders"]
    changed = {bucket for bucket in two if one.get(bucket) != two[bucket]}
    assert 1 <= len(changed) <= 2 and len(two) > 4
    assert held(store.read(app_ids=["app3", "absent"])) == [("app3", 2, "/only.txt")]


def test_appending_is_idempotent_and_keeps_buckets_short(spark, store):
    before = held(store.read())
    arriving = release(spark, "app5", 2, "/c.txt").union(release(spark, "app5", 1, "/a.txt"))
    assert store.append_new_releases(arriving) == 2
    assert held(store.read()) == sorted([*before, ("app5", 2, "/c.txt")])
    assert store.append_new_releases(arriving) == 2
    for version in range(3, 3 + FOLDERS_PER_BUCKET):
        store.append_new_releases(release(spark, "app5", version, "/c.txt"))
    assert held(store.read()) == sorted([*before, *(("app5", v, "/c.txt") for v in range(2, 3 + FOLDERS_PER_BUCKET))])
    assert max(len(runs) for runs in store.manifest()["folders"].values()) <= FOLDERS_PER_BUCKET


def test_second_writer_and_missing_corpus_are_refused(spark, store, scratch):
    store._publish(2, 16, {})
    with pytest.raises(RuntimeError, match="another job"):
        store._publish(2, 16, {})
    with pytest.raises(FileNotFoundError):
        BucketedCorpus(spark, f"{scratch}/nothing").read()


def test_no_arrivals_change_nothing(spark, store):
    none = release(spark, "x", 1, "/a.txt").where("false")
    assert store.replace_apps(none) == store.append_new_releases(none) == 1
