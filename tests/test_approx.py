"""Approximate and graph jobs against exact answers on made-up rows and the sample tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from droidsift.plans import analyses, approx, families
from droidsift.schema import SIGNATURE_REPORTS
from droidsift.sources.tables import read_table
from tests.rows import corpus, sha


def _release(spark, app, tag, names):
    return corpus(spark, [(f"/f/{n}.txt", f"content {n}") for n in names], app_id=app, digest=sha(app + tag))


def test_release_similarity_finds_near_copies(spark):
    base = [str(i) for i in range(40)]
    a = _release(spark, "com.a.x", "1", base)
    b = _release(spark, "com.b.x", "1", base[:38] + ["b1"])  # J = 38 / 41
    c = _release(spark, "com.c.x", "1", [f"c{i}" for i in range(40)])
    same_app = _release(spark, "com.a.x", "2", base)
    df = a.unionByName(b).unionByName(c).unionByName(same_app)
    got = {(r.release_a, r.release_b): r.estimated_jaccard for r in approx.release_similarity(df).collect()}
    pair = tuple(sorted([sha("com.a.x1"), sha("com.b.x1")]))
    pair2 = tuple(sorted([sha("com.a.x2"), sha("com.b.x1")]))
    assert set(got) == {pair, pair2}
    assert abs(got[pair] - 38 / 41) < 1e-9


def test_domain_reach_close_to_exact(spark, sf001):
    hits = analyses.url_hits(read_table(spark, sf001, "app_files"))
    exact = {
        r.domain: (r.a, r.r)
        for r in hits.groupBy("domain").agg(F.countDistinct("app_id").alias("a"), F.countDistinct("apk_sha256").alias("r")).collect()
    }
    for r in approx.approx_domain_reach(hits).collect():
        ea, er = exact[r.domain]
        assert abs(r.approx_apps - ea) <= max(0.05 * ea, 0) if ea > 20 else r.approx_apps == ea
        assert abs(r.approx_releases - er) <= 0.05 * er if er > 20 else r.approx_releases == er


def test_file_size_quantiles_ranks(spark, sf001):
    af = read_table(spark, sf001, "app_files")
    q = {r.extension: r for r in approx.file_size_quantiles(af).collect()}
    sizes = (
        af.dropDuplicates(["apk_sha256", "relative_path"])
        .select(F.lower("extension").alias("e"), F.coalesce(F.length("content_blob"), F.octet_length("content_text")).alias("s"))
        .collect()
    )
    by_ext = {}
    for r in sizes:
        by_ext.setdefault(r.e, []).append(r.s)
    for ext, vals in by_ext.items():
        vals.sort()
        n = len(vals)
        assert q[ext].n_files == n
        for p, value in ((0.5, q[ext].p50), (0.9, q[ext].p90), (0.99, q[ext].p99)):
            low = sum(1 for v in vals if v < value)
            high = sum(1 for v in vals if v <= value)
            assert low - 0.01 * n - 1 <= p * n <= high + 0.01 * n + 1, (ext, p)


def test_families_follow_links_transitively(spark):
    t = dt.datetime(2026, 1, 1)
    a = corpus(spark, [("/x", "shared-ab")], app_id="app.a", digest=sha("a"))
    b = corpus(spark, [("/x", "shared-ab"), ("/y", "b")], app_id="app.b", digest=sha("b"))
    c = corpus(spark, [("/z", "c")], app_id="app.c", digest=sha("c"))
    d = corpus(spark, [("/w", "d")], app_id="app.d", digest=sha("d"))
    reports = spark.createDataFrame(
        [(sha("b"), 0, "jar verified.", 0, "Owner: CN=Same", t), (sha("c"), 0, "jar verified.", 0, "Owner: CN=Same", t)],
        SIGNATURE_REPORTS,
    )
    df = a.unionByName(b).unionByName(c).unionByName(d)
    got = {r.app_id: (r.family, r.family_size) for r in families.app_family_components(df, reports).collect()}
    assert got == {
        "app.a": ("app.a", 3),
        "app.b": ("app.a", 3),
        "app.c": ("app.a", 3),
        "app.d": ("app.d", 1),
    }


def test_similarity_recall_over_many_pairs(spark):
    import random

    from droidsift.schema import APP_FILES

    rnd = random.Random(5)
    rows, expected = [], set()
    for k in range(30):
        n = rnd.choice([5, 10, 20, 50, 120, 200])
        files = [f"p{k}-{i}" for i in range(n)]
        drop = rnd.randint(0, max(0, int(n * 0.05)))
        other = files[: n - drop]
        j = len(other) / n
        a, b = sha(f"a{k}"), sha(f"b{k}")
        for digest, app, fs in ((a, f"com.a{k}.x", files), (b, f"com.b{k}.x", other)):
            for f in fs:
                rows.append((app, 1, "1", digest, f"/{f}", f, "txt", f, None, "text", sha(f)))
        if j >= 0.9:
            expected.add(tuple(sorted([a, b])))
    df = spark.createDataFrame(rows, APP_FILES)
    got = {(r.release_a, r.release_b) for r in approx.release_similarity(df).collect()}
    assert expected <= got
    assert all(r for r in got)


def test_similarity_equals_comparing_every_pair(spark):
    """Made-up releases: unrelated ones with common files, equal ones, and graded near copies."""
    import itertools

    from droidsift.schema import APP_FILES

    sets = {("app%d" % k, f"u{k}"): {"common", "licence", f"only{k}"} for k in range(40)}
    sets |= {("copy%d" % (k % 3), f"c{k}"): {"common", "x", "y"} for k in range(6)}
    sets |= {("near%d" % k, f"n{k}"): {"common", *(f"n{i}" for i in range(k, 20 + k // 2))} for k in range(8)}
    rows = [(app, 1, "1", d, f"/{f}", f, "txt", f, None, "text", sha(f)) for (app, d), fs in sets.items() for f in fs]
    expected = {}
    for ((app, d), one), ((other, e), two) in itertools.combinations(sets.items(), 2):
        if app != other and 100 * len(one & two) >= 80 * len(one | two):
            expected[min(d, e), max(d, e)] = round(len(one & two) / len(one | two), 9)
    found = approx.release_similarity(spark.createDataFrame(rows, APP_FILES)).collect()
    assert len(found) == len(expected) > 12
    assert {(r.release_a, r.release_b): round(r.estimated_jaccard, 9) for r in found} == expected
