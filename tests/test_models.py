"""Model jobs: held-out quality and behaviour on made-up manifests."""

from __future__ import annotations

from pyspark.sql import functions as F

from droidsift.plans import analyses, models
from droidsift.sources.tables import read_table
from tests.rows import corpus, levels


def test_declared_levels_win_over_the_model(spark):
    manifest = "\n".join(
        [
            '<permission android:name="com.acme.app.permission.C2D_MESSAGE" android:protectionLevel="signature"/>',
            '<uses-permission android:name="com.acme.app.permission.C2D_MESSAGE"/>',
            '<uses-permission android:name="android.permission.READ_WIDGETS"/>',
        ]
    )
    hits = analyses.permission_hits(corpus(spark, [("/AndroidManifest.xml", manifest)]), levels(spark))
    got = {r.permission: r for r in models.permission_level_model(hits, levels(spark)).collect()}
    assert (got["com.acme.app.permission.C2D_MESSAGE"].predicted_level, got["com.acme.app.permission.C2D_MESSAGE"].source) == (
        "signature", "declared")
    assert got["android.permission.READ_WIDGETS"].source == "model"
    assert got["android.permission.READ_WIDGETS"].predicted_level in {"normal", "dangerous", "signature"}


def test_tracker_model_ranks_unlisted_trackers_first(spark, sf001):
    af = read_table(spark, sf001, "app_files")
    rules = read_table(spark, sf001, "tracker_rules")
    main_hits = analyses.tracker_class_hits(af, rules, "main")
    feats = models.class_features(af, main_hits)
    assert models.tracker_code_auc(feats) > 0.9
    other = set()
    for name in ("extended", "legacy"):
        for r in (
            analyses.tracker_class_hits(af, rules, name)
            .where(F.col("tracker") != "(not detected for None)")
            .select(F.regexp_extract("class_name", r"^(.*)\.[^.]*$", 1).alias("p"))
            .distinct()
            .collect()
        ):
            other.add(r.p)
    ranked = models.tracker_code_model(af, main_hits).orderBy(F.desc("probability")).limit(10).collect()
    top = [r.package for r in ranked]
    assert sum(p in other for p in top) >= 5, top
