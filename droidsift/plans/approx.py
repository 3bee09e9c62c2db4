"""Approximate analyses: sketches, quantiles and similar-release search.

Each replaces an exact computation whose cost grows badly with scale: distinct counts
per host become fixed-size HLL sketches combined map-side, quantiles come from a
bounded-memory summary, and similar releases are found by their rarest files instead of
comparing every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droidsift.schema import EMPTY_FILE_SHA256
from droidsift.plans.profiles import distinct_files, stored_bytes

# log2 of HLL buckets: relative standard error about 1.6%, 4 KiB per sketch.
HLL_LG_K = 14
# Releases whose file sets are at least this similar are reported.
SIMILAR_PERCENT = 80


def _hll_estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("long")


def approx_domain_reach(url_hits: DataFrame) -> DataFrame:
    """Per host: approximate distinct apps and releases, from mergeable HLL sketches."""
    return url_hits.groupBy("domain").agg(
        _hll_estimate("app_id").alias("approx_apps"),
        _hll_estimate("apk_sha256").alias("approx_releases"),
    )


def domain_heavy_hitters(url_hits: DataFrame, k: int = 20) -> DataFrame:
    """The `k` hosts with the most releases, ranked by their approximate release count.

    The top-k is a bounded `TakeOrderedAndProject` over one sketch per host.
    """
    per = url_hits.groupBy("domain").agg(_hll_estimate("apk_sha256").alias("approx_releases"))
    top = per.orderBy(F.col("approx_releases").desc(), F.col("domain")).limit(k)
    return top.select(
        "domain",
        "approx_releases",
        F.row_number().over(Window.orderBy(F.col("approx_releases").desc(), F.col("domain")))
        .cast("int")
        .alias("rank"),
    )


def file_size_quantiles(app_files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per lower-cased extension: exact file count and approximate p50, p90 and p99 size.

    `percentile_approx` keeps a bounded summary per group; rank error is at most
    1/accuracy of the group size.
    """
    files = distinct_files(app_files.withColumn("size", stored_bytes()), "extension", "size").select(
        F.lower("extension").alias("extension"), "size"
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        files.groupBy("extension")
        .agg(F.count(F.lit(1)).alias("n_files"), q.alias("_q"))
        .select(
            "extension",
            "n_files",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def release_file_sets(app_files: DataFrame) -> DataFrame:
    """Distinct (app_id, apk_sha256, file_sha256) over non-empty files."""
    return (
        app_files.where(F.col("file_sha256") != EMPTY_FILE_SHA256)
        .select("app_id", "apk_sha256", "file_sha256")
        .distinct()
    )


def _rare_files(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest files of each set: (set_id, n, file_sha256).

    A set at least `percent` similar lacks at most n * (100 - percent) / 100 of the n files,
    so with one file more, and the same order everywhere, two such sets always share one.
    """
    common = sets.groupBy("file_sha256").agg(F.count(F.lit(1)).alias("uses"))
    by_set = Window.partitionBy("set_id")
    ranked = sets.join(common, "file_sha256").select(
        "set_id",
        "file_sha256",
        F.count(F.lit(1)).over(by_set).alias("n"),
        F.row_number().over(by_set.orderBy("uses", "file_sha256")).alias("place"),
    )
    return ranked.where(F.col("place") <= F.floor(F.col("n") * (100 - percent) / 100) + 1).drop("place")


def release_similarity(app_files: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Every pair of releases of different apps whose file sets are at least `percent` similar.

    Releases with equal file sets count as one set until the end. Sets that share one of
    their rarest files, and are of similar size, are candidates; their Jaccard index is
    then computed from the full sets.
    """
    files = release_file_sets(app_files)
    members = files.groupBy("app_id", "apk_sha256").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_set("file_sha256")), ""), 256).alias("set_id")
    )
    first = members.groupBy("set_id").agg(F.min(F.struct("app_id", "apk_sha256")).alias("r")).select("set_id", "r.*")
    sets = files.join(first, ["app_id", "apk_sha256"]).select("set_id", "file_sha256")

    rare = _rare_files(sets, percent)
    one, two = (rare.select("file_sha256", F.col("set_id").alias(f"set_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab")
    similar_size = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    candidates = (
        one.join(two, "file_sha256").where((F.col("set_a") < F.col("set_b")) & similar_size).drop("file_sha256").distinct()
    )
    shared = (
        candidates.join(sets.withColumnRenamed("set_id", "set_a"), "set_a")
        .join(sets.withColumnRenamed("set_id", "set_b"), ["set_b", "file_sha256"])
        .groupBy("set_a", "set_b", "n_a", "n_b")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    union = F.col("n_a") + F.col("n_b") - F.col("n_both")
    linked = shared.where(F.col("n_both") * 100 >= union * percent).select(
        "set_a", "set_b", (F.col("n_both") / union).alias("estimated_jaccard")
    )
    equal = first.select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("estimated_jaccard"))

    left, right = (members.select(*(F.col(c).alias(f"{c.split('_')[0]}_{s}") for c in members.columns)) for s in "xy")
    pairs = (
        linked.union(equal)
        .join(left, F.col("set_a") == F.col("set_x"))
        .join(right, (F.col("set_b") == F.col("set_y")) & (F.col("app_x") != F.col("app_y")))
    )
    return pairs.select(
        F.least("apk_x", "apk_y").alias("release_a"), F.greatest("apk_x", "apk_y").alias("release_b"), "estimated_jaccard"
    ).where("release_a < release_b").distinct()
