"""Release history: what changes between consecutive releases of an app.

An app's releases are its distinct (version_code, apk_sha256), ordered by version code
then digest. The previous release comes from one window over the small release table,
partitioned by app; the large file and hit tables are only joined by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from droidsift.operators.aggregates import sorted_set


def _empty() -> F.Column:
    return F.array().cast("array<string>")


def release_sequence(app_files: DataFrame) -> DataFrame:
    """Each release with its neighbours: app_id, version_code, apk_sha256, prev_*, next_apk_sha256."""
    rel = app_files.select("app_id", "version_code", "apk_sha256").distinct()
    w = Window.partitionBy("app_id").orderBy("version_code", "apk_sha256")
    return rel.select(
        "app_id",
        "version_code",
        "apk_sha256",
        F.lag("version_code").over(w).alias("prev_version_code"),
        F.lag("apk_sha256").over(w).alias("prev_apk_sha256"),
        F.lead("apk_sha256").over(w).alias("next_apk_sha256"),
    )


def _set_diff(seq: DataFrame, sets: DataFrame, value: str) -> DataFrame:
    """Joins each release and its predecessor to their sets (`apk_sha256`, `value`)."""
    cur = sets.select("apk_sha256", F.col(value).alias("_cur"))
    prev = sets.select(F.col("apk_sha256").alias("prev_apk_sha256"), F.col(value).alias("_prev"))
    return (
        seq.join(cur, "apk_sha256", "left")
        .join(prev, "prev_apk_sha256", "left")
        .withColumn("_cur", F.coalesce("_cur", _empty()))
        .withColumn("_prev", F.coalesce("_prev", _empty()))
    )


def permission_changes(app_files: DataFrame, permission_hits: DataFrame) -> DataFrame:
    """Per release with a predecessor: permissions added and removed."""
    sets = (
        permission_hits.where(F.col("permission") != "")
        .groupBy("apk_sha256")
        .agg(sorted_set("permission", "perms"))
    )
    seq = release_sequence(app_files).where(F.col("prev_apk_sha256").isNotNull())
    d = _set_diff(seq, sets, "perms")
    return d.select(
        "app_id",
        "version_code",
        "apk_sha256",
        "prev_version_code",
        "prev_apk_sha256",
        F.array_sort(F.array_except("_cur", "_prev")).alias("added"),
        F.array_sort(F.array_except("_prev", "_cur")).alias("removed"),
    )


def new_domains_per_release(app_files: DataFrame, url_hits: DataFrame) -> DataFrame:
    """Per release: code-literal hosts its predecessor did not contact (all, for a first)."""
    sets = url_hits.groupBy("apk_sha256").agg(sorted_set("domain", "domains"))
    seq = release_sequence(app_files)
    d = _set_diff(seq, sets, "domains")
    return (
        d.select(
            "app_id",
            "apk_sha256",
            "version_code",
            F.array_sort(F.array_except("_cur", "_prev")).alias("new_domains"),
        )
        .withColumn("n_new", F.size("new_domains").cast("int"))
        .where(F.col("n_new") > 0)
    )


def release_file_diff(app_files: DataFrame) -> DataFrame:
    """Per release with a predecessor: files added, removed, changed and unchanged.

    Each distinct file row is emitted twice, once for its own release and once for the
    release that follows it, then one aggregation on (release, path) pairs the two
    sides. There is no self-join of the file table, only a join with the small release
    sequence.
    """
    seq = release_sequence(app_files)
    nxt = seq.select("app_id", "apk_sha256", "next_apk_sha256")
    files = app_files.select("apk_sha256", "relative_path", "file_sha256").distinct()
    sides = files.join(nxt, "apk_sha256").select(
        "app_id",
        "relative_path",
        F.explode(
            F.array(
                F.struct(F.col("apk_sha256").alias("release"), F.lit(True).alias("is_cur"), "file_sha256"),
                F.struct(F.col("next_apk_sha256").alias("release"), F.lit(False).alias("is_cur"), "file_sha256"),
            )
        ).alias("s"),
    ).where(F.col("s.release").isNotNull())
    per_path = sides.groupBy("app_id", F.col("s.release").alias("apk_sha256"), "relative_path").agg(
        F.max(F.when(F.col("s.is_cur"), F.col("s.file_sha256"))).alias("_cur"),
        F.max(F.when(~F.col("s.is_cur"), F.col("s.file_sha256"))).alias("_prev"),
    )
    counts = per_path.groupBy("apk_sha256").agg(
        F.count(F.when(F.col("_prev").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("_cur").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("_cur") != F.col("_prev"), 1)).alias("changed"),
        F.count(F.when(F.col("_cur") == F.col("_prev"), 1)).alias("unchanged"),
    )
    pairs = seq.where(F.col("prev_apk_sha256").isNotNull()).select("app_id", "apk_sha256", "prev_apk_sha256")
    return pairs.join(counts, "apk_sha256", "left").select(
        "app_id",
        "apk_sha256",
        "prev_apk_sha256",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["added", "removed", "changed", "unchanged"]],
    )


# ------------------------------------------------------------- cross-check SQL

_SEQUENCE_SQL = """
seq AS (SELECT app_id, version_code, apk_sha256,
               lag(version_code) OVER (PARTITION BY app_id ORDER BY version_code, apk_sha256) AS prev_version_code,
               lag(apk_sha256) OVER (PARTITION BY app_id ORDER BY version_code, apk_sha256) AS prev_apk_sha256
        FROM (SELECT DISTINCT app_id, version_code, apk_sha256 FROM app_files))"""

RELEASE_FILE_DIFF_SQL = f"""
WITH {_SEQUENCE_SQL},
files AS (SELECT DISTINCT apk_sha256, relative_path, file_sha256 FROM app_files),
pairs AS (SELECT app_id, apk_sha256, prev_apk_sha256 FROM seq WHERE prev_apk_sha256 IS NOT NULL),
cur AS (SELECT p.*, f.relative_path, f.file_sha256 AS h FROM pairs p JOIN files f ON f.apk_sha256 = p.apk_sha256),
prev AS (SELECT p.*, f.relative_path, f.file_sha256 AS h FROM pairs p JOIN files f ON f.apk_sha256 = p.prev_apk_sha256),
both_ AS (SELECT coalesce(cur.apk_sha256, prev.apk_sha256) AS apk_sha256, cur.h AS c, prev.h AS p
          FROM cur FULL OUTER JOIN prev ON cur.apk_sha256 = prev.apk_sha256 AND cur.relative_path = prev.relative_path)
SELECT pairs.app_id, pairs.apk_sha256, pairs.prev_apk_sha256,
       count(*) FILTER (WHERE b.p IS NULL AND b.c IS NOT NULL) AS added,
       count(*) FILTER (WHERE b.c IS NULL AND b.p IS NOT NULL) AS removed,
       count(*) FILTER (WHERE b.c <> b.p) AS changed,
       count(*) FILTER (WHERE b.c = b.p) AS unchanged
FROM pairs LEFT JOIN both_ b ON b.apk_sha256 = pairs.apk_sha256
GROUP BY pairs.app_id, pairs.apk_sha256, pairs.prev_apk_sha256
"""


def _sets_sql(hits_sql: str, value: str) -> str:
    return f"sets AS (SELECT apk_sha256, list_distinct(list({value})) AS s FROM ({hits_sql}) h WHERE {value} <> '' GROUP BY apk_sha256)"


def permission_changes_sql(permission_hits_sql: str) -> str:
    return f"""
WITH {_SEQUENCE_SQL}, {_sets_sql(permission_hits_sql, 'permission')}
SELECT seq.app_id, seq.version_code, seq.apk_sha256, seq.prev_version_code, seq.prev_apk_sha256,
       list_sort(list_filter(coalesce(c.s, []), lambda x: NOT list_contains(coalesce(p.s, []), x))) AS added,
       list_sort(list_filter(coalesce(p.s, []), lambda x: NOT list_contains(coalesce(c.s, []), x))) AS removed
FROM seq LEFT JOIN sets c ON c.apk_sha256 = seq.apk_sha256 LEFT JOIN sets p ON p.apk_sha256 = seq.prev_apk_sha256
WHERE seq.prev_apk_sha256 IS NOT NULL
"""


def new_domains_sql(url_hits_sql: str) -> str:
    return f"""
WITH {_SEQUENCE_SQL}, {_sets_sql(url_hits_sql, 'domain')},
d AS (SELECT seq.app_id, seq.apk_sha256, seq.version_code,
             list_sort(list_filter(coalesce(c.s, []), lambda x: NOT list_contains(coalesce(p.s, []), x))) AS new_domains
      FROM seq LEFT JOIN sets c ON c.apk_sha256 = seq.apk_sha256 LEFT JOIN sets p ON p.apk_sha256 = seq.prev_apk_sha256)
SELECT app_id, apk_sha256, version_code, new_domains, CAST(len(new_domains) AS INTEGER) AS n_new FROM d
WHERE len(new_domains) > 0
"""
