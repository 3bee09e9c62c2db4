"""The worker's analysis queue, run as batched Spark jobs.

Every accepted `analyse_apks` task names one of six analyses with its arguments. Rather
than one job per task, tasks are grouped by analysis: each analysis runs once over the
corpus (once per tracker list for the tracker scans; once for all search tasks through
the term index of `batch_text_search`), and its per-release rows are handed to the tasks
whose app patterns select them. Per-task release limits and result envelopes are
computed with one window and one aggregation keyed by task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droidsift.functions.paths import class_name, inferred_developer
from droidsift.operators.limits import DEFAULT_LIMIT
from droidsift.plans import analyses
from droidsift.plans.tasks import batch_code_scan, batch_text_search, parsed_arguments, task_apps, task_status
from droidsift.schema import RELEASE_KEY

ANALYSES = {
    "task_permission_scan",
    "task_url_extraction",
    "task_tracker_classname_scan",
    "task_tracker_domain_scan",
    "task_text_search",
    "task_code_scan",
}



def _get(m: str, key: str, type_: str) -> Column:
    return F.expr(f"try_variant_get({m}['{key}'], '$', '{type_}')")


def analysis_tasks(worker_tasks: DataFrame) -> DataFrame:
    """Accepted analysis tasks with their typed arguments and defaults."""
    t = task_status(worker_tasks.dropDuplicates(["task_id"])).where(
        (F.col("status") == "accepted") & (F.col("action") == "analyse_apks")
    )
    t = t.withColumn("_a", parsed_arguments("clean_arguments"))
    t = t.withColumn("task_name", _get("_a", "task_name", "string")).withColumn(
        "_ta", F.expr("try_variant_get(_a['task_arguments'], '$', 'map<string,variant>')")
    )
    return t.select(
        "task_id",
        "priority",
        "task_name",
        F.coalesce(_get("_ta", "app_parquet_basenames", "array<string>"), F.array(F.lit("*"))).alias("patterns"),
        F.coalesce(_get("_ta", "limit", "bigint"), F.lit(DEFAULT_LIMIT)).alias("limit"),
        _get("_ta", "tracker_list_name", "string").alias("list_name"),
        _get("_ta", "search_terms", "array<string>").alias("terms"),
        _get("_ta", "extensions", "array<string>").alias("extensions"),
        _get("_ta", "filename", "string").alias("filename"),
        F.coalesce(_get("_ta", "case_sensitive", "boolean"), F.lit(False)).alias("case_sensitive"),
        _get("_ta", "package_name", "string").alias("package_name"),
        F.coalesce(_get("_ta", "with_inferred_developers", "boolean"), F.lit(True)).alias("with_dev"),
        F.coalesce(_get("_ta", "with_class_name", "boolean"), F.lit(True)).alias("with_class"),
    )


def _record_json(fields: list[str], optional: dict[str, str] | None = None) -> Column:
    """JSON object text of the release key and `fields`; each optional field is included
    only when its flag column is true."""
    base = F.to_json(F.struct(*[F.col(c) for c in RELEASE_KEY + fields]), {"ignoreNullFields": "false"})
    if not optional:
        return base
    parts = [F.expr("substring(_base, 1, length(_base) - 1)")]
    for field, flag in optional.items():
        parts.append(
            F.when(F.col(flag), F.concat(F.lit(f',"{field}":'), F.to_json(F.col(field)))).otherwise(F.lit(""))
        )
    parts.append(F.lit("}"))
    return F.concat(*parts), base


def _select_and_record(results: DataFrame, tasks: DataFrame, record: Column, on: list[str] | None = None) -> DataFrame:
    """Per (task, release): the record JSON for releases of the apps a task selects."""
    apps = results.select("app_id").distinct()
    pairs = task_apps(apps, tasks)
    joined = results.join(pairs, "app_id")
    if on:
        joined = joined.join(tasks.select("task_id", *on), ["task_id", *on])
    return joined.select("task_id", *RELEASE_KEY, record.alias("record"))


def _envelopes(per_release: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per task: the first `limit` records in release-key order, their count and JSON."""
    lim = tasks.select("task_id", "task_name", "limit")
    w = Window.partitionBy("task_id").orderBy(*[F.col(c).asc_nulls_first() for c in RELEASE_KEY])
    ranked = per_release.join(lim, "task_id").withColumn("_rank", F.row_number().over(w))
    kept = ranked.where((F.col("limit") <= 0) | (F.col("_rank") <= F.col("limit")))
    docs = kept.groupBy("task_id").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "record"))).alias("_recs")
    )
    out = lim.join(docs, "task_id", "left")
    recs = F.coalesce(F.col("_recs"), F.array().cast("array<struct<_rank:int,record:string>>"))
    return out.select(
        "task_id",
        "task_name",
        F.lit("done").alias("status"),
        F.size(recs).cast("int").alias("total"),
        F.col("limit").cast("int").alias("output_limit"),
        F.concat(F.lit("["), F.array_join(F.transform(recs, lambda r: r["record"]), ","), F.lit("]")).alias("records"),
    )


def _tracker_results(app_files, tracker_rules, tasks, scan, fields):
    """Per-release tracker rows for the tasks, one scan per list the catalogue defines.

    Only list names present in the catalogue (a fixed, small set) are scanned; tasks
    naming other lists select no rows, as an empty rule list matches nothing.
    """
    sources = tracker_rules.select(F.col("source").alias("list_name")).distinct()
    named = tasks.select("list_name").distinct().join(sources, "list_name")
    lists = [r.list_name for r in named.collect()]
    parts = [scan(app_files, tracker_rules, name).withColumn("list_name", F.lit(name)) for name in lists]
    if not parts:
        return None
    results = reduce(lambda a, b: a.unionByName(b), parts)
    return _select_and_record(results, tasks, _record_json(fields + ["tracker_list"]), on=["list_name"])


def run_analysis_tasks(
    worker_tasks: DataFrame, app_files: DataFrame, tracker_rules: DataFrame, permission_levels: DataFrame
) -> DataFrame:
    """One result document per accepted analysis task.

    Tasks naming no known analysis get status `unknown_task`. Tasks without search terms
    or without a list name return an empty document with limit 0, as the worker does.
    """
    tasks = analysis_tasks(worker_tasks)
    known = tasks.where(F.col("task_name").isin(sorted(ANALYSES)))
    unknown = tasks.where(~F.col("task_name").isin(sorted(ANALYSES)) | F.col("task_name").isNull()).select(
        "task_id",
        "task_name",
        F.lit("unknown_task").alias("status"),
        F.lit(None).cast("int").alias("total"),
        F.lit(None).cast("int").alias("output_limit"),
        F.lit(None).cast("string").alias("records"),
    )
    needs_terms = F.col("task_name").isin("task_text_search", "task_code_scan")
    needs_list = F.col("task_name").isin("task_tracker_classname_scan", "task_tracker_domain_scan")
    empty_cond = (needs_terms & (F.col("terms").isNull() | (F.size("terms") == 0))) | (
        needs_list & (F.col("list_name").isNull() | (F.col("list_name") == ""))
    )
    early = known.where(empty_cond).select(
        "task_id",
        "task_name",
        F.lit("done").alias("status"),
        F.lit(0).alias("total"),
        F.lit(0).alias("output_limit"),
        F.lit("[]").alias("records"),
    )
    # Tasks that ask for the same get the same document, which is made once.
    request = F.sha2(F.to_json(F.struct(*[c for c in known.columns if c not in ("task_id", "priority")])), 256)
    asking = known.where(~empty_cond).withColumn("request_id", request)
    runnable = asking.withColumn("task_id", F.col("request_id")).dropDuplicates(["task_id"])

    def of(name):
        return runnable.where(F.col("task_name") == name)

    per_release = []
    perm = analyses.permission_scan(app_files, permission_levels)
    per_release.append(_select_and_record(perm, of("task_permission_scan"), _record_json(["permissions", "protection_levels"])))
    urls = analyses.url_extraction(app_files)
    per_release.append(
        _select_and_record(urls, of("task_url_extraction"), _record_json(["urls", "domains", "classes", "lines"]))
    )
    for name, scan, fields in (
        ("task_tracker_classname_scan", analyses.tracker_class_scan, ["trackers"]),
        ("task_tracker_domain_scan", analyses.tracker_domain_scan, ["classes", "lines", "trackers", "domains"]),
    ):
        part = _tracker_results(app_files, tracker_rules, of(name), scan, fields)
        if part is not None:
            per_release.append(part)
    text = of("task_text_search")
    found = batch_text_search(app_files, text.withColumn("limit", F.lit(0)))
    per_release.append(found.select("task_id", *RELEASE_KEY, _record_json(["paths"]).alias("record")))
    code = of("task_code_scan")
    scanned = batch_code_scan(app_files, code.withColumn("limit", F.lit(0))).join(code.select("task_id", "with_dev", "with_class"), "task_id")
    rec, base = _record_json(["lines"], {"inferred_developers": "with_dev", "classes": "with_class"})
    per_release.append(
        scanned.withColumn("_base", base).select("task_id", *RELEASE_KEY, rec.alias("record"))
    )
    all_rows = reduce(lambda a, b: a.unionByName(b), per_release)
    docs = _envelopes(all_rows, runnable).withColumnRenamed("task_id", "request_id")
    docs = docs.join(asking.select("request_id", "task_id"), "request_id").drop("request_id")
    return docs.unionByName(early).unionByName(unknown)
