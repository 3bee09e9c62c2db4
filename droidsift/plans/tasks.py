"""Worker tasks: validation and batched execution of queued analysis tasks.

Arguments are parsed JVM-side into `map<string,variant>`, so a malformed argument
string yields null instead of failing the batch, and nested values survive cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from droidsift.functions.paths import class_name, inferred_developer
from droidsift.operators.aggregates import ordered_hits, project, sorted_set
from droidsift.operators.filters import filter_smali
from droidsift.operators.limits import DEFAULT_LIMIT
from droidsift.plans.search_index import glob_regex, holds_all, matching_files, selects_app, with_search
from droidsift.schema import RELEASE_KEY
from droidsift.sources.staging import staged

# Actions the worker runs, with the argument keys each one requires.
REQUIRED_ARGUMENTS = {
    "analyse_apks": ["task_name", "task_arguments"],
    "convert_and_move_apk": ["apk_filename"],
    "retrieve_apk": ["appid"],
    "query_googleplay": ["query_method", "query_json_string"],
}
# Argument dropped from store queries before they run.
DROPPED_ARGUMENTS = {"query_googleplay": ["automatic_apk_retrieval"]}

ARGS_TYPE = "map<string,variant>"

# Wildcard app patterns broadcast to the distinct app list in one join; more are
# split into several joins.
WILDCARD_PATTERNS_PER_BROADCAST = 50_000


def parsed_arguments(col: str = "arguments") -> Column:
    """The argument object as a map; null when the text is not exactly one JSON object.

    The parser ignores what follows the first value. Wrapped as a list, trailing text
    breaks the list or adds to it; wrapped as a member, it breaks the outer object.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), F.col(col), F.lit("]")), f"array<{ARGS_TYPE}>", strict)
    member = F.from_json(F.concat(F.lit('{"v":'), F.col(col), F.lit("}")), f"struct<v:{ARGS_TYPE}>", strict)
    return F.when((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull(), member["v"])


def validate_worker_tasks(tasks: DataFrame) -> DataFrame:
    """One row per task: status and, when accepted, the cleaned argument object.

    Status is `unsupported_action` unless the action is exactly a known one,
    `invalid_arguments` when the arguments are not a JSON object, `missing_parameters`
    when a required key is absent, else `accepted`.
    """
    return task_status(tasks.dropDuplicates(["task_id"]))


def task_status(tasks: DataFrame) -> DataFrame:
    """Row-level validation of tasks, without removing redeliveries."""
    t = tasks.withColumn("_args", parsed_arguments())
    missing = F.lit(False)
    for action, keys in REQUIRED_ARGUMENTS.items():
        lacks = F.lit(False)
        for k in keys:
            lacks = lacks | ~F.map_contains_key("_args", k)
        missing = F.when(F.col("action") == action, lacks).otherwise(missing)
    status = (
        F.when(~F.col("action").isin(list(REQUIRED_ARGUMENTS)), "unsupported_action")
        .when(F.col("_args").isNull(), "invalid_arguments")
        .when(missing, "missing_parameters")
        .otherwise("accepted")
    )
    cleaned = F.col("arguments")
    for action, drop in DROPPED_ARGUMENTS.items():
        kept = F.to_json(F.map_filter("_args", lambda k, v: ~k.isin(drop)))
        cleaned = F.when(F.col("action") == action, kept).otherwise(cleaned)
    return t.withColumn("status", status).select(
        "task_id",
        "action",
        "priority",
        "status",
        F.when(F.col("status") == "accepted", cleaned).alias("clean_arguments"),
    )


def _arg(m: str, key: str, type_: str) -> Column:
    return F.expr(f"try_variant_get({m}['{key}'], '$', '{type_}')")


def _search_tasks(tasks: DataFrame, task_name: str, *arguments: Column) -> DataFrame:
    """Analysis tasks of one name whose search terms are a non-empty list of strings."""
    t = tasks.dropDuplicates(["task_id"]).where(F.col("action") == "analyse_apks")
    t = t.withColumn("_a", parsed_arguments()).where(F.expr("try_variant_get(_a['task_name'], '$', 'string')") == task_name)
    t = t.withColumn("_ta", F.expr("try_variant_get(_a['task_arguments'], '$', 'map<string,variant>')"))
    terms = _arg("_ta", "search_terms", "array<string>")
    patterns = F.coalesce(_arg("_ta", "app_parquet_basenames", "array<string>"), F.array(F.lit("*")))
    return t.select(
        "task_id",
        terms.alias("terms"),
        F.forall(_arg("_ta", "search_terms", "array<variant>"), lambda x: F.schema_of_variant(x) == "STRING").alias("text_only"),
        patterns.alias("patterns"),
        F.coalesce(_arg("_ta", "case_sensitive", "boolean"), F.lit(False)).alias("case_sensitive"),
        F.coalesce(_arg("_ta", "limit", "bigint"), F.lit(DEFAULT_LIMIT)).alias("limit"),
        *arguments,
    ).where(
        F.col("terms").isNotNull()
        & (F.size("terms") > 0)
        & F.forall("terms", lambda x: x.isNotNull())
        & F.col("text_only")
    )


def text_search_tasks(tasks: DataFrame) -> DataFrame:
    """Usable `task_text_search` tasks with their typed arguments.

    Patterns default to every app, the limit to 500 and case sensitivity to off.
    """
    extensions, filename = _arg("_ta", "extensions", "array<string>"), _arg("_ta", "filename", "string")
    return _search_tasks(tasks, "task_text_search", extensions.alias("extensions"), filename.alias("filename"))


def code_search_tasks(tasks: DataFrame) -> DataFrame:
    """Usable `task_code_scan` tasks with their typed arguments; defaults as for text search."""
    on = F.lit(True)
    return _search_tasks(
        tasks,
        "task_code_scan",
        _arg("_ta", "package_name", "string").alias("package_name"),
        F.coalesce(_arg("_ta", "with_inferred_developers", "boolean"), on).alias("with_dev"),
        F.coalesce(_arg("_ta", "with_class_name", "boolean"), on).alias("with_class"),
    )


def _path_holds(path: Column, part: Column) -> Column:
    """Whether a path holds `part`, in the task's case; an absent or empty part is in every path."""
    found = F.when(F.col("case_sensitive"), path.contains(part)).otherwise(F.lower(path).contains(F.lower(part)))
    return part.isNull() | (part == "") | found


def _with_question(tasks: DataFrame, *what: str) -> DataFrame:
    """`tasks` with question_id, the same for tasks that differ in their name and limit only."""
    return tasks.withColumn("question_id", F.sha2(F.to_json(F.struct("search_id", "patterns", *what)), 256))


def _asked(matches: DataFrame, tasks: DataFrame, *what: str) -> DataFrame:
    """Rows of `matches` (search_id, release) with each distinct question that selects their app."""
    questions = tasks.select("question_id", "search_id", "patterns", "case_sensitive", *what).dropDuplicates(["question_id"])
    return matches.join(questions, "search_id").where(selects_app(F.col("patterns"), F.col("app_id")))


def _hand_out(answers: DataFrame, tasks: DataFrame) -> DataFrame:
    """Give each task the answers to its question: the first `limit` releases in release-key order; all without a limit.

    `answers` has question_id, the release key and results. Only keys are sorted, to find the
    last release within each limit; results go to the tasks without being sorted or grouped.
    """
    key = F.struct(*RELEASE_KEY)
    limits = tasks.where("limit > 0").select("question_id", "limit").distinct()
    in_order = Window.partitionBy("question_id").orderBy("_last")
    ranked = answers.select("question_id", key.alias("_last")).join(limits.select("question_id").distinct(), "question_id", "left_semi")
    ranked = ranked.withColumn("limit", F.row_number().over(in_order).cast("long"))
    asked = tasks.select("question_id", "limit", "task_id").join(ranked.join(limits, ["question_id", "limit"]), ["question_id", "limit"], "left")
    # A question with fewer releases than the limit has no last one, and all of them count.
    asked = staged(asked.select("question_id", "task_id", "_last"), "asked")
    return answers.join(asked, "question_id").where(F.col("_last").isNull() | (key <= F.col("_last"))).drop("question_id", "_last")


def task_apps(apps: DataFrame, tasks: DataFrame) -> DataFrame:
    """(task_id, app_id) for every app a task's shell-style patterns select.

    Exact names join on equality. Wildcard patterns are tested against the distinct
    app list with a broadcast regex join; when a batch holds more patterns than one
    broadcast should carry, they are split by hash into chunks of bounded size and
    each chunk is joined on its own, so every pattern is tested and none is dropped.
    """
    pats = tasks.select("task_id", F.explode("patterns").alias("pattern"))
    wild_cond = F.col("pattern").contains("*") | F.col("pattern").contains("?")
    exact = pats.where(~wild_cond).join(apps, F.col("pattern") == F.col("app_id")).select("task_id", "app_id")
    wild = pats.where(wild_cond).distinct().withColumn("_rx", glob_regex(F.col("pattern")))
    n_wild = wild.count()
    n_chunks = max(1, -(-n_wild // WILDCARD_PATTERNS_PER_BROADCAST))
    if n_chunks > 1:
        wild = wild.withColumn("_chunk", F.pmod(F.xxhash64("task_id", "pattern"), F.lit(n_chunks)))
    out = exact
    for c in range(n_chunks):
        part = wild.where(F.col("_chunk") == c) if n_chunks > 1 else wild
        out = out.unionByName(
            apps.join(F.broadcast(part), F.regexp_like(F.col("app_id"), F.col("_rx"))).select("task_id", "app_id")
        )
    return out.distinct()


def batch_text_search(app_files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Run many text-search tasks at once: per task and release, the sorted `paths` of matches.

    Files and searches meet through the n-gram index. The matches of a search are gathered
    by release once, and every task that asks for the same terms selects from them.
    """
    tasks = _with_question(with_search(tasks), "extensions", "filename")
    texts = app_files.where(F.col("content_mode") == "text").select(
        *RELEASE_KEY, "relative_path", "extension", "file_sha256", "content_text"
    )
    found = matching_files(texts, tasks).withColumn("file", F.struct("relative_path", "extension"))
    matches = staged(found.groupBy("search_id", *RELEASE_KEY).agg(sorted_set("file", "files")), "matches")
    lowered = F.transform("extensions", lambda e: F.lower(e))

    def chosen(file: Column) -> Column:
        ext_ok = F.col("extensions").isNull() | (F.size("extensions") == 0) | F.array_contains(lowered, F.lower(file["extension"]))
        return ext_ok & _path_holds(file["relative_path"], F.col("filename"))

    paths = F.array_distinct(F.transform(F.filter("files", chosen), lambda file: file["relative_path"]))
    answers = _asked(matches, tasks, "extensions", "filename").select("question_id", *RELEASE_KEY, paths.alias("paths"))
    return _hand_out(answers.where(F.size("paths") > 0), tasks).select("task_id", *RELEASE_KEY, "paths")


def batch_code_scan(app_files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Run many code-scan tasks at once: per task and release, `lines`, `inferred_developers`, `classes`.

    Lines and classes are parallel and ordered by path and line; developers and classes are
    null for tasks that switch them off. As in `batch_text_search`, tasks select from the
    hits of their search, which are gathered by release once.
    """
    what = ("package_name", "with_dev", "with_class")
    tasks = _with_question(with_search(tasks), *what)
    code = filter_smali(app_files).select(*RELEASE_KEY, "relative_path", "file_sha256", "content_text")
    lines = F.transform(F.split("content_text", "\n"), lambda line, at: F.struct(at.alias("line_no"), line.alias("line")))
    hit = F.explode(F.filter(lines, lambda s: holds_all(s["line"])))
    found = matching_files(code, tasks).select("search_id", *RELEASE_KEY, "relative_path", hit.alias("hit"))
    hits = found.select(
        "search_id", *RELEASE_KEY, "relative_path", "hit.line_no", "hit.line",
        class_name().alias("class_name"), inferred_developer().alias("developer"),
    )
    gathered = hits.groupBy("search_id", *RELEASE_KEY).agg(ordered_hits(["relative_path", "line_no"], ["line", "class_name", "developer"]))
    matches = staged(gathered, "matches")
    package = F.translate("package_name", ".", "/")
    in_package = F.filter("_hits", lambda h: _path_holds(h["relative_path"], package))
    answers = _asked(matches, tasks, *what).withColumn("_hits", in_package).where(F.size("_hits") > 0)
    developers = F.array_sort(F.array_distinct(F.array_compact(project("_hits", "developer"))))
    answers = answers.select(
        "question_id",
        *RELEASE_KEY,
        project("_hits", "line", "lines"),
        F.when(F.col("with_dev"), developers).alias("inferred_developers"),
        F.when(F.col("with_class"), project("_hits", "class_name", "classes")).alias("classes"),
    )
    return _hand_out(answers, tasks).select("task_id", *RELEASE_KEY, "lines", "inferred_developers", "classes")


# ------------------------------------------------------------- cross-check SQL

VALIDATE_WORKER_TASKS_SQL = """
WITH t AS (SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY task_id) AS _r FROM worker_tasks)
           WHERE _r = 1),
p AS (SELECT *, CASE WHEN json_valid(arguments) AND json_type(arguments) = 'OBJECT' THEN json_keys(arguments) END AS k
      FROM t),
s AS (SELECT *,
             CASE WHEN action NOT IN ('analyse_apks', 'convert_and_move_apk', 'retrieve_apk', 'query_googleplay')
                       THEN 'unsupported_action'
                  WHEN k IS NULL THEN 'invalid_arguments'
                  WHEN action = 'analyse_apks' AND NOT (list_contains(k, 'task_name') AND list_contains(k, 'task_arguments'))
                       THEN 'missing_parameters'
                  WHEN action = 'convert_and_move_apk' AND NOT list_contains(k, 'apk_filename') THEN 'missing_parameters'
                  WHEN action = 'retrieve_apk' AND NOT list_contains(k, 'appid') THEN 'missing_parameters'
                  WHEN action = 'query_googleplay'
                       AND NOT (list_contains(k, 'query_method') AND list_contains(k, 'query_json_string'))
                       THEN 'missing_parameters'
                  ELSE 'accepted' END AS status
      FROM p)
SELECT task_id, action, priority, status,
       CASE WHEN status <> 'accepted' THEN NULL
            WHEN action = 'query_googleplay'
                 THEN CAST(json_merge_patch(arguments, '{"automatic_apk_retrieval": null}') AS VARCHAR)
            ELSE arguments END AS clean_arguments
FROM s
"""
