"""The six corpus analyses, each as a hits layer and a per-release roll-up.

Hits have one row per match and carry the path and line number, so they scale and
compose. Roll-ups group hits by the release key and return sorted sets and parallel
lists. Every plan is built from built-in expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.functions.paths import CLASS_NAME_SQL, DEVELOPER_SQL, SEGMENTS_SQL, class_name, inferred_developer
from droidsift.functions.text import (
    BARE_SCHEMES,
    UNIDENTIFIED_LEVEL,
    contains_all,
    first_url,
    is_permission_line,
    is_url_literal_line,
    is_valid_host,
    permission_name,
    url_host,
)
from droidsift.operators.aggregates import group_by_release, ordered_hits, project, sorted_set
from droidsift.operators.filters import (
    filter_extension,
    filter_manifest,
    filter_package,
    filter_path,
    filter_smali,
    filter_text,
    filter_text_rows,
)
from droidsift.operators.lines import matching_lines
from droidsift.operators.rules import (
    NOT_DETECTED,
    class_gate,
    class_rules,
    collect_rules,
    domain_gate,
    domain_rules,
    first_match,
)
from droidsift.schema import RELEASE_KEY

HIT_ORDER = ["relative_path", "line_no"]


# ---------------------------------------------------------------- permissions


def permission_hits(app_files: DataFrame, permission_levels: DataFrame) -> DataFrame:
    """One row per root-manifest line naming a permission, with its protection level.

    Lines are numbered from 0. Unknown or unparsable names get `unidentified`.
    """
    manifests = filter_manifest(filter_text_rows(app_files)).select(*RELEASE_KEY, "content_text")
    lines = matching_lines(manifests, is_permission_line)
    hits = lines.withColumn("permission", permission_name("line"))
    levels = permission_levels.select("permission", "protection_level")
    return hits.join(levels, "permission", "left").select(
        *RELEASE_KEY,
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        "permission",
        F.coalesce(F.col("protection_level"), F.lit(UNIDENTIFIED_LEVEL)).alias("protection_level"),
    )


def permission_scan(app_files: DataFrame, permission_levels: DataFrame) -> DataFrame:
    """Per release: `permissions` and `protection_levels`, parallel, in line order."""
    hits = permission_hits(app_files, permission_levels)
    return group_by_release(
        hits, ordered_hits(["line_no"], ["permission", "protection_level"])
    ).select(
        *RELEASE_KEY,
        project("_hits", "permission", "permissions"),
        project("_hits", "protection_level", "protection_levels"),
    )


# ----------------------------------------------------------------------- URLs


def _code_literal_files(app_files: DataFrame) -> DataFrame:
    """Smali text rows holding a string literal and the text `http`.

    Every line the URL and domain analyses keep contains both, so files without them
    are dropped before their text is split into lines.
    """
    return (
        filter_smali(app_files)
        .where(F.col("content_text").contains("const-string") & F.col("content_text").contains("http"))
        .select(*RELEASE_KEY, "relative_path", "content_text")
    )


def url_hits(app_files: DataFrame) -> DataFrame:
    """One row per smali string-literal line holding a valid http(s) URL."""
    lines = matching_lines(_code_literal_files(app_files), is_url_literal_line)
    return (
        lines.withColumn("url", first_url("line"))
        .withColumn("domain", url_host("url"))
        .where(~F.col("url").isin(BARE_SCHEMES) & is_valid_host("domain"))
        .select(
            *RELEASE_KEY,
            "relative_path",
            F.col("line_no").cast("int").alias("line_no"),
            class_name().alias("class_name"),
            "line",
            "url",
            "domain",
        )
    )


def url_extraction(app_files: DataFrame) -> DataFrame:
    """Per release: sorted `urls` and `domains`; `classes` and `lines` parallel."""
    hits = url_hits(app_files)
    return group_by_release(
        hits,
        sorted_set("url", "urls"),
        sorted_set("domain", "domains"),
        ordered_hits(HIT_ORDER, ["line", "class_name"]),
    ).select(
        *RELEASE_KEY,
        "urls",
        "domains",
        project("_hits", "class_name", "classes"),
        project("_hits", "line", "lines"),
    )


# ------------------------------------------------------------------- trackers


def tracker_class_hits(app_files: DataFrame, tracker_rules: DataFrame, list_name: str = "main") -> DataFrame:
    """One row per smali text row whose class passes the class-signature gate.

    `matched_signature` is the first signature, in rule order, found in the lower-cased
    class name; it may differ from the signature that opened the gate.
    """
    rules = collect_rules(class_rules(tracker_rules, list_name))
    files = filter_smali(app_files).select(*RELEASE_KEY, "relative_path")
    if not rules:
        files = files.where(F.lit(False))
    named = files.withColumn("class_name", class_name())
    gated = named.where(class_gate(F.col("class_name"), rules))
    return gated.withColumn("_m", first_match("class_name", rules)).select(
        *RELEASE_KEY,
        "relative_path",
        "class_name",
        F.col("_m.rule").alias("matched_signature"),
        F.coalesce(F.col("_m.tracker"), F.lit(NOT_DETECTED)).alias("tracker"),
    )


def tracker_class_scan(app_files: DataFrame, tracker_rules: DataFrame, list_name: str = "main") -> DataFrame:
    """Per release: sorted distinct `trackers` found by class name, and the list name."""
    hits = tracker_class_hits(app_files, tracker_rules, list_name)
    return group_by_release(hits, sorted_set("tracker", "trackers")).withColumn(
        "tracker_list", F.lit(list_name)
    )


def tracker_domain_hits(app_files: DataFrame, tracker_rules: DataFrame, list_name: str = "main") -> DataFrame:
    """One row per smali literal line mentioning a dotted domain rule of the list."""
    rules = collect_rules(domain_rules(tracker_rules, list_name))
    files = _code_literal_files(app_files)
    if not rules:
        files = files.where(F.lit(False))

    def candidate(line):
        return line.contains("const-string") & line.contains("http")

    lines = matching_lines(files, candidate, with_lower=True).where(domain_gate("line_lower", rules, lowered=True))
    return lines.withColumn("_m", first_match("line_lower", rules, lowered=True)).select(
        *RELEASE_KEY,
        "relative_path",
        F.col("line_no").cast("int").alias("line_no"),
        class_name().alias("class_name"),
        "line",
        F.col("_m.rule").alias("matched_rule"),
        F.coalesce(F.col("_m.tracker"), F.lit(NOT_DETECTED)).alias("tracker"),
    )


def tracker_domain_scan(app_files: DataFrame, tracker_rules: DataFrame, list_name: str = "main") -> DataFrame:
    """Per release: parallel `classes` and `lines`, sorted `trackers` and matched `domains`."""
    hits = tracker_domain_hits(app_files, tracker_rules, list_name)
    return group_by_release(
        hits,
        ordered_hits(HIT_ORDER, ["line", "class_name"]),
        sorted_set("tracker", "trackers"),
        sorted_set("matched_rule", "domains"),
    ).select(
        *RELEASE_KEY,
        project("_hits", "class_name", "classes"),
        project("_hits", "line", "lines"),
        "trackers",
        "domains",
        F.lit(list_name).alias("tracker_list"),
    )


# --------------------------------------------------------------------- search


def text_search_files(
    app_files: DataFrame,
    terms,
    extensions=None,
    filename: str | None = None,
    case_sensitive: bool = False,
) -> DataFrame:
    """Text rows whose whole text holds every term; no terms, no rows."""
    df = filter_text_rows(app_files).select(*RELEASE_KEY, "relative_path", "extension", "content_text")
    terms = list(terms or [])
    if terms:
        df = filter_text(df, terms, case_sensitive)
    else:
        df = df.where(F.lit(False))
    df = filter_extension(df, extensions)
    if filename:
        df = filter_path(df, filename, case_sensitive)
    return df


def text_search(app_files: DataFrame, terms, extensions=None, filename=None, case_sensitive=False) -> DataFrame:
    """Per release: sorted distinct `paths` of text files holding every term."""
    files = text_search_files(app_files, terms, extensions, filename, case_sensitive)
    return group_by_release(files, sorted_set("relative_path", "paths"))


def code_scan_hits(
    app_files: DataFrame, terms, package_name: str | None = None, case_sensitive: bool = False
) -> DataFrame:
    """One row per smali line holding every term, with class name and developer."""
    terms = list(terms or [])
    df = filter_smali(app_files).select(*RELEASE_KEY, "relative_path", "extension", "content_text")
    if package_name:
        df = filter_package(df, package_name, case_sensitive)
    if terms:
        df = filter_text(df, terms, case_sensitive)
    else:
        df = df.where(F.lit(False))

    def holds_terms(line):
        return contains_all(line, terms, case_sensitive) if terms else F.lit(False)

    lines = matching_lines(df.drop("extension"), holds_terms)
    return lines.select(
        *RELEASE_KEY,
        "relative_path",
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        class_name().alias("class_name"),
        inferred_developer().alias("developer"),
    )


def code_scan(
    app_files: DataFrame,
    terms,
    package_name: str | None = None,
    with_inferred_developers: bool = True,
    with_class_name: bool = True,
    case_sensitive: bool = False,
) -> DataFrame:
    """Per release: `lines` holding every term, optional developers and parallel classes."""
    hits = code_scan_hits(app_files, terms, package_name, case_sensitive)
    aggs = [ordered_hits(HIT_ORDER, ["line", "class_name"])]
    if with_inferred_developers:
        aggs.append(sorted_set("developer", "inferred_developers"))
    out = [project("_hits", "line", "lines")]
    if with_inferred_developers:
        out.append(F.col("inferred_developers"))
    if with_class_name:
        out.append(project("_hits", "class_name", "classes"))
    return group_by_release(hits, *aggs).select(*RELEASE_KEY, *out)


# ------------------------------------------------------------- cross-check SQL
# DuckDB statements over the tables registered as views, stating what the plans above
# return. Used by the tests to cross-check the Spark plans.

_KEY = "app_id, version_name, version_code, apk_sha256"

_MANIFEST_LINES_SQL = f"""
m AS (SELECT {_KEY}, string_split(content_text, chr(10)) AS ls FROM app_files
      WHERE content_mode = 'text' AND relative_path = '/AndroidManifest.xml'),
l AS (SELECT {_KEY}, unnest(ls) AS line, unnest(generate_series(0, len(ls) - 1)) AS line_no FROM m)"""

PERMISSION_HITS_SQL = f"""
WITH {_MANIFEST_LINES_SQL},
h AS (SELECT *, regexp_extract(line, 'android:name="([a-zA-Z0-9_.]+)"', 1) AS permission FROM l
      WHERE contains(line, 'permission ') AND contains(line, ' android:name="'))
SELECT h.app_id, h.version_name, h.version_code, h.apk_sha256, CAST(h.line_no AS INTEGER) AS line_no,
       h.line, h.permission, coalesce(p.protection_level, 'unidentified') AS protection_level
FROM h LEFT JOIN permission_levels p ON p.permission = h.permission
"""

PERMISSION_SCAN_SQL = f"""
WITH hits AS ({PERMISSION_HITS_SQL})
SELECT {_KEY},
       list(permission ORDER BY line_no, permission, protection_level) AS permissions,
       list(protection_level ORDER BY line_no, permission, protection_level) AS protection_levels
FROM hits GROUP BY ALL
"""

_SMALI_LINES_SQL = f"""
f AS (SELECT {_KEY}, relative_path, string_split(content_text, chr(10)) AS ls FROM app_files
      WHERE content_mode = 'text' AND lower(extension) = 'smali' AND contains(content_text, 'const-string')),
l AS (SELECT {_KEY}, relative_path, unnest(ls) AS line, unnest(generate_series(0, len(ls) - 1)) AS line_no
      FROM f)"""

URL_HITS_SQL = f"""
WITH {_SMALI_LINES_SQL},
u AS (SELECT *, regexp_extract(line, '(https?):/[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]', 0) AS url
      FROM l WHERE contains(line, 'const-string') AND (contains(line, 'http://') OR contains(line, 'https://'))),
d AS (SELECT *, regexp_extract(url, '(https?)://([-a-zA-Z0-9+&@#%?=~_|!:,.;]+)/', 2) AS domain,
             {SEGMENTS_SQL} AS segs FROM u)
SELECT {_KEY}, relative_path, CAST(line_no AS INTEGER) AS line_no, {CLASS_NAME_SQL} AS class_name, line, url, domain
FROM d
WHERE url NOT IN ('', 'http://', 'https://')
  AND regexp_full_match(domain, '(?:[a-z0-9](?:[a-z0-9-]{{0,61}}[a-z0-9])?\\.)+[a-z0-9][a-z0-9-]{{0,61}}[a-z0-9]')
"""

URL_EXTRACTION_SQL = f"""
WITH hits AS ({URL_HITS_SQL})
SELECT {_KEY}, list_sort(list_distinct(list(url))) AS urls, list_sort(list_distinct(list(domain))) AS domains,
       list(class_name ORDER BY relative_path, line_no, line, class_name) AS classes,
       list(line ORDER BY relative_path, line_no, line, class_name) AS lines
FROM hits GROUP BY ALL
"""


def _rules_sql(array_column: str) -> str:
    return f"""
r AS (SELECT entry_ord, name, unnest({array_column}) AS rule,
             unnest(generate_series(0, len({array_column}) - 1)) AS pos
      FROM tracker_rules WHERE source = 'main' AND {array_column} IS NOT NULL),
r2 AS (SELECT rule, arg_min(name, entry_ord * 100000 + pos) AS tracker_name, min(entry_ord * 100000 + pos) AS k
       FROM r WHERE rule IS NOT NULL AND rule <> '' GROUP BY rule),
rules AS (SELECT rule, CAST(row_number() OVER (ORDER BY k) - 1 AS INTEGER) AS rule_ord, tracker_name,
                 (regexp_matches(rule, '[*\\\\?{{}}\\[\\]+^$=>!&]') OR contains(rule, '..')) AS is_regex
          FROM r2)"""


CLASS_RULES_SQL = f"WITH {_rules_sql('class_signatures')} SELECT rule, rule_ord, tracker_name, is_regex FROM rules"

DOMAIN_RULES_SQL = (
    f"WITH {_rules_sql('domain_names')} "
    "SELECT rule, rule_ord, tracker_name, is_regex, contains(rule, '.') AS in_gate FROM rules"
)

_MATCH_SQL = """CASE WHEN rules.is_regex
           THEN regexp_matches(lower(c.subject), replace(lower(rules.rule), '.', '\\.'))
           ELSE contains(lower(c.subject), lower(rules.rule)) END"""

TRACKER_CLASS_HITS_SQL = f"""
WITH {_rules_sql('class_signatures')},
gate AS (SELECT string_agg('^(' || replace(rule, '.', '\\.') || ')', '|' ORDER BY rule_ord) AS p FROM rules),
files AS (SELECT {_KEY}, relative_path, {SEGMENTS_SQL} AS segs FROM app_files
          WHERE content_mode = 'text' AND lower(extension) = 'smali'),
named AS (SELECT {_KEY}, relative_path, {CLASS_NAME_SQL} AS class_name FROM files),
c AS (SELECT row_number() OVER () AS cid, named.*, class_name AS subject FROM named, gate
      WHERE gate.p IS NOT NULL AND regexp_matches(class_name, gate.p)),
m AS (SELECT c.cid, arg_min(rules.rule, rules.rule_ord) AS rule, arg_min(rules.tracker_name, rules.rule_ord) AS tracker
      FROM c JOIN rules ON {_MATCH_SQL} GROUP BY c.cid)
SELECT c.app_id, c.version_name, c.version_code, c.apk_sha256, c.relative_path, c.class_name,
       m.rule AS matched_signature, coalesce(m.tracker, '(not detected for None)') AS tracker
FROM c LEFT JOIN m ON c.cid = m.cid
"""

TRACKER_CLASS_SCAN_SQL = f"""
WITH hits AS ({TRACKER_CLASS_HITS_SQL})
SELECT {_KEY}, list_sort(list_distinct(list(tracker))) AS trackers, 'main' AS tracker_list
FROM hits GROUP BY ALL
"""

TRACKER_DOMAIN_HITS_SQL = f"""
WITH {_rules_sql('domain_names')},
gate AS (SELECT string_agg('(' || replace(rule, '.', '\\.') || ')', '|' ORDER BY rule_ord) AS p
         FROM rules WHERE contains(rule, '.')),
{_SMALI_LINES_SQL},
c AS (SELECT row_number() OVER () AS cid, l.*, line AS subject, {SEGMENTS_SQL} AS segs FROM l, gate
      WHERE contains(line, 'const-string') AND contains(line, 'http')
        AND gate.p IS NOT NULL AND regexp_matches(lower(line), gate.p)),
m AS (SELECT c.cid, arg_min(rules.rule, rules.rule_ord) AS rule, arg_min(rules.tracker_name, rules.rule_ord) AS tracker
      FROM c JOIN rules ON {_MATCH_SQL} GROUP BY c.cid)
SELECT c.app_id, c.version_name, c.version_code, c.apk_sha256, c.relative_path, CAST(c.line_no AS INTEGER) AS line_no,
       {CLASS_NAME_SQL.replace('segs', 'c.segs')} AS class_name, c.line,
       m.rule AS matched_rule, coalesce(m.tracker, '(not detected for None)') AS tracker
FROM c LEFT JOIN m ON c.cid = m.cid
"""

TRACKER_DOMAIN_SCAN_SQL = f"""
WITH hits AS ({TRACKER_DOMAIN_HITS_SQL})
SELECT {_KEY},
       list(class_name ORDER BY relative_path, line_no, line, class_name) AS classes,
       list(line ORDER BY relative_path, line_no, line, class_name) AS lines,
       list_sort(list_distinct(list(tracker))) AS trackers,
       list_sort(list_distinct(list(matched_rule))) AS domains,
       'main' AS tracker_list
FROM hits GROUP BY ALL
"""

TEXT_SEARCH_SQL = f"""
SELECT {_KEY}, list_sort(list_distinct(list(relative_path))) AS paths FROM app_files
WHERE content_mode = 'text' AND contains(lower(content_text), 'endpoint') AND contains(lower(content_text), 'analytics_key')
GROUP BY ALL
"""

TEXT_SEARCH_FILTERED_SQL = f"""
SELECT {_KEY}, list_sort(list_distinct(list(relative_path))) AS paths FROM app_files
WHERE content_mode = 'text' AND contains(content_text, 'endpoint') AND lower(extension) IN ('json')
  AND contains(relative_path, 'config')
GROUP BY ALL
"""

_CODE_LINES_SQL = f"""
f AS (SELECT {_KEY}, relative_path, string_split(content_text, chr(10)) AS ls FROM app_files
      WHERE content_mode = 'text' AND lower(extension) = 'smali' AND {{file_cond}}),
l AS (SELECT {_KEY}, relative_path, unnest(ls) AS line, unnest(generate_series(0, len(ls) - 1)) AS line_no
      FROM f)"""

CODE_SCAN_HITS_SQL = f"""
WITH {_CODE_LINES_SQL.format(file_cond="contains(lower(content_text), 'getdeviceid')")},
h AS (SELECT *, {SEGMENTS_SQL} AS segs FROM l WHERE contains(lower(line), 'getdeviceid'))
SELECT {_KEY}, relative_path, CAST(line_no AS INTEGER) AS line_no, line, {CLASS_NAME_SQL} AS class_name,
       {DEVELOPER_SQL} AS developer
FROM h
"""

CODE_SCAN_SQL = f"""
WITH hits AS ({CODE_SCAN_HITS_SQL})
SELECT {_KEY}, list(line ORDER BY relative_path, line_no, line, class_name) AS lines,
       list_sort(list_distinct(list(developer))) AS inferred_developers,
       list(class_name ORDER BY relative_path, line_no, line, class_name) AS classes
FROM hits GROUP BY ALL
"""

CODE_SCAN_PACKAGE_SQL = f"""
WITH {_CODE_LINES_SQL.format(file_cond="contains(relative_path, 'quillbyte') AND contains(content_text, 'analytics_key')")},
h AS (SELECT *, {SEGMENTS_SQL} AS segs FROM l WHERE contains(line, 'analytics_key'))
SELECT {_KEY}, list(line ORDER BY relative_path, line_no, line) AS lines,
       list({CLASS_NAME_SQL} ORDER BY relative_path, line_no, line) AS classes
FROM h GROUP BY ALL
"""
