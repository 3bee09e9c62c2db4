"""Column functions over package paths.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generic top-level domains after which the next path segment names the developer.
GENERIC_TLDS = ["com", "org", "net", "int", "edu", "gov", "mil"]

_DEVELOPER_PATTERN = "(?:^|/)(?:" + "|".join(GENERIC_TLDS) + ")/([^/]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_name(path="relative_path") -> Column:
    """Dotted class name of a disassembled code file.

    Splits on `/`, drops empty segments and the first one (`smali`, `smali_classes2`, ...),
    removes every `.smali` from the last segment (case-sensitive) and joins with dots.
    A file at the root gives null.
    """
    segs = F.filter(F.split(_col(path), "/"), lambda s: s != "")
    rest = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(1)))
    n = F.size(rest)
    last = F.replace(F.element_at(rest, -1), F.lit(".smali"), F.lit(""))
    joined = F.array_join(
        F.concat(F.slice(rest, 1, F.greatest(n - 1, F.lit(0))), F.array(last)), "."
    )
    return F.when(F.size(segs) > 1, joined)


def inferred_developer(path="relative_path") -> Column:
    """Segment after the first generic top-level domain segment of a path, else null.

    Only segments before the last are candidates, so `com/A.smali` gives `A.smali`.
    """
    p = _col(path)
    return F.when(p.rlike(_DEVELOPER_PATTERN), F.regexp_extract(p, _DEVELOPER_PATTERN, 1))


def path_filename(path="relative_path") -> Column:
    """Last `/` segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def path_extension(filename="filename") -> Column:
    """Text after the last dot of a file name, or the whole name when it has none."""
    return F.substring_index(_col(filename), ".", -1)


# DuckDB forms of the path functions, used by the cross-check SQL of the analyses.
# `segs` must name the non-empty `/` segments of relative_path.
SEGMENTS_SQL = "list_filter(string_split(relative_path, '/'), lambda s: s <> '')"
CLASS_NAME_SQL = (
    "CASE WHEN len(segs) > 1 THEN array_to_string(list_concat(segs[2:len(segs) - 1], "
    "[replace(segs[len(segs)], '.smali', '')]), '.') END"
)
DEVELOPER_SQL = (
    f"CASE WHEN regexp_matches(relative_path, '{_DEVELOPER_PATTERN}') "
    f"THEN regexp_extract(relative_path, '{_DEVELOPER_PATTERN}', 1) END"
)
