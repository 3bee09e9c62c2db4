"""Per-release roll-ups.

Sets are sorted and hold no nulls. Parallel lists are collected as one struct per hit,
sorted by (relative_path, line_no) and projected, so a null class stays aligned with
its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from droidsift.schema import RELEASE_KEY


def group_by_release(df: DataFrame, *aggs: Column) -> DataFrame:
    """Group by (app_id, version_name, version_code, apk_sha256); a null is a value."""
    return df.groupBy(*RELEASE_KEY).agg(*aggs)


def sorted_set(col: str, alias: str | None = None) -> Column:
    return F.array_sort(F.collect_set(F.col(col))).alias(alias or col)


def row_count(alias: str = "count") -> Column:
    return F.count(F.lit(1)).alias(alias)


def ordered_hits(order_by: list[str], fields: list[str], alias: str = "_hits") -> Column:
    """Sorted list of hit structs; the sort keys come first so the struct order sorts."""
    cols = order_by + [f for f in fields if f not in order_by]
    return F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in cols]))).alias(alias)


def project(hits_col: str, field: str, alias: str | None = None) -> Column:
    """One field of every struct in a sorted hit list, nulls kept in place."""
    return F.transform(F.col(hits_col), lambda h: h[field]).alias(alias or field)
