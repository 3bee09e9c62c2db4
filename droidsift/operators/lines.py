"""Line relations: one row per `\\n`-separated line of a stored text file."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _carried(df: DataFrame, drop=("content_text", "content_blob")) -> list[str]:
    return [c for c in df.columns if c not in drop]


def explode_lines(df: DataFrame) -> DataFrame:
    """Every line of `content_text`, numbered from 0; empty lines are kept.

    `content_text` and `content_blob` are not carried. Rows without text give nothing.
    """
    keep = _carried(df)
    return df.where(F.col("content_text").isNotNull()).select(
        *keep,
        F.posexplode(F.split(F.col("content_text"), "\n")).alias("line_no", "line"),
    )


def matching_lines(
    df: DataFrame, predicate: Callable[[Column], Column], with_lower: bool = False
) -> DataFrame:
    """Lines for which `predicate(line)` holds, numbered as in `explode_lines`.

    The predicate is applied to the split array before exploding, so only matching lines
    ever become rows. This is the plan to use when hits are a small share of all lines.
    With `with_lower`, a `line_lower` column carries the lower-cased line, computed once
    per hit for later tests that would otherwise each lower-case it again.
    """
    keep = _carried(df)
    numbered = F.transform(
        F.split(F.col("content_text"), "\n"),
        lambda x, i: F.struct(i.alias("line_no"), x.alias("line")),
    )
    hits = F.filter(numbered, lambda s: predicate(s["line"]))
    if with_lower:
        hits = F.transform(
            hits, lambda s: F.struct(s["line_no"].alias("line_no"), s["line"].alias("line"), F.lower(s["line"]).alias("low"))
        )
    extra = [F.col("_hit.low").alias("line_lower")] if with_lower else []
    return (
        df.where(F.col("content_text").isNotNull())
        .select(*keep, F.explode(hits).alias("_hit"))
        .select(*keep, F.col("_hit.line_no").alias("line_no"), F.col("_hit.line").alias("line"), *extra)
    )
