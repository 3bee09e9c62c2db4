"""Result limits and the envelope in which callers receive an analysis result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droidsift.schema import RELEASE_KEY

DEFAULT_LIMIT = 500


def limit_releases(df: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The first `limit` releases by release key (nulls first); zero or less keeps all.

    Spark plans order-then-limit as a top-k (`TakeOrderedAndProject`): each partition
    keeps its own best `limit` rows, so no full sort happens.
    """
    if limit is None or limit <= 0:
        return df
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in RELEASE_KEY]).limit(limit)


def result_envelope(df: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """One row: `total` records kept, the `output_limit` given, `records` as a JSON array.

    Records keep release-key order and every column, nulls written as JSON null.
    With a positive limit the document is bounded by `limit` rows. A limit of zero or
    less keeps every release in one document; for large corpora write the records with
    `write_records` instead.
    """
    kept = limit_releases(df, limit)
    fields = df.columns
    order = [f"_k{i}" for i in range(len(RELEASE_KEY))]
    keyed = kept.select(
        *[F.col(c).alias(k) for c, k in zip(RELEASE_KEY, order)],
        F.struct(*[F.col(c) for c in fields]).alias("_rec"),
    )
    rows = F.array_sort(F.collect_list(F.struct(*order, "_rec")))
    return keyed.agg(rows.alias("_rows")).select(
        F.size("_rows").cast("int").alias("total"),
        F.lit(int(limit)).cast("int").alias("output_limit"),
        F.to_json(
            F.transform("_rows", lambda r: r["_rec"]), {"ignoreNullFields": "false"}
        ).alias("records"),
    )


def write_records(df: DataFrame, path: str, limit: int = 0) -> None:
    """Write result records as JSON lines, distributed, for results of any size."""
    limit_releases(df, limit).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
