"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from droidsift.session import checkpoint_dir


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` as Parquet to a fresh folder all executors share, and read it back.

    This cuts lineage, so a lost executor costs a read and not the work before it. The
    folder stays until the checkpoint folder's own retention removes it, because the
    returned frame and what is built on it read it lazily.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
