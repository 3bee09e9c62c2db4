"""Intermediate tables and new data folders in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from droidsift.session import checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder path that nothing uses yet and that all executors can reach."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` as Parquet to a fresh shared folder and read it back.

    This cuts lineage, so a lost executor costs a read and not the work before it.
    """
    path = fresh_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
