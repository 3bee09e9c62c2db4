"""Readers for the stored tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from droidsift.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a folder holding `<name>.parquet` tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` from `root` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
