"""Tracker catalogues and permission levels from the JSON files that users hold.

Each file is one JSON document. It is read whole and strictly: text after the document,
numbers that JSON doesn't know, or values of another kind than expected refuse the file,
and no part of it is loaded. Catalogue entries keep their order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droidsift.operators.rules import rules_of_all_lists
from droidsift.schema import PERMISSION_LEVELS, TRACKER_RULES

RULE_TABLE = "kind string, list_name string, rule string, rule_ord int, value string"


def _refuse_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_document(content: bytes) -> object:
    """The value of a JSON document; anything else raises ValueError."""
    return json.loads(content.decode("utf-8-sig"), parse_constant=_refuse_constant)


def _texts(value: object) -> bool:
    return value is None or (isinstance(value, list) and all(item is None or isinstance(item, str) for item in value))


def catalogue_entries(document: object) -> list[tuple]:
    """(entry_ord, name, domain_names, class_signatures, source) of each catalogue entry."""
    if not isinstance(document, list):
        raise ValueError("a tracker catalogue is a list of entries")
    rows = []
    for at, entry in enumerate(document):
        if not isinstance(entry, dict) or not isinstance(entry.get("name"), str) or not isinstance(entry.get("source"), str):
            raise ValueError(f"catalogue entry {at} has no name and source")
        lists = entry.get("domain_names"), entry.get("class_signatures")
        if not all(_texts(value) for value in lists):
            raise ValueError(f"catalogue entry {at} has rules that are not lists of text")
        rows.append((at, entry["name"], *lists, entry["source"]))
    return rows


def level_entries(document: object) -> list[tuple]:
    """(permission, protection_level) of each member of the levels object."""
    if not isinstance(document, dict) or not all(isinstance(level, str) for level in document.values()):
        raise ValueError("permission levels are an object from permission to level")
    return list(document.items())


def _read_document(spark: SparkSession, path: str, entries: Callable[[object], list[tuple]], schema) -> DataFrame:
    arrow = pa.schema([(field.name, _ARROW[field.dataType.simpleString()]) for field in schema.fields])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content").to_pylist():
                try:
                    rows = entries(parse_document(content))
                except (ValueError, RecursionError) as error:
                    raise ValueError(f"{path} is refused: {error}") from error
                yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row, strict=True)) for row in rows], arrow)

    # Spark's reader leaves out empty files, which aren't JSON either.
    file = spark.read.format("binaryFile").load(path)
    if file.select("path").count() != 1:
        raise ValueError(f"{path} is refused: it isn't one file with content")
    return file.select("content").mapInArrow(parse, schema)


_ARROW = {"int": pa.int32(), "string": pa.string(), "array<string>": pa.list_(pa.string())}


def read_tracker_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """A catalogue file as the table of tracker rules that the analyses take."""
    return _read_document(spark, path, catalogue_entries, TRACKER_RULES)


def read_permission_levels(spark: SparkSession, path: str) -> DataFrame:
    """A levels file as the table of permission levels that the analyses take."""
    return _read_document(spark, path, level_entries, PERMISSION_LEVELS)


def rule_table(catalogue: DataFrame, levels: DataFrame) -> DataFrame:
    """All rules in one table: kind, list_name, rule, rule_ord, value.

    Kind `domain` and `class` rules have their list, their place in it and the tracker that
    names them first as value; kind `permission` has the protection level as value.
    """
    none = F.lit(None)
    return rules_of_all_lists(catalogue).union(
        levels.select(F.lit("permission"), none.cast("string"), "permission", none.cast("int"), "protection_level")
    )


def trackers_of(rules: DataFrame) -> DataFrame:
    """The tracker rules in a table made by `rule_table`, in the form that the tracker scans take."""

    def of_kind(kind: str):
        return F.when(F.col("kind") == kind, F.array("rule"))

    return rules.where(F.col("kind").isin("domain", "class")).select(
        F.col("rule_ord").alias("entry_ord"),
        F.col("value").alias("name"),
        of_kind("domain").alias("domain_names"),
        of_kind("class").alias("class_signatures"),
        F.col("list_name").alias("source"),
    )


def permission_levels_of(rules: DataFrame) -> DataFrame:
    """The permission levels in a table made by `rule_table`."""
    return rules.where("kind = 'permission'").select(F.col("rule").alias("permission"), F.col("value").alias("protection_level"))
