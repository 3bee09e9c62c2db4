"""Corpora stored as one folder per app: `<root>/<app_id>/content_mode=<mode>/*.parquet`.

Such corpora grow by one write per package, from different tools, so the types of their
columns were inferred each time: a column without values may have any type or none. Files
are therefore read one by one and brought to the declared types.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from droidsift.operators.filters import filter_app_patterns
from droidsift.schema import APP_FILES, CORPUS_COLUMNS
from droidsift.sources.folders import BYTES_PER_TASK, list_tree, open_root, tasks_for
from droidsift.sources.staging import staged
from droidsift.sources.store import CorpusSchemaError, write_corpus

# Rows of a file handed on at once; one row holds a whole file of a package.
ROWS_PER_BATCH = 256
# Folders named in an error message.
NAMED_FOLDERS = 10

_DATA_FILE = r"(?s)^([^/_.][^/]*)/content_mode=(text|blob)/([^/_.][^/]*\.parquet)$"
_TYPES = {"version_code": pa.int64(), "content_blob": pa.binary()}


def folder_name(app_id: Column) -> Column:
    """An app's folder name: the app id, with characters percent-encoded that app ids don't
    properly have, and a leading dot or underscore, which would hide the folder."""
    safe = F.replace(F.url_encode(app_id), F.lit("+"), F.lit("%20"))
    first = F.substring(safe, 1, 1)
    return (
        F.when(first == ".", F.concat(F.lit("%2E"), F.substring(safe, 2, 2**31 - 1)))
        .when(first == "_", F.concat(F.lit("%5F"), F.substring(safe, 2, 2**31 - 1)))
        .when(first == "", "%00")
        .otherwise(safe)
    )


def write_app_folders(rows: DataFrame, root: str) -> None:
    """Add corpus rows to the folders of their apps, partitioned by content_mode.

    Spark writes all files to a hidden folder below `root` first. Only when that is complete
    are they moved to the app folders, so a failed job adds nothing; files never replace
    others. A very large app is written by several tasks. Rows need an app_id.
    """
    spark = rows.sparkSession
    system, base = open_root(root)
    system.create_dir(base, recursive=True)
    hidden = f"_incoming-{spark.range(1).select(F.replace(F.uuid(), F.lit('-'))).first()[0]}"
    placed = rows.select(*CORPUS_COLUMNS, folder_name(F.col("app_id")).alias("app_folder"))
    keys = ["app_folder", "content_mode", "apk_sha256", "relative_path"]
    placed.repartitionByRange(*keys).sortWithinPartitions(*keys).write.partitionBy("app_folder", "content_mode").parquet(
        f"{root.rstrip('/')}/{hidden}"
    )

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                app, mode, name = path.split("/")
                target = f"{base}/{unquote(app.removeprefix('app_folder='))}/{mode}"
                system.create_dir(target, recursive=True)
                # A task that runs again finds the files it has moved before at their target.
                if system.get_file_info(f"{base}/{hidden}/{path}").type == fs.FileType.File:
                    system.move(f"{base}/{hidden}/{path}", f"{target}/{name}")
            yield batch.select(["path"])

    written = list_tree(spark, f"{root.rstrip('/')}/{hidden}").where(F.col("path").rlike(r"^app_folder=.*/.*/[^/_.][^/]*\.parquet$"))
    written.select("path").repartition(tasks_for(written.count(), 100)).mapInArrow(move, "path string").count()
    system.delete_dir(f"{base}/{hidden}")


def _data_files(spark: SparkSession, root: str, patterns, content_mode: str | None) -> DataFrame:
    found = list_tree(spark, root).where(F.col("path").rlike(_DATA_FILE))
    files = found.select(
        "path",
        "length",
        F.coalesce(F.try_url_decode(F.regexp_extract("path", _DATA_FILE, 1)), F.regexp_extract("path", _DATA_FILE, 1)).alias("app_id"),
        F.regexp_extract("path", _DATA_FILE, 2).alias("content_mode"),
    )
    files = filter_app_patterns(files, patterns)
    return files if content_mode is None else files.where(F.col("content_mode") == content_mode)


def _row_groups(files: DataFrame, root: str) -> DataFrame:
    """(path, content_mode, row_group, n_bytes, missing) from the footers of data files."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        needed = [name for name in CORPUS_COLUMNS if name != "content_mode"]
        for batch in batches:
            rows = []
            for path, mode in zip(batch.column("path").to_pylist(), batch.column("content_mode").to_pylist(), strict=True):
                footer = pq.read_metadata(f"{base}/{path}", filesystem=system)
                missing = [name for name in needed if name not in footer.schema.to_arrow_schema().names]
                sizes = [footer.row_group(k).total_byte_size for k in range(footer.num_row_groups)]
                # A file without rows is listed as well, for the check of its columns.
                rows += [(path, mode, k, size, missing) for k, size in enumerate(sizes)] or [(path, mode, -1, 0, missing)]
            names = ["path", "content_mode", "row_group", "n_bytes", "missing"]
            types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    dealt = files.select("path", "content_mode").repartition(tasks_for(files.count(), 200))
    return dealt.mapInArrow(survey, "path string, content_mode string, row_group int, n_bytes long, missing array<string>")


def read_app_folders(spark: SparkSession, root: str, patterns=("*",), content_mode: str | None = None) -> DataFrame:
    """Corpus rows of the app folders below `root` whose names match any shell-style pattern.

    content_mode is the name of the subfolder, all other columns come from the files and get
    the declared types; a column without values is null whatever its type. App ids stay text.
    Folders whose names start with `_` or a dot are not app folders. An app folder with a
    file that lacks a corpus column is refused before anything is read.
    """
    groups = staged(_row_groups(_data_files(spark, root, patterns, content_mode), root), "row-groups")
    lacking = groups.where(F.size("missing") > 0).select(F.substring_index("path", "/", 1).alias("app"), "missing").distinct()
    refused = lacking.orderBy("app").limit(NAMED_FOLDERS).collect()
    if refused:
        raise CorpusSchemaError("app folders lack columns: " + "; ".join(f"{r.app}: {', '.join(r.missing)}" for r in refused))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        stored = [name for name in CORPUS_COLUMNS if name != "content_mode"]
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{base}/{row['path']}") as source:
                    file = pq.ParquetFile(source)
                    for part in file.iter_batches(ROWS_PER_BATCH, row_groups=[row["row_group"]], columns=stored):
                        columns = {name: declared(part.column(name), _TYPES.get(name, pa.string())) for name in stored}
                        columns["content_mode"] = pa.array([row["content_mode"]] * part.num_rows, pa.string())
                        yield pa.RecordBatch.from_arrays([columns[name] for name in CORPUS_COLUMNS], CORPUS_COLUMNS)

    filled = groups.where("row_group >= 0").select("path", "content_mode", "row_group", "n_bytes")
    n_groups, n_bytes = filled.agg(F.count("path"), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    n_tasks = max(tasks_for(n_bytes, BYTES_PER_TASK), tasks_for(n_groups, 200))
    return filled.repartition(n_tasks).mapInArrow(read, APP_FILES)


def declared(column: pa.Array, declared_type: pa.DataType) -> pa.Array:
    """`column` as the declared type; one without values may have had any type."""
    if column.null_count == len(column):
        return pa.nulls(len(column), declared_type)
    return column.cast(declared_type)


def import_app_folders(spark: SparkSession, root: str, corpus_path: str) -> None:
    """Add every row of the app folders below `root` to a shared corpus, partitioned by content_mode."""
    write_corpus(read_app_folders(spark, root), corpus_path, "append")
