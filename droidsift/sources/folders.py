"""Complete listings of folder trees, and the bytes of listed files, as distributed jobs.

Spark's own folder reader leaves out empty files and everything whose name, or a folder
above it, starts with `_` or a dot. These functions miss nothing. The tree is walked level
by level: each round deals the folders found so far over tasks that list them, so neither a
listing nor a file ever passes through the driver.

Folders are named by a path or a URI that PyArrow's file systems open, and all executors
must be able to reach them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droidsift.sources.staging import staged

# Work per task: folders listed, and bytes or files read.
FOLDERS_PER_TASK = 100
BYTES_PER_TASK = 128 << 20
FILES_PER_TASK = 20_000
# Bytes a task holds before it hands them on; a larger file goes alone.
BATCH_BYTES = 16 << 20

_ENTRIES = "path string, is_folder boolean, length long, modified_at timestamp"


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path on it."""
    system, path = fs.FileSystem.from_uri(root)
    return system, path.rstrip("/")


def tasks_for(amount: int, per_task: int) -> int:
    return max(1, -(-amount // per_task))


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file below `root`: path (relative to root), length, modified_at.

    A missing root is an error. Takes one job per level of folders.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = system.get_file_info(fs.FileSelector(f"{base}/{folder}" if folder else base))
                prefix = f"{folder}/" if folder else ""
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([prefix + entry.base_name for entry in found], pa.string()),
                        pa.array([entry.type == fs.FileType.Directory for entry in found], pa.bool_()),
                        pa.array([entry.size for entry in found], pa.int64()),
                        pa.array([entry.mtime for entry in found], pa.timestamp("us", tz="UTC")),
                    ],
                    ["path", "is_folder", "length", "modified_at"],
                )

    level, n_folders, files = spark.createDataFrame([("",)], "path string"), 1, None
    while n_folders:
        dealt = level.repartition(tasks_for(n_folders, FOLDERS_PER_TASK))
        entries = staged(dealt.mapInArrow(list_folders, _ENTRIES), "listing")
        found = entries.where("not is_folder").drop("is_folder")
        files = found if files is None else files.union(found)
        level = entries.where("is_folder").select("path")
        n_folders = level.count()
    return files


def with_content(files: DataFrame, root: str) -> DataFrame:
    """`files` (path, length and any other columns) with each file's bytes as `content`.

    A file that has disappeared since it was listed is an error.
    """
    n_files, n_bytes = files.agg(F.count("path"), F.coalesce(F.sum("length"), F.lit(0))).first()
    n_tasks = max(tasks_for(n_files, FILES_PER_TASK), tasks_for(n_bytes, BYTES_PER_TASK))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        for batch in batches:
            contents, first, size = [], 0, 0
            for at, path in enumerate(batch.column("path").to_pylist()):
                with system.open_input_stream(f"{base}/{path}", compression=None) as file:
                    contents.append(file.read())
                size += len(contents[-1])
                if size >= BATCH_BYTES or at == batch.num_rows - 1:
                    part = batch.slice(first, len(contents))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], [*part.schema.names, "content"])
                    contents, first, size = [], at + 1, 0

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in files.schema.fields)
    return files.repartition(n_tasks).mapInArrow(read, f"{columns}, content binary")
