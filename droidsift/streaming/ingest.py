"""Continuous ingest of decoded packages as their files land in the buffer folder.

The stream reads the buffer as files (`binaryFile`, or a listing table in Parquet) with
an explicit schema and handles each micro-batch in `foreachBatch`. What it remembers of a
package lies in one of a fixed number of buckets by package digest, so a batch reads the
buckets of its own packages and nothing else of the stream's history:

1. `staged`: the batch's files. The files of one package may arrive in several batches, so
   the receipt of every package in the batch is rebuilt from all of its staged files.
2. `stored`: the releases that the corpus held before the stream began.
3. `receipts`: the batch's receipts. The latest one of a package counts.
4. `ledger`: which files of a package became corpus rows in earlier batches. The batch's
   new rows are first written to `rows/batch_id=N` and then appended to the corpus.

Every step overwrites the folders of its own batch id only, so a batch replayed after a
failure rewrites the same outputs. A mark is left before rows are appended; a replayed batch
that finds it appends only what the corpus lacks. Progress lives in the checkpoint. While
the stream is in use, nothing else may write to its corpus.
"""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from droidsift.plans import ingest as plan
from droidsift.plans.analyses import url_hits
from droidsift.schema import APP_FILES, FILE_LISTING, INGEST_RECEIPT
from droidsift.sources.folders import open_root
from droidsift.sources.store import write_corpus


def read_listing_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "binaryFile",
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """A stream of listing rows (file_path, modified_at, length, content) from a folder.

    `binaryFile` reads the buffer itself (recursively); `parquet` reads listing tables
    dropped into the folder. With `archive_dir`, consumed input files are moved there
    after their batch commits.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if fmt == "binaryFile":
        raw = (
            reader.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .schema("path string, modificationTime timestamp, length long, content binary")
            .load(path)
        )
        return raw.select(
            F.col("path").alias("file_path"),
            F.col("modificationTime").alias("modified_at"),
            "length",
            "content",
        )
    return reader.format(fmt).schema(FILE_LISTING).load(path)


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _ddl(struct, extra: str = "") -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields)
    return cols + (", " + extra if extra else "")


def _exists(path: str) -> bool:
    system, place = open_root(path)
    return system.get_file_info(place).type != fs.FileType.NotFound


def _leave_mark(path: str) -> None:
    system, place = open_root(path)
    system.create_dir(place, recursive=True)


class PackageState:
    """A table of what is known per package, in buckets by package digest and folders by batch."""

    BUCKETS = 256

    def __init__(self, spark: SparkSession, root: str, columns: str):
        self.spark = spark
        self.root = root
        self.schema = f"{columns}, bucket int, batch_id int"

    @classmethod
    def bucket(cls) -> Column:
        return F.pmod(F.xxhash64("apk_sha256"), F.lit(cls.BUCKETS)).cast("int").alias("bucket")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, in place of those that an earlier attempt at the batch wrote."""
        placed = rows.select("*", self.bucket(), F.lit(batch_id).alias("batch_id"))
        writer = placed.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket", "batch_id").parquet(self.root)

    def read(self, buckets: list[int]) -> DataFrame:
        system, base = open_root(self.root)
        found = system.get_file_info([f"{base}/bucket={bucket}" for bucket in buckets])
        paths = [f"{self.root}/{entry.base_name}" for entry in found if entry.type == fs.FileType.Directory]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)

    def read_all(self) -> DataFrame:
        return _read_if_present(self.spark, self.root, self.schema)


class IngestStream:
    """Folder layout and batch handler of one continuous ingest."""

    def __init__(
        self,
        spark: SparkSession,
        corpus_path: str,
        work_dir: str,
        reports: DataFrame | None = None,
        buffer_root: str | None = None,
        hits_path: str | None = None,
    ):
        self.spark = spark
        self.corpus_path = corpus_path
        self.work = work_dir
        self.reports = reports
        self.buffer_root = buffer_root
        self.hits_path = hits_path
        files = "apk_sha256 string, relative_path string, length long, modified_at timestamp, content binary"
        self.staged = PackageState(spark, os.path.join(work_dir, "staged"), files)
        self.stored = PackageState(spark, os.path.join(work_dir, "stored"), "app_id string, apk_sha256 string")
        self.receipts = PackageState(spark, os.path.join(work_dir, "receipts"), _ddl(INGEST_RECEIPT))
        self.ledger = PackageState(spark, os.path.join(work_dir, "ledger"), "apk_sha256 string, relative_path string")
        self.rows = os.path.join(work_dir, "rows")
        self.appending = os.path.join(work_dir, "appending")
        self.checkpoint = os.path.join(work_dir, "checkpoint")

    # ---------------------------------------------------------------- reading

    def current_receipts(self) -> DataFrame:
        """One receipt per package: the one from the latest batch that touched it."""
        w = Window.partitionBy("apk_sha256").orderBy(F.col("batch_id").desc())
        latest = self.receipts.read_all().withColumn("_r", F.row_number().over(w)).where("_r = 1")
        return latest.drop("_r", "batch_id", "bucket")

    # --------------------------------------------------------------- handling

    def remember_stored(self) -> None:
        """Note, once, which releases the corpus holds before the stream adds any."""
        mark = os.path.join(self.stored.root, "_complete")
        if not _exists(mark):
            corpus = _read_if_present(self.spark, self.corpus_path, _ddl(APP_FILES))
            self.stored.write(corpus.select("app_id", "apk_sha256").distinct(), batch_id=-1)
            _leave_mark(mark)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        arrived = plan.package_files(batch, self.buffer_root)
        buckets = [row.bucket for row in arrived.select(PackageState.bucket()).distinct().collect()]
        if not buckets:
            return
        self.remember_stored()
        self.staged.write(arrived, batch_id)
        staged = self.staged.read(buckets)
        touched = staged.where(F.col("batch_id") == batch_id).select("apk_sha256").distinct()
        files = staged.join(touched, "apk_sha256", "left_semi").drop("bucket", "batch_id").dropDuplicates(["apk_sha256", "relative_path"])

        self.receipts.write(plan.receipts(files, self.stored.read(buckets), self.reports), batch_id)
        receipts = self.receipts.read(buckets).where(F.col("batch_id") == batch_id).drop("bucket", "batch_id")

        earlier = self.ledger.read(buckets).where(F.col("batch_id") < batch_id).select("apk_sha256", "relative_path")
        new_rows = plan.file_rows(files, receipts).join(earlier, ["apk_sha256", "relative_path"], "left_anti")
        new_rows.write.mode("overwrite").parquet(_batch_path(self.rows, batch_id))
        recorded = self.spark.read.schema(APP_FILES).parquet(_batch_path(self.rows, batch_id))
        self.ledger.write(recorded.select("apk_sha256", "relative_path"), batch_id)
        self._append(recorded, batch_id)
        if self.hits_path:
            url_hits(recorded).write.mode("overwrite").parquet(_batch_path(self.hits_path, batch_id))

    def _append(self, rows: DataFrame, batch_id: int) -> None:
        mark = _batch_path(self.appending, batch_id)
        if _exists(mark):
            corpus = _read_if_present(self.spark, self.corpus_path, _ddl(APP_FILES)).select("apk_sha256", "relative_path")
            rows = rows.join(corpus, ["apk_sha256", "relative_path"], "left_anti")
        _leave_mark(mark)
        write_corpus(rows, self.corpus_path, "append")

    # ---------------------------------------------------------------- running

    def start(self, listing_stream: DataFrame, available_now: bool = True, processing_time: str | None = None):
        writer = listing_stream.writeStream.foreachBatch(self.handle).option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


def url_hits_of(spark: SparkSession, hits_path: str) -> DataFrame:
    """URL hits recorded by an ingest stream, one set per batch, each row once."""
    schema = (
        "app_id string, version_name string, version_code bigint, apk_sha256 string, relative_path string, "
        "line_no int, class_name string, line string, url string, domain string, batch_id int"
    )
    return _read_if_present(spark, hits_path, schema).drop("batch_id")
