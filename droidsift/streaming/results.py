"""Continuously updated results over streams of corpus rows and worker tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droidsift.plans.analyses import tracker_class_hits
from droidsift.plans.tasks import task_status
from droidsift.schema import APP_FILES, RELEASE_KEY, WORKER_TASKS


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream of new files, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_corpus_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, path, APP_FILES, max_files_per_trigger)


def read_task_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, path, WORKER_TASKS, max_files_per_trigger)


def start_tracker_class_scan(
    corpus_stream: DataFrame,
    tracker_rules: DataFrame,
    result_path: str,
    checkpoint: str,
    list_name: str = "main",
    available_now: bool = True,
):
    """Keep the per-release tracker-by-class result current as corpus rows arrive.

    Hits are found per row with the compiled rule expressions; the per-release tracker
    sets live in the checkpointed state store, so rows of one release may arrive in any
    batch. The query runs in update mode: each trigger writes only the releases whose
    set changed, into `result_path/batch=<id>` with overwrite, so a replayed trigger
    rewrites its own folder and nothing else. `read_tracker_results` gives the current
    result.
    """
    hits = tracker_class_hits(corpus_stream, tracker_rules, list_name)
    agg = hits.groupBy(*RELEASE_KEY).agg(F.collect_set("tracker").alias("_trackers"))
    root = result_path.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            *RELEASE_KEY, F.array_sort("_trackers").alias("trackers"), F.lit(list_name).alias("tracker_list")
        ).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    writer = agg.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_tracker_results(spark: SparkSession, result_path: str) -> DataFrame:
    """The current per-release tracker result: the latest written row of each release."""
    log = spark.read.parquet(result_path)
    latest = log.groupBy(*RELEASE_KEY).agg(
        F.max_by(F.struct("trackers", "tracker_list"), F.col("batch")).alias("_r")
    )
    return latest.select(*RELEASE_KEY, "_r.trackers", "_r.tracker_list")


def start_task_validation(task_stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True):
    """Validate tasks as they are assigned, emitting each task_id once.

    Redeliveries are removed with a stateful `dropDuplicates` on task_id and no
    watermark, so a task created days late is never dropped; the Parquet file sink
    commits each batch exactly once through its metadata log.
    """
    firsts = task_stream.dropDuplicates(["task_id"])
    out = task_status(firsts)
    writer = (
        out.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
