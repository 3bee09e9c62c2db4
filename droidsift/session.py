"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the library; clusters supply their own session."""
    return (
        SparkSession.builder.master(master)
        .appName("droidsift")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the context's checkpoint folder or `spark.checkpoint.dir`. Where neither is
    set, a folder in the session's warehouse serves, which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()
