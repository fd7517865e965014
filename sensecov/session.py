"""Session settings the jobs rely on, and the shared folder for job state."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job in this package assumes.

    JSON objects with a repeated key keep the last value, as common JSON
    parsers do, instead of failing the whole task. Tables with a folder per batch
    are written to a few folders at a time, instead of sorting all rows by batch first.
    """
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")
    return spark


def build_session(master: str | None = None, app_name: str = "sensecov", ui: bool = False) -> SparkSession:
    """A session with adaptive execution on and UTC as the session zone.

    Jobs never depend on the session zone for their results; UTC only makes
    printed instants read as UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "true" if ui else "false")
    )
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and staged tables.

    It is the cluster's ``spark.checkpoint.dir``; jobs that cut lineage or keep
    streaming progress put their state below it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, notebooks) may use a fresh local folder.
        path = tempfile.mkdtemp(prefix="sensecov-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path
