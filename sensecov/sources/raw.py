"""Raw study inputs in a folder of Parquet tables, and the unified log envelope.

A study folder holds ``ios_log`` and ``android_log`` (one row per row of each
uploaded SQLite log file), the survey exports ``ema_wave1`` and ``ema_wave2``,
the coaching exports ``participant``, ``participant_variable`` and
``dialog_message``, and ``ingest_history`` (state of an earlier ingest run).
Later app versions add ``ios_call_log`` and ``android_usage_log``, laid out like
the two logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensecov.functions.payloads import android_account

RAW_TABLES = (
    "ios_log",
    "android_log",
    "ema_wave1",
    "ema_wave2",
    "participant",
    "participant_variable",
    "dialog_message",
    "ingest_history",
)

# Logs of later app versions, laid out like the two logs; a study may lack them.
LATER_LOGS = ("ios_call_log", "android_usage_log")

# Column layout of the two raw logs (one row per row of an uploaded SQLite log file).
IOS_LOG_SCHEMA = (
    "source_file string, rowid bigint, event_time double, event_id int, event_data binary, device_id string, user_id string"
)
ANDROID_LOG_SCHEMA = "source_file string, rowid bigint, timestamp double, data_type int, data binary"

ENVELOPE_SCHEMA = (
    "source_file string, row_idx bigint, os string, user_id string, device_id string, "
    "event_id int, epoch_s double, data binary"
)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of a study folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class StudyInputs:
    """The raw tables of one study folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES or name in LATER_LOGS:
            return read_raw(self.spark, self.folder, name)
        raise AttributeError(name)


def ios_envelope(ios_log: DataFrame) -> DataFrame:
    return ios_log.select(
        "source_file",
        F.col("rowid").cast("bigint").alias("row_idx"),
        F.lit("ios").alias("os"),
        "user_id",
        "device_id",
        F.col("event_id").cast("int").alias("event_id"),
        F.col("event_time").cast("double").alias("epoch_s"),
        F.col("event_data").cast("binary").alias("data"),
    )


def android_envelope(android_log: DataFrame) -> DataFrame:
    return android_log.select(
        "source_file",
        F.col("rowid").cast("bigint").alias("row_idx"),
        F.lit("android").alias("os"),
        android_account(F.col("source_file")).alias("user_id"),
        F.lit(None).cast("string").alias("device_id"),
        F.col("data_type").cast("int").alias("event_id"),
        F.col("timestamp").cast("double").alias("epoch_s"),
        F.col("data").cast("binary").alias("data"),
    )


def phone_envelope(ios_log: DataFrame | None, android_log: DataFrame | None) -> DataFrame:
    """Both log layouts as one envelope table; event ids keep their OS meaning."""
    parts = []
    if ios_log is not None:
        parts.append(ios_envelope(ios_log))
    if android_log is not None:
        parts.append(android_envelope(android_log))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
