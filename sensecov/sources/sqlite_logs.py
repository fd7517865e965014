"""Reading uploaded SQLite log files into the raw log tables.

Phones upload SQLite files: iOS as ``<account>_<epoch s>_mca.db`` with table
``events(event_time, event_id, event_data, device_id, user_id)``, Android as
``<epoch ms>_<account>.dbr`` with ``events(timestamp, data_type, data)``.
Spark lists the files (``binaryFile``); each task opens its files' bytes as
in-memory databases with the standard ``sqlite3`` module, so no file is copied
to the driver. Every file yields its rows in file order (``rowid`` from 1) or
one status row: ``no_events`` when it has no events table, ``unreadable``
when it is not a SQLite database.
"""

from __future__ import annotations

import re
import sqlite3
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The per-file reader runs in Python workers; ship this module's code with the
# task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_ROWS_SCHEMA = (
    "source_file string, rowid bigint, os string, epoch double, event_id int, data binary, "
    "device_id string, user_id string, status string"
)
IOS_COLUMNS = ("event_time", "event_id", "event_data", "device_id", "user_id")
ANDROID_COLUMNS = ("timestamp", "data_type", "data")


def _open(content: bytes) -> sqlite3.Connection:
    data = bytearray(content)
    if len(data) >= 20 and data[18:20] == b"\x02\x02":
        # WAL-mode header; the in-memory copy has no WAL file, so read it as a rollback journal database.
        data[18:20] = b"\x01\x01"
    con = sqlite3.connect(":memory:")
    con.deserialize(bytes(data))
    return con


def _as_bytes(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v.encode("utf-8")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return str(v).encode("utf-8")


def _file_rows(source_file: str, content: bytes) -> list[dict]:
    is_android = source_file.endswith(".dbr")
    os_name = "android" if is_android else "ios"
    status = {"source_file": source_file, "os": os_name}
    try:
        con = _open(content)
        tables = {r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type = 'table'")}
    except (sqlite3.DatabaseError, ValueError, OverflowError):
        return [{**status, "status": "unreadable"}]
    try:
        if "events" not in tables:
            return [{**status, "status": "no_events"}]
        cols = ANDROID_COLUMNS if is_android else IOS_COLUMNS
        out = []
        for i, row in enumerate(con.execute(f"SELECT {', '.join(cols)} FROM events ORDER BY rowid"), start=1):
            if is_android:
                epoch, eid, data = row
                device_id = user_id = None
            else:
                epoch, eid, data, device_id, user_id = row
            out.append(
                {
                    **status,
                    "rowid": i,
                    "epoch": None if epoch is None else float(epoch),
                    "event_id": None if eid is None else int(eid),
                    "data": _as_bytes(data),
                    "device_id": device_id,
                    "user_id": user_id,
                    "status": "ok",
                }
            )
        return out or [{**status, "status": "ok"}]
    except sqlite3.DatabaseError:
        return [{**status, "status": "unreadable"}]
    finally:
        con.close()


_ARROW_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("rowid", pa.int64()),
        ("os", pa.string()),
        ("epoch", pa.float64()),
        ("event_id", pa.int32()),
        ("data", pa.binary()),
        ("device_id", pa.string()),
        ("user_id", pa.string()),
        ("status", pa.string()),
    ]
)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("source_file").to_pylist()
        for i, source_file in enumerate(names):
            content = batch.column("content")[i].as_py()
            rows = _file_rows(source_file, content)
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


def _relative(root: str):
    return F.regexp_replace(F.col("path"), r"^.*?" + re.escape(root.rstrip("/")) + "/", "")


def list_log_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, source_file)`` of every log file below ``root``; file contents are not read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{db,dbr}")
        .load(root.rstrip("/"))
    )
    return files.select("path", _relative(root).alias("source_file"))


def read_sqlite_files(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Rows of the ``*.db`` / ``*.dbr`` files below ``root`` (recursively), with a status per file.

    ``source_file`` is the path below ``root`` (for example ``phone/<account>/<file>``).
    With ``paths``, only those files are opened.
    """
    reader = spark.read.format("binaryFile")
    if paths is None:
        files = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{db,dbr}").load(root.rstrip("/"))
    else:
        files = reader.load(paths) if paths else spark.createDataFrame([], "path string, content binary")
    return files.select(_relative(root).alias("source_file"), "content").mapInArrow(_read_files, FILE_ROWS_SCHEMA)


def ios_log_of(file_rows: DataFrame) -> DataFrame:
    """The iOS raw log table from file rows."""
    ok = file_rows.filter((F.col("os") == "ios") & F.col("rowid").isNotNull())
    return ok.select(
        "source_file",
        "rowid",
        F.col("epoch").alias("event_time"),
        "event_id",
        F.col("data").alias("event_data"),
        "device_id",
        "user_id",
    )


def android_log_of(file_rows: DataFrame) -> DataFrame:
    """The Android raw log table from file rows."""
    ok = file_rows.filter((F.col("os") == "android") & F.col("rowid").isNotNull())
    return ok.select("source_file", "rowid", F.col("epoch").alias("timestamp"), F.col("event_id").alias("data_type"), "data")


def file_statuses(file_rows: DataFrame) -> DataFrame:
    """One row per file: its OS, status and number of log rows."""
    return file_rows.groupBy("source_file", "os").agg(
        F.first("status").alias("status"), F.count("rowid").alias("rows")
    )


def load_sqlite_logs(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Read SQLite log files once and write ``ios_log``, ``android_log`` and ``file_status`` into a study folder.

    The file rows are written once (partitioned by OS) and the three tables are
    derived from that copy, so every uploaded file is opened a single time.
    Tables already present in ``folder`` are never replaced: the job fails
    instead. Returns the file statuses.
    """
    folder = folder.rstrip("/")
    staged = f"{folder}/_file_rows"
    read_sqlite_files(spark, root).write.mode("errorifexists").partitionBy("os").parquet(staged)
    rows = spark.read.parquet(staged)
    ios_log_of(rows).write.mode("errorifexists").parquet(f"{folder}/ios_log.parquet")
    android_log_of(rows).write.mode("errorifexists").parquet(f"{folder}/android_log.parquet")
    file_statuses(rows).write.mode("errorifexists").parquet(f"{folder}/file_status.parquet")
    return spark.read.parquet(f"{folder}/file_status.parquet")
