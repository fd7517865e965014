"""The study store: a folder of Parquet tables written by the ingest jobs.

Layout under the store root::

    tables/<TABLE>/batch_id=<n>/...   sensor tables, appended one batch at a time
    quarantine/batch_id=<n>/...        rejected log rows with a reason
    ledger/batch_id=<n>/...            one row per ingested log file
    exports/<name>/v=<version>/...     survey and coaching snapshots; the newest version is current
    erased/v=<version>/...             accounts and people whose rows are never stored again
    pending/batch_id=<n>/...           log files a batch reads, with the tables they lack
    staging/batch_id=<n>/os=<os>/...   routed log rows of a batch, read once per table

Appends are exactly-once for a single writer: a batch number is derived from
the ledger, every write of a batch overwrites only that batch's partition, and
the ledger is written last. A crashed batch is redone under the same number
and replaces its own partial output. Snapshots are never overwritten in
place: each load writes a new version folder and readers take the newest
complete one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensecov.operators.conform import empty_table


class StudyStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table_path(self, table: str) -> str:
        return self.path("tables", table)

    def read(self, *parts: str) -> DataFrame | None:
        """A stored table, or None when it was never written."""
        return self.spark.read.parquet(self.path(*parts)) if self._exists(*parts) else None

    def _exists(self, *parts: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(*parts))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def read_table(self, table: str) -> DataFrame:
        """A sensor table; one that was never written reads as empty, with its declared columns."""
        stored = self.read("tables", table)
        return empty_table(self.spark, table) if stored is None else stored

    def write_batch(self, df: DataFrame, batch_id: int, *parts: str, by: str | None = None) -> None:
        """Write ``df`` as partition ``batch_id`` of a table, replacing only that partition, also by no rows.

        ``by`` names a column whose values get a folder each within the batch.
        """
        writer = df.write.mode("overwrite")
        if by is not None:
            writer = writer.partitionBy(by)
        writer.parquet(self.path(*parts, f"batch_id={batch_id}"))

    def _versions(self, *parts: str) -> list[str]:
        jvm = self.spark._jvm
        base = jvm.org.apache.hadoop.fs.Path(self.path(*parts))
        fs = base.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return []
        names = []
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
        return sorted(names)

    def write_snapshot(self, df: DataFrame, *parts: str) -> str:
        """Write a new version of a snapshot table (exports are replaced, never appended).

        Versions sort by write time; the previous version stays on disk until
        an operator prunes it.
        """
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = self.path(*parts, version)
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_snapshot(self, *parts: str) -> DataFrame | None:
        """The newest complete version of a snapshot table, or None."""
        found = self._versions(*parts)
        return self.spark.read.parquet(self.path(*parts, found[-1])) if found else None

    def ledger(self) -> DataFrame | None:
        return self.read("ledger")

    def next_batch_id(self) -> int:
        ledger = self.ledger()
        if ledger is None:
            return 0
        last = ledger.agg(F.max("batch_id")).first()[0]
        return 0 if last is None else int(last) + 1
