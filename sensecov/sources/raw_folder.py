"""Checking the layout of a raw upload folder before an ingest.

An upload folder holds ``phone/<account>/`` log files, ``ema/*.csv`` survey
exports and ``mongo_export/*.csv`` coaching exports. The check lists names
only (through the cluster's file system) and reads no file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUBFOLDERS = ("phone", "ema", "mongo_export")


def _list(spark: SparkSession, path: str) -> list[str] | None:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    return [s.getPath().getName() for s in fs.listStatus(p)]


def check_raw_folder(spark: SparkSession, root: str, ema_files: int | None = None, export_files: int | None = None) -> dict[str, int]:
    """Raise ``ValueError`` unless ``root`` has the three subfolders (and, if given, the expected CSV counts).

    Returns the number of entries found per subfolder (accounts for ``phone``,
    CSV files for the others).
    """
    root = root.rstrip("/")
    found = {}
    for sub in SUBFOLDERS:
        names = _list(spark, f"{root}/{sub}")
        if names is None:
            raise ValueError(f"{root} has no {sub}/ folder")
        found[sub] = len(names) if sub == "phone" else sum(n.lower().endswith(".csv") for n in names)
    for sub, expected in (("ema", ema_files), ("mongo_export", export_files)):
        if expected is not None and found[sub] != expected:
            raise ValueError(f"{root}/{sub} holds {found[sub]} CSV files, expected {expected}")
    return found
