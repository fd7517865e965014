"""Reusing an intermediate result across several consumers of one plan."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def has_checkpoint_dir(spark: SparkSession) -> bool:
    try:
        return bool(spark.sparkContext.getCheckpointDir())
    except Exception:
        return False


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a checkpoint folder (``spark.checkpoint.dir``), the result is written
    there and lineage is cut, so a lost executor costs a re-read rather than a
    recomputation from the raw logs. Without one, it is persisted in memory and
    on disk, and lost blocks are recomputed from lineage.
    """
    if has_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
