"""How many different networks and devices are near an account, from sketches that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.functions.timeconv import local_day

# Sketches of 2^12 registers: a standard error of 1.6 percent, and nearly none for small numbers.
LOG_REGISTERS = 12


def daily_sketches(wifi_scans: DataFrame, bluetooth: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One sketch of network addresses and one of device addresses per account and local day.

    Addresses compare without case. Days whose scans were all empty have empty sketches.
    """
    none = F.lit(None).cast("string")
    networks = wifi_scans.select("user_id", "timestamp", F.lower("bssid").alias("network"), none.alias("device"))
    devices = bluetooth.select("user_id", "timestamp", none.alias("network"), F.lower("bt_address").alias("device"))
    near = networks.unionByName(devices).filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return near.groupBy("user_id", local_day(F.col("timestamp"), cfg.tz).alias("day")).agg(
        *[F.hll_sketch_agg(c, LOG_REGISTERS).alias(f"{c}s") for c in ("network", "device")]
    )


def distinct_contacts(days: DataFrame) -> DataFrame:
    """Different networks and devices per account and day, and per week from Monday on.

    ``days`` comes from :func:`daily_sketches`. Weeks are merged from it, so an
    address that several days have seen counts once.
    """
    weeks = days.groupBy("user_id", F.trunc("day", "week").alias("first_day")).agg(
        *[F.hll_union_agg(c).alias(c) for c in ("networks", "devices")]
    )
    periods = days.withColumnRenamed("day", "first_day").withColumn("period", F.lit("day")).unionByName(weeks.withColumn("period", F.lit("week")))
    counts = [F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("double").alias(c) for c in ("networks", "devices")]
    return periods.select("user_id", "period", "first_day", *counts)
