"""Daily use from counters that keep adding up: steps since a phone started, app time since midnight.

A day's use is the sum of what each reading adds to the one before. Readings are
compared within their day first; only the first and last one of each day then
meet across days. So an account with a long history is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.functions.timeconv import local_day


def _restarted(now: Column, before: Column) -> Column:
    """Whether the phone started anew between two step readings.

    Its counter fell, or it has been running for less time than lies between them.
    """
    passed_us = F.unix_micros(now["end_time"]) - F.unix_micros(before["end_time"])
    return (now["counter"] < before["counter"]) | (now["running_s"] * 1_000_000 < passed_us)


def _walked(now: Column, before: Column) -> Column:
    return now["counter"] - F.when(_restarted(now, before), F.lit(0)).otherwise(before["counter"])


def daily_steps(reports: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Steps and restarts per account and local day, from ``steps_since_boot`` and ``time_since_boot``.

    Reports that lack a counter are left out. Of an account's reports that end at
    the same time, the one with the greatest counters counts. A report adds the
    steps since the one before, even if reports between them were lost; behind a
    restart it adds its whole counter. An account's first report adds nothing.
    """
    day = ["user_id", "day"]
    readings = reports.filter(F.col("steps_since_boot").isNotNull() & F.col("time_since_boot").isNotNull()).select(
        "user_id",
        local_day(F.col("end_time"), cfg.tz).alias("day"),
        "end_time",
        F.struct(F.col("steps_since_boot").cast("bigint").alias("counter"), F.col("time_since_boot").alias("running_s")).alias("counters"),
    )
    # Dealt out by day once; the two groupings and the window all keep to it.
    readings = readings.repartition(*day).groupBy(*day, "end_time").agg(F.max("counters").alias("counters"))
    readings = readings.select(*day, F.struct("end_time", "counters.*").alias("now"))
    earlier = Window.partitionBy(*day).orderBy("now.end_time")
    now, before = F.col("now"), F.col("before")
    days = (
        readings.withColumn("before", F.lag("now").over(earlier))
        .groupBy(*day)
        .agg(
            F.sum(_walked(now, before)).alias("steps"),
            F.count_if(_restarted(now, before)).alias("restarts"),
            F.min("now").alias("first"),
            F.max("now").alias("last"),
        )
    )
    first, last_before = F.col("first"), F.col("last_before")
    return days.withColumn("last_before", F.lag("last").over(Window.partitionBy("user_id").orderBy("day"))).select(
        *day,
        (F.coalesce("steps", F.lit(0)) + F.coalesce(_walked(first, last_before), F.lit(0))).cast("bigint").alias("steps"),
        (F.col("restarts") + F.coalesce(_restarted(first, last_before), F.lit(False)).cast("int")).cast("bigint").alias("restarts"),
    )


def daily_app_time(snapshots: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Milliseconds each app was in the foreground per account and local day.

    ``snapshots`` holds user_id, taken_at, package_name and time_in_foreground, a
    counter that starts at local midnight and again when the phone restarts. A
    reading adds its increase over the one before on that day, or its whole value
    where that fell. Of readings at the same time the greatest counts. Readings
    without a name, a value or a time are left out.
    """
    app = ["user_id", "day", "package_name"]
    known = [F.col(c).isNotNull() for c in ("package_name", "time_in_foreground", "taken_at")]
    readings = (
        snapshots.filter(known[0] & known[1] & known[2])
        .select("user_id", local_day(F.col("taken_at"), cfg.tz).alias("day"), "package_name", "taken_at", "time_in_foreground")
        .repartition(*app)
        .groupBy(*app, "taken_at")
        .agg(F.max("time_in_foreground").alias("value"))
    )
    value = F.col("value")
    before = F.coalesce(F.lag("value").over(Window.partitionBy(*app).orderBy("taken_at")), F.lit(0))
    added = readings.withColumn("before", before)
    return added.groupBy(*app).agg(
        F.sum(F.when(value < F.col("before"), value).otherwise(value - F.col("before"))).cast("bigint").alias("foreground_ms")
    )
