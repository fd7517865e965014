"""Times for log rows that a phone recorded while its clock was reset.

Rows of a file are numbered in the order of recording, so a row without a sound
time gets one on the straight line between the nearest sound rows around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.functions.timeconv import local_day, seconds_to_instant

# Rows of a file that are sorted together; a long file is spread over its blocks.
BLOCK_ROWS = 100_000


def repair_clocks(rows: DataFrame, cfg: StudyConfig = DEFAULT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every log row with its time, estimated where its own one can't be trusted.

    ``rows`` holds source_file, rowid, os and epoch_s. A time is trusted if it is
    a finite number from ``cfg.clock_floor_s`` on. With trusted rows on one side
    only, the nearest one's time is taken; with none in the file, it is null.

    Trusted rows pass straight through. Each block of a file is reduced to its
    outermost trusted rows, which tells the sound neighbours beyond its borders;
    only blocks that hold a row to estimate are then sorted.
    """
    own = F.col("epoch_s")
    trusted = own.isNotNull() & ~F.isnan(own) & (own >= cfg.clock_floor_s) & (own < float("inf"))
    rows = rows.select("source_file", "rowid", "os", "epoch_s", F.coalesce(trusted, F.lit(False)).alias("trusted"))
    rows = rows.withColumn("block", F.floor(F.col("rowid") / block_rows))
    sound = F.when(F.col("trusted"), F.struct(F.col("rowid").alias("at"), F.col("epoch_s").alias("s")))

    file_forward = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    file_backward = Window.partitionBy("source_file").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("source_file", "block")
        .agg(F.min(sound).alias("first"), F.max(sound).alias("last"), F.bool_or(~F.col("trusted")).alias("to_estimate"))
        .withColumn("last_before", F.last("last", ignorenulls=True).over(file_forward))
        .withColumn("first_after", F.last("first", ignorenulls=True).over(file_backward))
        .filter("to_estimate")
        .select("source_file", "block", "last_before", "first_after")
    )

    forward = Window.partitionBy("source_file", "block").orderBy("rowid")
    backward = Window.partitionBy("source_file", "block").orderBy(F.desc("rowid"))
    estimated = (
        rows.join(blocks, ["source_file", "block"])
        .withColumn("before", F.coalesce(F.last(sound, ignorenulls=True).over(forward), F.col("last_before")))
        .withColumn("after", F.coalesce(F.last(sound, ignorenulls=True).over(backward), F.col("first_after")))
        .filter(~F.col("trusted"))
    )
    before, after = F.col("before"), F.col("after")
    share = (F.col("rowid") - before["at"]) / (after["at"] - before["at"])
    on_line = before["s"] + (after["s"] - before["s"]) * share
    estimated = estimated.withColumn("epoch_s", F.coalesce(on_line, before["s"], after["s"]))
    both = rows.filter("trusted").drop("block").unionByName(estimated.select("source_file", "rowid", "os", "epoch_s", "trusted"))
    return both.select(
        "source_file",
        "rowid",
        "os",
        "epoch_s",
        (~F.col("trusted")).alias("estimated"),
        local_day(seconds_to_instant(own), cfg.tz).alias("day"),
    )
