"""Gaps in sensing that whole days hide: hours without data and location attempts without a fix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.functions.timeconv import local_day, local_wallclock
from sensecov.operators.report import Overview

# Clock hours 8 to 17: daytime is from 08:00 up to 18:00 local time.
FIRST_DAYTIME_HOUR, LAST_DAYTIME_HOUR = 8, 17


def hourly_coverage(calendar: DataFrame, records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per account and study day, the local clock hours with core sensing and the number of daytime hours without.

    Days without any record stay, with an empty list. The hour that autumn repeats is one hour.
    """
    local = local_wallclock(F.col("ts"), cfg.tz)
    hours = (
        records.select("user_id", F.to_date(local).alias("day"), F.hour(local).alias("hour"))
        .groupBy("user_id", "day")
        .agg(F.sort_array(F.collect_set("hour")).alias("hours"))
    )
    daytime = F.sequence(F.lit(FIRST_DAYTIME_HOUR), F.lit(LAST_DAYTIME_HOUR))
    return (
        calendar.join(hours, ["user_id", "day"], "left")
        .withColumn("hours", F.coalesce("hours", F.array().cast("array<int>")))
        .select(
            "user_id",
            "day",
            "day_index",
            "hours",
            F.size("hours").alias("hours_ps"),
            F.size(F.array_except(daytime, "hours")).alias("hr_no_ps"),
        )
    )


def location_ping_gaps(
    pings: DataFrame, fixes: DataFrame, cfg: StudyConfig = DEFAULT, allowed_minutes: int = 10
) -> DataFrame:
    """Per account and local day, the attempts to get a location fix that none followed in the allowed time.

    Time is cut into blocks as long as the allowed time. A fix in time lies in
    the attempt's own block or the next: it exists if the last fix of the own
    block is not before the attempt, or the first fix of the next block is not
    too late. So two numbers per account and block replace a range join.
    """
    span = allowed_minutes * 60 * 1_000_000

    def blocks(df: DataFrame) -> DataFrame:
        us = F.unix_micros("timestamp")
        timed = df.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        return timed.select("user_id", "timestamp", us.alias("us"), F.floor(us / span).alias("block"))

    located = fixes.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    per_block = blocks(located).groupBy("user_id", "block").agg(F.min("us").alias("first"), F.max("us").alias("last"))
    own = per_block.select("user_id", "block", F.col("last").alias("last_in_own"))
    following = per_block.select("user_id", (F.col("block") - 1).alias("block"), F.col("first").alias("first_in_next"))
    attempts = blocks(pings).distinct().join(own, ["user_id", "block"], "left").join(following, ["user_id", "block"], "left")
    fixed = F.coalesce(F.col("last_in_own") >= F.col("us"), F.lit(False)) | F.coalesce(
        F.col("first_in_next") <= F.col("us") + span, F.lit(False)
    )
    hour = F.hour(local_wallclock(F.col("timestamp"), cfg.tz))
    return attempts.groupBy("user_id", local_day(F.col("timestamp"), cfg.tz).alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~fixed).alias("no_fix"),
        F.count_if(~fixed & hour.between(FIRST_DAYTIME_HOUR, LAST_DAYTIME_HOUR)).alias("missing_gps_pings"),
    )


def participant_gap_report(people: DataFrame, ov: Overview, hourly: DataFrame, ping_gaps: DataFrame) -> DataFrame:
    """Per person, the daytime study hours without sensing and the daytime location attempts without a fix.

    An hour missing on two accounts counts twice. Null where no account has
    started, or where no location attempt was made during the study.
    """
    days = ov.accounts.join(hourly, "user_id")
    # Study periods of one account may overlap; its attempts of a day count once.
    tried = days.select("part_code_harm", "user_id", "day").distinct().join(ping_gaps, ["user_id", "day"])
    tried = tried.groupBy("part_code_harm").agg(F.sum("missing_gps_pings").alias("missing_gps_pings"))
    hours_of_day = LAST_DAYTIME_HOUR - FIRST_DAYTIME_HOUR + 1
    sums = days.groupBy("part_code_harm").agg(
        F.sum("hr_no_ps").alias("hr_no_ps"),
        F.round(F.sum("hr_no_ps") * 100 / (hours_of_day * F.count(F.lit(1))), 2).alias("hr_no_ps_pct"),
    )
    return people.select("part_code_harm").join(sums, "part_code_harm", "left").join(tried, "part_code_harm", "left")


def survey_sensing_context(
    ov: Overview, ema: DataFrame, records: DataFrame, cfg: StudyConfig = DEFAULT, minutes: int = 60
) -> DataFrame:
    """Every answered survey with the number of core records of the person's phones in the time before it.

    Surveys and records meet on the person and a block of local time as long as
    the looked-back time, so a survey needs its own block and the one before.
    """
    surveys = (
        ema.filter(F.col("datestamp").isNotNull())
        .join(ov.codes, F.col("participantCode") == F.col("part_code"))
        .select("wave", "id", "part_code_harm", "datestamp")
        .distinct()
    )

    def micros(ntz: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)

    block_us = minutes * 60 * 1_000_000
    timed = surveys.withColumn("at", micros(F.col("datestamp")))
    own = F.floor(F.col("at") / block_us)
    looked_at = timed.select("wave", "id", "part_code_harm", "at", F.explode(F.array(own, own - 1)).alias("block"))
    local = micros(local_wallclock(F.col("ts"), cfg.tz))
    # Copies of a record at one time become one row before the join.
    seen = records.groupBy("user_id", "stream", local.alias("rec_at")).agg(F.sum("n").alias("n"))
    seen = seen.join(ov.accounts, "user_id").withColumn("block", F.floor(F.col("rec_at") / block_us))
    near = looked_at.join(seen, ["part_code_harm", "block"]).filter(
        (F.col("rec_at") > F.col("at") - block_us) & (F.col("rec_at") <= F.col("at"))
    )
    counts = near.groupBy("wave", "id").agg(
        *[F.sum(F.when(F.col("stream") == s, F.col("n"))).alias(s.lower()) for s in cfg.core_streams]
    )
    filled = [F.coalesce(s.lower(), F.lit(0)).cast("bigint").alias(s.lower()) for s in cfg.core_streams]
    return surveys.join(counts, ["wave", "id"], "left").select("wave", "id", "part_code_harm", "datestamp", *filled)
