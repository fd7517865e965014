"""The analysis table of a study: behaviour and survey answers per participant and study day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.functions.timeconv import local_day
from sensecov.operators.report import Overview

EARTH_RADIUS_KM = 6371.0
ANSWERS = ("mood", "stress", "craving")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two points, given in degrees, on a sphere (haversine formula)."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((lat1, lat2), (lon1, lon2))]
    chord = half[0] * half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1] * half[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def daily_distance(fixes: DataFrame) -> DataFrame:
    """Kilometres between consecutive fixes per (user_id, day); 0 for a lone fix, no row without one."""
    points = fixes.select("user_id", "day", "timestamp", *[F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")]).dropna()
    in_order = Window.partitionBy("user_id", "day").orderBy("timestamp", "latitude", "longitude")
    before = [F.lag(c).over(in_order) for c in ("latitude", "longitude")]
    steps = points.select("user_id", "day", great_circle_km(*before, F.col("latitude"), F.col("longitude")).alias("km"))
    return steps.groupBy("user_id", "day").agg(F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"))


def behaviour_day_table(
    ov: Overview, calendar: DataFrame, ema: DataFrame, locations: DataFrame, bluetooth: DataFrame, wifi: DataFrame, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """One row per person and study day of their accounts.

    distance_km: way between the fixes of each account, added up. bt_devices, networks:
    different addresses that any account saw. These are null on days without a record.
    surveys, and the mean of each answer: surveys filled in on that day under one of the
    person's codes; a survey exported twice counts once.
    """
    person_day = ["part_code_harm", "day"]
    study_days = calendar.select("user_id", "day").distinct()
    table = ov.accounts.join(study_days, "user_id").select(*person_day).distinct()
    # An account's records count on every study day of its person, also one that only another account has.
    wanted = ov.accounts.join(table, "part_code_harm").select("user_id", "day").distinct()

    def on_study_days(records: DataFrame) -> DataFrame:
        return records.withColumn("day", local_day(F.col("timestamp"), cfg.tz)).join(wanted, ["user_id", "day"], "left_semi")

    def addresses(records: DataFrame, column: str, name: str) -> DataFrame:
        seen = on_study_days(records.select("user_id", "timestamp", column)).select("user_id", "day", column).distinct()
        return seen.join(ov.accounts, "user_id").groupBy(*person_day).agg(F.count_distinct(column).alias(name))

    distance = daily_distance(on_study_days(locations)).join(ov.accounts, "user_id").groupBy(*person_day).agg(F.sum("distance_km").alias("distance_km"))
    answered = ema.join(ov.codes, ema["participantCode"] == ov.codes["part_code"]).withColumn("day", F.to_date("datestamp")).where("day is not null")
    each = answered.groupBy(*person_day, "wave", "id").agg(*[F.max(c).alias(c) for c in ANSWERS])
    surveys = each.groupBy(*person_day).agg(F.count("*").alias("surveys"), *[F.avg(c).alias(c) for c in ANSWERS])
    for part in (distance, addresses(bluetooth, "bt_address", "bt_devices"), addresses(wifi, "bssid", "networks"), surveys):
        table = table.join(part, person_day, "left")
    return table.withColumn("surveys", F.coalesce("surveys", F.lit(0)).cast("bigint"))
