"""Jobs that rebuild what people did with their phones: calls, steps, app time, and which phones are whose.

Besides the two logs of a study they read those of later app versions,
``ios_call_log`` and ``android_usage_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.operators import clocks, linkage, phone_calls, usage
from sensecov.operators.branches import cols_of, parse_envelope
from sensecov.operators.tables import BY_NAME, normaliser_output
from sensecov.plans.study import Study
from sensecov.sources.raw import phone_envelope


def reconstruct_calls(spark: SparkSession, folder: str) -> DataFrame:
    """One row per phone call of either system."""
    s = Study(spark, folder)
    ios = s.ios_env.unionByName(phone_envelope(s.inputs.ios_call_log, None))
    android = s.android_env.unionByName(phone_envelope(None, s.inputs.android_usage_log))
    return phone_calls.whole_calls(normaliser_output(ios, "ios_calls"), normaliser_output(android, "android_calls"))


def daily_steps(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Steps and phone restarts per Android account and day."""
    s = Study(spark, folder, cfg)
    return usage.daily_steps(normaliser_output(phone_envelope(None, s.inputs.android_usage_log), "android_steps"), cfg)


def daily_app_time(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Foreground time of each app per Android account and day."""
    s, branch = Study(spark, folder, cfg), BY_NAME["android_app_usage"]
    parsed = parse_envelope(phone_envelope(None, s.inputs.android_usage_log))
    c = cols_of(parsed)
    apps = parsed.filter(branch.matches(c)).select(F.col("env_ts").alias("taken_at"), F.inline(branch.rows_of(c)))
    return usage.daily_app_time(apps.select("user_id", "taken_at", "package_name", "time_in_foreground"), cfg)


def repair_clocks(spark: SparkSession, folder: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every row of both logs with its time, estimated where the phone's clock was reset."""
    env = Study(spark, folder, cfg).env
    return clocks.repair_clocks(env.select("source_file", F.col("row_idx").alias("rowid"), "os", "epoch_s"), cfg)


def link_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts that share phones or study codes."""
    s = Study(spark, folder)
    ios = s.ios_env.unionByName(phone_envelope(s.inputs.ios_call_log, None))
    return linkage.link_accounts(ios, s.android_env, s.harmonized)
