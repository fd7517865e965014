"""Sensor tables from the log envelope.

Each table is the union of its iOS and Android branches; two need a finishing
step: WIFI_STATE drops exact repeats inside a file, and DEVICE_INFO describes
devices per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensecov.config import ALL_TABLES, COVERAGE_STREAMS
from sensecov.operators import android, ios
from sensecov.operators.branches import Branch, branch_frame, parse_envelope

BRANCHES: list[Branch] = ios.BRANCHES + android.BRANCHES
BY_NAME: dict[str, Branch] = {b.name: b for b in BRANCHES}

DEVICE_COLUMNS = (
    "source_file",
    "user_id",
    "device_id",
    "os",
    "name",
    "bundle",
    "version",
    "producttype",
    "operatingsystemversion",
    "start_time",
)
DEVICE_KEY = ("source_file", "user_id", "device_id", "name", "bundle", "version", "producttype", "operatingsystemversion")


def branches_of(table: str) -> list[Branch]:
    return [b for b in BRANCHES if b.table == table]


def dedupe_wifi_state(rows: DataFrame) -> DataFrame:
    """Collapse rows of one file equal in account, time and both flags to the lowest rowid."""
    key = ["source_file", "user_id", "timestamp", "wifi_connected", "wifi_enabled"]
    return rows.groupBy(*key).agg(F.min("rowid").alias("rowid")).select(
        "source_file", "rowid", "user_id", "timestamp", "wifi_connected", "wifi_enabled"
    )


def ios_device_info(samples: DataFrame, env: DataFrame) -> DataFrame:
    """DEVICE_INFO rows of iOS files.

    One row per distinct device description found in a file's health samples,
    timed by the sample with the lowest rowid; plus one plain row for each
    (account, device) of a file that has no described sample.
    """
    described = samples.groupBy(*DEVICE_KEY).agg(F.min_by("start_time", "rowid").alias("start_time"))
    pairs = (
        env.filter((F.col("os") == "ios") & F.col("user_id").isNotNull())
        .select("source_file", "user_id", "device_id")
        .distinct()
    )
    seen = described.select(
        F.col("source_file").alias("s_file"), F.col("user_id").alias("s_user"), F.col("device_id").alias("s_dev")
    ).distinct()
    plain = pairs.join(
        seen,
        (pairs.source_file == seen.s_file) & (pairs.user_id == seen.s_user) & pairs.device_id.eqNullSafe(seen.s_dev),
        "left_anti",
    )
    none = F.lit(None).cast("string")
    plain = plain.select(
        "source_file",
        "user_id",
        "device_id",
        *[none.alias(n) for n in ("name", "bundle", "version", "producttype", "operatingsystemversion")],
        F.lit(None).cast("timestamp").alias("start_time"),
    )
    both = described.unionByName(plain)
    return both.select(*[F.lit("ios").alias("os") if c == "os" else F.col(c) for c in DEVICE_COLUMNS])


def android_device_info(env: DataFrame) -> DataFrame:
    """One DEVICE_INFO row per Android log file."""
    files = env.filter(F.col("os") == "android").select("source_file", "user_id").distinct()
    none = F.lit(None).cast("string")
    return files.select(
        "source_file",
        "user_id",
        none.alias("device_id"),
        F.lit("android").alias("os"),
        *[none.alias(n) for n in ("name", "bundle", "version", "producttype", "operatingsystemversion")],
        F.lit(None).cast("timestamp").alias("start_time"),
    )


def normaliser_output(env: DataFrame, name: str) -> DataFrame:
    """Output of one named normaliser (``ios_location``, ``android_sms``, ...)."""
    if name == "ios_device_info":
        samples = branch_frame(parse_envelope(env), BY_NAME["ios_device_samples"])
        return ios_device_info(samples, env)
    if name == "android_device_info":
        return android_device_info(env)
    rows = branch_frame(parse_envelope(env), BY_NAME[name])
    if name == "ios_wifi_state":
        rows = dedupe_wifi_state(rows)
    return rows


def finish_table(table: str, branch_rows: dict[str, DataFrame], env: DataFrame) -> DataFrame:
    """Assemble one sensor table from the rows of its branches."""
    if table == "DEVICE_INFO":
        return ios_device_info(branch_rows["ios_device_samples"], env).unionByName(android_device_info(env))
    parts = []
    for b in branches_of(table):
        rows = branch_rows[b.name]
        if b.name == "ios_wifi_state":
            rows = dedupe_wifi_state(rows)
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def sensor_table(env: DataFrame, table: str) -> DataFrame:
    """One sensor table computed straight from the envelope."""
    parsed = parse_envelope(env)
    rows = {b.name: branch_frame(parsed, b) for b in BRANCHES if b.table == table or (table == "DEVICE_INFO" and b.name == "ios_device_samples")}
    return finish_table(table, rows, env)


assert set(b.table for b in BRANCHES) <= set(ALL_TABLES)
assert set(COVERAGE_STREAMS) <= set(ALL_TABLES)
