"""Declared sensor-table schemas, and fitting frames to them.

Each table declares its columns with a type, whether nulls are allowed and,
for text, a maximum length. :func:`conform_table` casts a frame to the
declaration and splits it into accepted rows and rejected rows with the first
reason that applies, so one bad row never costs a whole file's stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (column, type, nullable, max text length) per table; every table also has
# user_id string(40) NOT NULL. "timestamp" is NOT NULL unless marked nullable.
_T = ("timestamp", "timestamp", False, None)
SCHEMAS: dict[str, list[tuple[str, str, bool, int | None]]] = {
    "LOCATION": [_T, ("latitude", "decimal(9,6)", True, None), ("longitude", "decimal(9,6)", True, None), ("accuracy", "double", True, None), ("altitude", "double", True, None), ("source", "string", True, 50)],
    "LOCATION_MORE": [_T, ("satellites", "smallint", True, None), ("speed", "double", True, None), ("newworklocationsource", "string", True, 255), ("bearing", "double", True, None), ("hasbearing", "boolean", True, None), ("newworklocationtype", "string", True, 255), ("hasspeed", "boolean", True, None), ("travelstate", "string", True, 255)],
    "LOCATION_PING": [_T, ("ping", "boolean", True, None)],
    "WIFI_CONNECTED": [_T, ("bssid", "string", True, 250), ("ssid", "string", True, 250)],
    "WIFI_STATE": [_T, ("wifi_connected", "boolean", True, None), ("wifi_enabled", "boolean", True, None)],
    "WIFI_SCANNED": [_T, ("bssid", "string", True, 250), ("ssid", "string", True, 250), ("frequency", "double", True, None), ("capability", "string", True, 250), ("level", "double", True, None)],
    "BLUETOOTH": [_T, ("bt_address", "string", True, 150), ("bt_rssi", "int", True, None), ("bt_name", "string", True, 150), ("bt_class", "string", True, 20)],
    "STEPS_IOS": [("start_time", "timestamp", False, None), ("end_time", "timestamp", False, None), ("step_count", "int", True, None), ("est_distance", "double", True, None), ("floors_ascended", "double", True, None), ("floors_descended", "double", True, None)],
    "STEPS": [("start_time", "timestamp", False, None), ("end_time", "timestamp", False, None), ("steps", "int", True, None), ("steps_since_boot", "int", True, None), ("time_since_boot", "bigint", True, None)],
    "DEVICE_INFO": [("device_id", "string", True, 40), ("os", "string", True, 10), ("name", "string", True, 255), ("bundle", "string", True, 255), ("version", "string", True, 100), ("producttype", "string", True, 100), ("operatingsystemversion", "string", True, 50), ("start_time", "timestamp", True, None)],
    "CALL_LOG": [_T, ("callid", "string", True, 150), ("calltype", "string", True, 30), ("duration", "double", True, None)],
    "HEART_BEAT": [_T, ("heart_beat", "string", True, None)],
    "ACTIVITY": [_T, ("activity", "string", True, 50), ("confidence", "string", True, 100)],
    "BRIGHTNESS": [_T, ("brightness", "double", True, None)],
    "SCREEN": [_T, ("lockstate", "boolean", True, None)],
    "BATTERY_STATE": [_T, ("battery_state", "string", True, 20)],
    "BATTERY_LEVEL": [_T, ("battery_left", "tinyint", True, None)],
    "SMS": [("timestamp", "timestamp", True, None), ("address", "string", True, 255), ("type", "tinyint", True, None), ("read", "tinyint", True, None), ("body", "smallint", True, None), ("status", "tinyint", True, None), ("thread_id", "smallint", True, None)],
    "APP_USAGE": [("timestamp", "timestamp", True, None), ("last_time_used", "bigint", True, None), ("time_in_foreground", "bigint", True, None), ("package_name", "string", True, None), ("package_category", "string", True, None)],
    "NOTIFICATIONS": [_T, ("fields", "map<string,string>", True, None)],
}
KEY_COLUMNS = [("source_file", "string", True, None), ("rowid", "bigint", True, None), ("item", "int", True, None)]
ACCOUNT = ("user_id", "string", False, 40)


def declared(table: str) -> list[tuple[str, str, bool, int | None]]:
    return [ACCOUNT, *SCHEMAS[table]]


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """A stored sensor table without rows."""
    columns = [*KEY_COLUMNS[:2], *declared(table)]
    return spark.createDataFrame([], ", ".join(f"{name} {type_name}" for name, type_name, *_ in columns) + ", batch_id int")


def conform_table(df: DataFrame, table: str, strict: bool = True) -> DataFrame:
    """Fit ``df`` to the declared schema of ``table``; adds ``reject_reason`` (null when accepted).

    Columns match regardless of case; absent columns become null; values are
    cast with ``try_cast``. Reasons, first applicable: ``null:<col>`` for a
    NOT NULL column, ``cast:<col>`` when a value does not fit its type,
    ``length:<col>`` for text over its limit. Extra columns are dropped. With
    ``strict`` off, long texts and rows without an account are accepted.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols, reasons = [], []
    for name, type_name, nullable, max_len in KEY_COLUMNS + declared(table):
        if name in ("rowid", "item", "source_file") and name not in by_lower:
            continue
        src = F.col(by_lower[name]) if name in by_lower else F.lit(None)
        cast = src.try_cast(type_name) if not type_name.startswith("map") else src
        cols.append(cast.alias(name))
        if not nullable and (strict or name != ACCOUNT[0]):
            reasons.append(F.when(cast.isNull(), F.lit(f"null:{name}")))
        reasons.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"cast:{name}")))
        if strict and max_len is not None:
            reasons.append(F.when(F.length(cast) > max_len, F.lit(f"length:{name}")))
    return df.select(*cols, F.coalesce(*reasons).alias("reject_reason"))


def split_conformed(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = conformed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = conformed.filter(F.col("reject_reason").isNotNull())
    return accepted, rejected
