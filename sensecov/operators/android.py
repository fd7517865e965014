"""Android normalisers: event ids of the Android app to sensor-table rows.

The account comes from the log file name. JSON payloads are not repaired.
Scans (Wi-Fi, Bluetooth) and usage snapshots hold a list under the payload's
first key; call and SMS dumps are single-quoted literal lists. Payload times
inside steps, calls, SMS and app usage are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensecov.config import DEFAULT
from sensecov.functions import payloads as P
from sensecov.functions.timeconv import millis_to_instant
from sensecov.operators.branches import Branch, one_row
from sensecov.operators.ios import code_label

# Android battery state codes.
BATTERY_STATES = {1: "unknown", 2: "charging", 3: "unplugged", 4: "unplugged", 5: "full"}
# Android call types.
CALL_TYPES = {
    1: "incoming",
    2: "outgoing",
    3: "missed",
    4: "voicemail",
    5: "rejected",
    6: "blocked",
    7: "answered_externally",
}
# Optional location keys (upper case in payloads; satellites is spelt STAELLITES by the app).
LOCATION_EXTRAS = (
    ("satellites", "STAELLITES", "smallint"),
    ("speed", "SPEED", "double"),
    ("newworklocationsource", "NEWWORKLOCATIONSOURCE", "string"),
    ("bearing", "BEARING", "double"),
    ("hasbearing", "HASBEARING", "boolean"),
    ("newworklocationtype", "NEWWORKLOCATIONTYPE", "string"),
    ("hasspeed", "HASSPEED", "boolean"),
    ("travelstate", "TRAVELSTATE", "string"),
)


def _account(c):
    return c["file_account"]


def _ts(c):
    return c["env_ts"]


def _json_row(c, **cols: Column) -> Column:
    return one_row(c["obj"].isNotNull(), user_id=_account(c), timestamp=_ts(c), **cols)


def _typed(text: Column, type_name: str) -> Column:
    if type_name == "string":
        return text
    if type_name == "double":
        return P.num(text)
    if type_name == "boolean":
        return text.try_cast("boolean")
    return P.as_int(text, type_name)


def battery_level(c):
    return _json_row(c, battery_left=P.as_rounded(c["obj"]["level"], "tinyint"))


def battery_state(c):
    return _json_row(c, battery_state=code_label(P.num(c["obj"]["state"]), BATTERY_STATES))


def location(c):
    o = c["obj"]
    return _json_row(
        c,
        latitude=o["LATITUDE"].try_cast("decimal(9,6)"),
        longitude=o["LONGITUDE"].try_cast("decimal(9,6)"),
        accuracy=P.num(o["ACCURACY"]),
        altitude=P.num(o["ALTITUDE"]),
        source=o["PROVIDER"],
    )


def location_extras(c):
    o = c["obj"]
    return _json_row(c, **{name: _typed(o[key], t) for name, key, t in LOCATION_EXTRAS})


def location_ping(c):
    value = P.json_number(c["text"])
    return one_row(value.isNotNull(), user_id=_account(c), timestamp=_ts(c), ping=value != 0)


def wifi_connected(c):
    o = c["obj"]
    connected = F.coalesce(o["state"] != F.lit("disconnected"), F.lit(True))
    return _json_row(c, bssid=F.when(connected, o["bssid"]), ssid=F.when(connected, o["SSID"]))


def _scan(c, element_cols, element=None):
    """Rows of a list under the payload's first key: one per element, item = position.

    An empty list yields one placeholder row (item and element fields null).
    """
    account, ts = _account(c), _ts(c)

    def element_row(m, i):
        return F.struct(
            i.alias("item"), account.alias("user_id"), ts.alias("timestamp"), *[v.alias(k) for k, v in element_cols(m).items()]
        )

    empty = F.array(element_row(F.lit(None).cast(P.MAP_SS), F.lit(None).cast("int")))

    def rows(maps):
        changed = maps if element is None else F.transform(maps, element)
        return F.when(F.size(maps) == 0, empty).otherwise(F.transform(changed, element_row))

    return P.computed_once(P.first_value_objects(c["obj"]), rows)


def scan_rows(c):
    """Number of rows of a scan: its elements, or one placeholder."""
    n = P.first_value_length(c["obj"])
    return F.when(n.isNotNull(), F.greatest(n, F.lit(1)))


def wifi_scan(c):
    def lower_keys(m):
        return F.transform_keys(m, lambda k, v: F.lower(k))

    def cols(m):
        return {
            "bssid": m["bssid"],
            "ssid": m["ssid"],
            "frequency": P.num(m["frequency"]),
            "capability": m["capability"],
            "level": P.num(m["level"]),
        }

    return _scan(c, cols, lower_keys)


def bluetooth(c):
    def cols(m):
        return {
            "bt_address": m["DEVICE"],
            "bt_rssi": P.as_int(m["RSSI"]),
            "bt_name": F.lit(None).cast("string"),
            "bt_class": m["CLASS"],
        }

    return _scan(c, cols)


def app_usage(c, floor_ms: int = DEFAULT.app_usage_floor_ms):
    maps = P.first_value_objects(c["obj"])
    account = _account(c)

    def element_row(m, i):
        last_used = P.as_int(m["last_time_used"], "bigint")
        return F.struct(
            i.alias("item"),
            account.alias("user_id"),
            F.when(last_used >= F.lit(floor_ms), millis_to_instant(last_used)).alias("timestamp"),
            last_used.alias("last_time_used"),
            P.as_int(m["time_in_foreground"], "bigint").alias("time_in_foreground"),
            m["package_name"].alias("package_name"),
            m["package_category"].alias("package_category"),
        )

    return F.transform(maps, element_row)


def steps(c):
    o = c["obj"]
    start_time = millis_to_instant(P.as_int(o["start_time"], "bigint"))
    end_time = millis_to_instant(P.as_int(o["end_time"], "bigint"))
    since_boot_ms = P.as_int(o["time_since_boot"], "bigint")
    return one_row(
        o.isNotNull() & start_time.isNotNull() & end_time.isNotNull(),
        user_id=_account(c),
        start_time=start_time,
        end_time=end_time,
        steps=P.as_int(o["steps"]),
        steps_since_boot=P.as_int(o["steps_since_boot"]),
        time_since_boot=F.call_function("div", since_boot_ms, F.lit(1000).cast("bigint")),
    )


def calls(c):
    account = _account(c)

    def element_row(m, i):
        return F.struct(
            i.alias("item"),
            account.alias("user_id"),
            millis_to_instant(P.as_int(m["date"], "bigint")).alias("timestamp"),
            m["number"].alias("callid"),
            code_label(P.num(m["type"]), CALL_TYPES).alias("calltype"),
            P.num(m["duration"]).alias("duration"),
        )

    rows = F.transform(P.literal_list(c["text"]), element_row)
    return F.filter(rows, lambda r: r["timestamp"].isNotNull())


def sms(c):
    account = _account(c)

    def element_row(m, i):
        return F.struct(
            i.alias("item"),
            account.alias("user_id"),
            millis_to_instant(P.as_int(m["date"], "bigint")).alias("timestamp"),
            m["address"].alias("address"),
            P.as_int(m["type"], "tinyint").alias("type"),
            P.as_int(m["read"], "tinyint").alias("read"),
            P.as_int(m["body"], "smallint").alias("body"),
            P.as_int(m["status"], "tinyint").alias("status"),
            P.as_int(m["thread_id"], "smallint").alias("thread_id"),
        )

    return F.transform(P.literal_list(c["text"]), element_row)


def screen(c):
    return _json_row(c, lockstate=P.as_flag(c["obj"]["screen_state"]))


def notifications(c):
    return _json_row(c, fields=c["obj"])


BRANCHES = [
    Branch("android_battery_level", "BATTERY_LEVEL", "android", (171,), battery_level),
    Branch("android_battery_state", "BATTERY_STATE", "android", (171,), battery_state),
    Branch("android_location", "LOCATION", "android", (2,), location),
    Branch("android_location_extras", "LOCATION_MORE", "android", (2,), location_extras),
    Branch("android_location_ping", "LOCATION_PING", "android", (902,), location_ping),
    Branch("android_wifi_connected", "WIFI_CONNECTED", "android", (91,), wifi_connected),
    Branch("android_wifi_scan", "WIFI_SCANNED", "android", (9,), wifi_scan, row_count=scan_rows),
    Branch("android_bluetooth", "BLUETOOTH", "android", (10,), bluetooth, row_count=scan_rows),
    Branch("android_steps", "STEPS", "android", (202,), steps, time_col="start_time"),
    Branch("android_calls", "CALL_LOG", "android", (210,), calls),
    Branch("android_screen", "SCREEN", "android", (136,), screen),
    Branch("android_sms", "SMS", "android", (211,), sms),
    Branch("android_app_usage", "APP_USAGE", "android", (22,), app_usage),
    Branch("android_notifications", "NOTIFICATIONS", "android", (301,), notifications, time_col=None),
]
