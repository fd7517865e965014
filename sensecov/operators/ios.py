"""iOS normalisers: event ids of the iOS app to sensor-table rows.

JSON payloads are repaired row by row when cut short (see
:func:`sensecov.functions.payloads.repaired_object`). Rows without an account
or without their time yield nothing. Times are epoch seconds, taken from the
envelope or from the payload's ``timestamp`` key as each sensor defines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensecov.functions import payloads as P
from sensecov.functions.timeconv import seconds_to_instant
from sensecov.operators.branches import Branch, one_row

# Health-sample times come as 24-hour text or as German 12-hour text; these
# markers are rewritten to AM/PM first ("am Namittag" is the app's spelling).
HEALTH_MARKERS = (("am Namittag", "PM"), ("am Nachmittag", "PM"), ("am Vormittag", "AM"))
HEALTH_FORMATS = ("yyyy-MM-dd HH:mm:ss Z", "yyyy-MM-dd h:mm:ss a Z")
STEP_SAMPLE_TYPE = "HKQuantityTypeIdentifierStepCount"
# Device description inside a health sample's source text.
DEVICE_PATTERN = r"name:(.*?), bundle:(.*?), version:(.*?), productType:(.*?), operatingSystemVersion:(.*?)>"
DEVICE_FIELDS = ("name", "bundle", "version", "producttype", "operatingsystemversion")

# iOS battery state codes.
BATTERY_STATES = {0: "unknown", 1: "unplugged", 2: "charging", 3: "full"}


def code_label(value: Column, labels: dict[int, str]) -> Column:
    out = None
    for code, label in labels.items():
        out = (F.when if out is None else out.when)(value == F.lit(float(code)), F.lit(label))
    return out


def _envelope_ts(c):
    return c["env_ts"]


def _payload_ts(c):
    return c["pay_ts"]


def _json_row(c, ts: Column, **cols: Column) -> Column:
    cond = c["obj"].isNotNull() & c["user_id"].isNotNull() & ts.isNotNull()
    return one_row(cond, user_id=c["user_id"], timestamp=ts, **cols)


def location(c):
    o = c["obj"]
    return _json_row(
        c,
        _envelope_ts(c),
        latitude=o["latitude"].try_cast("decimal(9,6)"),
        longitude=o["longitude"].try_cast("decimal(9,6)"),
        accuracy=P.num(o["accuracy"]),
        altitude=P.num(o["altitude"]),
        source=F.when(c["event_id"] == 151, F.lit("all")).otherwise(F.lit("app")),
    )


def wifi_connected(c):
    o = c["obj"]
    return _json_row(c, _payload_ts(c), bssid=o["bssid"], ssid=o["ssid"])


def wifi_state(c):
    o = c["obj"]
    return _json_row(
        c, _payload_ts(c), wifi_connected=P.as_flag(o["wifi_connected"]), wifi_enabled=P.as_flag(o["wifi_enabled"])
    )


def bluetooth(c):
    o = c["obj"]
    return _json_row(
        c,
        _payload_ts(c),
        bt_address=o["bt_address"],
        bt_rssi=P.as_int(o["bt_rssi"]),
        bt_name=o["bt_name"],
        bt_class=F.lit(None).cast("string"),
    )


def pedometer(c):
    fields = F.split(c["text"], ",", -1)
    end_time = seconds_to_instant(P.num(F.get(fields, 0)))
    start_time = _envelope_ts(c)
    cond = c["text"].isNotNull() & c["user_id"].isNotNull() & end_time.isNotNull() & start_time.isNotNull()
    return one_row(
        cond,
        user_id=c["user_id"],
        start_time=start_time,
        end_time=end_time,
        step_count=P.num(F.get(fields, 1)).try_cast("int"),
        est_distance=P.num(F.get(fields, 2)),
        floors_ascended=P.num(F.get(fields, 3)),
        floors_descended=P.num(F.get(fields, 4)),
    )


def health_time(text: Column) -> Column:
    for marker, ampm in HEALTH_MARKERS:
        text = F.replace(text, F.lit(marker), F.lit(ampm))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in HEALTH_FORMATS])


def _health_parts(c):
    o = c["obj"]
    qty = o["sample_quantity"]
    start_time = health_time(o["start_date"])
    end_time = health_time(o["end_date"])
    cond = (
        c["obj"].isNotNull()
        & (o["sample_type"] == F.lit(STEP_SAMPLE_TYPE))
        & c["user_id"].isNotNull()
        & start_time.isNotNull()
        & end_time.isNotNull()
    )
    steps = F.substring(qty, F.lit(1), F.length(qty) - 6).try_cast("int")
    return cond, start_time, end_time, steps


def health_steps(c):
    cond, start_time, end_time, steps = _health_parts(c)
    return one_row(cond, user_id=c["user_id"], start_time=start_time, end_time=end_time, steps=steps)


def device_samples(c):
    """Health step samples with their device description, the input of iOS DEVICE_INFO."""
    cond, start_time, _, _ = _health_parts(c)
    source = c["obj"]["source"]
    described = {
        name: F.nullif(F.regexp_extract(source, DEVICE_PATTERN, i + 1), F.lit("")) for i, name in enumerate(DEVICE_FIELDS)
    }
    return one_row(cond, user_id=c["user_id"], device_id=c["device_id"], start_time=start_time, **described)


def calls(c):
    o = c["obj"]
    return _json_row(c, _payload_ts(c), callid=o["callId"], calltype=o["callType"], duration=P.num(o["duration"]))


def heartbeat(c):
    ts = _envelope_ts(c)
    cond = P.is_json_scalar(c["text"]) & c["user_id"].isNotNull() & ts.isNotNull()
    return one_row(cond, user_id=c["user_id"], timestamp=ts, heart_beat=P.json_scalar_text(c["text"]))


def activity(c):
    fields = F.split(c["text"], ",", -1)
    ts = _envelope_ts(c)
    cond = c["text"].isNotNull() & c["user_id"].isNotNull() & ts.isNotNull()
    return one_row(
        cond, user_id=c["user_id"], timestamp=ts, activity=F.trim(F.get(fields, 0)), confidence=F.get(fields, 1)
    )


def brightness(c):
    return _json_row(c, _payload_ts(c), brightness=P.num(c["obj"]["brightness"]))


def screen(c):
    return _json_row(c, _envelope_ts(c), lockstate=P.as_flag(c["obj"]["LockState"]))


def battery_state(c):
    value = P.num(c["obj"]["battery_state"])
    return _json_row(c, _payload_ts(c), battery_state=code_label(value, BATTERY_STATES))


def battery_level(c):
    return _json_row(c, _payload_ts(c), battery_left=P.as_rounded(c["obj"]["battery_left"], "tinyint"))


BRANCHES = [
    Branch("ios_location", "LOCATION", "ios", (151, 152), location),
    Branch("ios_wifi_connected", "WIFI_CONNECTED", "ios", (18,), wifi_connected),
    Branch("ios_wifi_state", "WIFI_STATE", "ios", (181,), wifi_state),
    Branch("ios_bluetooth", "BLUETOOTH", "ios", (19,), bluetooth),
    Branch("ios_pedometer", "STEPS_IOS", "ios", (21,), pedometer, time_col="start_time"),
    Branch("ios_health_steps", "STEPS", "ios", (22,), health_steps, time_col="start_time"),
    Branch("ios_device_samples", "DEVICE_INFO", "ios", (22,), device_samples, time_col=None),
    Branch("ios_calls", "CALL_LOG", "ios", (23,), calls),
    Branch("ios_heartbeat", "HEART_BEAT", "ios", (987,), heartbeat, time_col=None),
    Branch("ios_activity", "ACTIVITY", "ios", (16,), activity),
    Branch("ios_brightness", "BRIGHTNESS", "ios", (13,), brightness),
    Branch("ios_screen", "SCREEN", "ios", (14,), screen),
    Branch("ios_battery_state", "BATTERY_STATE", "ios", (111,), battery_state),
    Branch("ios_battery_level", "BATTERY_LEVEL", "ios", (11,), battery_level),
]
