"""Every normaliser against its brute-force version, on small tables and on the odd-rows copy."""

import pytest

import brute
from rows import brute_rows, diff, spark_rows
from sensecov.plans import queries as Q

IOS = [
    "ios_location", "ios_wifi_connected", "ios_wifi_state", "ios_bluetooth", "ios_pedometer", "ios_health_steps",
    "ios_device_info", "ios_calls", "ios_heartbeat", "ios_activity", "ios_brightness", "ios_screen",
    "ios_battery_state", "ios_battery_level",
]
ANDROID = [
    "android_battery_level", "android_battery_state", "android_location", "android_location_extras",
    "android_location_ping", "android_wifi_connected", "android_wifi_scan", "android_bluetooth", "android_steps",
    "android_calls", "android_screen", "android_sms", "android_app_usage", "android_notifications", "android_device_info",
]

_cache = {}


def expected(spark, folder, os):
    key = (folder, os)
    if key not in _cache:
        log = [r.asDict() for r in spark.read.parquet(f"{folder}/{os}_log.parquet").collect()]
        _cache[key] = brute.ios_rows(log) if os == "ios" else brute.android_rows(log)
    return _cache[key]


@pytest.mark.parametrize("name", IOS + ANDROID)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_normaliser_matches_brute_force(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(Q, name)(spark, folder)
    got = spark_rows(df)
    want = brute_rows(expected(spark, folder, name.split("_")[0])[name], df.columns)
    assert got == want, diff(got, want)
