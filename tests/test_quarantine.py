"""Quarantine reasons against a brute-force reading of the same rules."""

import json
import re

import pytest

import brute
from rows import brute_rows, diff, spark_rows
from sensecov.plans import ingest as I

IOS_IDS = (151, 152, 18, 181, 19, 21, 22, 23, 987, 16, 13, 14, 111, 11)
ANDROID_IDS = (171, 2, 902, 91, 9, 10, 202, 210, 136, 211, 22, 301)


def _scalar(text):
    try:
        v = json.loads(text, parse_constant=brute._no_constants)
    except ValueError:
        return False
    return not isinstance(v, (dict, list))


def _format_ok(os_name, eid, text):
    if os_name == "ios":
        if eid in (21, 16):
            return True
        if eid == 987:
            return _scalar(text)
        return brute.repaired(text)[0] is not None
    if eid == 902:
        return re.fullmatch(r"\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*", text) is not None
    if eid in (210, 211):
        return brute.literal_list(text) is not None
    obj = brute.strict_object(text)
    if eid in (9, 10, 22):
        return obj is not None and bool(obj) and isinstance(next(iter(obj.values())), list)
    return obj is not None


def _by_design(os_name, eid, text):
    if os_name == "ios" and eid == 22:
        obj = brute.repaired(text)[0]
        return obj.get("sample_type") != "HKQuantityTypeIdentifierStepCount"
    if os_name == "android" and eid == 22:
        return next(iter(brute.strict_object(text).values())) == []
    if os_name == "android" and eid in (210, 211):
        return brute.literal_list(text) == []
    return False


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quarantine_reasons(spark, request, which):
    folder = request.getfixturevalue(which)
    ios = [r.asDict() for r in spark.read.parquet(f"{folder}/ios_log.parquet").collect()]
    android = [r.asDict() for r in spark.read.parquet(f"{folder}/android_log.parquet").collect()]
    out = {**brute.ios_rows(ios), **brute.android_rows(android)}
    used = {(r["source_file"], r["rowid"]) for n, rows in out.items() if not n.endswith("device_info") for r in rows}
    want = []
    for os_name, rows, id_col, data_col, ids in (("ios", ios, "event_id", "event_data", IOS_IDS), ("android", android, "data_type", "data", ANDROID_IDS)):
        for r in rows:
            eid = r[id_col]
            if eid not in ids:
                continue
            key = (r["source_file"], r["rowid"])
            text = brute.utf8(r[data_col])
            if os_name == "ios" and eid == 181 and text is not None and r["user_id"] is not None:
                obj = brute.repaired(text)[0]
                if obj is not None and brute.micros(brute.num(obj.get("timestamp"))) is not None:
                    continue  # yields a row; repeats inside a file are dropped by design
            if key in used:
                continue
            account = r["user_id"] if os_name == "ios" else brute.android_account(r["source_file"])
            if r[data_col] is None:
                reason = "null_payload"
            elif text is None:
                reason = "bad_utf8"
            elif not _format_ok(os_name, eid, text):
                reason = "malformed"
            elif _by_design(os_name, eid, text):
                continue
            elif account is None:
                reason = "no_account"
            else:
                reason = "no_time"
            want.append({"source_file": r["source_file"], "rowid": r["rowid"], "os": os_name, "event_id": eid, "reason": reason})
    df = I.quarantine_rejected_rows(spark, folder)
    got = spark_rows(df)
    assert got == brute_rows(want, df.columns), diff(got, brute_rows(want, df.columns))
