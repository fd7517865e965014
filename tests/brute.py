"""Brute-force, row-at-a-time versions of the normalisers and coverage rules.

Plain Python (json, ast, zoneinfo, decimal) over collected rows, written from
the rules in the job docstrings rather than from the Spark code, so the tests
compare two independent readings. Only for small inputs.
"""

from __future__ import annotations

import ast
import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from zoneinfo import ZoneInfo

ZURICH = ZoneInfo("Europe/Zurich")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def micros(seconds):
    if seconds is None or isinstance(seconds, bool):
        return None
    if isinstance(seconds, float) and (math.isnan(seconds) or math.isinf(seconds)):
        return None
    return int(round(seconds * 1_000_000))


def micros_ms(ms):
    return None if ms is None else int(ms) * 1000


def local_of(us):
    """Wall-clock datetime (naive) and date in Zurich of an instant given in micros."""
    t = (EPOCH + timedelta(microseconds=us)).astimezone(ZURICH).replace(tzinfo=None)
    return t, t.date()


def utf8(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def _no_constants(x):
    raise ValueError(x)


def strict_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def repaired(text):
    for cand in (text, None if text is None else text + "}", None if text is None else text + '"}'):
        o = strict_object(cand)
        if o is not None:
            return o, cand
    return None, None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def num(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        s = v.strip()
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
            return None
        return float(s)
    return None


def as_int(v, lo=-(2**31), hi=2**31 - 1):
    if isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v.strip()):
        i = int(v.strip())
        return i if lo <= i <= hi else None
    x = num(v)
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    i = int(x)
    return i if lo <= i <= hi else None


def rounded(v, lo, hi):
    x = num(v)
    if x is None:
        return None
    i = int(Decimal(repr(x)).quantize(Decimal(1), ROUND_HALF_UP))
    return i if lo <= i <= hi else None


def dec6(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(as_text(v).strip()).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    except (InvalidOperation, AttributeError):
        return None
    return str(d) if abs(d) < 1000 else None


def flag(v):
    x = num(v)
    return None if x is None else x != 0


def android_account(source_file):
    name = source_file.rsplit("/", 1)[-1]
    if "_" not in name:
        return None
    rest = name.split("_", 1)[1]
    acc = rest.split(".", 1)[0]
    return acc or None


def literal_list(text):
    if text is None:
        return None
    try:
        v = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(v, list) or not all(isinstance(e, dict) for e in v):
        return None
    return v


# --- iOS ------------------------------------------------------------------------

HEALTH = [("am Namittag", "PM"), ("am Nachmittag", "PM"), ("am Vormittag", "AM")]


def health_time(text):
    if not isinstance(text, str):
        return None
    for a, b in HEALTH:
        text = text.replace(a, b)
    for fmt in ("%Y-%m-%d %H:%M:%S %z", "%Y-%m-%d %I:%M:%S %p %z"):
        try:
            t = datetime.strptime(text, fmt)
        except ValueError:
            continue
        if fmt.endswith("%p %z") and not re.match(r"\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2} (AM|PM) [+-]\d{4}$", text):
            continue
        if fmt.startswith("%Y-%m-%d %H") and not re.match(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}$", text):
            continue
        return int((t - EPOCH).total_seconds()) * 1_000_000 + t.microsecond
    return None


def ios_rows(log):
    """Dict table -> list of dict rows for the iOS normalisers."""
    out = defaultdict(list)
    for r in log:
        eid, uid, sf, rid = r["event_id"], r["user_id"], r["source_file"], r["rowid"]
        text = utf8(r["event_data"])
        if text is None or uid is None:
            continue
        env_ts = micros(r["event_time"])
        base = {"source_file": sf, "rowid": rid, "user_id": uid}
        if eid in (16, 21):
            f = text.split(",")
            if eid == 16:
                out["ios_activity"].append({**base, "timestamp": env_ts, "activity": f[0].strip(" "), "confidence": f[1] if len(f) > 1 else None})
            else:
                get = lambda i: f[i] if i < len(f) else None
                end = micros(num(get(0)))
                if end is not None:
                    sc = num(get(1))
                    out["ios_pedometer"].append({**base, "start_time": env_ts, "end_time": end, "step_count": None if sc is None else as_int(sc), "est_distance": num(get(2)), "floors_ascended": num(get(3)), "floors_descended": num(get(4))})
            continue
        if eid == 987:
            try:
                v = json.loads(text, parse_constant=_no_constants)
            except ValueError:
                continue
            if isinstance(v, (dict, list)):
                continue
            out["ios_heartbeat"].append({**base, "timestamp": env_ts, "heart_beat": as_text(v)})
            continue
        if eid not in (151, 152, 18, 181, 19, 22, 23, 13, 14, 111, 11):
            continue
        o, _ = repaired(text)
        if o is None:
            continue
        pay_ts = micros(num(o.get("timestamp")))
        if eid in (151, 152):
            out["ios_location"].append({**base, "timestamp": env_ts, "latitude": dec6(o.get("latitude")), "longitude": dec6(o.get("longitude")), "accuracy": num(o.get("accuracy")), "altitude": num(o.get("altitude")), "source": "all" if eid == 151 else "app"})
        elif eid == 14:
            out["ios_screen"].append({**base, "timestamp": env_ts, "lockstate": flag(o.get("LockState"))})
        elif eid == 22:
            if o.get("sample_type") != "HKQuantityTypeIdentifierStepCount":
                continue
            s, e = health_time(o.get("start_date")), health_time(o.get("end_date"))
            if s is None or e is None:
                continue
            q = as_text(o.get("sample_quantity"))
            steps = None
            if q is not None:
                cut = q[:-6] if len(q) > 6 else ""
                steps = int(cut) if re.fullmatch(r"\s*[+-]?\d+\s*", cut) else None
            out["ios_health_steps"].append({**base, "start_time": s, "end_time": e, "steps": steps})
            src = as_text(o.get("source")) or ""
            m = re.search(r"name:(.*?), bundle:(.*?), version:(.*?), productType:(.*?), operatingSystemVersion:(.*?)>", src)
            fields = [(m.group(i) or None) if m else None for i in range(1, 6)]
            out["_samples"].append({"source_file": sf, "rowid": rid, "user_id": uid, "device_id": r["device_id"], "start_time": s, "fields": tuple(fields)})
        elif pay_ts is None:
            continue
        elif eid == 18:
            out["ios_wifi_connected"].append({**base, "timestamp": pay_ts, "bssid": as_text(o.get("bssid")), "ssid": as_text(o.get("ssid"))})
        elif eid == 181:
            out["_wifi_state"].append({**base, "timestamp": pay_ts, "wifi_connected": flag(o.get("wifi_connected")), "wifi_enabled": flag(o.get("wifi_enabled"))})
        elif eid == 19:
            out["ios_bluetooth"].append({**base, "timestamp": pay_ts, "bt_address": as_text(o.get("bt_address")), "bt_rssi": as_int(o.get("bt_rssi")), "bt_name": as_text(o.get("bt_name")), "bt_class": None})
        elif eid == 23:
            out["ios_calls"].append({**base, "timestamp": pay_ts, "callid": as_text(o.get("callId")), "calltype": as_text(o.get("callType")), "duration": num(o.get("duration"))})
        elif eid == 13:
            out["ios_brightness"].append({**base, "timestamp": pay_ts, "brightness": num(o.get("brightness"))})
        elif eid == 111:
            x = num(o.get("battery_state"))
            out["ios_battery_state"].append({**base, "timestamp": pay_ts, "battery_state": {0: "unknown", 1: "unplugged", 2: "charging", 3: "full"}.get(x) if x is not None and x == int(x) else None})
        elif eid == 11:
            out["ios_battery_level"].append({**base, "timestamp": pay_ts, "battery_left": rounded(o.get("battery_left"), -128, 127)})
    best = {}
    for w in out.pop("_wifi_state", []):
        k = (w["source_file"], w["user_id"], w["timestamp"], w["wifi_connected"], w["wifi_enabled"])
        if k not in best or w["rowid"] < best[k]["rowid"]:
            best[k] = w
    out["ios_wifi_state"] = list(best.values())
    groups = {}
    for s in out.pop("_samples", []):
        k = (s["source_file"], s["user_id"], s["device_id"], *s["fields"])
        if k not in groups or s["rowid"] < groups[k][0]:
            groups[k] = (s["rowid"], s["start_time"])
    dev = [dict(zip(("source_file", "user_id", "device_id", "name", "bundle", "version", "producttype", "operatingsystemversion"), k), os="ios", start_time=v[1]) for k, v in groups.items()]
    described = {(k[0], k[1], k[2]) for k in groups}
    pairs = {(r["source_file"], r["user_id"], r["device_id"]) for r in log if r["user_id"] is not None}
    for sf, uid, did in pairs - described:
        dev.append({"source_file": sf, "user_id": uid, "device_id": did, "os": "ios", "name": None, "bundle": None, "version": None, "producttype": None, "operatingsystemversion": None, "start_time": None})
    out["ios_device_info"] = dev
    return out


# --- Android --------------------------------------------------------------------

ANDROID_BATTERY = {1: "unknown", 2: "charging", 3: "unplugged", 4: "unplugged", 5: "full"}
CALL_TYPES = {1: "incoming", 2: "outgoing", 3: "missed", 4: "voicemail", 5: "rejected", 6: "blocked", 7: "answered_externally"}


def _code(x, table):
    return table.get(int(x)) if x is not None and x == int(x) else None


def android_rows(log):
    out = defaultdict(list)
    for sf in {r["source_file"] for r in log}:
        out["android_device_info"].append({"source_file": sf, "user_id": android_account(sf), "device_id": None, "os": "android", "name": None, "bundle": None, "version": None, "producttype": None, "operatingsystemversion": None, "start_time": None})
    for r in log:
        eid, sf, rid = r["data_type"], r["source_file"], r["rowid"]
        text = utf8(r["data"])
        if text is None:
            continue
        uid = android_account(sf)
        ts = micros(r["timestamp"])
        base = {"source_file": sf, "rowid": rid, "user_id": uid}
        if eid == 902:
            if re.fullmatch(r"\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*", text):
                out["android_location_ping"].append({**base, "timestamp": ts, "ping": float(text) != 0})
            continue
        if eid in (210, 211):
            items = literal_list(text)
            if items is None:
                continue
            for i, e in enumerate(items):
                t = micros_ms(as_int(e.get("date"), -(2**63), 2**63 - 1))
                if eid == 210:
                    if t is None:
                        continue
                    out["android_calls"].append({**base, "item": i, "timestamp": t, "callid": as_text(e.get("number")), "calltype": _code(num(e.get("type")), CALL_TYPES), "duration": num(e.get("duration"))})
                else:
                    out["android_sms"].append({**base, "item": i, "timestamp": t, "address": as_text(e.get("address")), "type": as_int(e.get("type"), -128, 127), "read": as_int(e.get("read"), -128, 127), "body": as_int(e.get("body"), -32768, 32767), "status": as_int(e.get("status"), -128, 127), "thread_id": as_int(e.get("thread_id"), -32768, 32767)})
            continue
        if eid not in (171, 2, 91, 9, 10, 202, 136, 22, 301):
            continue
        o = strict_object(text)
        if o is None:
            continue
        if eid == 171:
            out["android_battery_level"].append({**base, "timestamp": ts, "battery_left": rounded(o.get("level"), -128, 127)})
            out["android_battery_state"].append({**base, "timestamp": ts, "battery_state": _code(num(o.get("state")), ANDROID_BATTERY)})
        elif eid == 2:
            out["android_location"].append({**base, "timestamp": ts, "latitude": dec6(o.get("LATITUDE")), "longitude": dec6(o.get("LONGITUDE")), "accuracy": num(o.get("ACCURACY")), "altitude": num(o.get("ALTITUDE")), "source": as_text(o.get("PROVIDER"))})
            b = lambda k: o.get(k) if isinstance(o.get(k), bool) else ({"true": True, "false": False}.get(o.get(k).strip().lower()) if isinstance(o.get(k), str) else None)
            out["android_location_extras"].append({**base, "timestamp": ts, "satellites": as_int(o.get("STAELLITES"), -32768, 32767), "speed": num(o.get("SPEED")), "newworklocationsource": as_text(o.get("NEWWORKLOCATIONSOURCE")), "bearing": num(o.get("BEARING")), "hasbearing": b("HASBEARING"), "newworklocationtype": as_text(o.get("NEWWORKLOCATIONTYPE")), "hasspeed": b("HASSPEED"), "travelstate": as_text(o.get("TRAVELSTATE"))})
        elif eid == 91:
            gone = o.get("state") == "disconnected"
            out["android_wifi_connected"].append({**base, "timestamp": ts, "bssid": None if gone else as_text(o.get("bssid")), "ssid": None if gone else as_text(o.get("SSID"))})
        elif eid == 136:
            out["android_screen"].append({**base, "timestamp": ts, "lockstate": flag(o.get("screen_state"))})
        elif eid == 202:
            s, e = as_int(o.get("start_time"), -(2**63), 2**63 - 1), as_int(o.get("end_time"), -(2**63), 2**63 - 1)
            if s is None or e is None:
                continue
            tb = as_int(o.get("time_since_boot"), -(2**63), 2**63 - 1)
            out["android_steps"].append({**base, "start_time": s * 1000, "end_time": e * 1000, "steps": as_int(o.get("steps")), "steps_since_boot": as_int(o.get("steps_since_boot")), "time_since_boot": None if tb is None else int(tb / 1000) if abs(tb) < 2**52 else tb // 1000})
        elif eid == 301:
            out["android_notifications"].append({**base, "timestamp": ts, "fields": {k: as_text(v) for k, v in o.items()}})
        else:
            first = next(iter(o.values())) if o else None
            if not isinstance(first, list):
                continue
            if eid == 22:
                for i, e in enumerate(first):
                    e = e if isinstance(e, dict) else {}
                    ltu = as_int(e.get("last_time_used"), -(2**63), 2**63 - 1)
                    out["android_app_usage"].append({**base, "item": i, "timestamp": ltu * 1000 if ltu is not None and ltu >= 1696090012000 else None, "last_time_used": ltu, "time_in_foreground": as_int(e.get("time_in_foreground"), -(2**63), 2**63 - 1), "package_name": as_text(e.get("package_name")), "package_category": as_text(e.get("package_category"))})
                continue
            elements = list(enumerate(first)) or [(None, None)]
            for i, e in elements:
                e = e if isinstance(e, dict) else {}
                if eid == 9:
                    low = {k.lower(): v for k, v in e.items()}
                    out["android_wifi_scan"].append({**base, "item": i, "timestamp": ts, "bssid": as_text(low.get("bssid")), "ssid": as_text(low.get("ssid")), "frequency": num(low.get("frequency")), "capability": as_text(low.get("capability")), "level": num(low.get("level"))})
                else:
                    out["android_bluetooth"].append({**base, "item": i, "timestamp": ts, "bt_address": as_text(e.get("DEVICE")), "bt_rssi": as_int(e.get("RSSI")), "bt_name": None, "bt_class": as_text(e.get("CLASS"))})
    return out


# --- coverage ---------------------------------------------------------------------

TABLE_OF = {
    "ios_location": "LOCATION", "android_location": "LOCATION", "android_location_extras": "LOCATION_MORE",
    "android_location_ping": "LOCATION_PING", "ios_wifi_connected": "WIFI_CONNECTED", "android_wifi_connected": "WIFI_CONNECTED",
    "ios_wifi_state": "WIFI_STATE", "android_wifi_scan": "WIFI_SCANNED", "ios_bluetooth": "BLUETOOTH", "android_bluetooth": "BLUETOOTH",
    "ios_pedometer": "STEPS_IOS", "ios_health_steps": "STEPS", "android_steps": "STEPS", "ios_calls": "CALL_LOG", "android_calls": "CALL_LOG",
    "ios_activity": "ACTIVITY", "ios_brightness": "BRIGHTNESS", "ios_screen": "SCREEN", "android_screen": "SCREEN",
    "ios_battery_state": "BATTERY_STATE", "android_battery_state": "BATTERY_STATE", "ios_battery_level": "BATTERY_LEVEL",
    "android_battery_level": "BATTERY_LEVEL", "android_sms": "SMS", "android_app_usage": "APP_USAGE",
}
CORE = ("LOCATION", "ACTIVITY", "WIFI_CONNECTED", "BLUETOOTH", "SCREEN")


def records(rows_by_normaliser):
    for name, table in TABLE_OF.items():
        time_col = "start_time" if table in ("STEPS", "STEPS_IOS") else "timestamp"
        for r in rows_by_normaliser.get(name, []):
            if r["user_id"] is not None and r[time_col] is not None:
                yield table, r["user_id"], r[time_col]


def day_table(recs):
    out = {}
    for stream, uid, us in recs:
        day = local_of(us)[1]
        k = (stream, uid, day)
        n, a, b = out.get(k, (0, us, us))
        out[k] = (n + 1, min(a, us), max(b, us))
    return out


def runs(days):
    days = sorted(set(days))
    out, start, prev = [], None, None
    for d in days:
        if prev is None or d != prev + timedelta(days=1):
            if prev is not None:
                out.append((start, prev))
            start = d
        prev = d
    if prev is not None:
        out.append((start, prev))
    return out


def harmonize(participant_rows):
    out = set()
    for r in participant_rows:
        nick, oid = r["nickname"], r["_id"]
        m = re.match(r"(MC_|BMC_)[0-9]{4}", nick) if nick is not None else None
        harm = m.group(0) if m else None
        out.add((nick, harm, oid.replace("ObjectId(", "").replace(")", ""), None if nick is None else harm is not None))
    return out


def datestamp(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def study_windows(harmonized, surveys):
    by_code = defaultdict(list)
    for code, ds in surveys:
        if code is not None and ds is not None:
            by_code[code].append(ds)
    start = {c: sorted(v)[1].date() for c, v in by_code.items() if len(v) >= 2}
    return {(p, h, u, f, start.get(p), None if start.get(p) is None else start[p] + timedelta(days=27)) for p, h, u, f in harmonized}


def sensed_and_missing(day_rows, windows):
    sensed = {(u, d) for (s, u, d) in day_rows if s in CORE}
    cal = set()
    for p, h, u, f, s, e in windows:
        if s is not None:
            for i in range(28):
                cal.add((u, s + timedelta(days=i), i + 1))
    missing = {(u, d, i) for (u, d, i) in cal if (u, d) not in sensed}
    return sensed, cal, missing
