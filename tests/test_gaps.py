"""Gaps within days against brute-force versions over the same rows."""

import datetime as dt
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

import brute
from sensecov.operators import participants
from sensecov.operators.gaps import participant_gap_report
from sensecov.operators.report import Overview
from sensecov.plans import queries as Q
from sensecov.plans.study import Study

ZURICH = ZoneInfo("Europe/Zurich")
CORE = {
    "ios_location": "location",
    "android_location": "location",
    "ios_activity": "activity",
    "ios_wifi_connected": "wifi_connected",
    "android_wifi_connected": "wifi_connected",
    "ios_bluetooth": "bluetooth",
    "android_bluetooth": "bluetooth",
    "ios_screen": "screen",
    "android_screen": "screen",
}


def local(us):
    whole, part = divmod(us, 1_000_000)
    return dt.datetime.fromtimestamp(whole, ZURICH).replace(tzinfo=None, microsecond=part)


@pytest.fixture(params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    read = lambda n: [r.asDict() for r in spark.read.parquet(f"{folder}/{n}.parquet").collect()]
    return folder, {**brute.ios_rows(read("ios_log")), **brute.android_rows(read("android_log"))}


def core_records(out):
    return [
        (r["user_id"], stream, local(r["timestamp"]))
        for name, stream in CORE.items()
        for r in out[name]
        if r["user_id"] is not None and r["timestamp"] is not None
    ]


def test_hours_with_sensing(spark, case):
    folder, out = case
    seen = defaultdict(set)
    for user, _, at in core_records(out):
        seen[user, at.date()].add(at.hour)
    want = set()
    for r in Q.study_calendar(spark, folder).collect():
        hours = seen.get((r.user_id, r.day), set())
        want.add((r.user_id, r.day, r.day_index, tuple(sorted(hours)), len(hours), len(set(range(8, 18)) - hours)))
    got = [(r.user_id, r.day, r.day_index, tuple(r.hours), r.hours_ps, r.hr_no_ps) for r in Q.hourly_coverage(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def ping_gaps(out):
    fixes = defaultdict(list)
    for r in out["android_location"]:
        if r["latitude"] is not None and r["longitude"] is not None:
            fixes[r["user_id"]].append(r["timestamp"])
    days = defaultdict(lambda: [0, 0, 0])
    for user, us in {(r["user_id"], r["timestamp"]) for r in out["android_location_ping"] if r["user_id"] is not None}:
        day = days[user, local(us).date()]
        day[0] += 1
        if not any(us <= f <= us + 600_000_000 for f in fixes[user]):
            day[1] += 1
            day[2] += 8 <= local(us).hour < 18
    return {k: tuple(v) for k, v in days.items()}


def test_location_attempts_without_a_fix(spark, case):
    folder, out = case
    got = {(r.user_id, r.day): (r.attempts, r.no_fix, r.missing_gps_pings) for r in Q.location_ping_gaps(spark, folder).collect()}
    assert got == ping_gaps(out)


def test_gaps_per_participant(spark, case):
    folder, out = case
    s = Study(spark, folder)
    hourly, pings = s.hourly.collect(), ping_gaps(out)
    accounts = defaultdict(set)
    for r in s.overview.accounts.collect():
        accounts[r.part_code_harm].add(r.user_id)
    want = {}
    for r in s.compliance.collect():
        days = [h for h in hourly if h.user_id in accounts[r.part_code_harm]]
        tried = [pings[d][2] for d in {(h.user_id, h.day) for h in days} & set(pings)]
        missing = sum(h.hr_no_ps for h in days)
        want[r.part_code_harm] = (missing, pytest.approx(missing * 10 / len(days), abs=0.0051)) if days else (None, None)
        want[r.part_code_harm] += (sum(tried) if tried else None,)
    got = {r.part_code_harm: (r.hr_no_ps, r.hr_no_ps_pct, r.missing_gps_pings) for r in Q.participant_gap_report(spark, folder).collect()}
    assert got == want


def test_attempts_count_once_when_study_periods_overlap(spark):
    day = dt.date(2024, 5, 1)
    windows = spark.createDataFrame([("MC_0001_a", "MC_0001", "u"), ("MC_0001_b", "MC_0001", "u")], "part_code string, part_code_harm string, user_id string")
    hourly = spark.createDataFrame([("u", day, 1, 4), ("u", day, 3, 4)], "user_id string, day date, day_index int, hr_no_ps int")
    pings = spark.createDataFrame([("u", day, 3)], "user_id string, day date, missing_gps_pings bigint")
    people = spark.createDataFrame([("MC_0001",), ("MC_0002",)], "part_code_harm string")
    found = participant_gap_report(people, Overview(windows), hourly, pings).collect()
    assert sorted(map(tuple, found)) == [("MC_0001", 8, 40.0, 3), ("MC_0002", None, None, None)]


def test_sensing_before_surveys(spark, case):
    folder, out = case
    s = Study(spark, folder)
    people, codes = defaultdict(set), {r.part_code: r.part_code_harm for r in s.overview.codes.collect()}
    for r in s.overview.accounts.collect():
        people[r.user_id].add(r.part_code_harm)
    records = defaultdict(list)
    for user, stream, at in core_records(out):
        for person in people[user]:
            records[person].append((stream, at))
    want = {}
    for r in s.ema.collect():
        if r.datestamp is not None and r.participantCode in codes:
            person = codes[r.participantCode]
            n = Counter(stream for stream, at in records[person] if r.datestamp - dt.timedelta(hours=1) < at <= r.datestamp)
            want[r.wave, r.id] = (person, r.datestamp, n["location"], n["activity"], n["wifi_connected"], n["bluetooth"], n["screen"])
    rows = Q.survey_sensing_context(spark, folder).collect()
    assert {(r.wave, r.id): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_codes_are_repaired(spark):
    people = spark.createDataFrame(
        [("a", "MC_1⁰499"), ("b", " mc_0123_a"), ("c", "test_7"), ("c", "test_7"), ("d", None), ("e", "MC_0123")], "_id string, nickname string"
    )
    ema = spark.createDataFrame([("MC_0123",), ("MC_0123",), ("BMC_００0₇",), (None,)], "participantCode string")
    got = {r.code: tuple(r)[1:] for r in participants.repair_participant_codes(people, ema).collect()}
    assert got == {
        "MC_1⁰499": (None, "MC_1049", 1, 0),
        " mc_0123_a": (None, "MC_0123", 1, 0),
        "test_7": (None, None, 1, 0),
        "MC_0123": ("MC_0123", "MC_0123", 1, 2),
        "BMC_００0₇": (None, "BMC_0007", 0, 1),
    }
