"""Calls, steps, app time, clocks and account links against row-by-row versions of the same rules."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

import brute
from sensecov.operators.clocks import repair_clocks
from sensecov.operators.linkage import link_accounts
from sensecov.operators.phone_calls import ios_whole_calls
from sensecov.operators.usage import daily_app_time, daily_steps
from sensecov.plans import phone_use as U

FLOOR = 1_696_090_012.0


@pytest.fixture(params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, lambda name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def instant(us):
    return None if us is None else datetime.fromtimestamp(us // 1_000_000, timezone.utc).replace(tzinfo=None, microsecond=us % 1_000_000)


def micros(t):
    return None if t is None else round(t.timestamp() * 1_000_000)


def test_calls_equal_a_walk_through_their_states(spark, case):
    folder, read = case
    want, calls = set(), defaultdict(list)
    for r in brute.ios_rows(read("ios_log") + read("ios_call_log"))["ios_calls"]:
        if r["callid"] is not None:
            calls[r["user_id"], r["callid"]].append((r["timestamp"], (r["calltype"] or "").lower(), r["duration"]))
    for (user, call), events in calls.items():
        events.sort(key=lambda e: e[0])
        states = [s for _, s, _ in events]
        answered = next((t for t, s, _ in events if s == "connected"), None)
        ended = next((t for t, s, _ in reversed(events) if s == "disconnected"), None)
        talk = max((d for *_, d in events if d is not None), default=None)
        if {"dialing", "outgoing"} & set(states):
            kind = "outgoing"
        elif "missed" in states:
            kind = "missed"
        elif "incoming" in states:
            kind = "incoming" if answered is not None or (talk or 0) > 0 else "missed"
        else:
            kind = None
        want.add(("ios", user, call, events[0][0], answered, ended, kind, talk))
    talks = defaultdict(list)
    for r in brute.android_rows(read("android_log") + read("android_usage_log"))["android_calls"]:
        talks[r["user_id"], r["callid"], r["timestamp"], r["calltype"]].append(r["duration"])
    for (user, call, at, kind), found in talks.items():
        want.add(("android", user, call, at, None, None, kind, max((d for d in found if d is not None), default=None)))
    got = U.reconstruct_calls(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.os, r.user_id, r.call_id, micros(r.started_at), micros(r.answered_at), micros(r.ended_at), r.type, r.talk_s) for r in got} == want


def test_type_of_a_call(spark):
    at = datetime(2024, 5, 1, 12)
    states = {  # made up for the test: what each call passed through, and its longest duration
        "a": (["INCOMING", "Connected"], None, "incoming"),
        "b": (["incoming"], 3.0, "incoming"),
        "c": (["incoming", "disconnected"], 0.0, "missed"),
        "d": (["incoming", "connected", "missed"], 3.0, "missed"),
        "e": (["missed", "dialing"], None, "outgoing"),
        "f": (["unknown", None], None, None),
    }
    rows = [("u", c, at, s, d) for c, (passed, d, _) in states.items() for s in passed] + [("u", None, at, "incoming", 1.0)]
    found = ios_whole_calls(spark.createDataFrame(rows, "user_id string, callid string, timestamp timestamp, calltype string, duration double"))
    assert {r.call_id: r.type for r in found.collect()} == {c: kind for c, (*_, kind) in states.items()}


def steps_by_reading(readings):
    """{(user, day): [steps, restarts]} from (user, end in µs, counter, seconds running)."""
    best = {}
    for user, end, counter, running in readings:
        best[user, end] = max(best.get((user, end), (counter, running)), (counter, running))
    days, last = defaultdict(lambda: [0, 0]), {}
    for (user, end), (counter, running) in sorted(best.items(), key=lambda x: (x[0][0] or "", x[0][1])):
        day = days[user, brute.local_of(end)[1]]
        if user in last:
            last_end, last_counter = last[user]
            restarted = counter < last_counter or running * 1_000_000 < end - last_end
            day[0] += counter if restarted else counter - last_counter
            day[1] += restarted
        last[user] = end, counter
    return dict(days)


def test_daily_steps(spark, case):
    folder, read = case
    rows = brute.android_rows(read("android_usage_log"))["android_steps"]
    readings = [(r["user_id"], r["end_time"], r["steps_since_boot"], r["time_since_boot"]) for r in rows]
    want = steps_by_reading([r for r in readings if r[2] is not None and r[3] is not None])
    got = U.daily_steps(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {(r.user_id, r.day): [r.steps, r.restarts] for r in got} == want


def test_steps_across_midnight_restarts_and_lost_days(spark):
    noon = 1_714_557_600  # 2024-05-01 12:00 in Zurich
    day = 86_400
    readings = [  # made up for the test: seconds since noon, steps since the start, seconds since the start
        (0, 100, 9000), (60, 130, 9060), (60, 120, 9060),  # repeated with an older count
        (3 * day, 900, 9000 + 3 * day),  # two days of reports are lost
        (3 * day + 600, 950, 300),  # a restart that the counter does not show
        (4 * day, 20, day),  # the counter fell
    ]
    rows = [("u", instant((noon + t) * 1_000_000), c, r) for t, c, r in readings] + [("u", instant(noon * 1_000_000), None, 1)]
    frame = spark.createDataFrame(rows, "user_id string, end_time timestamp, steps_since_boot int, time_since_boot bigint")
    got = {str(r.day): (r.steps, r.restarts) for r in daily_steps(frame).collect()}
    assert got == {"2024-05-01": (30, 0), "2024-05-04": (770 + 950, 1), "2024-05-05": (20, 1)}


def test_daily_app_time(spark, case):
    folder, read = case
    log = read("android_usage_log")
    at = {(r["source_file"], r["rowid"]): brute.micros(r["timestamp"]) for r in log}
    best = {}
    for r in brute.android_rows(log)["android_app_usage"]:
        if r["package_name"] is not None and r["time_in_foreground"] is not None:
            key = (r["user_id"], r["package_name"], at[r["source_file"], r["rowid"]])
            best[key] = max(best.get(key, r["time_in_foreground"]), r["time_in_foreground"])
    want, last = Counter(), {}
    for (user, app, us), value in sorted(best.items(), key=lambda x: (x[0][0] or "", *x[0][1:])):
        key = user, brute.local_of(us)[1], app
        before = last.get(key, 0)
        want[key] += value if value < before else value - before
        last[key] = value
    got = U.daily_app_time(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {(r.user_id, r.day, r.package_name): r.foreground_ms for r in got} == dict(want)


def test_app_time_across_a_restart(spark):
    at = [datetime(2024, 5, 1, h) for h in (8, 9, 10, 11, 11)]
    rows = [("u", t, "app", v) for t, v in zip(at, (100, 300, 50, 60, 80))] + [("u", at[0], None, 5), ("u", at[0], "idle", 0)]
    found = daily_app_time(spark.createDataFrame(rows, "user_id string, taken_at timestamp, package_name string, time_in_foreground bigint"))
    assert {r.package_name: r.foreground_ms for r in found.collect()} == {"app": 380, "idle": 0}


def clocks_by_search(rows):
    """[(file, rowid, epoch, estimated)] with neighbours found by looking at every row of the file."""
    files, out = defaultdict(list), []
    sound = lambda s: s is not None and math.isfinite(s) and s >= FLOOR
    for file, rowid, s in rows:
        if sound(s):
            files[file].append((rowid, s))
    for found in files.values():
        found.sort()
    for file, rowid, s in rows:
        if sound(s):
            out.append((file, rowid, s, False))
            continue
        before = [p for p in files[file] if p[0] < rowid][-1:]
        after = [p for p in files[file] if p[0] > rowid][:1]
        if before and after:
            (r0, s0), (r1, s1) = before[0], after[0]
            s = s0 + (s1 - s0) * (rowid - r0) / (r1 - r0)
        else:
            s = (before or after or [(0, None)])[0][1]
        out.append((file, rowid, s, True))
    return out


def rounded(rows):
    return Counter((f, r, None if s is None else round(s, 3), e) for f, r, s, e in rows)


def test_repaired_clocks(spark, case):
    folder, read = case
    rows = [(r["source_file"], r["rowid"], r["event_time"]) for r in read("ios_log")]
    rows += [(r["source_file"], r["rowid"], r["timestamp"]) for r in read("android_log")]
    got = U.repair_clocks(spark, folder).collect()
    assert rounded((r.source_file, r.rowid, r.epoch_s, r.estimated) for r in got) == rounded(clocks_by_search(rows))
    assert all(str(r.day) >= "2023-09-30" for r in got if r.day)


def test_clocks_whatever_the_block(spark):
    times = [None, FLOOR + 100, float("nan"), 12.0, float("inf"), FLOOR + 50, FLOOR - 1, *[0.0] * 5, FLOOR + 400, -3.0]
    rows = [("f", 3 * i, "ios", s) for i, s in enumerate(times)] + [("none", i, "ios", 5.0) for i in range(3)] + [("all", 7, "ios", FLOOR)]
    frame = spark.createDataFrame(rows, "source_file string, rowid bigint, os string, epoch_s double")
    want = rounded(clocks_by_search([(f, r, s) for f, r, _, s in rows]))
    for block_rows in (1, 4, 10, 1000):
        found = repair_clocks(frame, block_rows=block_rows).collect()
        assert rounded((r.source_file, r.rowid, r.epoch_s, r.estimated) for r in found) == want


def groups_by_search(pairs, codes, accounts):
    """{user: (group, accounts, devices, codes, shared)} by following links from account to account."""
    marks, owners = defaultdict(set), defaultdict(set)
    for kind, rows in (("device", pairs), ("code", codes)):
        for user, mark in rows:
            if user is not None and mark is not None and (kind == "code" or mark.strip()):
                marks[user].add((kind, mark))
                owners[kind, mark].add(user)
    out = {}
    for start in accounts:
        group, todo = {start}, [start]
        while todo:
            for mark in marks[todo.pop()]:
                todo += owners[mark] - group
                group |= owners[mark]
        held = set().union(*(marks[u] for u in group))
        shared = any(kind == "device" and len(owners[kind, mark]) > 1 for kind, mark in marks[start])
        out[start] = min(group), len(group), sum(k == "device" for k, _ in held), sum(k == "code" for k, _ in held), shared
    return out


def found_groups(frame):
    rows = frame.collect()
    out = {r.user_id: (r.group_id, r.accounts, r.devices, r.codes, r.shared_device) for r in rows}
    assert len(out) == len(rows)
    return out


def test_linked_accounts(spark, case):
    folder, read = case
    pairs = {(r["user_id"], r["device_id"]) for n in ("ios_log", "ios_call_log") for r in read(n)}
    people = [(user, code) for _, code, user, _ in brute.harmonize(read("participant"))]
    accounts = {u for u, _ in pairs} | {u for u, _ in people} | {brute.android_account(r["source_file"]) for r in read("android_log")}
    assert found_groups(U.link_accounts(spark, folder)) == groups_by_search(pairs, people, accounts - {None})


def test_long_chains_of_shared_phones(spark):
    order = [(i * 37) % 101 for i in range(101)]  # neighbours in the chain have distant names
    pairs = [(f"u{order[i]:03}", f"d{i + j}") for i in range(101) for j in (0, 1)]
    pairs += [("x1", " "), ("x2", " "), ("x3", ""), ("x4", ""), (None, "d1"), ("x5", None), ("y1", "same"), ("y2", "SAME"), *pairs[:5]]
    codes = [("x1", "MC_0001"), ("x5", "MC_0001"), ("u005", "MC_0002"), ("y1", None)]
    ios = spark.createDataFrame(pairs, "user_id string, device_id string")
    android = spark.createDataFrame([("x2",), ("z",), (None,)], "user_id string")
    people = spark.createDataFrame(codes, "user_id string, part_code_harm string")
    accounts = {u for u, _ in pairs if u} | {"z"}
    assert found_groups(link_accounts(ios, android, people)) == groups_by_search(pairs, codes, accounts)
