"""Dropout, variable values and contacts against versions that look at every row."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import brute
from sensecov.operators.cohort import dropout_survival
from sensecov.operators.contacts import daily_sketches, distinct_contacts
from sensecov.operators.report import Overview
from sensecov.operators.variables import survey_variable_values
from sensecov.plans import queries as Q
from sensecov.plans.study import Study


@pytest.fixture(params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, lambda name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def survival_by_day(people, sensed):
    """Rows of the curve from {person: (start, accounts)} and the set of (account, day)."""
    days = {p: {d for a, d in sensed if a in accounts} for p, (_, accounts) in people.items()}
    newest = max((d for found in days.values() for d in found), default=None)
    ends = []
    for p, (start, _) in people.items():
        last = max((i for i in range(1, 29) if start + timedelta(days=i - 1) in days[p]), default=0)
        ends.append((last, last == 28 or newest is None or start + timedelta(days=27) > newest))
    rows, survival = [], 1.0
    for day in range(29):
        at_risk = sum(last >= day for last, _ in ends)
        dropped, censored = ends.count((day, False)), ends.count((day, True))
        survival *= 1 - dropped / at_risk if at_risk else 1
        rows.append((day, at_risk, dropped, censored, pytest.approx(survival)))
    return rows


def test_survival_of_the_study(spark, case):
    folder, _ = case
    accounts = defaultdict(set)
    for r in Study(spark, folder).overview.accounts.collect():
        accounts[r.part_code_harm].add(r.user_id)
    people = {r.part_code_harm: (r.start_date, accounts[r.part_code_harm]) for r in Q.participant_study_period(spark, folder).collect() if r.start_date}
    sensed = {(r.user_id, r.day) for r in Q.sensed_days(spark, folder).collect()}
    assert sorted(map(tuple, Q.dropout_survival(spark, folder).collect())) == survival_by_day(people, sensed)


@pytest.mark.parametrize("with_data", [True, False])
def test_survival_by_hand(spark, with_data):
    start = datetime(2024, 5, 1).date()
    late = start + timedelta(days=20)
    people = {"a": (start, {"1", "2"}), "b": (start, {"3"}), "c": (start, {"4"}), "d": (late, {"5"}), "e": (start, {"6"})}
    sensed = {("1", 3), ("2", 10), ("3", 28), ("4", 5), ("4", -2), ("5", 24), ("4", 40)} if with_data else set()
    sensed = {(a, start + timedelta(days=i - 1)) for a, i in sensed}
    period = spark.createDataFrame([(p, s) for p, (s, _) in people.items()] + [("f", None)], "part_code_harm string, start_date date")
    accounts = spark.createDataFrame([(p, a) for p, (_, of) in people.items() for a in of], "part_code_harm string, user_id string")
    found = sorted(map(tuple, dropout_survival(period, accounts, spark.createDataFrame(list(sensed), "user_id string, day date")).collect()))
    assert found == survival_by_day(people, sensed)


def local_micros(at):
    us = round((at.replace(tzinfo=at.tzinfo or timezone.utc) - brute.EPOCH).total_seconds()) * 1_000_000
    return brute.local_of(us)[0]


def changes_of(row):
    """[(instant, current, value)] of one variable row."""
    found = [(row["updatedAt"].astimezone(timezone.utc), True, row["value"])]
    try:
        entries = json.loads(row["formerVariableValues"] or "")
    except ValueError:
        return found
    if isinstance(entries, list) and all(isinstance(e, dict) for e in entries):
        for e in entries:
            if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", str(e.get("changedAt"))):
                found.append((datetime.fromisoformat(e["changedAt"]), False, e.get("value")))
    return found


def values_by_search(surveys, people, variables):
    """{(wave, id, name): (person, value, changed_at)} by looking at every change for each survey."""
    changes = defaultdict(lambda: defaultdict(list))
    for v in variables:
        for person in people[v["participant"].removeprefix("ObjectId(").removesuffix(")")]:
            changes[person][v["name"]] += changes_of(v)
    out = {}
    for wave, number, person, at in surveys:
        for name, found in changes[person].items():
            valid = max((c for c in found if local_micros(c[0]) <= at), default=None)
            out[wave, number, name] = (person, valid and valid[2], valid and valid[0].timestamp())
    return out


def found_values(frame):
    rows = frame.collect()
    out = {(r.wave, r.id, r.name): (r.part_code_harm, r.value, r.changed_at and r.changed_at.timestamp()) for r in rows}
    assert len(out) == len(rows)
    return out


def test_variables_at_surveys(spark, case):
    folder, read = case
    s = Study(spark, folder)
    codes, people = {r.part_code: r.part_code_harm for r in s.overview.codes.collect()}, defaultdict(set)
    for r in s.overview.accounts.collect():
        people[r.user_id].add(r.part_code_harm)
    surveys = {(r.wave, r.id, codes[r.participantCode], r.datestamp) for r in s.ema.collect() if r.datestamp and r.participantCode in codes}
    want = values_by_search(surveys, people, read("participant_variable"))
    assert found_values(Q.survey_variable_values(spark, folder)) == want and want


def test_odd_histories(spark):
    at = datetime(2024, 5, 1, 10, tzinfo=timezone.utc)
    entry = '{"value":"old","changedAt":"2024-04-01T08:00:00Z"}'
    histories = {  # made up for the test
        "none": None, "list": f"[{entry}]", "cut": f"[{entry},", "twice": f"[{entry}],[{entry}]", "object": entry, "word": "[1]",
        "time": '[{"value":"old","changedAt":"yesterday"}]', "number": '[{"value":1.50,"changedAt":"2024-04-01T08:00:00Z"}]',
        "tie": '[{"value":"zz","changedAt":"2024-05-01T10:00:00Z"}]', "quotes": '[{"value":" [a] \\"b\\" ","changedAt":"2024-04-01T08:00:00Z"}]',
    }
    variables = spark.createDataFrame([("ObjectId(u)", n, "new", h, at) for n, h in histories.items()], "participant string, name string, value string, formerVariableValues string, updatedAt timestamp")
    people = Overview(spark.createDataFrame([("MC_0001_a", "MC_0001", "u")], "part_code string, part_code_harm string, user_id string"))
    surveys = spark.createDataFrame([(1, 7, "MC_0001_a", datetime(2024, 4, 20)), (1, 8, "MC_0001_a", datetime(2024, 5, 1, 12))], "wave int, id bigint, participantCode string, datestamp timestamp_ntz")
    found = found_values(survey_variable_values(people, surveys, variables))
    early = {n: found[1, 7, n][1] for n in histories}
    assert early == {**dict.fromkeys(histories), "list": "old", "number": "1.50", "quotes": ' [a] "b" '}
    assert {found[1, 8, n][1] for n in histories} == {"new"}


def exact_contacts(rows):
    days = defaultdict(lambda: (set(), set()))
    for kind, user, us, address in rows:
        day = brute.local_of(us)[1]
        for key in (("day", day), ("week", day - timedelta(days=day.weekday()))):
            found = days[user, *key][kind]
            if address is not None:
                found.add(address.lower())
    return {k: tuple(map(len, v)) for k, v in days.items()}


def test_contacts_are_near_the_exact_numbers(spark, case):
    folder, read = case
    out = {**brute.ios_rows(read("ios_log")), **brute.android_rows(read("android_log"))}
    rows = [(0, r["user_id"], r["timestamp"], r["bssid"]) for r in out["android_wifi_scan"]]
    rows += [(1, r["user_id"], r["timestamp"], r["bt_address"]) for n in ("ios_bluetooth", "android_bluetooth") for r in out[n]]
    want = exact_contacts(r for r in rows if r[1] is not None and r[2] is not None)
    got = Q.distinct_contacts(spark, folder).collect()
    assert len(got) == len(want) > 0
    for r in got:
        assert (r.networks, r.devices) == pytest.approx(want[r.user_id, r.period, r.first_day], rel=0.1)


def test_many_contacts(spark):
    monday = datetime(2024, 5, 6, 12)
    wifi = [("u", monday + timedelta(days=d), f"Net{(i + 500 * d):05}") for d in range(7) for i in range(3000)] + [("v", monday, None)]
    wifi = spark.createDataFrame(wifi, "user_id string, timestamp timestamp, bssid string")
    nothing = spark.createDataFrame([], "user_id string, timestamp timestamp, bt_address string")
    got = {(r.user_id, r.period, r.first_day.day): r.networks for r in distinct_contacts(daily_sketches(wifi, nothing)).collect()}
    assert Counter(p for _, p, _ in got) == {"day": 8, "week": 2}
    assert got["u", "week", 6] == pytest.approx(6000, rel=0.05) and got["u", "day", 9] == pytest.approx(3000, rel=0.05) and got["v", "week", 6] == 0
