"""Event timeline against a brute-force version."""

import pytest

import brute
from rows import brute_rows, diff, spark_rows
from sensecov.plans import queries as Q

STREAMS = {"ios_activity": "ACTIVITY", "ios_location": "LOCATION", "android_location": "LOCATION", "ios_bluetooth": "BLUETOOTH", "android_bluetooth": "BLUETOOTH"}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_event_timeline(spark, request, which):
    folder = request.getfixturevalue(which)
    read = lambda n: [r.asDict() for r in spark.read.parquet(f"{folder}/{n}.parquet").collect()]
    out = {**brute.ios_rows(read("ios_log")), **brute.android_rows(read("android_log"))}
    latest = {}
    accounts = set()
    for r in read("participant"):
        uid = r["_id"].replace("ObjectId(", "").replace(")", "")
        accounts.add(uid)
        if r["nickname"] is not None:
            key = (r["createdAt"], r["nickname"])
            if uid not in latest or key > latest[uid]:
                latest[uid] = key
    want = []
    for name, stream in STREAMS.items():
        for row in out[name]:
            if row["user_id"] in accounts and row["timestamp"] is not None:
                nick = latest.get(row["user_id"], (None, None))[1]
                want.append({"user_id": row["user_id"], "nickname": nick, "stream": stream, "timestamp": row["timestamp"]})
    df = Q.event_timeline(spark, folder)
    got = spark_rows(df)
    assert got == brute_rows(want, df.columns), diff(got, brute_rows(want, df.columns))
