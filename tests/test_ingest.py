"""Ingest into a store: ledger, idempotent reruns, resume, stream selection."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from sensecov.plans import ingest as I
from sensecov.sources.raw import StudyInputs, phone_envelope
from sensecov.sources.store import StudyStore


def scratch():
    return tempfile.mkdtemp(prefix="sensecov-store-")


def brute_ledger(spark, folder):
    ios = [r.asDict() for r in spark.read.parquet(f"{folder}/ios_log.parquet").collect()]
    andr = [r.asDict() for r in spark.read.parquet(f"{folder}/android_log.parquet").collect()]
    out = {**brute.ios_rows(ios), **brute.android_rows(andr)}
    used = {(r["source_file"], r["rowid"]) for name, rows in out.items() if not name.endswith("device_info") for r in rows}
    led = {}
    for os_name, log, t in (("ios", ios, "event_time"), ("android", andr, "timestamp")):
        for r in log:
            sf = r["source_file"]
            rows, n_used, lo, hi, _ = led.get(sf, (0, set(), r[t], r[t], os_name))
            if (sf, r["rowid"]) in used:
                n_used = n_used | {r["rowid"]}
            led[sf] = (rows + 1, n_used, min(lo, r[t]), max(hi, r[t]), os_name)
    return {sf: (o, sf.split("/")[1], n, len(u), brute.micros(lo), brute.micros(hi), "ok") for sf, (n, u, lo, hi, o) in led.items()}


def ledger_dict(df):
    return {
        r.source_file: (r.os, r.account, r.rows, r.rows_used, r.first_event_us, r.last_event_us, r.status)
        for r in df.select("*", F.unix_micros("first_event").alias("first_event_us"), F.unix_micros("last_event").alias("last_event_us")).collect()
    }


def table_counts(store):
    return {t: store.read_table(t).count() for t in ("LOCATION", "WIFI_STATE", "DEVICE_INFO", "SMS")}


def test_full_ingest_ledger_and_rerun(spark, small):
    root = scratch()
    ledger = I.ingest_phone_logs(spark, small, store=root)
    assert ledger_dict(ledger) == brute_ledger(spark, small)
    store = StudyStore(spark, root)
    before = table_counts(store)
    assert before["LOCATION"] > 0
    again = I.ingest_phone_logs(spark, small, store=root)
    assert ledger_dict(again) == ledger_dict(ledger)
    assert table_counts(store) == before


def test_replayed_batch_replaces_its_output(spark, small):
    store = StudyStore(spark, scratch())
    inp = StudyInputs(spark, small)
    env = phone_envelope(inp.ios_log, inp.android_log)
    I.ingest_batch(store, env, 0)
    first = table_counts(store)
    I.ingest_batch(store, env, 0)
    assert table_counts(store) == first
    assert store.ledger().count() == env.select("source_file").distinct().count()


def test_resume_skips_done_files(spark, small):
    root = scratch()
    new = I.resume_ingest(spark, small, store=root)
    expected = {r.source_file for r in I.pending_files(spark, small).collect()}
    assert {r.source_file for r in new.collect()} == expected
    hist = spark.read.parquet(f"{small}/ingest_history.parquet")
    done = {r.source_file for r in hist.filter("status = 'ok'").collect()}
    assert not expected & done
    assert I.resume_ingest(spark, small, store=root).count() == 0


def test_selected_streams(spark, small):
    root = scratch()
    counts = {r.table: r.rows for r in I.ingest_selected_streams(spark, small, streams=[" location", "SCREEN", "screen"], store=root).collect()}
    assert set(counts) == {"LOCATION", "SCREEN"}
    store = StudyStore(spark, root)
    assert store.read_table("BLUETOOTH").count() == 0 and "bt_address" in store.read_table("BLUETOOTH").columns
    assert counts["LOCATION"] == store.read_table("LOCATION").count()


def test_a_later_ingest_fills_the_other_tables(spark, small):
    full, root = scratch(), scratch()
    ledger = I.ingest_phone_logs(spark, small, store=full)

    def per_file(r):
        return (r.source_file, r.table, r.rows)

    want = sorted(map(per_file, I.stored_counts(StudyStore(spark, full), list(I.ALL_TABLES)).collect()))
    got = I.complete_partial_ingest(spark, small, store=root).collect()
    assert sorted(map(per_file, got)) == want
    assert {r.table for r in got if r.run == 1} == {"LOCATION"}
    assert "LOCATION" not in {r.table for r in got if r.run == 2}
    # A third run has nothing to add, and the files' ledger rows add up to one full ingest.
    assert ledger_dict(I.ingest_phone_logs(spark, small, store=root)) == ledger_dict(ledger)
    assert sorted(map(per_file, I.stored_counts(StudyStore(spark, root), list(I.ALL_TABLES)).collect())) == want
    quarantine = [StudyStore(spark, r).read("quarantine").count() for r in (full, root)]
    assert quarantine[0] == quarantine[1]


def test_unknown_stream_writes_nothing(spark, small):
    root = os.path.join(scratch(), "store")
    with pytest.raises(ValueError):
        I.ingest_selected_streams(spark, small, streams=["LOCATION", "NOPE"], store=root)
    assert not os.path.exists(root)


def test_quarantine_reasons_cover_dropped_rows(spark, odd):
    q = I.quarantine_rejected_rows(spark, odd)
    reasons = Counter(r.reason for r in q.collect())
    assert set(reasons) <= {"null_payload", "bad_utf8", "malformed", "no_account", "no_time"}
    assert reasons["null_payload"] > 0 and reasons["bad_utf8"] > 0 and reasons["malformed"] > 0


@pytest.mark.parametrize("os_name", ["ios", "android"])
def test_normalise_counts_match_normalisers(spark, small, os_name):
    from sensecov.operators.tables import BY_NAME
    from sensecov.plans import queries as Q

    job = I.normalise_ios_events if os_name == "ios" else I.normalise_android_events
    got = {r.table: r.rows for r in job(spark, small, store=scratch()).collect()}
    expected = {}
    for name in dir(Q):
        if name.startswith(f"{os_name}_") and callable(getattr(Q, name)):
            table = "DEVICE_INFO" if name.endswith("device_info") else BY_NAME[name].table
            expected[table] = expected.get(table, 0) + getattr(Q, name)(spark, small).count()
    assert got == {t: n for t, n in expected.items() if n > 0}
