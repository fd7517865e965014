"""Jobs against their reference SQL, run by DuckDB over the same raw tables."""

import tempfile

import duckdb
import pytest

from rows import diff, duck_rows, spark_rows
from sensecov.plans import ingest as I
from sensecov.plans import queries as Q
from sensecov.sqlfiles import REFERENCE_SQL, reference_sql
from sensecov.sources.raw import RAW_TABLES

JOBS = {
    "harmonize_participants": Q.harmonize_participants,
    "study_windows": Q.study_windows,
    "study_calendar": Q.study_calendar,
    "ema_timespan": Q.ema_timespan,
    "ema_windows": Q.ema_windows,
    "discharge_dates": Q.discharge_dates,
    "participant_study_period": Q.participant_study_period,
    "participant_ema_span": Q.participant_ema_span,
    "ema_compliance": Q.ema_compliance,
    "android_device_info": Q.android_device_info,
    "load_ema": lambda spark, folder: I.load_ema_table(spark, folder, store=tempfile.mkdtemp(prefix="sensecov-store-")),
    "localize_events": Q.localize_events,
    "read_phone_envelope": Q.read_phone_envelope,
    "pending_files": I.pending_files,
}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = JOBS[name](spark, folder)
    got = spark_rows(df)
    want = duck_rows(duck(folder), reference_sql(name), df.columns)
    assert got == want, diff(got, want)
