"""Coverage, overview and report against brute-force versions, on small tables and the odd-rows copy."""

import pytest

from brute_report import BruteStudy
from rows import brute_rows, diff, spark_rows
from sensecov.plans import queries as Q

_cache = {}


def study(spark, folder):
    if folder not in _cache:
        _cache[folder] = BruteStudy(spark, folder)
    return _cache[folder]


def _as_rows(items, columns):
    return [dict(zip(columns, [str(v) if hasattr(v, "isoformat") else v for v in it])) for it in items]


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_day_table(spark, folder):
    b = study(spark, folder)
    df = Q.stream_day_table(spark, folder)
    want = [dict(stream=s, user_id=u, day=str(d), n=n, first_ts=a, last_ts=z) for (s, u, d), (n, a, z) in b.days.items()]
    got = spark_rows(df)
    assert got == brute_rows(want, df.columns), diff(got, brute_rows(want, df.columns))


def test_stream_windows(spark, folder):
    b = study(spark, folder)
    df = Q.stream_windows(spark, folder)
    want = brute_rows(_as_rows(b.stream_windows(), ["stream", "user_id", "first_day", "last_day"]), df.columns)
    assert spark_rows(df) == want


def test_ema_windows(spark, folder):
    b = study(spark, folder)
    df = Q.ema_windows(spark, folder)
    want = brute_rows(_as_rows(b.ema_windows(), ["participantCode", "first_day", "last_day"]), df.columns)
    assert spark_rows(df) == want


def test_overview(spark, folder):
    b = study(spark, folder)
    df = Q.study_windows(spark, folder)
    cols = ["part_code", "part_code_harm", "user_id", "is_participant", "start_date", "end_date"]
    assert spark_rows(df) == brute_rows(_as_rows(b.windows, cols), df.columns)


def test_sensed_and_missing_days(spark, folder):
    b = study(spark, folder)
    sensed = Q.sensed_days(spark, folder)
    assert spark_rows(sensed) == brute_rows(_as_rows(b.sensed, ["user_id", "day"]), sensed.columns)
    missing = Q.missing_days(spark, folder)
    assert spark_rows(missing) == brute_rows(_as_rows(b.missing, ["user_id", "missing_date", "day_position"]), missing.columns)
    cal = Q.study_calendar(spark, folder)
    assert spark_rows(cal) == brute_rows(_as_rows(b.calendar, ["user_id", "day", "day_index"]), cal.columns)


def test_participant_report(spark, folder):
    b = study(spark, folder)
    df = Q.participant_report(spark, folder)
    got = spark_rows(df)
    want = brute_rows(b.report(), df.columns)
    assert got == want, diff(got, want)
