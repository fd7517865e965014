"""Cohort summaries on small hand-made reports."""

from pyspark.sql import functions as F

from sensecov.operators import cohort, report

REPORT_SCHEMA = "part_code_harm string, tot_days_ps bigint, ema_missed_pct double, dates_no_ps_idx array<int>"


def rep(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_box_summary_example(spark):
    values = spark.createDataFrame([("m", float(v)) for v in (1, 2, 3, 10)], "measure string, v double")
    r = cohort.box_summary(values).first()
    assert (r.n, r.q1, r.median, r.q3) == (4, 1.75, 2.5, 4.75)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 4.75, [10.0])


def test_missed_ema_histogram_bins(spark):
    r = rep(spark, [(f"p{i}", 0, v, []) for i, v in enumerate([-2.86, 0.0, 25.0, 100.0, 99.9])] + [("q", 0, None, [])])
    got = {x.bin: (x.lo, x.hi, x.n) for x in cohort.missed_ema_histogram(r).collect()}
    assert len(got) == 10
    assert got[1] == (0.0, 10.0, 1) and got[3] == (20.0, 30.0, 1) and got[10] == (90.0, 100.0, 2)
    assert sum(v[2] for v in got.values()) == 4


def test_missed_ema_histogram_in_four_bins(spark):
    r = rep(spark, [(f"p{i}", 0, v, []) for i, v in enumerate([-2.86, 0.0, 25.0, 100.0])])
    got = [x.n for x in cohort.missed_ema_histogram(r, n_bins=4).orderBy("bin").collect()]
    assert got == [1, 1, 0, 1]


def test_sensed_days_histogram(spark):
    r = rep(spark, [("a", 3, 0.0, []), ("b", None, 0.0, []), ("c", 8, 0.0, []), ("d", 13, 0.0, [])])
    rows = cohort.sensed_days_histogram(r).orderBy("bin").collect()
    assert [x.n for x in rows] == [1, 1, 0, 1, 1]
    assert rows[0].label == "0-2" and rows[-1].hi == 13.0


def test_sensed_days_histogram_equal_values_and_empty(spark):
    rows = cohort.sensed_days_histogram(rep(spark, [("a", 4, 0.0, []), ("b", 4, 0.0, [])])).orderBy("bin").collect()
    assert rows[0].lo == 3.5 and rows[-1].hi == 4.5 and sum(x.n for x in rows) == 2
    assert cohort.sensed_days_histogram(rep(spark, [])).count() == 0


def test_covered_days_and_dropout(spark):
    r = rep(spark, [("a", 1, 0.0, [3, 28]), ("b", 1, 0.0, []), ("c", 1, 0.0, None), ("d", 1, 0.0, [3, 3, None])])
    covered = {x.part_code_harm: x.dates_ps_idx for x in cohort.covered_day_indices(r).collect()}
    assert set(covered) == {"a", "b", "d"}
    assert covered["a"] == [d for d in range(1, 29) if d not in (3, 28)] and covered["b"] == list(range(1, 29))
    curve = {(x.day_index, x.category): x.n for x in cohort.dropout_curve(cohort.covered_day_indices(r)).collect()}
    assert len(curve) == 84
    assert curve[(3, "with_data")] == 1 and curve[(3, "without_data")] == 2 and curve[(3, "total")] == 3
    assert curve[(1, "with_data")] == 3


def test_compliance_arithmetic(spark):
    codes = spark.createDataFrame([("MC_0001", "C1", "u1", True, None, None), ("MC_0002", "C2", "u2", True, None, None)], "part_code_harm string, part_code string, user_id string, is_participant boolean, start_date date, end_date date")
    import datetime as dt

    surveys = spark.createDataFrame(
        [("C1", dt.datetime(2024, 1, 1))] * 61 + [("C2", dt.datetime(2024, 1, 1))] * 73 + [("C2", None)],
        "participantCode string, datestamp timestamp_ntz",
    )
    got = {r.part_code_harm: (r.ema_count, r.ema_missed, r.ema_missed_pct) for r in report.ema_compliance(report.Overview(codes), surveys).collect()}
    assert got == {"MC_0001": (60, 10, 14.29), "MC_0002": (72, -2, -2.86)}


def test_grid_sums_to_record_counts(spark):
    import datetime as dt

    counts = spark.createDataFrame(
        [("u", "LOCATION", dt.date(2024, 1, 1), 3), ("u", "SCREEN", dt.date(2024, 1, 4), 2), ("v", "SCREEN", dt.date(2024, 2, 1), 1)],
        "user_id string, stream string, day date, n bigint",
    )
    from sensecov.operators.coverage import daily_count_grid

    grid = daily_count_grid(counts)
    assert grid.count() == 2 * 4 + 1
    assert grid.agg(F.sum("n")).first()[0] == 6
