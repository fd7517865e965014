"""Cohort summaries over the real report against brute-force versions."""

import math

import pytest

from brute_report import BruteStudy
from sensecov.plans import queries as Q


def quantile(xs, p):
    xs = sorted(xs)
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


@pytest.fixture(params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, BruteStudy(spark, folder).report()


def test_histograms(spark, case):
    folder, rep = case
    tot = [float(r["tot_days_ps"] or 0) for r in rep]
    lo0, hi0 = min(tot), max(tot)
    if lo0 == hi0:
        lo0, hi0 = lo0 - 0.5, hi0 + 0.5
    w = (hi0 - lo0) / 5.0
    counts = {k: 0 for k in range(1, 6)}
    for v in tot:
        counts[min(math.floor((v - lo0) / w) + 1, 5)] += 1
    want = {k: (lo0 + (k - 1) * w, lo0 + k * w, f"{int(lo0 + (k - 1) * w)}-{int(lo0 + k * w)}", n) for k, n in counts.items()}
    got = {r.bin: (r.lo, r.hi, r.label, r.n) for r in Q.sensed_days_histogram(spark, folder).collect()}
    assert got == want
    pct = [r["ema_missed_pct"] for r in rep if r["ema_missed_pct"] is not None and 0 <= r["ema_missed_pct"] <= 100]
    want = {k: 0 for k in range(1, 11)}
    for v in pct:
        want[min(math.floor(v / 10.0) + 1, 10)] += 1
    assert {r.bin: r.n for r in Q.missed_ema_histogram(spark, folder).collect()} == want


def test_box_summary(spark, case):
    folder, rep = case
    got = {r.measure: r for r in Q.report_box_summary(spark, folder).collect()}
    for measure, values in (("tot_days_ps", [float(r["tot_days_ps"] or 0) for r in rep]), ("ema_missed_pct", [r["ema_missed_pct"] for r in rep if r["ema_missed_pct"] is not None])):
        q1, med, q3 = (quantile(values, p) for p in (0.25, 0.5, 0.75))
        lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[measure]
        assert r.n == len(values)
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in ((r.q1, q1), (r.median, med), (r.q3, q3)))
        assert math.isclose(r.lower_whisker, min(min(v for v in values if v >= lo_f), q1), abs_tol=1e-9)
        assert math.isclose(r.upper_whisker, max(max(v for v in values if v <= hi_f), q3), abs_tol=1e-9)
        assert r.outliers == sorted(v for v in values if v < lo_f or v > hi_f)


def test_covered_days_and_dropout(spark, case):
    folder, rep = case
    known = [r for r in rep if r["dates_no_ps_idx"] is not None]
    covered = {r["part_code_harm"]: [d for d in range(1, 29) if d not in set(r["dates_no_ps_idx"])] for r in known}
    assert {r.part_code_harm: r.dates_ps_idx for r in Q.covered_day_indices(spark, folder).collect()} == covered
    curve = {(r.day_index, r.category): r.n for r in Q.dropout_curve(spark, folder).collect()}
    for d in range(1, 29):
        with_data = sum(d in days for days in covered.values())
        assert (curve[(d, "with_data")], curve[(d, "without_data")], curve[(d, "total")]) == (with_data, len(covered) - with_data, len(covered))
