"""Properties of day runs, count grids and covered days on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensecov.operators import cohort, coverage

BASE = dt.date(2024, 3, 1)
days_strategy = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(days_strategy)
def test_runs_partition_the_day_set_and_never_touch(spark, items):
    df = spark.createDataFrame([(k, BASE + dt.timedelta(days=d)) for k, d in items], "key string, day date")
    runs = [(r.key, r.first_day, r.last_day) for r in coverage.day_runs(df, ["key"]).collect()]
    for key in {k for k, _ in items}:
        want = {BASE + dt.timedelta(days=d) for k, d in items if k == key}
        mine = sorted((a, b) for k, a, b in runs if k == key)
        covered = set()
        for a, b in mine:
            span = {a + dt.timedelta(days=i) for i in range((b - a).days + 1)}
            assert not span & covered
            covered |= span
        assert covered == want
        for (a1, b1), (a2, b2) in zip(mine, mine[1:]):
            assert (a2 - b1).days >= 2


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["LOCATION", "SCREEN"]), st.integers(0, 30), st.integers(1, 5)), min_size=1, max_size=25, unique_by=lambda t: t[:3]))
def test_grid_sums_to_counts_and_is_gapless(spark, items):
    counts = spark.createDataFrame([(u, s, BASE + dt.timedelta(days=d), n) for u, s, d, n in items], "user_id string, stream string, day date, n bigint")
    grid = coverage.daily_count_grid(counts)
    for u in {i[0] for i in items}:
        mine = grid.filter(F.col("user_id") == u)
        assert mine.agg(F.sum("n")).first()[0] == sum(i[3] for i in items if i[0] == u)
        span = max(i[2] for i in items if i[0] == u) - min(i[2] for i in items if i[0] == u) + 1
        streams = len({i[1] for i in items if i[0] == u})
        assert mine.count() == span * streams


@SETTINGS
@given(st.lists(st.lists(st.one_of(st.none(), st.integers(1, 28)), max_size=30), min_size=1, max_size=6))
def test_missing_and_covered_days_add_up(spark, lists):
    rep = spark.createDataFrame([(f"p{i}", idx) for i, idx in enumerate(lists)], "part_code_harm string, dates_no_ps_idx array<int>")
    for r in cohort.covered_day_indices(rep).collect():
        missing = {d for d in lists[int(r.part_code_harm[1:])] if d is not None}
        assert set(r.dates_ps_idx) | missing == set(range(1, 29))
        assert not set(r.dates_ps_idx) & missing
        assert r.dates_ps_idx == sorted(r.dates_ps_idx)
