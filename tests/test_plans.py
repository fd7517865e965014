"""Physical plans: no Python evaluation in the analytic jobs, no window without a partition, pushed filters."""

import re

import pytest

from sensecov.plans import queries as Q

ANALYTIC = [
    "stream_day_table",
    "stream_windows",
    "missing_days",
    "participant_report",
    "daily_count_grid",
    "ema_windows",
    "study_windows",
    "ios_location",
    "android_wifi_scan",
    "android_calls",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTIC)
def test_no_python_and_partitioned_windows(spark, small, name):
    plan = plan_of(getattr(Q, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # Window [functions], [partition spec], [order spec]: the partition spec must not be empty.
            assert not re.search(r"\], \[\], \[", line), line


def test_event_filters_reach_the_scan(spark, small):
    plan = plan_of(Q.ios_location(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*event_id", plan)
    # device_id is not needed for locations, so the scan reads user_id right after the payload.
    assert "ReadSchema: struct<source_file:string,rowid:bigint,event_time:double,event_id:int,event_data:binary,user_id" in plan


def test_each_table_reads_only_its_staged_column(spark, small):
    import tempfile

    from sensecov.plans import ingest as I
    from sensecov.sources.raw import StudyInputs

    store = I.new_store(spark, tempfile.mkdtemp(prefix="sensecov-store-"))
    env = I.log_envelope(StudyInputs(spark, small))
    I.ingest_batch(store, env, 0, tables=["LOCATION"])
    staged = spark.read.parquet(store.path("staging"))
    plan = plan_of(I.staged_branch(staged, "ios_location"))
    schema = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert "ios_location" in schema and "android_location" not in schema and "ios_bluetooth" not in schema


def test_rejected_rows_parse_each_payload_once(spark, small):
    from sensecov.plans import ingest as I

    plan = I.quarantine_rejected_rows(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if re.match(r"[ :+-]*Filter ", line)]
    assert not any("from_json" in line for line in filters)


def test_ingest_of_chosen_tables_stages_only_theirs_and_counts_files_without_sorting(spark, small):
    import tempfile

    from sensecov.plans import ingest as I

    root = tempfile.mkdtemp(prefix="sensecov-store-")
    I.ingest_selected_streams(spark, small, streams=["SCREEN"], store=root)
    staged = spark.read.parquet(f"{root}/staging/batch_id=0")
    assert "android_screen" in staged.columns and "android_location" not in staged.columns
    assert "SortAggregate" not in plan_of(I.ledger_rows(staged))


def test_a_later_ingest_tries_rows_against_normalisers_of_their_own_system_only(spark, small):
    from sensecov.plans import ingest as I
    from sensecov.sources.raw import StudyInputs

    env = I.log_envelope(StudyInputs(spark, small))
    files = I.missing_tables(env, None, list(I.ALL_TABLES)).withColumn("missing", I.table_bits(I.F.col("missing")))
    routed = I.route_rows(env.join(files, "source_file"), list(I.ALL_TABLES)).select("ios_calls", "android_calls")
    plan = routed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("null AS android_calls#") == 1 and plan.count("null AS ios_calls#") == 1


def test_ingest_of_chosen_tables_builds_no_rows_of_others(spark, small):
    from sensecov.plans import ingest as I
    from sensecov.sources.raw import StudyInputs

    env = I.log_envelope(StudyInputs(spark, small)).selectExpr("*", "0L AS missing", "false AS again")
    routed = I.route_rows(env, ["LOCATION"]).select("used", "reject_reason", "android_location")
    plan = routed._jdf.queryExecution().optimizedPlan().toString()
    assert "latitude" in plan and "bt_address" not in plan and "battery_left" not in plan
