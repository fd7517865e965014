"""Copied sensor records against a brute-force count over the same rows."""

from collections import Counter, defaultdict

import brute
from sensecov.operators.tables import BY_NAME
from sensecov.config import COVERAGE_STREAMS
from sensecov.plans.copies import deal_by_content, deduplicate_sensor_tables, merge_copies


def test_copies_are_merged(spark, odd):
    read = lambda n: [r.asDict() for r in spark.read.parquet(f"{odd}/{n}.parquet").collect()]
    out = {**brute.ios_rows(read("ios_log")), **brute.android_rows(read("android_log"))}
    tables = defaultdict(Counter)
    for name, rows in out.items():
        if name in BY_NAME and BY_NAME[name].table in COVERAGE_STREAMS:
            for r in rows:
                content = frozenset((k, v) for k, v in r.items() if k not in ("source_file", "rowid", "item") and v is not None)
                tables[BY_NAME[name].table][content] += 1
    want = {}
    for t in COVERAGE_STREAMS:
        lost = {dict(c).get("user_id") for c, n in tables[t].items() if n > 1} - {None}
        want[t] = (sum(tables[t].values()), len(tables[t]), len(lost))
    got = {r.table: (r.rows, r.kept, r.accounts) for r in deduplicate_sensor_tables(spark, odd).collect()}
    assert got == want


def test_merging_twice_changes_nothing(spark):
    rows = [("f", 1, "a", None), ("g", 7, "a", None), ("f", 2, "a", 1.5)]
    once = merge_copies(spark.createDataFrame(rows, "source_file string, rowid bigint, user_id string, v double"))
    assert sorted(map(tuple, once.select("source_file", "rowid", "copies").collect())) == [("f", 1, 2), ("f", 2, 1)]
    assert merge_copies(once).count() == 2


def test_copies_share_a_partition_and_partitions_stay_small(spark):
    rows = spark.range(2000).selectExpr("'f' AS source_file", "id AS rowid", "CAST(id % 500 AS string) AS user_id")
    parts = [{r.user_id for r in part} for part in deal_by_content(rows, 100).rdd.glom().collect()]
    assert len(parts) == 21
    assert sum(map(len, parts)) == 500
