"""The end-to-end refresh over a store."""

import tempfile

from pyspark.sql import functions as F

from rows import spark_rows
from sensecov.plans import ingest as I
from sensecov.plans import queries as Q
from sensecov.plans.refresh import refresh_participant_report
from sensecov.sources.store import StudyStore


def test_refresh_is_stable_and_covers_the_store(spark, small):
    root = tempfile.mkdtemp(prefix="sensecov-store-")
    # An earlier full ingest, then the refresh: every file is in the store once.
    I.ingest_phone_logs(spark, small, store=root)
    first = refresh_participant_report(spark, small, store=root)
    again = refresh_participant_report(spark, small, store=root)
    assert spark_rows(first) == spark_rows(again)
    assert spark_rows(first) == spark_rows(Q.participant_report(spark, small))
    store = StudyStore(spark, root)
    assert store.ledger().groupBy("source_file").count().filter(F.col("count") > 1).count() == 0
    assert store.read_snapshot("overview") is not None and store.read_snapshot("report") is not None


def test_refresh_of_a_fresh_store_reads_every_file(spark, small):
    root = tempfile.mkdtemp(prefix="sensecov-store-")
    assert spark_rows(refresh_participant_report(spark, small, store=root)) == spark_rows(Q.participant_report(spark, small))
