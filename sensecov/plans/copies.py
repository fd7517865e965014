"""Remove copied records from the sensor tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensecov.config import COVERAGE_STREAMS
from sensecov.plans.ingest import WRITE_THREADS, ingest_batch, log_envelope, new_store
from sensecov.session import prepare
from sensecov.sources.raw import StudyInputs

# Records that one task compares at most, unless more of them are copies of each other.
TASK_ROWS = 500_000

# Where a record was found; copies differ in these columns only.
ORIGIN = ("source_file", "rowid", "item")


def deal_by_content(records: DataFrame, task_rows: int) -> DataFrame:
    """Records with all copies in one partition, in as many partitions as their number asks for.

    Merging sorts each partition, so a task's memory stays the same however many records there are.
    """
    content = [c for c in records.columns if c not in ORIGIN and c != "copies"]
    return records.repartition(records.count() // task_rows + 1, *content)


def merge_copies(records: DataFrame) -> DataFrame:
    """One record for each set of copies, from the first place it was found, and their number ``copies``."""
    origin = [c for c in ORIGIN if c in records.columns]
    content = [c for c in records.columns if c not in ORIGIN and c != "copies"]
    merged = records.groupBy(*content).agg(F.min(F.struct(*origin)).alias("origin"), F.count(F.lit(1)).alias("copies"))
    return merged.select("origin.*", *content, "copies")


def deduplicate_sensor_tables(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ingest both logs, write every timed sensor table without copied records, and count what went.

    Calls listed in overlapping dumps and events uploaded twice are copies,
    whatever file or row they came from.
    """
    prepare(spark)
    st = new_store(spark, store)
    ingest_batch(st, log_envelope(StudyInputs(spark, folder)), st.next_batch_id(), tables=list(COVERAGE_STREAMS))

    def write(table: str) -> DataFrame:
        records = st.read_table(table).drop("batch_id")
        st.write_snapshot(merge_copies(deal_by_content(records, TASK_ROWS)), "deduplicated", table)
        return st.read_snapshot("deduplicated", table).agg(
            F.lit(table).alias("table"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("kept"),
            F.count_distinct(F.when(F.col("copies") > 1, F.col("user_id"))).alias("accounts"),
        )

    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        return reduce(DataFrame.unionByName, pool.map(write, COVERAGE_STREAMS))
