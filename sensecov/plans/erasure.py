"""Erase people who withdrew from the study from a store."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from sensecov.config import ALL_TABLES, DEFAULT, StudyConfig
from sensecov.operators.erasure import inactive_people, owners_of, without_erased
from sensecov.plans.ingest import WRITE_THREADS, ingest_phone_logs, load_coaching_exports, load_ema_table, new_store
from sensecov.session import prepare
from sensecov.sources.store import StudyStore

EXPORTS = {"EMA": "ema", "participant": "participant", "participant_variable": "participant_variable", "dialog_message": "dialog_message"}


def _copy_batches(rows: DataFrame, store: StudyStore, *parts: str) -> None:
    """Write rows of several batches as a new table, one folder for each batch."""
    rows.write.partitionBy("batch_id").parquet(store.path(*parts))
    # A file without rows keeps the columns of a table that has none left.
    rows.limit(0).drop("batch_id").write.mode("append").parquet(store.path(*parts, "batch_id=0"))


def erase_people(store: StudyStore, people: DataFrame, target: StudyStore, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rewrite a store into a new folder without the rows of ``people`` (column ``person``).

    Returns (table, rows, erased) for each sensor table and each loaded export. The
    new store remembers who was erased, and ingests into it leave them out. It takes
    over the ledger, so files that were read are not read again. Staged rows,
    older snapshots and tables made from others are not taken over; their jobs
    make them anew. The ledger is written last: a folder without one is
    incomplete. The old store stays as it was, for its owner to remove once the new one is in use.
    """
    spark = prepare(store.spark)
    if target.ledger() is not None:
        raise ValueError(f"{target.root} already holds a store")
    erased = owners_of(people, store.read_snapshot("exports", "participant"), cfg)
    before = store.read_snapshot("erased")
    target.write_snapshot(erased if before is None else erased.union(before).distinct(), "erased")
    erased = target.read_snapshot("erased")

    def rewrite(table: str) -> tuple[str, int, int]:
        if table in EXPORTS:
            rows = store.read_snapshot("exports", EXPORTS[table])
            target.write_snapshot(without_erased(rows, EXPORTS[table], erased, cfg), "exports", EXPORTS[table])
            left = target.read_snapshot("exports", EXPORTS[table])
        else:
            rows = store.read_table(table)
            _copy_batches(without_erased(rows, table, erased, cfg), target, "tables", table)
            left = target.read_table(table)
        n = rows.count()
        return table, n, n - left.count()

    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        loaded = [table for table, name in EXPORTS.items() if store.read_snapshot("exports", name) is not None]
        counts = list(pool.map(rewrite, [*ALL_TABLES, *loaded]))
    for kept in ("quarantine", "ledger"):
        if (rows := store.read(kept)) is not None:
            _copy_batches(rows, target, kept)
    return spark.createDataFrame(counts, "table string, rows bigint, erased bigint")


def erase_participants(spark: SparkSession, folder: str, store: str | None = None, target: str | None = None) -> DataFrame:
    """Bring a store up to date with a study folder, then erase everyone with an account that is no longer active."""
    st = new_store(spark, store)
    ingest_phone_logs(spark, folder, store=st.root)
    load_ema_table(spark, folder, store=st.root)
    load_coaching_exports(spark, folder, store=st.root)
    return erase_people(st, inactive_people(st.read_snapshot("exports", "participant")), new_store(spark, target))
