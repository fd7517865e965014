"""End-to-end refresh: ingest pending files, rebuild the overview, write a fresh report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensecov.config import COVERAGE_STREAMS, DEFAULT, StudyConfig
from sensecov.operators import coverage
from sensecov.plans.ingest import ingest_batch, log_envelope, new_store, write_export
from sensecov.plans.reuse import reuse
from sensecov.plans.study import Study
from sensecov.session import prepare
from sensecov.sources.exports import load_ema
from sensecov.sources.raw import StudyInputs
from sensecov.sources.store import StudyStore


def report_from_store(store: StudyStore, cfg: StudyConfig = DEFAULT) -> Study:
    """A study whose sensing comes from the store's sensor tables and exports."""
    tables = {t: store.read_table(t) for t in COVERAGE_STREAMS}
    records = coverage.table_records(tables)
    days = reuse(coverage.days_of_records(records, cfg))
    return Study(
        store.spark,
        None,
        cfg,
        days=days,
        ema=store.read_snapshot("exports", "ema"),
        participant=store.read_snapshot("exports", "participant"),
    )


def refresh_participant_report(
    spark: SparkSession, folder: str, store: str | None = None, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Ingest pending log files, replace exports and overview, and write and return the report.

    Files whose rows the store already holds are not read again; an entry in the
    folder's ingest history is no proof of that, so the store's own ledger decides.
    """
    prepare(spark)
    st = new_store(spark, store)
    inp = StudyInputs(spark, folder)
    ingest_batch(st, log_envelope(inp), st.next_batch_id())
    write_export(st, load_ema([inp.ema_wave1, inp.ema_wave2]), "ema")
    write_export(st, inp.participant, "participant")
    study = report_from_store(st, cfg)
    st.write_snapshot(study.windows, "overview")
    study.windows = st.read_snapshot("overview")
    st.write_snapshot(study.report, "report")
    return st.read_snapshot("report")
