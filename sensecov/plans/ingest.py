"""Ingest of phone logs into the study store.

One pass over the pending log rows parses every payload once and routes it
to all sensor tables at the same time (one array column per normaliser). The
routed rows are staged in the store, so each table, the quarantine and the
ledger read the staged copy (column pruning keeps each read to its own
columns) instead of re-parsing the raw logs per table.

The ledger records which tables each file has filled. A file is read again only
for tables it has not filled yet, so a later ingest can complete an earlier one
that wrote chosen tables only. Sensor rows, rejected rows and
ledger rows of a batch are written under one batch number, the ledger last,
so a rerun after a crash replaces the batch instead of doubling it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensecov.config import ALL_TABLES, DEFAULT, StudyConfig
from sensecov.functions.timeconv import seconds_to_instant
from sensecov.operators import conform, participants
from sensecov.operators.branches import cols_of, parse_envelope
from sensecov.operators.erasure import without_erased
from sensecov.operators.quarantine import with_reasons, yields_rows
from sensecov.operators.tables import BRANCHES, BY_NAME, branches_of, dedupe_wifi_state, finish_table
from sensecov.session import prepare, shared_dir
from sensecov.sources.exports import load_ema, truncate_history
from sensecov.sources.raw import StudyInputs, phone_envelope
from sensecov.sources.store import StudyStore

WRITE_THREADS = 8
LEDGER_SCHEMA = (
    "source_file string, os string, account string, rows bigint, rows_used bigint, "
    "first_event timestamp, last_event timestamp, status string"
)
LEDGER_COLUMNS = ("source_file", "os", "account", "rows", "rows_used", "first_event", "last_event", "status")
# Wi-Fi states count as used after exact repeats are gone; device descriptions never do.
_USED_BRANCHES = [b for b in BRANCHES if b.table != "DEVICE_INFO" and b.name != "ios_wifi_state"]


def log_envelope(inp: StudyInputs, os: str | None = None) -> DataFrame:
    """Envelope of a study folder's logs, or of one system's log."""
    return phone_envelope(
        inp.ios_log if os in (None, "ios") else None, inp.android_log if os in (None, "android") else None
    )


def new_store(spark: SparkSession, root: str | None = None) -> StudyStore:
    """A store at ``root``, or a fresh one below the cluster's shared folder."""
    if root is None:
        root = f"{shared_dir(spark).rstrip('/')}/sensecov-store-{uuid.uuid4().hex}"
    return StudyStore(spark, root)


def write_export(store: StudyStore, df: DataFrame, name: str, cfg: StudyConfig = DEFAULT) -> None:
    """Replace a survey or coaching snapshot, leaving out people who were erased from the store."""
    store.write_snapshot(without_erased(df, name, store.read_snapshot("erased"), cfg), "exports", name)


def choose_tables(streams) -> list[str]:
    """Validate table names (case and surrounding spaces ignored, repeats once)."""
    chosen = []
    for s in streams:
        name = str(s).strip().upper()
        if name not in ALL_TABLES:
            raise ValueError(f"unknown table {s!r}; known tables: {', '.join(ALL_TABLES)}")
        if name not in chosen:
            chosen.append(name)
    if not chosen:
        raise ValueError("no table chosen")
    return chosen


def log_files(env: DataFrame) -> DataFrame:
    return env.select("source_file", "os").distinct()


def filled_tables(store: StudyStore, history: DataFrame | None = None, before_batch: int | None = None) -> DataFrame | None:
    """``(source_file, filled)``: the tables each file has filled, by the ledger's earlier batches.

    Files with an ``ok`` entry in an earlier run's history count as having filled all tables.
    """
    parts = []
    ledger = store.ledger()
    if ledger is not None:
        if before_batch is not None:
            ledger = ledger.filter(F.col("batch_id") < before_batch)
        parts.append(ledger.filter(F.col("status") == "ok").select("source_file", "tables"))
    if history is not None:
        every = F.array(*[F.lit(t) for t in ALL_TABLES])
        parts.append(history.filter(F.col("status") == "ok").select("source_file", every.alias("tables")).distinct())
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("source_file").agg(F.array_distinct(F.flatten(F.collect_set("tables"))).alias("filled"))


def pending(env: DataFrame, done: DataFrame | None) -> DataFrame:
    files = log_files(env)
    return files if done is None else files.join(done, "source_file", "left_anti")


def missing_tables(env: DataFrame, filled: DataFrame | None, tables: list[str]) -> DataFrame:
    """``(source_file, missing, again)``: files of ``env`` that have not filled all of ``tables``.

    ``again`` tells files that were read by an earlier batch.
    """
    chosen = F.array(*[F.lit(t) for t in tables])
    files = env.select("source_file").distinct()
    if filled is None:
        return files.select("source_file", chosen.alias("missing"), F.lit(False).alias("again"))
    return (
        files.join(filled, "source_file", "left")
        .select(
            "source_file",
            F.when(F.col("filled").isNull(), chosen).otherwise(F.array_except(chosen, "filled")).alias("missing"),
            F.col("filled").isNotNull().alias("again"),
        )
        .filter(F.size("missing") > 0)
    )


def table_bits(tables: Column) -> Column:
    """A list of table names as one number with a bit per table, which staged rows carry cheaply."""
    bits = [F.when(F.array_contains(tables, t), F.lit(1 << i)).otherwise(F.lit(0)) for i, t in enumerate(ALL_TABLES)]
    return sum(bits[1:], bits[0]).cast("bigint")


def has_table(bits: Column, table: str) -> Column:
    return bits.bitwiseAND(F.lit(1 << ALL_TABLES.index(table)).cast("bigint")) != 0


def route_rows(env: DataFrame, tables: list[str]) -> DataFrame:
    """Envelope rows with a reject reason, whether a table uses them, and the output rows for ``tables``.

    There is one array of output rows per normaliser. Those of Wi-Fi states are always kept, for the ledger.
    Each system's rows are routed apart, so that none is tried against the other system's normalisers.
    """
    ios, android = (
        _route_system(env.filter(F.col("os") == os).withColumn("os", F.lit(os)), tables) for os in ("ios", "android")
    )
    return ios.unionByName(android)


def _route_system(env: DataFrame, tables: list[str]) -> DataFrame:
    r = with_reasons(parse_envelope(env), [*tables, "WIFI_STATE"])
    return r.select(
        "source_file",
        F.col("row_idx").alias("rowid"),
        "os",
        "event_id",
        "epoch_s",
        "user_id",
        "device_id",
        "reject_reason",
        "missing",
        "again",
        yields_rows(cols_of(r), _USED_BRANCHES).alias("used"),
        *[b.name for b in BRANCHES if b.table in tables or b.name == "ios_wifi_state"],
    )


def staged_branch(staged: DataFrame, name: str) -> DataFrame:
    return staged.filter((F.col("os") == BY_NAME[name].os) & F.col(name).isNotNull()).select("source_file", "rowid", F.inline(F.col(name)))


def ledger_rows(staged: DataFrame) -> DataFrame:
    """One ledger row per file of the batch.

    A file read again for further tables counts no rows this time, so the rows
    of a file's entries add up to the file (see :func:`merged_ledger`).
    """
    new = ~F.col("again")
    per_file = staged.groupBy("source_file", "os").agg(
        F.count_if(new).alias("rows"),
        F.count_if(new & F.col("used")).alias("used_other"),
        # The same for all rows of a file; a number, so that Spark need not sort the rows to aggregate them.
        F.max("missing").alias("missing"),
        F.min("epoch_s").alias("e0"),
        F.max("epoch_s").alias("e1"),
    )
    wifi_kept = dedupe_wifi_state(staged_branch(staged.filter(new), "ios_wifi_state")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("used_wifi")
    )
    out = per_file.join(wifi_kept, "source_file", "left")
    return out.select(
        "source_file",
        "os",
        F.regexp_extract("source_file", r"phone/([^/]*)/", 1).alias("account"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("used_other") + F.coalesce(F.col("used_wifi"), F.lit(0))).cast("bigint").alias("rows_used"),
        seconds_to_instant(F.col("e0")).alias("first_event"),
        seconds_to_instant(F.col("e1")).alias("last_event"),
        F.lit("ok").alias("status"),
        F.array_compact(F.array(*[F.when(has_table(F.col("missing"), t), F.lit(t)) for t in ALL_TABLES])).alias("tables"),
    )


def merged_ledger(store: StudyStore) -> DataFrame:
    """The ledger with one row per log file and status, whatever number of batches read the file."""
    ledger = store.ledger()
    if ledger is None:
        return store.spark.createDataFrame([], LEDGER_SCHEMA)
    merged = ledger.groupBy("source_file", "os", "account", "status").agg(
        F.sum("rows").alias("rows"),
        F.sum("rows_used").alias("rows_used"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    return merged.select(*LEDGER_COLUMNS)


def ingest_batch(
    store: StudyStore,
    env: DataFrame,
    batch_id: int,
    tables: list[str] | None = None,
    history: DataFrame | None = None,
    failed_files: DataFrame | None = None,
    only_pending: bool = True,
) -> DataFrame:
    """Ingest the files of ``env`` into the tables they have not filled yet; returns this batch's ledger rows.

    With ``only_pending`` off, every row is ingested: for callers that get each
    row once, while the rows of one log file may come in several batches.

    Rows of accounts that were erased from the store are left out.
    Writes, in order: staged rows, each chosen sensor table, the quarantine,
    then the ledger. Rerunning a batch number overwrites that batch only.
    ``failed_files`` (ledger rows of files that could not be read) are added
    to this batch's ledger; such files are not done and are retried later.
    """
    spark = store.spark
    tables = list(ALL_TABLES) if tables is None else tables
    env = without_erased(env, "log", store.read_snapshot("erased"))
    filled = filled_tables(store, history, before_batch=batch_id) if only_pending else None
    if filled is None:
        # Every file is new to every table, no join needed.
        nothing = env.select("source_file").isEmpty()
        batch_env = env.withColumn("missing", table_bits(F.array(*[F.lit(t) for t in tables]))).withColumn("again", F.lit(False))
    else:
        # Written first: Spark then knows the size of this list of files, and log rows stay where they are if it is small.
        store.write_batch(missing_tables(env, filled, tables), batch_id, "pending")
        todo = spark.read.parquet(store.path("pending", f"batch_id={batch_id}"))
        # At most one row per table name.
        wanted = {r.t for r in todo.select(F.explode("missing").alias("t")).distinct().collect()}
        tables = [t for t in tables if t in wanted]
        nothing = not tables
        batch_env = env.join(todo.withColumn("missing", table_bits(F.col("missing"))), "source_file")
    if nothing:
        if failed_files is None or failed_files.isEmpty():
            return spark.createDataFrame([], LEDGER_SCHEMA)
        no_tables = F.lit(None).cast("array<string>")
        failed = failed_files.withColumn("tables", no_tables).withColumn("recorded_at", F.current_timestamp())
        store.write_batch(failed, batch_id, "ledger")
        return store.ledger().filter(F.col("batch_id") == batch_id).select(*LEDGER_COLUMNS)
    store.write_batch(route_rows(batch_env, tables), batch_id, "staging", by="os")
    staged = spark.read.parquet(store.path("staging", f"batch_id={batch_id}"))

    def checked(table: str) -> DataFrame:
        lacking = staged.filter(has_table(F.col("missing"), table))
        branch_rows = {b.name: staged_branch(lacking, b.name) for b in branches_of(table)}
        return conform.conform_table(finish_table(table, branch_rows, lacking), table, strict=False)

    rejected = [
        staged.filter(F.col("reject_reason").isNotNull() & ~F.col("again")).select(
            "source_file", "rowid", "os", "event_id", F.lit(None).cast("string").alias("table"), F.col("reject_reason").alias("reason")
        )
    ]
    checked_tables = {t: checked(t) for t in tables}

    def write_table(table: str) -> bool:
        """Write the accepted rows; tells whether any were refused."""
        refused = Observation()
        accepted, _ = conform.split_conformed(checked_tables[table].observe(refused, F.count("reject_reason").alias("rows")))
        store.write_batch(accepted, batch_id, "tables", table)
        return refused.get["rows"] > 0

    # Tables are independent jobs over the staged rows; running a few at once
    # keeps the cluster busy while small tables finish.
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        with_refused = [t for t, refused in zip(tables, pool.map(write_table, tables)) if refused]
    for table in with_refused:
        _, refused = conform.split_conformed(checked_tables[table])
        rejected.append(
            refused.select(
                "source_file",
                F.col("rowid") if "rowid" in refused.columns else F.lit(None).cast("bigint").alias("rowid"),
                F.lit(None).cast("string").alias("os"),
                F.lit(None).cast("int").alias("event_id"),
                F.lit(table).alias("table"),
                F.col("reject_reason").alias("reason"),
            )
        )
    quarantine = rejected[0]
    for r in rejected[1:]:
        quarantine = quarantine.unionByName(r)
    store.write_batch(quarantine, batch_id, "quarantine")
    ledger = ledger_rows(staged)
    if failed_files is not None:
        ledger = ledger.unionByName(failed_files.select(*LEDGER_COLUMNS), allowMissingColumns=True)
    store.write_batch(ledger.withColumn("recorded_at", F.current_timestamp()), batch_id, "ledger")
    return store.ledger().filter(F.col("batch_id") == batch_id).select(*LEDGER_COLUMNS)


def stored_counts(store: StudyStore, tables: list[str]) -> DataFrame:
    """``(source_file, table, batch_id, rows)``: rows that each file gave each stored table."""
    out = store.spark.createDataFrame([], "source_file string, table string, batch_id int, rows bigint")
    for t in tables:
        counts = store.read_table(t).groupBy("source_file", F.lit(t).alias("table"), "batch_id").agg(F.count(F.lit(1)).alias("rows"))
        out = out.unionByName(counts)
    return out


def batch_table_counts(store: StudyStore, batch_id: int, tables: list[str]) -> DataFrame:
    """Rows each table received in one batch (0 when none)."""
    chosen = store.spark.createDataFrame([(t,) for t in tables], "table string")
    counts = stored_counts(store, tables).filter(F.col("batch_id") == batch_id).groupBy("table").agg(F.sum("rows").alias("rows"))
    return chosen.join(counts, "table", "left").select("table", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# --- jobs over a study folder ---------------------------------------------------


def ingest_phone_logs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Full ingest of both logs into every sensor table; returns the whole ledger."""
    prepare(spark)
    st = new_store(spark, store)
    inp = StudyInputs(spark, folder)
    env = log_envelope(inp)
    batch = st.next_batch_id()
    ingest_batch(st, env, batch)
    return merged_ledger(st)


def resume_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ingest files without an ``ok`` entry in the earlier run's history; returns the new ledger rows."""
    prepare(spark)
    st = new_store(spark, store)
    inp = StudyInputs(spark, folder)
    return ingest_batch(st, log_envelope(inp), st.next_batch_id(), history=inp.ingest_history)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Log files present in either log without an ``ok`` entry in the earlier run's history."""
    inp = StudyInputs(spark, folder)
    env = phone_envelope(inp.ios_log, inp.android_log)
    history = inp.ingest_history.filter(F.col("status") == "ok").select("source_file").distinct()
    return pending(env, history)


DEFAULT_SELECTION = ("LOCATION", "SCREEN", "BLUETOOTH", "DEVICE_INFO")


def ingest_selected_streams(
    spark: SparkSession, folder: str, streams=DEFAULT_SELECTION, store: str | None = None
) -> DataFrame:
    """Ingest both logs but write only the chosen tables; returns (table, rows) per chosen table."""
    prepare(spark)
    chosen = choose_tables(streams)
    st = new_store(spark, store)
    inp = StudyInputs(spark, folder)
    env = log_envelope(inp)
    batch = st.next_batch_id()
    ingest_batch(st, env, batch, tables=chosen)
    return batch_table_counts(st, batch, chosen)


def complete_partial_ingest(spark: SparkSession, folder: str, streams=("LOCATION",), store: str | None = None) -> DataFrame:
    """Ingest chosen tables first and all others in a second run over the same logs.

    Returns the rows each file gave each table, and the run that wrote them.
    """
    prepare(spark)
    st = new_store(spark, store)
    env = log_envelope(StudyInputs(spark, folder))
    first = st.next_batch_id()
    ingest_batch(st, env, first, tables=choose_tables(streams))
    second = st.next_batch_id()
    ingest_batch(st, env, second)
    run = F.when(F.col("batch_id") == first, 1).when(F.col("batch_id") == second, 2)
    counts = stored_counts(st, list(ALL_TABLES)).withColumn("run", run).filter(F.col("run").isNotNull())
    return counts.select("source_file", "table", "run", "rows")


def _normalise_os(spark: SparkSession, folder: str, os: str, store: str | None) -> DataFrame:
    prepare(spark)
    st = new_store(spark, store)
    inp = StudyInputs(spark, folder)
    env = log_envelope(inp, os)
    # Every table an OS feeds; DEVICE_INFO gets a row per Android file even without a branch.
    tables = sorted({b.table for b in BRANCHES if b.os == os} | {"DEVICE_INFO"})
    batch = st.next_batch_id()
    ingest_batch(st, env, batch, tables=tables)
    return batch_table_counts(st, batch, tables).filter(F.col("rows") > 0)


def normalise_ios_events(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run every iOS normaliser, write the tables, and count the rows each table receives."""
    return _normalise_os(spark, folder, "ios", store)


def normalise_android_events(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run every Android normaliser, write the tables, and count the rows each table receives."""
    return _normalise_os(spark, folder, "android", store)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows that a normaliser cannot turn into a row, with the first reason."""
    from sensecov.operators.quarantine import rejected_rows

    inp = StudyInputs(spark, folder)
    prepare(spark)
    return rejected_rows(parse_envelope(log_envelope(inp)))


def conform_location(spark: SparkSession, folder: str) -> DataFrame:
    """LOCATION rows of both logs fitted to the declared schema, with a reject reason (null when accepted)."""
    inp = StudyInputs(spark, folder)
    prepare(spark)
    from sensecov.operators.tables import sensor_table

    rows = sensor_table(phone_envelope(inp.ios_log, inp.android_log), "LOCATION")
    return conform.conform_table(rows, "LOCATION")


def load_ema_table(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Stack the survey exports and replace the store's survey table; returns the stacked rows."""
    st = new_store(spark, store)
    inp = StudyInputs(spark, folder)
    write_export(st, load_ema([inp.ema_wave1, inp.ema_wave2]), "ema")
    return st.read_snapshot("exports", "ema")


def load_coaching_exports(spark: SparkSession, folder: str, store: str | None = None, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Replace the coaching snapshots and the discharge dates; returns the loaded variables."""
    st = new_store(spark, store)
    inp = StudyInputs(spark, folder)
    write_export(st, inp.participant, "participant", cfg)
    write_export(st, truncate_history(inp.participant_variable, cfg), "participant_variable", cfg)
    write_export(st, inp.dialog_message, "dialog_message", cfg)
    variables = st.read_snapshot("exports", "participant_variable")
    st.write_snapshot(participants.discharge_dates(variables), "exports", "discharge_dates")
    return variables


def discharge_dates_table(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write the discharge-dates table and return it."""
    st = new_store(spark, store)
    variables = without_erased(StudyInputs(spark, folder).participant_variable, "participant_variable", st.read_snapshot("erased"))
    st.write_snapshot(participants.discharge_dates(variables), "exports", "discharge_dates")
    return st.read_snapshot("exports", "discharge_dates")


def ingest_raw_folder(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Ingest uploaded SQLite log files below ``root`` that are not yet ``ok`` in the store.

    Only file names are listed to find pending files; only those files are
    opened. Files that cannot be read or hold no events table get a ledger row
    with that status and are tried again on the next run. Returns this run's
    ledger rows.
    """
    from sensecov.sources import sqlite_logs as L

    prepare(spark)
    st = new_store(spark, store)
    batch = st.next_batch_id()
    listed = L.list_log_files(spark, root)
    filled = filled_tables(st, before_batch=batch)
    if filled is None:
        todo = listed
    else:
        done = filled.filter(F.size("filled") == len(ALL_TABLES))
        todo = listed.join(done, "source_file", "left_anti")
    # The pending file list is metadata the file listing already holds; it selects what the scan opens.
    paths = [r.path for r in todo.select("path").collect()]
    rows = L.read_sqlite_files(spark, root, paths)
    staged_rows = f"{st.path('raw_rows')}/batch_id={batch}"
    rows.write.mode("overwrite").parquet(staged_rows)
    rows = spark.read.parquet(staged_rows)
    failed = L.file_statuses(rows).filter(F.col("status") != "ok").select(
        "source_file",
        "os",
        F.regexp_extract("source_file", r"phone/([^/]*)/", 1).alias("account"),
        F.lit(0).cast("bigint").alias("rows"),
        F.lit(0).cast("bigint").alias("rows_used"),
        F.lit(None).cast("timestamp").alias("first_event"),
        F.lit(None).cast("timestamp").alias("last_event"),
        "status",
    )
    env = phone_envelope(L.ios_log_of(rows), L.android_log_of(rows))
    return ingest_batch(st, env, batch, failed_files=failed)
