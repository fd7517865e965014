"""Coverage of sensor streams: the day table and everything derived from it.

All stream coverage starts from one pass over the log envelope that emits
``(stream, user_id, ts)`` for every record of every coverage stream. That pass
is reduced once to the **day table** ``(stream, user_id, day, n, first_ts,
last_ts)``, which has at most streams x accounts x days rows, so chatty phones
and hot accounts collapse early (partial aggregation runs before the shuffle).
Spans, day runs, sensed days and daily counts all read the day table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensecov.config import COVERAGE_STREAMS, DEFAULT, StudyConfig
from sensecov.functions.timeconv import local_day
from sensecov.operators.branches import Branch, OneRow, cached_expr, cols_of, parse_envelope
from sensecov.operators.tables import BRANCHES

def _record(stream: str, user_id: Column, ts: Column, n: Column, dkey: Column | None = None) -> Column:
    dkey = F.lit(None).cast("string") if dkey is None else dkey
    return F.struct(
        F.lit(stream).alias("stream"),
        user_id.alias("user_id"),
        ts.alias("ts"),
        n.cast("bigint").alias("n"),
        dkey.alias("dkey"),
    )


def _branch_records(c: dict[str, Column], branch: Branch) -> Column:
    """Records of one branch for a row of its events; a null time means no record."""
    one = F.lit(1)
    if branch.row_count is not None:
        n = branch.row_count(c)
        return F.array(_record(branch.table, c["file_account"], F.when(n.isNotNull(), c["env_ts"]), n))
    rows = branch.rows(c)
    if not isinstance(rows, OneRow):
        return F.transform(rows, lambda r: _record(branch.table, r["user_id"], r[branch.time_col], one))
    dkey = None
    if branch.name == "ios_wifi_state":
        # Exact repeats inside a file are one record.
        dkey = F.concat_ws(
            "|",
            c["source_file"],
            F.unix_micros(rows.cols["timestamp"]).cast("string"),
            F.coalesce(rows.cols["wifi_connected"].cast("string"), F.lit("-")),
            F.coalesce(rows.cols["wifi_enabled"].cast("string"), F.lit("-")),
        )
    ts = F.when(rows.cond, rows.cols[branch.time_col])
    return F.array(_record(branch.table, rows.cols["user_id"], ts, one, dkey))


def _records_by_event(c: dict[str, Column], os: str, streams: tuple[str, ...]) -> Column:
    """One CASE over the event id that gives the records of a log row of one system."""
    by_event: dict[tuple[int, ...], list[Column]] = {}
    for b in BRANCHES:
        if b.os == os and b.table in streams and b.time_col is not None:
            by_event.setdefault(b.event_ids, []).append(_branch_records(c, b))
    cases = None
    for ids, records in by_event.items():
        found = F.concat(*records) if len(records) > 1 else records[0]
        cases = (F if cases is None else cases).when(c["event_id"].isin(list(ids)), found)
    return F.lit(None) if cases is None else cases


def stream_records(env: DataFrame, streams: tuple[str, ...] = COVERAGE_STREAMS) -> DataFrame:
    """``(stream, user_id, ts, n, dkey)``: ``n`` records of a stream at one time, from one scan.

    Only accounts and times are worked out; a scan's elements are counted, not
    unpacked. Null times and null accounts are dropped. ``dkey`` is null except
    for WIFI_STATE, whose exact repeats inside a file count once.
    """
    ids = {os: [i for b in BRANCHES if b.os == os and b.table in streams and b.time_col for i in b.event_ids] for os in ("ios", "android")}
    wanted = ((F.col("os") == "ios") & F.col("event_id").isin(ids["ios"])) | (
        (F.col("os") == "android") & F.col("event_id").isin(ids["android"])
    )
    parsed = parse_envelope(env.filter(wanted))
    c = cols_of(parsed)
    records = cached_expr(
        ("records", tuple(streams), tuple(sorted(c))),
        lambda: F.when(c["os"] == "ios", _records_by_event(c, "ios", streams)).otherwise(
            _records_by_event(c, "android", streams)
        ),
    )
    return parsed.select(F.inline(records)).filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())


def day_table(env: DataFrame, cfg: StudyConfig = DEFAULT, streams: tuple[str, ...] = COVERAGE_STREAMS) -> DataFrame:
    """One row per (stream, user_id, local day) with records: n, first_ts, last_ts."""
    return days_of_records(stream_records(env, streams), cfg)


def table_records(tables: dict[str, DataFrame], streams: tuple[str, ...] = COVERAGE_STREAMS) -> DataFrame | None:
    """Records of stored sensor tables (already de-duplicated), as ``(stream, user_id, ts, n, dkey)``."""
    parts = []
    for stream in streams:
        df = tables.get(stream)
        if df is None:
            continue
        time_col = "start_time" if stream in ("STEPS", "STEPS_IOS") else "timestamp"
        parts.append(
            df.select(
                F.lit(stream).alias("stream"),
                "user_id",
                F.col(time_col).alias("ts"),
                F.lit(1).cast("bigint").alias("n"),
                F.lit(None).cast("string").alias("dkey"),
            ).filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def days_of_records(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Reduce records to the day table; records sharing a non-null ``dkey`` on a day count once."""
    rec = records.withColumn("day", local_day(F.col("ts"), cfg.tz))
    per_key = rec.groupBy("stream", "user_id", "day", "dkey").agg(
        F.sum("n").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return per_key.groupBy("stream", "user_id", "day").agg(
        F.sum(F.when(F.col("dkey").isNull(), F.col("n")).otherwise(F.lit(1))).alias("n"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def stream_timespan(days: DataFrame) -> DataFrame:
    """First and last record time per (stream, user_id)."""
    return days.groupBy("stream", "user_id").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def sensing_timespan(days: DataFrame) -> DataFrame:
    """First and last record time per account over all streams."""
    return days.groupBy("user_id").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def day_runs(days: DataFrame, keys: list[str], day_col: str = "day") -> DataFrame:
    """Maximal runs of consecutive days per key (gaps and islands).

    Days are made distinct per key, numbered in order, and a run is the set of
    days whose ``day - number`` is equal. The window is partitioned by the key,
    so each task sorts one key's distinct days only.
    """
    distinct_days = days.select(*keys, F.col(day_col).alias("_day")).filter(F.col("_day").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("_day")
    grouped = distinct_days.withColumn("_grp", F.date_sub(F.col("_day"), F.row_number().over(w)))
    return grouped.groupBy(*keys, "_grp").agg(F.min("_day").alias("first_day"), F.max("_day").alias("last_day")).drop(
        "_grp"
    )


def stream_windows(days: DataFrame) -> DataFrame:
    """Runs of consecutive local days with data per (stream, user_id)."""
    return day_runs(days, ["stream", "user_id"])


def daily_counts(days: DataFrame) -> DataFrame:
    """Records per (user_id, stream, day)."""
    return days.select("user_id", "stream", "day", F.col("n").cast("bigint").alias("n"))


def sensed_days(days: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct (user_id, day) with a core-stream record."""
    return days.filter(F.col("stream").isin(list(cfg.core_streams))).select("user_id", "day").distinct()


def sensed_day_counts(sensed: DataFrame) -> DataFrame:
    """Distinct core days per account, inside or outside any study window."""
    return sensed.groupBy("user_id").agg(F.count(F.lit(1)).alias("recorded_days"))


def study_calendar(overview: DataFrame) -> DataFrame:
    """Every study day of every started account, numbered from 1."""
    started = overview.filter(F.col("start_date").isNotNull()).select("user_id", "start_date", "end_date").distinct()
    days = started.select(
        "user_id", F.posexplode(F.sequence(F.col("start_date"), F.col("end_date"))).alias("pos", "day")
    )
    return days.select("user_id", "day", (F.col("pos") + 1).cast("int").alias("day_index")).distinct()


def missing_days(calendar: DataFrame, sensed: DataFrame) -> DataFrame:
    """Study days on which an account has no core record."""
    missing = calendar.join(sensed, ["user_id", "day"], "left_anti")
    return missing.select("user_id", F.col("day").alias("missing_date"), F.col("day_index").alias("day_position"))


def daily_count_grid(counts: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Per account: every day of its observed range times every stream it used, zero-filled.

    ``first_day`` / ``last_day`` (dates), when given, clip every account's range
    and drop counts outside it.

    Each day with data brings along the empty days up to the stream's next one,
    so the grid itself is never shuffled or joined.
    """
    if first_day is not None:
        counts = counts.filter(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        counts = counts.filter(F.col("day") <= F.lit(last_day))
    span = counts.groupBy("user_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    w = Window.partitionBy("user_id", "stream").orderBy("day")
    neighbours = counts.select(
        "user_id", "stream", "day", "n", F.lag("day").over(w).alias("before"), F.lead("day").over(w).alias("after")
    ).join(span, "user_id")
    # The first day also reaches back to the start of the account's range.
    first = F.when(F.col("before").isNull(), F.col("d0")).otherwise(F.col("day"))
    last = F.coalesce(F.date_sub("after", 1), F.col("d1"))
    return neighbours.select(
        "user_id", "stream", F.col("day").alias("counted"), "n", F.explode(F.sequence(first, last)).alias("day")
    ).select(
        "user_id", "stream", "day", F.when(F.col("day") == F.col("counted"), F.col("n")).otherwise(0).cast("bigint").alias("n")
    )
