"""Normalisers described as data.

A branch turns log rows of one OS and a set of event ids into rows of one
sensor table. Its ``rows`` function maps the columns of a parsed envelope row
to an ``array<struct>`` of output rows (null or empty when the log row yields
nothing). Because a branch is an expression and not a DataFrame, one scan of a
log can feed every table at once: see :func:`route`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensecov.functions import payloads as P
from sensecov.functions.timeconv import seconds_to_instant


_EXPRESSIONS: dict = {}


def cached_expr(key, build: Callable[[], Column]) -> Column:
    """Build a column expression once per Spark context and reuse it.

    Normaliser expressions depend only on column names; building one means
    thousands of calls into the JVM, so jobs sharing a session share them.
    """
    sc = SparkContext._active_spark_context
    full_key = (id(sc), getattr(sc, "startTime", None), key)
    expr = _EXPRESSIONS.get(full_key)
    if expr is None:
        expr = _EXPRESSIONS[full_key] = build()
    return expr


def _names(c: dict[str, Column]) -> tuple[str, ...]:
    return tuple(sorted(c))


@dataclass(frozen=True)
class OneRow:
    """At most one output row: ``cols`` when ``cond`` holds."""

    cond: Column
    cols: dict[str, Column]

    def array(self) -> Column:
        return F.when(self.cond, F.array(F.struct(*[v.alias(k) for k, v in self.cols.items()])))


@dataclass(frozen=True)
class Branch:
    name: str
    table: str
    os: str
    event_ids: tuple[int, ...]
    rows: Callable[[dict[str, Column]], Column | OneRow]
    # Output column holding the record time for coverage (None: no coverage).
    time_col: str | None = "timestamp"
    # Number of output rows, for branches whose rows all share the envelope's account and time.
    row_count: Callable[[dict[str, Column]], Column] | None = None

    def matches(self, c: dict[str, Column]) -> Column:
        return cached_expr(
            ("matches", self.name, _names(c)),
            lambda: (c["os"] == F.lit(self.os)) & c["event_id"].isin(list(self.event_ids)),
        )

    def rows_of(self, c: dict[str, Column]) -> Column:
        """This branch's output rows for a row with columns ``c`` (null when it does not apply)."""

        def build() -> Column:
            rows = self.rows(c)
            return F.when(self.matches(c), rows.array() if isinstance(rows, OneRow) else rows)

        return cached_expr(("rows", self.name, _names(c)), build)

    def marks_of(self, c: dict[str, Column]) -> Column:
        """Null or empty where :meth:`rows_of` is, else one mark; rows are not built where a condition tells."""

        def build() -> Column:
            if self.row_count is not None:
                found = self.row_count(c).isNotNull()
            else:
                rows = self.rows(c)
                if not isinstance(rows, OneRow):
                    return self.rows_of(c)
                found = rows.cond
            return F.when(self.matches(c) & found, F.array(F.lit(True)))

        return cached_expr(("marks", self.name, _names(c)), build)


def one_row(cond: Column, **cols: Column) -> OneRow:
    """One output row when ``cond`` holds, else none."""
    return OneRow(cond, cols)


def cols_of(df: DataFrame) -> dict[str, Column]:
    return {name: F.col(name) for name in df.columns}


# Event ids whose payload is a JSON object, per OS.
IOS_JSON_IDS = (151, 152, 18, 181, 19, 22, 23, 13, 14, 111, 11)
ANDROID_JSON_IDS = (171, 2, 91, 202, 136)
# Android payloads that keep value types or number texts: lists under a first key, and whole maps.
ANDROID_LIST_IDS = (9, 10, 22)
ANDROID_MAP_IDS = (301,)


def parse_envelope(env: DataFrame) -> DataFrame:
    """Add ``text`` (UTF-8 payload), ``obj`` (its JSON object, if any), ``env_ts`` (the
    envelope instant), ``file_account`` (Android account from the file name) and
    ``pay_ts`` (the payload's own ``timestamp`` as an instant) to envelope rows.

    iOS JSON payloads cut short are repaired row by row; Android payloads are
    not repaired. Objects that hold a list are parsed from marked text. Each payload is decoded and parsed once.
    """
    text = cached_expr("text", lambda: P.utf8_text(F.col("data")))
    parsed = env.withColumn("text", text)
    obj = cached_expr(
        "obj",
        lambda: F.when(
            (F.col("os") == "ios") & F.col("event_id").isin(list(IOS_JSON_IDS)), P.repaired_object(F.col("text"))
        )
        .when((F.col("os") == "android") & F.col("event_id").isin(list(ANDROID_JSON_IDS)), P.json_object(F.col("text")))
        .when(
            (F.col("os") == "android") & F.col("event_id").isin(list(ANDROID_LIST_IDS)),
            P.json_object(P.marked_strings(F.col("text"))),
        )
        .when(
            (F.col("os") == "android") & F.col("event_id").isin(list(ANDROID_MAP_IDS)),
            P.unmarked(P.json_object(P.marked(F.col("text")))),
        ),
    )
    parsed = parsed.withColumn("obj", obj)
    # Per-row values several normalisers share, computed once per row.
    env_ts = cached_expr("env_ts", lambda: seconds_to_instant(F.col("epoch_s")))
    file_account = cached_expr(
        "file_account", lambda: F.when(F.col("os") == "android", P.android_account(F.col("source_file")))
    )
    pay_ts = cached_expr("pay_ts", lambda: seconds_to_instant(P.num(F.col("obj")["timestamp"])))
    return parsed.withColumn("env_ts", env_ts).withColumn("file_account", file_account).withColumn("pay_ts", pay_ts)


def branch_frame(parsed: DataFrame, branch: Branch) -> DataFrame:
    """Rows of one branch as a DataFrame: ``source_file, rowid`` and the branch's columns."""
    c = cols_of(parsed)
    return parsed.filter(branch.matches(c)).select(
        "source_file", F.col("row_idx").alias("rowid"), F.inline(branch.rows_of(c))
    )


def route(parsed: DataFrame, branches: list[Branch]) -> DataFrame:
    """One row per log row with one array column per branch (null where it does not apply)."""
    c = cols_of(parsed)
    return parsed.select(
        "source_file",
        F.col("row_idx").alias("rowid"),
        "os",
        "event_id",
        "epoch_s",
        *[b.rows_of(c).alias(b.name) for b in branches],
    )
