"""Why a log row yields no sensor row.

Reasons, first applicable: ``null_payload``, ``bad_utf8``, ``malformed`` (the
payload does not parse in its event's format, after repair where allowed),
``no_account``, ``no_time`` (the row's required time is absent or
unparsable). iOS health samples other than step counts are dropped by design
and get no reason; so do empty call, SMS and app-usage lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensecov.functions import payloads as P
from sensecov.operators import ios
from sensecov.operators.branches import Branch, cached_expr, cols_of
from sensecov.operators.tables import BRANCHES

IOS_IDS = (151, 152, 18, 181, 19, 21, 22, 23, 987, 16, 13, 14, 111, 11)
ANDROID_IDS = (171, 2, 902, 91, 9, 10, 202, 210, 136, 211, 22, 301)


def _is(c, os: str, *ids: int) -> Column:
    return (c["os"] == os) & c["event_id"].isin(list(ids))


def _arr(c: dict[str, Column], name: str) -> Column:
    return c[name]


def _format_ok(c: dict[str, Column]) -> Column:
    """Whether the payload parses in its event's format; list formats are read off the routed arrays."""
    text, obj = c["text"], c["obj"]
    return (
        F.when(_is(c, "ios", 21, 16), F.lit(True))
        .when(_is(c, "ios", 987), P.is_json_scalar(text))
        .when(_is(c, "ios", *[i for i in IOS_IDS if i not in (21, 16, 987)]), obj.isNotNull())
        .when(_is(c, "android", 9), _arr(c, "android_wifi_scan").isNotNull())
        .when(_is(c, "android", 10), _arr(c, "android_bluetooth").isNotNull())
        .when(_is(c, "android", 22), _arr(c, "android_app_usage").isNotNull())
        .when(_is(c, "android", 902), P.json_number(text).isNotNull())
        .when(_is(c, "android", 210), _arr(c, "android_calls").isNotNull())
        .when(_is(c, "android", 211), _arr(c, "android_sms").isNotNull())
        .when(_is(c, "android", 171, 2, 91, 136, 202, 301), obj.isNotNull())
    )


def _dropped_by_design(c: dict[str, Column]) -> Column:
    health_other = _is(c, "ios", 22) & c["obj"].isNotNull() & ~c["obj"]["sample_type"].eqNullSafe(F.lit(ios.STEP_SAMPLE_TYPE))
    empty_list = (
        (_is(c, "android", 22) & (F.size(_arr(c, "android_app_usage")) == 0))
        | (_is(c, "android", 211) & (F.size(_arr(c, "android_sms")) == 0))
        | (_is(c, "android", 210) & (F.size(P.literal_list(c["text"])) == 0))
    )
    return F.coalesce(health_other | empty_list, F.lit(False))


def _account(c: dict[str, Column]) -> Column:
    return F.when(c["os"] == "ios", c["user_id"]).otherwise(c["file_account"])


def yields_rows(c: dict[str, Column], branches: list[Branch] = BRANCHES) -> Column:
    """True when some sensor normaliser (device info aside) gave the row at least one row."""
    sizes = [F.coalesce(F.size(c[b.name]), F.lit(0)) > 0 for b in branches if b.table != "DEVICE_INFO"]
    out = sizes[0]
    for s in sizes[1:]:
        out = out | s
    return out


def reject_reason(c: dict[str, Column]) -> Column:
    """The first reason a routed log row yields nothing; null when it yields rows or is dropped by design.

    ``c`` holds the parsed envelope columns and one routed array per branch.
    """
    handled = _is(c, "ios", *IOS_IDS) | _is(c, "android", *ANDROID_IDS)
    reason = (
        F.when(c["data"].isNull(), F.lit("null_payload"))
        .when(c["text"].isNull(), F.lit("bad_utf8"))
        .when(~F.coalesce(_format_ok(c), F.lit(False)), F.lit("malformed"))
        .when(_dropped_by_design(c), F.lit(None).cast("string"))
        .when(_account(c).isNull(), F.lit("no_account"))
        .otherwise(F.lit("no_time"))
    )
    return F.when(handled & ~yields_rows(c), reason)


def routed(parsed: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Parsed envelope rows with one array column per branch (null where it does not apply).

    With ``tables``, branches of other tables only mark the log rows that give them rows.
    """
    c = cols_of(parsed)
    arrays = [b.rows_of(c) if tables is None or b.table in tables else b.marks_of(c) for b in BRANCHES]
    return parsed.select("*", *[a.alias(b.name) for a, b in zip(arrays, BRANCHES)])


def with_reasons(parsed: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Routed rows (of ``tables``) plus ``reject_reason``; each branch's rows are computed once and read twice."""
    r = routed(parsed, tables)
    c = cols_of(r)
    return r.withColumn("reject_reason", cached_expr(("reject", tuple(sorted(c))), lambda: reject_reason(c)))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """The log rows with a reason; each payload is parsed once.

    Exploding the reason drops rows without one. A filter on it would be moved below
    the parsing, which then runs for the filter and again for the rows.
    """
    return with_reasons(parsed).select(
        "source_file",
        F.col("row_idx").alias("rowid"),
        "os",
        "event_id",
        F.explode(F.array_compact(F.array("reject_reason"))).alias("reason"),
    )
