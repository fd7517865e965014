"""Whole phone calls from what phones record of them.

iPhones log a row for each state that a call passes through; Android phones log
dumps of their latest calls, so one call stands in several dumps. Both are
reduced to one row per call. Everything is a minimum, a maximum or a flag per
call, so rows may be repeated or arrive late and in any order, and a chatty
account is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALL_COLUMNS = ("os", "user_id", "call_id", "started_at", "answered_at", "ended_at", "type", "talk_s")


def ios_whole_calls(states: DataFrame) -> DataFrame:
    """One row per (user_id, callid) of the iOS state events; events without a call id are left out.

    A call that was dialled is outgoing. One that came in counts as incoming if
    it was answered or lasted, and as missed otherwise. States compare without case.
    """
    state = F.lower("calltype")

    def time_of(name: str) -> Column:
        return F.when(state == name, F.col("timestamp"))

    def passed(*names: str) -> Column:
        return F.coalesce(F.bool_or(state.isin(*names)), F.lit(False))

    calls = states.filter(F.col("callid").isNotNull()).groupBy("user_id", F.col("callid").alias("call_id")).agg(
        F.min("timestamp").alias("started_at"),
        F.min(time_of("connected")).alias("answered_at"),
        F.max(time_of("disconnected")).alias("ended_at"),
        F.max("duration").alias("talk_s"),
        passed("dialing", "outgoing").alias("dialled"),
        passed("missed").alias("missed"),
        passed("incoming").alias("came_in"),
    )
    taken = F.col("answered_at").isNotNull() | F.coalesce(F.col("talk_s") > 0, F.lit(False))
    kind = (
        F.when(F.col("dialled"), "outgoing")
        .when(F.col("missed"), "missed")
        .when(F.col("came_in"), F.when(taken, "incoming").otherwise("missed"))
    )
    return calls.select(F.lit("ios").alias("os"), *CALL_COLUMNS[1:6], kind.alias("type"), "talk_s")


def android_whole_calls(entries: DataFrame) -> DataFrame:
    """One row per distinct (user_id, timestamp, callid, calltype) of the Android call dumps."""
    calls = entries.groupBy("user_id", "timestamp", "callid", "calltype").agg(F.max("duration").alias("talk_s"))
    unknown = F.lit(None).cast("timestamp")
    return calls.select(
        F.lit("android").alias("os"),
        "user_id",
        F.col("callid").alias("call_id"),
        F.col("timestamp").alias("started_at"),
        unknown.alias("answered_at"),
        unknown.alias("ended_at"),
        F.col("calltype").alias("type"),
        "talk_s",
    )


def whole_calls(ios_states: DataFrame, android_entries: DataFrame) -> DataFrame:
    """The calls of both systems in one table."""
    return ios_whole_calls(ios_states).unionByName(android_whole_calls(android_entries))
