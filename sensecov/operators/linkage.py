"""Accounts that belong together because they share a phone or a study code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensecov.session import shared_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """(user_id, group_id) of every account in ``links`` (a, b): the least account that it reaches.

    Turns of two steps: each account hands its greater neighbours to the least
    account it knows, then its lesser ones. Chains shorten to stars around the
    least account in a number of turns that grows with the logarithm of the
    links. The links of each turn are written to the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)

    def toward_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least, "a")

    links, seen = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        upward = toward_least(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        # The least neighbour stays linked to the account itself.
        downward = toward_least(upward).select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = downward.distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("user_id"), F.col("b").alias("group_id")).union(links.select("b", "b").distinct())


def link_accounts(ios_rows: DataFrame, android_rows: DataFrame, harmonized: DataFrame) -> DataFrame:
    """Every account with its group, the group's accounts, devices and study codes, and whether it shares a device.

    Accounts come from the log rows (user_id, on iOS also device_id) and from the
    harmonised participants. Two are linked if both have rows of one device or
    both have one participant code; device ids that are null or blank link
    nothing. Log rows are reduced to distinct pairs first.
    """
    shared_dir(ios_rows.sparkSession)
    seen = ios_rows.select("user_id", F.when(F.col("device_id").rlike(r"(?U)\S"), F.col("device_id")).alias("device_id")).distinct().checkpoint()
    devices = seen.dropna().select("user_id", F.lit("device").alias("kind"), F.col("device_id").alias("mark"))
    codes = harmonized.select("user_id", F.lit("code").alias("kind"), F.col("part_code_harm").alias("mark")).dropna().distinct()
    marks = devices.unionByName(codes)
    owners = marks.groupBy("kind", "mark").agg(F.min("user_id").alias("least"), F.count(F.lit(1)).alias("owners"))
    owned = marks.join(owners, ["kind", "mark"]).checkpoint()

    accounts = seen.select("user_id").union(android_rows.select("user_id")).union(harmonized.select("user_id")).dropna().distinct()
    groups = connected_groups(owned.select(F.col("user_id").alias("a"), F.col("least").alias("b")))
    member = accounts.join(groups, "user_id", "left").select("user_id", F.coalesce("group_id", "user_id").alias("group_id")).checkpoint()

    held = owned.join(member, "user_id").select("group_id", "kind", "mark").distinct()
    sizes = member.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    counts = held.groupBy("group_id").agg(F.count_if(F.col("kind") == "device").alias("devices"), F.count_if(F.col("kind") == "code").alias("codes"))
    shared = owned.filter("kind = 'device' AND owners > 1").select("user_id", F.lit(True).alias("shared")).distinct()
    return (
        member.join(sizes, "group_id")
        .join(counts, "group_id", "left")
        .join(shared, "user_id", "left")
        .select(
            "user_id",
            "group_id",
            "accounts",
            F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"),
            F.coalesce("codes", F.lit(0)).cast("bigint").alias("codes"),
            F.coalesce("shared", F.lit(False)).alias("shared_device"),
        )
    )
