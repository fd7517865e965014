"""Rows of people who withdrew from the study.

A person is a participant code such as ``MC_1234``, also where it was typed with a
slip. Theirs are the surveys under any of their codes, and what the accounts
with such a nickname recorded, answered or were told.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.operators.participants import repaired_code, strip_object_id

# The column that names the account, by export; all other tables have user_id.
ACCOUNT_COLUMNS = {"participant": "_id", "participant_variable": "participant", "dialog_message": "participant"}


def owner(table: str, cfg: StudyConfig = DEFAULT) -> Column:
    """Whose row it is: a person for surveys, else an account."""
    if table == "ema":
        return repaired_code(F.col("participantCode"), cfg)
    return strip_object_id(F.col(ACCOUNT_COLUMNS[table])) if table in ACCOUNT_COLUMNS else F.col("user_id")


def inactive_people(participant: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """``(person)``: everyone with an account that is no longer active."""
    people = participant.filter(~F.col("isActive")).select(repaired_code(F.col("nickname"), cfg).alias("person"))
    return people.filter(F.col("person").isNotNull()).distinct()


def owners_of(people: DataFrame, participant: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """``(erased_owner)``: the given people and all their accounts."""
    accounts = participant.select(repaired_code(F.col("nickname"), cfg).alias("person"), owner("participant", cfg).alias("erased_owner"))
    accounts = accounts.join(people, "person", "left_semi").select("erased_owner")
    return people.select(F.col("person").alias("erased_owner")).union(accounts).distinct()


def without_erased(rows: DataFrame, table: str, erased: DataFrame | None, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The rows of a table that belong to none of the erased owners; rows without an owner stay."""
    return rows if erased is None else rows.join(erased, owner(table, cfg) == F.col("erased_owner"), "left_anti")
