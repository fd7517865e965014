"""Accounts, participants and study windows.

A participant (``part_code_harm``) may own several app accounts; the link is
the study code at the start of an account's nickname. An account's study
window starts on the date of its code's second survey row (the first is
usually a tutorial) and lasts ``study_days`` days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig
from sensecov.operators.coverage import day_runs

DISCHARGE_VARIABLE = "$endOfRehaDay"
_DAY_MONTH_YEAR = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"


def strip_object_id(col) -> F.Column:
    """``ObjectId(abc)`` to ``abc``."""
    return F.replace(F.replace(col, F.lit("ObjectId("), F.lit("")), F.lit(")"), F.lit(""))


def harmonized_code(text, cfg: StudyConfig = DEFAULT) -> F.Column:
    """The participant code a study code starts with (case-sensitive); null when malformed."""
    return F.nullif(F.regexp_extract(text, f"({cfg.code_pattern})", 1), F.lit(""))


# Digits that keyboards and copied texts put in place of plain ones.
OTHER_DIGITS = "⁰¹²³⁴⁵⁶⁷⁸⁹" + "₀₁₂₃₄₅₆₇₈₉" + "０１２３４５６７８９"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repaired_code(text, cfg: StudyConfig = DEFAULT) -> F.Column:
    """The participant a study code names once its usual slips are repaired; null when still malformed.

    Repair drops leading white space, makes a to z upper case and turns
    superscript, subscript and full-width digits into plain ones.
    """
    plain = F.translate(F.regexp_replace(text, r"(?U)^\s+", ""), LOWER + OTHER_DIGITS, UPPER + "0123456789" * 3)
    return harmonized_code(plain, cfg)


def repair_participant_codes(participant: DataFrame, ema: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every study code as written, the participant it names before and after repair, and its accounts and surveys."""
    accounts = participant.groupBy(F.col("nickname").alias("code")).agg(F.count_distinct("_id").alias("accounts"))
    surveys = ema.groupBy(F.col("participantCode").alias("code")).agg(F.count(F.lit(1)).alias("survey_rows"))
    codes = accounts.join(surveys, "code", "full").filter(F.col("code").isNotNull())
    return codes.select(
        "code",
        harmonized_code(F.col("code"), cfg).alias("part_code_harm"),
        repaired_code(F.col("code"), cfg).alias("part_code_repaired"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("accounts", "survey_rows")],
    )


def harmonize_participants(participant: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Account -> raw code, harmonised code and participant flag (case-sensitive match)."""
    pairs = participant.select("nickname", "_id").distinct()
    harm = harmonized_code(F.col("nickname"), cfg)
    return pairs.select(
        F.col("nickname").alias("part_code"),
        harm.alias("part_code_harm"),
        strip_object_id(F.col("_id")).alias("user_id"),
        F.when(F.col("nickname").isNotNull(), harm.isNotNull()).alias("is_participant"),
    )


def code_start_dates(surveys: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per raw code, the date of its ``start_rank``-th survey row by datestamp.

    The filter on the row number lets Spark keep only the first rows of each
    code before the shuffle, so a code with very many surveys stays cheap.
    """
    dated = surveys.filter(F.col("datestamp").isNotNull() & F.col("participantCode").isNotNull())
    w = Window.partitionBy("participantCode").orderBy("datestamp")
    ranked = dated.select("participantCode", "datestamp", F.row_number().over(w).alias("rn"))
    return ranked.filter(F.col("rn") == cfg.start_rank).select(
        "participantCode", F.to_date("datestamp").alias("start_date")
    )


def study_windows(harmonized: DataFrame, surveys: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The overview: harmonised accounts with ``start_date`` and ``end_date``."""
    starts = code_start_dates(surveys, cfg)
    joined = harmonized.join(starts, harmonized.part_code == starts.participantCode, "left")
    return joined.select(
        "part_code",
        "part_code_harm",
        "user_id",
        "is_participant",
        "start_date",
        F.date_add(F.col("start_date"), cfg.study_days - 1).alias("end_date"),
    )


def ema_timespan(surveys: DataFrame) -> DataFrame:
    """First and last survey time per raw code."""
    dated = surveys.filter(F.col("datestamp").isNotNull() & F.col("participantCode").isNotNull())
    return dated.groupBy("participantCode").agg(F.min("datestamp").alias("first_ts"), F.max("datestamp").alias("last_ts"))


def ema_windows(surveys: DataFrame) -> DataFrame:
    """Runs of consecutive survey days per raw code."""
    dated = surveys.filter(F.col("participantCode").isNotNull()).select(
        "participantCode", F.to_date("datestamp").alias("day")
    )
    return day_runs(dated, ["participantCode"])


def discharge_dates(participant_variable: DataFrame) -> DataFrame:
    """Each account's clinic discharge date from its ``$endOfRehaDay`` variable (``d.M.yyyy``)."""
    rows = participant_variable.filter(F.col("name") == F.lit(DISCHARGE_VARIABLE))
    value = F.col("value")
    day = F.lpad(F.regexp_extract(value, _DAY_MONTH_YEAR, 1), 2, "0")
    month = F.lpad(F.regexp_extract(value, _DAY_MONTH_YEAR, 2), 2, "0")
    year = F.regexp_extract(value, _DAY_MONTH_YEAR, 3)
    iso = F.concat_ws("-", year, month, day)
    return rows.select(
        "_id",
        strip_object_id(F.col("participant")).alias("user_id"),
        F.when(value.rlike(_DAY_MONTH_YEAR), iso.try_cast("date")).alias("ema_start"),
    )
