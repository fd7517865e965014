"""Survey and coaching-platform exports.

Survey exports come in two questionnaire versions that share most columns;
they are stacked by column name. Coaching exports are snapshots: every load
replaces the previous copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensecov.config import DEFAULT, StudyConfig

EMA_COLUMNS = (
    "wave",
    "id",
    "submitdate",
    "lastpage",
    "startlanguage",
    "seed",
    "startdate",
    "datestamp",
    "participantCode",
    "mood",
    "stress",
    "craving",
    "alone",
    "situation_text",
    "company",
    "sleep_quality",
    "note",
)
_DATESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def local_datestamp(text) -> F.Column:
    """Survey time ``yyyy-MM-dd HH:mm:ss`` as local wall-clock time (timestamp_ntz); else null."""
    return F.when(text.rlike(_DATESTAMP), text.try_cast("timestamp_ntz"))


def load_ema(waves: list[DataFrame]) -> DataFrame:
    """Stack survey export versions: shared columns once, version-only columns null elsewhere.

    ``wave`` numbers the versions from 1 in the given order; ``datestamp`` is
    parsed as local time; repeated rows stay.
    """
    out = None
    for i, w in enumerate(waves, start=1):
        part = w.withColumn("wave", F.lit(i))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    out = out.withColumn("datestamp", local_datestamp(F.col("datestamp").cast("string")))
    cols = [c for c in EMA_COLUMNS if c in out.columns] + [c for c in out.columns if c not in EMA_COLUMNS]
    return out.select(*cols)


def survey_rows(ema: DataFrame) -> DataFrame:
    """The two columns coverage uses: raw participant code and local datestamp."""
    return ema.select("participantCode", "datestamp")


def truncate_history(participant_variable: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Keep the last ``history_chars`` characters of each variable's change history."""
    return participant_variable.withColumn(
        "formerVariableValues", F.right(F.col("formerVariableValues"), F.lit(cfg.history_chars))
    )


# Text that exports use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL", "None")


def read_export_csv(spark: SparkSession, path: str, schema: str | None = None, null_tokens=NULL_TOKENS) -> DataFrame:
    """One exported CSV (header row, quoted fields that may span lines) with export null tokens as null.

    Columns are text unless a schema is given; typed values that do not parse
    become null. Multi-line CSV is read one file per task, so large exports are
    best converted to Parquet once. In files whose lines end in CR LF, such breaks
    inside a value become LF.
    """
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        # Leading and trailing spaces are data (a code with a leading space is another code).
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    tokens = list(null_tokens)
    return df.select(
        *[
            F.when(F.col(f"`{c}`").cast("string").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


def read_export_bundle(spark: SparkSession, folder: str, names: list[str], null_tokens=NULL_TOKENS) -> dict[str, DataFrame]:
    """Coaching exports: one table per ``<folder>/<name>.csv``, named after the file."""
    return {n: read_export_csv(spark, f"{folder.rstrip('/')}/{n}.csv", null_tokens=null_tokens) for n in names}


def read_ema_csvs(spark: SparkSession, paths: list[str], null_tokens=NULL_TOKENS) -> DataFrame:
    """Survey exports given as CSV files, one per questionnaire version, stacked as :func:`load_ema` does."""
    return load_ema([read_export_csv(spark, p, null_tokens=null_tokens) for p in paths])
